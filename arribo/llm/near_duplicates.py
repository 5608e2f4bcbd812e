"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Each text becomes the set of its five-word shingles, weighted by a damped count
of their repeats.  A shingle's arrivals form a Poisson process whose rate is
its weight; each arrival falls on one register, which keeps the shingle that
came first, and a shingle stops once its next arrival is later than all
registers.  Two texts agree in a register with their probability Jaccard
similarity.  Registers are banded, and texts that share a band are candidates.

Candidates are verified on the exact Jaccard similarity of their shingle sets,
and linked texts form one class.  Texts of a band are never all compared with
each other, as a group of copies may hold a large part of the corpus.  A text's
*weight* is the number of texts it meets over all bands, which is highest in the
middle of a group.  First each text is compared with one hub, the heaviest text
of a band, which gathers most near copies at a cost in proportion to their
number.  Then texts that share a band but no group are compared: in a small band
all of them, in a larger one those that share one of their rarest shingles, as
all similar texts do.  So every similar pair that shares a band ends in one class.

Defined cases: equal texts are always one class.  Null texts and texts without
a word are copies of nothing and stand alone.  A text of fewer than five words
is one shingle.  Rows may repeat and ids may be null or repeated: a class keeps
exactly one row.  Columns of any other name pass through unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from arribo.llm.words import scramble, shingles, slices, word_hashes
from arribo.operators.components import connected_components
from arribo.session import stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
REGISTERS = BANDS * BAND_ROWS
#: Texts of a band up to which all of its pairs are compared.
SMALL_BAND = 16
#: Buckets in which the texts that hold a shingle are counted; more tell rare shingles from common ones in larger corpora.
LOAD_BUCKETS = 1 << 20
#: Ratio of the sizes where one size class of texts ends and the next begins.
SIZE_STEP = 1.04
_SIDE = ("digest", "group", "size", "left")
_SHINGLE_BITS = 40


def _weighted(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles: their row, hash and damped count (1 + ln of the repeats)."""
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort((row << np.uint64(_SHINGLE_BITS)) | (hashes >> np.uint64(64 - _SHINGLE_BITS)))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    repeats = np.diff(np.concatenate((first, [len(keys)])))
    keys = keys[first]
    return ((keys >> np.uint64(_SHINGLE_BITS)).astype(np.int64),
            keys & np.uint64((1 << _SHINGLE_BITS) - 1), 1 + np.log(repeats))


def prob_min_hash(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int,
                  registers: int = REGISTERS) -> np.ndarray:
    """The element that each register of each row keeps (rows x registers).

    An element's arrivals depend on nothing but the element, so they are the
    same in every row up to its weight.
    """
    earliest = np.full(rows * registers, np.inf)
    holder = np.zeros(rows * registers, np.uint64)
    time, count = np.zeros(len(element)), 0
    while len(element):
        count += 1
        draw = scramble(element * np.uint64(0x9E3779B97F4A7C15) + np.uint64(count * 0xD1B54A32D192ED03 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53) / weight
        register = row * registers + (scramble(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        holder[register[won]] = element[won]
        last = earliest.reshape(rows, registers).max(axis=1)
        going = time < last[row]
        row, element, weight, time = row[going], element[going], weight[going], time[going]
    return holder.reshape(rows, registers)


def _bands(column: pa.Array) -> Iterator[pa.Array]:
    for part in slices(column):
        hashes, bounds = shingles(*word_hashes(part), SHINGLE_WORDS)
        held = prob_min_hash(*_weighted(hashes, bounds), rows=len(part))
        keys = np.zeros((len(part), BANDS), np.uint64)
        for k in range(BAND_ROWS):
            keys = scramble(keys + held[:, k * BANDS:(k + 1) * BANDS] + np.uint64(1))
        keys = scramble(keys + np.arange(BANDS, dtype=np.uint64))
        full = np.diff(bounds) > 0
        starts = np.concatenate(([0], np.cumsum(full) * BANDS))
        yield pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(keys[full].ravel().view(np.int64)))


@F.arrow_udf(ArrayType(LongType()))
def band_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The band keys of each text; none for a text without words."""
    for column in batches:
        yield pa.concat_arrays([*_bands(column)] or [pa.array([], pa.list_(pa.int64()))])


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    for part in slices(column):
        hashes, bounds = shingles(*word_hashes(part), SHINGLE_WORDS)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[a:b])


@F.arrow_udf(DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Exact Jaccard similarity of the two texts' shingle sets; 0 without words."""
    out = []
    for a, b in zip(_shingle_sets(left), _shingle_sets(right)):
        common = len(np.intersect1d(a, b, assume_unique=True))
        out.append(common / max(len(a) + len(b) - common, 1))
    return pa.array(out, pa.float64())


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _row_key(doc_id: str, text: str) -> Column:
    """The same for rows with equal id and text only."""
    return _digest(F.concat_ws(":", F.coalesce(F.col(doc_id).cast("string"), F.lit("-")),
                               F.coalesce(F.md5(F.col(text)), F.lit("-"))))


def _nearest_hubs(shared: DataFrame) -> DataFrame:
    """Pairs ``(a, b)``: each text and the hub it shares most bands with.

    A band's hub is its text of the highest weight.
    """
    hubs = shared.groupBy("band").agg(F.max(F.struct("weight", "digest"))["digest"].alias("hub"))
    return (shared.join(hubs, "band").where("digest != hub")
            .groupBy("digest", "hub").agg(F.count("*").alias("bands"))
            .groupBy(F.col("digest").alias("a")).agg(F.max(F.struct("bands", "hub"))["hub"].alias("b")))


def _grouped(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of bands whose texts are not all in one group yet, with ``group`` and the band's ``size``."""
    held = (shared.join(groups, "digest", "left")
            .select("band", "digest", F.coalesce("component", "digest").alias("group")))
    split = held.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                     F.count("*").alias("size")).where("low != high")
    return held.join(split.select("band", "size"), "band")


def _within_bands(held: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` of texts of different groups that share a band."""
    other = held.select("band", F.col("digest").alias("b"), F.col("group").alias("other"))
    return (held.join(other, "band").where("digest < b AND group != other")
            .select(F.col("digest").alias("a"), "b").distinct())


def _shingle_loads(texts: DataFrame) -> np.ndarray:
    """How many texts hold the shingles of each bucket of hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LOAD_BUCKETS, np.int64)
        for batch in batches:
            for held in _shingle_sets(batch.column("text")):
                np.add.at(counts, (held % np.uint64(LOAD_BUCKETS)).astype(np.int64), 1)
        bucket = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(counts[bucket])], names=["bucket", "n"])

    summed = (texts.select("text").mapInArrow(count, "bucket int, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    loads = np.zeros(LOAD_BUCKETS, np.int64)
    loads[summed["bucket"]] = summed["n"]
    return loads


def _size_class(size: float) -> int:
    return math.floor(math.log(size) / math.log(SIZE_STEP))


def rare_keys(held: np.ndarray, loads: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a text's rarest shingles, of which similar texts share one.

    Returns the keys, whether each is for the smaller text of a pair, and how
    many shingles the text has from there on, rarest first.  Two texts of sizes
    n and m are similar if they share ``s / (1 + s) * (n + m)`` shingles, so the
    first that they share has at least as many from there on in both.  A key
    also holds the size class of the smaller text, which bounds n + m.
    """
    size, share = len(held), similarity / (1 + similarity)
    load = loads[(held % np.uint64(len(loads))).astype(np.int64)]
    order = np.lexsort((held, load))[:int(size * (1 - similarity) + 1e-6) + 1]
    # A shingle that no other text holds keeps its place but needs no key.
    met = np.flatnonzero(load[order] > 1)
    shingle, left = held[order][met], size - met
    keys, smaller, lefts = [], [], []
    own = _size_class(size)
    sizes = [(own, True, size), *((c, False, max(SIZE_STEP ** c, similarity * size))
                                  for c in range(_size_class(max(similarity * size * (1 - 1e-9), 1)), own + 1))]
    for size_class, is_smaller, other in sizes:
        n = np.count_nonzero(left >= share * (size + other) * (1 - 1e-9))
        keys.append(scramble(shingle[:n] + np.uint64(size_class * 0x9E3779B97F4A7C15 % (1 << 64))))
        smaller.append(np.full(n, is_smaller))
        lefts.append(left[:n])
    return np.concatenate(keys), np.concatenate(smaller), np.concatenate(lefts)


def _by_rare_shingles(held: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of texts of different groups, with all that are similar among them.

    The work doesn't grow with the square of a band: a passage that many texts
    share is not among their rarest shingles.
    """
    texts = _texts_of(held.select("digest", "group").distinct(), texts)
    loads = texts.sparkSession.sparkContext.broadcast(_shingle_loads(texts))

    @F.arrow_udf("size int, keys array<struct<key:long,smaller:boolean,left:int>>")
    def keyed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            sizes, bounds, parts = [], [0], [(np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, np.int64))]
            for shingle_set in _shingle_sets(column):
                parts.append(rare_keys(shingle_set, loads.value, similarity))
                sizes.append(len(shingle_set))
                bounds.append(bounds[-1] + len(parts[-1][0]))
            key, smaller, left = map(np.concatenate, zip(*parts))
            rows = pa.StructArray.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(smaller), pa.array(left, pa.int32())],
                names=["key", "smaller", "left"])
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)],
                names=["size", "keys"])

    keys = stage(texts.select("digest", "group", keyed("text").alias("k"))
                 .select("digest", "group", "k.size", F.explode("k.keys").alias("k"))
                 .select("digest", "group", "size", "k.*"), "keys")
    # A key's largest group is only compared with the others, never with itself.
    largest = (keys.groupBy("key", "group").agg(F.count("*").alias("n")).groupBy("key")
               .agg(F.max(F.struct("n", "group"))["group"].alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").select("key", "largest"))
    keys = keys.join(largest, "key").withColumn("in_largest", F.expr("group = largest"))
    one = keys.where("smaller").select("key", "in_largest", *(F.col(c).alias(f"{c}_a") for c in _SIDE))
    two = (keys.where("NOT smaller")
           .withColumn("meets", F.expr("IF(in_largest, array(false), array(false, true))"))
           .select("key", F.explode("meets").alias("in_largest"), *(F.col(c).alias(f"{c}_b") for c in _SIDE)))
    needed = (F.col("size_a") + F.col("size_b")) * (similarity / (1 + similarity) * (1 - 1e-9))
    return (one.join(two, ["key", "in_largest"])
            .where((F.col("group_a") != F.col("group_b")) & (F.col("size_a") <= F.col("size_b"))
                   & (F.least("left_a", "left_b") >= needed))
            .select(F.least("digest_a", "digest_b").alias("a"), F.greatest("digest_a", "digest_b").alias("b"))
            .distinct())


def _texts_of(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """``wanted`` with the ``text`` of each ``digest``; ``texts`` may hold copies."""
    # Beyond small corpora these are too many to broadcast; sorted joins keep memory and plan the same at every size.
    found = (texts.join(wanted.select("digest").hint("merge"), "digest", "left_semi")
             .groupBy("digest").agg(F.first("text").alias("text")))
    return stage(found if wanted.columns == ["digest"] else found.join(wanted, "digest"), "texts")


def _linked(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts are similar; ``texts`` has ``digest`` and ``text``, copies included."""
    pairs = stage(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("digest")).union(pairs.select("b")).distinct()
    needed = _texts_of(wanted, texts)
    return stage(pairs.join(needed.select(F.col("digest").alias("a"), F.col("text").alias("text_a")), "a")
                 .join(needed.select(F.col("digest").alias("b"), F.col("text").alias("text_b")), "b")
                 .where(jaccard("text_a", "text_b") >= similarity).select("a", "b"), "links")


def classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
            similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key`` (id and text), ``class_key``."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    members = stage(texts.select(
        "doc_id", _row_key("doc_id", "text").alias("row_key"), _digest(F.col("text")).alias("digest"),
        band_keys("text").alias("bands")), "members")
    rows = members.select("digest", F.explode("bands").alias("band")).distinct()
    sizes = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = rows.join(sizes, "band")
    weights = shared.groupBy("digest").agg(F.sum("size").alias("weight"))
    shared = stage(shared.join(weights, "digest").select("band", "digest", "weight"), "bands")
    texts = texts.select(_digest(F.col("text")).alias("digest"), "text")
    links = _linked(_nearest_hubs(shared), texts, similarity)
    groups = connected_components(links).select(F.col("node").alias("digest"), "component")
    held = stage(_grouped(shared, groups), "split-bands")
    pairs = (_within_bands(held.where(F.col("size") <= SMALL_BAND))
             .union(_by_rare_shingles(held.where(F.col("size") > SMALL_BAND), texts, similarity)).distinct())
    links = links.union(_linked(pairs, texts, similarity))
    groups = connected_components(links).select(F.col("node").alias("digest"), "component")
    return (members.select("doc_id", "row_key", "digest", (F.size("bands") > 0).alias("worded"))
            .join(groups, "digest", "left")
            .select("doc_id", "row_key",
                    F.when(F.col("worded"), F.coalesce("component", "digest")).otherwise(F.col("row_key"))
                    .alias("class_key")))


def label(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id of its
    class), ``class_size`` and ``kept`` (whether it is the one that stays).
    Of repeated rows, too, only one stays."""
    members = stage(classes(docs, doc_id, text).withColumn("row", F.monotonically_increasing_id()), "classes")
    first = members.groupBy("class_key").agg(
        F.min(F.struct("doc_id", "row_key", "row")).alias("first"), F.count("*").alias("class_size"))
    return members.join(first, "class_key").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"))


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class, with the columns of ``docs``."""
    key = "__row_key"
    stay = (classes(docs, doc_id, text).groupBy("class_key")
            .agg(F.min(F.struct("doc_id", "row_key"))["row_key"].alias(key)).select(key))
    keyed = docs.withColumn(key, _row_key(doc_id, text))
    return keyed.join(stay, key, "left_semi").dropDuplicates([key]).drop(key)

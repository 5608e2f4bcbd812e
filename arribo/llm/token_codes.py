"""Token ids in directly addressable codes.

A file set is a Parquet folder of *segments*, each holding the ids of some
whole documents.  Within a segment, every id is cut into chunks of eight bits.
Level 0 holds the lowest chunk of all ids, level 1 the second chunk of those ids
that have one, and so on.  A bitmap per level marks the ids that go on, and a
rank directory counts the marks before every block of 512 ids, so any id is
found by one step per level without decoding its neighbours.

``start`` columns say how many ids come before a document, in ascending order of
the document id.  Defined cases: a null text is an empty one and has only the
end id.  Null ids come first; rows with equal ids follow each other in the order
of their text.  No rows give an empty file set.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arribo.session import stage

END_ID = 2
#: How byte-level tokenizers write a space in their pieces.
SPACE = "Ġ"
SEGMENT_IDS = 1 << 20
_BLOCK = 512
#: Distinct words whose ids a Python worker remembers before it starts afresh.
_REMEMBERED = 1_000_000
#: A space within or at the end of a run of white space: there, words don't stand alone.
_LONG_GAP = re.compile(r"\s (?:\s|\Z)")
SEGMENT = ("part int, segment int, n_ids long, doc_ids array<long>, doc_ends array<long>, "
           "levels array<binary>, marks array<binary>, ranks array<binary>")


def pack(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Codes of unsigned 32-bit ids: chunks, continuation bitmaps and rank directories by level."""
    levels, marks, ranks = [], [], []
    while True:
        levels.append((ids & 0xFF).astype(np.uint8).tobytes())
        more = ids > 0xFF
        if not more.any():
            return {"levels": levels, "marks": marks, "ranks": ranks}
        before = np.add.reduceat(more, np.arange(0, len(more), _BLOCK), dtype=np.uint32)
        marks.append(np.packbits(more, bitorder="little").tobytes())
        ranks.append((np.cumsum(before, dtype=np.uint32) - before).tobytes())
        ids = ids[more] >> 8


def unpack(levels: list[bytes], marks: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    out = np.frombuffer(levels[0], np.uint8).astype(np.uint32)
    at = np.arange(len(out))
    for k, (chunk, mark) in enumerate(zip(levels[1:], marks), 1):
        bits = np.unpackbits(np.frombuffer(mark, np.uint8), count=len(at), bitorder="little")
        at = at[bits.astype(bool)]
        out[at] |= np.frombuffer(chunk, np.uint8).astype(np.uint32) << np.uint32(8 * k)
    return out


def id_at(levels: list[bytes], marks: list[bytes], ranks: list[bytes], position: int) -> int:
    """One id of a segment, read from a few bytes of each level."""
    value = 0
    for k, chunk in enumerate(levels):
        value |= chunk[position] << 8 * k
        if k == len(marks) or not marks[k][position >> 3] >> (position & 7) & 1:
            break
        block = position // _BLOCK
        bits = int.from_bytes(marks[k][block * _BLOCK // 8:position // 8 + 1], "little")
        before = int.from_bytes(ranks[k][4 * block:4 * block + 4], "little")
        position = before + (bits & ((1 << position % _BLOCK) - 1)).bit_count()
    return value


class Encoder:
    """Encodes texts with a tokenizer file, each distinct word once.

    The tokenizer's pre-tokenizer must cut before a space that follows a
    word, as byte-level ones do; a text with longer gaps is encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.first = Tokenizer.from_file(path), {}, {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for piece, i in vocabulary.items() if piece.startswith(SPACE)]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _cut(self, ids: bytes) -> list[bytes]:
        """The ids of joined words, cut before each piece that begins with a space."""
        starts = np.flatnonzero(self.spaced[np.frombuffer(ids, np.uint32)]) * 4
        return [ids[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])]

    def encode(self, text: str) -> bytes:
        """The ids of a text as unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return self._whole([text])[0]
        first, *words = text.split(" ")
        found = [*map(self.known.get, words)]
        if None in found or first not in self.first:
            new = list({w for w, ids in zip(words, found) if ids is None})
            if any(not w or w[0].isspace() for w in new) and _LONG_GAP.search(text):
                return self._whole([text])[0]
            if len(self.known) + len(self.first) > _REMEMBERED:
                self.known, self.first = {}, {}
                found, new = [None] * len(words), list({*words})
            # Words that begin with white space are looked at again each time, for the gap before them.
            odd = [w for w in new if not w or w[0].isspace()]
            plain = [w for w in new if w and not w[0].isspace()]
            joined, self.first[first], *ids = self._whole(["".join(" " + w for w in plain), first, *(" " + w for w in odd)])
            self.known.update(zip(plain, self._cut(joined)))
            fresh = dict(zip(odd, ids))
            found = [(self.known.get(w) or fresh[w]) if x is None else x for w, x in zip(words, found)]
        return self.first[first] + b"".join(found)


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """The encoder of a Python worker, which later tasks find with the words it knows."""
    return Encoder(path)


def write(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
          end_id: int = END_ID) -> None:
    """Encodes every whole text and writes the segments to the new folder ``path``.

    ``tokenizer`` is a tokenizer file that all machines have under that path.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        names, ids, size, end = [], [], 0, array("I", [end_id]).tobytes()

        def built() -> pa.RecordBatch:
            row = {"part": part, "segment": number, "n_ids": size, "doc_ids": names,
                   "doc_ends": np.cumsum([len(x) for x in ids]).tolist(), **pack(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENT_SCHEMA)

        for batch in batches:
            for name, body in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                names.append(name)
                ids.append(np.frombuffer(encoder.encode(body.as_py()) + end, np.uint32))
                size += len(ids[-1])
                if size >= SEGMENT_IDS:
                    yield built()
                    names, ids, size, number = [], [], 0, number + 1
        if ids:
            yield built()

    rows.mapInArrow(segments, SEGMENT).write.option("compression", "none").parquet(path)


_SEGMENT_SCHEMA = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_ends", pa.list_(pa.int64())), *((x, pa.list_(pa.binary())) for x in ("levels", "marks", "ranks"))])


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``start``, the number of ids before each."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    starts = segments.select("part", "segment", (F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")).alias("within"))
    # Staged, the starts have a known size: the planner broadcasts few of them instead of shuffling all codes.
    starts = stage(starts.join(before, "part").select(
        "part", "segment", (F.col("before") + F.col("within")).alias("start")), "segment_starts")
    return segments.join(starts, ["part", "segment"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` and its ``ids`` as little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name, row=row, batch=batch: batch.column(name)[row].as_py()
                ids, ends = unpack(get("levels"), get("marks")).astype("<u4"), get("doc_ends")
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(get("doc_ids"), pa.int64()), pa.array([get("start") + s for s in starts], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    columns = ["start", "doc_ids", "doc_ends", "levels", "marks"]
    return read_segments(spark, path).select(*columns).mapInArrow(documents, "doc_id long, start long, ids binary")


def ids_at(spark: SparkSession, path: str, positions: DataFrame, position: str = "position") -> DataFrame:
    """The id at each global position (``position``, ``id``), by random access.

    Positions beyond the last id, and nulls, give no row.
    """
    wanted = positions.select(F.col(position).cast("long").alias("position"))
    span = F.lit(SEGMENT_IDS)
    segments = read_segments(spark, path).withColumn("bin", F.explode(F.sequence(
        F.floor(F.col("start") / span), F.floor((F.col("start") + F.col("n_ids") - 1) / span))))
    found = (wanted.withColumn("bin", F.floor(F.col("position") / span)).join(segments, "bin")
             .where("position >= start AND position < start + n_ids"))

    @F.udf("long")
    def at(levels, marks, ranks, offset):
        return id_at(levels, marks, ranks, offset)

    return found.select("position", at("levels", "marks", "ranks", F.col("position") - F.col("start")).alias("id"))


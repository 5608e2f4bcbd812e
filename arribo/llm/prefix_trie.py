"""Prefix trie of conversations: how much of them begins alike.

Each distinct sequence of first turns is a node.  A prefix is known by two
hashes that combine the hashes of its turns with their positions, so all
prefixes come from running totals, without sorting or joining on texts.

Totals over subtrees are rolled up in bands of ``BAND`` depths.  A node adds
its figures to its ancestors inside its own band only; the topmost nodes of
the bands form a smaller tree, which is rolled up the same way; each of them,
once complete, adds its total to its ancestors in the band above.  A node thus
meets few ancestors however deep it lies, and the number of rounds grows with
the logarithm of the depth.

Runs of turns and lists of ids are cut into pieces, so neither a conversation
of any length nor a sequence that very many conversations share needs one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arribo.session import stage

BAND = 8
#: Turns, and ids of conversations, that one task orders at once, as a power of two.
PIECE_BITS = 12
KEY = ["depth", "k1", "k2"]
WORD = r"[^\x20\x09-\x0D]+"
NO_TURN = -(1 << 62)


def _running(rows: DataFrame, piece: Column, order: list[Column], names: list[str],
             total: Callable, add: Callable[[Column, Column], Column]) -> DataFrame:
    """Replaces each column of ``names`` by its running ``total`` within the conversation.

    Only one ``piece`` of a conversation is sorted at a time; earlier pieces count by their totals.
    """
    rows = rows.withColumn("piece", piece)
    inside = Window.partitionBy("conv_id", "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("conv_id", "piece").agg(*[total(n).alias(n) for n in names])
               .select("conv_id", "piece", *[total(n).over(before).alias(f"{n}_before") for n in names])
               .where(F.col(f"{names[0]}_before").isNotNull()))
    others = [c for c in rows.columns if c not in (*names, "piece")]
    return rows.join(earlier, ["conv_id", "piece"], "left").select(
        *others, *[add(total(n).over(inside), F.coalesce(f"{n}_before", F.lit(0))).alias(n) for n in names])


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, role, text, position``: the turns of each conversation, numbered from 1.

    They are ordered by ``turn``, null first, then by role and text.  A null
    role or text becomes empty; rows without ``conv_id`` belong to no
    conversation and are left out; repeated rows are turns of their own; other
    columns are ignored.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.coalesce("turn", F.lit(NO_TURN)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.lit(1).cast("long").alias("position"))
    return _running(rows, F.shiftright("turn", PIECE_BITS), [F.col("turn"), F.col("role"), F.col("text")],
                    ["position"], F.sum, lambda a, b: a + b).drop("turn")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every prefix of every conversation, the empty one included, with its own key, that
    of the prefix one turn shorter, and the words of its last turn."""
    steps = number_turns(turns).select(
        "conv_id", F.col("position").alias("depth"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        F.xxhash64("position", "role", "text").alias("k1"), F.xxhash64("text", "role", "position").alias("k2"))
    steps = stage(steps, "turn_hashes")
    keyed = _running(steps.select("*", F.col("k1").alias("h1"), F.col("k2").alias("h2")),
                     F.shiftright("depth", PIECE_BITS), [F.col("depth")], ["k1", "k2"], F.bit_xor,
                     lambda a, b: a.bitwiseXOR(b))
    keyed = keyed.select("conv_id", *KEY, "words", F.col("k1").bitwiseXOR(F.col("h1")).alias("up1"),
                         F.col("k2").bitwiseXOR(F.col("h2")).alias("up2"))
    none = F.lit(0).cast("long")
    empty = (conversations.select("conv_id").where("conv_id IS NOT NULL")
             .unionByName(steps.select("conv_id")).distinct()
             .select("conv_id", *[none.alias(c) for c in (*KEY, "words", "up1", "up2")]))
    return keyed.unionByName(empty)


def _subtree_totals(nodes: DataFrame, paths: DataFrame, names: list[str], deepest: int, step: int = 1) -> DataFrame:
    """Sums of ``names`` over each node's subtree: ``depth, k1, k2, conv_id`` and the sums.

    ``paths`` holds the prefixes of all conversations.  Both have only depths
    that ``step`` divides.  ``conv_id`` is a conversation that passes the node.
    """
    height = step * BAND
    band = F.expr(f"depth div {height}")
    above = paths.select("conv_id", band.alias("band"), *[F.col(k).alias(f"top_{k}") for k in KEY])

    def given_up(rows: DataFrame, band: Column) -> DataFrame:
        return (rows.withColumn("band", band).join(above, ["conv_id", "band"]).where("top_depth <= depth")
                .select("conv_id", *[F.col(f"top_{k}").alias(k) for k in KEY], *names))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), *[F.sum(n).alias(n) for n in names])

    within = summed(given_up(nodes, band))
    if deepest < height:
        return within
    within = stage(within, "band_totals")
    top = F.col("depth") % height == 0
    complete = _subtree_totals(within.where(top), paths.where(top), names, deepest, height)
    return summed(within.unionByName(given_up(complete.where("depth > 0"), band - 1), allowMissingColumns=True))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's texts, joined by commas; rows come sorted by key and piece."""
    key, digest = None, None

    def out(rows: list) -> pa.RecordBatch:
        columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
        return pa.record_batch([*columns, pa.array([r[3] for r in rows], pa.string())], [*KEY, "ends_sha256"])

    for batch in batches:
        done = []
        for *row_key, ids in zip(*[batch.column(c).to_pylist() for c in (*KEY, "ids")]):
            if row_key == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = row_key, hashlib.sha256()
            digest.update(ids.encode())
        yield out(done)
    if key is not None:
        yield out([(*key, digest.hexdigest())])


def _end_hashes(prefixes: DataFrame) -> DataFrame:
    """``depth, k1, k2, ends_sha256`` of the nodes where a conversation ends."""
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*")
    pieces = (ends.groupBy(*KEY, F.shiftright("conv_id", PIECE_BITS).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece").select(*KEY, "ids")
            .mapInArrow(_hash_lists, "depth long, k1 long, k2 long, ends_sha256 string"))


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may name further conversations by ``conv_id``, which
    have no turns and end at the root.  See ``number_turns`` for the order of
    turns and for nulls, repeated rows and further columns.  Without any
    conversation there is no node.  One row per node:

    - ``conv_id``: the smallest conversation that begins with the node's turns; ``depth``: their number;
    - ``parent_conv_id``: the parent's ``conv_id``, null for the root;
    - ``n_convs``: conversations that begin so; ``n_children``: nodes one turn longer;
    - ``n_leaves``: nodes without children in its subtree, itself included;
    - ``saved_tokens``: words that needn't be processed again if each turn of the subtree
      is processed once rather than in each of its conversations;
    - ``ends_sha256``: SHA-256 of the ascending ids, joined by commas, of the
      conversations that end here.
    """
    prefixes = stage(_prefixes(turns, turns.select("conv_id") if conversations is None else conversations), "prefixes")
    nodes = prefixes.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("words", "up1", "up2")])
    children = (prefixes.where("depth > 0").select(*KEY, "up1", "up2").distinct()
                .groupBy((F.col("depth") - 1).alias("depth"), F.col("up1").alias("k1"), F.col("up2").alias("k2"))
                .agg(F.count("*").alias("n_children")))
    nodes = stage(nodes.join(children, KEY, "left").fillna(0, ["n_children"]), "trie_nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    own = nodes.select(*KEY, "conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = _subtree_totals(own, prefixes.select("conv_id", *KEY), ["n_leaves", "saved_tokens"], deepest)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("up1"), F.col("k2").alias("up2"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals.drop("conv_id"), KEY).join(_end_hashes(prefixes), KEY, "left")
            .join(parents, ["depth", "up1", "up2"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

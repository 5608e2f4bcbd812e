"""Shards of equal bytes by histogram sort.

Rows are ordered by a hash of their group (equal texts, say), so a shard is a
random part of the corpus and copies lie together.  To find the keys that cut
this order into equal parts, every round counts the exact bytes below a set of
probe keys in all partitions at once and sets finer probes between the two
nearest ones.  Once all cuts meet the tolerance, or lie between two
neighbouring rows, the rows are exchanged once.

Shards are cut into pieces so that no task sorts a whole shard; the counted
rows below each cut give every row its gapless position.  Cuts lie between
groups; only a group that is large against a piece is cut itself.

Defined cases: null groups are one group; null sizes count as 0; repeated rows
are rows of their own.  More shards than rows leave some empty; without rows
the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arribo.session import stage

PROBES = 32
#: How far a cut may lie from its place, as a share of a piece's bytes.
TOLERANCE = 0.002
#: The largest group that stays whole, as a share of a piece's bytes.
WHOLE_GROUP = 0.05
#: A key is a group's hash and a number of the row, of so many bits.
_KEY_BITS, _ROW_BITS = 128, 64


def _bytes(keys: list[int]) -> np.ndarray:
    return np.array([k.to_bytes(_KEY_BITS // 8, "big") for k in keys], f"S{_KEY_BITS // 8}")


def _keys(column: pa.Array) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, f"S{_KEY_BITS // 8}")


def _below(rows: DataFrame, probes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows whose key is below each of the sorted probes."""
    shared = rows.sparkSession.sparkContext.broadcast(_bytes(probes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(shared.value) + 1), np.int64)
        for batch in batches:
            at = np.searchsorted(shared.value, _keys(batch.column("key")), "right")
            np.add.at(total[0], at, batch.column("size").to_numpy())
            np.add.at(total[1], at, 1)
        at = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[0][at]), pa.array(total[1][at])],
                                         names=["at", "bytes", "rows"])

    found = (rows.mapInArrow(count, "at long, bytes long, rows long")
             .groupBy("at").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).collect())
    total = np.zeros((2, len(probes) + 1), np.int64)
    for r in found:
        total[:, r["at"]] = r["bytes"], r["rows"]
    return tuple(np.cumsum(total, axis=1)[:, :-1])


def splitters(rows: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """Keys that cut ``(key, size)`` rows into ``parts`` of equal bytes, each with the rows below it."""
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    total_bytes = total["bytes"] or 0
    # Of each cut: the nearest known keys on both sides, with the bytes and rows below them.
    cuts = [[total_bytes * k / parts, (0, 0, 0), (1 << _KEY_BITS, total_bytes, total["rows"])] for k in range(1, parts)]

    def off(cut) -> float:
        return min(abs(cut[0] - side[1]) for side in cut[1:])

    def in_one_group(cut) -> bool:
        return cut[2][0] - 1 >> _ROW_BITS == cut[1][0] >> _ROW_BITS

    def open_(cut) -> bool:
        size, rows = cut[2][1] - cut[1][1], cut[2][2] - cut[1][2]
        least = WHOLE_GROUP if in_one_group(cut) and cut[1][0] % (1 << _ROW_BITS) == cut[2][0] % (1 << _ROW_BITS) == 0 else 0
        return rows > 1 and off(cut) > tolerance * total_bytes / parts and size > least * total_bytes / parts

    while True:
        rough = [c for c in cuts if open_(c)]
        if not rough:
            return [(side[0], side[2]) for c in cuts for side in [min(c[1:], key=lambda s, c=c: abs(c[0] - s[1]))]]
        probes = set()
        for cut in rough:
            low, high = cut[1][0], cut[2][0]
            unit = 1 if in_one_group(cut) else 1 << _ROW_BITS
            probes |= {p for k in range(1, PROBES + 1) if (p := (low + (high - low) * k // (PROBES + 1)) // unit * unit) > low}
        probes = sorted(probes)
        size, count = _below(rows, probes)
        for cut in rough:
            k = int(np.searchsorted(size, cut[0], "right"))
            if k and size[k - 1] >= cut[1][1]:
                cut[1] = max(cut[1], (probes[k - 1], int(size[k - 1]), int(count[k - 1])))
            if k < len(probes):
                cut[2] = min(cut[2], (probes[k], int(size[k]), int(count[k])))


def shard(docs: DataFrame, shards: int, size: str, group: str) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``size`` names the column of bytes to balance, ``group`` the one whose equal values lie together.
    """
    key, piece = "__sort_key", "__piece"
    high, low = F.hex(F.xxhash64(group)), F.hex(F.monotonically_increasing_id())
    rows = stage(docs.withColumn(key, F.unhex(F.concat(F.lpad(high, 16, "0"), F.lpad(low, 16, "0")))), "keyed")
    session = docs.sparkSession
    each = max(1, -(-int(session.conf.get("spark.sql.shuffle.partitions")) // shards))
    cuts = splitters(rows.select(F.col(key).alias("key"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size")),
                     shards * each)
    before = [0, *(count for _, count in cuts)]
    shared = session.sparkContext.broadcast(_bytes([min(k, (1 << _KEY_BITS) - 1) for k, _ in cuts]))

    @F.arrow_udf("int")
    def piece_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(shared.value, _keys(keys), "right"), pa.int32())

    offsets = session.createDataFrame(
        [(k, k // each, n - before[k // each * each]) for k, n in enumerate(before)],
        f"{piece} int, shard int, __offset long")
    place = F.row_number().over(Window.partitionBy(piece).orderBy(key)) - 1
    return (rows.withColumn(piece, piece_of(key)).withColumn("__place", place).drop("shard", "slot")
            .join(F.broadcast(offsets), piece)
            .withColumn("slot", F.col("__place") + F.col("__offset"))
            .drop(key, piece, "__place", "__offset"))

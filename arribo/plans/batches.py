"""Loads split into batches: two successive batches, or committed chunks
that a stopped run can resume."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from arribo.functions import int_div
from arribo.operators.load import load_flat
from arribo.sources.warehouse import Star, read_star


def kth_smallest(values: DataFrame, col: str, k: int, buckets: int = 4096) -> int:
    """The ``k``-th smallest (1-based) of the integer column ``col``.

    Exact and distributed: each pass counts values per range bucket (at most
    ``buckets`` rows reach the driver), keeps the bucket holding rank ``k``
    and narrows the range until it is one value wide.
    """
    bounds = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    while True:
        width = max(1, math.ceil((hi - lo + 1) / buckets))
        hist = (values.filter(F.col(col).between(lo, hi))
                .groupBy(int_div(F.col(col) - F.lit(lo), F.lit(width)).alias("b"))
                .agg(F.count(F.lit(1)).alias("n")).collect())
        seen = 0
        for row in sorted(hist, key=lambda r: r["b"]):
            if seen + row["n"] >= k:
                k -= seen
                lo = lo + int(row["b"]) * width
                hi = min(hi, lo + width - 1)
                break
            seen += row["n"]
        else:
            raise ValueError("rank beyond the number of values")
        if width == 1:
            return lo


def lower_median(values: DataFrame, col: str) -> int:
    """Lower median of the distinct values of ``col``."""
    d = values.select(col).distinct()
    m = d.count()
    return kth_smallest(d, col, (m + 1) // 2)


def two_batch_load(star: Star, feed: DataFrame, out_dir: str) -> DataFrame:
    """Loads ``feed`` as two batches split at the lower median ``src_ord``;
    batch 2 is loaded into the warehouse written by batch 1.

    Returns ``src_ord, batch, outcome, idpais`` per feed row.
    """
    b = lower_median(feed, "src_ord")
    out_dir = out_dir.rstrip("/")
    first = load_flat(star, feed.filter(F.col("src_ord") <= b), f"{out_dir}/batch1")
    second = load_flat(first.star, feed.filter(F.col("src_ord") > b), f"{out_dir}/batch2")
    sel = ["src_ord", "outcome", "idpais"]
    return (first.outcomes.select(*sel, F.lit(1).alias("batch"))
            .unionByName(second.outcomes.select(*sel, F.lit(2).alias("batch")))
            .select("src_ord", "batch", "outcome", "idpais"))


COMMITS = "_commits"
#: Chunks that a load is cut into at most, as each is a whole load of its own, which
#: writes all dimensions and looks at the stored facts of its years.
MAX_CHUNKS = 10


def chunk_size_for(feed: DataFrame, chunks: int) -> int:
    """The width of ``src_ord`` ranges that cuts ``feed`` into ``chunks`` or one or two more."""
    ends = feed.agg(F.min("src_ord").alias("lo"), F.max("src_ord").alias("hi")).first()
    return 1 if ends.lo is None else max(1, (ends.hi - ends.lo + 1) // chunks)


def committed_chunks(spark, work_dir: str) -> list:
    """Commit records ``(chunk, folder)`` already written, in chunk order."""
    try:
        rows = spark.read.parquet(f"{work_dir}/{COMMITS}").collect()
    except AnalysisException:
        return []
    return sorted(((int(r["chunk"]), r["folder"]) for r in rows), key=lambda t: t[0])


def chunk_of(feed: DataFrame, chunk: int, chunk_size: int) -> DataFrame:
    """The feed rows of one chunk, by bounds that reach the Parquet scan."""
    return feed.filter((F.col("src_ord") >= chunk * chunk_size) & (F.col("src_ord") < (chunk + 1) * chunk_size))


def resumable_load(star: Star, feed: DataFrame, work_dir: str, chunk_size: int = 100_000,
                   before_commit=None) -> DataFrame:
    """Loads ``feed`` in chunks of ``chunk_size`` consecutive ``src_ord``
    values, each into the warehouse the previous chunks left.

    A chunk writes its warehouse, outcomes, quarantine and warnings into a
    fresh folder; one commit record then makes them visible together.  A
    run that stops anywhere, even mid-chunk, is resumed by calling this
    again with the same ``work_dir``: committed chunks are skipped, the
    unfinished chunk is redone into a new folder and its partial output is
    never read.  ``before_commit(chunk)`` is called just before each commit.

    Returns ``src_ord, outcome, idpais`` per feed row, from committed chunks.
    """
    spark = feed.sparkSession
    work_dir = work_dir.rstrip("/")
    chunk = int_div(F.col("src_ord") - F.pmod(F.col("src_ord"), F.lit(chunk_size)), F.lit(chunk_size))
    todo = sorted(int(r["c"]) for r in feed.select(chunk.alias("c")).distinct().collect())
    done = committed_chunks(spark, work_dir)
    done_ids = {c for c, _ in done}
    base = read_star(spark, f"{done[-1][1]}/star") if done else star
    for c in todo:
        if c in done_ids:
            continue
        folder = f"{work_dir}/chunk-{c}-{uuid.uuid4().hex[:12]}"
        res = load_flat(base, chunk_of(feed, c, chunk_size), folder)
        if before_commit is not None:
            before_commit(c)
        (spark.createDataFrame([(c, folder)], "chunk long, folder string").coalesce(1)
         .write.mode("append").parquet(f"{work_dir}/{COMMITS}"))
        base = res.star
    done = committed_chunks(spark, work_dir)
    folders = [f"{f}/outcomes" for _, f in done]
    if not folders:
        return spark.createDataFrame([], "src_ord long, outcome string, idpais long")
    return spark.read.parquet(*folders).select("src_ord", "outcome", "idpais")

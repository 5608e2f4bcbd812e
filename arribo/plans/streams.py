"""Streaming jobs that replay a stored feed: ``job(spark, tables_dir)`` -> DataFrame.

A file stream reads a folder in which files arrive, while a stored feed is one
table.  ``land_feed`` therefore writes the feed into a landing folder, as files
cut by src_ord ranges (order of arrival).  The stream catches up with them in a
few steps: each micro-batch opens and commits all partitions of the state,
whatever it brings, so more files make it larger and not more frequent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from arribo.session import configure, new_output_dir
from arribo.sources.feed import read_feed
from arribo.sources.warehouse import star_from_tables
from arribo.streaming import feed_stream, flat_load_stream

#: Micro-batches in which a stream catches up with a stored feed.
STEPS = 4
ROWS_PER_FILE = 500_000


def _files_per_step(feed: DataFrame) -> int:
    """Files that a micro-batch takes: one of a small feed, more of a large one."""
    return max(1, math.ceil(feed.count() / (STEPS * ROWS_PER_FILE)))


def _land(spark: SparkSession, tables_dir: str, order: str) -> tuple[str, int]:
    """Writes the feed into a new folder, in files that a stream reads in the given order; the files per micro-batch.

    A file stream goes by modification time, and Spark writes files at once,
    so each file's time is set to follow the one before.
    """
    configure(spark)
    landing = new_output_dir(spark, "landing")
    feed = read_feed(spark, f"{tables_dir.rstrip('/')}/arrival_feed.parquet")
    per_step = _files_per_step(feed)
    feed.repartitionByRange(STEPS * per_step, order).write.parquet(landing)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((f for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")),
                   key=lambda f: f.getPath().getName())
    last = max(f.getModificationTime() for f in parts)
    for k, part in enumerate(reversed(parts)):
        fs.setTimes(part.getPath(), last - 1000 * k, -1)
    return landing, per_step


def land_feed(spark: SparkSession, tables_dir: str) -> tuple[str, int]:
    """Writes the stored feed into a new landing folder, in order of arrival; the folder and the files per micro-batch."""
    return _land(spark, tables_dir, "src_ord")


def stream_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, per_step = land_feed(spark, tables_dir)
    return feed_stream.dedup_stream(spark, src, new_output_dir(spark, "stream-dedup"), per_step)


def stream_outcome_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, per_step = land_feed(spark, tables_dir)
    return feed_stream.outcome_counts_hourly(spark, src, new_output_dir(spark, "stream-hourly"), per_step)


def stream_continent_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, per_step = land_feed(spark, tables_dir)
    return feed_stream.continent_year_totals_stream(spark, src, new_output_dir(spark, "stream-totals"), per_step)


def stream_late_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, per_step = land_feed(spark, tables_dir)
    return feed_stream.late_row_quarantine(spark, src, new_output_dir(spark, "stream-late"),
                                           files_per_trigger=per_step)


def land_feed_by_send_time(spark: SparkSession, tables_dir: str) -> tuple[str, int]:
    """Writes the stored feed into a new landing folder, files cut by send
    time, so records can land after records with a higher src_ord."""
    return _land(spark, tables_dir, "sent_at")


def stream_flat_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, per_step = land_feed_by_send_time(spark, tables_dir)
    return flat_load_stream.stream_flat_load(star_from_tables(spark, tables_dir), src,
                                             new_output_dir(spark, "stream-load"), per_step)

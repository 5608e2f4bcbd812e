"""Raw inputs: the flat arrival feed and keyed fact inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arribo.schema import ARRIVAL_FEED, FACT_INSERTS


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Flat arrival records, read with the declared schema (never inferred)."""
    return spark.read.schema(ARRIVAL_FEED).parquet(path)


def read_fact_inserts(spark: SparkSession, path: str) -> DataFrame:
    """Keyed fact inserts, read with the declared schema."""
    return spark.read.schema(FACT_INSERTS).parquet(path)


def stream_feed(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder read as a stream of Parquet files, declared schema."""
    r = spark.readStream.schema(ARRIVAL_FEED)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(path)

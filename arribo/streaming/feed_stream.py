"""Streaming jobs over the arrival feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from arribo.operators.feed_audit import high_water_marks
from arribo.operators.quality import record_outcome
from arribo.schema import ARRIVAL_FEED, FEED_KEY
from arribo.session import stage, staging_scope
from arribo.sources.feed import stream_feed

FEED_COLUMNS = ["src_ord", "pais", "total", "aerea", "maritima", "region", "continente", "anio",
                "sent_at"]

# Streaming state: RocksDB keeps it off the JVM heap, within one bound for all partitions of an
# executor.  A commit uploads the changes only, and no write looks up whether its key is new.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run(writer, checkpoint: str, available_now: bool = True):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _epoch_writer(folder: str):
    """A foreachBatch function writing each epoch to ``folder/epoch=<id>``,
    replacing that epoch's output when a failed epoch is replayed."""
    def write(batch: DataFrame, epoch: int):
        batch.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")
    return write


def first_arrivals(batch: DataFrame, epoch: int, folder: str) -> DataFrame:
    """One row per ``src_ord`` of a micro-batch that no earlier one brought.

    The ``src_ord`` of each epoch go to ``folder``, where a copy is recognised
    whenever it comes back; a replayed epoch replaces its own.  A feed arrives
    nearly in order, so the bounds of a batch leave few earlier files to read.
    """
    spark = batch.sparkSession
    ends = batch.agg(F.min("src_ord").alias("lo"), F.max("src_ord").alias("hi")).first()
    seen = _read_or_empty(spark, folder, "src_ord long, epoch long").where(F.col("epoch") < epoch)
    if ends.lo is not None:
        seen = seen.where(F.col("src_ord").between(ends.lo, ends.hi))
    new = stage(batch.dropDuplicates(["src_ord"]).join(seen.select("src_ord"), "src_ord", "left_anti")
                .select(*batch.columns), "arrived")
    new.select("src_ord").write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")
    return new


def dedup_stream(spark: SparkSession, source_dir: str, out_dir: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Passes each sent record on once: drops redelivered copies (same
    ``src_ord``), even when a copy arrives in a later micro-batch.

    Every ``src_ord`` seen is kept (no watermark: a copy may come back at any
    time and no record may be lost).  A replayed micro-batch replaces its own
    output, so each record is there once after a restart, too.
    """
    def write(batch: DataFrame, epoch: int):
        with staging_scope(batch.sparkSession):
            _epoch_writer(f"{out_dir}/records")(first_arrivals(batch, epoch, f"{out_dir}/_seen"), epoch)

    _run(stream_feed(spark, source_dir, files_per_trigger).writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")
    return _read_or_empty(spark, f"{out_dir}/records", ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in ARRIVAL_FEED.fields)).drop("epoch")


def outcome_counts_hourly(spark: SparkSession, source_dir: str, out_dir: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Records per hour of sending and per record-check outcome.

    Copies count once.  Late records are counted in their own hour: each
    epoch adds its counts to those of the one before and writes the complete
    table, so the latest epoch is the current count.
    ``window_start, outcome, records``.
    """
    snapshots, schema = f"{out_dir}/snapshots", "window_start timestamp, outcome string, records long"

    def add(batch: DataFrame, epoch: int):
        with staging_scope(batch.sparkSession):
            new = first_arrivals(batch, epoch, f"{out_dir}/_seen").select(
                F.date_trunc("hour", "sent_at").alias("window_start"),
                F.coalesce(record_outcome(), F.lit("valid")).alias("outcome"), F.lit(1).cast("long").alias("records"))
            counted = latest_snapshot(batch.sparkSession, snapshots, schema, epoch)
            _epoch_writer(snapshots)(counted.unionByName(new).groupBy("window_start", "outcome")
                                     .agg(F.sum("records").alias("records")), epoch)

    _run(stream_feed(spark, source_dir, files_per_trigger).writeStream.foreachBatch(add), f"{out_dir}/_checkpoint")
    return latest_snapshot(spark, snapshots, schema)


def latest_snapshot(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete snapshot written by an epoch writer (before an epoch when given)."""
    snaps = _read_or_empty(spark, folder, schema + ", epoch long")
    if before is not None:
        snaps = snaps.where(F.col("epoch") < before)
    if "epoch" not in snaps.columns:
        return snaps
    last = snaps.agg(F.max("epoch").alias("epoch"))
    return snaps.join(last, "epoch").drop("epoch")


def continent_year_totals_stream(spark: SparkSession, source_dir: str, out_dir: str,
                                 files_per_trigger: int | None = None) -> DataFrame:
    """Running air and sea totals per sent continent name and year.

    Only checked records count, and for each natural key only the record
    with the lowest ``src_ord``, whenever it arrives: the streaming state
    keeps the current winner per key (``min`` of a struct led by
    ``src_ord``), each epoch appends the keys whose winner changed, and the
    totals are the sums over the latest winner per key.  A lower ``src_ord``
    arriving later therefore corrects the totals.
    ``continente, anio, total_aerea, total_maritima, records``.
    """
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)
    s = stream_feed(spark, source_dir, files_per_trigger).filter(record_outcome().isNull())
    winners = s.groupBy(*FEED_KEY).agg(F.min(F.struct("src_ord", "aerea", "maritima")).alias("w"))
    _run(winners.writeStream.outputMode("update").foreachBatch(_epoch_writer(f"{out_dir}/changes")),
         f"{out_dir}/_checkpoint")
    return totals_from_changes(spark, f"{out_dir}/changes")


def totals_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    ch = _read_or_empty(spark, folder, "continente string, region string, pais string, anio long, "
                        "w struct<src_ord:long,aerea:int,maritima:int>, epoch long")
    current = ch.groupBy(*FEED_KEY).agg(F.min("w").alias("w"))
    return current.groupBy("continente", "anio").agg(
        F.sum("w.aerea").cast("long").alias("total_aerea"),
        F.sum("w.maritima").cast("long").alias("total_maritima"),
        F.count(F.lit(1)).alias("records"))


def late_row_quarantine(spark: SparkSession, source_dir: str, out_dir: str,
                        delay_seconds: int = 3600, files_per_trigger: int | None = None) -> DataFrame:
    """Diverts records that arrive behind a send-time watermark into a
    quarantine instead of the live totals.

    The watermark of a record is the latest ``sent_at`` among records that
    arrived before it (earlier micro-batches, and lower ``src_ord`` in its
    own batch) minus ``delay_seconds``.  Redelivered copies count once.  Each
    epoch writes its late records whole, the totals that its live records
    add (see :func:`live_totals`), and its send-time high-water mark, which
    the next epoch reads back.  Returns the quarantine: the feed columns and
    ``watermark``.
    """
    marks = f"{out_dir}/_marks"
    delay = F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")

    def route(batch: DataFrame, epoch: int):
        with staging_scope(batch.sparkSession):
            divert(first_arrivals(batch, epoch, f"{out_dir}/_seen"), epoch)

    def divert(recs: DataFrame, epoch: int):
        prev = _read_or_empty(recs.sparkSession, marks, "epoch long, mark timestamp")
        if "epoch" in prev.columns:
            prev = prev.filter(F.col("epoch") < epoch)
        carried = prev.agg(F.max("mark").alias("carried"))
        routed = (high_water_marks(recs).crossJoin(carried)
                  .withColumn("watermark", F.greatest("high_water", "carried") - delay)
                  .withColumn("late", F.coalesce(F.col("sent_at") < F.col("watermark"), F.lit(False))))
        (routed.filter("late").select(*recs.columns, "watermark")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/epoch={epoch}"))
        (routed.filter(~F.col("late") & record_outcome().isNull()).groupBy("continente", "anio")
         .agg(F.sum(F.col("aerea").cast("long")).alias("aerea"), F.sum(F.col("maritima").cast("long")).alias("maritima"),
              F.count(F.lit(1)).alias("records"))
         .write.mode("overwrite").parquet(f"{out_dir}/live/epoch={epoch}"))
        (recs.agg(F.max("sent_at").alias("m")).crossJoin(carried)
         .select(F.greatest("m", "carried").alias("mark"))
         .write.mode("overwrite").parquet(f"{marks}/epoch={epoch}"))

    _run(stream_feed(spark, source_dir, files_per_trigger).writeStream.foreachBatch(route), f"{out_dir}/_checkpoint")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARRIVAL_FEED.fields)
    out = _read_or_empty(spark, f"{out_dir}/quarantine", fields + ", watermark timestamp")
    return out.drop("epoch") if "epoch" in out.columns else out


def live_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals of the records that :func:`late_row_quarantine` let through and
    that pass the record checks: ``continente, anio, total_aerea,
    total_maritima, records``."""
    added = _read_or_empty(spark, f"{out_dir}/live",
                           "continente string, anio long, aerea long, maritima long, records long")
    return added.groupBy("continente", "anio").agg(
        F.sum("aerea").alias("total_aerea"), F.sum("maritima").alias("total_maritima"),
        F.sum("records").alias("records"))


# --- reference SQL (DuckDB) of the final results, over the feed as a view ---

DISTINCT_RECORDS_SQL = """
SELECT src_ord, ANY_VALUE(pais) AS pais, ANY_VALUE(total) AS total, ANY_VALUE(aerea) AS aerea,
       ANY_VALUE(maritima) AS maritima, ANY_VALUE(region) AS region, ANY_VALUE(continente) AS continente,
       ANY_VALUE(anio) AS anio, ANY_VALUE(sent_at) AS sent_at
FROM arrival_feed GROUP BY src_ord
"""

HOURLY_OUTCOME_COUNTS_SQL = f"""
SELECT date_trunc('hour', sent_at) AS window_start,
       CASE WHEN aerea < 0 OR maritima < 0 THEN 'negative_count'
            WHEN CAST(aerea AS BIGINT) + maritima > 2147483647 THEN 'total_overflow'
            WHEN anio <= 0 THEN 'nonpositive_year'
            WHEN anio < 1903 AND aerea <> 0 THEN 'air_before_1903'
            WHEN continente IS NULL OR region IS NULL OR pais IS NULL OR anio IS NULL
                 OR aerea IS NULL OR maritima IS NULL THEN 'null_value'
            ELSE 'valid' END AS outcome,
       CAST(COUNT(*) AS BIGINT) AS records
FROM ({DISTINCT_RECORDS_SQL}) r GROUP BY ALL
"""


def _continent_year_totals_sql() -> str:
    from arribo.operators.dimensions import PASSING_FEED_SQL
    return f"""
WITH v AS ({PASSING_FEED_SQL}),
w AS (SELECT continente, region, pais, anio, arg_min(aerea, src_ord) AS aerea,
             arg_min(maritima, src_ord) AS maritima FROM v GROUP BY ALL)
SELECT continente, anio, CAST(SUM(aerea) AS BIGINT) AS total_aerea,
       CAST(SUM(maritima) AS BIGINT) AS total_maritima, CAST(COUNT(*) AS BIGINT) AS records
FROM w GROUP BY continente, anio
"""


CONTINENT_YEAR_TOTALS_SQL = _continent_year_totals_sql()

"""Streaming jobs over a folder that receives feed files one by one."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from arribo.operators import load
from arribo.plans import streams
from arribo.schema import ARRIVAL_FEED
from arribo.sources.warehouse import empty_star
from arribo.streaming import feed_stream
from arribo.streaming.flat_load_stream import stream_flat_load, stream_star, streamed_facts

T0 = datetime(2026, 1, 5, 10, 0, 0)

# Made-up feed records for the tests, in three arrivals of files.  Record 2 is redelivered in the second file,
# record 3 (lower src_ord for the key of record 5) arrives after it, record
# 8 was sent two hours before records that arrived ahead of it, and record
# 9 fails a record check.
FILES = [
    [(1, "Chile", 5, 2, 3, "Sur", "America", 2000, T0),
     (2, "Peru", 2, 1, 1, "Sur", "America", 2000, T0 + timedelta(minutes=10)),
     (5, "Peru", 9, 4, 5, "Sur", "America", 2001, T0 + timedelta(minutes=20))],
    [(2, "Peru", 2, 1, 1, "Sur", "America", 2000, T0 + timedelta(minutes=10)),
     (3, "Peru", 7, 3, 4, "Sur", "America", 2001, T0 + timedelta(hours=3)),
     (4, "Italia", 1, 0, 1, "Norte", "Europa", 1900, T0 + timedelta(hours=3, minutes=5))],
    [(8, "Italia", 2, 2, 0, "Norte", "Europa", 2002, T0 + timedelta(minutes=30)),
     (9, "Italia", 2, -2, 0, "Norte", "Europa", 2003, T0 + timedelta(hours=4))],
]


@pytest.fixture
def source(spark, out_dir):
    src = out_dir + "/landing"
    for rows in FILES:
        spark.createDataFrame(rows, ARRIVAL_FEED).coalesce(1).write.mode("append").parquet(src)
    return src


def _all_rows():
    return [r for f in FILES for r in f]


def test_dedup_passes_each_record_once_and_resumes(spark, source, out_dir):
    out = feed_stream.dedup_stream(spark, source, out_dir + "/dedup", files_per_trigger=1)
    assert sorted(r["src_ord"] for r in out.collect()) == [1, 2, 3, 4, 5, 8, 9]
    again = feed_stream.dedup_stream(spark, source, out_dir + "/dedup", files_per_trigger=1)
    assert again.count() == 7


def test_continent_year_totals_take_the_lowest_record(spark, source, out_dir):
    out = feed_stream.continent_year_totals_stream(spark, source, out_dir + "/totals", 1)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("America", 2000, 3, 4, 2), ("America", 2001, 3, 4, 1),
                   ("Europa", 1900, 0, 1, 1), ("Europa", 2002, 2, 0, 1)]


def test_hourly_counts_cover_each_record_once(spark, source, out_dir):
    out = feed_stream.outcome_counts_hourly(spark, source, out_dir + "/hourly", 1)
    got = {(r["window_start"].hour, r["outcome"]): r["records"] for r in out.collect()}
    assert got == {(10, "valid"): 4, (13, "valid"): 2, (14, "negative_count"): 1}


def test_late_rows_go_to_quarantine_whole(spark, source, out_dir):
    late = feed_stream.late_row_quarantine(spark, source, out_dir + "/late", 3600, 1)
    row, = late.drop("watermark").collect()
    assert tuple(row) == FILES[2][0]
    totals = sorted(tuple(r) for r in feed_stream.live_totals(spark, out_dir + "/late").collect())
    assert totals == [("America", 2000, 3, 4, 2), ("America", 2001, 7, 9, 2), ("Europa", 1900, 0, 1, 1)]


def test_stream_load_equals_batch_load(spark, source, out_dir):
    base = empty_star(spark)
    got = stream_flat_load(base, source, out_dir + "/sload", files_per_trigger=1)
    feed = spark.createDataFrame(_all_rows(), ARRIVAL_FEED)
    res = load.load_flat(base, feed, out_dir + "/bload")
    acc = {r["src_ord"] for r in res.outcomes.filter("outcome = 'accepted'").collect()}
    assert sorted(r["src_ord"] for r in got.collect()) == sorted(acc)
    again = stream_flat_load(base, source, out_dir + "/sload", files_per_trigger=1)
    assert again.count() == len(acc)


def test_stream_quarantine_equals_batch_quarantine(spark, out_dir):
    """With a displaced winner, a winner's copy that arrives later, and a loser sent three times."""
    record = lambda k, air: (k, "Peru", air, air, 0, "Sur", "America", 2000, T0 + timedelta(minutes=k))
    files = [[record(5, 1), record(9, 2), record(9, 2), record(9, 2)], [record(5, 1), record(3, 4)],
             [record(3, 4), record(7, 6)]]
    for rows in files:
        spark.createDataFrame(rows, ARRIVAL_FEED).coalesce(1).write.mode("append").parquet(out_dir + "/in")
    base = empty_star(spark)
    facts = stream_flat_load(base, out_dir + "/in", out_dir + "/stream", files_per_trigger=1)
    feed = spark.createDataFrame([r for rows in files for r in rows], ARRIVAL_FEED)
    batch = load.load_flat(base, feed, out_dir + "/batch")
    assert [(r.src_ord, r.aerea) for r in facts.collect()] == [(3, 4)]
    order = lambda df: sorted((r.src_ord, r.aerea, r.outcome) for r in df.collect())
    assert order(spark.read.parquet(out_dir + "/stream/quarantine")) == order(batch.quarantine)


def test_stream_stores_fact_rows_and_leaves_stored_facts(spark, out_dir):
    """Records of a stored fact stay duplicates; a displaced fact is replaced; values keep their nulls."""
    record = lambda k, pais, air, total=None: (k, pais, total, air, 0, "Sur", "America", 2000, T0 + timedelta(microseconds=k))
    base = load.load_flat(empty_star(spark), spark.createDataFrame([record(1, "Chile", 1)], ARRIVAL_FEED), out_dir + "/base").star
    files = [[record(9, "Chile", 2), record(8, "Peru", 3), (7, None, None, None, 1, None, None, None, T0)],
             [record(6, "Chile", 4), record(5, "Peru", 5)]]
    for rows in files:
        spark.createDataFrame(rows, ARRIVAL_FEED).coalesce(1).write.mode("append").parquet(out_dir + "/in")
    found = stream_flat_load(base, out_dir + "/in", out_dir + "/stream", files_per_trigger=1)
    assert [(r.pais, r.src_ord, r.aerea) for r in found.collect()] == [("Peru", 5, 5)]
    assert streamed_facts(spark, out_dir + "/stream").count() == 1
    assert spark.read.parquet(out_dir + "/stream/facts").count() == 2
    star = stream_star(base, out_dir + "/stream")
    assert sorted(r.aerea for r in star.facts.collect()) == [1, 5]
    assert (star.pais.count(), star.continente.count()) == (2, 1)
    feed = spark.createDataFrame([r for rows in files for r in rows], ARRIVAL_FEED)
    batch = load.load_flat(base, feed, out_dir + "/batch")
    columns = [*feed.columns, "outcome"]
    order = lambda df: sorted(map(str, df.select(columns).collect()))
    assert order(spark.read.parquet(out_dir + "/stream/quarantine")) == order(batch.quarantine)


def test_a_large_feed_is_streamed_in_few_steps(spark, small_dir, out_dir, monkeypatch):
    """More files make the micro-batches larger, not more frequent."""
    monkeypatch.setattr(streams, "ROWS_PER_FILE", 200)
    landing, per_step = streams.land_feed(spark, small_dir)
    files = len(spark.read.parquet(landing).inputFiles())
    feed_stream.outcome_counts_hourly(spark, landing, out_dir, per_step)
    steps = spark.read.parquet(out_dir + "/snapshots").select("epoch").distinct().count()
    assert files > 2 * streams.STEPS
    assert 1 < steps <= streams.STEPS


@pytest.mark.parametrize("job", [feed_stream.dedup_stream, feed_stream.outcome_counts_hourly, feed_stream.late_row_quarantine])
def test_copies_are_recognised_without_streaming_state(spark, source, out_dir, job):
    """Each micro-batch looks up its own range of earlier records, so no state of all records is carried along."""
    job(spark, source, out_dir, files_per_trigger=1)
    checkpoint = Path(out_dir.removeprefix("file:")) / "_checkpoint"
    assert (checkpoint / "commits").is_dir() and not (checkpoint / "state").exists()

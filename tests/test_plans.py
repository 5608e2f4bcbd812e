"""Plan shapes and properties that matter at scale."""

import random

from pyspark.sql import functions as F

from arribo.operators import analytics, dimensions, feed_audit, load, report
from arribo.plans.batches import kth_smallest
from arribo.sources.feed import read_feed
from arribo.sources.warehouse import star_from_tables, write_star


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python(spark, small_dir):
    star = star_from_tables(spark, small_dir)
    feed = read_feed(spark, f"{small_dir}/arrival_feed.parquet")
    for df in (report.consolidated_report(star, 40), report.continent_year_summary(star),
               load.judge_records(star, feed), dimensions.flat_view(star),
               analytics.top_countries_per_continent_year(star)):
        p = _plan(df)
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_top_k_limits_groups_before_the_shuffle(spark, small_dir):
    df = analytics.top_countries_per_continent_year(star_from_tables(spark, small_dir), 3)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "WindowGroupLimit" in _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_one_year_read_touches_only_that_year(spark, small_dir, out_dir):
    written = write_star(star_from_tables(spark, small_dir), out_dir + "/star")
    one = written.facts.filter(F.col("anio") == 2001)
    scan = [line for line in _plan(one).splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(anio" in scan and "= 2001)]" in scan
    assert one.count() == star_from_tables(spark, small_dir).facts.filter("anio = 2001").count()


def test_year_window_filter_reaches_the_scan(spark, small_dir, out_dir):
    written = write_star(star_from_tables(spark, small_dir), out_dir + "/star")
    p = _plan(report.first_years(written, 40))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(anio" in scan and "< 1910)]" in scan


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(i * 7919 % 100003, f"m{i}") for i in range(1, 400)]
    base = spark.createDataFrame(rows, "first_ord long, name string")
    a = dimensions.assign_ids(base, "first_ord", 10, bucket_width=1000)
    b = dimensions.assign_ids(base.repartition(13), "first_ord", 10, bucket_width=1000)
    got_a = sorted((r["name"], r["id"]) for r in a.collect())
    got_b = sorted((r["name"], r["id"]) for r in b.collect())
    want = sorted((n, 11 + i) for i, (_, n) in enumerate(sorted(rows)))
    assert got_a == got_b == want


def test_kth_smallest_is_exact(spark):
    vals = random.Random(7).sample(range(-50_000, 1_000_000), 5_001)
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    s = sorted(vals)
    for k in (1, 2, 2_500, 2_501, 5_001):
        assert kth_smallest(df, "v", k, buckets=16) == s[k - 1]


def test_high_water_marks_match_a_running_maximum(spark, small_dir):
    feed = read_feed(spark, f"{small_dir}/arrival_feed.parquet")
    recs = feed.select("src_ord", "sent_at").distinct()
    got = {r["src_ord"]: r["high_water"]
           for r in feed_audit.high_water_marks(recs, bucket_width=97).collect()}
    best, want = None, {}
    for r in sorted(recs.collect(), key=lambda r: r["src_ord"]):
        want[r["src_ord"]] = best
        best = r["sent_at"] if best is None else max(best, r["sent_at"])
    assert got == want


def test_hot_copies_are_expanded_in_chunks(spark):
    from arribo.operators.load import expand_copies
    df = spark.createDataFrame([(1, 1), (2, 3), (3, 10)], "src_ord long, copies long")
    got = sorted((r["src_ord"], r["_copy"]) for r in expand_copies(df, per_task=4).collect())
    want = [(s, k) for s, n in [(1, 1), (2, 3), (3, 10)] for k in range(1, n + 1)]
    assert got == sorted(want)
    got2 = sorted((r["src_ord"], r["_copy"]) for r in expand_copies(df, first=2, per_task=4).collect())
    assert got2 == sorted((s, k) for s, k in want if k >= 2)

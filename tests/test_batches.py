"""Chunked loads that can stop anywhere and resume."""

import pytest
from pyspark.sql import functions as F

from arribo.operators import load
from arribo.plans.batches import MAX_CHUNKS, chunk_size_for, resumable_load
from arribo.sources.feed import read_feed
from arribo.sources.warehouse import star_from_tables


class Stop(Exception):
    pass


def test_resume_after_a_stop_equals_one_load(spark, small_dir, out_dir):
    star = star_from_tables(spark, small_dir)
    feed = read_feed(spark, f"{small_dir}/arrival_feed.parquet")
    one = load.load_flat(star, feed, out_dir + "/one").outcomes
    want = sorted(tuple(r) for r in one.select("src_ord", "outcome", "idpais").collect())

    def stop_at_second(chunk):
        if chunk == 1:
            raise Stop()

    with pytest.raises(Stop):
        resumable_load(star, feed, out_dir + "/chunks", chunk_size=1000, before_commit=stop_at_second)
    got = resumable_load(star, feed, out_dir + "/chunks", chunk_size=1000)
    assert sorted(tuple(r) for r in got.collect()) == want
    commits = spark.read.parquet(out_dir + "/chunks/_commits")
    assert commits.count() == commits.select("chunk").distinct().count()


def test_a_large_feed_takes_few_chunks(spark):
    """Each chunk is a whole load, so their number must not follow the feed's size."""
    feed = spark.range(1, 3_000_000).withColumnRenamed("id", "src_ord")
    size = max(100_000, chunk_size_for(feed, MAX_CHUNKS))
    assert feed.select(F.floor(F.col("src_ord") / size)).distinct().count() <= 12

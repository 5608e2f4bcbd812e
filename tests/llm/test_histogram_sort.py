"""Shards of equal bytes, with a group of copies that holds a third of all rows."""

from collections import defaultdict

import pytest

from arribo.llm import histogram_sort

SCHEMA = "doc_id long, size long, body string, slot string"


def sharded(spark, rows, shards):
    docs = spark.createDataFrame(rows, SCHEMA)
    out = histogram_sort.shard(docs, shards, "size", "body")
    assert out.columns == ["doc_id", "size", "body", "shard", "slot"]
    return out.collect()


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_are_equal_and_gapless(spark, shards):
    rows = [(k, 10 + k % 50, "same" if k % 3 == 0 else f"text {k}", "x") for k in range(3000)]
    found = sharded(spark, rows, shards)
    assert sorted(r.doc_id for r in found) == list(range(3000))
    size, slots = defaultdict(int), defaultdict(list)
    for r in found:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    mean = sum(size.values()) / shards
    assert sorted(size) == list(range(shards))
    assert all(abs(s - mean) <= 0.01 * mean + 60 for s in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_stay_together(spark):
    found = sharded(spark, [(k, 10 + k % 50, f"text {k // 4}", "x") for k in range(8000)], 5)
    shards = defaultdict(set)
    for r in found:
        shards[r.body].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_repeated_and_null_rows(spark):
    rows = [(None, None, None, None)] * 20 + [(1, 5, "a", None)] * 20
    found = sharded(spark, rows, 4)
    assert len(found) == 40
    assert {r.shard for r in found if r.doc_id} == {0, 1, 2, 3}


def test_fewer_rows_than_shards(spark):
    assert len(sharded(spark, [(1, 5, "a", None), (2, 7, "b", None)], 24)) == 2
    assert sharded(spark, [], 24) == []

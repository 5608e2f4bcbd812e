"""Suffix search against a brute-force comparison of all windows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from arribo.llm import suffix_search
from arribo.llm.suffix_search import sort_suffixes, words_hit

DOCS = "doc_id long, text string, found string"


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def brute_force(text, items):
    """Words, hit words, and the ids of items with an occurring window."""
    body, hit, found = words(text), set(), set()
    for item_id, item in items:
        wanted = words(item)
        size = min(len(wanted), suffix_search.WINDOW)
        for k in range(len(wanted) - size + 1 if size else 0):
            for at in range(len(body) - size + 1):
                if body[at:at + size] == wanted[k:k + size]:
                    hit.update(range(at, at + size))
                    found.add(item_id or "")
    return len(body), len(hit), sorted(found)


def prose(seed, n):
    return " ".join(random.Random(seed).choices(["Ab", "ba", "é1", "cc", "dd-ee", "F"], k=n))


@pytest.fixture(scope="module")
def items():
    return [("7", prose(1, 40)), ("12", prose(2, 25)), ("12", prose(3, 12)), ("3", "ab ba cc"), ("9", "Zz9"),
            ("5", None), ("6", "... !"), (None, prose(4, 11)), ("8", prose(1, 40))]


@pytest.fixture(scope="module")
def texts():
    rows = [prose(k, 120) for k in range(20, 30)]
    rows += [prose(k, 5) + ", " + prose(1, 40).upper()[:60] + " x " + prose(2, 25) for k in range(5)]
    rows += ["zz9", "zz9 zz9", "zz99", "", None, "!!", prose(4, 11), prose(1, 40), prose(60, 2000) + prose(2, 25)]
    return rows


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_equals_brute_force(spark, texts, items, block_bytes):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    result = suffix_search.search(docs, benchmark, block_bytes=block_bytes)
    rows = (docs.select("doc_id", result.alias("r"))
            .select("doc_id", "r", words_hit(F.col("r.spans")).alias("n_hit")).orderBy("doc_id").collect())
    for row, text in zip(rows, texts):
        found = sorted({m.item_id for m in row.r.matches})
        assert (row.r.n_words, row.n_hit, found) == brute_force(text, items)
        for match in row.r.matches:
            wanted = next(w for i, t in items if (i or "") == match.item_id
                          for w in [words(t)[match.item_word:match.item_word + match.n_words]]
                          if w == words(text)[match.doc_word:match.doc_word + match.n_words])
            assert len(wanted) == match.n_words


def test_longest_match_is_reported(spark):
    docs = spark.createDataFrame([(1, "x " + " ".join(f"w{k}" for k in range(5, 28)) + " y", "")], DOCS)
    benchmark = spark.createDataFrame([("1", " ".join(f"w{k}" for k in range(40)))], "item_id string, text string")
    match, = docs.select(suffix_search.search(docs, benchmark).alias("r")).first().r.matches
    assert (match.item_word, match.doc_word, match.n_words) == (5, 1, 23)


def test_decontamination_keeps_clean_rows_whole(spark, texts, items):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    kept = suffix_search.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, t in enumerate(texts) if not brute_force(t, items)[1]}


def test_empty_tables(spark, texts, items):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    none = spark.createDataFrame([], "item_id string, text string")
    assert suffix_search.decontaminate(docs, none).count() == len(texts)
    assert suffix_search.decontaminate(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("n", [1, 2, 50, 3000])
def test_suffix_order(n):
    body = np.random.default_rng(n).integers(1, 4, n).astype(np.uint64)
    order, distinct = sort_suffixes(body, n)
    suffixes = [tuple(body[k:]) for k in range(n)]
    assert [*order] == sorted(range(n), key=suffixes.__getitem__)
    assert [*distinct] == sorted({*body})

"""Near-duplicate classes against a brute-force comparison of all pairs."""

import itertools
import random

import numpy as np
import pytest

from arribo.llm import near_duplicates
from arribo.llm.near_duplicates import prob_min_hash

SCHEMA = "doc_id long, text string, bands string, kept int"


def text(seed, words=200):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(words))


def edited(base, seed, changes):
    draw, words = random.Random(seed), base.split()
    for at in draw.sample(range(len(words)), changes):
        words[at] = f"new{seed}{at}"
    return " ".join(words)


def shingles(body):
    words = body.split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}


def brute_force(texts):
    """Class of each text by the exact similarity of all pairs; wordless texts stand alone."""
    owner = list(range(len(texts)))

    def root(k):
        while owner[k] != k:
            k = owner[k]
        return k

    sets = [shingles(t) if t and t.split() else None for t in texts]
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            owner[high] = low
    return [root(k) for k in range(len(texts))]


@pytest.fixture(scope="module")
def texts():
    hub = text(1)
    rows = [hub, *(edited(hub, k, 3) for k in range(30))]
    rows += [x for k in range(10, 20) for x in (text(k), edited(text(k), k, 2))]
    rows += [text(k) for k in range(100, 140)]
    rows += ["one two", "one two", "one  two", "one three", "", "", None, None, " \n", text(500, 30_000)]
    return rows


def test_classes_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)
    found = near_duplicates.label(docs).orderBy("doc_id").collect()
    assert [r.class_id for r in found] == brute_force(texts)
    assert sorted(r.class_id for r in found if r.kept) == sorted(set(brute_force(texts)))
    assert all(r.class_size == sum(x.class_id == r.class_id for x in found) for r in found)


def test_near_copies_among_texts_that_share_a_passage(spark):
    passage = text(1, 164)
    rows = [f"{passage} {text(1000 + k, 6)} {text(10_000 + 2 * k + side, 18)}" for k in range(300) for side in (0, 1)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(rows)], SCHEMA)
    found = near_duplicates.label(docs).orderBy("doc_id").collect()
    assert [r.class_id for r in found] == brute_force(rows) == [k - k % 2 for k in range(600)]


def test_similar_sets_share_a_rare_key():
    draw = np.random.default_rng(0)
    loads = draw.integers(2, 9, 64)
    for size in (1, 2, 5, 40, 300):
        for _ in range(60):
            base = np.unique(draw.integers(0, 1 << 62, size, dtype=np.uint64))
            drop, add = draw.integers(0, len(base) // 5 + 1), draw.integers(0, len(base) // 5 + 1)
            other = np.unique(np.concatenate((base[drop:], draw.integers(0, 1 << 62, add, dtype=np.uint64))))
            common = len(np.intersect1d(base, other))
            if common >= 0.8 * (len(base) + len(other) - common):
                small, large = sorted((base, other), key=len)
                (a, is_small, _), (b, is_other, _) = (near_duplicates.rare_keys(x, loads, 0.8) for x in (small, large))
                assert np.intersect1d(a[is_small], b[~is_other]).size


def test_one_row_of_each_class_stays(spark, texts):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(brute_force(texts)))


def test_repeated_rows_and_null_ids(spark):
    same = text(3)
    rows = [(1, same, "x", 1)] * 3 + [(None, same, None, None), (None, text(4), None, None), (None, None, None, None)]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(kept) == 3
    assert {r.text for r in kept} == {same, text(4), None}
    labelled = near_duplicates.label(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (len(labelled), sum(r.kept for r in labelled)) == (6, 3)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.label(docs).count() == 0
    assert near_duplicates.keep_one(docs).count() == 0


def test_registers_agree_with_probability_jaccard():
    draw = np.random.default_rng(0)
    left = {int(k): draw.uniform(1, 3) for k in range(300)}
    right = {int(k): draw.uniform(1, 3) for k in range(60, 360)}
    shared = sum(1 / sum(max(left.get(j, 0) / left[i], right.get(j, 0) / right[i]) for j in {*left, *right})
                 for i in {*left} & {*right})
    rows = [(row, k, w) for row, weights in enumerate((left, right)) for k, w in weights.items()]
    row, element, weight = map(np.array, zip(*rows))
    held = prob_min_hash(row, element.astype(np.uint64), weight, 2, registers=20_000)
    assert abs((held[0] == held[1]).mean() - shared) < 0.02

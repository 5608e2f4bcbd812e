"""Spelling variants of random and odd words against a plain Python version."""

import random

from arribo.llm import spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_groups(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in close.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    out = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(close[w]), counts.get(form.get(w))))
    return sorted(out)


def test_groups_equal_plain_version(spark):
    chance = random.Random(3)
    counts = {"".join(chance.choice("abé") for _ in range(chance.randint(4, 8))): chance.choice([1, 2, 3, 5, 7, 20])
              for _ in range(900)}
    # A chain of forms, letters of any alphabet, and words of every length around the least.
    counts |= {"colour": 100, "color": 40, "colr": 9, "coloor": 3, "kolour": 4, "kolouur": 3, "слово": 9, "слава": 3,
               "слова": 4, "𐐀bcde": 9, "𐐁bcde": 3, "y" * 3000: 3, "y" * 2999: 8}
    words = spark.createDataFrame([(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)],
                                  "word string, n int")
    assert sorted(map(tuple, spelling_variants.group(words).collect())) == plain_groups(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été à l'École, NAÏVE x2y"), (2, None), (3, ""), (4, "...")], "id int, text string")
    got = [tuple(r) for r in spelling_variants.words_of(docs, "id").collect()]
    assert got == [(1, w) for w in ("Été", "à", "l", "École", "naÏve", "x", "y")]


def test_no_words(spark):
    assert spelling_variants.group(spark.createDataFrame([], "word string")).count() == 0

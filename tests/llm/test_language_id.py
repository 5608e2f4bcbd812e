"""Language identification on small made-up texts."""

import random

import pytest

from arribo.llm import language_id

# Made-up words of two languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ta", "ru"], "bb": ["sch", "ein", "ung", "ver", "ich"]}


def sentence(lang, seed, words=30):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(sentence(lang, seed), lang) for lang in SYLLABLES for seed in range(40)]
    rows += [(None, "aa"), ("", "bb"), ("123 456", "digits"), (sentence("aa", 99), None)]
    return language_id.fit(spark.createDataFrame(rows, "text string, lang string"))


def predicted(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "score int, text string")
    found = docs.select("score", language_id.predict(docs, model).alias("found"))
    return [(r.found.lang, r.found.score) for r in found.orderBy("score").collect()]


def test_held_out_accuracy(spark, model):
    texts = [(lang, sentence(lang, seed, 8)) for lang in SYLLABLES for seed in range(1000, 1100)]
    found = predicted(spark, model, [t for _, t in texts])
    right = sum(lang == want for (want, _), (lang, _) in zip(texts, found))
    assert right >= 0.98 * len(texts)
    assert all(0 <= score <= 1 for _, score in found)


def test_texts_without_letters_are_unknown(spark, model):
    found = predicted(spark, model, [None, "", " \n", "12 3.4 !", "__"])
    assert found == [("und", 0.0)] * 5


def test_signs_are_no_letters(spark, model):
    docs = spark.createDataFrame([("½ ² ①",), ("½ a",)], "text string")
    assert [r.l.lang == "und" for r in docs.select(language_id.predict(docs, model).alias("l")).collect()] == [True, False]


def test_labels_without_letters_teach_nothing(model):
    assert model.languages == ["aa", "bb"]


def test_long_text_beside_others(spark, model):
    texts = [sentence("bb", 7), sentence("aa", 8, 200_000), "", sentence("bb", 9)]
    assert [lang for lang, _ in predicted(spark, model, texts)] == ["bb", "aa", "und", "bb"]


def test_without_labelled_rows_all_is_unknown(spark):
    empty = spark.createDataFrame([("abc", None)], "text string, lang string")
    model = language_id.fit(empty)
    assert predicted(spark, model, ["abc", None]) == [("und", 0.0)] * 2


def test_a_bounded_sample_is_enough(spark):
    rows = [(sentence(lang, seed), lang) for lang in SYLLABLES for seed in range(200)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.fit(docs, max_rows=100)
    found = predicted(spark, model, [sentence("aa", 5000), sentence("bb", 5000)])
    assert [lang for lang, _ in found] == ["aa", "bb"]


def test_every_labelled_text_teaches(spark):
    """Languages with a single text each, among very many texts of another one."""
    rare = "CASE WHEN id < 40 THEN concat('rare', id) ELSE 'common' END AS lang"
    model = language_id.fit(spark.range(300_000).selectExpr("concat('word ', id) AS text", rare))
    assert len(model.languages) == 41

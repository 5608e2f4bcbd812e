"""Quality rules for texts: repetition counts and distribution divergence.

Two histograms of each whole text, one over character classes and one over
common function words and all others, are compared with references by Jensen-Shannon
distance.  The references are the summed histograms of all texts of a language
that pass the base rules, plus one over all languages; a text is held against
the nearest of them, so a wrong language label costs nothing.  A reference must
rest on enough texts and hold common words, so a few texts of another language,
or junk, make none.  A histogram with too few entries says little and isn't judged.

Everything is DataFrame expressions.  Texts are read once: what they count is
staged as a small table, from which references and verdicts follow.

Defined cases: null and empty texts have no words, so all counts are 0 and they
fail the base rule on length.  Texts without a language only count towards the
overall reference.  Repeated rows are judged alike.  Further columns stay, but
one that is named like a result gives way to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arribo.session import stage

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Entries that a histogram needs to be judged.
MIN_CHARACTERS, MIN_JUDGED_WORDS = 200, 40
#: Largest Jensen-Shannon distance (0 to 1) of a text that is kept.
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.3, 0.315
#: The word distance of clean texts falls with their length: the bound is at most the first plus the second by the root of the words.
LONG_WORD_DISTANCE, SHORT_WORD_DISTANCE = 0.15, 1.3
#: Texts that a language's reference rests on, and its least share of common words.
MIN_REFERENCE_TEXTS, MIN_COMMON_SHARE = 20, 0.1
RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "common", "base_failed",
           "character_distance", "word_distance", "kept", "refs")
# Character classes, besides white space and all others.
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "lower": r"\p{Ll}", "digit": r"\p{Nd}", "symbol": r"[#*$%&|<>]",
                     "punctuation": r"[\p{P}&&[^#*%&]]"}
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = ("the of and to in is that for with was on as by it from are "
                "der die das und von zu den mit ist im ein für nicht auf eine dem "
                "le la les et des en un une du est que pour dans qui sur pas "
                "el los las y del se por con no su para al lo más como de a").split()
_SPACE = r"[\x20\x09-\x0D]+"


def _only(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that match a one-character pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, f"(?:{pattern})+", ""))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, and the histograms ``characters`` and ``common``."""
    docs = docs.drop(*(c for c in RESULTS if c != text))
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    first = docs.select(
        "*", F.array_remove(F.split(body, _SPACE), "").alias("__words"),
        F.transform(lines, lambda x: F.xxhash64(x)).alias("__lines"),
        F.length(body).alias("__chars"), F.length(F.regexp_replace(body, _SPACE, "")).alias("word_chars"),
        F.array(*(_only(body, p) for p in CHARACTER_CLASSES.values())).alias("__classes"))
    second = first.select(
        "*", F.transform("__words", lambda w: F.xxhash64(w)).alias("__hashes"),
        F.filter("__words", lambda w: w.isin(COMMON_WORDS)).alias("__common"))
    third = second.select("*", F.when(F.size("__hashes") >= REPEAT_WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("__hashes") - (REPEAT_WINDOW - 1), F.lit(1))),
        lambda k: F.xxhash64(F.slice("__hashes", k, REPEAT_WINDOW)))).alias("__windows"))
    fourth = third.select("*", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), F.array_sort(
        F.transform("__windows", lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))).alias("__sorted"))
    near = lambda k: F.get(F.col("__sorted"), k)["hash"]
    again = F.filter("__sorted", lambda w, k: w["hash"].eqNullSafe(near(k - 1)) | w["hash"].eqNullSafe(near(k + 1)))
    # Windows may overlap, so each adds only the words beyond the last one's end.
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    covered = F.aggregate(
        F.array_sort(F.transform(again, lambda w: w["at"])), start,
        lambda s, at: F.struct((s["n"] + at + REPEAT_WINDOW - F.greatest(at, s["reach"])).alias("n"),
                               (at + REPEAT_WINDOW).alias("reach")), lambda s: s["n"])
    long = lambda c: c.cast("long")
    return fourth.select(
        *docs.columns, long(F.size("__words")).alias("n_words"), long(F.col("word_chars")).alias("word_chars"),
        long(F.col("__classes")[3]).alias("n_symbols"),
        long(F.size("__lines") - F.size(F.array_distinct("__lines"))).alias("n_dup_lines"),
        long(F.coalesce(covered, F.lit(0))).alias("n_repeat_words"),
        F.concat("__classes", F.array(
            F.col("__chars") - F.col("word_chars"),
            F.col("word_chars") - F.aggregate("__classes", F.lit(0), lambda a, b: a + b))).alias("characters"),
        F.concat(F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda c: F.size(F.filter("__common", lambda w: w == c))),
                 F.array(F.size("__words") - F.size("__common"))).alias("common"))


def _shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0).cast("double"), lambda a, b: a + b)
    return F.transform(F.array(F.struct(histogram.alias("h"), total.alias("n"))),
                       lambda x: F.transform(x["h"], lambda v: v / F.greatest(x["n"], F.lit(1))))[0]


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of equal length, given as shares: 0 (equal) to 1."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    both = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def references(measured: DataFrame, lang: str = "lang") -> DataFrame:
    """One row: ``refs``, the shares of both histograms per language and over all texts."""
    classes, words = len(CHARACTER_CLASSES) + 2, len(COMMON_WORDS) + 1
    summed = measured.where("NOT base_failed").rollup(lang).agg(
        F.array(*(F.sum(F.col("characters")[k]) for k in range(classes))).alias("c"),
        F.array(*(F.sum(F.col("common")[k]) for k in range(words))).alias("w"), F.count("*").alias("texts"))
    others = F.col("w")[words - 1] / F.aggregate("w", F.lit(0).cast("long"), lambda a, b: a + b)
    return summed.where((F.col("texts") >= MIN_REFERENCE_TEXTS) & (others <= 1 - MIN_COMMON_SHARE)).agg(F.collect_list(
        F.struct(_shares(F.col("c")).alias("characters"), _shares(F.col("w")).alias("common"))).alias("refs"))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without the text, with its counts, ``base_failed``, both distances and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    if lang in RESULTS:
        docs, lang = docs.withColumnRenamed(lang, "__lang"), "__lang"
    measured = stage(measure(docs, text).drop(text).withColumn("base_failed", failed), "measured")
    nearest = lambda own, name: F.array_min(F.transform(
        "refs", lambda r: jensen_shannon(_shares(F.col(own)), r[name])))
    characters = F.aggregate("characters", F.lit(0).cast("long"), lambda a, b: a + b)
    most_words = F.least(F.lit(MAX_WORD_DISTANCE), LONG_WORD_DISTANCE + SHORT_WORD_DISTANCE / F.sqrt("n_words"))
    # The references are one row with an entry per language.
    return (measured.crossJoin(F.broadcast(references(measured, lang)))
            .withColumn("character_distance", nearest("characters", "characters"))
            .withColumn("word_distance", nearest("common", "common")).drop("refs")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(
                (characters >= MIN_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)
                | (F.col("n_words") >= MIN_JUDGED_WORDS) & (F.col("word_distance") > most_words), F.lit(False)))
            .drop("characters", "common", "__lang"))

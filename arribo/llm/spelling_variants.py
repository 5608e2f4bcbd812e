"""Groups spelling variants: words that differ by one letter from a more usual one.

A word's letters form a multiset, seen as a binary vector with one place for
each letter and occurrence.  One inserted, deleted or replaced letter changes
at most two places.  If the places are dealt into three parts, two changes
leave at least one part as it is; so each word gets one exact signature for
each part, and words that may be near meet in an equi-join on signatures.
The edit distance then decides.

Many words share most of their letters, so a signature also holds two thirds
of the word: one letter's change lies in one third and leaves the others,
counted from the word's start and end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arribo.session import stage

PARTS = 3
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame, *keep: str) -> DataFrame:
    """One row ``word`` for each run of letters in ``text``, with A-Z in lower case; a null
    text has none.  The columns in ``keep`` stay."""
    rows = docs.select(*keep, F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    plain = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(F.translate("word", UPPER, LOWER))
    return rows.withColumn("word", plain)


def signatures(word: Column) -> Column:
    """Hashes of which two words share at least one if they differ by one letter.

    Each is made for a length that the shorter word of a pair may have: the
    word's own, and one less.
    """
    letters = F.array_sort(F.split(word, ""))
    parts = [F.array_join(F.filter(letters, lambda c: F.ascii(c) % PARTS == part), "") for part in range(PARTS)]
    out = []
    for shorter in (F.length(word), F.length(word) - 1):
        a, b = F.floor(shorter / 3).cast("int"), F.floor(shorter * 2 / 3).cast("int")
        kept = [F.right(word, shorter - a), F.concat(F.left(word, a), F.lit(" "), F.right(word, shorter - b)),
                F.left(word, b)]
        out += [F.xxhash64(shorter, F.lit(third), text, F.lit(part), letters_of_part)
                for third, text in enumerate(kept) for part, letters_of_part in enumerate(parts)]
    return F.array(*out)


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs ``word, near, near_n`` of the distinct words in ``counts`` (``word, n``) that differ
    by exactly one inserted, deleted or replaced code point, both ways round."""
    signed = stage(counts.select("word", "n", F.explode(F.array_distinct(signatures(F.col("word")))).alias("signature")),
                   "word_signatures")
    other = signed.select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = signed.select("signature", "word", "n").join(other, "signature").where(
        (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = stage(pairs.select("word", "n", "near", "near_n").distinct(), "near_words")
    return pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each chain of forms.  The part already followed doubles each time."""
    links = stage(forms.select("word", F.col("form").alias("root")), "form_links")
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stage(links.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "form_links")
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def group(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Finds the usual form of each word of ``words`` (one row ``word`` for each occurrence).

    Words count if they have ``least_length`` code points and occur
    ``least_count`` times; null ones don't.  Other columns are ignored.

    - ``word``, ``n``: the word and its occurrences;
    - ``form``, ``form_n``: its most frequent near word, if that occurs at least ``ratio``
      times as often, else null; of equally frequent ones the first in code-point order;
    - ``root``: the end of the chain of forms, or the word itself;
    - ``n_near``: the number of near words.
    """
    counts = stage(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= least_count), "word_counts")
    best = (near_words(counts).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    form = F.when(-F.col("best.n") >= F.col("n") * ratio, F.col("best"))
    found = stage(counts.join(best, "word", "left").withColumn("best", form).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.col("best.near").alias("form"), (-F.col("best.n")).alias("form_n")), "word_forms")
    return (found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

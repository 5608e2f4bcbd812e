"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of labelled texts per language and bucket; the table
of log probabilities (languages x buckets) is broadcast, and numpy scores whole
texts in Arrow batches.

Defined cases: a text that is null, empty or without a letter is ``und`` with
score 0.  Rows without a label, or whose label's texts hold no letter, teach
nothing.  Without any labelled row every text is ``und``.  Repeated rows count
as often as they occur.  Only the text is read for a prediction, so columns of
any other name and content may stand beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arribo.llm.words import scramble, slices
from arribo.session import stage

UNKNOWN = "und"
ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 16
SMOOTHING = 0.5
_MAYBE_LETTER = re.compile(r"[^\W\d_]")
_SLICE = 1 << 19
#: How far below the median of its language a document's fit may lie: so many times
#: the distance of the labelled texts' lowest hundredth, and this much in any case.
FIT_RANGE, LEAST_FIT_RANGE = 2.0, 1.5


def has_letter(text: str) -> bool:
    """Whether the text has a letter; signs such as ½ and ² are none."""
    return any(m[0].isalpha() for m in _MAYBE_LETTER.finditer(text))


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of each bucket per language, and of the languages."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams per order (orders x characters), and each text's bounds.

    Texts are set apart by line feeds, so no n-gram holds letters of two texts.
    """
    pad = "\n" * (max(ORDERS) - 1)
    codes = np.frombuffer((pad.join(texts) + pad).encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = np.array([len(t) for t in texts])
    start = np.cumsum(size + len(pad)) - size - len(pad)
    n = len(codes) - len(pad)
    out = np.empty((len(ORDERS), n), np.int64)
    for row, order in enumerate(ORDERS):
        total = np.full(n, order, np.uint64)
        for k in range(order):
            total = (total + codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out[row] = (scramble(total) >> np.uint64(48)).astype(np.int64) % BUCKETS
    return out, start, start + size


def _lowered(column: pa.Array) -> Iterator[list[str]]:
    for part in slices(column, _SLICE):
        yield [(t or "").lower() for t in part.to_pylist()]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang",
        max_rows: int | None = None) -> LanguageModel:
    """Learns from all rows with a label, or from some ``max_rows`` of them, chosen by a hash of the text."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    priors = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    total = sum(priors.values())
    if max_rows is not None and total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (max_rows << 20) // total)
    languages = sorted(priors)
    index = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            names, at = batch.column("lang").to_pylist(), 0
            for texts in _lowered(batch.column("text")):
                grams, start, end = _ngrams(texts)
                for text, name, a, b in zip(texts, names[at:at + len(texts)], start, end):
                    if has_letter(text):
                        counts[index[name]] += np.bincount(grams[:, a:b].ravel(), minlength=BUCKETS)
                at += len(texts)
        which, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(which, pa.int32()), pa.array(bucket, pa.int32()), pa.array(counts[which, bucket])],
            names=["lang", "bucket", "n"])

    summed = (rows.mapInArrow(count, "lang int, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(languages), BUCKETS))
    counts[summed["lang"], summed["bucket"]] = summed["n"]
    seen = counts.sum(axis=1) > 0
    counts, languages = counts[seen], [x for x, s in zip(languages, seen) if s]
    smoothed = counts + SMOOTHING
    prior = np.array([priors[x] for x in languages], float)
    return LanguageModel(languages,
                         np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.astype(np.float32),
                         np.log(prior / max(prior.sum(), 1)))


def _score(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    found = [*map(has_letter, texts)]
    if not model.languages or not any(found):
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.full(len(texts), -np.inf)
    grams, start, end = _ngrams(texts)
    total = np.tile(model.log_prior, (len(texts), 1))
    for row in grams:
        sums = np.zeros((len(row) + 1, len(model.languages)))
        np.cumsum(model.log_prob[row], axis=0, dtype=np.float64, out=sums[1:])
        total += sums[end] - sums[start]
    fit = (total - model.log_prior).max(axis=1) / np.maximum(len(ORDERS) * (end - start), 1)
    chance = np.exp(total - total.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    best = chance.argmax(axis=1)
    names = [model.languages[k] if f else UNKNOWN for k, f in zip(best, found)]
    return names, np.where(found, chance[np.arange(len(texts)), best], 0.0), np.where(found, fit, -np.inf)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column (``lang``, ``score``, ``fit``): the likeliest language of the
    whole text, its posterior probability among the learned ones, and the mean log
    probability of an n-gram, which is low for texts of any other language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, fit double")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            names, scores, fits = [], [np.zeros(0)], [np.zeros(0)]
            for texts in _lowered(column):
                found, score, fit = _score(shared.value, texts)
                names += found
                scores.append(score)
                fits.append(fit)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(fits))],
                names=["lang", "score", "fit"])

    return language(F.col(text))


def keep_known(docs: DataFrame, model: LanguageModel, least_score: float = 0.5, text: str = "text",
               lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language.

    The score only compares learned languages; a text of any other one shows by
    its fit, which lies far below that of the labelled texts found in the same
    language.  Without labelled ones the score alone decides.
    """
    found = "__found_language"
    judged = stage(docs.withColumn(found, predict(docs, model, text)), "languages")
    fits = (judged.where(F.col(lang).isNotNull()).groupBy(F.col(found)["lang"].alias("lang"))
            .agg(F.percentile_approx(F.col(found)["fit"], [0.01, 0.5], 1000).alias("fit")).collect())
    least = F.lit(None).cast("double")
    for row in fits:
        if row["lang"] != UNKNOWN:
            low, middle = row["fit"]
            bound = middle - max(FIT_RANGE * (middle - low), LEAST_FIT_RANGE)
            least = F.when(F.col(found)["lang"] == row["lang"], bound).otherwise(least)
    return judged.where((F.col(found)["lang"] != UNKNOWN) & (F.col(found)["score"] >= least_score)
                        & F.coalesce(F.col(found)["fit"] >= least, F.lit(True))).drop(found)

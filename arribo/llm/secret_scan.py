"""Secret scan: known patterns, and Markov models of random strings and identifiers.

Assignments to names such as ``password``, access key ids and long hexadecimal
numbers are found by pattern.  Other long tokens are judged by two first-order
character Markov models, one of random strings and one of ordinary
identifiers: a token whose log-likelihood ratio favours the random model is a
secret too.  Both models are learned from labelled tokens.

Everything is DataFrame expressions.  Spans are code points, end exclusive.
Patterns match leftmost and without overlap, each kind on its own.

Defined cases: null and empty texts have no spans.  Without labelled tokens of
both kinds no token is judged random.  Other columns may have any name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Array elements that are gone through at once; longer results are put together from such blocks.
BLOCK = 64
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_CHARS = 12
#: Kinds in order of rank: name, pattern, and the group whose length decides, with its least length.
KINDS = (("assign", ASSIGN, 2, ASSIGNED_CHARS), ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
         ("hex", r"[0-9a-f]{16,}", 0, 16))
#: Tokens for the Markov models: long enough to tell, with a digit among letters, and not made of short parts only.
# UUIDs are random, but they name things and are no secrets.
UUID = r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?!" + UUID + r"(?![A-Za-z0-9+/_=-]))(?=[0-9+/_=-]*[A-Za-z])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Za-z0-9+/_=-]*?[A-Za-z0-9]{12})[A-Za-z0-9+/_=-]{16,}"
#: Log-likelihood ratio per character transition from which a token counts as random.
MIN_RATIO = 0.5
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"
REDACTED = "[REDACTED]"
#: Observed transitions that weigh as much as the characters' own frequencies.
_BACKOFF = 10.0
_LOW, _WIDTH = ord("+"), ord("z") - ord("+") + 1


def _one_by_one(items: Column, state: Column, kind: str, step) -> Column:
    """The outputs of ``step(state, item)`` -> (next state, output of type ``kind``), in order.

    Outputs are gathered by the block, so the time grows with their number and not with its square.
    """
    none = lambda of: F.array().cast(f"array<{of}>")

    def add(s: Column, item: Column) -> Column:
        after, out = step(s["state"], item)
        return F.struct(after.alias("state"), F.concat(s["out"], F.array(out)).alias("out"))

    def all_of(held: Column) -> Column:
        def block(s: Column, k: Column) -> Column:
            return F.aggregate(F.slice(held, k * BLOCK + 1, BLOCK), F.struct(s["state"].alias("state"), none(kind).alias("out")),
                               add, lambda b: F.struct(b["state"].alias("state"),
                                                       F.concat(s["blocks"], F.array(b["out"])).alias("blocks")))

        blocks = F.sequence(F.lit(0), F.floor((F.size(held) - 1) / BLOCK).cast("int"))
        start = F.struct(state.alias("state"), none(f"array<{kind}>").alias("blocks"))
        return F.when(F.size(held) > 0, F.aggregate(blocks, start, block, lambda s: F.flatten(s["blocks"]))).otherwise(none(kind))

    return F.transform(F.array(items), all_of)[0]


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """All matches of one kind.

    The texts between the matches, and the matches, alternate; their lengths add up to places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    decided = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), decided.alias("own"))

    def place(at: Column, part: Column) -> tuple[Column, Column]:
        first = at + F.length(part["gap"])
        last = first + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(first.alias("start"), F.lit(rank).alias("rank"), last.alias("end"), F.lit(kind).alias("kind"))
        return last, F.when(F.length(part["own"]) >= least, span)

    none = F.array().cast(SPAN)
    found = _one_by_one(parts, F.lit(0), "struct<start:int,rank:int,end:int,kind:string>", place)
    return F.when(text.rlike(pattern), F.filter(found, lambda s: s.isNotNull())).otherwise(none)


def known_spans(text: Column) -> Column:
    """Spans of the known patterns by start, then kind."""
    body = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_spans(body, kind, rank, pattern, group, least)
                                   for rank, (kind, pattern, group, least) in enumerate(KINDS))))


def _tokens(text: Column) -> Column:
    return _spans(F.coalesce(text, F.lit("")), "random", len(KINDS), TOKEN, 0, 16)


def _transitions(token: Column) -> Column:
    """A number for each pair of neighbouring characters of a token."""
    code = lambda k: F.ascii(F.substring(token, k, F.lit(1))) - _LOW
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda k: code(k) * _WIDTH + code(k + 1))


def _named(word: Column) -> list[Column]:
    """Ordinary names with digits, made of a word and a day and number that its hash chooses."""
    pick = F.pmod(F.xxhash64(word), F.lit(12_000)).cast("int")
    day = F.date_add(F.to_date(F.lit("2000-01-01")), pick)
    dated = lambda form: F.date_format(day, form)
    return [F.concat_ws("-", word, dated("yyyy-MM-dd")), F.concat_ws("/", dated("yyyy/MM/dd"), word),
            F.concat_ws("_", word, pick.cast("string")), F.concat(word, F.lit("-v"), (pick % 20).cast("string")),
            F.concat(dated("yyyyMMdd"), F.lit("T"), F.lpad((pick % 86_400).cast("string"), 6, "0"), F.lit("-"), word)]


def labelled_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled tokens of a corpus: ``token`` and ``secret``.

    What the known patterns find is a secret.  Ordinary are words of the same
    length, and names made of them as files, releases and pages have: with
    dates, numbers and versions, since a token is only judged if it has digits.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    values = F.concat(*(F.regexp_extract_all(body, F.lit(p), F.lit(g)) for _, p, g, _ in KINDS))
    words = F.regexp_extract_all(body, F.lit(r"(?<![\w+/=.-])[A-Za-z_]{12,}(?![\w+/=.-])"), F.lit(0))
    words = F.flatten(F.transform(words, lambda w: F.array(w, *_named(w))))
    both = F.concat(F.transform(values, lambda t: F.struct(t.alias("token"), F.lit(True).alias("secret"))),
                    F.transform(words, lambda t: F.struct(t.alias("token"), F.lit(False).alias("secret"))))
    return docs.select(F.explode(both).alias("t")).select("t.*").where(
        F.length("token").between(ASSIGNED_CHARS, 200))


def fit(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratios, random to ordinary, of all character transitions.

    Takes ``token`` (of ``A-Za-z0-9+/_=.-``) and ``secret``; empty if either kind is missing.
    """
    rows = (labelled.where(F.col("secret").isNotNull() & F.col("token").rlike(r"^[A-Za-z0-9+/_=.-]{2,}$"))
            .select("secret", F.explode(_transitions(F.col("token"))).alias("pair"))
            .groupBy("secret", "pair").agg(F.count("*").alias("n")).collect())
    if {r.secret for r in rows} != {True, False}:
        return []
    counts = {kind: [0.0] * _WIDTH ** 2 for kind in (True, False)}
    for r in rows:
        counts[r.secret][r.pair] = r.n

    def chances(table: list[float]) -> list[float]:
        # Rare transitions lean on how common the second character is at all.
        common = [sum(table[k::_WIDTH]) + 0.5 for k in range(_WIDTH)]
        share = [_BACKOFF * n / sum(common) for n in common]
        out = []
        for k in range(0, len(table), _WIDTH):
            row = table[k:k + _WIDTH]
            out += [math.log((n + x) / (sum(row) + _BACKOFF)) for n, x in zip(row, share)]
        return out

    return [a - b for a, b in zip(chances(counts[True]), chances(counts[False]))]


def spans(text: Column, ratios: list[float]) -> Column:
    """All spans: those of the known patterns, and random tokens that overlap none of them."""
    known = known_spans(text)
    if not ratios:
        return known
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def random(token: Column) -> Column:
        total = F.aggregate(_transitions(token), F.lit(0.0), lambda s, k: s + F.get(table, k))
        return total >= MIN_RATIO * (F.length(token) - 1)

    def added(both: Column) -> Column:
        body = F.coalesce(text, F.lit(""))
        return F.filter(both["tokens"], lambda t: ~F.exists(
            both["known"], lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
            & random(F.substring(body, t["start"] + 1, t["end"] - t["start"])))

    both = F.array(F.struct(known.alias("known"), _tokens(text).alias("tokens")))
    return F.transform(both, lambda b: F.array_sort(F.concat(b["known"], added(b))))[0]


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, found: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by a mark; null stays null.

    The text is cut before every so many spans, and each span is looked for in its own part only.
    """
    def parts(spans: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / BLOCK).cast("int")), lambda k: F.struct(
            F.when(k == 0, 0).otherwise(F.get(spans, k * BLOCK)["start"]).alias("begin"),
            F.coalesce(F.get(spans, (k + 1) * BLOCK)["start"], F.length(text)).alias("stop"),
            F.slice(spans, k * BLOCK + 1, BLOCK).alias("spans")))
        return F.transform(blocks, lambda b: F.struct(
            b["begin"].alias("begin"), b["stop"].alias("stop"), b["spans"].alias("spans"),
            F.substring(text, b["begin"] + 1, b["stop"] - b["begin"]).alias("text")))

    def clean(reach: Column, part: Column) -> tuple[Column, Column]:
        between = lambda a, b: F.substring(part["text"], a - part["begin"] + 1, F.greatest(b - a, F.lit(0)))
        start = F.struct(F.greatest(reach, part["begin"]).alias("reach"), F.lit("").alias("out"))

        def add(s: Column, span: Column) -> Column:
            gap = F.when(span["start"] >= s["reach"], F.concat(between(s["reach"], span["start"]), F.lit(REDACTED))).otherwise("")
            return F.struct(F.greatest(s["reach"], span["end"]).alias("reach"), F.concat(s["out"], gap).alias("out"))

        done = F.aggregate(part["spans"], start, add, lambda s: F.struct(
            s["reach"].alias("reach"), F.concat(s["out"], between(s["reach"], part["stop"])).alias("out")))
        return done["reach"], done["out"]

    cleaned = F.transform(F.array(found), lambda spans: F.array_join(_one_by_one(parts(spans), F.lit(0), "string", clean), ""))[0]
    return F.when(F.size(found) == 0, text).otherwise(cleaned)

"""Benchmark decontamination with suffix arrays over the training texts.

Each task gathers whole texts into shards of about two million words and sorts
all word suffixes of a shard (prefix doubling).  Every suffix of every
benchmark item is then looked up by binary search, one word deeper at a time,
which gives the places of each benchmark window and the longest verbatim match
there.  No text crosses the network.  The benchmark is broadcast in blocks of
bounded size, one search column per block, so neither side has to be small.

A *window* is ``WINDOW`` consecutive words of an item; an item of fewer words,
but not none, is one window.  A word of a document is *hit* if it lies in any
occurrence of a window.

Defined cases: null and empty texts have no words, so no hits.  Items that are
null or without words match nothing; repeated items count once per id, and an
item without an id has the id ``""``.  An empty benchmark or an empty corpus is
fine.  Only the text column is read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arribo.llm.words import byte_table, slices, word_hashes

WINDOW = 10
#: Letters a-z, digits and everything beyond ASCII, after lower-casing A-Z.
ALPHANUMERIC = byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
BLOCK_BYTES = 16 << 20
_INDEX_BITS = 21
SHARD_WORDS = (1 << _INDEX_BITS) - 2
_PAIRS = 1 << 21
RESULT = ("n_words long, spans array<struct<first:long,last:long>>, "
          "matches array<struct<item_id:string,item_word:long,doc_word:long,n_words:long>>")

_MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()),
                    ("n_words", pa.int64())])


def sort_suffixes(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Orders the suffixes of ``words`` by their first ``depth`` words or more.

    Words compare by value.  Returns the order and the sorted distinct words.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    changed = np.concatenate(([False], words[order][1:] != words[order][:-1])) if n else np.zeros(0, bool)
    distinct = words[order][np.concatenate(([True], changed[1:]))] if n else words
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(changed)
    length, groups = 1, len(distinct)
    while length < depth and groups < n:
        after = np.zeros(n, np.int64)
        after[:max(n - length, 0)] = rank[length:] + 1
        if n <= SHARD_WORDS:
            # Both ranks and the position fit in one integer, which sorts several times faster.
            packed = np.sort((rank << 2 * _INDEX_BITS) | (after << _INDEX_BITS) | np.arange(n))
            order, pair = packed & ((1 << _INDEX_BITS) - 1), packed >> _INDEX_BITS
            changed = pair[1:] != pair[:-1]
        else:
            order = np.lexsort((after, rank))
            changed = (rank[order][1:] != rank[order][:-1]) | (after[order][1:] != after[order][:-1])
        rank[order] = np.concatenate(([0], np.cumsum(changed)))
        length, groups = 2 * length, int(changed.sum()) + 1
    return order, distinct


def _narrow(words, order, low, high, depth, wanted):
    """Of each range of suffixes that agree on ``depth`` words, the part whose next word is ``wanted``."""
    n = len(words)

    def bound(after: bool) -> np.ndarray:
        a, b = low.copy(), high.copy()
        while (open_ := a < b).any():
            middle = (a + b) >> 1
            at = order[np.minimum(middle, n - 1)] + depth
            word = np.where(at < n, words[np.minimum(at, n - 1)], np.uint64(0))
            right = open_ & ((word <= wanted) if after else (word < wanted))
            a, b = np.where(right, middle + 1, a), np.where(open_ & ~right, middle, b)
        return a

    return bound(False), bound(True)


class Benchmark:
    """The suffixes of a block of benchmark items."""

    def __init__(self, ids: list[str], words: np.ndarray, rows: np.ndarray):
        self.ids, self.words, self.rows = ids, words, rows
        n = np.diff(rows)
        self.depth = int(n.max(initial=0))
        item = np.repeat(np.arange(len(n)), n)
        left = rows[1:][item] - np.arange(len(words))
        window = np.minimum(n, WINDOW)[item]
        self.start = np.flatnonzero(left >= window)
        self.item, self.left, self.window = item[self.start], left[self.start], window[self.start]

    def search(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, dict[int, list[dict]]]:
        """Searches a shard: whether each of its words is hit, and per document each item's longest match."""
        cover, best = np.zeros(len(words) + 1, np.int64), {}
        if not len(words) or not len(self.start):
            return cover[:-1] > 0, best
        order, distinct = sort_suffixes(words, self.depth)
        place = np.minimum(np.searchsorted(distinct, self.words), len(distinct) - 1)
        known = distinct[place] == self.words
        live = np.flatnonzero(known[self.start])
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(words))
        for depth in range(WINDOW):
            going = depth < self.window[live]
            a, b = _narrow(words, order, low[going], high[going], depth, self.words[self.start[live[going]] + depth])
            low[going], high[going] = a, b
            keep = low < high
            live, low, high = live[keep], low[keep], high[keep]
        # All places of the windows, in portions: one range never exceeds the shard.
        ends = np.cumsum(high - low)
        at = 0
        while at < len(live):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _PAIRS, "right")))
            self._places(words, rows, order, live[at:to], low[at:to], high[at:to], cover, best)
            at = to
        return np.cumsum(cover)[:-1] > 0, best

    def _places(self, words, rows, order, live, low, high, cover, best) -> None:
        size = high - low
        which = np.repeat(live, size)
        at = order[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]
        length = self.window[which]
        cover += np.bincount(at, minlength=len(cover)) - np.bincount(at + length, minlength=len(cover))
        growing = np.arange(len(at))
        while len(growing):
            more = length[growing]
            growing = growing[(more < self.left[which[growing]]) & (at[growing] + more < len(words))]
            more = length[growing]
            growing = growing[self.words[self.start[which[growing]] + more] == words[at[growing] + more]]
            length[growing] += 1
        doc, item = np.searchsorted(rows, at, "right") - 1, self.item[which]
        first = np.lexsort((at, -length, item, doc))
        new = np.ones(len(first), bool)
        new[1:] = (doc[first][1:] != doc[first][:-1]) | (item[first][1:] != item[first][:-1])
        for k in first[new]:
            d, i = int(doc[k]), int(item[k])
            row = {"item_id": self.ids[i], "item_word": int(self.start[which[k]] - self.rows[i]),
                   "doc_word": int(at[k] - rows[d]), "n_words": int(length[k])}
            old = best.setdefault(d, {}).get(i)
            if old is None or (-row["n_words"], row["doc_word"]) < (-old["n_words"], old["doc_word"]):
                best[d][i] = row


def _shards(batches: Iterator[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of whole texts, gathered up to the size of a shard; a 0 after each text parts it from the next."""
    kept, counts, total = [], [], 0
    for column in batches:
        for part in slices(column):
            words, rows = word_hashes(part, ALPHANUMERIC, fold_ascii=True)
            n = np.diff(rows)
            if total and total + len(words) + len(n) > SHARD_WORDS:
                yield np.concatenate(kept), np.concatenate(([0], np.cumsum(np.concatenate(counts))))
                kept, counts, total = [], [], 0
            kept.append(np.insert(np.maximum(words, np.uint64(1)), rows[1:], np.uint64(0)))
            counts.append(n + 1)
            total += len(words) + len(n)
    if kept:
        yield np.concatenate(kept), np.concatenate(([0], np.cumsum(np.concatenate(counts))))


def _blocks(benchmark: DataFrame, item_id: str, text: str, most: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``most`` bytes of text."""
    rows = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                            F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    ids, texts, size = [], [], 0

    def built() -> Benchmark:
        words, bounds = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC, fold_ascii=True)
        return Benchmark(ids, np.maximum(words, np.uint64(1)), bounds)

    for row in rows.toLocalIterator():
        ids.append(row.id)
        texts.append(row.text)
        size += len(row.text)
        if size >= most:
            yield built()
            ids, texts, size = [], [], 0
    yield built()


def _finder(shared: Broadcast):
    """The search column function of one broadcast block."""

    @F.arrow_udf(RESULT)
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words, rows in _shards(batches):
            hit, best = shared.value.search(words, rows)
            edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
            first, last = edges[::2], edges[1::2]
            doc = np.searchsorted(rows, first, "right") - 1
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(doc, np.arange(len(rows))), pa.int32()),
                pa.StructArray.from_arrays([pa.array(first - rows[doc]), pa.array(last - rows[doc])],
                                           names=["first", "last"]))
            longest = pa.array([list(best[k].values()) if k in best else [] for k in range(len(rows) - 1)],
                               pa.list_(_MATCH))
            yield pa.StructArray.from_arrays([pa.array(np.diff(rows) - 1), spans, longest],
                                             names=["n_words", "spans", "matches"])

    return matches


def search(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
           item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> Column:
    """A struct column for ``docs``: its words, the hit spans of words (end
    exclusive) and, per item, the longest verbatim match with its places."""
    context = docs.sparkSession.sparkContext
    found = [_finder(context.broadcast(block))(F.col(text))
             for block in _blocks(benchmark, item_id, item_text, block_bytes)]
    if len(found) == 1:
        return found[0]
    return F.struct(found[0]["n_words"].alias("n_words"),
                    F.concat(*(x["spans"] for x in found)).alias("spans"),
                    F.concat(*(x["matches"] for x in found)).alias("matches"))


def words_hit(spans: Column) -> Column:
    """Words in the union of spans, which may overlap if they come from several blocks."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))

    def add(sum_, span):
        return F.struct((sum_["n"] + F.greatest(F.lit(0), span["last"] - F.greatest(span["first"], sum_["reach"])))
                        .cast("long").alias("n"),
                        F.greatest(sum_["reach"], span["last"]).alias("reach"))

    return F.aggregate(F.array_sort(spans), start, add, lambda s: s["n"])


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without any hit word, with their columns unchanged."""
    return docs.where(F.size(search(docs, benchmark, text)["spans"]) == 0)

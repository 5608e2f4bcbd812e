"""N-best segmentation of texts into the pieces of a SentencePiece model.

The lattice of a text has an edge for every piece that matches at a place, with
the piece's log probability.  Models of merged pairs only rank their pieces, so
``learn_scores`` counts how often the model's own encoder uses each piece.  A forward pass computes each place's best score from the
start (Viterbi); a backward A* search from the end then uses these scores as
exact heuristics, so it leaves the lattice's best paths in order and visits
little else.  No piece spans a space that follows a word, nor two characters
that no piece has side by side, as a letter and a full stop.  The lattice splits
there: each distinct part is searched once, and the best segmentations of a
text combine those of its parts.  Short parts are searched many at a time, in
step: each turn takes the best open path of every part.

Text is prepared as the models do it: a space goes in front, and spaces become
``▁``.  A character without a piece of its own becomes its UTF-8 byte pieces.
Decoding gives back the exact text, except that ``▁`` itself becomes a space.

Defined cases: null texts have null results, and an empty text is the piece of
the space put in front of it.  Of equally good segmentations, the one found
first comes first, always the same.  Other columns may have any name.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arribo.llm.words import slices

SPACE = "▁"
#: What a piece that no text uses counts.
UNSEEN = 0.1
#: Distinct parts of words that a Python worker remembers before it starts afresh.
_REMEMBERED = 250_000
#: Characters up to which words are searched in step; for longer ones a heap per word costs less.
_SHORT = 40
#: Characters of the words that are searched in step, and words encoded at once, which bounds the memory.
_TOGETHER = 1 << 15
#: Bytes of the texts that are segmented together.
_SLICE = 1 << 20
#: Slices of texts whose words are counted at once.
_SLICES = 4
#: Characters whose neighbours are looked up at once.
_CHARACTERS = 1 << 16
_CODE_BITS = 21
_GAP = (1 << _CODE_BITS) - 1
_CHANGE = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("ids", pa.list_(pa.int32()))])
_OTHER = pa.struct([("score", pa.float64()), ("changes", pa.list_(_CHANGE))])
RESULT = ("ids array<int>, score double, others array<struct<score:double,"
          "changes:array<struct<first:int,last:int,ids:array<int>>>>>")


class Pieces:
    """The pieces of a SentencePiece model file with their ids and scores: ``scores`` by id, or the model's own."""

    def __init__(self, path: str, scores: np.ndarray | None = None):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        score, self.bytes, self.text = {}, {}, []
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.text.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.text.append(b"")
            else:
                # Models rank runs of spaces below all else; here they count as the last ranked piece.
                own = max(model.get_score(i), -float(len(ids))) if scores is None else float(scores[i])
                score[piece] = (own, (i,))
                self.text.append(piece.replace(SPACE, " ").encode())
        # All ends of pieces, so that a search backwards stops where no piece can match.
        self.ends = {piece[k:]: None for piece in score for k in range(len(piece))} | score
        self._plant(score)
        self.unknown = model.unk_id()
        # Below the score of any piece, so bytes never replace one.
        self.byte_score = min(s for s, _ in score.values()) - 10

    def _plant(self, score: dict[str, tuple[float, tuple[int, ...]]]) -> None:
        """The prefix tree of the pieces: a node and a character, as one sorted key, lead to a node."""
        nodes = {"": 0}
        for piece in score:
            for k in range(1, len(piece) + 1):
                nodes.setdefault(piece[:k], len(nodes))
        keys = np.array([nodes[x[:-1]] << _CODE_BITS | ord(x[-1]) for x in nodes if x], np.int64)
        order = np.argsort(keys)
        self.keys, self.child = keys[order], order + 1
        self.node_id = np.array([score[x][1][0] if x in score else -1 for x in nodes])
        self.node_score = np.array([score[x][0] if x in score else -np.inf for x in nodes])
        self.longest = max(map(len, score))
        pairs = {piece[k:k + 2] for piece in score for k in range(len(piece) - 1)}
        characters = sorted({*chain.from_iterable(pairs)})
        # Each character's place in the table of neighbours; those that no longer piece has share the last one.
        self.place = np.full(sys.maxunicode + 1, len(characters), np.int32)
        self.place[[*map(ord, characters)]] = np.arange(len(characters))
        self.neighbours = np.zeros((len(characters) + 1,) * 2, bool)
        for first, second in pairs:
            self.neighbours[self.place[ord(first)], self.place[ord(second)]] = True

    def cut(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """The parts of all texts, cut where every segmentation is, and which parts begin a text and a word."""
        text, codes, first = _prepared(texts)
        cuts = np.ones(len(codes), bool)
        for k in range(1, len(codes), _CHARACTERS):
            place = self.place[codes[k - 1:k + _CHARACTERS]]
            cuts[k:k + _CHARACTERS] = ~self.neighbours[place[:-1], place[1:]]
        cuts[first] = True
        at = np.flatnonzero(cuts)
        return _parts(text, codes, at).dictionary_encode(), at.searchsorted(first), np.flatnonzero(_word_starts(codes, first)[at])

    def edges(self, text: str, end: int) -> list[tuple[int, float, tuple[int, ...]]]:
        """All pieces of ``text`` that end at ``end``: start, score and ids."""
        found, start, whole = [], end - 1, False
        while start >= 0:
            piece = self.ends.get(text[start:end], False)
            if piece is False:
                break
            if piece:
                found.append((start, *piece))
                whole = whole or start == end - 1
            start -= 1
        if not whole:
            raw = text[end - 1].encode()
            found.insert(0, (end - 1, self.byte_score, tuple(self.bytes.get(b, self.unknown) for b in raw)))
        return found

    def n_best(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations, or all if there are fewer: score and ids."""
        forward, lattice = [0.0], [[]]
        for end in range(1, len(text) + 1):
            edges = self.edges(text, end)
            lattice.append(edges)
            forward.append(max([forward[start] + score for start, score, _ in edges]))
        found, count = [], 0
        agenda = [(-forward[-1], 0, len(text), 0.0, None)]
        while agenda and len(found) < n:
            _, _, end, after, path = heapq.heappop(agenda)
            if end == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((after, ids))
                continue
            for start, score, ids in lattice[end]:
                count += 1
                total = after + score
                heapq.heappush(agenda, (-(total + forward[start]), count, start, total, (ids, path)))
        return found

    def _lattices(self, codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The edges of all words by end, shortest first: their scores (-inf: none), lengths and symbols.

        A symbol is a piece's id or, from the number of pieces on, one of the
        characters returned last, which stand for their bytes.
        """
        scores = np.full((longest, len(codes)), -np.inf)
        lengths, symbols = np.zeros((2, longest, len(codes)), np.int64)
        edges = np.zeros(len(codes), np.int64)

        def add(end: np.ndarray, length: int, score: np.ndarray | float, symbol: np.ndarray) -> None:
            row = edges[end]
            scores[row, end], lengths[row, end], symbols[row, end] = score, length, symbol
            edges[end] += 1

        start = at = np.flatnonzero(codes != _GAP)
        node = np.zeros(len(at), np.int64)
        for length in range(1, longest + 1):
            key = node << _CODE_BITS | codes[at + length - 1]
            slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            going = self.keys[slot] == key
            at, node = at[going], self.child[slot[going]]
            whole = self.node_id[node] >= 0
            add(at[whole] + length, length, self.node_score[node[whole]], self.node_id[node[whole]])
            if length == 1:
                bare = start[edges[start + 1] == 0]
                characters, which = np.unique(codes[bare], return_inverse=True)
                add(bare + 1, 1, self.byte_score, len(self.text) + which)
        most = edges.max()
        return scores[:most], lengths[:most], symbols[:most], characters

    def n_best_of(self, words: list[str], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``n_best`` of many words in order of length: scores (-inf: no such
        segmentation) and numbers of ids, both words x n, and all their ids."""
        size = np.array([*map(len, words)])
        start = np.cumsum(size + 1) - size - 1
        codes = np.full(start[-1] + size[-1] + 1, _GAP, np.int64)
        codes[_spread(start, size)] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        longest = min(self.longest, int(size[-1]))
        scores, lengths, symbols, characters = self._lattices(codes, longest)
        most = len(scores)
        forward = np.zeros(len(codes))
        for k in range(1, int(size[-1]) + 1):
            end = start[np.searchsorted(size, k):] + k
            forward[end] = (forward[end - lengths[:, end]] + scores[:, end]).max(axis=0)

        # Each turn takes every word's best open path and opens those that go on from it, one column per edge.
        live, node, after = np.arange(len(words)), start + size, np.zeros(len(words))
        agenda = afters = np.zeros((len(words), 0))
        taken, nodes = [np.full(len(words), -1)], [node]
        best, count, found = np.full((len(words), n), -np.inf), np.zeros(len(words), int), []
        while len(live):
            opened = after[:, None] + scores[:, node].T
            agenda = np.hstack((agenda, opened + forward[node - lengths[:, node]].T))
            afters = np.hstack((afters, opened))
            row, column = np.arange(len(live)), agenda.argmax(axis=1)
            going, after = agenda[row, column] > -np.inf, afters[row, column]
            agenda[row, column] = -np.inf
            node = np.array(nodes)[column // most, live]
            node = node - lengths[column % most, node]
            whole = going & (node == start[live])
            word = live[whole]
            found.append((word, count[word], column[whole]))
            best[word, count[word]] = after[whole]
            count[word] += 1
            going &= count[live] < n
            live, node, after, column = live[going], node[going], after[going], column[going]
            agenda, afters = agenda[going], afters[going]
            for history, now in ((taken, column), (nodes, node)):
                history.append(np.zeros(len(words), np.int64))
                history[-1][live] = now

        word, rank, column = map(np.concatenate, zip(*found))
        order, path = np.lexsort((rank, word)), []
        word, rank, column = word[order], rank[order], column[order]
        taken, nodes = np.array(taken), np.array(nodes)
        while (column >= 0).any():
            turn, edge = column // most, column % most
            path.append(np.where(column >= 0, symbols[edge, nodes[turn, word]], -1))
            column = np.where(column >= 0, taken[turn, word], -1)
        path = np.stack(path, axis=1)
        raw = [[self.bytes.get(b, self.unknown) for b in chr(c).encode()] for c in characters]
        width = np.array([1] * len(self.text) + [*map(len, raw)])
        ids = np.array([*range(len(self.text)), *chain.from_iterable(raw)], np.int32)
        number = np.zeros((len(words), n), np.int64)
        number[word, rank] = np.where(path >= 0, width[path], 0).sum(axis=1)
        path = path[path >= 0]
        return best, number, ids[_spread((np.cumsum(width) - width)[path], width[path])]

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions ``start`` to ``start + size`` of each run, one run after the other."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(size.sum())


def _prepared(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts as one, each with a space in front and ``▁`` for spaces, its characters, and where each text begins."""
    text, size = "".join([SPACE + text for text in texts]).replace(" ", SPACE), np.array([len(text) + 1 for text in texts])
    return text, np.frombuffer(text.encode("utf-32-le"), np.uint32), np.cumsum(size) - size


def _word_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a word starts at each character: at the first of some spaces, and where a text begins."""
    space = codes == ord(SPACE)
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    starts[first] = True
    return starts


def _parts(text: str, codes: np.ndarray, at: np.ndarray) -> pa.LargeStringArray:
    """The parts of a text that begin at the characters ``at``, the first of which is 0."""
    width = np.ones(len(codes), np.uint8)
    for wider in (0x80, 0x800, 0x10000):
        width += codes >= wider
    bounds = np.append(0, np.cumsum(np.add.reduceat(width, at, dtype=np.int64)))
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(text.encode()))


def _words(texts: list[str]) -> pa.LargeStringArray:
    """The words of all texts, each without the first ``▁`` that it starts with."""
    text, codes, first = _prepared(texts)
    return pc.utf8_slice_codeunits(_parts(text, codes, np.flatnonzero(_word_starts(codes, first))), 1)


class _Searched:
    """The ``n`` best segmentations of parts of words, as rows of arrays; remembers recent parts."""

    def __init__(self, pieces: Pieces, n: int):
        self.pieces, self.n = pieces, n
        self._forget()

    def _forget(self) -> None:
        self.known = {}
        self.scores, self.sizes = np.zeros((0, self.n)), np.zeros((0, self.n), np.int64)
        self.starts, self.ids = self.sizes, np.zeros(0, np.int32)

    def _found(self, parts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scores, numbers of ids, and ids of parts in order of length, in runs."""
        block, size = [], 0
        for part in parts:
            if len(part) > _SHORT or size > _TOGETHER:
                if block:
                    yield self.pieces.n_best_of(block, self.n)
                block, size = [], 0
            if len(part) <= _SHORT:
                block.append(part)
                size += len(part) + 1
                continue
            found = self.pieces.n_best(part, self.n)
            missing = self.n - len(found)
            yield (np.array([[score for score, _ in found] + [-np.inf] * missing]),
                   np.array([[len(ids) for _, ids in found] + [0] * missing]),
                   np.array([i for _, ids in found for i in ids], np.int32))
        if block:
            yield self.pieces.n_best_of(block, self.n)

    def rows(self, parts: list[str]) -> np.ndarray:
        """The row of each part, valid until the next call."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        new = sorted({*parts}.difference(self.known), key=len)
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            scores, sizes, ids = zip(*self._found(new))
            self.scores, self.sizes = np.concatenate((self.scores, *scores)), np.concatenate((self.sizes, *sizes))
            self.ids = np.concatenate((self.ids, *ids))
            self.starts = (np.cumsum(self.sizes) - self.sizes.ravel()).reshape(self.sizes.shape)
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))

    def path(self, row: int, rank: int) -> list[int]:
        """The ids of one segmentation."""
        start = self.starts[row, rank]
        return self.ids[start:start + self.sizes[row, rank]].tolist()


class Segmenter:
    """N-best segmentations of whole texts.

    All parts are searched for their best segmentation and what the second one
    loses.  Only the ``n - 1`` parts of a text that lose least can change in its
    next best segmentations, so they alone are searched for ``n``.
    """

    def __init__(self, pieces: Pieces, n: int):
        self.pieces, self.n = pieces, n
        self.best, self.close = _Searched(pieces, min(n, 2)), _Searched(pieces, n)

    def _next_best(self, close: list[tuple[int, int]]) -> list[tuple[float, dict[int, int]]]:
        """What each next best segmentation of a text loses, and its changed parts with the rank that they take.

        ``close`` has the parts that can change, each with its row in ``self.close``.
        """
        options = [(0.0, ())]
        for part, row in close:
            first, *rest = self.close.scores[row].tolist()
            changes_here = [(0.0, ()), *((first - x, ((part, k),)) for k, x in enumerate(rest, 1) if x > -np.inf)]
            options = sorted(((loss + more, changes + change) for loss, changes in options
                              for more, change in changes_here), key=lambda x: x[0])[:self.n]
        return [(loss, dict(changes)) for loss, changes in options[1:]]

    def segment(self, texts: list[str]) -> Iterator[tuple[np.ndarray, float, list[dict]]]:
        """For each text the ids and score of the best segmentation, and how the others differ from it, by whole words."""
        if not texts:
            return
        cut, begins, words = self.pieces.cut(texts)
        parts, which = cut.dictionary.to_pylist(), cut.indices.to_numpy()
        rows = self.best.rows(parts)
        best = rows[which]
        scores, sizes = self.best.scores[best, 0], self.best.sizes[best, 0]
        ids = self.best.ids[_spread(self.best.starts[best, 0], sizes)]
        # Where each part's ids begin, and each text's and word's parts.
        at = np.append(0, np.cumsum(sizes))
        begins, words = np.append(begins, len(best)).tolist(), np.append(words, len(best))
        least = [np.zeros(0, np.int64)] * len(texts)
        if self.n > 1:
            gaps = (self.best.scores[rows, 0] - self.best.scores[rows, 1])[which]
            least = [start + np.argsort(gaps[start:end], kind="stable")[:self.n - 1] for start, end in zip(begins, begins[1:])]
        changing = np.concatenate(least)
        close = dict(zip(changing.tolist(), self.close.rows([parts[k] for k in which[changing].tolist()]).tolist()))
        word_of = dict(zip(close, (words.searchsorted(changing, "right") - 1).tolist()))
        for start, end, can_change in zip(begins, begins[1:], least):
            score, others = float(scores[start:end].sum()), []
            for loss, ranks in self._next_best([(part, close[part]) for part in can_change.tolist()]):
                changes = []
                for word in sorted({word_of[part] for part in ranks}):
                    first, last = words[word:word + 2].tolist()
                    new = [self.close.path(close[part], ranks[part]) if part in ranks else ids[at[part]:at[part + 1]].tolist()
                           for part in range(first, last)]
                    changes.append({"first": int(at[first] - at[start]), "last": int(at[last] - at[start]),
                                    "ids": [*chain.from_iterable(new)]})
                others.append({"score": score - loss, "changes": changes})
            yield ids[at[start]:at[end]], score, others


def learn_scores(docs: DataFrame, model: str, text: str = "text") -> np.ndarray:
    """Log probabilities of all pieces, by id, as the model's own encoder uses them in all texts.

    Each task encodes the distinct words of many texts at once and counts them as
    often as they occur.  Without texts all pieces are equally likely.
    """
    rows = docs.select(F.col(text).alias("text")).where("text != ''")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        own = SentencePieceProcessor(model_file=model)
        counts = np.zeros(own.get_piece_size(), np.int64)
        parts = chain.from_iterable(slices(batch.column("text")) for batch in batches)
        while some := [_words(part.to_pylist()) for part in islice(parts, _SLICES)]:
            words, times = pa.chunked_array(some).value_counts().flatten()
            words, times = words.to_pylist(), times.to_numpy()
            # A space that ends a text is a word without letters, which alone would have no piece.
            if "" in words:
                counts[own.piece_to_id(SPACE)] += times[words.index("")]
            for k in range(0, len(words), _TOGETHER):
                encoded = own.encode(words[k:k + _TOGETHER])
                each = np.repeat(times[k:k + _TOGETHER], [*map(len, encoded)])
                np.add.at(counts, np.fromiter(chain.from_iterable(encoded), np.int64, len(each)), each)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    found = rows.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    from sentencepiece import SentencePieceProcessor

    counts = np.full(SentencePieceProcessor(model_file=model).get_piece_size(), UNSEEN)
    for r in found:
        counts[r.id] = r.n
    return np.log(counts / counts.sum()).astype(np.float32)


@lru_cache(maxsize=1)
def _segmenter(model: str, n: int, scores: bytes | None) -> Segmenter:
    """The segmenter of a Python worker, which later tasks find with the words it knows."""
    return Segmenter(Pieces(model, None if scores is None else np.frombuffer(scores, np.float32)), n)


def encode(text: Column | str, model: str, n: int = 1, scores: np.ndarray | None = None) -> Column:
    """A struct column: ``ids`` and ``score`` of the best segmentation, and in
    ``others`` the next ``n - 1``, each as its score and the changes to make
    (``ids`` in place of the best one's ``first`` to ``last``, end exclusive).

    ``model`` is a SentencePiece model file that all machines have under that path,
    ``scores`` what ``learn_scores`` found; without them the model's own scores are added up.
    """
    own = None if scores is None else scores.astype(np.float32).tobytes()

    @F.arrow_udf(RESULT)
    def segmentation(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = _segmenter(model, n, own)
        for column in batches:
            ids, scores, others = [], [], []
            for part in slices(column, _SLICE):
                found = segmenter.segment(part.drop_null().to_pylist())
                for valid in part.is_valid().to_pylist():
                    for row, value in zip((ids, scores, others), next(found) if valid else (None, None, None)):
                        row.append(value)
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.list_(pa.int32())), pa.array(scores, pa.float64()),
                 pa.array(others, pa.list_(_OTHER))], names=["ids", "score", "others"])

    return segmentation(F.col(text) if isinstance(text, str) else text)


@lru_cache(maxsize=2)
def _pieces(model: str) -> Pieces:
    """The pieces of a Python worker, which later tasks find."""
    return Pieces(model)


def decode(ids: Column | str, model: str) -> Column:
    """The text of an array column of piece ids; null for null."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _pieces(model)
        for column in batches:
            yield pa.array([pieces.decode(row.values.to_numpy(zero_copy_only=False).tolist()) if row.is_valid else None
                            for row in column], pa.string())

    return text(F.col(ids) if isinstance(ids, str) else ids)

"""N-best segmentation against all paths of small lattices, and exact round trips."""

import os

import numpy as np
import pytest

from arribo.llm import piece_lattice
from arribo.llm.piece_lattice import SPACE, Pieces, Segmenter

TEXTS = ["", "a", "hello world", " two  spaces ", "line\nbreak\t日本 é😀", "the end", "   ", "ab ab ab"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(model):
    return Pieces(model)


def all_paths(pieces, text):
    """Every segmentation of ``text`` with its score."""
    if not text:
        return [(0.0, [])]
    return [(before + score, [*path, *ids]) for start, score, ids in pieces.edges(text, len(text))
            for before, path in all_paths(pieces, text[:start])]


@pytest.mark.parametrize("text", ["hello", "a b", "the end", "é😀x", "aaaa"])
def test_n_best_are_the_best_of_all_paths(pieces, text):
    body = SPACE + text.replace(" ", SPACE)
    want = sorted((s for s, _ in all_paths(pieces, body)), reverse=True)
    for n in (1, 2, 5, 10_000):
        found = pieces.n_best(body, n)
        assert [s for s, _ in found] == pytest.approx(want[:n])
        assert len({tuple(ids) for _, ids in found}) == len(found)
        assert all(pieces.decode(ids) == text for _, ids in found)


@pytest.mark.parametrize("text", ["ab cd ef", "the  end a", "xy xy", "a.b\nto", "ab,ab 12"])
def test_whole_texts_combine_their_words(pieces, text):
    body = SPACE + text.replace(" ", SPACE)
    want = sorted((s for s, _ in all_paths(pieces, body)), reverse=True)[:4]
    (ids, score, others), = Segmenter(pieces, 4).segment([text])
    assert [score, *(o["score"] for o in others)] == pytest.approx(want)
    for other in others:
        changed = ids.tolist()
        for change in reversed(other["changes"]):
            changed[change["first"]:change["last"]] = change["ids"]
        assert pieces.decode(changed) == text


@pytest.mark.parametrize("n", [1, 2, 5])
def test_words_searched_together_equal_words_searched_alone(pieces, n):
    words = sorted((SPACE + w for w in ["", "a", "é😀x", "hello", "aaaa", "日本", SPACE * 3, "international", "x" * 30,
                                        "\x00\n", "ABCdef123"]), key=len)
    scores, sizes, ids = pieces.n_best_of(words, n)
    ids, at = ids.tolist(), 0
    for word, row, counts in zip(words, scores, sizes):
        want = pieces.n_best(word, n)
        assert row.tolist() == [s for s, _ in want] + [-float("inf")] * (n - len(want))
        for (_, path), count in zip(want, counts):
            assert ids[at:at + count] == path
            at += count
    assert at == len(ids)


def test_words_are_cut_between_characters_that_no_piece_joins(pieces):
    texts = ["towns.\nThe  end", "", "日本é", "x" * 50, "(a1) b"]
    cut, begins, words = pieces.cut(texts)
    parts = cut.to_pylist()
    joined = {p[k:k + 2] for p in pieces.ends for k in range(len(p) - 1)}
    for text, start, end in zip(texts, begins, [*begins[1:], len(parts)]):
        own = parts[start:end]
        assert "".join(own) == SPACE + text.replace(" ", SPACE)
        assert not any(a[-1] + b[0] in joined for a, b in zip(own, own[1:]))
        assert all(p[k:k + 2] in joined for p in own for k in range(len(p) - 1))
    starts = [*words, len(parts)]
    assert ["".join(parts[a:b]) for a, b in zip(starts, starts[1:])] == [
        f"{SPACE}towns.\nThe", f"{SPACE}{SPACE}end", SPACE, f"{SPACE}日本é", SPACE + "x" * 50, f"{SPACE}(a1)", f"{SPACE}b"]


def test_a_word_is_searched_once_whatever_follows_it(pieces, monkeypatch):
    searched = []
    search = Pieces.n_best_of
    monkeypatch.setattr(Pieces, "n_best_of", lambda self, words, n: searched.extend((w, n) for w in words) or search(self, words, n))
    text = "international international. international, (international) international\n"
    (_, _, others), = Segmenter(pieces, 5).segment([text])
    assert len(others) == 4
    assert searched.count((SPACE + "international", 2)) == 1 and len(searched) == len({*searched})
    assert not any("l." in w or "l," in w or "(i" in w for w, _ in searched)


def test_learned_scores_cut_words_as_the_model_does(spark, model, data_dir):
    from sentencepiece import SentencePieceProcessor
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    scores = piece_lattice.learn_scores(docs, model)
    own, pieces = SentencePieceProcessor(model_file=model), Pieces(model, scores)
    words = sorted({w for r in docs.collect() for w in (r.text or "").split()})
    agree = sum(pieces.n_best(SPACE + w, 1)[0][1] == own.encode(w) for w in words)
    assert agree >= 0.7 * len(words)
    text = "The house of the people"
    assert pieces.n_best(SPACE + "The", 1)[0][1] == own.encode("The") and len(own.encode("The")) == 1
    row = spark.createDataFrame([(text,)], "text string").select(piece_lattice.encode("text", model, 5, scores).alias("b")).first()
    assert row.b.ids == own.encode(text) and len(row.b.others) == 4


def test_scores_count_every_text(spark, model):
    """Also when there are many, and however often a word comes; the texts are made up for the test."""
    from sentencepiece import SentencePieceProcessor
    texts = [f"number {k}  of {k % 7} ▁ towns " for k in range(6000)]
    scores = piece_lattice.learn_scores(spark.createDataFrame([(t,) for t in texts], "text string"), model)
    own = SentencePieceProcessor(model_file=model)
    counts = np.full(own.get_piece_size(), piece_lattice.UNSEEN)
    ids, times = np.unique(np.concatenate(own.encode(texts)), return_counts=True)
    counts[ids] = times
    assert np.allclose(scores, np.log(counts / counts.sum()))


def test_scores_without_texts(spark, model):
    scores = piece_lattice.learn_scores(spark.createDataFrame([(None,)], "text string"), model)
    assert len(set(scores.tolist())) == 1


def test_encode_and_decode_columns(spark, model):
    texts = [*TEXTS, "word " * 20_000, "long" * 2000, None]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, ids string")
    coded = docs.withColumn("best", piece_lattice.encode("text", model, n=2))
    rows = coded.withColumn("back", piece_lattice.decode("best.ids", model)).orderBy("doc_id").collect()
    assert [r.back for r in rows] == texts
    assert rows[-1].best.ids is None
    assert all(r.best.others[0].score <= r.best.score for r in rows[:-1] if r.best.others)
    assert docs.limit(0).select(piece_lattice.encode("text", model)).count() == 0

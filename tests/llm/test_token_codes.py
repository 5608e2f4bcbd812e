"""Exact round trips of token ids through directly addressable codes."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from arribo.llm import token_codes
from arribo.llm.token_codes import Encoder, id_at, pack, unpack

TEXTS = ["", " ", "a", " a", "a ", "a  b", "a   b", "a \n b\n  c", "It's  it 's\n\n x\t y   z ", "\n a", "a\n b",
         "<|endoftext|> ends", "Ünï 12 345 !?", "the the the", "x" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_equals_whole_text_encoding(tokenizer, monkeypatch):
    plain = Tokenizer.from_file(tokenizer)
    want = [plain.encode(t, add_special_tokens=False).ids for t in TEXTS]
    encoder = Encoder(tokenizer)
    for _ in range(2):
        assert [np.frombuffer(encoder.encode(t), np.uint32).tolist() for t in TEXTS] == want
    monkeypatch.setattr(token_codes, "_REMEMBERED", 2)
    assert [np.frombuffer(encoder.encode(t), np.uint32).tolist() for t in TEXTS] == want


@pytest.mark.parametrize("most", [1, 255, 256, 60_000, 2 ** 32 - 1])
def test_codes_give_back_ids(most):
    ids = np.random.default_rng(0).integers(0, most, 3000, endpoint=True).astype(np.uint32)
    codes = pack(ids)
    assert (unpack(codes["levels"], codes["marks"]) == ids).all()
    assert [id_at(**codes, position=k) for k in range(0, 3000, 7)] == ids[::7].tolist()


def test_files_hold_documents_in_order(spark, tokenizer, out_dir, monkeypatch):
    rows = [(k * 7 % 16, t, 1) for k, t in enumerate(TEXTS)] + [(None, None, 1), (3, "again", 1), (3, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    path = f"{out_dir}/codes"
    token_codes.write(docs, path, tokenizer)
    found = token_codes.read_documents(spark, path).orderBy("start").collect()
    plain = Tokenizer.from_file(tokenizer)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    everything = []
    for row, (doc_id, text, _) in zip(found, ordered, strict=True):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, token_codes.END_ID]
        assert (row.doc_id, row.start) == (doc_id, len(everything))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        everything += want
    places = [0, 1, 17, len(everything) - 1, len(everything), None]
    at = token_codes.ids_at(spark, path, spark.createDataFrame([(p,) for p in places], "position long"))
    assert {r.position: r.id for r in at.collect()} == {p: everything[p] for p in places[:4]}


def test_no_documents(spark, tokenizer, out_dir):
    token_codes.write(spark.createDataFrame([], "doc_id long, text string"), f"{out_dir}/none", tokenizer)
    assert token_codes.read_documents(spark, f"{out_dir}/none").count() == 0

"""Every column that the corpus jobs report, against plain Python on small tables that the test writes."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from arribo.llm import queries

# Invented texts: prose, copies, an invented credential, a benchmark passage, and odd rows.
PROSE = "The committee of the town and the people in it met on the green to talk with each other about the road that is"
PASSAGE = "seven quiet otters carried bright lanterns across the frozen river before dawn arrived"
TEXTS = [PROSE, PROSE, f"{PROSE} closed. {PASSAGE.upper()}, they said.", f'{PROSE}\npassword = "Zx81kQ09vbT5mmW2"\n{PROSE}',
         None, "", "½ ²", "#1 *", "der Ausschuss und die Leute mit dem Wagen sind auf der Straße " * 3]
DOCS = [(k * 3 % 40, TEXTS[k % len(TEXTS)] and f"{TEXTS[k % len(TEXTS)]}{'' if k < 9 else k}",
         ["en", "de", None][k % 9 % 8 % 3 if k % 9 != 8 else 1]) for k in range(40)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("run"))
    spark.createDataFrame(DOCS, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    items = [("a", PASSAGE), ("b", "otters carried"), ("c", None), ("d", "not in any text"), ("b2", "Frozen River")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_id(frame):
    rows = {r.doc_id: r for r in frame.collect()}
    assert sorted(rows) == sorted(d[0] for d in DOCS)
    return rows


def test_languages(spark, folder):
    found = by_id(queries.document_languages(spark, folder))
    for doc_id, text, _ in DOCS:
        row = found[doc_id]
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert row.lang_pred in ({"en", "de"} if any(map(str.isalpha, text or "")) else {"und"}) and 0 <= row.score <= 1


def test_token_codes(spark, folder):
    found = by_id(queries.document_token_codes(spark, folder))
    own, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)), 0
    for doc_id, text, _ in sorted(DOCS):
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[doc_id][:4]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_benchmark_hits(spark, folder):
    found = by_id(queries.benchmark_hits(spark, folder))
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = {"a": split(PASSAGE), "b": ["otters", "carried"], "d": split("not in any text"), "b2": ["frozen", "river"]}
    for doc_id, text, _ in DOCS:
        words, hit, names = split(text), set(), set()
        for name, item in items.items():
            size = min(10, len(item))
            for window in {tuple(item[k:k + size]) for k in range(len(item) - size + 1)}:
                for k in range(len(words) - size + 1):
                    if tuple(words[k:k + size]) == window:
                        hit |= {*range(k, k + size)}
                        names.add(name)
        row, listed = found[doc_id], ",".join(sorted(names))
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(names), bool(hit))
        assert row.items_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_secrets(spark, folder):
    found = by_id(queries.document_secrets(spark, folder))
    for doc_id, text, _ in DOCS:
        spans = [f"assign:{m.start()}:{m.end()}" for m in re.finditer('password = "[A-Za-z0-9]+', text or "")]
        row = found[doc_id]
        assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (len(spans), 0, 0, ",".join(spans))
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_shards(spark, folder):
    found = by_id(queries.document_shards(spark, folder))
    slots = defaultdict(list)
    for doc_id, text, _ in DOCS:
        data, row = (text or "").encode(), found[doc_id]
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[row.shard].append(row.slot)
    assert {*slots} <= {*range(24)} and all(sorted(s) == [*range(len(s))] for s in slots.values())


def test_archived_pages(spark, folder):
    pages = [(2, "http://a.example.com/", "<p>é"), (1, "http://b.example.com/", "<p>é"), (3, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert sorted(map(tuple, queries.archived_pages(spark, folder).collect())) == [
        (1, 5, digest("<p>é"), "response", None), (2, 5, digest("<p>é"), "revisit", 1), (3, 0, digest(""), "response", None)]

"""Round trips of made-up pages through WARC files and their index."""

import base64
import gzip
import hashlib
from glob import glob

import pytest

from arribo.llm import web_archive

SCHEMA = "page_id long, url string, html string, first string"
COPY = "<p>é copy\r\n\r\nWARC/1.1\r\n</p>"
PAGES = [(4, "https://a.example.com/x?b=1#top", COPY), (2, "http://A.example.com/x?b=1", COPY), (9, None, COPY),
         (5, "http://b.example.org", ""), (6, "http://b.example.org/", None), (7, "not a url\nat all", "<b>" * 50_000),
         (8, "http://[broken", "x"), (None, "http://b.example.org/", "x"), (10, "", "y")]
PAGES += [(100 + k, f"http://site{k % 7}.example.net/{k % 40}", f"<i>{k}</i>") for k in range(300)]


def records(frame):
    return sorted((tuple(r) for r in frame.collect()), key=lambda r: (r[0] is not None, r[0]))


@pytest.fixture
def archive(spark, out_dir, monkeypatch):
    monkeypatch.setattr(web_archive, "LINES_PER_BLOCK", 4)
    web_archive.write(spark.createDataFrame([(*p, "z") for p in PAGES], SCHEMA), f"{out_dir}/web")
    return f"{out_dir}/web"


def test_every_page_comes_back(spark, archive):
    urls = spark.createDataFrame([(p[1],) for p in PAGES] + [("http://unknown.example.com/",)], "url string")
    first = {}
    for page_id, _, html in PAGES:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    want = []
    for page_id, url, html in sorted(PAGES, key=lambda p: (p[0] is not None, p[0])):
        data, revisit = (html or "").encode(), first[html or ""] != page_id
        want.append((page_id, "revisit" if revisit else "response", first[html or ""] if revisit else None,
                     base64.b32encode(hashlib.sha1(data).digest()).decode(), len(data),
                     None if revisit else html or ""))
    got = records(web_archive.lookup(spark, archive, urls))
    assert [(r[0], *r[2:]) for r in got] == want


def test_lookup_of_one_page(spark, archive):
    found = lambda url: [r[0] for r in records(web_archive.lookup(
        spark, archive, spark.createDataFrame([(url,)] * 2, "url string")))]
    assert found("http://a.example.com:80/x?b=1") == [2, 4]
    assert found("http://a.example.com/") == []
    assert found("http://site3.example.net/3") == [k + 100 for k in range(300) if k % 7 == 3 and k % 40 == 3]
    assert found(None) == [9, 10]


def test_files_are_plain_warc(archive):
    data = b"".join(gzip.open(f).read() for f in glob(f"{archive}/records-*.warc.gz"))
    n = 0
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: ")
        size = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert rest[size:size + 4] == b"\r\n\r\n"
        data = rest[size + 4:]
        n += 1
    assert n == len(PAGES)


def test_small_payloads_may_repeat_and_folders_stay(spark, out_dir):
    pages = spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abc", ""), (4, "u", "abc", "")], SCHEMA)
    web_archive.write(pages, f"{out_dir}/web", least_revisit=3)
    got = records(web_archive.lookup(spark, f"{out_dir}/web", pages))
    assert [r[2] for r in got] == ["response"] * 3 + ["revisit"]
    with pytest.raises(FileExistsError):
        web_archive.write(pages, f"{out_dir}/web")


def test_no_pages(spark, out_dir):
    none = spark.createDataFrame([], SCHEMA)
    web_archive.write(none, f"{out_dir}/web")
    assert web_archive.lookup(spark, f"{out_dir}/web", none).count() == 0

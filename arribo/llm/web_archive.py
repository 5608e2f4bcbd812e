"""Web pages in WARC files, found again through a two-level index of captures.

``write`` makes a folder of

- ``records-*.warc.gz``: WARC 1.1, each record compressed by itself.  A page
  whose html an earlier one has is a ``revisit`` record that refers to it;
- ``captures-*.cdxj.gz``: one line for each record, sorted by the URL with its
  host reversed, so pages of a site lie together; compressed in blocks of lines;
- ``captures-*.idx``: the sparse directory of such a file: first key, offset and
  length of each block;
- ``captures``: a small table of the first and last key of each such file.

``lookup`` finds captures of given URLs: a binary search among the files, then
one in the directory of a file, then it reads just that block, and just those
records.  Every task writes files of its own, and only files of tasks that
finished are listed, so lost executors leave no half or double records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arribo.session import stage

LINES_PER_BLOCK = 3000
COMPRESSION = 6
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACE = "file string, offset long, length long"
CAPTURE = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, html string")


def _plain(url: str) -> str:
    """The URL with white space and control characters escaped, as a header or index line needs it."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)


def sort_key(url: str | None) -> str:
    """The URL without scheme, user, port and fragment, its host reversed:
    ``com,example,blog)/a?b=1``.  Null gives the empty key; what isn't a URL stays as it is."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = parts.hostname
    except ValueError:
        host = None
    if not host:
        return _plain(url)
    return _plain(",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else ""))


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a folder that Spark names by path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as batches of up to 1000 rows and about ``most`` characters."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[k] for r in held], f.type) for k, f in enumerate(schema)], schema)

    for row in rows:
        held.append(row)
        size += len(row[-1]) if isinstance(row[-1], str) else 8
        if len(held) == 1000 or size > most:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _new_file(store: fs.FileSystem, root: str, kind: str, ending: str) -> tuple[str, pa.NativeFile]:
    name = f"{kind}-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}{ending}"
    return name, store.open_output_stream(f"{root}/{name}", compression=None)


def record(page_id: int | None, url: str | None, html: str, first: int | None, date: str) -> tuple[bytes, str]:
    """A WARC record and its payload's digest; ``first`` is the page that a revisit refers to."""
    payload = html.encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {"WARC-Type": "response" if first is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = _plain(url)
    head["WARC-Payload-Digest"] = f"sha1:{digest}"
    if first is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": SAME_PAYLOAD}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", digest


def parse(data: bytes) -> tuple:
    """The fields of ``CAPTURE`` of one record; a revisit has no html."""
    head, block = data[:-4].split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    http, payload = block.split(b"\r\n\r\n", 1)
    digest, size = fields["WARC-Payload-Digest"][5:], int(re.search(rb"Content-Length: (\d+)", http)[1])
    html = None
    if fields["WARC-Type"] == "response":
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest or len(payload) != size:
            raise ValueError(f"damaged record of page {page('WARC-Record-ID')}")
        html = payload.decode()
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To"),
            digest, size, html)


def _write_records(path: str, date: str):
    schema = pa.schema([("key", pa.string()), ("file", pa.string()), ("line", pa.string())])

    def lines(rows: Iterator[tuple]) -> Iterator[tuple]:
        store, root = _store(path)
        name, out, offset = None, None, 0
        for page_id, url, html, first in rows:
            if out is None:
                name, out = _new_file(store, root, "records", ".warc.gz")
            data, digest = record(page_id, url, html, first, date)
            data = gzip.compress(data, COMPRESSION, mtime=0)
            out.write(data)
            about = {"url": url, "digest": digest, "length": len(data), "offset": offset, "filename": name}
            yield sort_key(url), name, f"{re.sub('[^0-9]', '', date)} {json.dumps(about)}"
            offset += len(data)
        if out is not None:
            out.close()

    return lambda batches: _batches(lines(_rows(batches)), schema)


def _write_index(path: str):
    schema = pa.schema([("file", pa.string()), ("first_key", pa.string()), ("last_key", pa.string())])

    def files(rows: Iterator[tuple]) -> Iterator[tuple]:
        store, root = _store(path)
        first = last = out = None
        held, directory, offset = [], [], 0

        def block() -> None:
            nonlocal offset
            data = gzip.compress("".join(f"{key} {line}\n" for key, line in held).encode(), COMPRESSION, mtime=0)
            out.write(data)
            directory.append(f"{held[0][0]}\t{offset}\t{len(data)}\n")
            offset += len(data)
            held.clear()

        for key, line in rows:
            if out is None:
                name, out = _new_file(store, root, "captures", ".cdxj.gz")
                first = key
            held.append((key, line))
            last = key
            if len(held) == LINES_PER_BLOCK:
                block()
        if out is not None:
            if held:
                block()
            out.close()
            with store.open_output_stream(f"{root}/{name.removesuffix('.cdxj.gz')}.idx", compression=None) as f:
                f.write("".join(directory).encode())
            yield name, first, last

    return lambda batches: _batches(files(_rows(batches)), schema)


def _remove_strays(path: str, kind: str, named: set[str]) -> None:
    """Removes files that tasks of this run began but did not finish."""
    store, root = _store(path)
    for info in store.get_file_info(fs.FileSelector(root)):
        stem = info.base_name.split(".")[0]
        if info.is_file and stem.startswith(f"{kind}-") and stem not in named:
            store.delete_file(info.path)


def write(pages: DataFrame, path: str, least_revisit: int = 0) -> None:
    """Archives ``pages`` (``page_id, url, html``) in the new folder ``path``.

    Of pages with equal html of at least ``least_revisit`` bytes, the one with
    the smallest ``page_id`` is a response and the others are revisits; rows
    that repeat that ``page_id`` too are responses.  Null html is empty; null
    ids and URLs are kept; other columns are ignored.  An empty table gives an
    empty archive.
    """
    spark = pages.sparkSession
    store, root = _store(path)
    if store.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    store.create_dir(root)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    shared = (pages.where(F.octet_length("html") >= least_revisit).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL"))
    revisits = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = stage(pages.join(shared, "digest", "left").select("page_id", "url", "html", revisits.alias("first"))
                  .mapInArrow(_write_records(path, date), "key string, file string, line string"), "capture_lines")
    _remove_strays(path, "records", {r.file.split(".")[0] for r in lines.select("file").distinct().collect()})
    files = stage(lines.repartitionByRange("key", "line").sortWithinPartitions("key", "line").select("key", "line")
                  .mapInArrow(_write_index(path), "file string, first_key string, last_key string"), "capture_files")
    _remove_strays(path, "captures", {r.file.split(".")[0] for r in files.select("file").collect()})
    files.coalesce(1).write.parquet(f"{path}/captures")


def _locate(files: list) -> callable:
    """The key of each URL, once for each index file that may hold it."""
    firsts, lasts = [f.first_key for f in files], [f.last_key for f in files]
    schema = pa.schema([("file", pa.string()), ("key", pa.string())])

    def found(rows: Iterator[tuple]) -> Iterator[tuple]:
        for url, in rows:
            key = sort_key(url)
            for at in range(bisect_left(lasts, key), bisect_right(firsts, key)):
                yield files[at].file, key

    return lambda batches: _batches(found(_rows(batches)), schema)


def _read_index(path: str):
    """The places of all captures of each key; rows come sorted by file and key."""
    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def places(rows: Iterator[tuple]) -> Iterator[tuple]:
        store, root = _store(path)
        name = blocks = None
        for file, key in rows:
            if file != name:
                name, held, lines = file, None, []
                source = store.open_input_file(f"{root}/{name}")
                with store.open_input_stream(f"{root}/{name.removesuffix('.cdxj.gz')}.idx", compression=None) as f:
                    blocks = [line.split("\t") for line in f.read().decode().splitlines()]
                firsts = [b[0] for b in blocks]
            # The key's first line may stand at the end of the block before the first that begins with it.
            for at in range(max(bisect_left(firsts, key) - 1, 0), bisect_right(firsts, key)):
                if at != held:
                    source.seek(int(blocks[at][1]))
                    held, lines = at, gzip.decompress(source.read(int(blocks[at][2]))).decode().split("\n")[:-1]
                line = bisect_left(lines, f"{key} ")
                while line < len(lines) and lines[line].startswith(f"{key} "):
                    about = json.loads(lines[line][len(key) + 1:].split(" ", 1)[1])
                    yield about["filename"], about["offset"], about["length"]
                    line += 1

    return lambda batches: _batches(places(_rows(batches)), schema)


def _read_records(path: str):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("html", pa.string())])

    def records(rows: Iterator[tuple]) -> Iterator[tuple]:
        store, root = _store(path)
        name = None
        for file, offset, length in rows:
            if file != name:
                name, source = file, store.open_input_file(f"{root}/{file}")
            source.seek(offset)
            yield parse(gzip.decompress(source.read(length)))

    return lambda batches: _batches(records(_rows(batches)), schema)


def lookup(spark: SparkSession, path: str, urls: DataFrame) -> DataFrame:
    """All captures in the archive ``path`` of the pages that ``urls`` (``url``) names.

    URLs that differ only in scheme, user, port or fragment name the same page;
    a null one names pages without URL.  Repeated and unknown URLs add nothing.
    Each capture has ``page_id, url, record_type, refers_to, payload_digest``
    (SHA-1 in base 32), ``payload_bytes`` and ``html``, which a revisit leaves
    to the page that it refers to.
    """
    # One row for each index file, of which there are as many as tasks that sorted the index.
    files = sorted(spark.read.parquet(f"{path}/captures").collect(), key=lambda f: (f.first_key, f.last_key))
    keys = urls.select("url").distinct().mapInArrow(_locate(files), "file string, key string").distinct()
    # Places are small but what they name isn't, so the tasks are as many as the files, whatever the rows' size.
    store, root = _store(path)
    archives = sum(f.base_name.startswith("records-") for f in store.get_file_info(fs.FileSelector(root)))
    places = (keys.repartition(max(len(files), 1), "file").sortWithinPartitions("file", "key")
              .mapInArrow(_read_index(path), PLACE))
    return (places.repartitionByRange(max(archives, 1), "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(_read_records(path), CAPTURE))

"""Web archives with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own, so that one
can be read without the rest of its file.  Captures are sorted by their URL with
the host reversed, which keeps a site together, and written in compressed
blocks.  A sparse directory has the first capture of each block.  A lookup
searches the directory, reads one block, and then the record itself, each by
its byte range.

Files have random names, and only those named in a table that Spark has
committed count, so a task that runs twice does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, takewhile
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carflow.llm.tables import map_batches, materialize
from carflow.session import new_work_dir, shuffle_partitions

BLOCK = 1000  # captures
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "1970-01-01T00:00:00Z"


class Index(NamedTuple):
    """``parts``: the first capture of each part of the index, in order, and the file with its directory."""
    parts: list[tuple[str, int, str]]


def url_key(url: str | None) -> str:
    """``url`` with the host reversed: http://www.a.example.net/b?c#d gives net,example,a)/b?c; what is no URL stays."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, response: int | None) -> bytes:
    """A WARC record; with a ``response`` one that only refers to that page's equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if response is not None else http + payload
    fields = {"WARC-Type": "response" if response is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": CAPTURED, "WARC-Target-URI": " ".join((url or "").split()),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(body)}
    if response is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{response}>", "WARC-Profile": PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's own fields, its HTTP fields and its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


def _create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


@lru_cache(maxsize=64)
def _open(file: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(file)
    return store.open_input_file(path)


def _read(file: str, offset: int, length: int) -> bytes:
    return gzip.decompress(_open(file).read_at(length, offset))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of (page_id, url, html) and return the captures: key, page_id, file, start and length.

    Of equal payloads of at least ``least_bytes``, the one with the largest
    page_id is written whole and the others refer to it.  A null html is an
    empty payload, a null url an empty one.  Repeated rows are all written; rows without a page_id are not.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).dropna(subset=["page_id"])
    digests = pages.filter(F.length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("digest"))
    # Only payloads that come again need another page's id.
    largest = digests.groupBy("digest").agg(F.max("page_id").alias("response"), F.min("page_id").alias("least"))
    revisits = (digests.join(largest.filter("least < response"), "digest").filter("page_id < response")
                .select("page_id", "digest", "response").distinct())
    decided = pages.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left").drop("digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at = None, 0
        for batch in batches:
            rows = []
            for page_id, url, payload, response in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if out is None:
                    file, out = _create(folder, ".warc.gz")
                member = gzip.compress(record(page_id, url, payload, response), 6, mtime=0)
                out.write(member)
                rows.append((url_key(url), page_id, file, at, len(member)))
                at += len(member)
            yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in rows], schema)
        if out is not None:
            out.close()

    names = ["key", "page_id", "file", "start", "length"]
    schema = pa.schema(list(zip(names, [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()], strict=True)))
    return materialize(decided.select("page_id", "url", "payload", "response")
                       .mapInArrow(write, "key string, page_id long, file string, start long, length long"), "captures")


def write_index(captures: DataFrame, folder: str) -> Index:
    """Sort captures into blocks with a directory per part; a frequent key may go on in further parts."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at, directory, block = None, 0, [], []
        for batch in chain(batches, [None]):
            block += zip(*(x.to_pylist() for x in batch.columns), strict=True) if batch else []
            while len(block) >= BLOCK or block and batch is None:
                if out is None:
                    file, out = _create(folder, ".blocks")
                member = gzip.compress(json.dumps(block[:BLOCK]).encode(), 6, mtime=0)
                out.write(member)
                directory.append((*block[0][:2], at, len(member)))
                at, block = at + len(member), block[BLOCK:]
        if out is not None:
            out.close()
            name, listed = _create(folder, ".directory")
            listed.write(gzip.compress(json.dumps([file, directory]).encode(), 6, mtime=0))
            listed.close()
            yield pa.RecordBatch.from_pylist([{"key": directory[0][0], "page_id": directory[0][1], "file": name}])

    parts = materialize(captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
                        .mapInArrow(write, "key string, page_id long, file string"), "parts")
    return Index(sorted(map(tuple, parts.collect())))  # a row for each partition


@lru_cache(maxsize=8)
def _directory(file: str) -> tuple[str, list[list]]:
    store, path = fs.FileSystem.from_uri(file)
    with store.open_input_file(path) as listed:
        return json.loads(gzip.decompress(listed.read()))


@lru_cache(maxsize=8)
def _block(file: str, offset: int, length: int) -> list[list]:
    return json.loads(_read(file, offset, length))


def captures_of(index: Index, part: int, key: str, page_id: int) -> Iterator[list]:
    """The captures of a page in the index: file, start and length."""
    while part >= 0:
        file, directory = _directory(index.parts[part][2])
        at = bisect_right(directory, [key, page_id, float("inf")]) - 1
        for k in range(at, -1, -1):
            block = _block(file, *directory[k][2:])
            rows = islice(block, bisect_right(block, [key, page_id]), None)
            yield from (x[2:] for x in takewhile(lambda x: x[:2] == [key, page_id], rows))
            if directory[k][:2] < [key, page_id]:
                return
        part -= 1  # repeated rows may begin in an earlier part


def read_pages(wanted: DataFrame, index: Index) -> DataFrame:
    """Look up each (page_id, url) of ``wanted`` and read its records.

    Per record: page_id, payload_bytes, payload_digest, record_type and
    refers_to.  A page that isn't in the index has no row.
    """
    firsts = [x[:2] for x in index.parts]

    def route(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = list(map(url_key, batch.column(1).to_pylist()))
        parts = [bisect_right(firsts, x) - 1 for x in zip(keys, batch.column(0).to_pylist(), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(keys, pa.string()), batch.column(0)],
                                          ["part", "key", "page_id"])

    def fetch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for part, key, page_id in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            for place in captures_of(index, part, key, page_id):
                fields, http, payload = parse(_read(*place))
                whole = fields["WARC-Type"] == "response"
                rows.append((page_id, len(payload) if whole else int(http["Content-Length"]),
                             payload_digest(payload) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                             fields["WARC-Type"], None if whole else int(fields["WARC-Refers-To"][len("<urn:page:"):-1])))
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in rows], schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    pages = wanted.select(F.col("page_id").cast("long"), "url").distinct()
    routed = map_batches(pages, route, "part int, key string, page_id long")
    # In the index's order, each block is read once.  The number of tasks is set, as rows this small would else share one.
    ordered = routed.repartitionByRange(shuffle_partitions(wanted.sparkSession), "key", "page_id").sortWithinPartitions("key", "page_id")
    return map_batches(ordered, fetch, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive(pages: DataFrame, least_bytes: int = 0) -> Index:
    """Archives and index of ``pages`` in a new folder of the shared storage."""
    folder = new_work_dir(pages.sparkSession, "warc")
    return write_index(write_archives(pages, f"{folder}/archives", least_bytes), f"{folder}/index")

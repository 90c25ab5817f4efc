"""Round trips through web archives, on pages made up here."""

import gzip

import pytest

from carflow.llm import warc
from carflow.llm.warc import archive, captures_of, parse, payload_digest, read_pages, url_key

SCHEMA = "page_id long, url string, html string, start int"


def pages():
    rows = [(k, f"http://www.site{k % 7}.example.net/p/{k % 40}?q={k % 3}#x", f"<p>page {k % 90} é\r\n\r\nx</p>", 1) for k in range(300)]
    rows += [(300 + k, "https://hot.example.org/", f"<p>{k}</p>", 1) for k in range(200)]
    rows += [(900, None, None, 1), (901, "", "", 1), (902, "no url: \r\n[", None, 1), (903, "http://a.example:8080", "x" * 90000, 1)]
    return [*rows, rows[3], rows[3]]


def expected(rows, least_bytes):
    largest = {}
    for page_id, _, html, _ in rows:
        largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        other = largest[html or ""] if len(payload) >= least_bytes else page_id
        yield (page_id, len(payload), payload_digest(payload), "response" if other == page_id else "revisit",
               None if other == page_id else other)


@pytest.mark.parametrize("least_bytes", [0, 10])
def test_all_pages_come_back(spark, monkeypatch, least_bytes):
    monkeypatch.setattr(warc, "BLOCK", 16)
    rows = pages()
    table = spark.createDataFrame([*rows, (None, "http://x.example", "x", 1)], SCHEMA)
    found = [tuple(x) for x in read_pages(table, archive(table, least_bytes)).collect()]
    assert sorted(found, key=str) == sorted(expected(rows, least_bytes), key=str)


def test_records_are_read_alone(spark):
    rows = pages()
    index = archive(spark.createDataFrame(rows, SCHEMA))
    page_id, url, html, _ = rows[299]
    part = max(k for k, x in enumerate(index.parts) if x[:2] <= (url_key(url), page_id))
    (file, start, length), = captures_of(index, part, url_key(url), page_id)
    with open(file.removeprefix("file://"), "rb") as f:
        f.seek(start)
        fields, http, payload = parse(gzip.decompress(f.read(length)))
    assert (fields["WARC-Target-URI"], payload.decode(), http["Content-Length"]) == (url, html, str(len(html.encode())))


def test_keys_and_no_pages(spark):
    assert url_key("http://www.A.example.net:80/b/?c=1#d") == "net,example,a)/b/?c=1"
    assert [url_key(x) for x in (None, "", "no url", "http://[x", "https://a.b:81")] == ["", "", "no url", "http://[x", "b,a:81)/"]
    none = spark.createDataFrame([], SCHEMA)
    assert read_pages(none, archive(none)).count() == 0
    assert read_pages(spark.createDataFrame(pages()[:2], SCHEMA), archive(none)).count() == 0

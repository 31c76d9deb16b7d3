"""Archives by round trip, and their revisit records against a plain grouping of payloads."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from stickytop.llm import warc
from stickytop.session import scratch_path

LONG = "<p>É line\r\n\r\nWARC/1.1\r\n</p>" * 60
PAGES = [
    *[(i, f"http://a.example/{i}", LONG) for i in (3, 9, 5)],
    (12, "http://b.example/a b\r\nWARC-Type: x", LONG + "!"),
    (7, None, LONG + "!"),
    *[(i, "http://short.example/", "short") for i in (20, 21)],
    (30, "http://null.example/", None),
    (31, "", ""),
    (None, "http://no-id.example/", LONG),
    (40, "http://twice.example/", LONG + "?"),
    (40, "http://twice.example/", LONG + "?"),
    (50, "http://large.example/", "y" * 3_000_000),
]


def read(archives) -> list:
    return warc.read_headers(archives).collect()


@pytest.mark.parametrize("archive_bytes", [warc.ARCHIVE_BYTES, 1])
def test_each_payload_is_stored_once(spark, monkeypatch, archive_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    old = warc.write_archives(pages, scratch_path(spark, "old"))
    new = warc.deduplicate(old, scratch_path(spark, "new"))
    payloads = {i: (html or "").encode() for i, _, html in PAGES}
    rows = read(new)
    assert sorted((r.page_id or -1, r.payload_bytes, r.payload_digest) for r in rows) == sorted((i or -1, len(payloads[i]), hashlib.sha1(payloads[i]).hexdigest()) for i, _, _ in PAGES)
    kinds = sorted((r.page_id or -1, r.record_type, r.refers_to) for r in rows)
    assert kinds == [(-1, "revisit", 9), (3, "revisit", 9), (5, "revisit", 9), (7, "revisit", 12), (9, "response", None), (12, "response", None), *((i, "response", None) for i in (20, 21, 30, 31)), (40, "response", None), (40, "revisit", 40), (50, "response", None)]
    ids = {r.record_id: r for r in rows}
    assert len(ids) == len(PAGES)
    assert all(ids[r.refers_to_record].record_type == "response" for r in rows if r.record_type == "revisit")
    # A second pass changes nothing, although the revisits have no payload now.
    again = read(warc.deduplicate(new, scratch_path(spark, "again")))
    assert sorted((r.record_id, r.record_type, r.refers_to_record or "") for r in again) == sorted((r.record_id, r.record_type, r.refers_to_record or "") for r in rows)


def test_archives_are_plain_gzip_with_whole_payloads(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    (path,) = (r.path for r in warc.write_archives(pages, scratch_path(spark, "plain")).collect())
    content = gzip.open(path).read()
    assert content.count(b"WARC-Record-ID: <urn:uuid:") == len(PAGES)
    assert content.count(LONG.encode()) == len([h for _, _, h in PAGES if h and h.startswith(LONG)])
    assert b"WARC-Target-URI: http://b.example/a%20b%0D%0AWARC-Type:%20x\r\n" in content


def test_damaged_archive_is_an_error(spark):
    pages = spark.createDataFrame(PAGES[:1], "page_id long, url string, html string")
    (path,) = (r.path for r in warc.write_archives(pages, scratch_path(spark, "cut")).collect())
    with open(path, "rb") as source, pytest.raises(ValueError, match="ends within a record"):
        list(warc._members(memoryview(source.read()[:-9])))


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    old = warc.write_archives(pages, scratch_path(spark, "none"))
    assert read(warc.deduplicate(old, scratch_path(spark, "none-new"))) == []

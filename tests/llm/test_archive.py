import base64
import hashlib
import re

import pytest

from submetrics.llm import archive

#: Made-up pages: equal, missing and empty ones, repeated rows, and an address that tries to forge a header.
PAGES = [
    (1, "http://a.example/1", "<p>same</p>"), (5, "http://a.example/5", "<p>same</p>"), (3, None, "<p>same</p>"),
    (2, "http://b.example/", None), (7, "http://b.example/7", ""), (4, "http://c.example/", "ünïcode 語"),
    (6, "http://d.example/\r\nWARC-Type: warcinfo", "x" * 300_000), (8, "u", "twice"), (8, "u", "twice"),
    (None, "http://e.example/", "<p>same</p>"), (None, "v", "alone"),
]


def archived(spark, scratch, rows, **options):
    pages = spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id long, url string, html string, key string, copies int")
    archive.write_archive(pages, f"{scratch}/archive", **options)
    return archive.read_archive(spark, f"{scratch}/archive")


@pytest.mark.parametrize("smallest", [0, 6])
def test_records_come_back(spark, scratch, monkeypatch, smallest):
    monkeypatch.setattr(archive, "RECORDS_PER_COPY", 2)
    found = archived(spark, scratch, PAGES, smallest_revisit=smallest).collect()
    largest = {}
    for page, _, html in PAGES:
        largest[html or ""] = max(largest.get(html or ""), page, key=lambda i: -1 if i is None else i)
    expected = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        revisit = page != largest[html or ""] and len(payload) >= smallest
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, "revisit" if revisit else "response",
                         largest[html or ""] if revisit else None, payload))
    assert sorted(map(str, expected)) == sorted(str((*row[:5], bytes(row.payload))) for row in found)


def test_records_are_valid_warc(spark, scratch):
    for row in archived(spark, scratch, PAGES).collect():
        header, _, block = bytes(row.record).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        assert header.startswith(b"WARC/1.1\r\n") and fields[b"WARC-Type"].decode() == row.record_type
        assert len(block) == int(fields[b"Content-Length"]) + 4 and block.endswith(b"\r\n\r\n")
        http, _, payload = block[:-4].partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", http)[1]) == row.payload_bytes
        assert payload == (row.payload if row.record_type == "response" else b"")


def test_payloads_are_stored_once_and_checked(spark, scratch):
    archived(spark, scratch, PAGES)
    stored = spark.read.parquet(f"{scratch}/archive/payloads")
    assert stored.count() == len({html or "" for _, _, html in PAGES})
    # A payload that was changed after it was stored.
    stored.selectExpr("key", "cast('other' as binary) payload", "response_id", "copies").write.parquet(f"{scratch}/changed/payloads")
    spark.read.parquet(f"{scratch}/archive/headers").write.parquet(f"{scratch}/changed/headers")
    with pytest.raises(Exception, match="does not match its digest"):
        archive.read_archive(spark, f"{scratch}/changed").collect()


def test_empty_table(spark, scratch):
    assert archived(spark, scratch, []).collect() == []

"""Archives: what is written is read back, whatever the pages contain and wherever files are split."""

import base64
import hashlib

import pytest

from ledgerloom.llm import warc

SCHEMA = "page_id bigint, url string, html string"


def _fake(page):
    """A page that contains a complete record, as pages about archives may."""
    body = "<p>inner</p>"
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{page}>\r\nContent-Length: {len(body)}"
    return f"<pre>{head}\r\n\r\n{body}\r\n\r\n{head}\r\n\r\n{body}\r\n\r\nWARC/1.1\r\n</pre>"


PAGES = [
    (1, "http://a/", "<p>é 漢字</p>"),
    (2, "http://b/ x\r\ny", "<p>é 漢字</p>"),
    (3, None, None),
    (4, "http://d/", ""),
    (5, "http://e/", _fake(900)),
    (6, "http://f/", "WARC/1.1\r\n"),
    (7, "http://g/", "\r\n\r\n"),
    (8, "http://h/", _fake(901)),
    (9, "http://i/", _fake(901)),
    (10, "http://j/", "x" * 70_000),
    (11, "http://k/", "last"),
]


@pytest.mark.parametrize("split_bytes", [None, "700"])
def test_archives_give_back_every_page(spark, scratch, split_bytes):
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        warc.write(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), f"{scratch}/warc")
        found = sorted((int(r.page), r.kind, r.refers, r.payload_bytes, r.payload_digest) for r in warc.read(spark, f"{scratch}/warc").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want, first = [], {}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        refers = first.setdefault(payload, page)
        kind = "response" if refers == page else "revisit"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page, kind, None if refers == page else str(refers), len(payload), digest))
    assert found == want


def test_small_payloads_are_not_revisited(spark, scratch):
    warc.write(spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], SCHEMA), f"{scratch}/warc", least_bytes=3)
    assert sorted((r.page, r.kind) for r in warc.read(spark, f"{scratch}/warc").collect()) == [("1", "response"), ("2", "response"), ("3", "response"), ("4", "revisit")]


def test_odd_and_empty_tables(spark, scratch):
    rows = [(None, None, None), (5, "u", "same"), (5, "u", "same"), (6, "u", "same"), (6, "v", "other")]
    pages = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'other' AS page", "1 AS digest", "2 AS refers")
    warc.write(pages, f"{scratch}/odd")
    assert warc.read(spark, f"{scratch}/odd").count() == len(rows)
    warc.write(pages.limit(0), f"{scratch}/none")
    assert warc.read(spark, f"{scratch}/none").count() == 0

"""Archives: an exact round trip of pages."""

from __future__ import annotations

import base64
import gzip
import hashlib

from civicpulse.llm.warc import page_captures, read_captures, records_in, write_pages
from civicpulse.session import scratch_dir

SCHEMA = "page_id long, url string, html string"


def test_pages_come_back(spark, shared_texts):
    tricky = ["\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "WARC/1.1\r\n\r\n"]  # made up, looks like records
    rows = [(i * 5, f"http://example.org/{i}\n x", html) for i, html in enumerate([*shared_texts, *tricky, *tricky])]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for revisit_from in (0, 100):
        path = scratch_dir(spark, "warc")
        write_pages(pages, path, "2025-01-01T00:00:00Z", revisit_from)
        captures = read_captures(spark, path)
        latest = {}
        for page_id, _, html in rows:
            latest[html or ""] = max(page_id, latest.get(html or "", page_id))
        expected = set()
        for page_id, _, html in rows:
            data = (html or "").encode()
            again = len(data) >= revisit_from and latest[html or ""] > page_id
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            expected.add((page_id, len(data), digest, "revisit" if again else "response", latest[html or ""] if again else None))
        assert {tuple(r) for r in page_captures(captures).collect()} == expected
        payloads = [bytes(r.response.payload) for r in captures.collect() if r.response.kind == "response"]
        assert len(payloads) == len([x for x in expected if x[3] == "response"])
        assert set(payloads) == {(html or "").encode() for _, _, html in rows}
        assert captures.where("request IS NULL OR metadata IS NULL OR request.concurrent_to <> response.record_id").count() == 0


def test_reads_archives_with_a_member_for_each_record():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert [block for _, block in records_in(gzip.compress(record) * 3)] == [b"hi"] * 3


def test_empty_table(spark):
    path = scratch_dir(spark, "warc")
    write_pages(spark.createDataFrame([], SCHEMA), path, "2025-01-01T00:00:00Z")
    assert page_captures(read_captures(spark, path)).collect() == []

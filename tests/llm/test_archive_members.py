"""Archives as other tools write them; the records are made up for the test."""

from __future__ import annotations

import gzip
import os
import tempfile

from tillroll.llm import warc


def _record(number: int) -> bytes:
    body = f"HTTP/1.1 200 OK\r\n\r\npage {number}".encode()
    head = f"WARC/1.0\r\nWARC-Type: response\r\nX-Capture-ID: {number}\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    return head + body + b"\r\n\r\n"


def test_every_gzip_member_is_read(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part-0.gz"), "wb") as archive:
        archive.write(b"".join(gzip.compress(_record(n)) for n in range(5)))
    records = warc.read_archives(spark, folder).orderBy("capture_id").collect()
    assert [(r.capture_id, bytes(r.payload)) for r in records] == [(n, f"page {n}".encode()) for n in range(5)]


def test_archives_hold_a_limited_number_of_records(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "archives")
    pages = spark.range(25).selectExpr("id AS capture_id", "'http://a' AS url", "string(id) AS html").coalesce(1)
    warc.write_archives(pages, folder, "2024-01-01T00:00:00Z", records_per_archive=10)
    assert len([f for f in os.listdir(folder) if f.startswith("part-")]) >= 3
    assert warc.read_archives(spark, folder).count() == 25

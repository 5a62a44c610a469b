"""WARC archives: writing captures, reading records back, and resolving revisits.

An archive is written with Spark's text writer: a record ends with the blank
lines that the writer puts between rows, so any file system Spark can write
to will do.  Payloads may hold blank lines themselves; the reader therefore
follows each record's Content-Length.
"""

from __future__ import annotations

import base64
import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.storage import stored

_RECORD_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD_SCHEMA = """record_id string, record_type string, capture_id bigint, url string, date string,
payload_digest string, refers_to_id string, payload binary"""


@F.arrow_udf(T.StringType())
def _base32(hex_digests: pa.Array) -> pa.Array:
    return pa.array([d and base64.b32encode(bytes.fromhex(d)).decode() for d in hex_digests.to_pylist()], pa.string())


def base32_digest(payload: Column) -> Column:
    """SHA-1 of a binary or string column as 32 base32 letters, the form WARC headers use; null for null."""
    return _base32(F.sha1(payload))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Decide per capture whether it is stored whole or refers to an equal one.

    ``captures`` has ``capture_id``, ``payload_digest`` and any further columns.
    Among equal payloads the one with the largest ``capture_id`` is the
    ``response``; the others are ``revisit`` records whose ``refers_to`` names
    it.  A null id ranks lowest.  Rows that repeat the chosen id together with
    its payload are responses too, since a record cannot revisit itself.

    Only digests that occur more than once are joined back.  They are counted
    before the shuffle and stored first, so that a digest shared by a large
    part of all rows is one row on that side and its captures can be split.
    """
    originals = (
        captures.select("payload_digest", "capture_id")
        .groupBy("payload_digest")
        .agg(F.count(F.lit(1)).alias("_copies"), F.max("capture_id").alias("_original"))
        .where("_copies > 1")
        .drop("_copies")
        .withColumnRenamed("payload_digest", "_digest")
    )
    joined = captures.join(
        stored(originals, "originals"), F.col("payload_digest") == F.col("_digest"), "left"
    )
    revisit = F.col("_digest").isNotNull() & ~F.col("capture_id").eqNullSafe(F.col("_original"))
    return (
        joined.withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisit, F.col("_original")))
        .drop("_digest", "_original")
    )


def _record_id(capture_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws("|", F.coalesce(capture_id.cast("string"), F.lit("none")), digest))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(
    captures: DataFrame, path: str, date: str, compression: str = "gzip", records_per_archive: int = 20_000
) -> None:
    """Write one record per capture with fresh headers; equal payloads are stored once.

    ``captures`` has ``capture_id``, ``url`` and ``html``.  A null html counts as
    empty, a null url or id leaves its header out, and line breaks in a url are
    removed.  Each partition becomes one archive below the new folder ``path``, or
    several of at most ``records_per_archive`` records.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = captures.select("capture_id", "url", html.alias("html")).withColumn(
        "payload_digest", base32_digest(F.col("html"))
    )
    resolved = resolve_revisits(rows)
    is_response = F.col("record_type") == "response"
    body = F.when(is_response, F.concat(F.lit(_HTTP_HEAD), F.col("html"))).otherwise("")

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        header("WARC-Type", F.col("record_type")),
        header("WARC-Record-ID", _record_id(F.col("capture_id"), F.col("payload_digest"))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        header("X-Capture-ID", F.col("capture_id").cast("string")),
        F.when(
            ~is_response,
            F.concat_ws(
                "\r\n",
                header("WARC-Refers-To", _record_id(F.col("refers_to"), F.col("payload_digest"))),
                header("WARC-Profile", F.lit(_PROFILE)),
            ),
        ),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(body).cast("string")),
    )
    record = F.concat(head, F.lit("\r\n\r\n"), body).alias("value")
    archives = resolved.select(record).write.option("maxRecordsPerFile", records_per_archive)
    archives.option("lineSep", _RECORD_END).option("compression", compression).text(path)


_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")


def parse_archive(data: memoryview | bytes) -> Iterator[dict]:
    """Records of one uncompressed archive, in file order."""
    data, at = bytes(data), 0
    while (at := data.find(b"WARC/1.", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        fields = {k.lower(): v for k, v in _FIELD.findall(data, data.index(b"\r\n", at), end)}
        length = int(fields[b"content-length"])
        body = data[end + 4 : end + 4 + length]
        at = end + 4 + length

        def text(name: bytes, fields: dict = fields) -> str | None:
            return fields[name].decode("utf-8") if name in fields else None

        capture, kind = text(b"x-capture-id"), text(b"warc-type")
        yield {
            "record_id": text(b"warc-record-id"),
            "record_type": kind,
            "capture_id": int(capture) if capture else None,
            "url": text(b"warc-target-uri"),
            "date": text(b"warc-date"),
            "payload_digest": (text(b"warc-payload-digest") or "").removeprefix("sha1:"),
            "refers_to_id": text(b"warc-refers-to"),
            "payload": body.partition(b"\r\n\r\n")[2] if kind == "response" else None,
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``, one row each, in the columns of ``RECORD_SCHEMA``.

    An archive is parsed in the task that reads it, so archives should stay
    within a few hundred megabytes; the writer limits their records.
    """
    schema = pa.schema(
        [(n, pa.int64() if n == "capture_id" else pa.binary() if n == "payload" else pa.string())
         for n in re.findall(r"(\w+) \w+", RECORD_SCHEMA)]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_buffer()
                if data[:2] == b"\x1f\x8b":
                    # Archives usually hold one gzip member per record.
                    data = gzip.GzipFile(fileobj=io.BytesIO(data)).read()
                rows, size = [], 0
                for record in parse_archive(data):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, RECORD_SCHEMA)


def follow_revisits(records: DataFrame) -> DataFrame:
    """Give every record its payload's length and the capture its revisit refers to.

    Record headers only are shuffled: revisits meet their original responses by
    payload digest, payloads stay where they are.
    """
    headers = records.select(
        "capture_id", "url", "payload_digest", "record_type", "record_id", "refers_to_id",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    )
    headers = stored(headers, "record-headers")
    revisited = headers.where("record_type = 'revisit'").select("payload_digest").distinct()
    originals = (
        headers.where("record_type = 'response'")
        .join(revisited, "payload_digest", "left_semi")
        .groupBy("payload_digest")
        .agg(F.max("capture_id").alias("_original"), F.max("payload_bytes").alias("_bytes"))
        .withColumnRenamed("payload_digest", "_digest")
    )
    revisit = F.col("record_type") == "revisit"
    return (
        headers.join(stored(originals, "revisited"), F.col("payload_digest") == F.col("_digest"), "left")
        .withColumn("refers_to", F.when(revisit, F.col("_original")))
        .withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes"))
        .drop("_digest", "_original", "_bytes")
    )

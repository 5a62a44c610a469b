"""Streaming queries: run the ingest stream over the folder's invoice lines, then read its outputs.

All of them share one ingest job per input folder: the first call processes
the stream, later calls resume from its checkpoint, process files that have
arrived since, and read the stored results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.inputs import table_path
from tillroll.plans.reference_sql import with_checked
from tillroll.session import ensure_utc, job_root
from tillroll.streaming import ingest


def _ingest(spark: SparkSession, tables_dir: str) -> ingest.IngestLayout:
    ensure_utc(spark)
    lines = table_path(tables_dir, "invoice_lines")
    return ingest.run_ingest(spark, lines, job_root(spark, "stream", tables_dir))


def stream_ingest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingested_clean_lines(spark, _ingest(spark, tables_dir))


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingested_quarantine(spark, _ingest(spark, tables_dir))


def stream_hourly_country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.hourly_country_revenue(spark, _ingest(spark, tables_dir))


def stream_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.late_lines(spark, _ingest(spark, tables_dir))


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.daily_revenue_totals(spark, _ingest(spark, tables_dir))


def stream_customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.customer_activity(spark, _ingest(spark, tables_dir))


def stream_late_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.late_line_counts(spark, _ingest(spark, tables_dir))


_UTC_RECEIVED = "timezone('UTC', received_at)"

STREAM_INGEST_LINES_SQL = with_checked("SELECT * FROM clean")

STREAM_QUARANTINE_SQL = with_checked(
    "SELECT line_id, source_file, file_line, reason FROM checked WHERE reason IS NOT NULL"
)

STREAM_HOURLY_COUNTRY_REVENUE_SQL = with_checked(
    f"""SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, country,
              CAST(sum(line_revenue) AS DECIMAL(38,4)) AS revenue, CAST(count(*) AS BIGINT) AS lines,
              CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices
       FROM (SELECT c.*, date_trunc('hour', c.invoice_date) AS window_start, k.received_utc
             FROM clean c JOIN (SELECT line_id, {_UTC_RECEIVED} AS received_utc FROM checked) k USING (line_id))
       WHERE received_utc <= window_start + INTERVAL 1 HOUR + INTERVAL 48 HOUR
       GROUP BY window_start, country"""
)

STREAM_LATE_LINES_SQL = with_checked(
    f"""SELECT c.line_id, date_trunc('hour', c.invoice_date) AS window_start, c.country, k.received_at,
              c.line_revenue
       FROM clean c JOIN (SELECT line_id, received_at, {_UTC_RECEIVED} AS received_utc FROM checked) k USING (line_id)
       WHERE k.received_utc > date_trunc('hour', c.invoice_date) + INTERVAL 1 HOUR + INTERVAL 48 HOUR"""
)

STREAM_DAILY_REVENUE_SQL = with_checked(
    """SELECT CAST(invoice_date AS DATE) AS full_date, CAST(sum(line_revenue) AS DECIMAL(38,4)) AS daily_revenue,
              CAST(count(*) AS BIGINT) AS lines
       FROM clean GROUP BY 1"""
)

STREAM_CUSTOMER_ACTIVITY_SQL = with_checked(
    """SELECT c.customer_id, f.first_line_id, l.country, c.first_invoice_date, c.last_invoice_date, c.lines, c.monetary
       FROM (SELECT customer_id, min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
                    CAST(count(*) AS BIGINT) AS lines, CAST(sum(line_revenue) AS DECIMAL(38,4)) AS monetary
             FROM clean GROUP BY customer_id) c
       JOIN (SELECT customer_id, CAST(min(line_id) AS BIGINT) AS first_line_id FROM clean GROUP BY customer_id) f
         USING (customer_id)
       JOIN clean l ON l.line_id = f.first_line_id"""
)

STREAM_LATE_LINE_COUNTS_SQL = with_checked(
    f"""SELECT CAST({_UTC_RECEIVED} AS DATE) AS arrival_date,
              CAST(count(*) AS BIGINT) AS arrived,
              CAST(count(*) FILTER (WHERE reason = 'redelivered') AS BIGINT) AS redelivered,
              CAST(count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'redelivered') AS BIGINT) AS rejected,
              CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS clean,
              CAST(count(*) FILTER (WHERE reason IS NULL
                                    AND {_UTC_RECEIVED} > invoice_date + INTERVAL 48 HOUR) AS BIGINT) AS late
       FROM checked GROUP BY 1"""
)

"""Cleaning and validation queries over the raw invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning as ops
from tillroll.plans.inputs import checked, raw_lines
from tillroll.plans.reference_sql import cell, missing, with_checked

_CSV = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")

MAP_NULL_TOKENS_SQL = (
    "SELECT line_id, source_file, file_line, received_at, "
    + ", ".join(f"{cell(c)} AS {c}" for c in _CSV)
    + " FROM invoice_lines"
)

NORMALIZE_COLUMNS_SQL = """
SELECT line_id, source_file, file_line, received_at, InvoiceNo AS invoice_no, StockCode AS stock_code,
       Description AS description, Quantity AS quantity, InvoiceDate AS invoice_date,
       UnitPrice AS unit_price, CustomerID AS customer_id, Country AS country
FROM invoice_lines
"""

DEDUPE_REDELIVERED_LINES_SQL = """
SELECT line_id, source_file, file_line, received_at, InvoiceNo, StockCode, Description, Quantity,
       InvoiceDate, UnitPrice, CustomerID, Country
FROM invoice_lines
QUALIFY row_number() OVER (PARTITION BY source_file, file_line ORDER BY line_id) = 1
"""

FILTER_VALID_LINES_SQL = with_checked(
    "SELECT line_id, q AS quantity, p AS unit_price FROM parsed WHERE NOT redelivered AND q > 0 AND p > 0"
)

DROP_INCOMPLETE_LINES_SQL = with_checked(
    f"SELECT line_id, CustomerID, Description FROM marked WHERE NOT redelivered "
    f"AND NOT {missing('CustomerID')} AND NOT {missing('Description')}"
)

COERCE_LINE_TYPES_SQL = with_checked(
    "SELECT line_id, c AS customer_id, CAST(d AS TIMESTAMP) AS invoice_date FROM parsed WHERE NOT redelivered"
)

CLEAN_INVOICE_LINES_SQL = with_checked("SELECT * FROM clean")

QUARANTINE_INVALID_LINES_SQL = with_checked(
    "SELECT line_id, source_file, file_line, reason FROM checked WHERE reason IS NOT NULL"
)

REJECTED_LINE_COUNTS_SQL = with_checked(
    """SELECT reason, CAST(sum(n) AS BIGINT) AS lines FROM (
         SELECT COALESCE(reason, 'clean') AS reason, count(*) AS n FROM checked GROUP BY 1
         UNION ALL SELECT 'clean', 0)
       GROUP BY reason"""
)


def map_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.map_null_tokens(raw_lines(spark, tables_dir))


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.normalize_columns(raw_lines(spark, tables_dir))


def dedupe_redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedupe_redelivered_lines(raw_lines(spark, tables_dir))


def filter_valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_valid_lines(ops.dedupe_redelivered_lines(raw_lines(spark, tables_dir)))


def drop_incomplete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.drop_incomplete_lines(ops.dedupe_redelivered_lines(raw_lines(spark, tables_dir)))


def coerce_line_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.coerce_line_types(ops.dedupe_redelivered_lines(raw_lines(spark, tables_dir)))


def clean_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.clean_from_checked(checked(spark, tables_dir))


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.quarantine_from_checked(checked(spark, tables_dir))


def rejected_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rejected_line_counts(checked(spark, tables_dir))

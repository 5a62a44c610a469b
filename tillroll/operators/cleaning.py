"""Cleaning and validation of raw invoice lines.

The raw table keeps the exporter's eight text cells under their CSV names.
Validation is one narrow projection (no shuffle) that gives every row
either the clean typed columns or the first reason it was set aside; the
only shuffle is the re-delivery check, keyed by (source_file, file_line),
a key with no hot values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import (
    is_missing,
    missing_to_null,
    normalize_customer_id,
    parse_invoice_date,
    parse_price,
    parse_quantity,
)
from tillroll.sources.invoice_lines import CSV_COLUMNS
from tillroll.sources.tables import store_once

# CSV header -> column name used by the warehouse.
DEFAULT_COLUMN_NAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Reasons a row is set aside, in the order the checks run.
REJECT_REASONS = (
    "redelivered",
    "bad_quantity",
    "non_positive_quantity",
    "bad_price",
    "non_positive_price",
    "missing_customer",
    "missing_description",
    "bad_customer_id",
    "bad_date",
)

CLEAN_COLUMNS = (
    "line_id",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "line_revenue",
)


def normalize_columns(raw: DataFrame, mapping: Mapping[str, str] = DEFAULT_COLUMN_NAMES) -> DataFrame:
    """Trim white space from headers and rename the CSV columns to snake case.

    Other columns keep their name and position; values are untouched.
    """
    stripped = [c.strip() for c in raw.columns]
    renamed = [mapping.get(c, c) for c in stripped]
    return raw.toDF(*renamed)


def map_null_tokens(raw: DataFrame, columns: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """Turn the exporter's missing-value tokens into nulls in the CSV columns."""
    targets = set(columns)
    return raw.select(
        *[missing_to_null(c).alias(c) if c in targets else F.col(c) for c in raw.columns]
    )


def _lines_near_copies(raw: DataFrame) -> DataFrame:
    """Keys of the lines in those blocks of 64 neighbouring file lines where a line occurs again.

    A block is one row with a bit for each line number seen: it holds copies if it has
    more rows than bits.  So lines that came once are never grouped one by one.
    """
    keys = raw.select("source_file", "file_line", "line_id", F.shiftright("file_line", 6).alias("_block"))
    blocks = (
        keys.groupBy("source_file", "_block")
        .agg(F.count(F.lit(1)).alias("_n"), F.bit_or(F.expr("shiftleft(1L, int(file_line & 63))")).alias("_seen"))
        .where(F.col("_n") > F.bit_count("_seen"))
        .select("source_file", "_block")
    )
    return keys.join(store_once(blocks, "repeated-blocks"), ["source_file", "_block"], "left_semi")


def mark_redelivered(raw: DataFrame) -> DataFrame:
    """Add ``redelivered``: true for every copy of a file line but its first arrival.

    The first arrival is the row with the smallest line_id for its
    (source_file, file_line).  Rows with the same cells on other file lines
    are separate lines and stay.

    Copies are found on the three key columns alone and stored, so the wide
    rows are read once and joined to a table whose size Spark knows: a small
    one is broadcast, and the rows aren't shuffled.
    """
    copies = (
        _lines_near_copies(raw)
        .groupBy("source_file", "file_line")
        .agg(F.min("line_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("source_file", "file_line", "_first_id")
    )
    copies = store_once(copies, "repeated-lines")
    redelivered = F.coalesce(F.col("line_id") != F.col("_first_id"), F.lit(False))
    return raw.join(copies, ["source_file", "file_line"], "left").select(
        *raw.columns, redelivered.alias("redelivered")
    )


def dedupe_redelivered_lines(raw: DataFrame) -> DataFrame:
    """Keep each (source_file, file_line) once: its first arrival, all columns unchanged."""
    return mark_redelivered(raw).where(~F.col("redelivered")).drop("redelivered")


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Lines with a whole, positive quantity and a well-formed, positive price."""
    typed = lines.select(
        "line_id",
        parse_quantity("Quantity").alias("quantity"),
        parse_price("UnitPrice").alias("unit_price"),
    )
    return typed.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))


def drop_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Lines that name both a customer and a description (cells kept as written)."""
    return lines.where(~is_missing("CustomerID") & ~is_missing("Description")).select(
        "line_id", "CustomerID", "Description"
    )


def coerce_line_types(lines: DataFrame) -> DataFrame:
    """Customer numbers as integer text and invoice times as timestamp_ntz."""
    return lines.select(
        "line_id",
        normalize_customer_id("CustomerID").alias("customer_id"),
        parse_invoice_date("InvoiceDate").alias("invoice_date"),
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Typed columns plus ``reason``, the first failed check (null for a clean line).

    Expects one row per file line (re-deliveries already marked or removed);
    a ``redelivered`` column, when present, is honoured as the first check.
    Narrow: runs inside the scan's stage.
    """
    quantity = parse_quantity("Quantity")
    price = parse_price("UnitPrice")
    customer = normalize_customer_id("CustomerID")
    when_date = parse_invoice_date("InvoiceDate")
    typed = lines.select(
        "*",
        quantity.alias("_quantity"),
        price.alias("_price"),
        customer.alias("_customer"),
        when_date.alias("_date"),
    )
    redelivered = F.col("redelivered") if "redelivered" in lines.columns else F.lit(False)
    reason = (
        F.when(redelivered, "redelivered")
        .when(F.col("_quantity").isNull(), "bad_quantity")
        .when(F.col("_quantity") <= 0, "non_positive_quantity")
        .when(F.col("_price").isNull(), "bad_price")
        .when(F.col("_price") <= 0, "non_positive_price")
        .when(is_missing("CustomerID"), "missing_customer")
        .when(is_missing("Description"), "missing_description")
        .when(F.col("_customer").isNull(), "bad_customer_id")
        .when(F.col("_date").isNull(), "bad_date")
    )
    return typed.select(
        "line_id",
        "source_file",
        "file_line",
        "received_at",
        missing_to_null("InvoiceNo").alias("invoice_no"),
        missing_to_null("StockCode").alias("stock_code"),
        missing_to_null("Description").alias("description"),
        F.col("_quantity").alias("quantity"),
        F.col("_date").alias("invoice_date"),
        F.col("_price").alias("unit_price"),
        F.col("_customer").alias("customer_id"),
        missing_to_null("Country").alias("country"),
        (F.col("_quantity") * F.col("_price")).alias("line_revenue"),
        reason.alias("reason"),
    )


def checked_lines(raw: DataFrame) -> DataFrame:
    """Every raw row with its typed columns and reason; re-delivered copies included."""
    return check_lines(mark_redelivered(raw))


def clean_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantine_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "line_id", "source_file", "file_line", "reason"
    )


def clean_invoice_lines(raw: DataFrame) -> DataFrame:
    """The clean, typed lines every warehouse, mining and report job starts from."""
    return clean_from_checked(checked_lines(raw))


def quarantine_invalid_lines(raw: DataFrame) -> DataFrame:
    """Every raw row that is not a clean line, with the reason it was set aside."""
    return quarantine_from_checked(checked_lines(raw))


def rejected_line_counts(checked: DataFrame) -> DataFrame:
    """Rows per outcome: each reason that occurs, plus 'clean' (0 when none)."""
    outcome = F.coalesce(F.col("reason"), F.lit("clean"))
    counts = checked.groupBy(outcome.alias("reason")).agg(F.count(F.lit(1)).alias("lines"))
    clean_row = checked.sparkSession.createDataFrame([("clean", 0)], "reason string, lines bigint")
    return (
        counts.unionByName(clean_row)
        .groupBy("reason")
        .agg(F.sum("lines").cast("bigint").alias("lines"))
    )

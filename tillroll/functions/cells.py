"""Expressions that read the exporter's text cells.

Every function takes and returns a Column, so the checks run inside
whole-stage code generation on the executors, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts the exporter writes for a missing value (the empty string plus
# the tokens pandas reads as NaN by default).  Compared exactly: case and
# surrounding spaces matter, so ' ' or 'NAN' are values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Formats the exporter uses for InvoiceDate: month first, hour 0-23.
INVOICE_DATE_FORMATS = ("M/d/yyyy H:mm", "M/d/yyyy H:mm:ss", "yyyy-MM-dd HH:mm:ss")

QUANTITY_PATTERN = r"^[+-]?[0-9]+$"
PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,4})?$"
CUSTOMER_ID_PATTERN = r"^0*([0-9]+)(\.0*)?$"  # the group lacks leading zeros, but keeps one of '000'


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: Column | str) -> Column:
    """True for a null cell or one of the exporter's missing-value tokens."""
    c = as_column(col)
    return c.isNull() | c.isin(*NULL_TOKENS)


def missing_to_null(col: Column | str) -> Column:
    c = as_column(col)
    return F.when(is_missing(c), F.lit(None).cast("string")).otherwise(c)


# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_space(col: Column | str) -> Column:
    """Trim leading and trailing white space (spaces, tabs, line breaks); no regex."""
    return F.btrim(as_column(col), F.lit(WHITE_SPACE))


def parse_quantity(col: Column | str) -> Column:
    """Whole-number quantity as int; null when missing, fractional or not a number."""
    t = strip_space(missing_to_null(col))
    return F.when(t.rlike(QUANTITY_PATTERN), t.try_cast("int"))


def parse_price(col: Column | str) -> Column:
    """Unit price as decimal(18,4); null when missing or malformed (e.g. '1,250.00')."""
    t = strip_space(missing_to_null(col))
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast("decimal(18,4)"))


def normalize_customer_id(col: Column | str) -> Column:
    """'17850.0', '17850' and ' 17850' all become '17850'; anything else is null."""
    t = strip_space(missing_to_null(col))
    return F.nullif(F.regexp_extract(t, CUSTOMER_ID_PATTERN, 1), F.lit(""))


def parse_invoice_date(col: Column | str, formats: tuple[str, ...] = INVOICE_DATE_FORMATS) -> Column:
    """Invoice time as timestamp_ntz; null when missing or no format gives a real time.

    Parsed on the session clock, which jobs pin to UTC, so the wall-clock
    value is kept as written.
    """
    t = missing_to_null(col)
    parsed = [F.try_to_timestamp(t, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def round_half_away(col: Column | str, scale: int) -> Column:
    """Round half away from zero (Spark's ROUND is HALF_UP on the decimal value)."""
    return F.round(as_column(col), scale)


def date_key(col: Column | str) -> Column:
    """yyyymmdd of a date or timestamp as int."""
    d = F.to_date(as_column(col))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")

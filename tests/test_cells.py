"""Cell parsing and validation on small made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions import cells
from tillroll.operators import cleaning
from tillroll.sources.invoice_lines import RAW_LINES_SCHEMA


def _values(spark, fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_missing_tokens_are_exact(spark):
    # Made-up cells: the exporter's tokens, near misses and real values.
    texts = ["", "NaN", "nan", "N/A", "NA", "null", "#N/A N/A", " ", "NAN", "n/A", " NA", "x"]
    got = _values(spark, cells.missing_to_null, texts)
    assert got == [None] * 7 + [" ", "NAN", "n/A", " NA", "x"]


def test_quantity_parsing(spark):
    texts = ["6", " 6", "+5", "-3", "12.5", "1O", "six", "-", None, "NA", "99999999999", "0"]
    assert _values(spark, cells.parse_quantity, texts) == [6, 6, 5, -3, None, None, None, None, None, None, None, 0]


def test_price_parsing(spark):
    texts = ["2.5", "0.125", "1.2345", "1.23456", "1,250.00", "-8071.58", "5.", ".5", "3"]
    got = _values(spark, cells.parse_price, texts)
    assert got == [
        Decimal("2.5000"),
        Decimal("0.1250"),
        Decimal("1.2345"),
        None,
        None,
        Decimal("-8071.5800"),
        None,
        None,
        Decimal("3.0000"),
    ]


def test_customer_id_normalisation(spark):
    texts = ["17850.0", "17850", " 17850", "17850\t", "0012", "000", "17850.", "17850.5", "abc", "１２３", "", None]
    got = _values(spark, cells.normalize_customer_id, texts)
    assert got == ["17850", "17850", "17850", "17850", "12", "0", "17850", None, None, None, None, None]


def test_invoice_date_formats(spark):
    texts = ["12/1/2010 8:26", "12/01/2010 08:26:07", "2011-03-04 10:15:00", "13/3/2011 15:32", "2/30/2011 1:00", "N/A", None]
    got = _values(spark, cells.parse_invoice_date, texts)
    assert got == [
        dt.datetime(2010, 12, 1, 8, 26),
        dt.datetime(2010, 12, 1, 8, 26, 7),
        dt.datetime(2011, 3, 4, 10, 15),
        None,
        None,
        None,
        None,
    ]


def _raw(spark, rows):
    stamp = dt.datetime(2011, 1, 1, 0, 0)
    full = [(i + 1, f, ln, stamp, *cells_) for i, (f, ln, cells_) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_LINES_SCHEMA)


def test_reasons_follow_check_order(spark):
    # Made-up raw lines, one per outcome.
    rows = [
        ("a.csv", 1, ("1", "A1", "MUG", "2", "12/1/2010 8:26", "2.50", "9.0", "UK")),
        ("a.csv", 1, ("1", "A1", "MUG", "2", "12/1/2010 8:26", "2.50", "9.0", "UK")),
        ("a.csv", 2, ("1", "A1", "MUG", "1O", "12/1/2010 8:26", "2.50", "9", "UK")),
        ("a.csv", 3, ("C2", "A1", "MUG", "-2", "12/1/2010 8:26", "2.50", "9", "UK")),
        ("a.csv", 4, ("3", "A1", "MUG", "2", "12/1/2010 8:26", "1,250.00", "9", "UK")),
        ("a.csv", 5, ("3", "A1", "damaged", "2", "12/1/2010 8:26", "0", None, "UK")),
        ("a.csv", 6, ("3", "A1", "MUG", "2", "12/1/2010 8:26", "2.5", "NaN", "UK")),
        ("a.csv", 7, ("3", "A1", "", "2", "12/1/2010 8:26", "2.5", "9", "UK")),
        ("a.csv", 8, ("3", "A1", "MUG", "2", "12/1/2010 8:26", "2.5", "abc", "UK")),
        ("a.csv", 9, ("3", "A1", "MUG", "2", "2011-02-30 10:00:00", "2.5", "9", "UK")),
        ("a.csv", 10, ("3", None, "MUG ", " 3 ", "2011-02-03 10:00:00", "2.125", " 9.00", None)),
    ]
    checked = cleaning.checked_lines(_raw(spark, rows))
    got = {r["line_id"]: r["reason"] for r in checked.collect()}
    assert got == {
        1: None,
        2: "redelivered",
        3: "bad_quantity",
        4: "non_positive_quantity",
        5: "bad_price",
        6: "non_positive_price",
        7: "missing_customer",
        8: "missing_description",
        9: "bad_customer_id",
        10: "bad_date",
        11: None,
    }
    clean = {r["line_id"]: r for r in cleaning.clean_from_checked(checked).collect()}
    last = clean[11]
    assert last["description"] == "MUG " and last["stock_code"] is None and last["country"] is None
    assert last["customer_id"] == "9" and last["quantity"] == 3
    assert last["line_revenue"] == Decimal("6.3750")


def test_normalize_columns_strips_headers(spark):
    df = spark.createDataFrame([("1", "2", "x")], "` InvoiceNo ` string, Quantity string, other string")
    out = cleaning.normalize_columns(df)
    assert out.columns == ["invoice_no", "quantity", "other"]

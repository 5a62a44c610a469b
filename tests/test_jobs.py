"""Stored-output jobs: reruns, round trips, rule files and the CSV reader."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets as basket_ops
from tillroll.operators.cleaning import clean_invoice_lines
from tillroll.operators.warehouse import build_warehouse, load_summary
from tillroll.plans import jobs, rules
from tillroll.sources.invoice_lines import read_sales_csv
from tillroll.sources.rules_json import read_rules, write_rules
from tillroll.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_load_twice_gives_identical_tables(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = os.path.join(sf_small, "invoice_lines.parquet")
    first = jobs.run_load(spark, lines, root).collect()
    snapshot = {n: read_table(spark, root, n).collect() for n in ("dim_customer", "dim_product", "fact_sales_line")}
    second = jobs.run_load(spark, lines, root).collect()
    assert first == second
    for name, rows in snapshot.items():
        assert sorted(map(tuple, read_table(spark, root, name).collect())) == sorted(map(tuple, rows))


def test_checked_lines_are_stored_without_a_folder_for_each_status(spark, sf_small):
    """Such folders would make every task sort its wide rows before it writes them."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = os.path.join(sf_small, "invoice_lines.parquet")
    jobs.run_load(spark, lines, root)
    assert not [name for name in os.listdir(f"{root}/lines") if name.startswith("status=")]
    clean, rejected = jobs.stored_clean_lines(spark, root), jobs.stored_quarantine(spark, root)
    assert _same(clean, clean_invoice_lines(spark.read.parquet(lines)))
    assert rejected.count() == spark.read.parquet(lines).count() - clean.count()


def test_roundtrip_reports_same(spark, sf_small):
    rows = jobs.warehouse_roundtrip(spark, sf_small).collect()
    assert len(rows) == 6 and all(r["same"] for r in rows)


def test_forecast_job_refuses_zero_days(spark, sf_small):
    with pytest.raises(ValueError):
        jobs.revenue_forecast_job(spark, sf_small, 0)


def test_rules_file_round_trip(spark):
    # Made-up rules, with non-ASCII and trailing-space descriptions.
    rows = [
        (["CAFÉ SIGN", "RED MUG "], ["FJÄLL TRAY"], 0.03681, 0.578612, 10.958612),
        (["A"], ["B", "C"], 0.02, 0.3, 7.10625),
    ]
    df = spark.createDataFrame(rows, "antecedents array<string>, consequents array<string>, support double, confidence double, lift double")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "rules.json")
    write_rules(df, path)
    write_rules(df, path)
    back = read_rules(spark, path).orderBy("rule_no").collect()
    assert [r["rule_no"] for r in back] == [1, 2]
    assert back[0]["antecedents"] == ["CAFÉ SIGN", "RED MUG "]
    assert (back[0]["support"], back[0]["confidence"], back[0]["lift"]) == (0.0368, 0.5786, 10.9586)
    assert back[1]["lift"] == 7.1063
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    text = open(os.path.join(path, files[0]), encoding="utf-8").read()
    assert text.startswith("[") and text.rstrip().endswith("]") and "CAFÉ" in text


def test_empty_rules_write_an_empty_array(spark):
    df = spark.createDataFrame([], "antecedents array<string>, consequents array<string>, support double, confidence double, lift double")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "rules.json")
    write_rules(df, path)
    assert read_rules(spark, path).count() == 0


def test_saved_rule_files_parse(spark, sf_small):
    parsed = rules.read_rule_files(spark, sf_small)
    bad = {r["file_id"] for r in rules.unreadable_rule_files(spark, sf_small).collect()}
    assert bad and not parsed.where(F.col("file_id").isin(list(bad))).count()
    assert parsed.where(F.isnan("confidence") | F.isnan("support") | F.isnan("lift")).count() >= 1
    tiers = rules.rule_lift_tiers(spark, sf_small)
    assert tiers.where(F.isnan("lift") & (F.col("tier") != "low")).count() == 0


HAND_CSV = (
    "InvoiceNo,StockCode,Description, Quantity ,InvoiceDate,UnitPrice,CustomerID,Country\n"
    '1001,A1,"RED MUG ",2,12/30/2010 8:26,2.50,9.0,United Kingdom\n'
    "1001,B2,CAFÉ SIGN,1,12/30/2010 8:26,10.00,9.0,United Kingdom\n"
    "1002,A1,MUG RENAMED,4,12/31/2010 9:00,2.50,10,France\n"
    '1003,C3,"FRAME 7"", OAK",4,1/2/2011 14:05,5.00,10,United Kingdom\n'
    '1004,D4,"RED MUG ",1,1/2/2011 15:00,3.00,11,United Kingdom\n'
    "1004,B2,CAFÉ SIGN,4,1/2/2011 15:00,10.00,11,United Kingdom\n"
    "1004,B2,CAFÉ SIGN,4,1/2/2011 15:00,10.00,11,United Kingdom\n"
    '1005,C3,"FRAME 7"", OAK",12,1/5/2011 10:30,5.00,12,Germany\n'
    'C1006,A1,"RED MUG ",-2,1/5/2011 11:00,2.50,9,United Kingdom\n'
    '1007,A1,"RED MUG ",1,1/5/2011 12:00,0,12,Germany\n'
    '1008,A1,"RED MUG ",1,1/6/2011 12:00,2.50,,Germany\n'
    "1009,E5,,1,1/6/2011 13:00,2.50,13,Spain\n"
    "1010,E5,NA,1,1/6/2011 14:00,2.50,13,Spain\n"
)


def test_hand_written_csv_end_to_end(spark):
    # A small made-up export file, written in the exporter's ISO-8859-1 encoding.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "export_20110106_000.csv")
    with open(path, "w", encoding="iso-8859-1") as fh:
        fh.write(HAND_CSV)
    raw = read_sales_csv(spark, path)
    assert raw.count() == 13
    clean = clean_invoice_lines(raw)
    assert clean.count() == 8
    wh = build_warehouse(clean)
    summary = load_summary(wh).first()
    assert summary["total_revenue"] == Decimal("188.00")
    assert (summary["unique_customers"], summary["unique_products"], summary["unique_dates"]) == (4, 4, 4)
    products = {r["stock_code"]: (r["product_key"], r["description"]) for r in wh.dim_product.collect()}
    assert products == {"A1": (1, "RED MUG "), "B2": (2, "CAFÉ SIGN"), "C3": (3, 'FRAME 7", OAK'), "D4": (4, "RED MUG ")}
    from tillroll.operators.reports import revenue_by_country

    countries = {r["country"]: (r["revenue"], r["orders"]) for r in revenue_by_country(wh, None).collect()}
    assert countries == {
        "United Kingdom": (Decimal("98.0000"), 2),
        "Germany": (Decimal("60.0000"), 1),
        "France": (Decimal("30.0000"), 2),
    }
    lines = basket_ops.basket_lines(wh, "United Kingdom")
    baskets = basket_ops.build_baskets(lines, basket_ops.top_basket_items(lines, 50))
    _, itemsets, mined = basket_ops.mine_rules(lines, 50, 5000, 42, 0.02, 0.3)
    assert itemsets.count() == 3 and mined.count() == 2
    assert {tuple(r["items"]) for r in baskets.collect()} == {("CAFÉ SIGN", "RED MUG ")}


def test_tables_are_compared_as_multisets(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    assert jobs.same_multiset(rows, rows.orderBy("b"))
    assert not jobs.same_multiset(rows, rows.distinct())
    assert not jobs.same_multiset(rows.limit(0), rows)

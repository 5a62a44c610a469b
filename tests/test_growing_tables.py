"""Tables that grow with the shop are shuffled into joins, never copied whole through the driver."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tillroll.operators import reports
from tillroll.operators import segmentation as seg
from tillroll.operators.warehouse import Warehouse, fact_sales_line, new_keyed_members


def _joins(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [word for word in plan.replace("(", " ").split() if word.endswith("Join")]


@pytest.fixture(scope="module")
def shop(spark):
    """A made-up shop with two customers, small enough for Spark to broadcast any of its tables."""
    return Warehouse(
        dim_date=spark.sql("SELECT 20110102 AS date_key, DATE'2011-01-02' AS full_date"),
        dim_customer=spark.createDataFrame([(1, "11", "Norway"), (2, "12", "Spain")], "customer_key long, customer_id string, country string"),
        dim_product=spark.createDataFrame([(1, "A", "MUG")], "product_key long, stock_code string, description string"),
        fact_sales_line=spark.createDataFrame(
            [("i1", 20110102, 1, 1, 2, Decimal(3), Decimal(6)), ("i2", 20110102, 2, 1, 1, Decimal(3), Decimal(3))],
            "invoice_no string, date_key int, customer_key long, product_key long, quantity int, unit_price decimal(18,4), line_revenue decimal(29,4)",
        ),
    )


def test_country_report_shuffles_customers(shop):
    report = reports.revenue_by_country(shop)
    assert _joins(report) == ["ShuffledHashJoin"]
    assert [(r["country"], r["revenue"], r["orders"]) for r in report.collect()] == [("Norway", 6, 1), ("Spain", 3, 1)]


def test_fact_shuffles_customers(spark, shop):
    clean = spark.createDataFrame(
        [("i1", datetime(2011, 1, 2, 10), "12", "A", 1, Decimal(3), Decimal(3))],
        "invoice_no string, invoice_date timestamp_ntz, customer_id string, stock_code string, quantity int,"
        " unit_price decimal(18,4), line_revenue decimal(29,4)",
    )
    fact = fact_sales_line(clean, shop.dim_customer, shop.dim_product)
    assert "ShuffledHashJoin" in _joins(fact)
    assert [(r["customer_key"], r["product_key"]) for r in fact.collect()] == [(2, 1)]


def test_metrics_and_details_shuffle_customers_and_segments(spark, shop):
    rfm = seg.rfm_metrics(shop)
    assert _joins(rfm) == ["ShuffledHashJoin"]
    requests = spark.createDataFrame([(1, "12"), (2, "12"), (3, "12.0"), (4, None)], "request_id long, customer_id string")
    segments = rfm.selectExpr("*", "'Lost' AS segment_label")
    detail = seg.customer_detail(requests, shop.dim_customer, segments)
    assert set(_joins(detail)) == {"ShuffledHashJoin"}
    assert sorted((r["request_id"], r["country"], r["monetary"]) for r in detail.collect()) == [(1, "Spain", 3), (2, "Spain", 3)]


def test_new_members_shuffle_the_known_ones(spark, shop):
    clean = spark.createDataFrame(
        [(7, "13", "Malta"), (5, "12", "Malta"), (6, "14", "Spain")], "line_id long, customer_id string, country string"
    )
    new = new_keyed_members(clean, shop.dim_customer, "customer_id", "country", "customer_key", 2)
    assert "BroadcastHashJoin" not in _joins(new)
    assert sorted(map(tuple, new.collect())) == [(3, "14", "Spain"), (4, "13", "Malta")]

"""Approximate reports for warehouses too large for exact distinct counts.

Distinct counts use mergeable HyperLogLog sketches.  Each task keeps one
sketch per country, so only sketches are shuffled to count distinct orders.
The most frequent descriptions come from a frequent-items sketch of fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reports import month_of_key, year_of_key
from tillroll.operators.warehouse import Warehouse

# 2^14 HLL buckets: about 0.8% relative standard error.
HLL_LG_K = 14
# Descriptions that a frequent-items sketch tracks: errors stay below 0.006% of all lines.
TRACKED_ITEMS = 65_536


def approx_orders_by_country(wh: Warehouse) -> DataFrame:
    """Exact revenue and an HLL estimate of distinct orders per first-seen country."""
    with_country = wh.fact_sales_line.select("customer_key", "invoice_no", "line_revenue").join(
        wh.dim_customer.select("customer_key", "country"), "customer_key"
    )
    grouped = with_country.groupBy("country").agg(
        F.sum("line_revenue").alias("revenue"),
        F.hll_sketch_agg("invoice_no", HLL_LG_K).alias("_orders"),
    )
    return grouped.select(
        "country",
        F.col("revenue").cast("decimal(38,4)").alias("revenue"),
        F.hll_sketch_estimate("_orders").cast("double").alias("approx_orders"),
    ).orderBy(F.desc("revenue"), F.asc_nulls_first("country"))


def approx_monthly_customers(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Exact monthly revenue and an estimate of distinct active customers."""
    return wh.fact_sales_line.groupBy(
        year_of_key("date_key").alias("year"), month_of_key("date_key").alias("month")
    ).agg(
        F.sum("line_revenue").cast("decimal(38,4)").alias("revenue"),
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"),
    )


def approx_top_descriptions(wh: Warehouse, n: int = 20, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The n descriptions with the most fact lines, with estimated line counts.

    Each task keeps a frequent-items sketch of at most ``tracked`` descriptions
    however many there are, and only sketches are merged.  An estimate is off by at
    most 3.5 / ``tracked`` of all lines, and exact while every description fits.
    """
    named = wh.fact_sales_line.select("product_key").join(wh.dim_product.select("product_key", "description"), "product_key")
    top = named.agg(F.expr(f"approx_top_k(description, {int(n)}, {int(tracked)})").alias("_top"))
    return (
        top.select(F.inline("_top").alias("description", "_lines"))
        .select("description", F.col("_lines").cast("double").alias("approx_lines"))
        .orderBy(F.desc("approx_lines"), F.asc_nulls_first("description"))
    )

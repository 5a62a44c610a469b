"""Queries about returned goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import returns
from tillroll.plans.jobs import stored_clean_lines, stored_returns, stored_tables, warehouse_root
from tillroll.plans.reference_sql import with_warehouse
from tillroll.session import ensure_utc


def net_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product after returns, which the warehouse leaves out."""
    ensure_utc(spark)
    root = warehouse_root(spark, tables_dir)
    return returns.net_product_revenue(stored_tables(spark, root), stored_returns(spark, root))


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned line with the earlier purchases of the customer that it reverses."""
    ensure_utc(spark)
    root = warehouse_root(spark, tables_dir)
    return returns.match_returns(stored_clean_lines(spark, root), stored_returns(spark, root))


# Returned lines: all that keeps them from being clean is the sign of their quantity.
RETURNED_CTE = """
returned AS (
  SELECT line_id, stock_code, customer_id, invoice_date, unit_price, -q AS units
  FROM (SELECT c.*, p.q, p.redelivered FROM checked c JOIN parsed p USING (line_id))
  WHERE NOT redelivered AND q < 0 AND unit_price > 0 AND customer_id IS NOT NULL
    AND description IS NOT NULL AND invoice_date IS NOT NULL
)"""

NET_PRODUCT_REVENUE_SQL = with_warehouse(
    """SELECT COALESCE(s.stock_code, r.stock_code) AS stock_code, s.description, COALESCE(s.units, 0) AS units_sold,
              COALESCE(r.units, 0) AS units_returned, COALESCE(s.value, 0) AS revenue, COALESCE(r.value, 0) AS returned_value,
              COALESCE(s.value, 0) - COALESCE(r.value, 0) AS net_revenue
       FROM (SELECT p.stock_code, p.description, CAST(sum(quantity) AS BIGINT) AS units, sum(line_revenue) AS value
             FROM fact_sales_line JOIN dim_product p USING (product_key) GROUP BY ALL) s
       FULL JOIN (SELECT stock_code, CAST(sum(units) AS BIGINT) AS units, sum(units * unit_price) AS value
                  FROM returned GROUP BY ALL) r ON s.stock_code IS NOT DISTINCT FROM r.stock_code""",
    RETURNED_CTE,
)

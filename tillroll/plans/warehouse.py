"""Star-schema queries: the dimensions, the fact and the summary figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import dimension_history as versions
from tillroll.operators import warehouse as ops
from tillroll.plans.inputs import warehouse
from tillroll.plans.jobs import stored_clean_lines, warehouse_root
from tillroll.plans.reference_sql import with_checked, with_warehouse
from tillroll.session import ensure_utc

DIM_DATE_SQL = with_warehouse("SELECT * FROM dim_date")
DIM_CUSTOMER_SQL = with_warehouse("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = with_warehouse("SELECT * FROM dim_product")
FACT_SALES_LINE_SQL = with_warehouse("SELECT * FROM fact_sales_line")

WAREHOUSE_SUMMARY_SQL = with_warehouse(
    """SELECT (SELECT count(*) FROM fact_sales_line) AS fact_lines,
              (SELECT count(*) FROM dim_customer) AS customers,
              (SELECT count(*) FROM dim_product) AS products,
              CAST(COALESCE((SELECT round(sum(line_revenue), 2) FROM fact_sales_line), 0) AS DECIMAL(38,2))
                AS total_revenue,
              (SELECT strftime(min(full_date), '%Y-%m-%d') || ' to ' || strftime(max(full_date), '%Y-%m-%d')
                 FROM dim_date) AS date_range"""
)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).dim_date


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).dim_customer


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).dim_product


def fact_sales_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).fact_sales_line


def warehouse_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.warehouse_summary(warehouse(spark, tables_dir))


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country a customer and every name a product has had, with validity times."""
    ensure_utc(spark)
    return versions.dimension_history(stored_clean_lines(spark, warehouse_root(spark, tables_dir)))


DIMENSION_HISTORY_SQL = with_checked(
    """SELECT dimension, id, CAST(row_number() OVER w AS INTEGER) AS version, value, valid_from,
              lead(valid_from) OVER w AS valid_to, lines
       FROM (SELECT dimension, id, value, run, min(invoice_date) AS valid_from, min(place) AS place, count(*) AS lines
             FROM (SELECT *, sum(changed) OVER (PARTITION BY dimension, id ORDER BY place) AS run
                   FROM (SELECT *, row_number() OVER t AS place,
                                CAST(row_number() OVER t = 1 OR lag(value) OVER t IS DISTINCT FROM value AS INTEGER) AS changed
                         FROM (SELECT 'customer' AS dimension, customer_id AS id, country AS value, invoice_date, line_id FROM clean
                               UNION ALL SELECT 'product', stock_code, description, invoice_date, line_id FROM clean)
                         WINDOW t AS (PARTITION BY dimension, id ORDER BY invoice_date, line_id)))
             GROUP BY dimension, id, value, run)
       WINDOW w AS (PARTITION BY dimension, id ORDER BY place)"""
)

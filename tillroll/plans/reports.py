"""Report queries of the endpoints, charts and dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import measures
from tillroll.operators import reports as ops
from tillroll.plans.inputs import warehouse
from tillroll.plans.reference_sql import with_warehouse

TOP_PRODUCTS_SQL = with_warehouse(
    """SELECT p.stock_code, p.description, CAST(sum(f.line_revenue) AS DECIMAL(38,4)) AS revenue,
              CAST(sum(f.quantity) AS BIGINT) AS units_sold
       FROM fact_sales_line f JOIN dim_product p USING (product_key)
       GROUP BY p.stock_code, p.description
       ORDER BY revenue DESC, p.stock_code ASC NULLS FIRST LIMIT 10"""
)

TOP_DESCRIPTIONS_SQL = with_warehouse(
    """SELECT substr(description, 1, 35) AS description, revenue FROM (
         SELECT p.description, CAST(sum(f.line_revenue) AS DECIMAL(38,4)) AS revenue
         FROM fact_sales_line f JOIN dim_product p USING (product_key)
         GROUP BY p.description ORDER BY revenue DESC, p.description ASC NULLS FIRST LIMIT 15)"""
)

_COUNTRY_REVENUE = """SELECT c.country, CAST(sum(f.line_revenue) AS DECIMAL(38,4)) AS revenue,
              CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS orders
       FROM fact_sales_line f JOIN dim_customer c USING (customer_key)
       GROUP BY c.country ORDER BY revenue DESC, c.country ASC NULLS FIRST"""

REVENUE_BY_COUNTRY_SQL = with_warehouse(_COUNTRY_REVENUE + " LIMIT 20")

MONTHLY_REVENUE_SQL = with_warehouse(
    """SELECT d.year, d.month, d.month_name, printf('%04d-%02d', d.year, d.month) AS period,
              CAST(sum(f.line_revenue) AS DECIMAL(38,4)) AS revenue,
              CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS orders
       FROM fact_sales_line f JOIN dim_date d USING (date_key)
       GROUP BY d.year, d.month, d.month_name ORDER BY d.year, d.month"""
)

MONTHLY_COUNTRY_REVENUE_SQL = with_warehouse(
    """SELECT d.year, d.month, c.country, CAST(sum(f.line_revenue) AS DECIMAL(38,4)) AS revenue,
              CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS orders
       FROM fact_sales_line f JOIN dim_date d USING (date_key) JOIN dim_customer c USING (customer_key)
       GROUP BY d.year, d.month, c.country"""
)

TOP_PRODUCTS_BY_COUNTRY_SQL = with_warehouse(
    """SELECT country, CAST(rank AS INTEGER) AS rank, stock_code, description, revenue, units_sold FROM (
         SELECT c.country, p.stock_code, p.description,
                CAST(sum(f.line_revenue) AS DECIMAL(38,4)) AS revenue,
                CAST(sum(f.quantity) AS BIGINT) AS units_sold,
                row_number() OVER (PARTITION BY c.country
                                   ORDER BY sum(f.line_revenue) DESC, p.stock_code ASC NULLS FIRST) AS rank
         FROM fact_sales_line f JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key)
         GROUP BY c.country, p.stock_code, p.description)
       WHERE rank <= 10"""
)

_MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july", "august",
                "september", "october", "november", "december")

WEEKDAY_MONTH_HEATMAP_SQL = with_warehouse(
    "SELECT d.day_of_week, d.day_name, "
    + ", ".join(
        f"CAST(sum(f.line_revenue) FILTER (WHERE d.month = {i}) AS DOUBLE) / 1000.0 AS {m}"
        for i, m in enumerate(_MONTH_NAMES, start=1)
    )
    + " FROM fact_sales_line f JOIN dim_date d USING (date_key)"
    " GROUP BY d.day_of_week, d.day_name ORDER BY d.day_of_week"
)

COUNTRY_SHARE_OF_LEADER_SQL = with_warehouse(
    """SELECT country, revenue,
              round(100.0 * CAST(revenue AS DOUBLE) / NULLIF(CAST(max(revenue) OVER () AS DOUBLE), 0), 1)
                AS share_pct
       FROM (""" + _COUNTRY_REVENUE + " LIMIT 10)"
)

RANKED_PRODUCTS_SQL = with_warehouse(
    """SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code ASC NULLS FIRST) AS INTEGER) AS position,
              stock_code, substr(description, 1, 40) AS description, revenue, units_sold
       FROM (SELECT p.stock_code, p.description, CAST(sum(f.line_revenue) AS DECIMAL(38,4)) AS revenue,
                    CAST(sum(f.quantity) AS BIGINT) AS units_sold
             FROM fact_sales_line f JOIN dim_product p USING (product_key)
             GROUP BY p.stock_code, p.description
             ORDER BY revenue DESC, p.stock_code ASC NULLS FIRST LIMIT 12)"""
)

MONTHLY_REVENUE_SCALED_SQL = with_warehouse(
    """SELECT year, month, revenue,
              CASE WHEN max(revenue) OVER () <> min(revenue) OVER ()
                   THEN (CAST(revenue AS DOUBLE) - CAST(min(revenue) OVER () AS DOUBLE))
                        / (CAST(max(revenue) OVER () AS DOUBLE) - CAST(min(revenue) OVER () AS DOUBLE)) END AS scaled
       FROM (SELECT d.year, d.month, CAST(sum(f.line_revenue) AS DECIMAL(38,4)) AS revenue
             FROM fact_sales_line f JOIN dim_date d USING (date_key) GROUP BY d.year, d.month)"""
)


def top_products(spark: SparkSession, tables_dir: str, limit: int | None = 10) -> DataFrame:
    return ops.top_products(warehouse(spark, tables_dir), limit)


def top_descriptions(spark: SparkSession, tables_dir: str, limit: int | None = 15) -> DataFrame:
    return ops.top_descriptions(warehouse(spark, tables_dir), limit)


def revenue_by_country(spark: SparkSession, tables_dir: str, limit: int | None = 20) -> DataFrame:
    return ops.revenue_by_country(warehouse(spark, tables_dir), limit)


def revenue_by_country_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with the highest revenue, as the country chart draws them."""
    return revenue_by_country(spark, tables_dir, 10).select("country", "revenue")


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.monthly_revenue(warehouse(spark, tables_dir))


def monthly_country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.monthly_country_revenue(warehouse(spark, tables_dir))


def top_products_by_country(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return ops.top_products_by_country(warehouse(spark, tables_dir), limit)


def weekday_month_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekday_month_heatmap(warehouse(spark, tables_dir))


def country_share_of_leader(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    countries = ops.revenue_by_country(warehouse(spark, tables_dir), limit)
    return measures.share_of_max(countries.select("country", "revenue"), "revenue", "share_pct")


def ranked_products(spark: SparkSession, tables_dir: str, limit: int = 12) -> DataFrame:
    top = ops.top_products(warehouse(spark, tables_dir), limit)
    ranked = measures.ranked_rows(
        top, [F.desc("revenue"), F.asc_nulls_first("stock_code")], "position"
    )
    return ranked.select(
        "position",
        "stock_code",
        F.substring("description", 1, 40).alias("description"),
        "revenue",
        "units_sold",
    )


def monthly_revenue_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    months = ops.monthly_revenue(warehouse(spark, tables_dir)).select("year", "month", "revenue")
    return measures.min_max_scale(months, "revenue", "scaled")

"""Report datasets of the endpoints and charts.

Every report aggregates the fact at its own grain first (revenue per
product, per customer and invoice, per date ...), so partial aggregation
shrinks the data before any join; only then are the dimension attributes
joined on.  Dimensions grow with the data and are joined by shuffle, never
broadcast on trust.  Every top-k has a total order (the grouping key breaks
ties) and a negative or absent limit means all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.warehouse import Warehouse

MONTH_COLUMNS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)


def apply_limit(df: DataFrame, limit: int | None) -> DataFrame:
    if limit is None or limit < 0:
        return df
    return df.limit(limit)


def year_of_key(key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.floor(k / 10000).cast("int")


def month_of_key(key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return (F.floor(k / 100) % 100).cast("int")


def product_sales(wh: Warehouse) -> DataFrame:
    """revenue, units_sold and lines per product_key."""
    return wh.fact_sales_line.groupBy("product_key").agg(
        F.sum("line_revenue").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_products(wh: Warehouse, limit: int | None = 10) -> DataFrame:
    """Best-selling (stock_code, description) by revenue, with units sold."""
    joined = product_sales(wh).join(wh.dim_product, "product_key")
    ordered = joined.select("stock_code", "description", "revenue", "units_sold").orderBy(
        F.desc("revenue"), F.asc_nulls_first("stock_code")
    )
    return apply_limit(ordered, limit)


def description_revenue(wh: Warehouse) -> DataFrame:
    """revenue per product description, codes sharing a description merged."""
    joined = product_sales(wh).join(wh.dim_product, "product_key")
    return joined.groupBy("description").agg(F.sum("revenue").alias("revenue"))


def top_descriptions(wh: Warehouse, limit: int | None = 15, label_chars: int = 35) -> DataFrame:
    """The top descriptions by revenue; labels are cut only after ranking."""
    ranked = description_revenue(wh).orderBy(F.desc("revenue"), F.asc_nulls_first("description"))
    chosen = apply_limit(ranked, limit)
    return chosen.select(
        F.substring("description", 1, label_chars).alias("description"), "revenue"
    )


def invoice_sales_by_customer(wh: Warehouse) -> DataFrame:
    """revenue per (customer_key, invoice_no): the grain that keeps distinct-order counts exact."""
    return wh.fact_sales_line.groupBy("customer_key", "invoice_no").agg(
        F.sum("line_revenue").alias("revenue")
    )


def revenue_by_country(wh: Warehouse, limit: int | None = 20) -> DataFrame:
    """Revenue and distinct orders per first-seen customer country, largest first."""
    invoices = invoice_sales_by_customer(wh).join(
        wh.customers("customer_key", "country"), "customer_key"
    )
    # An invoice may carry lines of two customers of one country: count it once.
    per_invoice = invoices.groupBy("country", "invoice_no").agg(F.sum("revenue").alias("revenue"))
    grouped = per_invoice.groupBy("country").agg(
        F.sum("revenue").alias("revenue"),
        F.count("invoice_no").alias("orders"),
    )
    ordered = grouped.select(
        "country", "revenue", F.col("orders").cast("bigint").alias("orders")
    ).orderBy(F.desc("revenue"), F.asc_nulls_first("country"))
    return apply_limit(ordered, limit)


def monthly_revenue(wh: Warehouse) -> DataFrame:
    """Revenue and distinct orders per calendar month, in date order.

    Year and month come straight from the yyyymmdd date key, so the fact
    never has to be joined to the calendar.
    """
    per_invoice = wh.fact_sales_line.groupBy(
        year_of_key("date_key").alias("year"),
        month_of_key("date_key").alias("month"),
        "invoice_no",
    ).agg(F.sum("line_revenue").alias("revenue"))
    grouped = per_invoice.groupBy("year", "month").agg(
        F.sum("revenue").alias("revenue"), F.count("invoice_no").alias("orders")
    )
    first_day = F.make_date("year", "month", F.lit(1))
    return grouped.select(
        "year",
        "month",
        F.date_format(first_day, "MMMM").alias("month_name"),
        F.format_string("%04d-%02d", "year", "month").alias("period"),
        "revenue",
        F.col("orders").cast("bigint").alias("orders"),
    ).orderBy("year", "month")


def monthly_country_revenue(wh: Warehouse) -> DataFrame:
    """Revenue and distinct orders per (year, month, first-seen country)."""
    per_invoice = wh.fact_sales_line.groupBy(
        "customer_key",
        year_of_key("date_key").alias("year"),
        month_of_key("date_key").alias("month"),
        "invoice_no",
    ).agg(F.sum("line_revenue").alias("revenue"))
    joined = per_invoice.join(wh.customers("customer_key", "country"), "customer_key")
    by_invoice = joined.groupBy("year", "month", "country", "invoice_no").agg(
        F.sum("revenue").alias("revenue")
    )
    grouped = by_invoice.groupBy("year", "month", "country").agg(
        F.sum("revenue").alias("revenue"), F.count("invoice_no").alias("orders")
    )
    return grouped.select(
        "year", "month", "country", "revenue", F.col("orders").cast("bigint").alias("orders")
    )


def top_products_by_country(wh: Warehouse, limit: int = 10) -> DataFrame:
    """The best-selling products by revenue inside each first-seen customer country.

    The ranking window partitions by country over (country, product) sums,
    so no country holds more rows than the catalogue has codes.
    """
    per_pair = wh.fact_sales_line.groupBy("customer_key", "product_key").agg(
        F.sum("line_revenue").alias("revenue"), F.sum("quantity").alias("units_sold")
    )
    with_country = per_pair.join(wh.customers("customer_key", "country"), "customer_key")
    grouped = with_country.groupBy("country", "product_key").agg(
        F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold")
    )
    named = grouped.join(wh.dim_product, "product_key")
    order = Window.partitionBy("country").orderBy(F.desc("revenue"), F.asc_nulls_first("stock_code"))
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.select(
        "country",
        F.col("rank").cast("int").alias("rank"),
        "stock_code",
        "description",
        "revenue",
        F.col("units_sold").cast("bigint").alias("units_sold"),
    )


def weekday_month_heatmap(wh: Warehouse) -> DataFrame:
    """Revenue in thousands by weekday (rows, Monday first) and month (columns), years pooled."""
    per_day = wh.fact_sales_line.groupBy("date_key").agg(F.sum("line_revenue").alias("revenue"))
    days = per_day.join(wh.dim_date.select("date_key", "month", "day_of_week", "day_name"), "date_key")
    pivoted = (
        days.groupBy("day_of_week", "day_name")
        .pivot("month", list(range(1, 13)))
        .agg(F.sum("revenue"))
    )
    return pivoted.select(
        F.col("day_of_week").cast("int").alias("day_of_week"),
        "day_name",
        *[
            (F.col(str(m)).cast("double") / 1000.0).alias(name)
            for m, name in zip(range(1, 13), MONTH_COLUMNS)
        ],
    ).orderBy("day_of_week")

"""Star schema over clean lines: three dimensions and one invoice-line fact.

Surrogate keys are dense 1..n in first-seen order (smallest clean line_id),
assigned with the range-partitioned numbering of ``operators.ranking`` so no
task ever holds a whole dimension.  Keep-first attributes are found by a
hash pre-aggregation per (key, attribute) followed by ``min_by`` over the
much smaller result, so the hot customer is combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_columns
from tillroll.functions.cells import date_key
from tillroll.operators.ranking import with_positions

WAREHOUSE_TABLES = ("dim_date", "dim_customer", "dim_product", "fact_sales_line")


@dataclass(frozen=True)
class Warehouse:
    """The four stored tables of the sales warehouse."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    fact_sales_line: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}

    def customers(self, *columns: str) -> DataFrame:
        """Columns of ``dim_customer`` as the right side of a join."""
        return spread(self.dim_customer.select(*columns))


def spread(table: DataFrame) -> DataFrame:
    """Mark a table that grows with the shop, so a join shuffles it.

    Spark would gather it in the driver and copy it to every executor while its
    files are small enough.
    """
    return table.hint("shuffle_hash")


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per calendar date with at least one clean sale."""
    days = clean.select(F.to_date("invoice_date").alias("full_date")).distinct()
    return days.select(*calendar_columns("full_date"))


def _first_seen(clean: DataFrame, key: str, attribute: str, key_name: str) -> DataFrame:
    # Stage 1: hash aggregation on (key, attribute), combined map-side.
    pairs = clean.groupBy(key, attribute).agg(F.min("line_id").alias("_first_line"))
    # Stage 2: keep-first over the (few) attributes seen per key.
    firsts = pairs.groupBy(key).agg(
        F.min("_first_line").alias("_first_line"),
        F.min_by(attribute, "_first_line").alias(attribute),
    )
    keyed = with_positions(firsts, ["_first_line"], key_name)
    return keyed.select(F.col(key_name).cast("bigint").alias(key_name), key, attribute)


def dim_customer(clean: DataFrame) -> DataFrame:
    """Customers keyed 1..n by first clean line, with the country of that line."""
    return _first_seen(clean, "customer_id", "country", "customer_key")


def dim_product(clean: DataFrame) -> DataFrame:
    """Stock codes keyed 1..n by first clean line, with the description of that line.

    Codes compare exactly, so '47213b' and '47213B' are two products; a
    missing code forms one row of its own.
    """
    return _first_seen(clean, "stock_code", "description", "product_key")


def fact_sales_line(clean: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One fact row per clean line with its date, customer and product keys.

    Customers grow with the data, so their lookup is a shuffle join, where adaptive
    execution splits the partition of a hot customer.  The catalogue hardly grows:
    Spark chooses that join by its size.
    """
    lines = clean.select(
        "invoice_no",
        date_key("invoice_date").alias("date_key"),
        "customer_id",
        "stock_code",
        "quantity",
        "unit_price",
        "line_revenue",
    )
    with_customer = lines.join(
        spread(customers.select("customer_id", "customer_key")), "customer_id", "left"
    )
    with_product = with_customer.join(
        products.select(F.col("stock_code").alias("_code"), "product_key"),
        with_customer["stock_code"].eqNullSafe(F.col("_code")),
        "left",
    )
    return with_product.select(
        "invoice_no",
        "date_key",
        "customer_key",
        "product_key",
        "quantity",
        "unit_price",
        "line_revenue",
    )


def build_warehouse(clean: DataFrame) -> Warehouse:
    customers = dim_customer(clean)
    products = dim_product(clean)
    return Warehouse(
        dim_date=dim_date(clean),
        dim_customer=customers,
        dim_product=products,
        fact_sales_line=fact_sales_line(clean, customers, products),
    )


def _table_figures(warehouse: Warehouse, count_null_code: bool) -> DataFrame:
    """One row: fact lines and revenue, dimension sizes, first and last sales date.

    The four tables are tagged and unioned into a single aggregation, so
    each is scanned once and no join lines the figures up.
    """
    nothing = F.lit(None)
    products = warehouse.dim_product
    if not count_null_code:
        products = products.where(F.col("stock_code").isNotNull())

    def tag(df: DataFrame, name: str, revenue: bool = False, dates: bool = False) -> DataFrame:
        return df.select(
            F.lit(name).alias("_t"),
            F.col("line_revenue") if revenue else nothing.cast("decimal(29,4)").alias("line_revenue"),
            F.col("full_date") if dates else nothing.cast("date").alias("full_date"),
        )

    tagged = (
        tag(warehouse.fact_sales_line, "fact", revenue=True)
        .unionByName(tag(warehouse.dim_customer, "customer"))
        .unionByName(tag(products, "product"))
        .unionByName(tag(warehouse.dim_date, "date", dates=True))
    )
    return tagged.agg(
        F.count_if(F.col("_t") == "fact").cast("bigint").alias("lines"),
        F.count_if(F.col("_t") == "customer").cast("bigint").alias("customers"),
        F.count_if(F.col("_t") == "product").cast("bigint").alias("products"),
        F.count_if(F.col("_t") == "date").cast("bigint").alias("dates"),
        F.coalesce(F.round(F.sum("line_revenue"), 2), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.min("full_date").alias("_first"),
        F.max("full_date").alias("_last"),
    )


def _date_range(separator: str):
    return F.when(
        F.col("_first").isNotNull(),
        F.concat(
            F.date_format("_first", "yyyy-MM-dd"),
            F.lit(separator),
            F.date_format("_last", "yyyy-MM-dd"),
        ),
    ).alias("date_range")


def load_summary(warehouse: Warehouse) -> DataFrame:
    """The load job's result row, read off the finished tables.

    Distinct counts are dimension sizes (a missing stock code is not a
    product here), so nothing is counted distinct over the lines.
    """
    return _table_figures(warehouse, count_null_code=False).select(
        F.col("lines").alias("total_rows_loaded"),
        F.col("customers").alias("unique_customers"),
        F.col("products").alias("unique_products"),
        F.col("dates").alias("unique_dates"),
        F.col("revenue").alias("total_revenue"),
        _date_range(" → "),
    )


def warehouse_summary(warehouse: Warehouse) -> DataFrame:
    """Headline figures of a loaded warehouse (a missing-code product row counts)."""
    return _table_figures(warehouse, count_null_code=True).select(
        F.col("lines").alias("fact_lines"),
        "customers",
        "products",
        F.col("revenue").alias("total_revenue"),
        _date_range(" to "),
    )


def new_keyed_members(
    clean: DataFrame,
    existing: DataFrame | None,
    key: str,
    attribute: str,
    key_name: str,
    start_after: int,
) -> DataFrame:
    """Dimension rows for keys first seen in ``clean``: keys start_after+1.. in first-seen order.

    Existing rows keep their key and attribute; comparison is exact and a
    missing key value matches a missing one.
    """
    pairs = clean.groupBy(key, attribute).agg(F.min("line_id").alias("_first_line"))
    firsts = pairs.groupBy(key).agg(
        F.min("_first_line").alias("_first_line"),
        F.min_by(attribute, "_first_line").alias(attribute),
    )
    if existing is not None:
        known = spread(existing.select(F.col(key).alias("_known")))
        firsts = firsts.join(known, firsts[key].eqNullSafe(F.col("_known")), "left_anti")
    keyed = with_positions(firsts, ["_first_line"], "_pos")
    return keyed.select(
        (F.col("_pos") + F.lit(int(start_after))).cast("bigint").alias(key_name), key, attribute
    )

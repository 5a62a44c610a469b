"""Returned goods set against sales."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reports import product_sales
from tillroll.operators.warehouse import Warehouse


def net_product_revenue(wh: Warehouse, returns: DataFrame) -> DataFrame:
    """Units and value sold, returned and net per stock code.

    ``returns`` holds stock_code, units and unit_price of returned lines, which
    aren't matched to sales.  Both sides are summed up before they meet.  A code
    that was only returned has no description; a missing code is one product.
    """
    nothing, no_money = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(38,4)")
    sold = product_sales(wh).join(wh.dim_product, "product_key").select(
        "stock_code", "description", "units_sold", nothing.alias("units_returned"), F.col("revenue").cast("decimal(38,4)").alias("revenue"), no_money.alias("returned_value")
    )
    returned = returns.groupBy("stock_code").agg(
        F.sum("units").cast("bigint").alias("units_returned"),
        F.sum(F.col("units") * F.col("unit_price")).cast("decimal(38,4)").alias("returned_value"),
    )
    returned = returned.select(
        "stock_code", F.lit(None).cast("string").alias("description"), nothing.alias("units_sold"), "units_returned", no_money.alias("revenue"), "returned_value"
    )
    sums = [F.sum(c).alias(c) for c in ("units_sold", "units_returned")]
    sums += [F.sum(c).cast("decimal(38,4)").alias(c) for c in ("revenue", "returned_value")]
    both = sold.unionByName(returned).groupBy("stock_code").agg(F.max("description").alias("description"), *sums)
    return both.withColumn("net_revenue", (F.col("revenue") - F.col("returned_value")).cast("decimal(38,4)"))


_TAKEN = "return_line_id bigint, sale_line_id bigint, units int"


def _take_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Let returns take units from the latest sales before them.

    Rows come sorted by customer, product and time.  Sales wait on a stack, which
    is all that is kept between batches.
    """
    group, open_sales = None, []
    for batch in batches:
        taken = []
        for key, line, units, is_return in zip(batch["_group"], batch["line_id"], batch["units"], batch["is_return"]):
            if key != group:
                group, open_sales = key, []
            if not is_return:
                open_sales.append([line, units])
                continue
            while units and open_sales:
                sale = open_sales[-1]
                moved = min(units, sale[1])
                taken.append((line, sale[0], moved))
                units -= moved
                sale[1] -= moved
                if not sale[1]:
                    open_sales.pop()
            if units:
                taken.append((line, None, units))
        found = pd.DataFrame(taken, columns=["return_line_id", "sale_line_id", "units"])
        yield found.astype({"return_line_id": "int64", "sale_line_id": "Int64", "units": "int32"})


def match_returns(clean: DataFrame, returns: DataFrame) -> DataFrame:
    """The sales that each returned line reverses: latest first, each unit once.

    ``returns`` holds line_id, customer_id, stock_code, invoice_date, unit_price and
    units.  Units that no earlier sale covers have a row without a sale.  Only sales
    of returned products to the customers who returned them are sorted and read.
    """
    pair = ["customer_id", "stock_code"]
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in pair]
    sold = clean.select("line_id", *pair, "invoice_date", F.col("quantity").alias("units"), F.lit(0).alias("is_return"))
    sold = sold.alias("s").join(returns.select(*pair).distinct().alias("r"), same, "left_semi")
    events = sold.unionByName(returns.select(*sold.columns[:-1], F.lit(1).alias("is_return")))
    # A sale at the very time of a return comes before it.
    in_order = events.repartition(*pair).sortWithinPartitions(*pair, "invoice_date", "is_return", "line_id")
    # Fixed separators keep a missing code apart from every other.
    group = F.concat("customer_id", F.lit("\n"), F.coalesce(F.concat(F.lit("="), "stock_code"), F.lit("")))
    taken = in_order.select(group.alias("_group"), "line_id", "units", "is_return").mapInPandas(_take_back, _TAKEN)
    back = returns.select(F.col("line_id").alias("return_line_id"), *pair, F.col("invoice_date").alias("_returned"), F.col("unit_price").alias("_refund"))
    sales = clean.select(F.col("line_id").alias("sale_line_id"), F.col("invoice_date").alias("_sold"), F.col("unit_price").alias("_paid"))
    return taken.join(back, "return_line_id").join(sales, "sale_line_id", "left").select(
        "return_line_id",
        "sale_line_id",
        *pair,
        "units",
        F.datediff("_returned", "_sold").alias("days_kept"),
        (F.col("units") * F.col("_refund")).cast("decimal(29,4)").alias("refund"),
        (F.col("units") * F.col("_paid")).cast("decimal(29,4)").alias("sale_value"),
    )

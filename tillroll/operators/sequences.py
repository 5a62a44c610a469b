"""What customers come back for: rules between purchases on different days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.warehouse import Warehouse
from tillroll.sources.tables import store_once


def next_purchase_rules(wh: Warehouse, min_support: float = 0.02, min_confidence: float = 0.3) -> DataFrame:
    """Rules A then B: customers who bought B on a later day than they had bought A.

    A customer supports a rule if their first A lies before their last B, so two
    dates per customer and product say all.  A rule can't have more supporters than
    either product has buyers, so only products with enough buyers are paired: the
    pairs of one customer are bounded by the square of these products, not of their lines.
    """
    bought = wh.fact_sales_line.groupBy("customer_key", "product_key").agg(F.min("date_key").alias("first"), F.max("date_key").alias("last"))
    named = (
        bought.join(wh.dim_product.select("product_key", "description"), "product_key")
        .groupBy("customer_key", "description")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    named = store_once(named, "customer-products")
    n = F.lit(named.select("customer_key").distinct().count()).cast("double")
    buyers = named.groupBy("description").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") / n >= min_support)
    common = store_once(named.join(buyers, "description"), "common-products")
    a, b = common.alias("a"), common.alias("b")
    later = (F.col("a.customer_key") == F.col("b.customer_key")) & (F.col("a.first") < F.col("b.last"))
    pairs = a.join(b, later & (F.col("a.description") != F.col("b.description")))
    counted = pairs.groupBy(
        F.col("a.description").alias("antecedent"), F.col("b.description").alias("consequent"),
        F.col("a.buyers").alias("_a"), F.col("b.buyers").alias("_b"),
    ).agg(F.count(F.lit(1)).alias("customers"))
    confidence = F.col("customers") / F.col("_a")
    return counted.where((F.col("customers") / n >= min_support) & (confidence >= min_confidence)).select(
        "antecedent", "consequent", "customers", (F.col("customers") / n).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("_b") / n)).alias("lift"),
    )

"""Products that customers are likely to want next, from rules over what they already own.

A rule applies to a customer who owns all of its antecedents.  Comparing every
customer with every rule would not scale, so each antecedent set is filed under
its rarest item: a customer meets only the sets filed under items that they
own, and only their remaining items are then looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.warehouse import Warehouse
from tillroll.sources.tables import store_once


def owned_products(wh: Warehouse) -> DataFrame:
    """Distinct (customer_id, description) over all invoices."""
    # Keys are combined before the names are joined, so repeated purchases don't travel.
    bought = wh.fact_sales_line.select("customer_key", "product_key").distinct()
    named = bought.join(wh.dim_product.select("product_key", "description"), "product_key").join(
        wh.dim_customer.select("customer_key", "customer_id"), "customer_key"
    )
    return named.select("customer_id", "description").distinct()


def satisfied_sets(owned: DataFrame, sets: DataFrame) -> DataFrame:
    """(customer_id, set_id) for every set whose ``items`` the customer owns in full.

    ``sets`` holds set_id and items, an array of distinct descriptions.  Empty sets satisfy nobody.
    """
    owners = owned.groupBy("description").agg(F.count(F.lit(1)).alias("_owners"))
    items = sets.select("set_id", F.size("items").alias("_size"), F.explode("items").alias("description"))
    # An item that nobody owns leaves its set out.
    known = items.join(owners, "description")
    filed = known.groupBy("set_id", "_size").agg(
        F.min_by("description", F.struct("_owners", "description")).alias("description"), F.count(F.lit(1)).alias("_known")
    )
    filed = filed.where(F.col("_known") == F.col("_size")).select("set_id", "_size", "description")
    first = owned.join(filed, "description").select("customer_id", "set_id", "_size", F.col("description").alias("_first"))
    single = first.where(F.col("_size") == 1).select("customer_id", "set_id")
    others = first.join(items.drop("_size"), "set_id").where(F.col("description") != F.col("_first"))
    longer = (
        others.join(owned, ["customer_id", "description"], "left_semi")
        .groupBy("customer_id", "set_id", "_size")
        .agg(F.count(F.lit(1)).alias("_found"))
        .where(F.col("_found") == F.col("_size") - 1)
    )
    return single.unionByName(longer.select("customer_id", "set_id"))


def recommend_products(owned: DataFrame, rules: DataFrame) -> DataFrame:
    """Every product that an applying rule suggests to a customer who doesn't own it.

    ``rules`` holds antecedents, consequents and confidence.  Returns customer_id,
    description, the highest confidence of the rules behind the suggestion, and
    their number.
    """
    owned = store_once(owned, "owned-products")
    sets = rules.select(F.col("antecedents").alias("items")).distinct().withColumn("set_id", F.monotonically_increasing_id())
    # Stored, since the numbers must stay the same wherever they are used.
    sets = store_once(sets, "antecedent-sets")
    # Rules with equal antecedents apply together, so their suggestions are summed up once.
    offers = (
        rules.select(F.col("antecedents").alias("items"), F.explode("consequents").alias("description"), "confidence")
        .groupBy("items", "description")
        .agg(F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("rules"))
        .join(sets, "items")
        .drop("items")
    )
    suggested = (
        satisfied_sets(owned, sets)
        .join(offers, "set_id")
        .groupBy("customer_id", "description")
        .agg(F.max("confidence").alias("confidence"), F.sum("rules").cast("bigint").alias("rules"))
    )
    return suggested.join(owned, ["customer_id", "description"], "left_anti")

"""Market-basket queries over the stored warehouse, and the basket-rule jobs.

Defaults follow the shop's batch: customers of the United Kingdom, the 50
most-sold descriptions, at most 5000 baskets chosen by seeded MD5, support
0.02 and confidence 0.3.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets as ops
from tillroll.plans.inputs import warehouse
from tillroll.plans.jobs import warehouse_root
from tillroll.plans.reference_sql import with_warehouse
from tillroll.sources.rules_json import read_rules, write_rules
from tillroll.sources.tables import write_table

COUNTRY = "United Kingdom"
TOP_ITEMS = 50
MAX_BASKETS = 5000
SEED = 42
MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.3
MIN_COUNTRY_BASKETS = 1000


def basket_lines(spark: SparkSession, tables_dir: str, country: str | None = COUNTRY) -> DataFrame:
    return ops.basket_lines(warehouse(spark, tables_dir), country)


def top_basket_items(spark: SparkSession, tables_dir: str, n: int | None = TOP_ITEMS) -> DataFrame:
    return ops.top_basket_items(basket_lines(spark, tables_dir), n)


def build_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = basket_lines(spark, tables_dir)
    return ops.build_baskets(lines, ops.top_basket_items(lines, TOP_ITEMS))


def sample_baskets(spark: SparkSession, tables_dir: str, max_baskets: int | None = MAX_BASKETS) -> DataFrame:
    return ops.sample_baskets(build_baskets(spark, tables_dir), max_baskets, SEED)


def _mined(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE):
    lines = basket_lines(spark, tables_dir)
    return ops.mine_rules(lines, TOP_ITEMS, MAX_BASKETS, SEED, min_support, min_confidence)


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    _, itemsets, _ = _mined(spark, tables_dir, min_support)
    return itemsets.select("items", "size", "basket_count", "support")


def association_rules(
    spark: SparkSession, tables_dir: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    _, _, rules = _mined(spark, tables_dir, MIN_SUPPORT, min_confidence)
    return rules


def top_rules(spark: SparkSession, tables_dir: str, limit: int | None = 10) -> DataFrame:
    _, _, rules = _mined(spark, tables_dir)
    return ops.top_rules(rules, limit)


def rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sampled, itemsets, rules = _mined(spark, tables_dir)
    return ops.rule_counts(sampled, itemsets, rules)


def rules_root(spark: SparkSession, tables_dir: str) -> str:
    return os.path.join(warehouse_root(spark, tables_dir), "mining")


def run_basket_rules(
    spark: SparkSession,
    tables_dir: str,
    country: str | None = COUNTRY,
    top_n: int | None = TOP_ITEMS,
    max_baskets: int | None = MAX_BASKETS,
    seed: int = SEED,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine one country's rules from the stored warehouse, save them, and return them in lift order.

    Saves the rules as one JSON array file (``association_rules.json``) and
    the run's size as the ``rule_counts`` table, both replaced on rerun.
    """
    lines = ops.basket_lines(warehouse(spark, tables_dir), country)
    sampled, itemsets, rules = ops.mine_rules(
        lines, top_n, max_baskets, seed, min_support, min_confidence
    )
    root = rules_root(spark, tables_dir)
    result = rules.select(*ops.RULE_COLUMNS)
    write_table(result, root, "association_rules")
    stored = spark.read.parquet(os.path.join(root, "association_rules"))
    write_rules(stored, os.path.join(root, "association_rules.json"))
    write_table(ops.rule_counts(sampled, itemsets, stored), root, "rule_counts")
    return stored.orderBy(*ops.rule_order())


def basket_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_basket_rules(spark, tables_dir)


def all_country_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = ops.basket_lines(warehouse(spark, tables_dir), None)
    _, _, rules = ops.mine_rules(lines, None, None, SEED, MIN_SUPPORT, MIN_CONFIDENCE)
    return rules.select(*ops.RULE_COLUMNS).orderBy(*ops.rule_order())


def per_country_rules(
    spark: SparkSession, tables_dir: str, min_baskets: int = MIN_COUNTRY_BASKETS
) -> DataFrame:
    """Rules mined separately for every country with enough baskets, in one distributed job."""
    lines = ops.basket_lines_by_country(warehouse(spark, tables_dir)).where(
        F.col("country").isNotNull()
    )
    groups = ["country"]
    top = ops.top_basket_items(lines, TOP_ITEMS, groups)
    baskets = ops.build_baskets(lines, top, groups)
    sizeable = baskets.groupBy("country").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= min_baskets
    )
    # One row per country: bounded by the number of countries.
    kept = baskets.join(F.broadcast(sizeable.select("country")), "country", "left_semi")
    sampled = ops.sample_baskets(kept, MAX_BASKETS, SEED, groups)
    itemsets = ops.frequent_itemsets(sampled, MIN_SUPPORT, groups)
    rules = ops.association_rules(itemsets, MIN_CONFIDENCE, groups)
    return rules.select("country", *ops.RULE_COLUMNS)


def write_rules_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the basket rules as a JSON array file, then read the file back."""
    rules = run_basket_rules(spark, tables_dir)
    path = os.path.join(rules_root(spark, tables_dir), "association_rules.json")
    write_rules(rules, path)
    return read_rules(spark, path).select(
        "rule_no", "antecedents", "consequents", "support", "confidence", "lift"
    )


_BASKET_CTES = """
basket_lines AS (
  SELECT f.invoice_no, p.description
  FROM fact_sales_line f JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key)
  WHERE c.country = 'United Kingdom'
),
top_items AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, description ASC NULLS FIRST) AS INTEGER) AS rank,
         description, CAST(count(*) AS BIGINT) AS lines
  FROM basket_lines GROUP BY description
  QUALIFY rank <= 50
),
baskets AS (
  SELECT invoice_no, list_sort(list(DISTINCT description)) AS items
  FROM basket_lines WHERE invoice_no IS NOT NULL AND description IN (SELECT description FROM top_items)
  GROUP BY invoice_no
),
sampled AS (
  SELECT * FROM baskets ORDER BY md5('42:' || invoice_no), invoice_no LIMIT 5000
)"""


def _with_baskets(select: str) -> str:
    return with_warehouse(select, _BASKET_CTES)


BASKET_LINES_SQL = _with_baskets("SELECT * FROM basket_lines")
TOP_BASKET_ITEMS_SQL = _with_baskets("SELECT * FROM top_items")
BUILD_BASKETS_SQL = _with_baskets("SELECT * FROM baskets")
SAMPLE_BASKETS_SQL = _with_baskets("SELECT * FROM sampled")

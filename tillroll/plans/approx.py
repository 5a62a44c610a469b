"""Approximate report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx as ops
from tillroll.plans.inputs import warehouse


def approx_orders_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_orders_by_country(warehouse(spark, tables_dir))


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_monthly_customers(warehouse(spark, tables_dir))


def approx_top_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_top_descriptions(warehouse(spark, tables_dir))

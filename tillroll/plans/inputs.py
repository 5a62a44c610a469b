"""Reading the input tables and building the in-flight warehouse from them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import checked_lines, clean_from_checked
from tillroll.operators.warehouse import Warehouse, build_warehouse
from tillroll.session import ensure_utc
from tillroll.sources.invoice_lines import read_invoice_lines


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_invoice_lines(spark, table_path(tables_dir, "invoice_lines"))


def checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_lines(raw_lines(spark, tables_dir))


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_from_checked(checked(spark, tables_dir))


def warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The stored star schema of the folder's invoice lines (loaded on first use)."""
    from tillroll.plans.jobs import stored_warehouse

    return stored_warehouse(spark, tables_dir)


def inflight_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The star schema as one lazy plan over the raw lines, nothing stored."""
    return build_warehouse(clean_lines(spark, tables_dir))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))

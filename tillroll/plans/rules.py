"""Queries over saved rule files: parse, serve the latest, band by lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.measures import lift_tiers
from tillroll.plans.inputs import read_table
from tillroll.sources.rules_json import invalid_rule_files, parse_rule_array, parse_rule_files


def read_rule_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rule_files(read_table(spark, tables_dir, "rule_files"))


def unreadable_rule_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_id and file_name of every saved file whose body is not a JSON array."""
    return invalid_rule_files(read_table(spark, tables_dir, "rule_files"))


def latest_saved_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules of the newest valid file (latest saved_at, then larger file_id), in rule order."""
    files = read_table(spark, tables_dir, "rule_files")
    valid = files.where(parse_rule_array(F.col("body")).isNotNull())
    # One row per saved file: a small table of file metadata.
    newest = (
        valid.select(
            "file_id",
            F.row_number()
            .over(Window.orderBy(F.desc("saved_at"), F.desc("file_id")))
            .alias("_age"),
        )
        .where(F.col("_age") == 1)
        .select("file_id")
    )
    chosen = files.join(newest, "file_id", "left_semi")
    return parse_rule_files(chosen).orderBy("rule_no")


def rule_lift_tiers(spark: SparkSession, tables_dir: str, high: float = 8.0, medium: float = 5.0) -> DataFrame:
    rules = read_rule_files(spark, tables_dir)
    return lift_tiers(rules, high, medium).select("file_id", "rule_no", "lift", "tier")

"""Measures the dashboard derives from report rows: shares, ranks, scaling, tiers.

Each works on an already-aggregated report (a few rows per country, month
or product), so the global windows here never see line-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_of_max(df: DataFrame, value: str = "revenue", out: str = "share_pct") -> DataFrame:
    """value as a percentage of the largest value, 1 decimal; null when the largest is 0."""
    top = F.max(value).over(Window.partitionBy())
    return df.withColumn(
        out, F.round(F.try_divide(100.0 * F.col(value).cast("double"), F.nullif(top.cast("double"), F.lit(0.0))), 1)
    )


def ranked_rows(df: DataFrame, order_by: list, out: str = "position") -> DataFrame:
    """1-based position in the given order (for short, already limited lists)."""
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def min_max_scale(df: DataFrame, value: str = "revenue", out: str = "scaled") -> DataFrame:
    """(v - min) / (max - min) as double; null for every row when max equals min."""
    everything = Window.partitionBy()
    lo = F.min(value).over(everything).cast("double")
    hi = F.max(value).over(everything).cast("double")
    v = F.col(value).cast("double")
    return df.withColumn(out, F.when(hi != lo, (v - lo) / (hi - lo)))


def downsample_series(df: DataFrame, index: str = "day_index", step: int = 3) -> DataFrame:
    """Rows whose 0-based index is 0, step, 2·step ..."""
    if step is None or int(step) < 1:
        raise ValueError(f"step must be at least 1, got {step!r}")
    return df.where(F.col(index) % int(step) == 0)


def chart_step(rows: int, ticks: int = 15) -> int:
    """The chart's tick step: max(1, rows // ticks)."""
    return max(1, rows // ticks)


def lift_tiers(rules: DataFrame, high: float = 8.0, medium: float = 5.0) -> DataFrame:
    """tier = 'high' when lift > high, 'medium' when lift > medium, else 'low' (NaN and null too)."""
    lift = F.col("lift")
    valid = lift.isNotNull() & ~F.isnan(lift)
    return rules.withColumn(
        "tier",
        F.when(valid & (lift > F.lit(high)), "high")
        .when(valid & (lift > F.lit(medium)), "medium")
        .otherwise("low"),
    )

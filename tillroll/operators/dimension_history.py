"""Every value that a dimension's attribute has had, with its validity times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import store_once


def _runs(rows: DataFrame, within: list[str]) -> DataFrame:
    """Merge neighbouring rows of equal value, in the order of ``since``, inside each ``within`` group.

    Rows and runs have the same shape: value, since (time, line_id) and lines.
    """
    order = Window.partitionBy(*within).orderBy("since")
    changed = F.when(F.row_number().over(order) == 1, 1).when(F.lag("value").over(order).eqNullSafe(F.col("value")), 0).otherwise(1)
    marked = rows.withColumn("_changed", changed)
    numbered = marked.withColumn("_run", F.sum("_changed").over(order))
    return numbered.groupBy(*within, "_run", "value").agg(F.min("since").alias("since"), F.sum("lines").alias("lines")).drop("_run")


def dimension_history(clean: DataFrame) -> DataFrame:
    """Versions of every customer's country and every product's description, by time of sale.

    An unbroken run of lines with one value is a version; a value that comes back
    starts a new one.  Runs are first found day by day and then joined up, so the lines
    of a hot customer spread over as many tasks as there are days.  Most days hold one
    value, which is a run as it stands; only lines of other days are sorted.
    """
    since = F.struct("invoice_date", "line_id").alias("since")

    def tagged(dimension: str, key: str, value: str) -> DataFrame:
        return clean.select(
            F.lit(dimension).alias("dimension"), F.col(key).alias("id"), F.col(value).alias("value"), since,
            F.to_date("invoice_date").alias("_day"), F.lit(1).cast("bigint").alias("lines"),
        )

    lines = tagged("customer", "customer_id", "country").unionByName(tagged("product", "stock_code", "description"))
    day = ["dimension", "id", "_day"]
    daily = lines.groupBy(*day, "value").agg(
        F.min("since.invoice_date").alias("invoice_date"),
        F.min("since.line_id").alias("line_id"),
        F.sum("lines").alias("lines"),
    )
    daily = store_once(daily.withColumn("_values", F.count(F.lit(1)).over(Window.partitionBy(*day))), "daily-values")
    single = daily.where("_values = 1").select("dimension", "id", "value", since, "lines")
    mixed = daily.where("_values > 1").select(*[F.col(c).alias(f"_{c}") for c in day]).distinct()
    same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in day]
    sorted_days = _runs(lines.join(mixed, same_day, "left_semi"), day).select("dimension", "id", "value", "since", "lines")
    runs = _runs(single.unionByName(sorted_days), ["dimension", "id"])
    order = Window.partitionBy("dimension", "id").orderBy("since")
    return runs.select(
        "dimension",
        "id",
        F.row_number().over(order).cast("int").alias("version"),
        "value",
        F.col("since.invoice_date").alias("valid_from"),
        F.lead("since.invoice_date").over(order).alias("valid_to"),
        "lines",
    )

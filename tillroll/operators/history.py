"""How customers develop: their standing at each month's end, and the retention of cohorts.

Lines are first summed up per customer and month, which combines a hot
customer's lines before the shuffle and leaves at most one row per month for each
customer.  Everything after that works on these rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import group_quartile_edges, with_group_positions
from tillroll.operators.warehouse import Warehouse
from tillroll.sources.tables import store_once


def _month_start(date_key: Column) -> Column:
    return F.make_date(F.floor(date_key / 10000).cast("int"), (F.floor(date_key / 100) % 100).cast("int"), F.lit(1))


def _customer_months(wh: Warehouse) -> DataFrame:
    """Lines, revenue and last date of every customer in every month with purchases."""
    return wh.fact_sales_line.groupBy("customer_key", _month_start(F.col("date_key")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_revenue").alias("revenue"), F.max("date_key").alias("last_key")
    )


def monthly_metrics(wh: Warehouse) -> DataFrame:
    """RFM metrics of every customer at the end of each month with sales.

    A customer's running sums are carried forward to all months up to their next
    purchase.  Returns snapshot (1, 2, 3 ... by month), year, month, customer_id,
    recency_days, frequency and monetary.
    """
    # One row per calendar month: the window over them is small.
    months = (
        wh.dim_date.groupBy("year", "month")
        .agg(F.max("full_date").alias("last_sale"))
        .withColumn("snapshot", F.row_number().over(Window.orderBy("year", "month")))
    )
    n_months = months.count()
    starts = months.select("snapshot", F.make_date("year", "month", F.lit(1)).alias("month_start"))
    in_order = Window.partitionBy("customer_key").orderBy("snapshot")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (
        _customer_months(wh)
        .join(starts, "month_start")
        .select(
            "customer_key",
            F.sum("lines").over(so_far).alias("frequency"),
            F.sum("revenue").over(so_far).alias("monetary"),
            F.to_date(F.max("last_key").over(so_far).cast("string"), "yyyyMMdd").alias("last_bought"),
            F.col("snapshot").alias("_since"),
            F.lead("snapshot", 1, n_months + 1).over(in_order).alias("_until"),
        )
    )
    carried = running.withColumn("snapshot", F.explode(F.sequence(F.col("_since"), F.col("_until") - 1)))
    named = carried.join(months, "snapshot").join(wh.dim_customer.select("customer_key", "customer_id"), "customer_key")
    return named.select(
        "snapshot",
        "year",
        "month",
        "customer_id",
        (F.datediff("last_sale", "last_bought") + 1).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("decimal(38,4)").alias("monetary"),
    )


def monthly_rfm_history(wh: Warehouse) -> DataFrame:
    """Metrics and quartile scores of every customer at each month's end, with the change of their sum.

    Scores follow the rules of ``segmentation.rfm_scores`` within each snapshot.
    Quartiles and ranks come from global positions, so no task holds a whole snapshot.
    """
    metrics = store_once(monthly_metrics(wh), "monthly-metrics")
    edges = group_quartile_edges(metrics, "snapshot", "recency_days", "customer_id", "r").join(
        group_quartile_edges(metrics, "snapshot", "monetary", "customer_id", "m"), "snapshot"
    )
    ranked = with_group_positions(metrics, "snapshot", ["frequency", "customer_id"], "_rank", "_n")

    def above(value: str, prefix: str) -> Column:
        passed = [F.when(F.col(value).cast("double") > F.col(f"{prefix}{j}"), 1).otherwise(0) for j in (1, 2, 3)]
        return passed[0] + passed[1] + passed[2]

    f_score = F.when(F.col("_n") <= 1, 1).otherwise(F.greatest(F.lit(1), F.ceil(4.0 * (F.col("_rank") - 1) / (F.col("_n") - 1))))
    scored = ranked.join(edges, "snapshot").select(
        *metrics.columns,
        (4 - above("recency_days", "r")).cast("int").alias("r_score"),
        f_score.cast("int").alias("f_score"),
        (1 + above("monetary", "m")).cast("int").alias("m_score"),
    )
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    # Once a customer is in a snapshot, they are in all later ones.
    before = F.lag("rfm_score").over(Window.partitionBy("customer_id").orderBy("snapshot"))
    return scored.withColumn("rfm_score", total).withColumn("score_change", F.col("rfm_score") - before).drop("snapshot")


def cohort_retention(wh: Warehouse) -> DataFrame:
    """Returning customers and revenue of each first-purchase month, by months since then.

    A cohort's row for month 0 holds all its customers, which gives its size.
    """
    by_customer = Window.partitionBy("customer_key")
    active = _customer_months(wh).withColumn("cohort_month", F.min("month_start").over(by_customer))
    months = (F.year("month_start") - F.year("cohort_month")) * 12 + F.month("month_start") - F.month("cohort_month")
    cohorts = active.groupBy("cohort_month", months.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(38,4)").alias("revenue")
    )
    # At most one row per pair of calendar months from here on.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", size).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        "revenue",
    )

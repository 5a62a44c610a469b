"""Daily revenue series, least-squares trend and calendar-day forecast.

The series has one row per date with sales, so it is bounded by the
calendar (a few thousand rows for a decade) however many lines feed it;
the day index is therefore a plain window over that small table.  The fit
is one aggregate (regr_slope / regr_intercept / regr_r2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.warehouse import Warehouse


def daily_revenue(wh: Warehouse) -> DataFrame:
    """Revenue per date with sales and its 0-based index among those dates; gaps stay."""
    per_key = wh.fact_sales_line.groupBy("date_key").agg(F.sum("line_revenue").alias("daily_revenue"))
    days = per_key.join(wh.dim_date.select("date_key", "full_date"), "date_key")
    # One row per sales date: a global window over the calendar is small.
    index = F.row_number().over(Window.orderBy("full_date")) - 1
    return days.select(
        "full_date",
        F.col("daily_revenue").cast("decimal(38,4)").alias("daily_revenue"),
        index.cast("int").alias("day_index"),
    )


def _fit(daily: DataFrame) -> DataFrame:
    """One row: slope, intercept, r2, last date and last index (no row when empty)."""
    y = F.col("daily_revenue").cast("double")
    x = F.col("day_index").cast("double")
    fit = daily.agg(
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.avg(y).alias("_mean"),
        F.count(F.lit(1)).alias("_days"),
        F.max("full_date").alias("last_date"),
        F.max("day_index").alias("last_index"),
    ).where(F.col("_days") > 0)
    # One day: a flat line through it; Spark's regr_* give null there.
    return fit.select(
        F.coalesce("_slope", F.lit(0.0)).alias("slope"),
        F.coalesce("_intercept", "_mean").alias("intercept"),
        F.when(F.col("_days") > 1, F.col("_r2")).alias("r2"),
        "last_date",
        "last_index",
    )


def revenue_trend(daily: DataFrame) -> DataFrame:
    """Ordinary least-squares line of revenue on day index, with in-sample R²."""
    return _fit(daily).select("slope", "intercept", "r2")


def _check_horizon(forecast_days: int) -> None:
    if forecast_days is None or int(forecast_days) < 1:
        raise ValueError(f"forecast_days must be at least 1, got {forecast_days!r}")


def _forecast_points(daily: DataFrame, forecast_days: int) -> DataFrame:
    _check_horizon(forecast_days)
    fit = _fit(daily)
    steps = fit.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(int(forecast_days)))).alias("_step")
    )
    return steps.select(
        F.date_add("last_date", F.col("_step")).alias("full_date"),
        (F.col("intercept") + F.col("slope") * (F.col("last_index") + F.col("_step"))).alias(
            "_value"
        ),
        "slope",
        "intercept",
        "r2",
    )


def revenue_forecast(daily: DataFrame, forecast_days: int = 30) -> DataFrame:
    """One row per calendar day after the last sale: the trend line extended, 2 decimals."""
    points = _forecast_points(daily, forecast_days)
    return points.select("full_date", F.round("_value", 2).alias("forecasted_revenue"))


def forecast_summary(daily: DataFrame, forecast_days: int = 30) -> DataFrame:
    """Model name, rounded fit, forecast window and mean forecast (averaged before rounding)."""
    points = _forecast_points(daily, forecast_days)
    agg = points.agg(
        F.first("r2").alias("r2"),
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        F.min("full_date").alias("forecast_start"),
        F.max("full_date").alias("forecast_end"),
        F.avg("_value").alias("avg_value"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0)
    return agg.select(
        F.lit("LinearRegression").alias("model"),
        F.round("r2", 4).alias("r2_score"),
        F.round("slope", 2).alias("slope_per_day"),
        F.round("intercept", 2).alias("intercept"),
        "forecast_start",
        "forecast_end",
        F.round("avg_value", 2).alias("avg_forecasted_daily_revenue"),
    )


def actual_vs_forecast(daily: DataFrame, forecast: DataFrame) -> DataFrame:
    """History and forecast as one series with a kind column."""
    actual = daily.select(
        "full_date",
        F.lit("actual").alias("kind"),
        F.col("daily_revenue").cast("double").alias("revenue"),
    )
    future = forecast.select(
        "full_date",
        F.lit("forecast").alias("kind"),
        F.col("forecasted_revenue").cast("double").alias("revenue"),
    )
    return actual.unionByName(future)


def forecast_backtest(daily: DataFrame) -> DataFrame:
    """Forecast every month but the first from the days before it, and compare with its sales.

    The sums behind a least-squares line only grow from month to month, so one
    pass of running sums gives the fit before each month.  Only dates with sales
    are compared.
    """
    x, y = F.col("day_index").cast("double"), F.col("daily_revenue").cast("double")
    month = [F.year("full_date").alias("year"), F.month("full_date").alias("month")]
    sums = daily.groupBy(*month).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("x"),
        F.sum(y).alias("y"),
        F.sum(x * y).alias("xy"),
        F.sum(x * x).alias("xx"),
        F.max("full_date").alias("last_date"),
        F.max("day_index").alias("last_index"),
    )
    # One row per calendar month.
    earlier = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        "year",
        "month",
        *[F.sum(c).over(earlier).alias(c) for c in ("n", "x", "y", "xy", "xx")],
        *[F.max(c).over(earlier).alias(c) for c in ("last_date", "last_index")],
    ).where(F.col("n") > 0)
    spread = F.col("n") * F.col("xx") - F.col("x") * F.col("x")
    # A single day gives a flat line through it.
    slope = F.when(spread > 0, (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / F.nullif(spread, F.lit(0.0))).otherwise(0.0)
    fits = before.withColumn("slope", slope).withColumn("intercept", (F.col("y") - F.col("slope") * F.col("x")) / F.col("n"))
    ahead = F.col("last_index") + F.datediff("full_date", "last_date")
    days = daily.select("full_date", "daily_revenue", *month).join(
        fits.select("year", "month", "slope", "intercept", "last_date", "last_index"), ["year", "month"]
    )
    expected = days.withColumn("forecast", F.col("intercept") + F.col("slope") * ahead)
    return expected.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("daily_revenue").cast("decimal(38,4)").alias("actual_revenue"),
        F.sum("forecast").alias("forecast_revenue"),
        F.avg(F.abs(y - F.col("forecast"))).alias("mean_absolute_error"),
    )

"""Revenue forecast queries: daily series, trend fit, forecast, summary and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import forecast as ops
from tillroll.operators import measures
from tillroll.plans.inputs import warehouse
from tillroll.plans.reference_sql import with_warehouse


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_revenue(warehouse(spark, tables_dir))


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.revenue_trend(daily_revenue(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str, forecast_days: int = 30) -> DataFrame:
    return ops.revenue_forecast(daily_revenue(spark, tables_dir), forecast_days)


def forecast_summary(spark: SparkSession, tables_dir: str, forecast_days: int = 30) -> DataFrame:
    return ops.forecast_summary(daily_revenue(spark, tables_dir), forecast_days)


def actual_vs_forecast(spark: SparkSession, tables_dir: str, forecast_days: int = 30) -> DataFrame:
    daily = daily_revenue(spark, tables_dir)
    return ops.actual_vs_forecast(daily, ops.revenue_forecast(daily, forecast_days))


def downsampled_daily_revenue(spark: SparkSession, tables_dir: str, step: int = 3) -> DataFrame:
    return measures.downsample_series(daily_revenue(spark, tables_dir), "day_index", step)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.forecast_backtest(daily_revenue(spark, tables_dir))


_DAILY_CTES = """
daily AS (
  SELECT d.full_date, CAST(sum(f.line_revenue) AS DECIMAL(38,4)) AS daily_revenue,
         CAST(row_number() OVER (ORDER BY d.full_date) - 1 AS INTEGER) AS day_index
  FROM fact_sales_line f JOIN dim_date d USING (date_key) GROUP BY d.full_date
),
fit AS (
  SELECT COALESCE(regr_slope(CAST(daily_revenue AS DOUBLE), CAST(day_index AS DOUBLE)), 0.0) AS slope,
         COALESCE(regr_intercept(CAST(daily_revenue AS DOUBLE), CAST(day_index AS DOUBLE)),
                  avg(CAST(daily_revenue AS DOUBLE))) AS intercept,
         CASE WHEN count(*) <= 1 THEN NULL
              WHEN var_pop(CAST(daily_revenue AS DOUBLE)) = 0 THEN 1.0
              ELSE regr_r2(CAST(daily_revenue AS DOUBLE), CAST(day_index AS DOUBLE)) END AS r2,
         max(full_date) AS last_date, max(day_index) AS last_index, count(*) AS days
  FROM daily
),
points AS (
  SELECT CAST(last_date + CAST(i AS INTEGER) AS DATE) AS full_date, intercept + slope * (last_index + i) AS value
  FROM fit, range(1, 31) t(i) WHERE days > 0
)"""


def _with_daily(select: str) -> str:
    return with_warehouse(select, _DAILY_CTES)


DAILY_REVENUE_SQL = _with_daily("SELECT * FROM daily")
REVENUE_TREND_SQL = _with_daily("SELECT slope, intercept, r2 FROM fit WHERE days > 0")
REVENUE_FORECAST_SQL = _with_daily("SELECT full_date, round(value, 2) AS forecasted_revenue FROM points")
FORECAST_SUMMARY_SQL = _with_daily(
    """SELECT 'LinearRegression' AS model, round(r2, 4) AS r2_score, round(slope, 2) AS slope_per_day,
              round(intercept, 2) AS intercept,
              (SELECT min(full_date) FROM points) AS forecast_start,
              (SELECT max(full_date) FROM points) AS forecast_end,
              round((SELECT avg(value) FROM points), 2) AS avg_forecasted_daily_revenue
       FROM fit WHERE days > 0"""
)
ACTUAL_VS_FORECAST_SQL = _with_daily(
    """SELECT full_date, 'actual' AS kind, CAST(daily_revenue AS DOUBLE) AS revenue FROM daily
       UNION ALL
       SELECT full_date, 'forecast' AS kind, round(value, 2) AS revenue FROM points"""
)
DOWNSAMPLED_DAILY_REVENUE_SQL = _with_daily("SELECT * FROM daily WHERE day_index % 3 = 0")
FORECAST_BACKTEST_SQL = _with_daily(
    """SELECT CAST(year(a.first_day) AS INTEGER) AS year, CAST(month(a.first_day) AS INTEGER) AS month,
              count(*) AS days, CAST(sum(t.daily_revenue) AS DECIMAL(38,4)) AS actual_revenue,
              sum(a.intercept + a.slope * (a.last_index + date_diff('day', a.last_date, t.full_date))) AS forecast_revenue,
              avg(abs(CAST(t.daily_revenue AS DOUBLE)
                  - (a.intercept + a.slope * (a.last_index + date_diff('day', a.last_date, t.full_date))))) AS mean_absolute_error
       FROM (SELECT m.first_day, COALESCE(regr_slope(CAST(d.daily_revenue AS DOUBLE), CAST(d.day_index AS DOUBLE)), 0) AS slope,
                    COALESCE(regr_intercept(CAST(d.daily_revenue AS DOUBLE), CAST(d.day_index AS DOUBLE)),
                             avg(CAST(d.daily_revenue AS DOUBLE))) AS intercept,
                    max(d.full_date) AS last_date, max(d.day_index) AS last_index
             FROM (SELECT DISTINCT date_trunc('month', full_date) AS first_day FROM daily) m
             JOIN daily d ON d.full_date < m.first_day GROUP BY m.first_day) a
       JOIN daily t ON date_trunc('month', t.full_date) = a.first_day
       GROUP BY a.first_day"""
)

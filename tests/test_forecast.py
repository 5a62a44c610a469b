"""Trend fit and forecast on hand-made daily series."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import forecast as fc


def _daily(spark, values, start=dt.date(2011, 1, 2)):
    rows = [(start + dt.timedelta(days=i * (1 if i < 2 else 2)), Decimal(v), i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "full_date date, daily_revenue decimal(38,4), day_index int")


def test_hand_series(spark):
    daily = _daily(spark, ["15", "10", "103", "60"])
    trend = fc.revenue_trend(daily).first()
    assert trend["slope"] == pytest.approx(22.8)
    assert trend["intercept"] == pytest.approx(12.8)
    assert round(trend["r2"], 4) == 0.4562
    forecast = fc.revenue_forecast(daily, 2).orderBy("full_date").collect()
    last = daily.agg({"full_date": "max"}).first()[0]
    assert forecast[0]["full_date"] == last + dt.timedelta(days=1)
    assert forecast[0]["forecasted_revenue"] == pytest.approx(12.8 + 22.8 * 4)


def test_one_day_is_flat(spark):
    trend = fc.revenue_trend(_daily(spark, ["42"])).first()
    assert (trend["slope"], trend["intercept"], trend["r2"]) == (0.0, 42.0, None)


def test_flat_series_has_r2_one(spark):
    trend = fc.revenue_trend(_daily(spark, ["5", "5", "5"])).first()
    assert trend["slope"] == 0.0 and trend["intercept"] == pytest.approx(5.0) and trend["r2"] == 1.0


def test_steep_decline_keeps_negative_values(spark):
    values = [fc.revenue_forecast(_daily(spark, ["100", "50", "0"]), 3).collect()]
    assert min(r["forecasted_revenue"] for r in values[0]) < 0


def test_horizon_below_one_is_refused(spark):
    with pytest.raises(ValueError):
        fc.revenue_forecast(_daily(spark, ["1", "2"]), 0)


def test_summary_rounds_after_averaging(spark):
    s = fc.forecast_summary(_daily(spark, ["15", "10", "103", "60"]), 30).first()
    assert s["model"] == "LinearRegression"
    assert s["avg_forecasted_daily_revenue"] == round(12.8 + 22.8 * (3 + 15.5), 2)

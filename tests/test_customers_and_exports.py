"""Recommendations, customer history, backtest, returns and CSV exports.

The rows that tests build are made up.
"""

from __future__ import annotations

import os
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from tillroll.__main__ import parse_arguments
from tillroll.operators import approx, propensity, recommendations
from tillroll.operators import returns as return_ops
from tillroll.plans import customers, exports, forecast, jobs, returns
from tillroll.plans import warehouse as warehouse_plans
from tillroll.plans.inputs import clean_lines, warehouse
from tillroll.plans.segmentation import rfm_scores
from tillroll.sources.csv_exports import read_export_files
from tillroll.streaming import ingest

CASES = {
    "monthly_rfm_history": (customers.monthly_rfm_history, customers.MONTHLY_RFM_HISTORY_SQL),
    "cohort_retention": (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    "forecast_backtest": (forecast.forecast_backtest, forecast.FORECAST_BACKTEST_SQL),
    "dimension_history": (warehouse_plans.dimension_history, warehouse_plans.DIMENSION_HISTORY_SQL),
    "next_purchase_rules": (customers.next_purchase_rules, customers.NEXT_PURCHASE_RULES_SQL),
    "net_product_revenue": (returns.net_product_revenue, returns.NET_PRODUCT_REVENUE_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf_medium, name):
    query, sql = CASES[name]
    compare(query(spark, sf_medium), sql, sf_medium)


def test_last_snapshot_equals_rfm_scores(spark, sf_small):
    history = customers.monthly_rfm_history(spark, sf_small)
    last = history.agg(F.max(F.struct("year", "month"))).first()[0]
    scores = rfm_scores(spark, sf_small)
    last = history.where((F.col("year") == last["year"]) & (F.col("month") == last["month"])).select(*scores.columns)
    assert last.exceptAll(scores).isEmpty() and scores.exceptAll(last).isEmpty()


def test_cohorts_add_up(spark, sf_small):
    wh, cohorts = warehouse(spark, sf_small), customers.cohort_retention(spark, sf_small)
    first = cohorts.where("months_since = 0")
    assert [r[0] for r in first.select("retention").distinct().collect()] == [1.0]
    assert first.agg(F.sum("cohort_customers")).first()[0] == wh.dim_customer.count()
    assert cohorts.agg(F.sum("revenue")).first()[0] == wh.fact_sales_line.agg(F.sum("line_revenue")).first()[0]


def test_recommendations_equal_brute_force(spark):
    rng = random.Random(5)
    items = ["MUG", "mug", "MUG ", "CAFÉ", "LAMP", "BOX", "PEN", "CUP"]
    owned = {str(c): set(rng.sample(items, rng.randrange(1, 8))) for c in range(80)}
    rules = []
    for _ in range(60):
        chosen = rng.sample([*items, "UNSOLD"], rng.randrange(2, 6))
        cut = rng.randrange(1, len(chosen))
        rules.append((sorted(chosen[:cut]), sorted(chosen[cut:]), rng.random()))
    want = {}
    for customer, has in owned.items():
        for antecedents, consequents, confidence in rules:
            if set(antecedents) <= has:
                for item in set(consequents) - has:
                    best, n = want.get((customer, item), (0, 0))
                    want[customer, item] = (max(best, confidence), n + 1)
    got = recommendations.recommend_products(
        spark.createDataFrame([(c, i) for c, has in owned.items() for i in has], "customer_id string, description string"),
        spark.createDataFrame(rules, "antecedents array<string>, consequents array<string>, confidence double"),
    )
    assert want and {(r[0], r[1]): (r[2], r[3]) for r in got.collect()} == want


_HEADER = "InvoiceNo,StockCode,Description, Quantity ,InvoiceDate,UnitPrice,CustomerID,Country\n"


def _deliver(folder: str, name: str, text: str, encoding: str = "ISO-8859-1") -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as file:
        file.write(text)


def test_export_files_keep_cell_text_and_their_own_column_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _deliver(folder, "a.csv", _HEADER + '1,A1," CAFÉ ""7"", OAK\nSECOND LINE ",2,12/1/2010 8:26,2.50,9.0,France\n2,A2,,1,,,,\n')
    _deliver(folder, "b.csv", "Country,Extra,InvoiceNo\nSpain,x,3\nItaly,y,4\n")
    rows = read_export_files(spark, [folder]).orderBy("source_file", "file_line").collect()
    assert [(r.source_file, r.file_line, r.InvoiceNo, r.Country) for r in rows] == [
        ("a.csv", 1, "1", "France"), ("a.csv", 2, "2", None), ("b.csv", 1, "3", "Spain"), ("b.csv", 2, "4", "Italy")
    ]
    assert rows[0].Description == ' CAFÉ "7", OAK\nSECOND LINE ' and rows[1].Description is None
    assert rows[0].Quantity == "2" and rows[2].Quantity is None


def test_each_export_file_is_loaded_once(spark):
    home = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    line = "{},A1,MUG,{},12/1/2010 8:26,2.50,9.0,France\n"
    _deliver(f"{home}/1", "a.csv", _HEADER + line.format(1, 2) + line.format(2, -2) + line.format(3, 3))
    _deliver(f"{home}/2", "a.csv", _HEADER + line.format(8, 8))
    _deliver(f"{home}/2", "b.csv", _HEADER + line.format(4, 4))
    loaded = exports.load_csv_exports(spark, [f"{home}/1", f"{home}/2"], f"{home}/root")
    found = [(r.source_file, r.file_row, r.invoice_no) for r in loaded.orderBy("source_file", "file_row").collect()]
    assert found == [("a.csv", 1, "1"), ("a.csv", 3, "3"), ("b.csv", 1, "4")]
    assert [r.reason for r in jobs.stored_quarantine(spark, f"{home}/root/warehouse").collect()] == ["non_positive_quantity"]
    assert exports.take_delivery(spark, f"{home}/2", f"{home}/root") == 0


def test_batch_settings_come_from_the_command_line():
    chosen = parse_arguments(["batch_report", "/data", "--n-clusters", "6", "--min-support", "0.01"])
    assert (chosen.n_clusters, chosen.min_support, chosen.min_confidence, chosen.forecast_days) == (6, 0.01, 0.3, 30)


def test_frequent_descriptions_of_a_small_sketch(spark, sf_small):
    wh = warehouse(spark, sf_small)
    exact = dict(
        wh.fact_sales_line.join(wh.dim_product, "product_key").groupBy("description").count().collect()
    )
    top = sorted(exact.values(), reverse=True)
    tracked = approx.approx_top_descriptions(wh, 20).collect()
    assert [r.approx_lines for r in tracked] == top[:20]
    # With room for few descriptions the estimates are rough but bounded.
    for row in approx.approx_top_descriptions(wh, 5, tracked=64).collect():
        assert abs(row.approx_lines - exact[row.description]) <= 3.5 / 64 * sum(top)


def test_closed_hours_keep_one_row_per_country(spark):
    rows = [("08", "UK", f"i{n}", 1) for n in range(50)] + [("08", "UK", None, 1), ("08", "FR", "j", 2), ("20", "UK", "k", 1), ("20", "UK", "l", 1)]
    parts = spark.createDataFrame(rows, "h string, country string, invoice_no string, lines bigint").select(
        F.to_timestamp_ntz(F.concat(F.lit("2011-01-03 "), "h", F.lit(":00:00"))).alias("window_start"),
        "country",
        "invoice_no",
        F.col("lines").cast("decimal(29,4)").alias("revenue"),
        "lines",
        F.lit(0).cast("bigint").alias("invoices"),
        F.lit("2011-01-05 12:00:00").cast("timestamp").alias("newest"),
    )
    closed = ingest.close_hours(parts)
    # Merging again, as the next snapshot does, changes nothing.
    for state in (closed, ingest.close_hours(closed)):
        found = sorted((r.window_start.hour, r.country, r.invoice_no or "", r.lines, r.invoices) for r in state.collect())
        assert found == [(8, "FR", "", 2, 1), (8, "UK", "", 51, 50), (20, "UK", "k", 1, 0), (20, "UK", "l", 1, 0)]


def _matches(sales, taken_back):
    """(return, sale, units) by searching all sales for every return."""
    left, out = {s.line_id: s.quantity for s in sales}, []
    for r in sorted(taken_back, key=lambda r: (r.invoice_date, r.line_id)):
        units = r.units
        fitting = [s for s in sales if (s.customer_id, s.stock_code) == (r.customer_id, r.stock_code) and s.invoice_date <= r.invoice_date]
        for s in sorted(fitting, key=lambda s: (s.invoice_date, s.line_id), reverse=True):
            moved = min(units, left[s.line_id])
            if moved:
                out.append((r.line_id, s.line_id, moved))
                left[s.line_id] -= moved
                units -= moved
        if units:
            out.append((r.line_id, None, units))
    return sorted(out, key=repr)


def test_returns_take_the_latest_sales_first(spark, sf_small):
    found = returns.match_returns(spark, sf_small)
    sales = clean_lines(spark, sf_small)
    taken_back = jobs.stored_returns(spark, jobs.warehouse_root(spark, sf_small))
    keys = {(r.customer_id, r.stock_code) for r in taken_back.collect()}
    relevant = [s for s in sales.collect() if (s.customer_id, s.stock_code) in keys]
    got = sorted(((r.return_line_id, r.sale_line_id, r.units) for r in found.collect()), key=repr)
    assert got and got == _matches(relevant, taken_back.collect())


def test_returns_of_made_up_lines(spark):
    rng = random.Random(2)
    day = "2011-01-{:02d}"

    def lines(first):
        return [(first + i, rng.choice("12"), rng.choice(["A", None]), day.format(rng.randrange(1, 9)), 2, rng.randrange(1, 6)) for i in range(60)]

    def frame(rows, units):
        text = spark.createDataFrame(rows, f"line_id bigint, customer_id string, stock_code string, d string, p int, {units} int")
        return text.select(
            "line_id", "customer_id", "stock_code", F.to_timestamp_ntz("d").alias("invoice_date"), F.col("p").cast("decimal(18,4)").alias("unit_price"), units
        )

    sales, taken_back = frame(lines(0), "quantity"), frame(lines(30), "units")
    got = return_ops.match_returns(sales, taken_back).collect()
    assert sorted(((r.return_line_id, r.sale_line_id, r.units) for r in got), key=repr) == _matches(sales.collect(), taken_back.collect())


def _log_loss(rows):
    return -sum(math.log(p if bought else 1 - p) for p, bought in rows) / len(rows)


def test_purchase_predictions_beat_the_plain_share_of_buyers(spark, sf_medium):
    rows = customers.purchase_propensity(spark, sf_medium).collect()
    tested = [(r.probability, r.bought) for r in rows if r.period == "test"]
    assert all(0 < r.probability < 1 for r in rows) and {r.bought for r in rows if r.period == "next"} == {None}
    share = sum(bought for _, bought in tested) / len(tested)
    assert _log_loss(tested) < 0.97 * _log_loss([(share, bought) for _, bought in tested])


def test_predictions_use_earlier_purchases_only(spark):
    import datetime as dt

    rng = random.Random(3)
    start = dt.date(2011, 6, 1)
    visits = [(str(c), start - dt.timedelta(days=rng.randrange(1, 150)), f"i{c}-{i}") for c in range(60) for i in range(rng.randrange(1, 6))]
    later = [(str(c), start + dt.timedelta(days=c % 20), f"l{c}") for c in range(90)]
    schema = "customer_id string, full_date date, invoice_no string"
    few = propensity.predict_purchases(spark.createDataFrame(visits, schema), start, 30)
    more = propensity.predict_purchases(spark.createDataFrame(visits + later, schema), start, 30)
    assert dict(few.collect()) == pytest.approx(dict(more.collect()), rel=1e-9)
    # Nobody to learn from: everybody gets the same chance.
    alone = propensity.predict_purchases(spark.createDataFrame([("1", start - dt.timedelta(days=2), "a")], schema), start, 30)
    assert alone.first().probability == 0.5


def test_only_days_with_several_values_are_sorted(spark, monkeypatch):
    from tillroll.operators import dimension_history as versions

    sorted_lines = []
    runs = versions._runs

    def counted(rows, within):
        if "_day" in within:
            sorted_lines.append(rows.count())
        return runs(rows, within)

    monkeypatch.setattr(versions, "_runs", counted)
    # Made-up sales: customer 1 changes country and back within the second day; one product has no code.
    sales = [(1, "1", 8, "UK"), (2, "1", 9, "UK"), (3, "1", 33, "UK"), (4, "1", 34, "EIRE"), (5, "1", 35, "UK"), (6, "1", 60, "UK")]
    clean = spark.createDataFrame(sales, "line_id bigint, customer_id string, hour int, country string").selectExpr(
        "line_id", "customer_id", "country", "cast(null as string) as stock_code", "'MUG' as description",
        "timestamp_ntz'2011-03-01 00:00:00' + make_dt_interval(0, hour) as invoice_date",
    )
    found = versions.dimension_history(clean).orderBy("dimension", "version").collect()
    assert [(r["dimension"], r["id"], r["version"], r["value"], r["lines"]) for r in found] == [
        ("customer", "1", 1, "UK", 3), ("customer", "1", 2, "EIRE", 1), ("customer", "1", 3, "UK", 2), ("product", None, 1, "MUG", 6),
    ]
    assert sorted_lines == [3]

"""Approximate reports stay inside their error bounds; grouped mining equals per-country runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.test_mining import brute_itemsets_apriori, brute_rules
from tillroll.operators import baskets as ops
from tillroll.plans import approx, baskets, reports, segmentation
from tillroll.plans.inputs import warehouse


def test_approx_orders_within_five_percent(spark, sf_medium):
    exact = {r["country"]: r["orders"] for r in reports.revenue_by_country(spark, sf_medium, None).collect()}
    for r in approx.approx_orders_by_country(spark, sf_medium).collect():
        assert abs(r["approx_orders"] - exact[r["country"]]) <= 0.05 * exact[r["country"]]


def test_approx_monthly_customers_within_five_percent(spark, sf_medium):
    fact = warehouse(spark, sf_medium).fact_sales_line
    exact = {
        (r["y"], r["m"]): r["n"]
        for r in fact.groupBy(
            (F.col("date_key") / 10000).cast("int").alias("y"), ((F.col("date_key") / 100).cast("int") % 100).alias("m")
        ).agg(F.countDistinct("customer_key").alias("n")).collect()
    }
    for r in approx.approx_monthly_customers(spark, sf_medium).collect():
        want = exact[(r["year"], r["month"])]
        assert abs(r["approx_customers"] - want) <= 0.05 * want


def test_approx_rfm_edges_are_near_exact(spark, sf_medium):
    exact = {r["customer_id"]: r for r in segmentation.rfm_scores(spark, sf_medium).collect()}
    for r in segmentation.approx_rfm_scores(spark, sf_medium).collect():
        e = exact[r["customer_id"]]
        assert r["f_score"] == e["f_score"]
        assert abs(r["r_score"] - e["r_score"]) <= 1 and abs(r["m_score"] - e["m_score"]) <= 1


def test_per_country_rules_equal_single_country_job(spark, sf_medium):
    per_country = baskets.per_country_rules(spark, sf_medium)
    uk = per_country.where(F.col("country") == "United Kingdom").drop("country")
    single = baskets.basket_rules(spark, sf_medium)
    assert uk.count() == single.count()
    assert uk.exceptAll(single).isEmpty() and single.exceptAll(uk).isEmpty()


def test_all_country_rules_match_brute_force(spark, sf_medium):
    lines = ops.basket_lines(warehouse(spark, sf_medium), None)
    all_baskets = [r["items"] for r in ops.build_baskets(lines).collect()]
    frequent, n = brute_itemsets_apriori(all_baskets, 0.02)
    want = set(brute_rules(frequent, n, 0.3))
    got = {(tuple(r["antecedents"]), tuple(r["consequents"])) for r in baskets.all_country_rules(spark, sf_medium).collect()}
    assert got == want

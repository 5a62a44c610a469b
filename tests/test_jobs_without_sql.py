"""Queries without a SQL statement, checked against independent computations."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.test_segmentation import _kmeans_pp_lloyd
from tillroll.plans import baskets, jobs, rules, segmentation


def test_customer_segmentation_job(spark, sf_medium):
    result = jobs.customer_segmentation(spark, sf_medium)
    scores = segmentation.rfm_scores(spark, sf_medium)
    fixed = ["customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score"]
    assert result.select(*fixed).exceptAll(scores.select(*fixed)).isEmpty()
    assert scores.select(*fixed).exceptAll(result.select(*fixed)).isEmpty()
    means = (
        result.groupBy("cluster", "segment_label").agg(F.avg("monetary").alias("m")).orderBy(F.desc("m"), "cluster").collect()
    )
    assert [r["segment_label"] for r in means] == ["Champions", "Loyal Customers", "At Risk", "Lost"][: len(means)]
    root = jobs.warehouse_root(spark, sf_medium)
    stored = spark.read.parquet(os.path.join(root, "mining_customer_segment"))
    assert stored.columns == ["customer_id", "recency_days", "frequency", "monetary", "rfm_score", "segment_label", "cluster"]
    assert stored.count() == result.count()


def test_cluster_count_sweep_laws(spark, sf_medium):
    sweep = {r["k"]: r for r in segmentation.cluster_count_sweep(spark, sf_medium).collect()}
    assert sorted(sweep) == [3, 4, 5, 6]
    feats = segmentation.standardized_rfm_features(spark, sf_medium).collect()
    x = np.array([[r["z_recency"], r["z_frequency"], r["z_monetary"]] for r in feats])
    rng = np.random.default_rng(1)
    for k, row in sweep.items():
        best = min(_kmeans_pp_lloyd(x, k, rng) for _ in range(10))
        assert row["inertia"] <= 1.10 * best
        assert row["inertia"] > 0
        assert 1 <= row["smallest_cluster"] <= row["largest_cluster"] < len(x)


def test_rule_counts_and_top_rules_agree(spark, sf_medium):
    counts = baskets.rule_counts(spark, sf_medium).first()
    all_rules = baskets.association_rules(spark, sf_medium)
    assert counts["rules"] == all_rules.count()
    assert counts["itemsets"] == baskets.frequent_itemsets(spark, sf_medium).count()
    assert counts["baskets"] == baskets.sample_baskets(spark, sf_medium).count()
    assert counts["multi_item_consequent_rules"] == all_rules.where(F.size("consequents") >= 2).count()
    top = baskets.top_rules(spark, sf_medium).collect()
    lifts = sorted((r["lift"] for r in all_rules.collect()), reverse=True)[:10]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert [r["lift"] for r in top] == lifts


def _python_rules(body):
    try:
        data = json.loads(body)
    except ValueError:
        return None
    if not isinstance(data, list):
        return None
    out = []
    for i, rule in enumerate(data, start=1):

        def arr(v):
            return v if isinstance(v, list) and all(isinstance(x, str) for x in v) else None

        def num(v):
            return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

        out.append(
            (i, arr(rule.get("antecedents")), arr(rule.get("consequents")), num(rule.get("support")), num(rule.get("confidence")), num(rule.get("lift")))
        )
    return out


def _same_number(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_rule_files_match_python_json(spark, sf_small):
    table = pq.read_table(os.path.join(sf_small, "rule_files.parquet")).to_pylist()
    want = {}
    for f in table:
        parsed = _python_rules(f["body"])
        for row in parsed or []:
            want[(f["file_id"], row[0])] = row[1:]
    got = {(r["file_id"], r["rule_no"]): r for r in rules.read_rule_files(spark, sf_small).collect()}
    assert set(got) == set(want)
    for key, (ante, cons, sup, conf, lift) in want.items():
        r = got[key]
        assert r["antecedents"] == ante and r["consequents"] == cons
        assert _same_number(r["support"], sup) and _same_number(r["confidence"], conf) and _same_number(r["lift"], lift)
    valid = [f for f in table if _python_rules(f["body"]) is not None]
    newest = max(valid, key=lambda f: (f["saved_at"], f["file_id"]))
    latest = rules.latest_saved_rules(spark, sf_small).collect()
    assert {r["file_id"] for r in latest} <= {newest["file_id"]}
    assert len(latest) == len(_python_rules(newest["body"]))


def test_batch_run_writes_every_dataset(spark, sf_small):
    steps = {r["step"]: r["rows"] for r in jobs.batch_run(spark, sf_small).collect()}
    assert list(steps) == ["load_warehouse", "customer_segmentation", "basket_rules", "revenue_forecast", "export_report_data"]
    exported = {r["dataset"]: r["rows"] for r in jobs.export_report_data(spark, sf_small).collect()}
    assert exported["revenue_by_country"] <= 10 and exported["top_descriptions"] <= 15
    assert exported["segment_share"] == exported["segment_profile"]
    days = spark.read.parquet(os.path.join(jobs.warehouse_root(spark, sf_small), "mining_daily_revenue")).count()
    assert exported["actual_vs_forecast"] == days + 30
    assert exported["rfm_scatter"] == steps["customer_segmentation"]
    root = jobs.warehouse_root(spark, sf_small)
    assert spark.read.text(os.path.join(root, "mining", "association_rules.json"), wholetext=True).count() == 1

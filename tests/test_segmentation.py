"""Scores, labels and k-means laws."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from tillroll.operators import segmentation as seg


def _rfm(spark, rows):
    return spark.createDataFrame(
        [(c, r, f, Decimal(str(m))) for c, r, f, m in rows],
        "customer_id string, recency_days int, frequency bigint, monetary decimal(38,4)",
    )


def test_f_score_rank_rule_for_six_customers(spark):
    rows = [(str(i), 10, f, 1.0) for i, f in enumerate([1, 2, 3, 4, 5, 6])]
    scores = {r["customer_id"]: r["f_score"] for r in seg.rfm_scores(_rfm(spark, rows)).collect()}
    assert [scores[str(i)] for i in range(6)] == [1, 1, 2, 3, 4, 4]


def test_frequency_ties_rank_by_id_as_text(spark):
    rows = [("9", 7, 2, 15.0), ("10", 4, 2, 30.0), ("11", 4, 3, 83.0), ("12", 1, 1, 60.0)]
    got = {r["customer_id"]: (r["r_score"], r["f_score"], r["m_score"], r["rfm_score"]) for r in seg.rfm_scores(_rfm(spark, rows)).collect()}
    assert got == {"9": (1, 3, 1, 5), "10": (3, 2, 2, 7), "11": (3, 4, 4, 11), "12": (4, 1, 3, 8)}


def test_one_customer_and_constant_column(spark):
    scores = seg.rfm_scores(_rfm(spark, [("1", 3, 5, 10.0)])).collect()
    assert scores[0]["f_score"] == 1
    z = seg.standardize_features(_rfm(spark, [("1", 3, 5, 10.0), ("2", 3, 7, 12.0)])).collect()
    assert all(r["z_recency"] == 0.0 for r in z)


def test_labels_follow_mean_monetary(spark):
    rows = [(str(i), 1, 1, m, c) for i, (m, c) in enumerate([(5, 0), (6, 0), (100, 1), (50, 2), (1, 3), (70, 4)])]
    df = spark.createDataFrame(
        [(c, r, f, Decimal(str(m)), k) for c, r, f, m, k in rows],
        "customer_id string, recency_days int, frequency bigint, monetary decimal(38,4), cluster int",
    )
    got = {r["cluster"]: r["segment_label"] for r in seg.label_clusters(df).collect()}
    assert got == {1: "Champions", 4: "Loyal Customers", 2: "At Risk", 0: "Lost", 3: "Segment 5"}


def _kmeans_pp_lloyd(x, k, rng):
    centers = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d = np.min(((x[:, None, :] - np.array(centers)[None]) ** 2).sum(-1), axis=1)
        centers.append(x[rng.choice(len(x), p=d / d.sum())])
    c = np.array(centers)
    for _ in range(300):
        labels = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        new = np.array([x[labels == j].mean(0) if np.any(labels == j) else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return ((x - c[labels]) ** 2).sum()


@pytest.mark.parametrize("k", [3, 4])
def test_kmeans_partition_laws(spark, sf_medium, k):
    from tillroll.plans.segmentation import checkpointed_rfm

    scaled = seg.standardize_features(checkpointed_rfm(spark, sf_medium))
    clusters = seg.kmeans_clusters(scaled, k)
    rows = scaled.join(clusters, "customer_id").collect()
    x = np.array([[r["z_recency"], r["z_frequency"], r["z_monetary"]] for r in rows])
    labels = np.array([r["cluster"] for r in rows])
    assert set(labels) == set(range(k))
    centres = np.array([x[labels == j].mean(0) for j in range(k)])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)
    inertia = own.sum()
    rng = np.random.default_rng(0)
    best = min(_kmeans_pp_lloyd(x, k, rng) for _ in range(10))
    assert inertia <= 1.10 * best


def test_segment_table_revenue_adds_up(spark, sf_medium):
    from tillroll.plans import segmentation as plans
    from tillroll.plans.inputs import warehouse

    total = plans.segment_revenue(spark, sf_medium).agg({"total_revenue": "sum"}).first()[0]
    fact_total = warehouse(spark, sf_medium).fact_sales_line.agg({"line_revenue": "sum"}).first()[0]
    assert total == fact_total


def test_sweep_reports_every_count_with_few_distinct_points(spark):
    rows = [(str(i), float(i % 2), 0.0, 0.0) for i in range(5)]
    scaled = spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, z_monetary double")
    found = seg.cluster_count_sweep(scaled, (2, 3)).collect()
    assert [(r["k"], r["smallest_cluster"], r["largest_cluster"]) for r in found] == [(2, 2, 3), (3, 2, 3)]
    assert seg.cluster_count_sweep(scaled.where("false"), (2, 3)).count() == 0


def test_points_are_spread_by_their_number(spark):
    scaled = spark.range(1000).selectExpr(
        "cast(id as string) as customer_id", "id / 1000 as z_recency", "id % 7 / 7 as z_frequency", "id % 3 / 3 as z_monetary"
    )
    points = seg.feature_points(scaled)
    try:
        # Every pass of a fit starts tasks for each partition, empty or not.
        assert points.rdd.getNumPartitions() == 1
        assert points.count() == 1000
    finally:
        points.unpersist()

"""Empty inputs, a single customer, and well-separated clusters."""

from __future__ import annotations

import random
from decimal import Decimal

from tillroll.operators import baskets as basket_ops
from tillroll.operators import forecast as fc
from tillroll.operators import reports
from tillroll.operators import segmentation as seg
from tillroll.operators.cleaning import clean_invoice_lines
from tillroll.operators.warehouse import build_warehouse, load_summary, warehouse_summary
from tillroll.sources.invoice_lines import RAW_LINES_SCHEMA


def test_empty_input_gives_typed_empty_tables(spark):
    raw = spark.createDataFrame([], RAW_LINES_SCHEMA)
    clean = clean_invoice_lines(raw)
    wh = build_warehouse(clean)
    for df in wh.tables().values():
        assert df.count() == 0
    summary = load_summary(wh).first()
    assert summary["total_rows_loaded"] == 0 and summary["total_revenue"] == Decimal("0.00")
    assert summary["date_range"] is None
    assert warehouse_summary(wh).first()["total_revenue"] == Decimal("0.00")
    assert reports.revenue_by_country(wh).count() == 0
    assert fc.revenue_trend(fc.daily_revenue(wh)).count() == 0
    _, itemsets, rules = basket_ops.mine_rules(basket_ops.basket_lines(wh), 50, 5000, 42, 0.02, 0.3)
    assert itemsets.count() == 0 and rules.count() == 0
    assert basket_ops.top_rules(rules, None).count() == 0


def _rfm(spark, rows):
    return spark.createDataFrame(
        [(c, r, f, Decimal(str(m))) for c, r, f, m in rows],
        "customer_id string, recency_days int, frequency bigint, monetary decimal(38,4)",
    )


def test_one_customer_clusters_without_error(spark):
    rfm = _rfm(spark, [("1", 3, 5, 10.0)])
    scaled = seg.standardize_features(rfm)
    assert scaled.first()["z_monetary"] == 0.0
    clusters = seg.kmeans_clusters(scaled, 4).collect()
    assert len(clusters) == 1
    labelled = seg.label_clusters(rfm.join(spark.createDataFrame(clusters), "customer_id")).collect()
    assert labelled[0]["segment_label"] == "Champions"


def test_well_separated_blobs_are_recovered(spark):
    rng = random.Random(4)
    centres = [(10, 2, 100.0), (200, 40, 5000.0), (350, 5, 300.0), (60, 90, 20000.0)]
    rows = []
    for b, (r, f, m) in enumerate(centres):
        for i in range(40):
            rows.append((f"b{b}-{i}", r + rng.randint(-2, 2), f + rng.randint(-1, 1), m * (1 + rng.uniform(-0.01, 0.01))))
    rfm = _rfm(spark, rows)
    clusters = {r["customer_id"]: r["cluster"] for r in seg.kmeans_clusters(seg.standardize_features(rfm), 4).collect()}
    for b in range(4):
        assert len({clusters[f"b{b}-{i}"] for i in range(40)}) == 1
    assert len(set(clusters.values())) == 4
    assigned = rfm.join(spark.createDataFrame(list(clusters.items()), "customer_id string, cluster int"), "customer_id")
    labels = {r["customer_id"]: r["segment_label"] for r in seg.label_clusters(assigned).collect()}
    assert labels["b3-0"] == "Champions" and labels["b1-0"] == "Loyal Customers"
    assert labels["b2-0"] == "At Risk" and labels["b0-0"] == "Lost"

"""Itemsets and rules against brute-force counting."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from tillroll.operators import baskets as ops


def brute_itemsets(baskets, min_support):
    n = len(baskets)
    counts = Counter()
    for items in baskets:
        items = sorted(set(items))
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {s: c for s, c in counts.items() if c / n >= min_support}, n


def brute_rules(frequent, n, min_confidence):
    rules = {}
    for s, sc in frequent.items():
        if len(s) < 2:
            continue
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                c = tuple(x for x in s if x not in a)
                conf = sc / frequent[a]
                if conf >= min_confidence:
                    rules[(a, c)] = (sc / n, conf, sc * n / (frequent[a] * frequent[c]))
    return rules


def _frame(spark, baskets):
    return spark.createDataFrame(
        [(f"i{i}", sorted(set(b))) for i, b in enumerate(baskets)], "invoice_no string, items array<string>"
    )


def test_small_case_gives_twelve_rules(spark):
    baskets = [list("abc"), list("abc"), list("ab"), list("c"), list("bd")]
    itemsets = ops.frequent_itemsets(_frame(spark, baskets), 0.4)
    assert itemsets.count() == 7
    rules = ops.association_rules(itemsets, 0.3)
    assert rules.count() == 12


def test_threshold_is_inclusive(spark):
    baskets = [["x"] if i < 7 else [f"y{i}"] for i in range(100)]
    found = {tuple(r["items"]) for r in ops.frequent_itemsets(_frame(spark, baskets), 0.07).collect()}
    assert ("x",) in found


def test_rule_metrics_from_counts(spark):
    # A in 318 of 5000 baskets, C in 264, both in 184.
    baskets = [["A", "C"]] * 184 + [["A"]] * 134 + [["C"]] * 80 + [[f"z{i}"] for i in range(4602)]
    rules = ops.association_rules(ops.frequent_itemsets(_frame(spark, baskets), 0.02), 0.3)
    row = [r for r in rules.collect() if r["antecedents"] == ["A"]][0]
    assert round(row["support"], 4) == 0.0368
    assert round(row["confidence"], 4) == 0.5786
    assert round(row["lift"], 4) == 10.9586
    back = [r for r in rules.collect() if r["antecedents"] == ["C"]][0]
    assert back["lift"] == row["lift"]


@pytest.mark.parametrize("min_support,min_confidence", [(0.3, 0.5), (0.15, 0.2)])
def test_random_baskets_match_brute_force(spark, min_support, min_confidence):
    import random

    rng = random.Random(11)
    items = list("abcdefgh")
    baskets = [rng.sample(items, rng.randint(1, 6)) for _ in range(60)]
    frequent, n = brute_itemsets(baskets, min_support)
    got = {tuple(r["items"]): r["basket_count"] for r in ops.frequent_itemsets(_frame(spark, baskets), min_support).collect()}
    assert got == frequent
    want = brute_rules(frequent, n, min_confidence)
    rules = ops.association_rules(ops.frequent_itemsets(_frame(spark, baskets), min_support), min_confidence)
    got_rules = {(tuple(r["antecedents"]), tuple(r["consequents"])): (r["support"], r["confidence"], r["lift"]) for r in rules.collect()}
    assert set(got_rules) == set(want)
    for key, metrics in want.items():
        assert got_rules[key] == pytest.approx(metrics, rel=1e-12)


def test_grouped_mining_equals_separate_runs(spark):
    import random

    rng = random.Random(5)
    rows = []
    per_group = {}
    for g in ("north", "south"):
        bs = [rng.sample(list("pqrstu"), rng.randint(1, 4)) for _ in range(40)]
        per_group[g] = bs
        rows += [(g, f"{g}{i}", sorted(set(b))) for i, b in enumerate(bs)]
    df = spark.createDataFrame(rows, "country string, invoice_no string, items array<string>")
    grouped = ops.association_rules(ops.frequent_itemsets(df, 0.2, ["country"]), 0.4, ["country"])
    for g, bs in per_group.items():
        frequent, n = brute_itemsets(bs, 0.2)
        want = set(brute_rules(frequent, n, 0.4))
        got = {
            (tuple(r["antecedents"]), tuple(r["consequents"]))
            for r in grouped.where(grouped.country == g).collect()
        }
        assert got == want


def test_sample_keeps_smallest_hashes(spark):
    import hashlib

    rows = [(f"{536000 + i}", ["a"]) for i in range(300)]
    df = spark.createDataFrame(rows, "invoice_no string, items array<string>")
    got = {r["invoice_no"] for r in ops.sample_baskets(df, 50, 42).collect()}
    want = set(sorted((r[0] for r in rows), key=lambda s: (hashlib.md5(f"42:{s}".encode()).hexdigest(), s))[:50])
    assert got == want
    assert ops.sample_baskets(df, 500, 42).count() == 300


def test_mined_baskets_match_brute_force(spark, sf_medium):
    from tillroll.plans import baskets as plans

    sampled = [r["items"] for r in plans.sample_baskets(spark, sf_medium).collect()]
    frequent, _ = brute_itemsets_apriori(sampled, 0.02)
    got = {tuple(r["items"]): r["basket_count"] for r in plans.frequent_itemsets(spark, sf_medium).collect()}
    assert got == frequent


def brute_itemsets_apriori(baskets, min_support):
    """Exact level-wise counting in plain Python (every candidate counted over every basket)."""
    n = len(baskets)
    sets = [frozenset(b) for b in baskets]
    level = Counter(x for b in sets for x in b)
    frequent = {(x,): c for x, c in level.items() if c / n >= min_support}
    current = sorted(frequent)
    while current:
        candidates = set()
        for a, b in itertools.combinations(current, 2):
            if a[:-1] == b[:-1]:
                candidates.add(tuple(sorted(set(a) | set(b))))
        counts = {c: sum(1 for s in sets if s.issuperset(c)) for c in candidates}
        new = {c: k for c, k in counts.items() if k / n >= min_support}
        frequent.update(new)
        current = sorted(new)
    return frequent, n


def test_grouped_cap_matches_plain_ranking(spark):
    import hashlib
    import random

    rng = random.Random(23)
    rows = []
    # One hot group holding most baskets, and smaller ones (made up).
    for i in range(6000):
        g = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        rows.append((g, f"{500000 + i}", ["x"]))
    df = spark.createDataFrame(rows, "country string, invoice_no string, items array<string>")
    for cap in (1, 37, 900, 5000):
        got = {(r["country"], r["invoice_no"]) for r in ops.sample_baskets(df, cap, 42, ["country"]).collect()}
        want = set()
        for g in {r[0] for r in rows}:
            ids = sorted(
                (r[1] for r in rows if r[0] == g),
                key=lambda s: (hashlib.md5(f"42:{s}".encode()).hexdigest(), s),
            )[:cap]
            want |= {(g, s) for s in ids}
        assert got == want, cap


def test_long_itemsets_grow_only_confident_rules(spark):
    items = [f"x{i:02d}" for i in range(12)]
    baskets = [items] * 6 + [items[:1]] * 4
    itemsets = ops.frequent_itemsets(_frame(spark, baskets), 0.5)
    assert itemsets.count() == 2**12 - 1
    frequent, n = brute_itemsets(baskets, 0.5)
    want = {k: v for k, v in brute_rules(frequent, n, 0.9).items() if k[0] == ("x03",)}
    rules = ops.association_rules(itemsets, 0.9).where("antecedents = array('x03')").collect()
    assert {(tuple(r["antecedents"]), tuple(r["consequents"])) for r in rules} == set(want)


def test_no_baskets_give_no_itemsets_and_no_rules(spark):
    itemsets = ops.frequent_itemsets(_frame(spark, [["a"]]).where("false"), 0.5)
    assert itemsets.count() == 0
    assert ops.association_rules(itemsets).count() == 0


def test_further_rule_metrics(spark):
    # a in 4 of 5 baskets, b in 3, both in 3.
    baskets = [["a", "b"]] * 3 + [["a"], ["c"]]
    rules = ops.association_rules(ops.frequent_itemsets(_frame(spark, baskets), 0.5), 0.5).collect()
    forth = next(r for r in rules if r["antecedents"] == ["a"])
    back = next(r for r in rules if r["antecedents"] == ["b"])
    assert forth["leverage"] == pytest.approx(0.6 - 0.8 * 0.6)
    assert forth["conviction"] == pytest.approx((1 - 0.6) / (1 - 0.75))
    assert forth["zhangs_metric"] == pytest.approx(0.12 / max(0.6 * 0.2, 0.8 * 0.0))
    assert back["conviction"] == float("inf")

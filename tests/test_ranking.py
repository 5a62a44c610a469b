"""Global numbering and exact quartiles against plain Python on made-up values."""

from __future__ import annotations

import random

import numpy as np

from tillroll.operators.ranking import quartile_edges, with_positions


def test_positions_dense_and_ordered(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), f"id{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(13)
    out = with_positions(df, ["v", "k"], "pos", num_buckets=6, total_col="n").collect()
    expected = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert all(r["pos"] == expected[(r["v"], r["k"])] for r in out)
    assert {r["n"] for r in out} == {2000}


def test_positions_survive_repartition_and_recompute(spark):
    rows = [(i * 7 % 101, str(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "v int, k string")
    a = {(r["v"], r["k"]): r["pos"] for r in with_positions(df.repartition(3), ["v", "k"], "pos", 4).collect()}
    b = {(r["v"], r["k"]): r["pos"] for r in with_positions(df.repartition(9), ["v", "k"], "pos", 4).collect()}
    assert a == b


def test_quartile_edges_match_numpy_linear(spark):
    rng = random.Random(3)
    for n in (1, 2, 5, 6, 101, 1000):
        values = [rng.uniform(-50, 500) for _ in range(n)]
        df = spark.createDataFrame([(v, str(i)) for i, v in enumerate(values)], "v double, k string")
        got = quartile_edges(df, "v", "k")
        want = np.quantile(np.array(values), [0.25, 0.5, 0.75], method="linear")
        assert np.allclose(got, want, rtol=1e-12, atol=1e-9)


def test_positions_over_array_keys_in_several_buckets(spark):
    rng = random.Random(19)
    rows = []
    for i in range(400):
        a = sorted(rng.sample(list("abcdef"), rng.randint(1, 3)))
        c = sorted(rng.sample(list("uvwxyz"), rng.randint(1, 2)))
        rows.append((-float(rng.randint(1, 20)), a, c + [str(i)]))
    df = spark.createDataFrame(rows, "neg double, ante array<string>, cons array<string>")
    out = with_positions(df, ["neg", "ante", "cons"], "pos", num_buckets=4).collect()
    expected = {(r[0], tuple(r[1]), tuple(r[2])): i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[0], r[1], r[2])))}
    assert all(r["pos"] == expected[(r["neg"], tuple(r["ante"]), tuple(r["cons"]))] for r in out)


def test_positions_over_decimal_keys_in_several_buckets(spark):
    from decimal import Decimal

    rows = [(Decimal(i * 37 % 1000) / 100, str(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "v decimal(38,4), k string")
    out = with_positions(df, ["v", "k"], "pos", num_buckets=5).collect()
    expected = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert all(r["pos"] == expected[(r["v"], r["k"])] for r in out)

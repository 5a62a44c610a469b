"""Rule files keep the JSON type of each value; the bodies are made up for the test."""

from __future__ import annotations

import math

import pytest

from tillroll.sources.rules_json import invalid_rule_files, parse_rule_files, read_rules, write_rules


def _parsed(spark, body):
    files = spark.createDataFrame([(1, "f.json", body)], "file_id int, file_name string, body string")
    return parse_rule_files(files).collect(), invalid_rule_files(files).count()


@pytest.mark.parametrize(
    "value, expected",
    [("0.5", 0.5), ("3", 3.0), ('"0.5"', None), ('"NaN"', None), ("true", None), ("null", None), ("1e-3", 0.001),
     ("Infinity", math.inf), ("-Infinity", -math.inf)],
)
def test_numbers(spark, value, expected):
    rows, invalid = _parsed(spark, f'[{{"lift": {value}, "note": "a: NaN,"}}]')
    assert invalid == 0 and rows[0]["lift"] == expected


def test_bare_nan_is_a_number(spark):
    rows, _ = _parsed(spark, '[{"lift": NaN}]')
    assert math.isnan(rows[0]["lift"])


@pytest.mark.parametrize(
    "value, expected",
    [('["a", "b"]', ["a", "b"]), ("[]", []), ("[1, 2]", None), ('["a", null]', None), ('"[\\"x\\"]"', None), ('"a"', None)],
)
def test_item_arrays(spark, value, expected):
    rows, _ = _parsed(spark, f'[{{"antecedents": {value}}}]')
    assert rows[0]["antecedents"] == expected


def test_elements_and_unreadable_files(spark):
    rows, invalid = _parsed(spark, '[1, {"lift": 2}, "x"]')
    assert [r["lift"] for r in rows] == [None, 2.0, None] and invalid == 0
    for body in ('[{"lift": 1}] tail', "[1],[2]", '{"lift": 1}', '[{"lift": 1}', "", None, '["a]'):
        assert _parsed(spark, body) == ([], 1)


def test_rules_are_sorted_before_rounding(spark, scratch_dir):
    rules = spark.createDataFrame(
        [(["a"], ["z"], 0.1, 0.5, 3.00001), (["b"], ["z"], 0.1, 0.5, 3.00004)],
        "antecedents array<string>, consequents array<string>, support double, confidence double, lift double",
    )
    write_rules(rules, f"{scratch_dir}/rules")
    assert [r["antecedents"] for r in read_rules(spark, f"{scratch_dir}/rules").orderBy("rule_no").collect()] == [["b"], ["a"]]

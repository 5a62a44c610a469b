"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import mixing


def test_token_table_names_the_mix_order(spark, scratch_dir):
    rows = [(i, f"text {i}", "en", "big" if i % 3 else "small") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    wanted = [r["doc_id"] for r in mixing.in_mix_order(mixing.mix_sources(docs)).collect()]
    corpus_pipeline.mix_sources(spark, docs, "").repartition(7, F.col("doc_id")).write.parquet(f"{scratch_dir}/mixed")
    tokens = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch_dir}/mixed"), "")
    assert [r["doc_id"] for r in tokens.orderBy("position").collect()] == wanted
    assert tokens.select("position").distinct().count() == 500


def test_near_copies_are_dropped_by_id_and_text(spark):
    text = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"other{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (2, other), (3, None)], "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(((r["doc_id"], r["text"]) for r in left), key=str) == [(1, text), (2, other), (3, None)]

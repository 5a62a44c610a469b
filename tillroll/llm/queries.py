"""Corpus queries: functions of (session, folder of tables) that return whole results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    collocations,
    html_blocks,
    importance,
    line_rules,
    mixing,
    personal_data,
    positional_index,
    repeated_passages,
    signature_tree,
    token_alignment,
    vector_forest,
    warc,
)
from tillroll.llm.storage import let_workers_import, new_folder, stored

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(spark: SparkSession, folder: str | None = None) -> bpe.Tokenizer:
    """Tokenizer of the multilingual rank file in ``folder``, by default that of TOKENIZER_DIR."""
    let_workers_import(spark)
    return bpe.Tokenizer(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts, forms and comments."""
    pages = _table(spark, tables_dir, "pages")
    text = html_blocks.extract_main_text(spark, F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    tokens = tokenizer(spark)
    return (
        _table(spark, tables_dir, "documents")
        .select("doc_id", tokens.encode_and_decode(F.col("text")).alias("tokens"))
        .select(
            "doc_id",
            (F.octet_length("tokens.ids") / 4).cast("bigint").alias("n_tokens"),
            F.sha2("tokens.ids", 256).alias("ids_sha256"),
            F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document and whether resampling keeps it."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = importance.fit(docs, labels)
    scored = stored(
        docs.select("doc_id", model.log_weight(F.col("doc_id"), F.col("text")).alias("log_weight")).withColumn(
            "selection_score", importance.selection_score(F.col("log_weight"), "doc_id")
        ),
        "importance",
    )
    cut = importance.sample_cut(scored, model.target_share)
    return scored.withColumn("kept", F.col("selection_score") >= cut)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and report the records read back."""
    pages = _table(spark, tables_dir, "pages").withColumnRenamed("page_id", "capture_id")
    archives = new_folder(pages, "archives")
    warc.write_archives(pages, archives, date="2024-01-01T00:00:00Z")
    return warc.follow_revisits(warc.read_archives(spark, archives)).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of each document under links of at least 0.75 shingle similarity."""
    found = signature_tree.join_similar(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of each embedding under a cosine of at least 0.95."""
    return vector_forest.link_vectors(_table(spark, tables_dir, "embeddings"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix whose shares follow the square root of source sizes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents").select("doc_id", "source"))


def _span_list(spans: Column) -> Column:
    texts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    )
    return F.array_join(texts, ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all positions."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [
        F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
        for kind in [*personal_data.KINDS, personal_data.LEARNED]
    ]
    base = F.filter("spans", lambda s: s["kind"] != personal_data.LEARNED)
    return found.select("doc_id", "spans").select(
        "doc_id", *counts, F.sha2(_span_list(base), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans")
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document, whether the line rules keep it, and a digest of its text without common lines."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    judged = line_rules.apply_quality_rules(docs).withColumn("own_text_sha256", F.sha2("own_text", 256))
    return judged.drop("text", "source", "own_text")


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur elsewhere too."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return repeated_passages.remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        length.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words inside them, and the items they come from."""
    found = positional_index.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.find_collocations(_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    first, second = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(spark, _table(spark, tables_dir, "documents"), first, second)[0]

"""From raw documents to token ids: five stages, each stored before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import importance, mixing, personal_data, signature_tree
from tillroll.llm.queries import tokenizer
from tillroll.llm.storage import let_workers_import, stored

_BLOCK_ROWS = 16  # documents of one source that stay together in the mix


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that importance resampling rejects as unlike the trusted ones."""
    let_workers_import(spark)
    model = importance.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    weighed = docs.select(
        F.struct("*").alias("doc"), "doc_id", model.log_weight(F.col("doc_id"), F.col("text")).alias("log_weight")
    )
    # Whole rows are stored with their scores, so that no text is weighed again for the cut.
    scored = stored(
        weighed.select("doc", "log_weight", importance.selection_score(F.col("log_weight"), "doc_id").alias("selection_score")),
        "importance",
    )
    cut = importance.sample_cut(scored, model.target_share)
    return scored.where(F.col("selection_score") >= cut).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest id.

    Documents without words and documents without an id are all kept; of rows
    that repeat both id and text one is kept.
    """
    let_workers_import(spark)
    found = signature_tree.join_similar(docs)
    # An id may stand for several texts, of which only some are near copies.
    dropped = stored(
        found.where("doc_id <> component_id")
        .select(F.col("doc_id").alias("_dropped"), F.col("text_hash").alias("_dropped_text"))
        .distinct(),
        "near-copies",
    )
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    left = docs.join(
        dropped.hint("merge"), (F.col("doc_id") == F.col("_dropped")) & (text_hash == F.col("_dropped_text")), "left_anti"
    )
    if repeated.isEmpty():
        return left
    return left.where("doc_id is null").unionAll(left.where("doc_id is not null").dropDuplicates(["doc_id", "text"]))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = personal_data.find_personal_data(docs)
    masked = found.withColumn("text", personal_data.mask_spans(F.col("text"), F.col("spans")))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order whose every stretch holds the sources in their target shares.

    ``position`` names that order, since tables read from several files lose the order of their rows.
    """
    mixed = mixing.in_mix_order(mixing.mix_sources(docs, block_rows=_BLOCK_ROWS))
    position = F.col("slot") * _BLOCK_ROWS + F.col("place_in_block")
    return mixed.withColumn("position", position.cast("bigint")).select(*docs.columns, "position")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as packed little-endian unsigned 32-bit integers.

    Sorted by ``position`` the documents are in mix order.
    """
    ids = tokenizer(spark).encode(F.col("text"))
    return docs.select("position", "doc_id", "source", "lang", ids.alias("ids")).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("bigint")
    )


STAGES = [
    ("quality", keep_quality),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

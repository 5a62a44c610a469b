"""Stored tables: replace-on-write Parquet tables under a root folder, and input fingerprints."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tillroll.session import shared_root


def table_location(root: str, name: str) -> str:
    return os.path.join(root, name)


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Write ``df`` as table ``name`` under ``root``, replacing any earlier version."""
    df.write.mode("overwrite").parquet(table_location(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(root, name))


def store_once(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder of the shared storage and read it back.

    Cuts the lineage, and joins see the table's true size.
    """
    path = os.path.join(shared_root(df.sparkSession), "tillroll", "intermediate", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the files under ``path`` (name, size, modification time).

    Only the file listing is read, never the contents, and it is folded on
    the executors into one row (count, total size, newest time and an
    order-free XOR of per-file hashes), so no listing reaches the driver.
    """
    from pyspark.sql import functions as F

    row = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum(F.col("length").cast("decimal(38,0)")).alias("bytes"),
            F.max("modificationTime").alias("newest"),
            F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mix"),
        )
        .first()
    )
    text = f"{path}|{row['files']}|{row['bytes']}|{row['newest']}|{row['mix']}"
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def write_marker(spark: SparkSession, root: str, name: str, value: str) -> None:
    spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("overwrite").json(
        table_location(root, name)
    )


def read_marker(spark: SparkSession, root: str, name: str) -> str | None:
    try:
        rows = spark.read.schema("value string").json(table_location(root, name)).collect()
    except AnalysisException:
        return None
    return rows[0]["value"] if rows else None

"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import shared_root


def let_workers_import(spark: SparkSession) -> None:
    """Put this library's folder on the module path of Python workers started from now on.

    Needed where the library is neither installed nor shipped with --py-files
    but lies in the same folder on every machine.
    """
    environment = spark.sparkContext.environment
    root, known = str(Path(__file__).parents[2]), environment.get("PYTHONPATH", "")
    if root not in known.split(":"):
        environment["PYTHONPATH"] = f"{root}:{known}".rstrip(":")


def new_folder(df: DataFrame, name: str) -> str:
    """A fresh, not yet existing folder below the session's shared checkpoint folder."""
    return f"{shared_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: later stages reread the files after a lost
    executor, and joins see the table's true size.
    """
    path = new_folder(df, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Headed CSV export files as ingested invoice lines.

Files are read without Spark's own header handling: it would apply one header to
all files and match columns by position.  Here every file's first row names its
columns, so files may order them differently, lack some or have more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.invoice_lines import CSV_COLUMNS
from tillroll.sources.tables import store_once

MAX_COLUMNS = 32  # columns of one file that are looked at


def read_export_files(spark: SparkSession, paths: Sequence[str], encoding: str = "ISO-8859-1") -> DataFrame:
    """source_file, file_line, received_at and the exporter's eight cells of every data row.

    Cells keep their text, with commas, doubled quotes, line breaks and outer
    spaces; empty cells are null.  file_line counts a file's data rows from 1.
    A quoted cell may span lines, so a file is read by one task; files are read in
    parallel.  Header names are trimmed.  Rows without any character are skipped.
    """
    cells = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(MAX_COLUMNS)])
    rows = (
        spark.read.schema(cells)
        .option("encoding", encoding)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(list(paths))
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.monotonically_increasing_id().alias("_row"),
            F.array(*cells.names).alias("_cells"),
        )
    )
    # Stored once, so the text is parsed once and row numbers stay as they are.
    rows = store_once(rows, "export-rows")
    # Only numbers are grouped: taking the cells along would sort all rows of a task.
    first = rows.groupBy("_path").agg(F.min("_row").alias("_row"))
    names = F.transform("_cells", lambda name: F.trim(F.ltrim(name, F.lit("﻿"))))
    headers = store_once(
        rows.join(F.broadcast(first), ["_path", "_row"]).select("_path", F.col("_row").alias("_header_row"), names.alias("_header")),
        "export-headers",
    )
    named = [F.get("_cells", (F.array_position("_header", name) - 1).cast("int")).alias(name) for name in CSV_COLUMNS]
    return (
        rows.join(headers, "_path")
        .where(F.col("_row") > F.col("_header_row"))
        .select("source_file", (F.col("_row") - F.col("_header_row")).cast("int").alias("file_line"), "received_at", *named)
    )

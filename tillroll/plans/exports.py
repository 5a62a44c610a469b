"""Loading delivered CSV exports: every file once, then the whole star schema.

Deliveries are folders of export files.  A ledger records the names of all files
taken so far; a file whose name it holds is ignored, whatever it contains, and
isn't even opened.  The ledger entry is written last, so a delivery that was stopped
is taken again from its beginning and replaces what it had written.

    root/lines/delivery=N     raw lines of the files new in delivery N
    root/ledger/delivery=N    their names
    root/warehouse            clean lines, quarantine, dimensions, fact and summary
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillroll.operators.ranking import with_positions
from tillroll.plans.jobs import run_load, stored_checked_lines
from tillroll.session import ensure_utc
from tillroll.sources.csv_exports import read_export_files
from tillroll.sources.invoice_lines import RAW_LINES_SCHEMA

_LEDGER = "source_file string, file_number bigint, delivery int"


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_LEDGER).parquet(f"{root}/ledger")
    except AnalysisException:
        return spark.createDataFrame([], _LEDGER)


def take_delivery(spark: SparkSession, folder: str, root: str, encoding: str = "ISO-8859-1") -> int:
    """Add the lines of the folder's new files to the raw lines; returns the number of new files.

    Of files with the same name in subfolders, the first by path counts.
    """
    ensure_utc(spark)
    ledger = _ledger(spark, root)
    known = ledger.agg(F.max("delivery").alias("delivery"), F.max("file_number").alias("file_number")).first()
    delivery = 0 if known["delivery"] is None else known["delivery"] + 1
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.element_at(F.split("path", "/"), -1).alias("source_file"))
    )
    new = listed.join(ledger, "source_file", "left_anti").groupBy("source_file").agg(F.min("path").alias("path"))
    numbered = with_positions(new, ["source_file"], "file_number").select(
        "source_file", "path", (F.col("file_number") + (known["file_number"] or 0)).alias("file_number")
    )
    # Spark's own file listing keeps the same paths in the same place.
    files = numbered.collect()
    if not files:
        return 0
    entries = spark.createDataFrame([(f["source_file"], f["file_number"]) for f in files], "source_file string, file_number bigint")
    # Numbers grow with delivery, file name and row, as those of lines that arrive one by one do.
    line_id = F.shiftleft("file_number", 32) + F.col("file_line")
    lines = read_export_files(spark, [f["path"] for f in files], encoding).join(entries, "source_file")
    lines.select(*[line_id.alias("line_id") if c == "line_id" else F.col(c) for c in RAW_LINES_SCHEMA.names]).write.mode(
        "overwrite"
    ).parquet(f"{root}/lines/delivery={delivery}")
    entries.write.mode("overwrite").parquet(f"{root}/ledger/delivery={delivery}")
    return len(files)


def load_csv_exports(spark: SparkSession, deliveries: Sequence[str], root: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Take all deliveries in order and load the warehouse below ``root`` from their lines.

    Returns the clean lines with the file and row that each came from.  The load's
    summary, quarantine and star schema are stored in ``root``/warehouse.
    """
    for folder in deliveries:
        take_delivery(spark, folder, root, encoding)
    run_load(spark, f"{root}/lines", f"{root}/warehouse")
    clean = stored_checked_lines(spark, f"{root}/warehouse").where("status = 'clean'")
    return clean.select(
        "source_file",
        F.col("file_line").alias("file_row"),
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
        "line_revenue",
    )

"""Incremental warehouse load: merge each newly delivered export file into stored tables.

A delivery is one source_file at its first arrival; deliveries are applied
in order of their smallest line_id, a batch of them at a time.  Each batch
writes its part of every table (clean lines, quarantine, the three
dimensions, the fact) into its own ``batch=N`` folder with overwrite, and
records its files in the ``applied`` ledger last.  So:

* re-applying a recorded delivery is a no-op (it is no longer pending);
* a run stopped mid-batch is resumed from the first unrecorded delivery and
  rewrites that batch's folders, leaving no partial or doubled rows;
* input files read before, known by path, size and time, are listed but not opened;
* new customers and stock codes get the next keys in order of their first
  clean line_id, and existing keys, countries and descriptions never change.

Because line_id grows with arrival, the final tables equal a full load.

Every ``compact_every`` batches the dimensions applied so far are also
stored as one snapshot, so a batch reads the newest snapshot plus a few
recent batch folders rather than every earlier batch.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillroll.operators.cleaning import (
    check_lines,
    clean_from_checked,
    mark_redelivered,
    quarantine_from_checked,
)
from tillroll.operators.ranking import with_positions
from tillroll.operators.warehouse import dim_date, fact_sales_line, new_keyed_members
from tillroll.plans.inputs import table_path
from tillroll.plans.reference_sql import with_warehouse
from tillroll.session import ensure_utc, job_root
from tillroll.sources.invoice_lines import RAW_LINES_SCHEMA
from tillroll.sources.tables import store_once

DELIVERIES_PER_BATCH = 100
COMPACT_EVERY = 20
DIMENSIONS = ("dim_customer", "dim_product", "dim_date")

# After every delivery is merged, the customer dimension equals a full load's.
INCREMENTAL_WAREHOUSE_LOAD_SQL = with_warehouse("SELECT * FROM dim_customer")


def _read(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        return spark.read.parquet(os.path.join(root, name))
    except AnalysisException:
        return None


def _snapshot_path(root: str, name: str, upto: int) -> str:
    # A folder starting with "_" is skipped when the table itself is read.
    return os.path.join(root, name, "_compacted", f"upto={upto}")


def last_snapshot(batch: int, compact_every: int) -> int | None:
    """Id of the newest snapshot written by a batch before ``batch``."""
    upto = (batch // compact_every) * compact_every - 1
    return upto if upto >= 0 else None


def applied_rows(
    spark: SparkSession, root: str, name: str, batch: int, compact_every: int, include_current: bool
) -> DataFrame | None:
    """Rows of ``name`` from batches before ``batch`` (and ``batch`` itself if ``include_current``).

    The newest snapshot written before ``batch`` stands for the batches it
    covers; without one, every batch folder is read.
    """
    table = _read(spark, root, name)
    if table is None:
        return None
    upto = batch if include_current else batch - 1
    snap = last_snapshot(batch, compact_every)
    if snap is not None:
        try:
            stored = spark.read.parquet(_snapshot_path(root, name, snap))
        except AnalysisException:
            stored = None
        if stored is not None:
            recent = table.where((F.col("batch") > snap) & (F.col("batch") <= upto)).drop("batch")
            return stored.unionByName(recent)
    return table.where(F.col("batch") <= upto).drop("batch")


def _write(df: DataFrame, root: str, name: str, batch: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, name, f"batch={batch}"))


def unread_files(spark: SparkSession, lines_path: str, known: DataFrame | None) -> DataFrame:
    """path, length and modificationTime of input files that no finished run has read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(lines_path)
        .select("path", "length", "modificationTime")
    )
    return files if known is None else files.join(known, files.columns, "left_anti")


def pending_deliveries(raw: DataFrame, applied: DataFrame | None) -> DataFrame:
    """source_file and first line_id of every delivery not yet in the ledger."""
    deliveries = raw.groupBy("source_file").agg(F.min("line_id").alias("first_line"))
    if applied is not None:
        deliveries = deliveries.join(applied.select("source_file"), "source_file", "left_anti")
    return deliveries


def apply_batch(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    batch: int,
    top_keys: dict[str, int],
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Merge one batch of delivered rows (first arrivals only) as batch number ``batch``.

    ``top_keys`` holds the largest customer_key and product_key so far and
    is advanced in place.
    """
    checked = check_lines(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(clean_from_checked(checked), root, "clean_lines", batch)
        _write(quarantine_from_checked(checked), root, "quarantine", batch)
    finally:
        checked.unpersist()
    clean = spark.read.parquet(os.path.join(root, "clean_lines", f"batch={batch}"))

    for name, key, attribute, key_name in (
        ("dim_customer", "customer_id", "country", "customer_key"),
        ("dim_product", "stock_code", "description", "product_key"),
    ):
        existing = applied_rows(spark, root, name, batch, compact_every, include_current=False)
        if key_name not in top_keys:
            top_keys[key_name] = 0 if existing is None else (existing.agg(F.max(key_name)).first()[0] or 0)
        _write(
            new_keyed_members(clean, existing, key, attribute, key_name, top_keys[key_name]),
            root,
            name,
            batch,
        )
        added = spark.read.parquet(os.path.join(root, name, f"batch={batch}"))
        top_keys[key_name] = added.agg(F.max(key_name)).first()[0] or top_keys[key_name]

    known_dates = applied_rows(spark, root, "dim_date", batch, compact_every, include_current=False)
    days = dim_date(clean)
    if known_dates is not None:
        days = days.join(known_dates.select("date_key"), "date_key", "left_anti")
    _write(days, root, "dim_date", batch)

    customers = applied_rows(spark, root, "dim_customer", batch, compact_every, include_current=True)
    products = applied_rows(spark, root, "dim_product", batch, compact_every, include_current=True)
    _write(fact_sales_line(clean, customers, products), root, "fact_sales_line", batch)
    if (batch + 1) % compact_every == 0:
        for name in DIMENSIONS:
            applied_rows(spark, root, name, batch, compact_every, include_current=True).write.mode(
                "overwrite"
            ).parquet(_snapshot_path(root, name, batch))
    # The ledger entry goes last: a batch is applied once its files are recorded.
    _write(rows.groupBy("source_file").agg(F.max("line_id").alias("last_line")), root, "applied", batch)


def run_incremental(
    spark: SparkSession,
    lines_path: str,
    root: str,
    deliveries_per_batch: int = DELIVERIES_PER_BATCH,
    max_batches: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> int:
    """Apply every pending delivery (at most ``max_batches`` batches); returns batches applied.

    Only files that no finished run has read are scanned.  Their pending rows are
    staged once, partitioned by batch number, so each batch reads only its own rows.
    """
    ensure_utc(spark)
    # Spark's own file listing keeps the same paths in the same place.
    files = unread_files(spark, lines_path, _read(spark, root, "read_files")).collect()
    if not files:
        return 0
    raw = spark.read.schema(RAW_LINES_SCHEMA).parquet(*[f["path"] for f in files])
    flagged = mark_redelivered(raw)
    applied = _read(spark, root, "applied")
    last = -1 if applied is None else applied.agg(F.max("batch")).first()[0]
    pending = pending_deliveries(raw, applied)
    batches: list[int] = []
    if not pending.isEmpty():
        numbered = with_positions(pending, ["first_line", "source_file"], "_order")
        batch = ((F.col("_order") - 1) / F.lit(deliveries_per_batch)).cast("bigint") + F.lit(last + 1)
        # One row a file: stored, so Spark knows its size and leaves the wide rows where they are.
        batch_of_file = store_once(numbered.select("source_file", batch.alias("batch")), "delivery-batches")
        staging = os.path.join(root, "_staging")
        first_arrivals = flagged.where(~F.col("redelivered")).drop("redelivered")
        first_arrivals.join(batch_of_file, "source_file").write.mode(
            "overwrite"
        ).partitionBy("batch").parquet(staging)
        batches = sorted(r["batch"] for r in spark.read.parquet(staging).select("batch").distinct().collect())
        top_keys: dict[str, int] = {}
        for number in batches[:max_batches]:
            rows = spark.read.parquet(os.path.join(staging, f"batch={number}")).select(*raw.columns)
            apply_batch(spark, rows, root, int(number), top_keys, compact_every)
        if max_batches is not None and len(batches) > max_batches:
            return max_batches  # The files still hold pending deliveries.
    _record_files(spark, flagged, files, root)
    return len(batches)


def _record_files(spark: SparkSession, flagged: DataFrame, files: list, root: str) -> None:
    """List later copies of delivered lines as set aside, then note the files as read.

    A copy is marked within its file, or belongs to a delivery that was applied from
    earlier lines.
    """
    read = _read(spark, root, "read_files")
    run = 0 if read is None else read.agg(F.max("run")).first()[0] + 1
    deliveries = _read(spark, root, "applied")
    if deliveries is not None:
        flagged = flagged.join(deliveries.select("source_file", "last_line"), "source_file", "left").withColumn(
            "redelivered", F.col("redelivered") | F.coalesce(F.col("line_id") > F.col("last_line"), F.lit(False))
        )
    copies = flagged.where("redelivered").select("line_id", "source_file", "file_line", F.lit("redelivered").alias("reason"))
    copies.write.mode("overwrite").parquet(os.path.join(root, "redelivered_copies", f"run={run}"))
    spark.createDataFrame(files, "path string, length bigint, modificationTime timestamp").write.mode("overwrite").parquet(
        os.path.join(root, "read_files", f"run={run}")
    )


def incremental_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the job's tables and ledger; it stays the same when deliveries are added."""
    return job_root(spark, "incremental-files", tables_dir)


def incremental_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every delivery of the folder's invoice lines and return the customer dimension."""
    root = incremental_root(spark, tables_dir)
    run_incremental(spark, table_path(tables_dir, "invoice_lines"), root)
    return spark.read.parquet(os.path.join(root, "dim_customer")).select(
        "customer_key", "customer_id", "country"
    )


def merged_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        name: spark.read.parquet(os.path.join(root, name)).drop("batch")
        for name in ("dim_date", "dim_customer", "dim_product", "fact_sales_line", "clean_lines", "quarantine")
    }


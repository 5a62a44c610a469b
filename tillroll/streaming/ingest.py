"""Streaming ingest: arriving invoice lines to clean lines, quarantine and running reports.

``readStream`` scans the invoice-line files as they arrive (in arrival
order); ``foreachBatch`` handles each micro-batch as a batch DataFrame:

* Re-delivered copies are found without keeping every key in memory: the
  file lines already seen are stored as ranges per source file
  (``seen_ranges``), so a copy is a range hit on its own source_file.
  Inside a batch the smallest line_id of a file line wins.
* Each batch writes its rows of every output into its own ``batch_id=N``
  folder with overwrite, and reads earlier state only from folders with a
  smaller id, so a batch replayed after a failure rewrites exactly the
  same output: no line is lost or counted twice, whatever the batch cuts.
* Running figures are kept as per-batch partial aggregates (state in
  storage, merged on read): hourly revenue per country, daily revenue,
  per-customer activity and per-arrival-day line counts.
* Per-batch state (seen ranges, daily, hourly, customer and arrival partials) is
  compacted every ``compact_every`` batches into a snapshot of all batches
  so far, so a batch or a report reads one snapshot plus fewer than ``compact_every``
  batch folders instead of the whole history.  Snapshot ids follow from
  the batch id alone, so a replayed batch rewrites the same snapshot.
  Hours that no line can change any more keep one row per country, so the
  hourly snapshot doesn't grow with the number of invoices.

Progress lives in the stream checkpoint under the job folder; a restart
resumes after the last committed batch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillroll.operators.cleaning import CLEAN_COLUMNS, check_lines, mark_redelivered
from tillroll.session import ensure_utc
from tillroll.sources.invoice_lines import RAW_LINES_SCHEMA

LATE_AFTER = "INTERVAL 48 HOURS"
# A backlog is worked off in micro-batches of at most this many files.
FILES_PER_TRIGGER = 1000


@dataclass(frozen=True)
class IngestLayout:
    """Folders of one streaming ingest job."""

    root: str
    compact_every: int = 20

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)

    def batch(self, name: str, batch_id: int) -> str:
        return os.path.join(self.root, name, f"batch_id={batch_id}")

    def snapshot(self, name: str, upto: int) -> str:
        # A folder starting with "_" is skipped when the table itself is read.
        return os.path.join(self.root, name, "_compacted", f"upto={upto}")

    def last_snapshot_before(self, batch_id: int) -> int | None:
        """Id of the newest snapshot written by a batch before ``batch_id``."""
        upto = (batch_id // self.compact_every) * self.compact_every - 1
        return upto if upto >= 0 else None

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")


def stream_source(spark: SparkSession, lines_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice-line files as a stream, with the declared all-text schema.

    A folder is streamed as is; a single file is streamed from its folder
    with a file-name filter (the file source watches folders).
    """
    reader = spark.readStream.schema(RAW_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    listed = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(lines_path)
        .select("path").limit(2).collect()
    )
    target = lines_path.rstrip("/")
    if len(listed) == 1 and listed[0]["path"].rstrip("/").endswith(target.split("://")[-1]):
        folder, name = os.path.split(target)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(lines_path)


def _batches(spark: SparkSession, layout: IngestLayout, name: str, after: int | None, upto: int) -> DataFrame | None:
    """Per-batch rows of ``name`` with ``after < batch_id <= upto``."""
    try:
        df = spark.read.parquet(layout.table(name))
    except AnalysisException:
        return None
    if after is not None:
        df = df.where(F.col("batch_id") > after)
    return df.where(F.col("batch_id") <= upto).drop("batch_id")


def _state(
    spark: SparkSession, layout: IngestLayout, name: str, upto: int, batch_id: int
) -> DataFrame | None:
    """All rows of ``name`` from batches up to ``upto``, as batch ``batch_id`` sees them.

    They are the last snapshot that an earlier batch wrote plus later batches; a
    replayed batch thus never reads the snapshot it is about to replace.  Without
    a readable snapshot (none written yet) every batch folder is read.
    """
    snap_id = layout.last_snapshot_before(batch_id)
    snapshot = None
    if snap_id is not None:
        try:
            snapshot = spark.read.parquet(layout.snapshot(name, snap_id))
        except AnalysisException:
            snapshot = None
    if snapshot is None:
        return _batches(spark, layout, name, None, upto)
    recent = _batches(spark, layout, name, snap_id, upto)
    return snapshot if recent is None else snapshot.unionByName(recent)


def _earlier(spark: SparkSession, layout: IngestLayout, name: str, batch_id: int) -> DataFrame | None:
    return _state(spark, layout, name, batch_id - 1, batch_id) if batch_id > 0 else None


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or touching (lo, hi) line ranges of each source file."""
    ordered = Window.partitionBy("source_file").orderBy("lo", "hi")
    prev_hi = F.max("hi").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_hi.isNull() | (F.col("lo") > prev_hi + 1), 1).otherwise(0)
    return (
        ranges.withColumn("_start", starts)
        .withColumn("_run", F.sum("_start").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("source_file", "_run")
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        .drop("_run")
    )


def sum_daily(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("full_date").agg(
        F.sum("daily_revenue").alias("daily_revenue"), F.sum("lines").alias("lines")
    )


def sum_hourly(parts: DataFrame) -> DataFrame:
    """One row per hour, country and invoice; ``invoices`` counts those of closed hours, which have no number."""
    return parts.groupBy("window_start", "country", "invoice_no").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
        F.sum("invoices").alias("invoices"),
        F.max("newest").alias("newest"),
    )


def close_hours(parts: DataFrame) -> DataFrame:
    """Merge partial sums, leaving one row per country of every hour that can't change any more.

    Lines arrive in order, and one that arrives over 48 hours after its hour isn't
    counted.  So once a line has arrived later than that, no counted line of the hour
    will follow, and its invoices need not be told apart any longer.
    """
    newest = parts.agg(F.max("newest")).first()[0]
    merged = sum_hourly(parts)
    if newest is None:
        return merged
    deadline = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).cast("timestamp") + F.expr(LATE_AFTER)
    closed = deadline < F.lit(newest)
    counted = F.when(closed & F.col("invoice_no").isNotNull(), F.col("invoices") + 1).otherwise(F.col("invoices"))
    number = F.when(~closed, F.col("invoice_no"))
    return sum_hourly(merged.withColumn("invoices", counted).withColumn("invoice_no", number))


def merge_customers(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("customer_id").agg(
        F.min("first_line_id").alias("first_line_id"),
        F.min_by("country", "first_line_id").alias("country"),
        F.min("first_invoice_date").alias("first_invoice_date"),
        F.max("last_invoice_date").alias("last_invoice_date"),
        F.sum("lines").alias("lines"),
        F.sum("monetary").alias("monetary"),
    )


ARRIVAL_COUNTS = ("arrived", "redelivered", "rejected", "clean", "late")


def sum_arrivals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("arrival_date").agg(*[F.sum(c).alias(c) for c in ARRIVAL_COUNTS])


# Per-batch state and how snapshots merge it.
COMPACTED = (
    ("seen_ranges", merge_ranges),
    ("daily_deltas", sum_daily),
    ("hourly_parts", close_hours),
    ("customer_deltas", merge_customers),
    ("arrival_counts", sum_arrivals),
)


def compact_state(spark: SparkSession, layout: IngestLayout, batch_id: int) -> None:
    """After every ``compact_every``-th batch, store merged state of all batches so far."""
    if (batch_id + 1) % layout.compact_every != 0:
        return
    for name, merge in COMPACTED:
        state = _state(spark, layout, name, batch_id, batch_id)
        if state is not None:
            merge(state).write.mode("overwrite").parquet(layout.snapshot(name, batch_id))


def _write(df: DataFrame, layout: IngestLayout, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(layout.batch(name, batch_id))


# File lines numbered together when finding runs: one window partition holds at
# most this many lines, however large a single source file is.
RANGE_CHUNK_LINES = 1 << 20


def first_seen_ranges(first_time: DataFrame, chunk_lines: int = RANGE_CHUNK_LINES) -> DataFrame:
    """Compress (source_file, file_line) keys into runs of consecutive lines per file.

    Runs are found inside fixed chunks of file lines, then runs that touch
    across a chunk edge are merged, so a very large file is split over
    many tasks.
    """
    chunk = F.floor(F.col("file_line") / F.lit(int(chunk_lines)))
    run = F.col("file_line") - F.row_number().over(
        Window.partitionBy("source_file", "_chunk").orderBy("file_line")
    )
    per_chunk = (
        first_time.select("source_file", "file_line")
        .withColumn("_chunk", chunk)
        .withColumn("_run", run)
        .groupBy("source_file", "_chunk", "_run")
        .agg(F.min("file_line").alias("lo"), F.max("file_line").alias("hi"))
    )
    return merge_ranges(per_chunk.select("source_file", "lo", "hi"))


def flag_redelivered(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Add ``redelivered``: a later copy inside the batch, or a line seen in an earlier batch."""
    marked = mark_redelivered(batch)
    if seen is None:
        return marked
    files = marked.select("source_file").distinct()
    # Only ranges of this batch's files matter; the join key is the file name.
    # Stored ranges of a file don't overlap, so a line hits one at most.
    relevant = seen.join(files, "source_file", "left_semi")
    hit = (F.col("m.source_file") == F.col("s.source_file")) & F.col("m.file_line").between(
        F.col("s.lo"), F.col("s.hi")
    )
    return (
        marked.alias("m")
        .join(relevant.alias("s"), hit, "left")
        .select(
            *[F.col(f"m.{c}") for c in batch.columns],
            (F.col("m.redelivered") | F.col("s.lo").isNotNull()).alias("redelivered"),
        )
    )


def hourly_parts(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(counted partial sums per hour, country and invoice; late lines side output)."""
    start = F.date_trunc("hour", F.col("invoice_date")).cast("timestamp_ntz")
    timed = clean.withColumn("window_start", start).withColumn(
        "window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    )
    deadline = F.col("window_end").cast("timestamp") + F.expr(LATE_AFTER)
    late = timed.where(F.col("received_at") > deadline)
    counted = timed.where(F.col("received_at") <= deadline)
    parts = counted.groupBy("window_start", "country", "invoice_no").agg(
        F.sum("line_revenue").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.lit(0).cast("bigint").alias("invoices"),
        F.max("received_at").alias("newest"),
    )
    return parts, late.select("line_id", "window_start", "country", "received_at", "line_revenue")


def daily_delta(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.to_date("invoice_date").alias("full_date")).agg(
        F.sum("line_revenue").alias("daily_revenue"), F.count(F.lit(1)).alias("lines")
    )


def customer_delta(clean: DataFrame) -> DataFrame:
    # A plain aggregation per customer and country leaves few rows for the
    # first-seen country, whose text values need a sort.
    return merge_customers(
        clean.groupBy("customer_id", "country").agg(
            F.min("line_id").alias("first_line_id"),
            F.min("invoice_date").alias("first_invoice_date"),
            F.max("invoice_date").alias("last_invoice_date"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("line_revenue").alias("monetary"),
        )
    )


def arrival_counts(checked: DataFrame) -> DataFrame:
    day = F.to_date(F.col("received_at"))
    late = F.col("received_at") > F.col("invoice_date").cast("timestamp") + F.expr(LATE_AFTER)
    clean = F.col("reason").isNull()
    return checked.groupBy(day.alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count_if(F.col("reason") == "redelivered").alias("redelivered"),
        F.count_if(F.col("reason") != "redelivered").alias("rejected"),
        F.count_if(clean).alias("clean"),
        F.count_if(clean & late).alias("late"),
    )


def process_batch(batch: DataFrame, batch_id: int, layout: IngestLayout) -> None:
    """Handle one micro-batch; safe to replay with the same id.

    Every checked row is written once, clean lines and quarantine as the two
    status partitions of this batch's ``lines`` folder; the running figures
    are then computed from that stored copy, not from a cache.
    """
    spark = batch.sparkSession
    ensure_utc(spark)
    if batch.isEmpty():
        compact_state(spark, layout, batch_id)
        return
    # Finding copies reads three columns of the batch's files first; that costs less than caching the wide rows.
    flagged = flag_redelivered(batch, _earlier(spark, layout, "seen_ranges", batch_id))
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    check_lines(flagged).withColumn("status", status).write.mode("overwrite").partitionBy(
        "status"
    ).parquet(layout.batch("lines", batch_id))
    stored = spark.read.parquet(layout.batch("lines", batch_id))
    clean = stored.where(F.col("status") == "clean").select(*CLEAN_COLUMNS, "received_at")

    parts, late = hourly_parts(clean)
    _write(parts, layout, "hourly_parts", batch_id)
    _write(late, layout, "hourly_late", batch_id)
    _write(daily_delta(clean), layout, "daily_deltas", batch_id)
    touched = _state(spark, layout, "daily_deltas", batch_id, batch_id)
    days = spark.read.parquet(layout.batch("daily_deltas", batch_id)).select("full_date")
    _write(sum_daily(touched.join(days, "full_date", "left_semi")), layout, "daily_updates", batch_id)
    _write(customer_delta(clean), layout, "customer_deltas", batch_id)
    _write(arrival_counts(stored), layout, "arrival_counts", batch_id)
    # File lines first seen in this batch: every stored row that is not a copy.
    first_time = stored.where(F.coalesce(F.col("reason"), F.lit("")) != "redelivered")
    _write(first_seen_ranges(first_time), layout, "seen_ranges", batch_id)
    compact_state(spark, layout, batch_id)


def run_ingest(
    spark: SparkSession,
    lines_path: str,
    root: str,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    compact_every: int = 20,
) -> IngestLayout:
    """Process every available file, then stop (restartable: resumes from the checkpoint)."""
    ensure_utc(spark)
    layout = IngestLayout(root, compact_every)
    query = (
        stream_source(spark, lines_path, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, layout))
        .option("checkpointLocation", layout.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return layout


def _read(spark: SparkSession, layout: IngestLayout, name: str) -> DataFrame:
    """Every batch's rows of ``name``; the newest snapshot stands for the batches it covers."""
    table = spark.read.parquet(layout.table(name))
    try:
        newest = (
            spark.read.parquet(os.path.join(layout.table(name), "_compacted"))
            .agg(F.max("upto"))
            .first()[0]
        )
    except AnalysisException:
        newest = None
    if newest is None:
        return table.drop("batch_id")
    recent = table.where(F.col("batch_id") > newest).drop("batch_id")
    return spark.read.parquet(layout.snapshot(name, int(newest))).unionByName(recent)


def ingested_clean_lines(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    lines = _read(spark, layout, "lines")
    return lines.where(F.col("status") == "clean").select(*CLEAN_COLUMNS)


def ingested_quarantine(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    lines = _read(spark, layout, "lines")
    return lines.where(F.col("status") == "quarantine").select(
        "line_id", "source_file", "file_line", "reason"
    )


def hourly_country_revenue(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    parts = _read(spark, layout, "hourly_parts")
    grouped = sum_hourly(parts).groupBy("window_start", "country").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
        (F.count("invoice_no") + F.sum("invoices")).alias("invoices"),
    )
    return grouped.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "country",
        F.col("revenue").cast("decimal(38,4)").alias("revenue"),
        F.col("lines").cast("bigint").alias("lines"),
        F.col("invoices").cast("bigint").alias("invoices"),
    )


def late_lines(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Clean lines left out of the hourly report: they arrived more than 48 hours after their hour closed."""
    return _read(spark, layout, "hourly_late").select(
        "line_id", "window_start", "country", "received_at", "line_revenue"
    )


def daily_revenue_totals(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    deltas = _read(spark, layout, "daily_deltas")
    return deltas.groupBy("full_date").agg(
        F.sum("daily_revenue").cast("decimal(38,4)").alias("daily_revenue"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def customer_activity(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    merged = merge_customers(_read(spark, layout, "customer_deltas"))
    return merged.select(
        "customer_id",
        F.col("first_line_id").cast("bigint").alias("first_line_id"),
        "country",
        "first_invoice_date",
        "last_invoice_date",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("monetary").cast("decimal(38,4)").alias("monetary"),
    )


def late_line_counts(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    merged = sum_arrivals(_read(spark, layout, "arrival_counts"))
    return merged.select("arrival_date", *[F.col(c).cast("bigint").alias(c) for c in ARRIVAL_COUNTS])

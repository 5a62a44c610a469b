"""Streaming ingest over several micro-batches, with a stop, a restart and a replayed batch."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.sources.invoice_lines import read_invoice_lines
from tillroll.streaming import ingest


def _split_input(spark, sf_dir, parts=4):
    """Write the folder's invoice lines as several files in line_id order (one file per arrival slice)."""
    src = read_invoice_lines(spark, os.path.join(sf_dir, "invoice_lines.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    edges = src.approxQuantile("line_id", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *edges, None]
    for i in range(parts):
        part = src
        if bounds[i] is not None:
            part = part.where(F.col("line_id") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("line_id") <= bounds[i + 1])
        path = os.path.join(folder, "incoming", f"part{i}.parquet")
        part.coalesce(1).write.parquet(path)
    return os.path.join(folder, "incoming", "*", "part-*.parquet"), folder


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_multi_batch_stream_equals_batch_clean(spark, sf_small):
    incoming, folder = _split_input(spark, sf_small)
    layout = ingest.run_ingest(spark, incoming, os.path.join(folder, "job"), max_files_per_trigger=1)
    raw = read_invoice_lines(spark, os.path.join(sf_small, "invoice_lines.parquet"))
    assert _same(ingest.ingested_clean_lines(spark, layout), cleaning.clean_invoice_lines(raw))
    assert _same(ingest.ingested_quarantine(spark, layout), cleaning.quarantine_invalid_lines(raw))
    batches = spark.read.parquet(layout.table("lines")).select("batch_id").distinct().count()
    assert batches >= 4


def test_restart_and_replay_do_not_double_count(spark, sf_small):
    incoming, folder = _split_input(spark, sf_small)
    root = os.path.join(folder, "job")
    layout = ingest.run_ingest(spark, incoming, root, max_files_per_trigger=1)
    before = ingest.daily_revenue_totals(spark, layout).collect()
    # A restart finds nothing new; replaying an old batch rewrites the same output.
    ingest.run_ingest(spark, incoming, root, max_files_per_trigger=1)
    replay = read_invoice_lines(spark, os.path.join(folder, "incoming", "part1.parquet"))
    ingest.process_batch(replay, 1, layout)
    after = ingest.daily_revenue_totals(spark, layout).collect()
    assert sorted(before) == sorted(after)
    raw = read_invoice_lines(spark, os.path.join(sf_small, "invoice_lines.parquet"))
    assert ingest.ingested_clean_lines(spark, layout).count() == cleaning.clean_invoice_lines(raw).count()


def test_copy_in_a_later_batch_is_dropped(spark):
    import datetime as dt

    from tillroll.sources.invoice_lines import RAW_LINES_SCHEMA

    # Made-up file lines: the same file line delivered again in a later batch.
    stamp = dt.datetime(2011, 1, 1)
    row = ("1", "A1", "MUG", "2", "12/1/2010 8:26", "2.50", "9", "UK")
    first = spark.createDataFrame([(1, "f.csv", 1, stamp, *row), (2, "f.csv", 2, stamp, *row)], RAW_LINES_SCHEMA)
    again = spark.createDataFrame([(3, "f.csv", 1, stamp, *row), (4, "g.csv", 1, stamp, *row)], RAW_LINES_SCHEMA)
    layout = ingest.IngestLayout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ingest.process_batch(first, 0, layout)
    ingest.process_batch(again, 1, layout)
    clean = sorted(r["line_id"] for r in ingest.ingested_clean_lines(spark, layout).collect())
    reasons = {r["line_id"]: r["reason"] for r in ingest.ingested_quarantine(spark, layout).collect()}
    assert clean == [1, 2, 4] and reasons == {3: "redelivered"}


def test_compacted_state_gives_the_same_result(spark, sf_small):
    # Five batches: the last read combines the snapshot of batches 0-3 with batch 4.
    incoming, folder = _split_input(spark, sf_small, parts=5)
    layout = ingest.run_ingest(
        spark, incoming, os.path.join(folder, "job"), max_files_per_trigger=1, compact_every=2
    )
    plain = ingest.run_ingest(spark, incoming, os.path.join(folder, "plain"), max_files_per_trigger=1)
    for report in (
        ingest.hourly_country_revenue,
        ingest.daily_revenue_totals,
        ingest.customer_activity,
        ingest.late_line_counts,
    ):
        assert _same(report(spark, layout), report(spark, plain)), report.__name__
    raw = read_invoice_lines(spark, os.path.join(sf_small, "invoice_lines.parquet"))
    assert _same(ingest.ingested_clean_lines(spark, layout), cleaning.clean_invoice_lines(raw))
    assert _same(ingest.ingested_quarantine(spark, layout), cleaning.quarantine_invalid_lines(raw))
    assert os.path.isdir(layout.snapshot("seen_ranges", 1))
    assert os.path.isdir(layout.snapshot("daily_deltas", 3))
    # The snapshot holds the same daily totals as the batch folders it replaces.
    merged = spark.read.parquet(layout.snapshot("daily_deltas", 3))
    covered = spark.read.parquet(layout.table("daily_deltas")).where(F.col("batch_id") <= 3)
    assert _same(merged, ingest.sum_daily(covered.drop("batch_id")))


def test_merge_ranges_matches_brute_force(spark):
    # Made-up ranges: overlapping, touching, nested and separate, over two files.
    ranges = [("a", 1, 3), ("a", 4, 6), ("a", 10, 12), ("a", 11, 11), ("a", 2, 5), ("b", 7, 7), ("b", 9, 9)]
    df = spark.createDataFrame(ranges, "source_file string, lo long, hi long")
    got = sorted(tuple(r) for r in ingest.merge_ranges(df).collect())
    covered = {(f, n) for f, lo, hi in ranges for n in range(lo, hi + 1)}
    expected = []
    for f, n in sorted(covered):
        if expected and expected[-1][0] == f and expected[-1][2] == n - 1:
            expected[-1] = (f, expected[-1][1], n)
        else:
            expected.append((f, n, n))
    assert got == expected


def test_first_seen_ranges_across_chunks_match_brute_force(spark):
    # Made-up file lines: runs that cross chunk edges, single lines, gaps, and a missing line number.
    lines = [("a", n) for n in [*range(0, 11), 13, 14, 20, *range(23, 31)]] + [("b", 3), ("b", 4), ("c", None)]
    df = spark.createDataFrame(lines, "source_file string, file_line int")
    got = sorted(
        (tuple(r) for r in ingest.first_seen_ranges(df, chunk_lines=4).collect()),
        key=lambda r: (r[0], -1 if r[1] is None else r[1]),
    )
    expected = []
    for f, n in sorted(x for x in lines if x[1] is not None):
        if expected and expected[-1][0] == f and expected[-1][2] == n - 1:
            expected[-1] = (f, expected[-1][1], n)
        else:
            expected.append((f, n, n))
    assert got == sorted([*expected, ("c", None, None)], key=lambda r: (r[0], -1 if r[1] is None else r[1]))


def test_wide_rows_of_a_batch_are_not_cached(spark, sf_small, monkeypatch):
    def refuse(self, *level):
        raise AssertionError("a batch can be larger than the executors' memory")

    rows = read_invoice_lines(spark, os.path.join(sf_small, "invoice_lines.parquet"))
    monkeypatch.setattr(type(rows), "persist", refuse)
    layout = ingest.IngestLayout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ingest.process_batch(rows, 0, layout)
    assert _same(ingest.ingested_clean_lines(spark, layout), cleaning.clean_invoice_lines(rows))

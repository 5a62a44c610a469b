"""Incremental load: resume after a stop, re-runs are no-ops, final tables equal a full load."""

from __future__ import annotations

import os
import tempfile

from tillroll.plans import incremental
from tillroll.plans.inputs import inflight_warehouse


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_resume_and_match_full_load(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = os.path.join(sf_small, "invoice_lines.parquet")
    assert incremental.run_incremental(spark, lines, root, deliveries_per_batch=40, max_batches=2) == 2
    applied = incremental.run_incremental(spark, lines, root, deliveries_per_batch=40)
    assert applied >= 1
    assert incremental.run_incremental(spark, lines, root, deliveries_per_batch=40) == 0
    merged = incremental.merged_tables(spark, root)
    full = inflight_warehouse(spark, sf_small)
    for name in ("dim_customer", "dim_product", "dim_date", "fact_sales_line"):
        assert _same(merged[name], getattr(full, name)), name


def test_compacted_dimensions_give_a_full_load(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = os.path.join(sf_small, "invoice_lines.parquet")
    # Stop after three batches, so the resumed run starts between two snapshots.
    small = {"deliveries_per_batch": 20, "compact_every": 2}
    assert incremental.run_incremental(spark, lines, root, max_batches=3, **small) == 3
    assert incremental.run_incremental(spark, lines, root, **small) >= 2
    assert os.path.isdir(os.path.join(root, "dim_customer", "_compacted", "upto=1"))
    assert os.path.isdir(os.path.join(root, "dim_product", "_compacted", "upto=3"))
    merged = incremental.merged_tables(spark, root)
    full = inflight_warehouse(spark, sf_small)
    for name in ("dim_customer", "dim_product", "dim_date", "fact_sales_line"):
        assert _same(merged[name], getattr(full, name)), name


def _ids(spark, root, name):
    return {r[0] for r in spark.read.parquet(os.path.join(root, name)).select("line_id").collect()}


def test_only_new_files_are_read(spark, sf_small):
    """Files are added one by one; those read before are moved away, so opening one would fail."""
    root, folder = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.read.parquet(os.path.join(sf_small, "invoice_lines.parquet"))
    middle = lines.approxQuantile("line_id", [0.5], 0)[0]
    early, late = lines.where(lines.line_id <= middle), lines.where(lines.line_id > middle)
    # A delivery that the cut divides counts with its first part.
    late = late.join(early.select("source_file").distinct(), "source_file", "left_anti").select(*lines.columns)
    early.coalesce(1).write.parquet(f"{folder}/a")
    assert incremental.run_incremental(spark, folder, root) >= 1
    before = incremental.merged_tables(spark, root)["clean_lines"].count()
    for name in os.listdir(f"{folder}/a"):
        path = os.path.join(folder, "a", name)
        if name.endswith(".parquet"):
            known = os.stat(path)
            with open(path, "r+b") as file:  # Same size and time, but unreadable.
                file.write(b"\0" * known.st_size)
            os.utime(path, ns=(known.st_atime_ns, known.st_mtime_ns))
    assert incremental.run_incremental(spark, folder, root) == 0
    late.coalesce(1).write.parquet(f"{folder}/b")
    assert incremental.run_incremental(spark, folder, root) >= 1
    assert incremental.merged_tables(spark, root)["clean_lines"].count() > before
    # A whole delivery that comes again is set aside.
    again = late.where(late.source_file == late.first()["source_file"]).selectExpr(
        "line_id + 1000000000 AS line_id", *[f"`{c}`" for c in lines.columns[1:]]
    )
    again.coalesce(1).write.parquet(f"{folder}/c")
    assert incremental.run_incremental(spark, folder, root) == 0
    assert {r[0] for r in again.select("line_id").collect()} <= _ids(spark, root, "redelivered_copies")

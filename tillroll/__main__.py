"""Command line: run one job or query over a folder of tables and print its result.

    python -m tillroll batch_run /data/shop --checkpoint-dir /shared/checkpoints
    python -m tillroll revenue_by_country /data/shop --rows 20
    python -m tillroll batch_report /data/shop --n-clusters 6 --min-support 0.01 --forecast-days 60
"""

from __future__ import annotations

import argparse
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    approx,
    baskets,
    cleaning,
    customers,
    forecast,
    incremental,
    jobs,
    reports,
    returns,
    rules,
    segmentation,
    streaming,
    warehouse,
)
from tillroll.session import build_session

_MODULES = (
    jobs,
    incremental,
    cleaning,
    warehouse,
    reports,
    customers,
    returns,
    segmentation,
    forecast,
    baskets,
    rules,
    approx,
    streaming,
)


def available() -> dict:
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    found.setdefault(name, fn)
    return found


def parse_arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="python -m tillroll", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("query", help="job or query name, e.g. batch_run, load_warehouse, revenue_by_country")
    parser.add_argument("tables_dir", help="folder holding invoice_lines.parquet (and other input tables)")
    parser.add_argument("--checkpoint-dir", help="shared folder for stored tables, when the session has none")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    batch = parser.add_argument_group("settings of batch_run and batch_report")
    for setting in fields(jobs.BatchSettings):
        option = f"--{setting.name.replace('_', '-')}"
        batch.add_argument(option, type=type(setting.default), default=setting.default, help=f"default {setting.default}")
    args = parser.parse_args(argv)
    if args.query not in available():
        parser.error(f"unknown query {args.query!r}; choose from: {', '.join(sorted(available()))}")
    return args


def run_arguments(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the named query; the batch also takes its settings from the arguments."""
    query = available()[args.query]
    if query in (jobs.batch_run, jobs.batch_report):
        settings = jobs.BatchSettings(**{f.name: getattr(args, f.name) for f in fields(jobs.BatchSettings)})
        return query(spark, args.tables_dir, settings)
    return query(spark, args.tables_dir)


def main(argv: list[str] | None = None) -> None:
    args = parse_arguments(argv)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, **conf)
    run_arguments(spark, args).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

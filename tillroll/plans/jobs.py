"""Whole jobs: the warehouse load and the reuse of a stored warehouse by later queries.

The load job mirrors the shop's batch: clean and validate the raw lines,
store clean lines and the quarantine side by side (told apart by a column of one
table written in a single pass), build the three
dimensions and the fact from the stored clean lines, and store them.  Every
table is replaced on write and computed deterministically from the input,
so a rerun, or a restart after a stop, leaves identical tables.  A marker
holding the input's fingerprint is written last; queries reuse the stored
warehouse only while the marker matches the input they were given.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import segmentation
from tillroll.operators.cleaning import CLEAN_COLUMNS, checked_lines
from tillroll.operators.warehouse import (
    Warehouse,
    dim_customer,
    dim_date,
    dim_product,
    fact_sales_line,
    load_summary,
    spread,
)
from tillroll.plans.reference_sql import with_warehouse
from tillroll.session import code_digest, ensure_utc, job_root
from tillroll.sources.invoice_lines import read_invoice_lines, read_sales_csv
from tillroll.sources.tables import (
    input_fingerprint,
    read_marker,
    read_table,
    write_marker,
    write_table,
)

_MARKER = "_loaded_from"

LOAD_WAREHOUSE_SQL = with_warehouse(
    """SELECT (SELECT count(*) FROM fact_sales_line) AS total_rows_loaded,
              (SELECT count(*) FROM dim_customer) AS unique_customers,
              (SELECT count(*) FROM dim_product WHERE stock_code IS NOT NULL) AS unique_products,
              (SELECT count(*) FROM dim_date) AS unique_dates,
              CAST(COALESCE((SELECT round(sum(line_revenue), 2) FROM fact_sales_line), 0) AS DECIMAL(38,2))
                AS total_revenue,
              (SELECT strftime(min(full_date), '%Y-%m-%d') || ' \u2192 ' || strftime(max(full_date), '%Y-%m-%d')
                 FROM dim_date) AS date_range"""
)


def _lines_path(tables_dir: str) -> str:
    from tillroll.plans.inputs import table_path

    return table_path(tables_dir, "invoice_lines")


def run_load(spark: SparkSession, lines_path: str, root: str, csv_encoding: str | None = None) -> DataFrame:
    """Load raw invoice lines at ``lines_path`` into a star schema stored under ``root``.

    The lines are a Parquet table, or headed CSV exports when ``csv_encoding`` is given.
    Returns the load summary row (also stored as ``load_summary``).
    """
    ensure_utc(spark)
    if csv_encoding:
        raw = read_sales_csv(spark, lines_path, csv_encoding)
    else:
        raw = read_invoice_lines(spark, lines_path)
    # One pass: every row is written once, in the order of the scan.  A folder for each
    # status would make every task sort its wide rows first.
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    write_table(checked_lines(raw).withColumn("status", status), root, "lines")
    clean = stored_clean_lines(spark, root)
    write_table(dim_date(clean), root, "dim_date")
    write_table(dim_customer(clean), root, "dim_customer")
    write_table(dim_product(clean), root, "dim_product")
    customers = read_table(spark, root, "dim_customer")
    products = read_table(spark, root, "dim_product")
    write_table(fact_sales_line(clean, customers, products), root, "fact_sales_line")
    write_table(load_summary(stored_tables(spark, root)), root, "load_summary")
    return read_table(spark, root, "load_summary")


def stored_checked_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of a load with its typed columns, reject reason and status."""
    # Declared schema: an input without rows leaves no partition folders to infer from.
    from tillroll.sources.invoice_lines import CHECKED_LINES_SCHEMA

    return spark.read.schema(CHECKED_LINES_SCHEMA).parquet(f"{root.rstrip('/')}/lines")


def stored_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    return stored_checked_lines(spark, root).where(F.col("status") == "clean").select(*CLEAN_COLUMNS)


def stored_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return stored_checked_lines(spark, root).where(F.col("status") == "quarantine").select(
        "line_id", "source_file", "file_line", "reason"
    )


def stored_returns(spark: SparkSession, root: str) -> DataFrame:
    """Lines set aside only because their quantity is negative, with ``units`` = the quantity without its sign."""
    complete = " and ".join(f"{c} is not null" for c in ("customer_id", "description", "invoice_date"))
    return (
        stored_checked_lines(spark, root)
        # The smallest integer has no positive counterpart.
        .where("status = 'quarantine' and reason = 'non_positive_quantity' and quantity < 0 and quantity > -2147483648")
        .where("unit_price > 0")
        .where(complete)
        .withColumn("units", -F.col("quantity"))
        .select("line_id", "invoice_no", "stock_code", "customer_id", "invoice_date", "unit_price", "units")
    )


def stored_tables(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(
        dim_date=read_table(spark, root, "dim_date"),
        dim_customer=read_table(spark, root, "dim_customer"),
        dim_product=read_table(spark, root, "dim_product"),
        fact_sales_line=read_table(spark, root, "fact_sales_line"),
    )


def _load_and_switch(spark: SparkSession, tables_dir: str) -> str:
    """Load into a new folder, then name it in the marker; readers keep the old load until then."""
    home, lines = job_root(spark, "warehouse", tables_dir), _lines_path(tables_dir)
    fingerprint = f"{input_fingerprint(spark, lines)}:{code_digest()}"
    root = f"{home}/load-{uuid.uuid4().hex}"
    run_load(spark, lines, root)
    write_marker(spark, home, _MARKER, f"{fingerprint} {root}")
    return root


def warehouse_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the stored warehouse that matches the folder's invoice lines, loading it when needed.

    Mining and report tables lie in the same folder, so they always belong to
    the load they were made from.
    """
    home = job_root(spark, "warehouse", tables_dir)
    fingerprint = f"{input_fingerprint(spark, _lines_path(tables_dir))}:{code_digest()}"
    known, _, root = (read_marker(spark, home, _MARKER) or "").partition(" ")
    return root if known == fingerprint else _load_and_switch(spark, tables_dir)


def stored_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The stored warehouse of the folder's invoice lines, loading it first when needed."""
    ensure_utc(spark)
    return stored_tables(spark, warehouse_root(spark, tables_dir))


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole load job (always, replacing the stored tables) and return its summary."""
    return read_table(spark, _load_and_switch(spark, tables_dir), "load_summary")


def customer_segmentation(spark: SparkSession, tables_dir: str, n_clusters: int = 4) -> DataFrame:
    """Segmentation job: RFM, scores, k-means and labels; stores mining_customer_segment.

    Reads the stored warehouse, writes the scored segments (ten columns)
    and the stored segment table (seven columns), and returns the former.
    """
    from tillroll.operators import segmentation as seg
    from tillroll.session import shared_root

    shared_root(spark)
    root = warehouse_root(spark, tables_dir)
    wh = stored_tables(spark, root)
    rfm = seg.rfm_metrics(wh).checkpoint(eager=True)
    scores = seg.rfm_scores(rfm)
    clusters = seg.kmeans_clusters(seg.standardize_features(rfm), n_clusters)
    labelled = seg.label_clusters(scores.join(spread(clusters), "customer_id"))
    result = labelled.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        "segment_label",
        "cluster",
    )
    write_table(result, root, "segment_scores")
    scored = read_table(spark, root, "segment_scores")
    write_table(
        scored.select(
            "customer_id", "recency_days", "frequency", "monetary", "rfm_score", "segment_label", "cluster"
        ),
        root,
        "mining_customer_segment",
    )
    return scored


def stored_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segment table of the current load, running the segmentation job when it is missing."""
    root = warehouse_root(spark, tables_dir)
    if _stored_or_none(spark, root, "mining_customer_segment") is None:
        customer_segmentation(spark, tables_dir)
    return read_table(spark, root, "mining_customer_segment")


def learned_segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the segments that clustering found."""
    return segmentation.segment_profile(stored_segments(spark, tables_dir))


def learned_customer_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail requests answered with the segment that clustering gave the customer."""
    requests = spark.read.parquet(f"{tables_dir}/detail_requests.parquet")
    customers = stored_warehouse(spark, tables_dir).dim_customer
    return segmentation.customer_detail(requests, customers, stored_segments(spark, tables_dir))


def revenue_forecast_job(spark: SparkSession, tables_dir: str, forecast_days: int = 30) -> DataFrame:
    """Forecast job: stores mining_daily_revenue and mining_revenue_forecast, returns the summary."""
    from tillroll.operators import forecast as fc

    if forecast_days is None or int(forecast_days) < 1:
        raise ValueError(f"forecast_days must be at least 1, got {forecast_days!r}")
    root = warehouse_root(spark, tables_dir)
    wh = stored_tables(spark, root)
    write_table(fc.daily_revenue(wh), root, "_daily_indexed")
    daily = read_table(spark, root, "_daily_indexed")
    write_table(daily.select("full_date", "daily_revenue"), root, "mining_daily_revenue")
    write_table(fc.revenue_forecast(daily, forecast_days), root, "mining_revenue_forecast")
    return fc.forecast_summary(daily, forecast_days)


ROUNDTRIP_TABLES = (
    "dim_date",
    "dim_customer",
    "dim_product",
    "fact_sales_line",
    "mining_daily_revenue",
    "mining_revenue_forecast",
)


def same_multiset(left: DataFrame, right: DataFrame) -> bool:
    """Whether both tables, of equal columns, hold the same rows equally often; each is read once."""
    sides = left.withColumn("_side", F.lit(1)).unionAll(right.withColumn("_side", F.lit(-1)))
    surplus = sides.groupBy(*left.columns).agg(F.sum("_side").alias("_surplus"))
    return surplus.where("_surplus != 0").isEmpty()


def warehouse_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each warehouse and forecast table twice under a fresh root and read it back.

    ``same`` is true when the rows read back equal the written rows as a
    multiset with the same column names and types.
    """
    from tillroll.operators import forecast as fc
    from tillroll.session import shared_root

    wh = stored_warehouse(spark, tables_dir)
    daily = fc.daily_revenue(wh)
    tables = {
        **wh.tables(),
        "mining_daily_revenue": daily.select("full_date", "daily_revenue"),
        "mining_revenue_forecast": fc.revenue_forecast(daily, 30),
    }
    fresh = f"{shared_root(spark).rstrip('/')}/tillroll/roundtrip/{uuid.uuid4().hex}"
    rows = []
    for name in ROUNDTRIP_TABLES:
        df = tables[name]
        write_table(df, fresh, name)
        write_table(df, fresh, name)
        back = read_table(spark, fresh, name)
        same_schema = [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        same_rows = same_schema and same_multiset(back, df)
        rows.append((name, int(back.count()), bool(same_rows)))
    return spark.createDataFrame(rows, "table_name string, rows bigint, same boolean")


def _stored_or_none(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    from pyspark.sql.utils import AnalysisException

    try:
        return read_table(spark, root, name)
    except AnalysisException:
        return None


def export_report_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every chart dataset of one reporting run; returns (dataset, rows) per dataset.

    Reads the stored warehouse and the stored mining tables (running the
    segmentation and forecast jobs first when their tables are missing).
    Datasets: countries (top 10 by revenue), monthly trend, segment profile
    (ordered by mean monetary, as the chart draws it), segment shares, top
    15 descriptions, actual and forecast revenue, weekday-month heatmap and
    the RFM scatter.
    """
    from tillroll.operators import forecast as fc
    from tillroll.operators import reports as rp
    from tillroll.operators import segmentation as seg

    root = warehouse_root(spark, tables_dir)
    wh = stored_tables(spark, root)
    segments = stored_segments(spark, tables_dir)
    daily = _stored_or_none(spark, root, "mining_daily_revenue")
    forecast = _stored_or_none(spark, root, "mining_revenue_forecast")
    if daily is None or forecast is None:
        revenue_forecast_job(spark, tables_dir)
        daily = read_table(spark, root, "mining_daily_revenue")
        forecast = read_table(spark, root, "mining_revenue_forecast")
    datasets = {
        "revenue_by_country": rp.revenue_by_country(wh, 10).select("country", "revenue"),
        "monthly_revenue": rp.monthly_revenue(wh),
        "segment_profile": seg.segment_profile(segments, "avg_monetary"),
        "segment_share": seg.segment_share(segments),
        "top_descriptions": rp.top_descriptions(wh, 15),
        "actual_vs_forecast": fc.actual_vs_forecast(
            daily.select("full_date", "daily_revenue"), forecast
        ),
        "weekday_month_heatmap": rp.weekday_month_heatmap(wh),
        "rfm_scatter": seg.rfm_scatter(segments),
    }
    out = f"{root.rstrip('/')}/report_data"
    counts = []
    for name, df in datasets.items():
        write_table(df, out, name)
        counts.append((name, int(read_table(spark, out, name).count())))
    return spark.createDataFrame(counts, "dataset string, rows bigint")


@dataclass(frozen=True)
class BatchSettings:
    """What a batch run can be told; the defaults are the shop's own."""

    n_clusters: int = 4
    min_support: float = 0.02
    min_confidence: float = 0.3
    forecast_days: int = 30


def _run_steps(spark: SparkSession, tables_dir: str, settings: BatchSettings) -> dict[str, DataFrame]:
    from tillroll.plans.baskets import run_basket_rules

    return {
        "load_warehouse": load_warehouse(spark, tables_dir),
        "customer_segmentation": customer_segmentation(spark, tables_dir, settings.n_clusters),
        "basket_rules": run_basket_rules(
            spark, tables_dir, min_support=settings.min_support, min_confidence=settings.min_confidence
        ),
        "revenue_forecast": revenue_forecast_job(spark, tables_dir, settings.forecast_days),
        "export_report_data": export_report_data(spark, tables_dir),
    }


def batch_run(spark: SparkSession, tables_dir: str, settings: BatchSettings = BatchSettings()) -> DataFrame:
    """The shop's batch: load, segment, mine basket rules, forecast, export report data.

    Returns one row per step with the number of rows it produced.
    """
    results = _run_steps(spark, tables_dir, settings)
    loaded = int(results.pop("load_warehouse").first()["total_rows_loaded"])
    steps = [("load_warehouse", loaded), *[(name, int(df.count())) for name, df in results.items()]]
    return spark.createDataFrame(steps, "step string, rows bigint")


def batch_report(spark: SparkSession, tables_dir: str, settings: BatchSettings = BatchSettings()) -> DataFrame:
    """Run the batch and describe its stored results in one row: segments, rules and forecast."""
    forecast = _run_steps(spark, tables_dir, settings)["revenue_forecast"]
    root = warehouse_root(spark, tables_dir)
    segments = read_table(spark, root, "mining_customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_distinct("segment_label").alias("segments")
    )
    mined = read_table(spark, f"{root}/mining", "rule_counts").select("itemsets", "rules")
    days = read_table(spark, root, "mining_revenue_forecast").agg(F.count(F.lit(1)).alias("forecast_days"))
    # Each side is a single row; a warehouse without sales has no forecast.
    return segments.join(mined).join(days).join(
        forecast.select("forecast_start", "forecast_end", "avg_forecasted_daily_revenue"), how="left", on=F.lit(True)
    )


def _roundtrip_sql() -> str:
    from tillroll.plans.forecast import _DAILY_CTES

    return with_warehouse(
        """SELECT table_name, CAST(n AS BIGINT) AS rows, true AS same FROM (
             SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS n
             UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer)
             UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
             UNION ALL SELECT 'fact_sales_line', (SELECT count(*) FROM fact_sales_line)
             UNION ALL SELECT 'mining_daily_revenue', (SELECT count(*) FROM daily)
             UNION ALL SELECT 'mining_revenue_forecast', (SELECT count(*) FROM points))""",
        _DAILY_CTES,
    )


def _forecast_job_sql() -> str:
    from tillroll.plans.forecast import FORECAST_SUMMARY_SQL

    # The job returns exactly the forecast summary row.
    return FORECAST_SUMMARY_SQL


WAREHOUSE_ROUNDTRIP_SQL = _roundtrip_sql()
REVENUE_FORECAST_JOB_SQL = _forecast_job_sql()

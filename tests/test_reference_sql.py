"""Each query against its DuckDB reference statement on the sf0.001 and sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.oracle import compare
from tillroll.plans import baskets, cleaning, forecast, incremental, jobs, reports, segmentation, streaming, warehouse

CASES = {
    "map_null_tokens": (cleaning.map_null_tokens, cleaning.MAP_NULL_TOKENS_SQL),
    "normalize_columns": (cleaning.normalize_columns, cleaning.NORMALIZE_COLUMNS_SQL),
    "dedupe_redelivered_lines": (cleaning.dedupe_redelivered_lines, cleaning.DEDUPE_REDELIVERED_LINES_SQL),
    "filter_valid_lines": (cleaning.filter_valid_lines, cleaning.FILTER_VALID_LINES_SQL),
    "drop_incomplete_lines": (cleaning.drop_incomplete_lines, cleaning.DROP_INCOMPLETE_LINES_SQL),
    "coerce_line_types": (cleaning.coerce_line_types, cleaning.COERCE_LINE_TYPES_SQL),
    "clean_invoice_lines": (cleaning.clean_invoice_lines, cleaning.CLEAN_INVOICE_LINES_SQL),
    "quarantine_invalid_lines": (cleaning.quarantine_invalid_lines, cleaning.QUARANTINE_INVALID_LINES_SQL),
    "rejected_line_counts": (cleaning.rejected_line_counts, cleaning.REJECTED_LINE_COUNTS_SQL),
    "dim_date": (warehouse.dim_date, warehouse.DIM_DATE_SQL),
    "dim_customer": (warehouse.dim_customer, warehouse.DIM_CUSTOMER_SQL),
    "dim_product": (warehouse.dim_product, warehouse.DIM_PRODUCT_SQL),
    "fact_sales_line": (warehouse.fact_sales_line, warehouse.FACT_SALES_LINE_SQL),
    "warehouse_summary": (warehouse.warehouse_summary, warehouse.WAREHOUSE_SUMMARY_SQL),
    "load_warehouse": (jobs.load_warehouse, jobs.LOAD_WAREHOUSE_SQL),
    "incremental_warehouse_load": (incremental.incremental_warehouse_load, incremental.INCREMENTAL_WAREHOUSE_LOAD_SQL),
    "warehouse_roundtrip": (jobs.warehouse_roundtrip, jobs.WAREHOUSE_ROUNDTRIP_SQL),
    "revenue_forecast_job": (jobs.revenue_forecast_job, jobs.REVENUE_FORECAST_JOB_SQL),
    "top_products": (reports.top_products, reports.TOP_PRODUCTS_SQL),
    "top_descriptions": (reports.top_descriptions, reports.TOP_DESCRIPTIONS_SQL),
    "revenue_by_country": (reports.revenue_by_country, reports.REVENUE_BY_COUNTRY_SQL),
    "monthly_revenue": (reports.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    "monthly_country_revenue": (reports.monthly_country_revenue, reports.MONTHLY_COUNTRY_REVENUE_SQL),
    "top_products_by_country": (reports.top_products_by_country, reports.TOP_PRODUCTS_BY_COUNTRY_SQL),
    "weekday_month_heatmap": (reports.weekday_month_heatmap, reports.WEEKDAY_MONTH_HEATMAP_SQL),
    "country_share_of_leader": (reports.country_share_of_leader, reports.COUNTRY_SHARE_OF_LEADER_SQL),
    "ranked_products": (reports.ranked_products, reports.RANKED_PRODUCTS_SQL),
    "monthly_revenue_scaled": (reports.monthly_revenue_scaled, reports.MONTHLY_REVENUE_SCALED_SQL),
    "rfm_metrics": (segmentation.rfm_metrics, segmentation.RFM_METRICS_SQL),
    "rfm_scores": (segmentation.rfm_scores, segmentation.RFM_SCORES_SQL),
    "standardized_rfm_features": (segmentation.standardized_rfm_features, segmentation.STANDARDIZED_RFM_FEATURES_SQL),
    "label_clusters": (segmentation.label_clusters, segmentation.LABEL_CLUSTERS_SQL),
    "segments_fixed_assignment": (segmentation.segments_fixed_assignment, segmentation.SEGMENTS_FIXED_ASSIGNMENT_SQL),
    "rfm_score_distribution": (segmentation.rfm_score_distribution, segmentation.RFM_SCORE_DISTRIBUTION_SQL),
    "segment_profile": (segmentation.segment_profile, segmentation.SEGMENT_PROFILE_SQL),
    "segment_share": (segmentation.segment_share, segmentation.SEGMENT_SHARE_SQL),
    "segment_revenue": (segmentation.segment_revenue, segmentation.SEGMENT_REVENUE_SQL),
    "rfm_scatter": (segmentation.rfm_scatter, segmentation.RFM_SCATTER_SQL),
    "customer_detail": (segmentation.customer_detail, segmentation.CUSTOMER_DETAIL_SQL),
    "country_segment_revenue": (segmentation.country_segment_revenue, segmentation.COUNTRY_SEGMENT_REVENUE_SQL),
    "segment_monthly_revenue": (segmentation.segment_monthly_revenue, segmentation.SEGMENT_MONTHLY_REVENUE_SQL),
    "daily_revenue": (forecast.daily_revenue, forecast.DAILY_REVENUE_SQL),
    "revenue_trend": (forecast.revenue_trend, forecast.REVENUE_TREND_SQL),
    "revenue_forecast": (forecast.revenue_forecast, forecast.REVENUE_FORECAST_SQL),
    "forecast_summary": (forecast.forecast_summary, forecast.FORECAST_SUMMARY_SQL),
    "actual_vs_forecast": (forecast.actual_vs_forecast, forecast.ACTUAL_VS_FORECAST_SQL),
    "downsampled_daily_revenue": (forecast.downsampled_daily_revenue, forecast.DOWNSAMPLED_DAILY_REVENUE_SQL),
    "basket_lines": (baskets.basket_lines, baskets.BASKET_LINES_SQL),
    "top_basket_items": (baskets.top_basket_items, baskets.TOP_BASKET_ITEMS_SQL),
    "build_baskets": (baskets.build_baskets, baskets.BUILD_BASKETS_SQL),
    "sample_baskets": (baskets.sample_baskets, baskets.SAMPLE_BASKETS_SQL),
    "stream_ingest_lines": (streaming.stream_ingest_lines, streaming.STREAM_INGEST_LINES_SQL),
    "stream_hourly_country_revenue": (
        streaming.stream_hourly_country_revenue,
        streaming.STREAM_HOURLY_COUNTRY_REVENUE_SQL,
    ),
    "stream_daily_revenue": (streaming.stream_daily_revenue, streaming.STREAM_DAILY_REVENUE_SQL),
    "stream_customer_activity": (streaming.stream_customer_activity, streaming.STREAM_CUSTOMER_ACTIVITY_SQL),
    "stream_late_line_counts": (streaming.stream_late_line_counts, streaming.STREAM_LATE_LINE_COUNTS_SQL),
    "stream_late_lines": (streaming.stream_late_lines, streaming.STREAM_LATE_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_medium, name):
    query, sql = CASES[name]
    compare(query(spark, sf_medium), sql, sf_medium)


ODD_CASES = [
    "clean_invoice_lines",
    "quarantine_invalid_lines",
    "rejected_line_counts",
    "dim_customer",
    "dim_product",
    "fact_sales_line",
    "load_warehouse",
    "revenue_by_country",
    "top_products_by_country",
    "weekday_month_heatmap",
    "rfm_scores",
    "customer_detail",
    "segment_monthly_revenue",
    "forecast_summary",
    "sample_baskets",
    "stream_hourly_country_revenue",
    "stream_late_line_counts",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, name):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    query, sql = CASES[name]
    compare(query(spark, odd), sql, odd)

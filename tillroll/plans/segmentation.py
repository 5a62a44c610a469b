"""Customer segmentation queries: RFM metrics and scores, clusters, labels and segment reports.

The segment reports read the segment table built with the stand-in
clustering cluster = m_score - 1 (``segments_fixed_assignment``), which
makes every figure checkable; the real job (``customer_segmentation`` in
``tillroll.plans.jobs``) stores k-means segments in the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import segmentation as ops
from tillroll.plans.inputs import read_table, warehouse
from tillroll.plans.reference_sql import with_warehouse
from tillroll.session import shared_root


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rfm_metrics(warehouse(spark, tables_dir))


def checkpointed_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM metrics written to the shared checkpoint folder: scoring reads them several times."""
    shared_root(spark)
    return ops.rfm_metrics(warehouse(spark, tables_dir)).checkpoint(eager=True)


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rfm_scores(checkpointed_rfm(spark, tables_dir))


def approx_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    rfm = checkpointed_rfm(spark, tables_dir)
    return ops.rfm_scores(
        rfm,
        recency_edges=ops.approx_quartile_edges(rfm, "recency_days"),
        monetary_edges=ops.approx_quartile_edges(rfm, "monetary"),
    )


def standardized_rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.standardize_features(checkpointed_rfm(spark, tables_dir))


def kmeans_customer_clusters(
    spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 42
) -> DataFrame:
    scaled = ops.standardize_features(checkpointed_rfm(spark, tables_dir))
    return ops.kmeans_clusters(scaled, k, seed)


def cluster_count_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled = ops.standardize_features(checkpointed_rfm(spark, tables_dir))
    return ops.cluster_count_sweep(scaled, (3, 4, 5, 6))


def label_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = rfm_scores(spark, tables_dir)
    assigned = scores.withColumn("cluster", (F.col("m_score") - 1).cast("int"))
    return ops.label_clusters(assigned).select("customer_id", "cluster", "segment_label")


def segments_fixed_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fixed_assignment_segments(rfm_scores(spark, tables_dir))


def rfm_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rfm_score_distribution(rfm_scores(spark, tables_dir))


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.segment_profile(segments_fixed_assignment(spark, tables_dir))


def segment_profile_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments by mean revenue per customer, as the segment charts draw them."""
    profile = ops.segment_profile(segments_fixed_assignment(spark, tables_dir), "avg_monetary")
    return profile.select(
        "segment_label", "customers", F.col("avg_monetary").alias("avg_revenue"), "avg_frequency", "avg_recency"
    )


def segment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.segment_share(segments_fixed_assignment(spark, tables_dir))


def segment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.segment_revenue(segments_fixed_assignment(spark, tables_dir))


def rfm_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rfm_scatter(segments_fixed_assignment(spark, tables_dir))


def customer_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    segments = segments_fixed_assignment(spark, tables_dir)
    requests = read_table(spark, tables_dir, "detail_requests")
    return ops.customer_detail(requests, wh.dim_customer, segments)


def country_segment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    segments = segments_fixed_assignment(spark, tables_dir)
    return ops.country_segment_revenue(segments, wh.dim_customer)


def segment_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    segments = segments_fixed_assignment(spark, tables_dir)
    return ops.segment_monthly_revenue(wh, segments)


_RFM_CTES = """
rfm AS (
  SELECT c.customer_id,
         CAST(greatest(1, date_diff('day', max(d.full_date), (SELECT max(full_date) FROM dim_date) + 1)) AS INTEGER)
           AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency,
         CAST(sum(f.line_revenue) AS DECIMAL(38,4)) AS monetary
  FROM fact_sales_line f JOIN dim_customer c USING (customer_key) JOIN dim_date d USING (date_key)
  GROUP BY c.customer_id
),
rfm_n AS (SELECT count(*) AS n FROM rfm),
rfm_lists AS (
  SELECT list(CAST(recency_days AS DOUBLE) ORDER BY recency_days) AS rv,
         list(CAST(monetary AS DOUBLE) ORDER BY monetary) AS mv
  FROM rfm
),
rfm_edges AS (
  SELECT """ + ",\n         ".join(
    f"rv[CAST(floor({j}*(n-1)/4.0) AS BIGINT)+1] + (rv[CAST(ceil({j}*(n-1)/4.0) AS BIGINT)+1]"
    f" - rv[CAST(floor({j}*(n-1)/4.0) AS BIGINT)+1]) * ({j}*(n-1)/4.0 - floor({j}*(n-1)/4.0)) AS r{j}, "
    f"mv[CAST(floor({j}*(n-1)/4.0) AS BIGINT)+1] + (mv[CAST(ceil({j}*(n-1)/4.0) AS BIGINT)+1]"
    f" - mv[CAST(floor({j}*(n-1)/4.0) AS BIGINT)+1]) * ({j}*(n-1)/4.0 - floor({j}*(n-1)/4.0)) AS m{j}"
    for j in (1, 2, 3)
) + """
  FROM rfm_lists, rfm_n
),
rfm_scores AS (
  SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
         CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score
  FROM (
    SELECT r.customer_id, r.recency_days, r.frequency, r.monetary,
      CAST(5 - (1 + (CAST(r.recency_days AS DOUBLE) > e.r1)::INT + (CAST(r.recency_days AS DOUBLE) > e.r2)::INT
                   + (CAST(r.recency_days AS DOUBLE) > e.r3)::INT) AS INTEGER) AS r_score,
      CAST(CASE WHEN n.n <= 1 THEN 1 ELSE greatest(1, ceil(4.0 * (row_number() OVER (ORDER BY r.frequency, r.customer_id) - 1)
                 / (n.n - 1))) END AS INTEGER) AS f_score,
      CAST(1 + (CAST(r.monetary AS DOUBLE) > e.m1)::INT + (CAST(r.monetary AS DOUBLE) > e.m2)::INT
             + (CAST(r.monetary AS DOUBLE) > e.m3)::INT AS INTEGER) AS m_score
    FROM rfm r, rfm_edges e, rfm_n n)
),
fixed_labels AS (
  SELECT cluster, row_number() OVER (ORDER BY avg(monetary) DESC, cluster) AS i
  FROM (SELECT m_score - 1 AS cluster, monetary FROM rfm_scores) GROUP BY cluster
),
segments AS (
  SELECT s.customer_id, s.recency_days, s.frequency, s.monetary, s.rfm_score,
         CASE l.i WHEN 1 THEN 'Champions' WHEN 2 THEN 'Loyal Customers' WHEN 3 THEN 'At Risk'
                  WHEN 4 THEN 'Lost' ELSE 'Segment ' || l.i END AS segment_label,
         CAST(s.m_score - 1 AS INTEGER) AS cluster
  FROM rfm_scores s JOIN fixed_labels l ON l.cluster = s.m_score - 1
)"""


def _with_rfm(select: str) -> str:
    return with_warehouse(select, _RFM_CTES)


RFM_METRICS_SQL = _with_rfm("SELECT * FROM rfm")
RFM_SCORES_SQL = _with_rfm("SELECT * FROM rfm_scores")
SEGMENTS_FIXED_ASSIGNMENT_SQL = _with_rfm("SELECT * FROM segments")
LABEL_CLUSTERS_SQL = _with_rfm("SELECT customer_id, cluster, segment_label FROM segments")

STANDARDIZED_RFM_FEATURES_SQL = _with_rfm(
    """SELECT customer_id,
         CASE WHEN stddev_pop(CAST(recency_days AS DOUBLE)) OVER () = 0 THEN 0.0 ELSE
           (CAST(recency_days AS DOUBLE) - avg(CAST(recency_days AS DOUBLE)) OVER ())
             / stddev_pop(CAST(recency_days AS DOUBLE)) OVER () END AS z_recency,
         CASE WHEN stddev_pop(CAST(frequency AS DOUBLE)) OVER () = 0 THEN 0.0 ELSE
           (CAST(frequency AS DOUBLE) - avg(CAST(frequency AS DOUBLE)) OVER ())
             / stddev_pop(CAST(frequency AS DOUBLE)) OVER () END AS z_frequency,
         CASE WHEN stddev_pop(CAST(monetary AS DOUBLE)) OVER () = 0 THEN 0.0 ELSE
           (CAST(monetary AS DOUBLE) - avg(CAST(monetary AS DOUBLE)) OVER ())
             / stddev_pop(CAST(monetary AS DOUBLE)) OVER () END AS z_monetary
       FROM rfm"""
)

RFM_SCORE_DISTRIBUTION_SQL = _with_rfm(
    """SELECT rfm_score, CAST(count(*) AS BIGINT) AS customers, CAST(sum(monetary) AS DECIMAL(38,4)) AS monetary,
              round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS share_pct
       FROM rfm_scores GROUP BY rfm_score"""
)

SEGMENT_PROFILE_SQL = _with_rfm(
    """SELECT segment_label, CAST(count(*) AS BIGINT) AS customers,
              avg(CAST(recency_days AS DOUBLE)) AS avg_recency, avg(CAST(frequency AS DOUBLE)) AS avg_frequency,
              avg(CAST(monetary AS DOUBLE)) AS avg_monetary, CAST(sum(monetary) AS DECIMAL(38,4)) AS total_monetary
       FROM segments GROUP BY segment_label ORDER BY total_monetary DESC, segment_label"""
)

SEGMENT_SHARE_SQL = _with_rfm(
    """SELECT segment_label, CAST(count(*) AS BIGINT) AS customers,
              round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS share_pct
       FROM segments GROUP BY segment_label"""
)

SEGMENT_REVENUE_SQL = _with_rfm(
    """SELECT segment_label, CAST(count(*) AS BIGINT) AS customers,
              CAST(sum(monetary) AS DECIMAL(38,4)) AS total_revenue
       FROM segments GROUP BY segment_label ORDER BY total_revenue DESC, segment_label"""
)

RFM_SCATTER_SQL = _with_rfm(
    """SELECT customer_id, recency_days, monetary, frequency, segment_label,
              CAST(2 * least(frequency, 100) AS BIGINT) AS weight
       FROM segments"""
)

CUSTOMER_DETAIL_SQL = _with_rfm(
    """SELECT r.request_id, r.customer_id, c.country, s.recency_days, s.frequency, s.monetary, s.segment_label
       FROM detail_requests r JOIN dim_customer c ON c.customer_id = r.customer_id
       LEFT JOIN segments s ON s.customer_id = r.customer_id"""
)

COUNTRY_SEGMENT_REVENUE_SQL = _with_rfm(
    """SELECT c.country, s.segment_label, CAST(count(*) AS BIGINT) AS customers,
              CAST(sum(s.monetary) AS DECIMAL(38,4)) AS revenue
       FROM segments s JOIN dim_customer c USING (customer_id)
       GROUP BY c.country, s.segment_label"""
)

SEGMENT_MONTHLY_REVENUE_SQL = _with_rfm(
    """SELECT s.segment_label, d.year, d.month, CAST(sum(f.line_revenue) AS DECIMAL(38,4)) AS revenue,
              CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
       FROM fact_sales_line f JOIN dim_date d USING (date_key) JOIN dim_customer c USING (customer_key)
       JOIN segments s ON s.customer_id = c.customer_id
       GROUP BY s.segment_label, d.year, d.month"""
)

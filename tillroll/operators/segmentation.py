"""Customer segmentation: RFM metrics, quartile scores, k-means and labels.

Metrics are one hash aggregation of the fact per customer_key (the hot
customer is combined map-side).  Quartile edges and the frequency rank use
range-partitioned global positions, so no task holds all customers; only a
handful of scalars (edges, means, deviations, cluster means) reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import bin_by_edges, quartile_edges, with_positions
from tillroll.operators.reports import month_of_key, year_of_key
from tillroll.operators.warehouse import Warehouse, spread

# Segment names by rank of mean monetary value, best first; further
# clusters are called 'Segment 5', 'Segment 6', ...
SEGMENT_LABELS = ("Champions", "Loyal Customers", "At Risk", "Lost")

RFM_FEATURES = ("recency_days", "frequency", "monetary")


def rfm_metrics(wh: Warehouse) -> DataFrame:
    """recency_days, frequency (fact lines) and monetary per customer_id.

    Recency counts days from the customer's last sale date to the day after
    the latest sale overall, so it is at least 1.
    """
    last_day = wh.dim_date.agg(F.max("full_date").alias("d")).first()["d"]
    per_key = wh.fact_sales_line.groupBy("customer_key").agg(
        F.max("date_key").alias("_last_key"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("line_revenue").alias("monetary"),
    )
    joined = per_key.join(wh.customers("customer_key", "customer_id"), "customer_key")
    last_date = F.to_date(F.col("_last_key").cast("string"), "yyyyMMdd")
    snapshot = F.date_add(F.lit(last_day), 1) if last_day is not None else F.lit(None).cast("date")
    return joined.select(
        "customer_id",
        F.greatest(F.lit(1), F.datediff(snapshot, last_date)).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("decimal(38,4)").alias("monetary"),
    )


def rfm_scores(
    rfm: DataFrame,
    recency_edges: Sequence[float | None] | None = None,
    monetary_edges: Sequence[float | None] | None = None,
) -> DataFrame:
    """Quartile scores 1-4 and their sum.

    r_score and m_score bin recency and monetary on exact interpolated
    quartile edges (right-closed; r_score is reversed).  f_score ranks
    customers by frequency, ties by customer_id as text, and maps rank r of
    n to max(1, ceil(4(r-1)/(n-1))).  Edges may be passed in precomputed.
    """
    if recency_edges is None:
        recency_edges = quartile_edges(rfm, "recency_days", "customer_id")
    if monetary_edges is None:
        monetary_edges = quartile_edges(rfm, "monetary", "customer_id")
    ranked = with_positions(rfm, ["frequency", "customer_id"], "_f_rank", total_col="_n")
    f_score = F.when(F.col("_n") <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(4.0 * (F.col("_f_rank") - 1) / (F.col("_n") - 1)))
    )
    scored = ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        (5 - bin_by_edges(F.col("recency_days"), recency_edges)).cast("int").alias("r_score"),
        f_score.cast("int").alias("f_score"),
        bin_by_edges(F.col("monetary"), monetary_edges).alias("m_score"),
    )
    return scored.withColumn(
        "rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    )


def approx_quartile_edges(rfm: DataFrame, column: str, accuracy: int = 10000) -> list[float | None]:
    """Quartile edges from Spark's bounded-memory percentile sketch.

    Each edge is an actual customer value whose rank lies within n/accuracy
    of the exact position, so bins can move only near an edge.
    """
    row = rfm.agg(
        F.percentile_approx(F.col(column).cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q")
    ).first()
    return list(row["q"]) if row["q"] is not None else [None, None, None]


def standardize_features(rfm: DataFrame, columns: Sequence[str] = RFM_FEATURES) -> DataFrame:
    """z-scores with the population deviation; a constant column scores 0."""
    stats = rfm.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}_sd") for c in columns],
    ).first()
    out = [F.col("customer_id")]
    for c, name in zip(columns, ("z_recency", "z_frequency", "z_monetary")):
        mean, sd = stats[f"{c}_mean"], stats[f"{c}_sd"]
        if mean is None or sd is None or sd == 0:
            out.append(F.lit(0.0).alias(name))
        else:
            out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(name))
    return rfm.select(*out)


FEATURE_COLUMNS = ("z_recency", "z_frequency", "z_monetary")

_POINTS_PER_PARTITION = 50_000  # a point is three numbers; a pass over this many takes milliseconds


def _fit_kmeans(points: DataFrame, k: int, seed: int, max_iter: int = 300):
    model = KMeans(
        k=k,
        seed=seed,
        maxIter=max_iter,
        tol=0.0,
        featuresCol="features",
        predictionCol="cluster",
    ).fit(points)
    return model


def feature_points(scaled: DataFrame) -> DataFrame:
    """Feature vectors in even partitions, cached; the caller unpersists them.

    A fit passes over the points many times, with two tasks a partition each time,
    so the number of partitions follows the number of customers.
    """
    partitions = max(1, -(-scaled.count() // _POINTS_PER_PARTITION))
    return (
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
        .transform(scaled)
        .select("customer_id", "features")
        .repartition(partitions)
        .persist()
    )


def kmeans_model(points: DataFrame, k: int = 4, seed: int = 42, starts: int = 5):
    """Best of ``starts`` Euclidean k-means fits (k-means|| starts, Lloyd to a fixed point).

    After 20 iterations the starts differ by the optimum they approach, so only the
    best one goes on: the same seed, until no centre moves (tol=0) and every customer is
    nearest to the mean of its own cluster.  The starts run side by side, since each is
    a chain of short jobs.
    """

    def cost(start: int) -> float:
        return _fit_kmeans(points, k, seed + start, max_iter=20).summary.trainingCost

    with ThreadPool(starts) as pool:
        costs = pool.map(inheritable_thread_target(points.sparkSession)(cost), range(starts))
    return _fit_kmeans(points, k, seed + costs.index(min(costs)))


def distinct_points(scaled: DataFrame, at_most: int) -> int:
    """Number of distinct feature points, counted only up to ``at_most``."""
    return scaled.select(*FEATURE_COLUMNS).distinct().limit(at_most).count()


def kmeans_clusters(scaled: DataFrame, k: int = 4, seed: int = 42, starts: int = 5) -> DataFrame:
    """customer_id and cluster (0..k-1) of the best k-means fit.

    With fewer distinct points than k, k shrinks to their number (one point
    per cluster); a single distinct point forms cluster 0.  The assignment
    is checkpointed to the shared folder before the cached points are
    released, so the result never depends on a cache.
    """
    from tillroll.session import shared_root

    shared_root(scaled.sparkSession)
    usable = distinct_points(scaled, k)
    if usable <= 1:
        return scaled.select("customer_id", F.lit(0).cast("int").alias("cluster"))
    points = feature_points(scaled)
    try:
        assigned = kmeans_model(points, usable, seed, starts).transform(points).select(
            "customer_id", F.col("cluster").cast("int").alias("cluster")
        )
        return assigned.checkpoint(eager=True)
    finally:
        points.unpersist()


def cluster_count_sweep(scaled: DataFrame, ks: Sequence[int] = (3, 4, 5, 6), seed: int = 42) -> DataFrame:
    """Fit quality per cluster count: inertia and the smallest and largest cluster.

    With fewer distinct points than k, the row of k describes one cluster per
    distinct point.  Without customers there are no rows.
    """
    rows = []
    points = feature_points(scaled)
    try:
        usable = distinct_points(scaled, max(ks))
        for k in ks if usable else ():
            if min(k, usable) == 1:
                inertia, sizes = 0.0, [points.count()]
            else:
                summary = kmeans_model(points, min(k, usable), seed).summary
                inertia, sizes = summary.trainingCost, summary.clusterSizes
            rows.append((int(k), float(inertia), int(min(sizes)), int(max(sizes))))
    finally:
        points.unpersist()
    return scaled.sparkSession.createDataFrame(
        rows, "k int, inertia double, smallest_cluster bigint, largest_cluster bigint"
    )


def label_clusters(assigned: DataFrame, labels: Sequence[str] = SEGMENT_LABELS) -> DataFrame:
    """Add segment_label: clusters ranked by mean monetary, descending, ties by cluster id.

    Only the k cluster means travel to the driver; the label lookup goes
    back as a literal map, so customers are never shuffled for it.
    """
    means = (
        assigned.groupBy("cluster")
        .agg(F.avg("monetary").alias("m"))
        .orderBy(F.desc("m"), F.asc("cluster"))
        .collect()
    )
    pairs = []
    for i, row in enumerate(means, start=1):
        name = labels[i - 1] if i <= len(labels) else f"Segment {i}"
        pairs += [F.lit(int(row["cluster"])), F.lit(name)]
    if not pairs:
        return assigned.withColumn("segment_label", F.lit(None).cast("string"))
    lookup = F.create_map(*pairs)
    return assigned.withColumn("segment_label", lookup[F.col("cluster")])


def fixed_assignment_segments(scores: DataFrame) -> DataFrame:
    """The stored segment table with the stand-in clustering cluster = m_score - 1."""
    assigned = scores.withColumn("cluster", (F.col("m_score") - 1).cast("int"))
    return label_clusters(assigned).select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "rfm_score",
        "segment_label",
        "cluster",
    )


def segment_profile(segments: DataFrame, order_by: str = "total_monetary") -> DataFrame:
    """Per segment: customers, mean recency, frequency and monetary, and total monetary."""
    grouped = segments.groupBy("segment_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("recency_days").cast("double").alias("avg_recency"),
        F.avg("frequency").cast("double").alias("avg_frequency"),
        F.avg("monetary").cast("double").alias("avg_monetary"),
        F.sum("monetary").cast("decimal(38,4)").alias("total_monetary"),
    )
    return grouped.orderBy(F.desc(order_by), F.asc_nulls_first("segment_label"))


def segment_share(segments: DataFrame) -> DataFrame:
    """Each segment's percentage of all segmented customers, 1 decimal."""
    grouped = segments.groupBy("segment_label").agg(F.count(F.lit(1)).alias("customers"))
    # One row per segment: a global window over them is tiny.
    total = F.sum("customers").over(Window.partitionBy())
    return grouped.select(
        "segment_label",
        F.col("customers").cast("bigint").alias("customers"),
        F.round(100.0 * F.col("customers") / total, 1).alias("share_pct"),
    )


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Customers and total revenue per segment, largest revenue first."""
    return (
        segments.groupBy("segment_label")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.sum("monetary").cast("decimal(38,4)").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_first("segment_label"))
    )


def rfm_scatter(segments: DataFrame, weight_cap: int = 100) -> DataFrame:
    """Scatter points: recency, monetary, frequency, label and weight 2·min(frequency, cap)."""
    return segments.select(
        "customer_id",
        "recency_days",
        "monetary",
        "frequency",
        "segment_label",
        (2 * F.least(F.col("frequency"), F.lit(weight_cap))).cast("bigint").alias("weight"),
    )


def rfm_score_distribution(scores: DataFrame) -> DataFrame:
    """Customers and monetary per combined RFM score, with the share of all customers."""
    grouped = scores.groupBy("rfm_score").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary")
    )
    total = F.sum("customers").over(Window.partitionBy())
    return grouped.select(
        F.col("rfm_score").cast("int"),
        F.col("customers").cast("bigint"),
        F.col("monetary").cast("decimal(38,4)"),
        F.round(100.0 * F.col("customers") / total, 1).alias("share_pct"),
    )


def customer_detail(requests: DataFrame, customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Answer each detail request whose id matches a customer exactly; others give no row."""
    found = requests.select("request_id", "customer_id").join(
        spread(customers.select("customer_id", "country")), "customer_id"
    )
    detail = found.join(
        spread(segments.select("customer_id", "recency_days", "frequency", "monetary", "segment_label")),
        "customer_id",
        "left",
    )
    return detail.select(
        "request_id",
        "customer_id",
        "country",
        "recency_days",
        "frequency",
        "monetary",
        "segment_label",
    )


def country_segment_revenue(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers and revenue per (first-seen country, segment)."""
    joined = segments.join(spread(customers.select("customer_id", "country")), "customer_id")
    return joined.groupBy("country", "segment_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("monetary").cast("decimal(38,4)").alias("revenue"),
    )


def segment_monthly_revenue(wh: Warehouse, segments: DataFrame) -> DataFrame:
    """Monthly revenue and active customers per segment."""
    per_customer_month = wh.fact_sales_line.groupBy(
        "customer_key",
        year_of_key("date_key").alias("year"),
        month_of_key("date_key").alias("month"),
    ).agg(F.sum("line_revenue").alias("revenue"))
    ids = per_customer_month.join(
        wh.customers("customer_key", "customer_id"), "customer_key"
    )
    labelled = ids.join(spread(segments.select("customer_id", "segment_label")), "customer_id")
    return labelled.groupBy("segment_label", "year", "month").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
    )


"""Global positions and exact order statistics without a single-task sort.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves
every row into one task.  Here the order keys are cut into buckets at
bounds taken once from a small sample and written into the plan as
literals; rows are numbered inside their bucket by a window partitioned on
the bucket, and shifted by the sizes of the buckets before them.  Because
the bounds are literals, every evaluation of the plan buckets rows the
same way, so the numbering is stable across recomputation and lost tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_ROWS_PER_BUCKET = 2_000_000  # rows one task numbers at once
_SAMPLE_PER_BUCKET = 40  # sampled keys per bucket when choosing bounds
_MAX_BUCKETS = 512


def _bucket_of(key: Column, bounds: list, lo: int, hi: int) -> Column:
    """Number of bounds strictly below ``key``, by binary search over literal bounds."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key > bounds[mid], _bucket_of(key, bounds, mid + 1, hi)).otherwise(
        _bucket_of(key, bounds, lo, mid)
    )


def _literal(row: tuple, types: Sequence[DataType]) -> Column:
    # A bare decimal literal has a narrower type than its column and could not be compared.
    return F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(row, types))])


def with_positions(
    df: DataFrame,
    order_by: Sequence[str],
    out_col: str,
    num_buckets: int | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1..n following the non-null columns ``order_by`` ascending.

    ``order_by`` must be a total order (add a unique column to break ties),
    then the numbering is dense, gap-free and independent of partitioning.
    ``total_col``, when given, receives n on every row.  Two small actions
    run eagerly: a count and a sample of at most a few thousand keys.
    """
    order = list(order_by)
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)])
    n = df.count()
    buckets = num_buckets or min(_MAX_BUCKETS, max(1, -(-n // _ROWS_PER_BUCKET)))
    bounds: list = []
    if buckets > 1 and n > 0:
        fraction = min(1.0, buckets * _SAMPLE_PER_BUCKET / n)
        # Sorted by Spark itself, so the bounds follow Spark's ordering of every type.
        sample = [
            tuple(r)
            for r in df.select(*order).sample(fraction=fraction, seed=17).orderBy(*order).collect()
        ]
        if sample:
            step = len(sample) / buckets
            picked = []
            for i in range(1, buckets):
                candidate = sample[min(len(sample) - 1, int(step * i))]
                if not picked or picked[-1] != candidate:
                    picked.append(candidate)
            types = [df.schema[c].dataType for c in order]
            bounds = [_literal(b, types) for b in picked]
    if not bounds:
        # Everything fits one bucket (at most _ROWS_PER_BUCKET rows): number it directly.
        out = df.withColumn(out_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        if total_col:
            out = out.withColumn(total_col, F.lit(n).cast("bigint"))
        return out
    bucket = _bucket_of(key, bounds, 0, len(bounds))
    tagged = df.withColumn("_rank_bucket", bucket)
    sizes = tagged.groupBy("_rank_bucket").agg(F.count(F.lit(1)).alias("_rank_size"))
    # At most a few hundred rows, one per bucket: a global window here is tiny.
    offsets = sizes.select(
        "_rank_bucket",
        (F.sum("_rank_size").over(Window.orderBy("_rank_bucket")) - F.col("_rank_size")).alias(
            "_rank_offset"
        ),
    )
    local = F.row_number().over(Window.partitionBy("_rank_bucket").orderBy(*order))
    out = (
        tagged.withColumn("_rank_local", local)
        .join(F.broadcast(offsets), "_rank_bucket")
        .withColumn(out_col, (F.col("_rank_offset") + F.col("_rank_local")).cast("bigint"))
    )
    if total_col:
        out = out.withColumn(total_col, F.lit(n).cast("bigint"))
    return out.drop("_rank_bucket", "_rank_offset", "_rank_local")


def _quartiles(value: str) -> tuple[Column, list[Column]]:
    """The rows to keep and the aggregates over them that give the quartile edges.

    Expects 1-based positions in ``_pos`` and the number of values in ``_n``.
    """
    pos, wanted, edges = F.col("_pos") - 1, F.lit(False), []
    for j in (1, 2, 3):
        p = F.lit(j) * (F.col("_n") - 1) / 4.0
        lo, hi = F.floor(p), F.ceil(p)
        wanted = wanted | (pos == lo) | (pos == hi)
        v_lo = F.max(F.when(pos == lo, F.col(value).cast("double")))
        v_hi = F.max(F.when(pos == hi, F.col(value).cast("double")))
        edges.append(v_lo + (v_hi - v_lo) * F.max(p - lo))
    return wanted, edges


def quartile_edges(df: DataFrame, value: str, tie_break: str) -> list[float | None]:
    """Exact linearly interpolated quartile edges [q1, q2, q3] of ``value``.

    Edge j sits at 0-based position j(n-1)/4 of the ascending values; the two
    neighbouring order statistics are found by global position and blended
    in double precision.  Only those (at most six) values reach the driver.
    """
    ranked = with_positions(df.select(value, tie_break), [value, tie_break], "_pos", total_col="_n")
    wanted, edges = _quartiles(value)
    row = ranked.where(wanted).agg(*[e.alias(f"q{j}") for j, e in enumerate(edges, 1)]).first()
    return [row["q1"], row["q2"], row["q3"]]


def with_group_positions(
    df: DataFrame, group: str, order_by: Sequence[str], out_col: str, total_col: str
) -> DataFrame:
    """Number the rows of every group 1..n by ``order_by``, with n in ``total_col``.

    For few groups of any size, such as months: rows get global positions with
    the group first, so a large group spreads over many tasks.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias(total_col))
    before = F.sum(total_col).over(Window.orderBy(group)) - F.col(total_col)
    placed = with_positions(df, [group, *order_by], out_col)
    return (
        placed.join(sizes.withColumn("_before", before), group)
        .withColumn(out_col, F.col(out_col) - F.col("_before"))
        .drop("_before")
    )


def group_quartile_edges(df: DataFrame, group: str, value: str, tie_break: str, prefix: str) -> DataFrame:
    """Exact quartile edges of ``value`` in every group: one row with ``prefix``1 to ``prefix``3 each."""
    ranked = with_group_positions(df.select(group, value, tie_break), group, [value, tie_break], "_pos", "_n")
    wanted, edges = _quartiles(value)
    return ranked.where(wanted).groupBy(group).agg(*[e.alias(f"{prefix}{j}") for j, e in enumerate(edges, 1)])


def bin_by_edges(value: Column, edges: Sequence[float | None]) -> Column:
    """1 + the number of edges strictly below ``value`` (right-closed bins)."""
    v = value.cast("double")
    out = F.lit(1)
    for e in edges:
        if e is not None:
            out = out + F.when(v > F.lit(float(e)), 1).otherwise(0)
    return out.cast("int")

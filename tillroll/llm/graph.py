"""Connected components, and splitting large groups into bounded blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node in ``edges`` (columns ``a`` and ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Minimums
    are combined before the shuffle and stored before they are joined, so a node
    with very many edges can be split.  Returns ``node`` and ``component``;
    nodes without an edge to another node are left out.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        for larger in (True, False):
            both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
            least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
            moved = both.where("b > a" if larger else "b < a").join(least, "a")
            steps = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
            if not larger:
                steps = steps.unionAll(least.select("a", F.col("least").alias("b")))
            edges = stored(
                steps.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
            )
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    named = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.unionAll(edges.select("b", "b").distinct().toDF("node", "component"))


def in_bounded_blocks(rows: DataFrame, group: str, member: str, most: int) -> DataFrame:
    """Repeat rows so that every pair of a group's members meets in one block.

    A group of more than ``most`` rows is cut into chunks by hash of ``member``;
    a block holds two chunks (``_i`` < ``_j``) or one (``_i`` = ``_j``).  Adds
    ``_chunk``, ``_i`` and ``_j``; group by ``group``, ``_i`` and ``_j``.
    """
    large = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
    large = stored(large.withColumnRenamed(group, "_g"), "large-groups")
    chunks = F.coalesce(F.ceil(F.col("_n") / most), F.lit(1)).cast("int")
    chunk, other = F.col("_chunk"), F.col("_other")
    return (
        rows.join(large, F.col(group) == F.col("_g"), "left")
        .withColumn("_chunk", F.pmod(F.xxhash64(F.lit(7), member), chunks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .withColumn("_i", F.least(chunk, other))
        .withColumn("_j", F.greatest(chunk, other))
        .drop("_g", "_n", "_other")
    )


class Groups:
    """Disjoint sets over 0..n-1 within one task."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)

    def roots(self) -> np.ndarray:
        return np.array([self.find(x) for x in range(len(self.parent))], dtype=np.int64)

"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the space again and again along random directions.  Vectors
near a split go to both sides, so close pairs rarely part, and several trees
make up for each other.  Pairs are compared exactly within leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import Groups, connected_components, in_bounded_blocks
from tillroll.llm.storage import stored

_MARGIN = 0.12  # vectors this close to a split, in projected unit vectors, go to both sides


def _grow(points: np.ndarray, leaf_rows: float, rng: np.random.Generator, leaves: list) -> tuple:
    """A tree node: (direction, split, left, right), or (leaf number,)."""
    if len(points) > leaf_rows:
        for _ in range(4):
            direction = rng.standard_normal(points.shape[1])
            at = np.sort(points @ direction)
            # Split where fewest vectors lie, within the middle of the range.
            splits = np.quantile(at, np.linspace(0.25, 0.75, 41))
            near = np.searchsorted(at, splits + _MARGIN) - np.searchsorted(at, splits - _MARGIN)
            split = splits[near.argmin()]
            if near.min() < 0.3 * len(points):
                side = points @ direction
                return (
                    direction,
                    split,
                    _grow(points[side <= split + _MARGIN], leaf_rows, rng, leaves),
                    _grow(points[side >= split - _MARGIN], leaf_rows, rng, leaves),
                )
    leaves.append(None)
    return (len(leaves) - 1,)


def _leaves_of(node: tuple, vectors: np.ndarray, rows: np.ndarray, out: list[list[int]]) -> None:
    if len(node) == 1:
        for r in rows:
            out[r].append(node[0])
    elif len(rows):
        direction, split, left, right = node
        side = vectors[rows] @ direction
        _leaves_of(left, vectors, rows[side <= split + _MARGIN], out)
        _leaves_of(right, vectors, rows[side >= split - _MARGIN], out)


def link_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    trees: int = 5,
    leaf_rows: int = 400,
    sample_rows: int = 20_000,
    block_rows: int = 2_000,
) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and name their groups.

    ``vectors`` has ``vec_id`` and ``embedding`` (all of one length).  Returns one
    row per distinct non-null ``vec_id``: ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (the id is its group's smallest).  If an id is repeated with different
    vectors, the largest in array order counts.  Null and zero vectors and those
    with null or non-finite parts link with nothing.

    Splits are fitted on at most ``sample_rows`` vectors; every vector is put
    into the trees.  Leaves above ``block_rows`` are compared in blocks.
    """
    ids = stored(
        vectors.where("vec_id is not null").groupBy("vec_id").agg(F.max("embedding").alias("embedding")), "vectors"
    )
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    usable = (
        ids.select("vec_id", numbers.alias("v"))
        .withColumn("norm", F.sqrt(norm))
        .where("norm > 0 and norm < double('infinity')")
        .select("vec_id", F.transform("v", lambda x: x / F.col("norm")).alias("v"))
    )
    total = usable.count()
    share = min(1.0, 0.9 * sample_rows / max(total, 1))
    sample = np.array([r["v"] for r in usable.sample(share, seed=5).select("v").limit(sample_rows).collect()])
    rng, leaves = np.random.default_rng(11), []
    in_sample = max(20.0, leaf_rows * len(sample) / max(total, 1))
    forest = [_grow(sample, in_sample, rng, leaves) for _ in range(trees)] if len(sample) else [(0,)]
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                v, homes = np.stack(batch["v"].to_numpy()), [[] for _ in range(len(batch))]
                for tree in shared.value:
                    _leaves_of(tree, v, np.arange(len(batch)), homes)
                yield batch.assign(homes=homes)

    placed = usable.mapInPandas(place, "vec_id bigint, v array<double>, homes array<int>")
    members = stored(placed, "placed").withColumn("leaf", F.explode("homes"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        v, n = np.stack(block["v"].to_numpy()), len(block)
        leaf, chunk = block["leaf"].iloc[0], block["_chunk"].to_numpy()
        groups, depth = Groups(n), block["homes"].map(len).max()
        # Rows of leaf numbers, padded with numbers that no other row has.
        homes = np.array([[*h, *[-1 - i] * (depth - len(h))] for i, h in enumerate(block["homes"])])
        links = np.zeros(n, np.int64)
        across = block["_i"].iloc[0] != block["_j"].iloc[0]
        for start in range(0, n, 500):
            a, b = np.nonzero(v[start : start + 500] @ v.T >= min_cosine)
            a += start
            wanted = (a < b) & ((chunk[a] != chunk[b]) | (not across))
            a, b = a[wanted], b[wanted]
            # A pair that shares several leaves counts in the first one only.
            earlier = np.zeros(len(a), bool)
            for i in range(depth):
                for j in range(depth):
                    earlier |= (homes[a, i] == homes[b, j]) & (homes[a, i] < leaf)
            a, b = a[~earlier], b[~earlier]
            links += np.bincount(a, minlength=n) + np.bincount(b, minlength=n)
            for x, y in zip(a.tolist(), b.tolist()):
                groups.join(x, y)
        ids = block["vec_id"].to_numpy()
        out = pd.DataFrame({"vec_id": ids, "links": links, "root": ids[groups.roots()]})
        return out[out["links"] > 0]

    found = stored(
        in_bounded_blocks(members, "leaf", "vec_id", block_rows)
        .groupBy("leaf", "_i", "_j")
        .applyInPandas(compare, "vec_id bigint, links bigint, root bigint"),
        "vector-links",
    )
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (
        ids.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )

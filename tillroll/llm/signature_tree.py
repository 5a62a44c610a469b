"""Join documents whose shingle sets are similar, with trees of token bitmaps.

Documents with equal sets are one entry.  Entries that agree on any of many
groups of min-hashes share a block.  In a block every shingle has a bit; a
tree over the entries keeps, per node, the OR of their bitmaps and the range
of their sizes.  Two nodes are visited together only while the bits they
share allow a large enough overlap and their entries aren't all linked yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.graph import Groups, connected_components, in_bounded_blocks
from tillroll.llm.shingles import shingle_set
from tillroll.llm.storage import stored

# With 48 groups of 4 min-hashes two sets at similarity 0.75 miss each other's
# blocks once in 80 million pairs, and more similar ones far more rarely.
_BANDS, _PER_BAND = 48, 4
_MULTIPLIERS = np.random.default_rng(3).integers(1, 1 << 62, _BANDS * _PER_BAND).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LEAF = 16

_ENTRY = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("entry", T.LongType()),
        T.StructField("bands", T.ArrayType(T.IntegerType())),
    ]
)


def _bands(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at : at + 2048, None] * _MULTIPLIERS
        np.minimum(least, part.min(axis=0), out=least)
    grouped = least.reshape(_BANDS, _PER_BAND)
    mixed = grouped[:, 0]
    for i in range(1, _PER_BAND):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + grouped[:, i]
    return (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)


@F.arrow_udf(_ENTRY)
def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size of a text's shingle set, a hash of the whole set, and its block keys."""
    for batch in texts:
        sizes, entries, bands = [], [], []
        for text in batch:
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            mixed = (shingles ^ (shingles >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
            entries.append(int(mixed.sum(dtype=np.uint64).view(np.int64)))
            bands.append(_bands(shingles) if len(shingles) else np.empty(0, np.int32))
        ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
        flat = np.concatenate(bands) if bands else np.empty(0, np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int32()))
        yield pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(entries, pa.int64()), lists], ["n", "entry", "bands"]
        )


class _Node:
    """Entries ``low`` to ``high`` of a block: their bits, sizes and halves."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, low: int, high: int):
        self.low, self.high = low, high
        self.bits = np.bitwise_or.reduce(bits[low:high], axis=0)
        self.least, self.most = int(sizes[low:high].min()), int(sizes[low:high].max())
        self.halves: tuple[_Node, ...] = ()
        if high - low > _LEAF:
            middle = (low + high) // 2
            self.halves = (_Node(bits, sizes, low, middle), _Node(bits, sizes, middle, high))
        self.linked = high - low == 1

    def group(self, groups: Groups) -> int | None:
        """The one group of all entries, or None while they are in several."""
        first = groups.find(self.low)
        if not self.linked:
            self.linked = all(groups.find(i) == first for i in range(self.low + 1, self.high))
        return first if self.linked else None


def link_sets(sets: list[np.ndarray], percent: int = 75) -> Groups:
    """Join all sets whose intersection is at least ``percent`` of their union."""
    groups = Groups(len(sets))
    sizes = np.array([len(s) for s in sets])
    tokens, numbers, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A token of one set alone is in no overlap and needs no bit.
    places = np.cumsum(uses > 1) - 1
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = uses[numbers] > 1
    rows, at = rows[shared], places[numbers[shared]]
    bits = np.zeros((len(sets), int(places[-1]) // 64 + 1 if len(places) else 1), np.uint64)
    np.bitwise_or.at(bits, (rows, at // 64), np.uint64(1) << (at % 64).astype(np.uint64))

    def enough(overlap, size):  # overlap / (size - overlap) >= percent / 100, size being the sum of both
        return (100 + percent) * overlap >= percent * size

    todo = [(root := _Node(bits, sizes, 0, len(sets)), root)]
    while todo:
        a, b = todo.pop()
        if a.group(groups) is not None and a.group(groups) == b.group(groups):
            continue
        if a is not b:
            overlap = min(int(np.bitwise_count(a.bits & b.bits).sum()), a.most, b.most)
            if not enough(overlap, a.least + b.least):
                continue
        if not a.halves and not b.halves:
            for x in range(a.low, a.high):
                start = max(b.low, x + 1) if a is b else b.low
                overlaps = np.bitwise_count(bits[start : b.high] & bits[x]).sum(axis=1, dtype=np.int64)
                for y in np.flatnonzero(enough(overlaps, sizes[start : b.high] + sizes[x])):
                    groups.join(x, start + int(y))
        elif a is b:
            todo += [(a.halves[0], a.halves[1]), (a.halves[1], a.halves[1]), (a.halves[0], a.halves[0])]
        elif a.halves and (not b.halves or a.high - a.low >= b.high - b.low):
            todo += [(half, b) for half in a.halves]
        else:
            todo += [(a, half) for half in b.halves]
    return groups


def join_similar(docs: DataFrame, text: str = "text", percent: int = 75, block_rows: int = 1000) -> DataFrame:
    """Group documents by similarity of their shingle sets.

    ``docs`` has ``doc_id`` and the text column.  Two documents link when their
    common shingles are at least ``percent`` of all their shingles.  Returns one
    row per input row: ``doc_id``, ``text_hash`` (xxhash64 of the text, null as
    empty), ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable
    by links.  Documents without words link with nothing, nor do null ids name
    a group unless all its ids are null.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    described = stored(
        docs.select("doc_id", F.xxhash64(content).alias("text_hash"), describe(F.col(text)).alias("d")).select(
            "doc_id", "text_hash", "d.*"
        ),
        "shingle-sets",
    )
    entries = (
        described.where("n > 0")
        .groupBy("entry")
        .agg(F.min_by("bands", "text_hash").alias("bands"), F.min("text_hash").alias("text_hash"))
    )
    keys = stored(entries, "entries").select("entry", "text_hash", F.posexplode("bands").alias("band", "key"))
    block = F.xxhash64("band", "key").alias("block")
    # Blocks with the same members are needed once; sums of hashes tell them apart.
    members = keys.select("entry", "text_hash", block)
    chosen = (
        members.groupBy("block")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("entry")).alias("x"), F.bit_xor(F.xxhash64("entry", F.lit(1))).alias("y"))
        .where("n > 1")
        .groupBy("n", "x", "y")
        .agg(F.min("block").alias("block"))
        .select("block")
    )
    members = stored(members.join(stored(chosen, "blocks").hint("merge"), "block"), "block-members")
    wanted = stored(members.select("text_hash").distinct().withColumnRenamed("text_hash", "_hash"), "wanted")

    @F.arrow_udf("binary")
    def shingle_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py()).tobytes() for t in texts], pa.binary())

    sets = (
        docs.select(content.alias("content"), F.xxhash64(content).alias("text_hash"))
        .join(wanted.hint("merge"), F.col("text_hash") == F.col("_hash"), "left_semi")
        .dropDuplicates(["text_hash"])
        .select("text_hash", shingle_bytes(F.col("content")).alias("shingles"))
    )
    blocks = in_bounded_blocks(members, "block", "entry", block_rows).join(stored(sets, "sets"), "text_hash")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("entry")
        groups = link_sets([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        ids = rows["entry"].to_numpy()
        out = pd.DataFrame({"a": ids, "b": ids[groups.roots()]})
        return out[out["a"] != out["b"]]

    edges = blocks.groupBy("block", "_i", "_j").applyInPandas(link, "a bigint, b bigint")
    linked = stored(connected_components(edges), "linked-entries")
    grouped = described.join(linked, F.col("entry") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "entry")
    )
    names = grouped.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("_least"))
    names = stored(names.withColumnRenamed("component", "_component"), "component-names")
    return grouped.join(names, (F.col("component") == F.col("_component")) & (F.col("n") > 0), "left").select(
        "doc_id",
        "text_hash",
        F.col("n").alias("n_shingles"),
        F.coalesce("_least", "doc_id").alias("component_id"),
    )

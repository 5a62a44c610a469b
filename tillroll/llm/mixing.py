"""Interleave document sources so that every prefix keeps the target shares.

Each source's documents are cut into blocks.  Block j (from 1) of a source
with share w may not come before slot floor((j-1)/w) and must come before
slot ceil(j/w).  Taking, slot by slot, the released block with the earliest
deadline meets every deadline, so at any point a source is less than one
block away from its share.

The order is worked out in periods, side by side.  How many blocks of each
source come before a period follows from the exact shares alone: the whole
blocks due by then, and one more for those with the largest remainders.  So
rounding never adds up, however long the mix.  No document is dropped or
repeated: when a source runs out, the others go on in proportion to their
targets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROWS_PER_GROUP = 256  # rows one window partition numbers
_GROUPS_PER_SPAN = 1024

_LEAST_SHARE = 1e-4  # of a source in the mix; rarer ones come this often
_NEAR = 1e-6  # what counts as a whole number of blocks or slots

_STRETCH = (
    "first_slot bigint, slots bigint, period bigint, nos array<int>, shares array<double>, "
    "firsts array<bigint>, ends array<bigint>"
)


def _numbered(docs: DataFrame, sources: DataFrame, places: DataFrame, block_rows: int) -> DataFrame:
    """Number the rows of each source in a fixed shuffled order and give each the place of its block.

    A source of any size is spread over small groups by hash; group sizes are
    summed in two steps, so no task sees a whole source.  ``places`` has a row
    per block; a group's few blocks travel with its offset.
    """
    mix = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    rows = (
        docs.withColumn("_mix", mix)
        .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_group", F.pmod("_mix", F.ceil(F.col("_rows") / _ROWS_PER_GROUP)))
    )
    sizes = rows.groupBy("_no", "_group").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.withColumn("_span", F.floor(F.col("_group") / _GROUPS_PER_SPAN))
    spans = sizes.groupBy("_no", "_span").agg(F.sum("_size").alias("_in_span"))
    in_order = Window.partitionBy("_no").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_no", "_span", F.sum("_in_span").over(in_order).alias("_spans_before"))
    in_span = (
        Window.partitionBy("_no", "_span").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sizes.withColumn("_groups_before", F.sum("_size").over(in_span))
        .join(spans, ["_no", "_span"])
        .select(
            "_no",
            "_group",
            "_size",
            (F.coalesce("_groups_before", F.lit(0)) + F.coalesce("_spans_before", F.lit(0))).alias("_before"),
        )
    )
    first, last = (F.floor(n / block_rows) for n in (F.col("_before"), F.col("_before") + F.col("_size") - 1))
    offsets = (
        offsets.select("_no", "_group", "_before", F.explode(F.sequence(first, last)).alias("block"))
        .join(places, ["_no", "block"])
        .groupBy("_no", "_group", "_before")
        .agg(F.sort_array(F.collect_list(F.struct("block", "release", "deadline", "slot"))).alias("_places"))
    )
    place = F.row_number().over(Window.partitionBy("_no", "_group").orderBy("_mix"))
    row = F.col("_before") + F.col("_place") - 1
    nth = F.floor(row / block_rows) - first
    return (
        rows.withColumn("_place", place)
        .join(offsets, ["_no", "_group"])
        .withColumn("_at", F.element_at("_places", nth.cast("int") + 1))
        .withColumn("place_in_block", (row % block_rows).cast("int"))
        .select(*docs.columns, "_at.*", "place_in_block")
    )


def _blocks_at_end(slots: int, shares: list[float], left: list[int]) -> list[int]:
    """Blocks of each source in a stretch of so many slots, at most those left."""
    exact = [share * slots for share in shares]
    counts = [min(n, math.floor(x + _NEAR)) for x, n in zip(exact, left)]
    behind = [i for i, n in enumerate(left) if counts[i] < n]
    behind.sort(key=lambda i: (counts[i] - exact[i], i))
    for i in behind[: max(0, slots - sum(counts))]:
        counts[i] += 1
    return counts


def _stretches(blocks: dict[int, int], weights: dict[int, float], period: int) -> list[tuple]:
    """Stretches of equal shares, each ending when a source runs out; at most one for each source."""
    left, slot, found = dict(blocks), 0, []
    while left := {i: n for i, n in left.items() if n}:
        total = sum(weights[i] for i in left)
        shares = [max(weights[i] / total, _LEAST_SHARE) for i in left]
        shares = [share / sum(shares) for share in shares]
        slots = math.ceil(min(n / share for n, share in zip(left.values(), shares)) - _NEAR)
        ends = _blocks_at_end(slots, shares, list(left.values()))
        # Within a period every source has a block due.
        least = max(period, math.ceil(1 / min(shares)))
        found.append((slot, slots, least, list(left), shares, [blocks[i] - n for i, n in left.items()], ends))
        slot += sum(ends)
        left = {i: n - taken for (i, n), taken in zip(left.items(), ends)}
    return found


def _release(n: Column, share: Column) -> Column:
    return F.floor(n / share + _NEAR)


def _deadline(n: Column, share: Column) -> Column:
    return F.ceil((n + 1) / share - _NEAR)


def _blocks_before(slot: Column) -> Column:
    """Blocks of each source before a period's first slot, by largest remainder."""
    whole = F.transform("shares", lambda share: F.floor(share * slot + _NEAR))
    remainders = F.transform(
        "shares", lambda share, i: F.struct(F.floor(share * slot + _NEAR) - share * slot, i.alias("at"))
    )
    missing = slot - F.aggregate(whole, F.lit(0).cast("bigint"), lambda n, x: n + x)
    ahead = F.transform(F.slice(F.sort_array(remainders), 1, missing.cast("int")), lambda r: r["at"])
    return F.transform(whole, lambda n, i: n + F.when(F.array_contains(ahead, i), 1).otherwise(0))


def _earliest_deadline_first() -> Column:
    """The source position and block number taken in each slot of a period."""

    def take(state: Column, slot: Column) -> Column:
        def next_block(share: Column, i: Column) -> Column:
            n = state["done"][i]
            waits = (_release(n, share) > slot).alias("waits")
            return F.when(n < F.col("until")[i], F.struct(waits, _deadline(n, share).alias("deadline"), i.alias("at")))

        # Released blocks come first; (deadline, position) orders them.
        at = F.array_min(F.transform("shares", next_block))["at"]
        return F.struct(
            F.transform(state["done"], lambda n, i: n + F.when(i == at, 1).otherwise(0)).alias("done"),
            F.concat(state["taken"], F.array(F.struct(at.alias("at"), state["done"][at].alias("n")))).alias("taken"),
        )

    start = F.struct(F.col("done"), F.expr("cast(array() as array<struct<at: int, n: bigint>>)").alias("taken"))
    return F.aggregate(F.sequence("from", F.col("to") - 1), start, take, lambda s: s["taken"])


def _block_places(stretches: DataFrame) -> DataFrame:
    """Slot, release and deadline of every block (``_no``, ``block``); periods are worked out side by side."""
    periods = F.greatest(F.lit(1), F.floor(F.col("slots") / F.col("period")))
    tasks = int(stretches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = F.aggregate("ends", F.lit(0).cast("bigint"), lambda n, x: n + x)
    last = F.col("k") == periods - 1
    share, n = F.col("shares")[F.col("taken.at")], F.col("taken.n")
    return (
        stretches.withColumn("k", F.explode(F.sequence(F.lit(0).cast("bigint"), periods - 1)))
        .repartition(tasks, "first_slot", "k")
        .withColumn("from", F.col("k") * F.col("period"))
        .withColumn("to", F.when(last, total).otherwise(F.col("from") + F.col("period")))
        .withColumn("done", _blocks_before(F.col("from")))
        .withColumn("until", F.when(last, F.col("ends")).otherwise(_blocks_before(F.col("to"))))
        .select("*", F.posexplode(_earliest_deadline_first()).alias("nth", "taken"))
        .select(
            F.col("nos")[F.col("taken.at")].alias("_no"),
            (F.col("firsts")[F.col("taken.at")] + n).alias("block"),
            (F.col("first_slot") + _release(n, share)).alias("release"),
            (F.col("first_slot") + _deadline(n, share)).alias("deadline"),
            (F.col("first_slot") + F.col("from") + F.col("nth")).alias("slot"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    flatten: float = 0.5,
    block_rows: int = 16,
    period: int = 1000,
) -> DataFrame:
    """Give every document its place in the mix.

    ``docs`` has ``source``; null is a source of its own.  ``weights`` names the
    target share of each source (any positive scale; sources it leaves out
    share the smallest weight named).  Without it a source's target grows with
    its number of documents to the power ``flatten``: 1 keeps the shares as
    they are, 0 makes them equal.  A source's share is at least 1/10,000 while
    it lasts.  ``period`` is the least number of slots worked out in one go.

    Adds ``block`` (from 0, within the source), ``release`` and ``deadline``
    (slots between which the block must come), ``slot`` (its place in the mix)
    and ``place_in_block``.  Columns of ``docs`` with these names are replaced.
    Every row is kept, repeated rows too.  One row per source comes to the
    driver; sources are expected in the hundreds.
    """
    spark = docs.sparkSession
    docs = docs.drop("block", "release", "deadline", "slot", "place_in_block")
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()
    counts.sort(key=lambda r: (r["source"] is None, r["source"]))
    named = dict(weights) if weights else {r["source"]: r["n"] ** flatten for r in counts}
    least = min(named.values(), default=1.0)
    shares = {i: float(named.get(r["source"], least)) for i, r in enumerate(counts)}
    blocks = {i: -(-r["n"] // block_rows) for i, r in enumerate(counts)}
    places = _block_places(spark.createDataFrame(_stretches(blocks, shares, period), _STRETCH))
    sources = spark.createDataFrame(
        [(i, r["source"], r["n"]) for i, r in enumerate(counts)],
        f"_no int, _source {docs.schema['source'].dataType.simpleString()}, _rows bigint",
    )
    return _numbered(docs, sources, places, block_rows)


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """Sort documents by their place in the mix; written files follow that order."""
    return mixed.orderBy("slot", "place_in_block")

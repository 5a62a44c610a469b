"""Remove long byte strings that occur more than once in a corpus.

Every window of 200 bytes is filed under the least hash of the 32-byte
strings in it.  Equal windows share that value wherever they stand, so a
window needs comparing only with those filed under the same one, and
values that occur once rule out most of a corpus before any text moves.
Neighbouring windows mostly share their value too and form one piece.

A piece that occurs twice is repeated as a whole.  Of all equal pieces one is
kept for the comparison with different pieces of its value: runs of pieces hash
and sort their windows, all runs are cut at the same bounds, and the parts
between two bounds are merged in one task.  However many texts share a passage,
its windows reach that task once a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

_SHORT = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _hashes(data: bytes, length: int) -> np.ndarray:
    """A 64-bit hash of every substring of ``length`` (at least 8) bytes, by doubling."""
    x = np.frombuffer(data, np.uint8).astype(np.uint64)
    for size in (1, 2, 4):
        x = x[:-size] | (x[size:] << np.uint64(8 * size))
    size = 8
    while size < length:
        step = min(size, length - size)
        x = (x[:-step] * _ODD) ^ (x[step:] + (x[step:] >> np.uint64(31)))
        x = x * np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
        size += step
    return x


def filed_under(data: bytes, length: int) -> np.ndarray:
    """Value of each piece of a text; values whose short string occurs again in the text come twice."""
    values, _, _, again = pieces(data, length)
    return np.concatenate([values, values[again]])


def pieces(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Value, first and last window of each run of windows filed under one value, and whether its short string recurs."""
    if len(data) < length:
        none = np.empty(0, np.int64)
        return none, none, none, np.empty(0, bool)
    short = _hashes(data, _SHORT)
    least, size, width = short, 1, length - _SHORT + 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    values, short = least[first], np.sort(short)
    again = np.isin(values, short[1:][short[1:] == short[:-1]])
    return values.view(np.int64), first, np.append(first[1:], len(least)) - 1, again


class Windows:
    """All windows of some pieces, as sorted distinct hashes and the places they stand at."""

    def __init__(self, bodies: list[bytes], length: int):
        self.length, sizes = length, np.array([len(b) for b in bodies])
        self.offsets = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(bodies)), sizes)
        self.places = np.flatnonzero(owner[: len(owner) - length + 1] == owner[length - 1 :])
        self.owners = owner[self.places]
        hashes = _hashes(b"".join(bodies), length)[self.places]
        self.hashes, self.numbers, self.uses = np.unique(hashes, return_inverse=True, return_counts=True)

    def parts(self, ranges: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """The hashes cut at the bounds of ``ranges`` equal ranges: numbers of those not empty, and their hashes."""
        of_hash = ((self.hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        numbers, first = np.unique(of_hash, return_index=True)
        return numbers.astype(np.int64), np.split(self.hashes, first[1:])

    def stretches(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece, start and end of each run of bytes under windows whose hash is marked in ``repeated``."""
        hit = repeated[self.numbers]
        places, owners = self.places[hit], self.owners[hit]
        if not len(places):
            return places, places, places
        new = np.flatnonzero((np.diff(places) > self.length) | (np.diff(owners) > 0)) + 1
        first, last = np.append(0, new), np.append(new, len(places)) - 1
        piece = owners[first]
        return piece, places[first] - self.offsets[piece], places[last] + self.length - self.offsets[piece]


def _compare_pieces(bodies: DataFrame, n_bytes: int, length: int, run_bytes: int) -> DataFrame:
    """Stretches (``text_hash``, ``start``, ``end``) of ``bodies`` under windows that occur twice in them."""
    ranges = 1 + n_bytes // run_bytes
    run = F.pmod(F.xxhash64("text_hash", "start"), F.lit(ranges))
    bodies = stored(bodies.withColumn("run", run), "compared-pieces")

    def cut_run(group: pd.DataFrame) -> pd.DataFrame:
        numbers, hashes = Windows(group["body"].tolist(), length).parts(ranges)
        return pd.DataFrame({"part": numbers, "run": group["run"].iloc[0], "hashes": [h.tobytes() for h in hashes]})

    def merge_part(group: pd.DataFrame) -> pd.DataFrame:
        runs = [np.frombuffer(h, np.uint64) for h in group["hashes"]]
        _, numbers, uses = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
        marks = np.split(uses[numbers] > 1, np.cumsum([len(r) for r in runs])[:-1])
        return pd.DataFrame({"part": group["part"], "run": group["run"], "marks": [np.packbits(m).tobytes() for m in marks]})

    def mark_run(group: pd.DataFrame, merged: pd.DataFrame) -> pd.DataFrame:
        windows = Windows(group["body"].tolist(), length)
        marks = dict(zip(merged["part"], merged["marks"]))
        elsewhere = [
            np.unpackbits(np.frombuffer(marks[number], np.uint8), count=len(hashes)).astype(bool)
            for number, hashes in zip(*windows.parts(ranges))
        ]
        piece, start, end = windows.stretches(np.concatenate(elsewhere) | (windows.uses > 1))
        at = group["start"].to_numpy()[piece]
        return pd.DataFrame({"text_hash": group["text_hash"].to_numpy()[piece], "start": at + start, "end": at + end})

    merged = (
        bodies.groupBy("run")
        .applyInPandas(cut_run, "part bigint, run bigint, hashes binary")
        .groupBy("part")
        .applyInPandas(merge_part, "part bigint, run bigint, marks binary")
    )
    return (
        bodies.groupBy("run")
        .cogroup(stored(merged, "merged-windows").groupBy("run"))
        .applyInPandas(mark_run, "text_hash bigint, start bigint, end bigint")
    )


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 200, run_bytes: int = 4_000_000) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts elsewhere.

    Strings are judged on the input, the same document included, and may
    overlap; they never cross documents.  Null text counts as empty.  Adds
    ``removed`` (array of start and end, in UTF-8 bytes) and ``kept`` (the other
    bytes), replacing columns with these names.  Texts with exact copies are
    removed whole, so only one of them is compared with the rest.  A task
    compares about ``run_bytes`` windows at a time.
    """
    content = F.coalesce(F.col(text), F.lit(""))

    @F.arrow_udf("array<bigint>")
    def values_of(texts: pa.Array) -> pa.Array:
        return pa.array([filed_under(t.as_py().encode(), length) for t in texts], pa.list_(pa.int64()))

    named = docs.select(F.xxhash64(content).alias("text_hash"), content.alias("content"))
    seen = stored(named.select("text_hash", values_of("content").alias("values")), "piece-values")
    seen = stored(
        seen.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"), F.first("values").alias("values")), "texts"
    )
    values = seen.select("text_hash", F.explode("values").alias("value"))
    shared = stored(values.groupBy("value").count().where("count > 1").select("value"), "shared-values")
    wanted = stored(
        values.join(shared.hint("merge"), "value").groupBy("text_hash").agg(F.collect_set("value").alias("wanted")),
        "wanted-values",
    )

    def name_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, names = [], []
            for body, wanted_values in zip(batch["content"], batch["wanted"]):
                data = body.encode()
                value, first, last, again = pieces(data, length)
                at = np.isin(value, wanted_values)
                found.append((first[at], last[at] + length, value[at], again[at]))
                names += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(found[-1][0].tolist(), found[-1][1].tolist())]
            if names:
                start, end, value, again = (np.concatenate(column) for column in zip(*found))
                yield pd.DataFrame(
                    {
                        "text_hash": np.repeat(batch["text_hash"].to_numpy(), [len(f[0]) for f in found]),
                        "start": start,
                        "end": end,
                        "value": value,
                        "piece": np.array(names, np.uint64).view(np.int64),
                        "again": again,
                    }
                )

    named_pieces = stored(
        named.join(wanted.hint("merge"), "text_hash")
        .select("text_hash", "content", "wanted")
        .mapInPandas(name_pieces, "text_hash bigint, start bigint, end bigint, value bigint, piece bigint, again boolean")
        .dropDuplicates(["text_hash", "start"]),
        "named-pieces",
    )
    kinds = stored(
        named_pieces.groupBy("value", "piece").agg(
            F.count(F.lit(1)).alias("places"),
            F.min(F.struct("text_hash", "start", "end")).alias("one"),
            F.max("again").alias("again"),
        ),
        "kinds-of-pieces",
    )
    whole = named_pieces.join(kinds.where("places > 1").select("value", "piece").hint("merge"), ["value", "piece"])
    mixed = kinds.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again")).where("n > 1 or again")
    compared = stored(
        kinds.select("value", "one.*")
        .join(mixed.select("value").hint("merge"), "value")
        .groupBy("text_hash")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans")),
        "pieces-to-compare",
    )
    n_bytes = compared.agg(F.sum(F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]))).first()[0]

    def cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = []
            for name, body, spans in zip(batch["text_hash"], batch["content"], batch["spans"]):
                data = body.encode()
                cut += [(name, s["start"], data[s["start"] : s["end"]]) for s in spans]
            yield pd.DataFrame(cut, columns=["text_hash", "start", "body"])

    bodies = (
        named.join(compared.hint("merge"), "text_hash")
        .select("text_hash", "content", "spans")
        .mapInPandas(cut_pieces, "text_hash bigint, start bigint, body binary")
        .dropDuplicates(["text_hash", "start"])
    )
    found = whole.select("text_hash", "start", "end").unionByName(_compare_pieces(bodies, n_bytes or 0, length, run_bytes))
    cut = found.groupBy("text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_found"))
    copied = seen.where("copies > 1").select(F.col("text_hash").alias("_copied"))
    marks = cut.join(copied, F.col("text_hash") == F.col("_copied"), "full").select(
        F.coalesce("text_hash", "_copied").alias("_hash"), F.col("_copied").isNotNull().alias("_whole"), "_found"
    )

    @F.arrow_udf("struct<removed: array<struct<start: bigint, end: bigint>>, kept: binary>")
    def cut_out(texts: pa.Array, whole: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for body, copy, spans in zip(texts.to_pylist(), whole.to_pylist(), found.to_pylist()):
            data, runs, kept, at = body.encode(), [], [], 0
            if copy and len(data) >= length:
                spans = [{"start": 0, "end": len(data)}]
            for span in spans or []:
                if runs and span["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append(dict(span))
            for run in runs:
                kept.append(data[at : run["start"]])
                at = run["end"]
            rows.append({"removed": runs, "kept": b"".join([*kept, data[at:]])})
        return pa.array(
            rows,
            pa.struct(
                [("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]
            ),
        )

    return (
        docs.drop("removed", "kept")
        .withColumn("_text_hash", F.xxhash64(content))
        .join(stored(marks, "repeats").hint("merge"), F.col("_text_hash") == F.col("_hash"), "left")
        .withColumn("_cut", cut_out(content, F.col("_whole"), F.col("_found")))
        .select("*", "_cut.*")
        .drop("_text_hash", "_hash", "_whole", "_found", "_cut")
    )

"""Keep the documents that resemble trusted text, by importance resampling.

Two bag-of-n-gram models over hashed words and word pairs are counted: one on
documents labelled good (the target), one on all documents (the raw text).
The ratio of the two probabilities of a document is its importance weight.
Documents are sampled without replacement in proportion to their weights:
Gumbel noise is added to the log weights and the k largest sums are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 16  # shared by words and word pairs
# Counts added to both models; chosen on held-out labels, where less loses good documents of small corpora.
_SMOOTHING = 150.0


# Bytes by what they belong to: 0 white space, 2 ASCII signs, 1 words (other scripts too).
_KINDS = np.full(256, 2, np.int8)
_KINDS[128:] = 1
_KINDS[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz")] = 1
_KINDS[list(b" \t\n\v\f\r")] = 0
_VALUES = np.where(_KINDS > 0, np.arange(1, 257), 0).astype(np.uint64)
# A byte's weight depends on its place in the word; weights repeat after _PLACES (a power of 2) bytes.
_PLACES = 1024
_WEIGHTS = np.random.default_rng(11).integers(1, 1 << 62, _PLACES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_WORDS_AT_ONCE = 100_000


def _word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every run of word bytes or of signs."""
    codes = np.frombuffer(data, np.uint8)
    kinds = _KINDS[codes]
    starts = np.flatnonzero((np.diff(kinds, prepend=np.int8(0)) != 0) & (kinds > 0))
    ends = np.append(starts[1:], len(codes))
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), _WORDS_AT_ONCE):
        part = slice(at, at + _WORDS_AT_ONCE)
        first, last = starts[part], ends[part]
        places = np.arange(first[0], last[-1]) - np.repeat(first, last - first)
        weighed = _VALUES[codes[first[0] : last[-1]]] * _WEIGHTS[places & (_PLACES - 1)]
        hashes[part] = np.add.reduceat(weighed, first - first[0])
    return hashes ^ (hashes >> np.uint64(32))


def features(text: str) -> np.ndarray:
    """Buckets of the words, signs and neighbouring pairs of a text."""
    ids = _word_hashes(text.encode("utf-8", "surrogatepass"))
    pairs = ids[:-1] * np.uint64(0x9E3779B97F4A7C15) + ids[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    both = np.concatenate([ids * np.uint64(0xFF51AFD7ED558CCD), pairs])
    return (both >> np.uint64(48)).astype(np.int64)


class ImportanceModel:
    """Importance weights from target and raw counts per bucket.

    A document is weighed against all others: its own counts are taken off
    first, so that rare words of its own speak neither for nor against it.
    """

    def __init__(self, target: np.ndarray, raw: np.ndarray, good: frozenset, target_share: float):
        self.target, self.raw, self.good, self.target_share = target, raw, good, target_share

    def log_weight(self, doc_id: Column, text: Column) -> Column:
        """Log of target over raw probability for documents that ``fit`` has counted.

        0 for null and empty text.
        """
        target, good = self.target, self.good
        expected = self.target.sum() / max(self.raw.sum(), 1.0)
        raw = self.raw

        @F.arrow_udf("double")
        def weigh(ids: pa.Array, texts: pa.Array) -> pa.Array:
            weights = []
            for doc, text in zip(ids.to_pylist(), texts):
                at, own = np.unique(features(text.as_py() or ""), return_counts=True)
                seen = target[at] - own * (doc in good)
                due = (raw[at] - own) * expected
                weights.append(float((own * np.log((seen + _SMOOTHING) / (due + _SMOOTHING))).sum()))
            return pa.array(weights, pa.float64())

        return weigh(doc_id, text)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", max_labels: int = 20_000) -> ImportanceModel:
    """Count both models in one pass over all documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is ignored).  At
    most ``max_labels`` labelled documents, chosen by hash, define the target.
    Without any good label the target equals the raw text.
    """
    rows = (
        labels.where("doc_id is not null and quality is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
        .select("doc_id", "quality")
        .collect()
    )
    good = frozenset(r["doc_id"] for r in rows if r["quality"] == 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, _BUCKETS), np.int64)
        for batch in batches:
            for doc_id, content in zip(batch["doc_id"], batch["content"]):
                # Short texts have few buckets, so only those are touched.
                at, seen = np.unique(features(content or ""), return_counts=True)
                counts[1, at] += seen
                if doc_id in good:
                    counts[0, at] += seen
        used = np.flatnonzero(counts[1])
        yield pd.DataFrame({"bucket": used, "target": counts[0][used], "raw": counts[1][used]})

    sums = (
        docs.select("doc_id", F.col(text).alias("content"))
        .mapInPandas(count, "bucket bigint, target bigint, raw bigint")
        .groupBy("bucket")
        .agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
        .toPandas()  # at most one row per bucket
    )
    target, raw = np.zeros(_BUCKETS), np.zeros(_BUCKETS)
    target[sums["bucket"]], raw[sums["bucket"]] = sums["target"], sums["raw"]
    if not target.any():
        return ImportanceModel(raw, raw, frozenset(), 1.0)
    return ImportanceModel(target, raw, good, len(good) / len(rows))


def _kth_largest(scores: DataFrame, score: str, k: int) -> float:
    """The exact k-th largest score, by counting ever finer bins; few rows reach the driver."""
    low, high = scores.agg(F.min(score), F.max(score)).first()
    above, bins = 0, 1024
    while True:
        inside = scores.where(F.col(score).between(low, high))
        width = (high - low) / bins
        if width == 0 or low + width == low:
            return low
        at = F.least(F.floor((F.col(score) - low) / width), F.lit(bins - 1)).alias("at")
        counted = inside.groupBy(at).agg(F.count(F.lit(1)).alias("n"), F.min(score).alias("lo"), F.max(score).alias("hi"))
        for row in sorted(counted.collect(), reverse=True):
            if above + row["n"] >= k:
                break
            above += row["n"]
        low, high = row["lo"], row["hi"]
        if low == high:
            return low
        if row["n"] <= 1000:
            found = inside.where(F.col(score).between(low, high)).select(score).collect()
            return sorted((r[0] for r in found), reverse=True)[k - above - 1]


def selection_score(log_weight: Column, *key: str, seed: int = 42) -> Column:
    """Log weight plus Gumbel noise that depends on the row's key only."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) + 0.5) / float(1 << 53)
    return log_weight - F.log(-F.log(uniform))


def sample_cut(scored: DataFrame, target_share: float) -> float:
    """Least ``selection_score`` to keep, given ``log_weight`` and ``selection_score`` of all rows.

    The sample size k is the expected number of target-like documents.  All
    documents are a mixture of target and other text, so a document belongs to
    the target with probability share times weight, at most 1; k is their sum.
    """
    chance = F.least(F.lit(1.0), F.exp(F.least(F.col("log_weight"), F.lit(50.0))) * target_share)
    k = round(scored.agg(F.sum(chance)).first()[0] or 0)
    return _kth_largest(scored, "selection_score", k) if k else math.inf

"""Phrases whose words keep company, from a weighted de Bruijn graph of the corpus.

A node of the graph is a phrase of ``max_words - 1`` words, an edge the longest
phrase, of ``max_words`` words, that leads from one node to the next, weighted by
its occurrences.  Only edges are counted in the texts.  Whatever leaves a node
has entered it, so a shorter phrase occurs as often as edges leave the nodes that
begin with it, plus its occurrences at the end of a piece, where no edge leaves.

In the graph of frequent phrases, paths that hardly branch are compacted: a
phrase that passes at least half of its flow to a longer one is part of that
phrase and no collocation of its own.

Between tasks a word travels as a 64-bit hash of its language and spelling; each
spelling travels once per chunk of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

NO_LANGUAGE = "und"
_CHUNK_WORDS = 2_000_000  # words that one task counts before it hands on the sums
_PIECE_ENDS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _PIECE_ENDS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(_PIECE_ENDS))


def words_and_ends(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case; ``b"."`` stands where a piece ends."""
    plain = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).replace(b".", b" . ")
    return plain.split()


class _Numbers(dict):
    """Numbers 1, 2, 3 ... for the words of one language within a chunk; 0 is a piece's end."""

    def __init__(self, lang: str, names: list):
        super().__init__({b".": 0})
        self.lang, self.names = lang, names

    def __missing__(self, word: bytes) -> int:
        self.names.append((self.lang, word))
        number = self[word] = len(self.names)
        return number


def _word_hashes(names: list[tuple[str, bytes]]) -> np.ndarray:
    """Hashes of (language, word) by number, signed like Spark's bigint; 0 means "no word"."""
    seeds = {lang: xxhash.xxh32_intdigest(lang) for lang in {lang for lang, _ in names}}
    hashes = np.array([0, *[xxhash.xxh3_64_intdigest(word, seeds[lang]) for lang, word in names]], np.uint64)
    hashes[1:][hashes[1:] == 0] = 1
    return hashes.view(np.int64)


def _edge_sums(ids: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases (rows of ``size`` word numbers, 0 behind a piece's end) that begin at ``starts``, with counts."""
    padded = np.concatenate([ids, np.zeros(size, ids.dtype)])
    columns = [padded[starts]]
    for k in range(1, size):
        columns.append(np.where(columns[-1] == 0, 0, padded[starts + k]))
    bits = int(ids.max(initial=1)).bit_length()
    key, width = columns[0].astype(np.int64), bits
    for column in columns[1:]:
        if width + bits > 63:
            key = np.unique(key, return_inverse=True)[1]
            width = len(key).bit_length()
        key, width = key << bits | column, width + bits
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return np.stack([c[first] for c in columns]), counts


def _count_edges(max_words: int):
    schema = pa.schema([*[(f"w{i}", pa.int64()) for i in range(max_words)], ("n", pa.int64()), ("lang", pa.string()), ("word", pa.binary())])

    def summed(ids: list, starts: list, names: list) -> pa.RecordBatch:
        phrases, counts = _edge_sums(np.concatenate(ids), np.concatenate(starts), max_words)
        hashes = _word_hashes(names)
        # One row per word tells its spelling; it takes the place of the word at a piece's end, with count 0.
        spelled = [np.concatenate([hashes[phrases[0]], hashes[1:]])]
        spelled += [np.concatenate([hashes[p], np.zeros(len(names), np.int64)]) for p in phrases[1:]]
        unnamed = [None] * len(counts)
        return pa.record_batch(
            [
                *[pa.array(w) for w in spelled],
                pa.array(np.concatenate([counts, np.zeros(len(names), np.int64)])),
                pa.array(unnamed + [lang for lang, _ in names], pa.string()),
                pa.array(unnamed + [word for _, word in names], pa.binary()),
            ],
            schema=schema,
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, names, numbers, held = [], [], [], {}, 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = words_and_ends(text.as_py())
                lang = NO_LANGUAGE if lang is None else lang
                # A very long text is counted in parts, each with the words that its last phrases reach into.
                for at in range(0, len(words), _CHUNK_WORDS):
                    part = words[at : at + _CHUNK_WORDS + max_words - 1]
                    if lang not in numbers:
                        numbers[lang] = _Numbers(lang, names)
                    found = np.fromiter(map(numbers[lang].__getitem__, part), np.int32, len(part))
                    ids += [found, np.zeros(1, np.int32)]
                    starts.append(held + np.flatnonzero(found[:_CHUNK_WORDS]))
                    held += len(part) + 1
                    if held >= _CHUNK_WORDS:
                        yield summed(ids, starts, names)
                        ids, starts, names, numbers, held = [], [], [], {}, 0
        if held:
            yield summed(ids, starts, names)

    return count


def _flows(max_words: int, min_count: int):
    """Sums of sorted edges for their first word, first two words and so on.

    Sums below ``min_count`` go, except those of single words and those at the
    edges of a batch, which may continue in the next.
    """

    def flow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            words = [batch[f"w{i}"].to_numpy() for i in range(max_words)]
            counts = batch["n"].to_numpy()
            changed = np.zeros(rows, bool)
            changed[0] = True
            for size in range(1, max_words + 1):
                changed[1:] |= words[size - 1][1:] != words[size - 1][:-1]
                first = np.flatnonzero(changed)
                sums = np.add.reduceat(counts, first)
                kept = np.full(len(first), size == 1)
                kept |= sums >= min_count
                kept[[0, -1]] = True
                # Shorter phrases were summed before; an edge that ends early is none of this size.
                kept &= words[size - 1][first] != 0
                at = first[kept]
                none = np.zeros(len(at), np.int64)
                named = [pa.nulls(len(at), batch.schema.field(c).type) for c in ("lang", "word")]
                yield pa.record_batch(
                    [*[pa.array(w[at] if i < size else none) for i, w in enumerate(words)], pa.array(sums[kept]), *named],
                    schema=batch.schema,
                )
            yield batch.filter(batch["word"].is_valid())

    return flow


def count_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10) -> tuple[DataFrame, DataFrame]:
    """Stored counts of words and of phrases.

    Words: ``id``, ``lang``, ``word``, ``count``, all of them.  Phrases of 1 to
    ``max_words`` words with at least ``min_count`` occurrences: ``ids`` (array), ``count``.
    """
    columns = [f"w{i}" for i in range(max_words)]
    schema = ", ".join(f"{c} bigint" for c in columns) + ", n bigint, lang string, word binary"
    edges = docs.select("lang", "text").mapInArrow(_count_edges(max_words), schema)
    nodes = columns[: max(1, max_words - 1)]
    sums = edges.repartition(*nodes).sortWithinPartitions(*columns).mapInArrow(_flows(max_words, min_count), schema)
    counted = stored(
        sums.groupBy(*columns)
        .agg(F.sum("n").alias("count"), F.max("lang").alias("lang"), F.max("word").alias("word"))
        .where((F.col("count") >= min_count) | F.col("word").isNotNull()),
        "phrase-counts",
    )
    words = counted.where(F.col("word").isNotNull()).select(F.col("w0").alias("id"), "lang", F.col("word").cast("string").alias("word"), "count")
    phrases = counted.where(F.col("count") >= min_count).select(F.array_remove(F.array(*columns), 0).alias("ids"), "count")
    return words, phrases


def score_phrases(phrases: DataFrame) -> DataFrame:
    """The weakest cut of every phrase of two or more words: ``ids``, a, k, l, r, score.

    Cut after its first k words, a phrase of count a has parts of counts l and r
    and the score floor(1000000 a a / (l r)).
    """
    cut = F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")
    cuts = phrases.where(F.size("ids") > 1).select("ids", F.col("count").alias("a"), cut)
    cuts = cuts.select("*", F.slice("ids", 1, F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, F.size("ids")).alias("right"))
    left, right = phrases.toDF("left", "l"), phrases.toDF("right", "r")
    # Decimals of 38 digits hold these products exactly.
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    scored = cuts.join(left, "left").join(right, "right").select(
        "ids", "a", "k", "l", "r", F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r).alias("score")
    )
    weakest = scored.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("ids", "a", "cut.*")


def absorbed_phrases(phrases: DataFrame, percent: int = 50) -> DataFrame:
    """``ids`` of phrases that pass at least ``percent`` of their occurrences to one longer phrase.

    Comparing with phrases longer by one word is enough: what a phrase of
    greater length takes over has passed through one of these.
    """
    longer = phrases.where(F.size("ids") > 2)
    inner = F.array(F.slice("ids", 1, F.size("ids") - 1), F.slice("ids", 2, F.size("ids")))
    passed = longer.select(F.explode(inner).alias("ids"), "count").groupBy("ids").agg(F.max("count").alias("passed"))
    return passed.join(phrases, "ids").where(F.col("passed") * 100 >= F.col("count") * percent).select("ids")


def find_collocations(docs: DataFrame, top: int = 2000, max_words: int = 3, min_count: int = 10) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then spelling.

    ``docs`` needs lang and text; other columns are ignored.  A null language
    is ``und``; null and empty texts have no words.  Repeated rows count each time.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    words, phrases = count_phrases(docs, max_words, min_count)
    scored = score_phrases(phrases).join(absorbed_phrases(phrases), "ids", "left_anti")
    spelled = (
        scored.select("*", F.posexplode("ids").alias("at", "id"))
        .join(words.drop("count"), "id")
        .groupBy("ids", "a", "l", "r", "score", "lang")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelling"))
        .withColumn("phrase", F.array_join("spelling.word", " "))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")

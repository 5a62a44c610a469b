"""Text quality rules: counts within a document and lines repeated across documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.storage import stored

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOL = re.compile(r"[#*$%&|<>]")
_WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_COUNTS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])


def repeated_words(words: list[str]) -> int:
    """Words inside five-word windows that occur at least twice in ``words``."""
    n = len(words) - _WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows = ids[:n]
    for i in range(1, _WINDOW):
        # Renumbering after each word keeps the combined key exact and small.
        _, windows = np.unique(windows * len(numbers) + ids[i : i + n], return_inverse=True)
    twice = np.bincount(windows)[windows] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(twice), 1)
    np.add.at(edges, np.flatnonzero(twice) + _WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def count_text(text: str) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text."""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(_SYMBOL.findall(text)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@F.arrow_udf(_COUNTS_SCHEMA)
def text_counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Struct of the counts in ``COUNTS``; null text counts as empty."""
    for batch in texts:
        rows = [count_text(t.as_py() or "") for t in batch]
        columns = zip(*rows) if rows else [[] for _ in COUNTS]
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def _line_words(line: Column) -> Column:
    return F.size(F.filter(F.split(line, r"[\x20\x09-\x0D]+"), lambda w: w != ""))


def _line_hash(line: Column) -> Column:
    normal = F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]", "0"), r"[\x20\x09-\x0D]+", " ")
    return F.xxhash64(F.btrim(normal))


def common_lines(docs: DataFrame, min_documents: int, min_share: float) -> tuple[DataFrame, DataFrame]:
    """Lines of each document, and those that too many documents of a host share.

    Lines are compared in lower case with digits as 0 and single spaces, by a
    64-bit hash.  Exact copies of a text count as one document, so a text is
    not held against itself.
    """
    lines = (
        docs.select("host", "digest", F.explode(F.split("text", "\n")).alias("line"))
        .select("host", "digest", _line_hash(F.col("line")).alias("line_hash"), _line_words(F.col("line")).alias("words"))
        .where("words > 0")
        .groupBy("host", "digest", "line_hash")
        .agg(F.max("words").alias("words"), F.count(F.lit(1)).alias("times"))
    )
    lines = stored(lines, "lines")
    hosts = lines.select("host", "digest").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    counted = lines.groupBy("host", "line_hash").agg(F.count(F.lit(1)).alias("documents"))
    counted = counted.where(F.col("documents") >= min_documents)
    # Beyond the size where both limits meet, the limit grows with the root of the host's texts.
    growth = F.sqrt(F.greatest(F.lit(1.0), F.col("texts") * min_share / max(min_documents, 1)))
    common = (
        counted.join(hosts, counted["host"].eqNullSafe(hosts["host"]))
        .where(F.col("documents") >= min_documents * growth)
        .select(counted["host"], "line_hash", "documents")
    )
    return lines, stored(common, "common-lines")


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    min_documents: int = 20,
    min_share: float = 0.05,
    min_left: float = 0.3,
    min_words: int = 10,
    max_repeat_share: float = 0.2,
) -> DataFrame:
    """Judge every document by its own repetition and by lines it shares with others.

    A document fails the base rules (``base_failed``) with fewer than
    ``min_words`` words, or when more than ``max_repeat_share`` of its words lie
    in repeated five-word windows.  A line that at least ``min_documents``
    different texts of one host contain is boilerplate.  In hosts so large that
    these are less than ``min_share`` of the texts, the number needed grows with
    the square root of the host's size: chance repeats stay, and what thousands
    of texts share is found in a host of any size.  A document is rejected as depleted when less
    than ``min_left`` of its words, or fewer than ``min_words``, remain without
    such lines.  Null text counts as empty, a null host is a host of its own.

    Adds the counts in ``COUNTS``, ``base_failed``, ``n_common_words`` (words in
    removed lines), ``kept`` and ``own_text`` (the text without such lines, null
    for null); columns with these names are replaced.
    """
    added = [*COUNTS, "base_failed", "n_common_words", "kept", "own_text"]
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.md5(content)
    lines, common = common_lines(
        docs.select(F.col(host).cast("string").alias("host"), digest.alias("digest"), content.alias("text")),
        min_documents,
        min_share,
    )
    removed = (
        lines.join(
            common.withColumnRenamed("host", "_h").withColumnRenamed("line_hash", "_l"),
            (F.col("line_hash") == F.col("_l")) & F.col("host").eqNullSafe(F.col("_h")),
        )
        .groupBy("host", "digest")
        .agg(
            F.sum(F.col("words") * F.col("times")).cast("bigint").alias("n_common_words"),
            F.collect_list("line_hash").alias("_common"),
        )
        .select(F.col("host").alias("_host"), F.col("digest").alias("_of"), "n_common_words", "_common")
    )
    judged = (
        docs.drop(*added)
        .withColumn("_counts", text_counts(F.col(text)))
        .withColumn("_digest", digest)
        .join(
            # Texts are shuffled at every size: the removed lines grow with the corpus.
            stored(removed, "removed-lines").hint("merge"),
            (F.col("_digest") == F.col("_of")) & F.col(host).cast("string").eqNullSafe(F.col("_host")),
            "left",
        )
    )
    words, repeated = F.col("n_words"), F.col("n_repeat_words")
    left = words - F.col("n_common_words")
    own_lines = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("_common", _line_hash(line)))
    return (
        judged.select("*", "_counts.*")
        .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
        .withColumn("base_failed", (words < min_words) | (repeated > max_repeat_share * words))
        .withColumn("kept", ~F.col("base_failed") & (left >= min_words) & (left >= min_left * words))
        .withColumn("own_text", F.when(F.col("_common").isNull(), F.col(text)).otherwise(F.array_join(own_lines, "\n")))
        .drop("_counts", "_digest", "_of", "_host", "_common")
    )

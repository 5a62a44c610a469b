"""Finding benchmark passages in training text with a positional inverted index.

The index holds a posting (term, document, position) for every training word
that occurs in the benchmark; no other word can take part in a match.  A search

1. takes the two rarest terms of every window of an item and shifts their
   postings by the terms' places in the item: a copied window puts both on the
   same start,
2. looks up the item's remaining words at the places such a start predicts, and
3. keeps unbroken runs of at least a window: the exact phrases.

Items whose rare terms lie close to their places, but not in a phrase, are
reported as near matches: reworded or reordered copies.

Postings are dealt out by document and start, never by term, so a word that
fills a third of the corpus spreads over all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.words import plain_words

WINDOW_WORDS = 10
_TEXT_END = -1  # term id of the posting behind a text's last word; its position is the text's length
# A document is known by its id and a hash of its text, since ids may repeat with other texts.
_DOC = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class BenchmarkTerms:
    """Items as term ids: ``terms`` (word, term), ``places`` (item, place, term, n_places), ``names`` (item, item_id)."""

    terms: DataFrame
    places: DataFrame
    names: DataFrame


def read_items(items: DataFrame) -> BenchmarkTerms:
    """Number the words and texts of the items (``item_id``, ``text``); items without words are left out.

    Items that share a text are searched once.  Other columns are ignored.
    """
    words = stored(items.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0), "items")
    numbered = stored(words.select("words").distinct().withColumn("item", F.monotonically_increasing_id()), "item-texts")
    spread = numbered.select("item", F.size("words").alias("n_places"), F.posexplode("words").alias("place", "word"))
    terms = stored(spread.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "terms")
    places = stored(spread.join(terms, "word").select("item", "place", "term", "n_places"), "item-places")
    names = words.join(numbered, "words").select("item", "item_id").distinct()
    return BenchmarkTerms(terms, places, stored(names, "item-names"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Stored postings (doc_id, text_hash, position, term) of the words in ``terms``.

    Every row of ``docs`` also gives one posting of the text's end.  A null or
    empty text has only that one.
    """
    end = terms.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(_TEXT_END).cast("bigint").alias("term"))
    words = F.concat(plain_words(F.col("text")), F.array(F.lit("")))
    spread = docs.select(
        "doc_id",
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        F.posexplode(words).alias("position", "word"),
    )
    return stored(spread.join(terms.unionByName(end), "word").select(*_DOC, "position", "term"), "postings")


def text_lengths(index: DataFrame) -> DataFrame:
    """One row per indexed document row, with its number of words."""
    return index.where(F.col("term") == _TEXT_END).select(*_DOC, F.col("position").cast("bigint").alias("n_words"))


def rarest_places(index: DataFrame, places: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The places of each item's two rarest terms in any window, with the item's number of such places."""
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("found"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    ranked = (
        places.join(counts, "term", "left")
        .withColumn("rare", F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("found", F.lit(0)), "place")).over(ahead)), 1, 2))
        # Only whole windows count; an item shorter than one is a window of its own.
        .where(F.col("place") <= F.greatest(F.lit(0), F.col("n_places") - window))
        .select("item", F.explode("rare.place").alias("place"))
        .distinct()
    )
    total = F.count(F.lit(1)).over(Window.partitionBy("item"))
    return stored(ranked.join(places, ["item", "place"]).withColumn("n_rare", total), "rare-places")


def _shifted(index: DataFrame, rare: DataFrame) -> DataFrame:
    """Postings of rare terms with the start in the document that they speak for."""
    return index.join(rare, "term").select(*_DOC, "item", (F.col("position") - F.col("place")).alias("start"), "place", "n_places", "n_rare")


def exact_phrases(index: DataFrame, places: DataFrame, rare: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Runs of at least ``window`` words that a document shares with an item, or the whole of a shorter item.

    Returns doc_id, text_hash, item, and the run's first and last position in the document.
    """
    starts = (
        _shifted(index, rare)
        .groupBy(*_DOC, "item", "start", "n_places")
        .agg(F.min("place").alias("_low"), F.max("place").alias("_high"))
        .where("_low < _high or n_places = 1")
        .select(*_DOC, "item", "start")
    )
    starts = stored(starts, "phrase-starts")
    expected = starts.join(places, "item").withColumn("position", F.col("start") + F.col("place"))
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"i.{c}")) for c in _DOC]
    same += [F.col(f"e.{c}") == F.col(f"i.{c}") for c in ("position", "term")]
    found = (
        expected.alias("e")
        .join(index.alias("i"), same, "left_semi")
        .select(*_DOC, "item", "start", "place", "n_places")
    )
    in_order = Window.partitionBy(*_DOC, "item", "start").orderBy("place")
    runs = found.withColumn("_run", F.col("place") - F.row_number().over(in_order))
    return (
        runs.groupBy(*_DOC, "item", "start", "n_places", "_run")
        .agg(F.min("place").alias("_from"), F.max("place").alias("_to"))
        .where(F.col("_to") - F.col("_from") + 1 >= F.least(F.lit(window), F.col("n_places")))
        .select(*_DOC, "item", (F.col("start") + F.col("_from")).alias("first"), (F.col("start") + F.col("_to")).alias("last"))
    )


def near_matches(index: DataFrame, rare: DataFrame, slop: int = 10, share: float = 0.7) -> DataFrame:
    """Items of which at least ``share`` of the rare terms lie within ``slop`` words of each other's predicted start.

    Returns doc_id, text_hash and item, exact phrases included.  Items with fewer than four rare terms are left out.
    """
    shifted = _shifted(index, rare.where("n_rare >= 4"))
    # Any stretch of ``slop`` starts lies in one of two rows of blocks twice as long, one shifted by half.
    block = F.explode(F.array(F.floor(F.col("start") / (2 * slop)) * 2, F.floor((F.col("start") + slop) / (2 * slop)) * 2 + 1))
    return (
        shifted.select(*_DOC, "item", "place", "n_rare", block.alias("_block"))
        .groupBy(*_DOC, "item", "_block", "n_rare")
        .agg(F.count_distinct("place").alias("_n"))
        .where(F.col("_n") >= F.lit(share) * F.col("n_rare"))
        .select(*_DOC, "item")
        .distinct()
    )


def covered_words(phrases: DataFrame) -> DataFrame:
    """Number of words of each document that lie in any phrase; overlaps count once."""
    before = Window.partitionBy(*_DOC).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.coalesce(F.max("last").over(before), F.lit(-1))
    new = F.greatest(F.lit(0), F.col("last") - F.greatest(F.col("first") - 1, seen))
    spans = phrases.select(*_DOC, "first", "last").distinct()
    return spans.withColumn("_new", new).groupBy(*_DOC).agg(F.sum("_new").cast("bigint").alias("n_hit"))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document row: its words, the words inside benchmark phrases and the items found.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored.  Returns doc_id, n_words, n_hit, items and near_items (sorted
    distinct item ids as text; null ids are not listed).  Texts without words have
    zeros and empty lists, repeated rows the same result each.
    """
    benchmark = read_items(items)
    index = build_index(docs, benchmark.terms)
    rare = rarest_places(index, benchmark.places, window)
    phrases = stored(exact_phrases(index, benchmark.places, rare, window), "phrases")
    near = near_matches(index, rare).join(phrases, [*_DOC, "item"], "left_anti")

    def listed(found: DataFrame, name: str) -> DataFrame:
        ids = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
        return found.select(*_DOC, "item").distinct().join(benchmark.names, "item").groupBy(*_DOC).agg(ids.alias(name))

    found = covered_words(phrases).withColumn("_kind", F.lit(0))
    lists = listed(phrases, "items").unionByName(listed(near, "near_items"), allowMissingColumns=True)
    found = stored(
        found.unionByName(lists, allowMissingColumns=True)
        .groupBy(*_DOC)
        .agg(F.max("n_hit").alias("n_hit"), F.max("items").alias("items"), F.max("near_items").alias("near_items")),
        "contaminated",
    )
    lengths = text_lengths(index).alias("l")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"f.{c}")) for c in _DOC]
    none = F.array().cast("array<string>")
    return lengths.join(found.alias("f"), same, "left").select(
        "l.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )

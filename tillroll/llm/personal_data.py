"""Find and mask personal data: fixed forms first, then identifiers learned from context.

Addresses, card and phone numbers are found by their form.  They are the
seeds for the rest: the words that stand before them become patterns, the
values seen after a pattern raise or lower its score, and trusted patterns
pass their score on to further values, for a few rounds.  Identifier-like
words that follow a trusted pattern are personal data too, whatever form
they have.

Positions count Unicode code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

KINDS = ["email", "ip", "card", "phone"]
LEARNED = "id"

# (text must match this cheap test, form of the value).  Possessive repeats and the
# look-behind keep a search linear in very long runs; \G allows a match that begins
# where the last one ended.
_FORMS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": (r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"(?:[0-9][ -]?){15}[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
# What may be an identifier: groups of letters and digits, joined by single signs, or by
# single spaces before groups of digits.  Letters alone count only as a short part of it.
_GROUP = "(?=[A-Za-z]*+[0-9])[A-Za-z0-9]++"
_CANDIDATE = (
    rf"(?<![A-Za-z0-9])(?:[A-Z]{{1,5}}+[-./])*+{_GROUP}"
    rf"(?:[-./](?:[A-Za-z]{{1,5}}+[-./])*+{_GROUP}|\x20[0-9]{{2,}}+(?![A-Za-z0-9]))*+"
)
# Shorter numbers are mostly years, prices and amounts, which follow trusted words by chance.
_LEAST_SIGNS = 6
# Keys of a well-known form.
_KNOWN_KEY = "^(?:AKIA[0-9A-Z]{12,}|[0-9a-f]{32,})$"

_SPANS = "array<struct<start: int, end: int, value: string>>"
_NAMED = "array<struct<kind: string, start: int, end: int>>"


def _matches(text: Column, gate: str, form: str) -> Column:
    """Start, end and value of every match, from the pieces between the matches."""
    pieces = F.zip_with(
        F.split(text, form, -1),
        F.regexp_extract_all(text, F.lit(form), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")),
    )

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.concat(state["spans"], F.array(span)).alias("spans"),
        )

    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    spans = F.aggregate(pieces, start, place, lambda s: s["spans"])
    found = F.filter(spans, lambda s: s["value"].isNotNull())
    return F.when(text.rlike(gate), found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    figures = F.transform(
        F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""),
        lambda d, i: d.cast("int") * (1 + i % 2),
    )
    total = F.aggregate(figures, F.lit(0), lambda s, d: s + d - F.when(d > 9, 9).otherwise(0))
    return total % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(
            F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("bigint"), F.lit(256)) <= 255
        )
    if kind == "card":
        digits = _digits(value)
        return F.length(digits).between(16, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def find_by_form(text: Column) -> Column:
    """Struct with one array of valid spans for each of ``KINDS``."""
    text = F.coalesce(text, F.lit(""))

    def valid(kind: str) -> Column:
        return F.filter(_matches(text, *_FORMS[kind]), lambda s: _is_valid(kind, s["value"]))

    return F.struct(*[valid(kind).alias(kind) for kind in KINDS])


def _context(text: Column, start: Column) -> Column:
    """The word before a position with the signs next to it, in lower case, digits as 0."""
    before = F.substring(text, F.greatest(start - 31, F.lit(1)), F.least(start, F.lit(32)))
    word = F.regexp_extract(before, r"([^\x20\x09-\x0D]*[\x20\x09-\x0D]*[^\x20\x09-\x0D]?)$", 1)
    return F.regexp_replace(F.regexp_replace(F.lower(word), "[0-9]", "0"), r"\s+", " ")


def _replace_spans(text: Column, spans: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """Text with ``mark(span, end of those before)`` for every span; structs in ``spans`` begin with start and end."""

    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.concat(state["parts"], F.array(F.concat(gap, mark(s, state["at"])))).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    replaced = F.aggregate(
        F.array_sort(spans),
        start,
        cut,
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def _blank(text: Column, base: Column) -> Column:
    """Text of the same length with line ends in place of the spans found by form."""
    spans = F.concat(*[base[k] for k in KINDS])
    return _replace_spans(
        text, spans, lambda s, at: F.repeat(F.lit("\n"), F.greatest(s["end"] - F.greatest(s["start"], at), F.lit(0)))
    )


def _candidates(text: Column) -> Column:
    """Possible identifiers of a text without the spans found by form."""
    return F.filter(
        _matches(text, "[0-9]", _CANDIDATE),
        lambda s: (F.length(_digits(s["value"])) >= 2)
        & (F.length(F.regexp_replace(s["value"], "[^A-Za-z0-9]", "")) >= _LEAST_SIGNS),
    )


def _marks(docs: DataFrame) -> DataFrame:
    """One row for each span found by form (``seed`` 1) and each candidate of ``_text``.

    ``seed`` of a candidate is 1 if it is a key of a well-known form, else 0.
    """
    found = (
        docs.where(F.col("_text").rlike("[0-9@]"))
        .withColumn("_base", find_by_form(F.col("_text")))
        .withColumn("_free", _blank(F.col("_text"), F.col("_base")))
        .withColumn("_words", _candidates(F.col("_free")))
    )

    def listed(spans: Column, is_word: bool, seed) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"),
                s["end"].alias("end"),
                F.xxhash64(s["value"]).alias("value"),
                F.lit(is_word).alias("is_word"),
                seed(s).cast("double").alias("seed"),
            ),
        )

    by_form = listed(F.concat(*[F.col(f"_base.{k}") for k in KINDS]), False, lambda s: F.lit(1))
    words = listed(F.col("_words"), True, lambda s: s["value"].rlike(_KNOWN_KEY))
    return found.select("_text", "_digest", F.explode(F.concat(by_form, words)).alias("s")).select(
        "_digest", "s.*", _context(F.col("_text"), F.col("s.start")).alias("context")
    )


def learn_contexts(marks: DataFrame, rounds: int = 3, min_score: float = 0.5, min_values: int = 3) -> DataFrame:
    """Every context after which an identifier-like word is personal data, in column ``context``.

    ``marks`` has ``context``, ``value`` and ``seed``.  Each round scores a context
    by the mean score of the distinct values that follow it, then lifts each
    value to its best context's score.  Seeds keep the score 1.
    """
    graph = stored(
        marks.where(F.length(F.btrim("context")) > 0).groupBy("context", "value").agg(F.max("seed").alias("seed")),
        "contexts",
    )
    scored = graph.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        contexts = scored.groupBy("context").agg(
            (F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"),
            F.count(F.lit(1)).alias("values"),
        )
        contexts = stored(contexts, "context-scores")
        trusted = contexts.where(F.col("values") >= min_values)
        values = (
            graph.join(trusted, "context")
            .groupBy("value")
            .agg(F.max("trust").alias("best"))
            .withColumnRenamed("value", "_value")
        )
        scored = graph.join(stored(values, "value-scores"), F.col("value") == F.col("_value"), "left").select(
            "context", "value", "seed", F.greatest("seed", F.coalesce("best", F.lit(0.0))).alias("score")
        )
    return contexts.where((F.col("trust") >= min_score) & (F.col("values") >= min_values)).select("context")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: array of (kind, start, end), by kind in the order of ``KINDS``, then start.

    Learned identifiers come last, with kind ``id``.  They never overlap a span
    found by form.  Null and empty texts have no spans.  Contexts are learned
    from all documents; a column ``spans`` of ``docs`` is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    marks = stored(_marks(docs.select(content.alias("_text"), F.md5(content).alias("_digest"))), "marks")
    trusted = learn_contexts(marks).withColumnRenamed("context", "_context")
    # Equal texts have equal spans, so a set per digest serves all copies.
    learned = (
        marks.where("is_word")
        .join(trusted, F.col("context") == F.col("_context"), "left")
        .where("seed = 1 or _context is not null")
        .groupBy("_digest")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_learned"))
        .withColumnRenamed("_digest", "_of")
    )

    def named(kind: str, spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
        )

    return (
        docs.drop("spans")
        .withColumn("_base", find_by_form(F.col(text)))
        .withColumn("_by_form", F.concat(*[named(k, F.col(f"_base.{k}")) for k in KINDS]))
        .withColumn("_digest", F.md5(content))
        .join(stored(learned, "learned").hint("merge"), F.col("_digest") == F.col("_of"), "left")
        .withColumn("spans", F.concat("_by_form", F.coalesce(named(LEARNED, F.col("_learned")), F.array().cast(_NAMED))))
        .drop("_base", "_by_form", "_digest", "_of", "_learned")
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Text with every span replaced by its kind in angle brackets; overlaps are masked once."""
    placed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return _replace_spans(
        text,
        placed,
        lambda s, at: F.when(s["start"] < at, "").otherwise(F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))),
    )

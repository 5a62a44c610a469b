"""Saved association-rule files: a JSON array of rule objects per file.

Reading parses every file body on the executors and keeps the JSON type of
each value until it is checked; the literals NaN, Infinity and -Infinity are
accepted as numbers, the way the saving program writes them.  Writing produces one JSON array file, rules in
lift order, metrics rounded half away from zero to 4 decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_FIELDS = ("antecedents", "consequents", "support", "confidence", "lift")

# A JSON string, or what stands between strings; a stray quote stays as it is.
_PIECES = r'"(?:[^"\\]|\\.)*+"|[^"]++|"'
# Marks the number literals that JSON lacks once they are written as strings.
_LITERAL_MARK = "\\u0001"


def _standard_json(body: Column) -> Column:
    """The text with bare NaN and Infinity turned into marked strings."""
    marked = rf'"{_LITERAL_MARK}$1"'.replace("\\", "\\\\")
    pieces = F.transform(
        F.regexp_extract_all(body, F.lit(_PIECES), F.lit(0)),
        lambda p: F.when(p.startswith('"'), p).otherwise(F.regexp_replace(p, "(NaN|-?Infinity)", marked)),
    )
    return F.array_join(pieces, "")


def _number(value: Column) -> Column:
    """A number, or one of the marked literals; null for anything else, text included."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    number = kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    literal = (kind == "STRING") & text.startswith("\u0001")
    return F.when(number | literal, F.ltrim(text, F.lit("\u0001")).try_cast("double"))


def _string_array(value: Column) -> Column:
    """An array whose elements are all strings; null for anything else."""
    items = F.try_variant_get(value, "$", "array<variant>")
    strings = F.forall(items, lambda i: F.coalesce(F.schema_of_variant(i) == "STRING", F.lit(False)))
    return F.when(strings, F.try_variant_get(value, "$", "array<string>"))


def parse_rule_array(body: Column) -> Column:
    """The elements of the body's JSON array, or null when the body is anything else.

    The body is parsed inside a further pair of brackets, so text after its end
    makes it invalid or adds a second element.
    """
    outer = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), _standard_json(body), F.lit("]"))), "$", "array<variant>"
    )
    return F.when(F.size(outer) == 1, F.try_variant_get(F.get(outer, F.lit(0)), "$", "array<variant>"))


def parse_rule_files(files: DataFrame, id_cols: Sequence[str] = ("file_id",)) -> DataFrame:
    """One row per rule element: id columns, rule_no (1-based) and the five typed fields."""
    parsed = files.select(*id_cols, parse_rule_array(F.col("body")).alias("_rules"))
    elements = parsed.select(*id_cols, F.posexplode("_rules").alias("_pos", "_r"))
    return elements.select(
        *id_cols,
        (F.col("_pos") + 1).cast("int").alias("rule_no"),
        *[
            read(F.try_variant_get("_r", f"$.{field}", "variant")).alias(field)
            for field, read in zip(RULE_FIELDS, (_string_array, _string_array, _number, _number, _number))
        ],
    )


def invalid_rule_files(files: DataFrame) -> DataFrame:
    """Files whose body is not a JSON array (cut off, not JSON, or an object)."""
    return files.where(parse_rule_array(F.col("body")).isNull()).select("file_id", "file_name")


def write_rules(rules: DataFrame, path: str, decimals: int = 4) -> None:
    """Write rules as one JSON array file (a single part file under ``path``), lift order.

    One task writes the file, as a single file demands; rules are the
    output of mining thresholds, not line-level data.
    """
    from tillroll.operators.ranking import with_positions

    spark = rules.sparkSession
    rules = rules.select(*RULE_FIELDS)
    n = rules.count()
    if n == 0:
        body = spark.createDataFrame([("[]",)], "value string")
    else:
        ranked = with_positions(
            rules.withColumn("_neg_lift", -F.col("lift")),
            ["_neg_lift", "antecedents", "consequents"],
            "_pos",
        )
        # Rounded only now: lifts that round to the same value keep their order.
        metrics = [F.round(c, decimals).alias(c) for c in RULE_FIELDS[2:]]
        element = F.to_json(F.struct(*RULE_FIELDS[:2], *metrics))
        line = F.concat(
            F.when(F.col("_pos") == 1, F.lit("[\n")).otherwise(F.lit("")),
            F.lit("  "),
            element,
            F.when(F.col("_pos") == n, F.lit("\n]")).otherwise(F.lit(",")),
        )
        body = ranked.repartition(1).sortWithinPartitions("_pos").select(line.alias("value"))
    body.write.mode("overwrite").option("encoding", "UTF-8").text(path)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read rule files written by ``write_rules`` (or any JSON array rule files)."""
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("body")
    )
    files = files.where(F.length(F.trim("body")) > 0)
    return parse_rule_files(files, ("file_name",))

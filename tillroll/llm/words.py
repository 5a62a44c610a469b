"""Column expressions that cut texts into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; letters such as É stay as they are.

    Most texts hold ASCII only, for which ``lower`` does the same much faster.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def plain_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, ASCII digits and non-ASCII characters, in order.

    Null and empty texts have none.
    """
    cut = F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(cut, "")

"""Text functions with fixed, locale-free semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_unicode(col: Column | str) -> Column:
    """Lower-case by Unicode's default per-character mapping, with no locale or context.

    Spark's ``lower`` already maps 'İ' to 'i' followed by U+0307, but it also
    applies the context rule that turns a word-final capital sigma into 'ς'.
    Mapping every 'Σ' to 'σ' first gives the plain per-character result.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.replace(col, F.lit("Σ"), F.lit("σ")))


def upper_unicode(col: Column | str) -> Column:
    """Upper-case by Unicode's default mapping ('ß' becomes 'SS')."""
    col = F.col(col) if isinstance(col, str) else col
    return F.upper(col)


def trim_spaces(col: Column | str) -> Column:
    """Remove U+0020 spaces, and only those, from both ends."""
    col = F.col(col) if isinstance(col, str) else col
    return F.btrim(col, F.lit(" "))

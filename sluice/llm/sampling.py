"""Bounded samples of labelled rows, for fitting small models on Spark's driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(key: Column, divisor: int) -> Column:
    """CRC-32 of a key's text modulo ``divisor``: the same fold for a row in every run."""
    return F.crc32(key.cast("string")) % divisor


def sample_by_class(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label (all, where a label has fewer), chosen by key hash.

    Rows whose label is null are left out. The share of rows to keep comes from a count over
    all rows, so the sample's size does not grow with the table.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    keep = F.lit(False)
    for value, n in counts.items():
        share = min(1.0, per_class / n)
        chosen = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)
        keep = keep | ((F.col(label) == F.lit(value)) & chosen)
    return rows.where(keep)

"""Row-wise stages between decoding and the sink, usable on batches and streams.

Each stage takes and returns a DataFrame, so stages chain with
``DataFrame.transform`` and serve streaming and batch data alike.  All of them
are projections: no shuffle, and Catalyst fuses them with the decode.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.avro import Field, parse_spec
from sluice.functions.numbers import shortest_text
from sluice.functions.text import lower_unicode, trim_spaces, upper_unicode

Stage = Callable[[DataFrame], DataFrame]


def lowercase_column(df: DataFrame, column: str | int = 0) -> DataFrame:
    """Lower-case one column (the first by default); other columns, names and rows stay."""
    name = df.columns[column] if isinstance(column, int) else column
    return df.select(*[lower_unicode(c).alias(c) if c == name else F.col(c) for c in df.columns])


def project_positional(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Keep the columns at ``positions``, renamed to ``names``: binding is by position."""
    if len(positions) != len(names):
        raise ValueError("positions and names differ in length")
    cols = df.columns
    return df.select(*[F.col(cols[p]).alias(n) for p, n in zip(positions, names)])


def _as_text(col: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(F.col(col)))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(col)
    return F.col(col).cast("string")


def stringify_fields(df: DataFrame) -> DataFrame:
    """Render every column as a string, in order.

    Integers are decimal, floating-point values the shortest text that reads
    back to the same value in Java's layout (``1.0E7``, ``NaN``, ``-0.0``; see
    ``sluice.functions.numbers``), booleans ``true`` / ``false``, and binary
    values lower-case hex.
    """
    floats = {
        f.name: isinstance(f.dataType, T.FloatType)
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    out = df.select(*[_as_text(f.name, f.dataType).alias(f.name) for f in df.schema.fields])
    return shortest_text(out, floats) if floats else out


def apply_schema(df: DataFrame, fields: Sequence[Field] | str) -> DataFrame:
    """Give positional columns the names and types of ``fields``.

    Column ``i`` becomes ``fields[i]``, cast with ``try_cast`` so text that does
    not parse gives null instead of failing the job.  Extra columns are dropped.
    """
    if isinstance(fields, str):
        fields = parse_spec(fields)
    cols = df.columns
    if len(fields) > len(cols):
        raise ValueError(f"{len(fields)} fields for {len(cols)} columns")
    return df.select(
        *[F.col(cols[i]).try_cast(f.spark_type).alias(f.name) for i, f in enumerate(fields)]
    )


def trim_upper(df: DataFrame, column: str = "type") -> DataFrame:
    """Example user stage: trim spaces from both ends of ``column`` and upper-case it."""
    return df.withColumn(column, upper_unicode(trim_spaces(column)))


def chain(*stages: Stage) -> Stage:
    """Compose stages left to right into one stage."""

    def run(df: DataFrame) -> DataFrame:
        for stage in stages:
            df = df.transform(stage)
        return df

    return run

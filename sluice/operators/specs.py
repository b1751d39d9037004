"""Rows of one record spec read by another, after a topic's layout changed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.avro import SPARK_TYPES, Field, SpecError, parse_spec
from sluice.sinks.tables import quote

#: Type changes that keep every value, and that Parquet files of the old type can be read with.
WIDENINGS = {("int", "long"), ("int", "double"), ("float", "double")}


def resolution(written: Sequence[Field] | str, wanted: Sequence[Field] | str) -> Callable[[DataFrame], DataFrame]:
    """The stage that turns rows of the spec ``written`` into rows of the spec ``wanted``.

    Fields match by name. New ones are null, and those that ``wanted`` lacks are left out. Raises
    ``SpecError`` when a field's type changed in a way that could alter values.
    """
    written, wanted = (parse_spec(s) if isinstance(s, str) else list(s) for s in (written, wanted))
    kinds = {f.name: f.kind for f in written}
    changed = [(f.name, kinds[f.name], f.kind) for f in wanted if kinds.get(f.name, f.kind) != f.kind]
    refused = [f"{name}: {old} to {new}" for name, old, new in changed if (old, new) not in WIDENINGS]
    if refused:
        raise SpecError(f"incompatible field types: {', '.join(refused)}")

    def resolve(rows: DataFrame) -> DataFrame:
        value = lambda f: F.col(quote(f.name)) if f.name in kinds else F.lit(None)
        others = [c for c in rows.columns if c == "batch_id" and c not in kinds]
        return rows.select(*[value(f).cast(SPARK_TYPES[f.kind]).alias(f.name) for f in wanted], *others)

    return resolve

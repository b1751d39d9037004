"""A bitmap of fixed size that tells which rows cannot have a partner in a join.

Joining a large table with a smaller one shuffles every row of the large one, though most may
match nothing. The bitmap holds one bit for each hashed key of the smaller table; its size does
not depend on the data, so it can always be broadcast. It lets through every row with a partner
and few others as long as the smaller table is small; a join afterwards has to settle the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap, broadcast as 64 per row: at most 262,144 rows.
BITS = 1 << 24


def maybe_in(rows: DataFrame, members: DataFrame, *key: str) -> DataFrame:
    """``rows`` whose ``key`` columns may occur in ``members``, and no row less."""
    return _tested(rows, members, key).where("_bits is not null and shiftright(_bits, _bit) & 1 = 1").select(*rows.columns)


def surely_not_in(rows: DataFrame, members: DataFrame, *key: str) -> DataFrame:
    """The other ``rows``: none of their keys occurs in ``members``."""
    return _tested(rows, members, key).where("_bits is null or shiftright(_bits, _bit) & 1 = 0").select(*rows.columns)


def _tested(rows: DataFrame, members: DataFrame, key: tuple[str, ...]) -> DataFrame:
    position = F.pmod(F.xxhash64(*key, F.lit("bitmap")), F.lit(BITS))
    place = lambda df: df.select("*", position.alias("_position")).selectExpr("* except (_position)", "shiftright(_position, 6) as _word", "cast(_position & 63 as int) as _bit")
    bitmap = place(members.select(*key)).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit)) as _bits"))
    return place(rows).join(F.broadcast(bitmap), "_word", "left")

"""Joins in which a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all rows is spread; fewer than 1 / SHARE keys can be.
SHARE = 1 / 2000
#: Tasks that share the rows of such a key.
SPREAD = 64


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], count: str, spread_by: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key and the ``count`` of its rows.

    The rows of a hot key are dealt to many tasks by the hash of ``spread_by``, each with a copy of
    the group. Hot keys are few whatever the size of the table, so that their list is broadcast.
    ``groups`` is read several times and should be a stored table.
    """
    total = groups.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) > total * SHARE
    few = groups.where(hot).select(*keys, F.lit(SPREAD).alias("_spread"))
    part = F.coalesce(F.pmod(F.xxhash64(*spread_by), "_spread"), F.lit(0)).cast("int")
    dealt = rows.join(F.broadcast(few), keys, "left").withColumn("_part", part).drop("_spread")
    copies = F.explode(F.sequence(F.lit(0), F.when(hot, SPREAD - 1).otherwise(0)))
    return dealt.join(groups.withColumn("_part", copies), [*keys, "_part"]).drop("_part")

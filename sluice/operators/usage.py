"""How tags and sensors are used: related names, sessions and statistics per time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.keys import top_k_per_group
from sluice.streaming.runs import checkpoint_root
from sluice.streaming.summaries import Summary

QUIET_MINUTES = 30
_SLOT = QUIET_MINUTES * 60 * 1_000_000
#: Names of one user that a task pairs with all names of that user.
NAMES_PER_PART = 1000


def sensor_parts() -> Summary:
    """Readings (window_start, sensor, value, ok) per window and sensor; only finite values are measured."""
    finite = F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value"))
    measures = {
        "n_readings": ("sum", F.count(F.lit(1))),
        "n_not_ok": ("sum", F.count_if(~F.col("ok"))),
        "min_value": ("min", F.min(finite)),
        "max_value": ("max", F.max(finite)),
        "total": ("sum", F.sum(finite)),
        "n_values": ("sum", F.count(finite)),
    }
    return Summary(["window_start", "sensor"], measures)


def tagging_parts() -> Summary:
    """Messages (user_key, at, slot, name), with times in microseconds, per key, half hour and name."""
    measures = {"first": ("min", F.min("at")), "last": ("max", F.max("at")), "n_messages": ("sum", F.count(F.lit(1)))}
    return Summary(["user_key", "slot", "name"], measures)


def sensor_statistics(parts: DataFrame) -> DataFrame:
    """Statistics per window and sensor from merged ``sensor_parts``; null where no value is finite."""
    mean = F.try_divide("total", "n_values").alias("mean_value")
    return parts.select("window_start", "sensor", "n_readings", "n_not_ok", "min_value", "max_value", mean)


def time_slot(at: str) -> Column:
    """Start of the slot that a time in microseconds lies in. All messages of a slot are one session's."""
    return F.col(at) - F.pmod(F.col(at), F.lit(_SLOT))


def sessions(parts: DataFrame) -> DataFrame:
    """Sessions per key from merged ``tagging_parts``: a gap of 30 minutes or more starts a new one.

    A slot is shorter than such a gap, so sessions follow from one row per key and slot, and a
    busy key is never sorted message by message. Most sessions lie in one slot, whose names are
    theirs; names are compared only for sessions of several slots.
    """
    checkpoint_root(parts.sparkSession)
    parts = parts.where("user_key is not null and slot is not null")
    measures = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_messages").alias("n_messages")]
    slots = parts.groupBy("user_key", "slot").agg(*measures, F.count(F.lit(1)).alias("n_names"))
    order = Window.partitionBy("user_key").orderBy("slot")
    slots = slots.withColumn("opens", F.coalesce(F.col("first") - F.lag("last").over(order) >= _SLOT, F.lit(True)))
    start = F.last(F.when(F.col("opens"), F.col("first")), ignorenulls=True).over(order)
    whole = F.col("opens") & F.lead("opens", 1, True).over(order)
    placed = slots.select("user_key", "slot", start.alias("start"), "last", "n_messages", "n_names", whole.alias("whole")).checkpoint()

    columns = ["user_key", "start", "last", "n_messages", "n_names"]
    several = placed.where(~F.col("whole"))
    names = parts.select("user_key", "slot", "name").join(several.select("user_key", "slot", "start"), ["user_key", "slot"])
    each_name = names.select("user_key", "start", "name").distinct().selectExpr("user_key", "start", "null last", "0 n_messages", "1 n_names")
    both = several.withColumn("n_names", F.lit(0)).select(*columns).unionByName(each_name)
    sums = [F.sum(c).alias(c) for c in ("n_messages", "n_names")]
    joined = both.groupBy("user_key", "start").agg(F.max("last").alias("last"), *sums)
    return placed.where("whole").select(*columns).unionByName(joined).select(
        "user_key", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("last").alias("session_end"), "n_messages", "n_names"
    )


def related_names(uses: DataFrame, k: int = 10, least: int = 2) -> DataFrame:
    """For every name, the ``k`` names that most of its users also use; ``uses`` holds (user, name).

    Names are related if ``least`` users share them, and rank by shared users over users of either
    one; ties go to more shared users, then to the lower name. Names with fewer users than
    ``least`` leave before any are paired. The rest are paired within each user by number, in
    parts, so that a user of very many names is dealt to many tasks.
    """
    checkpoint_root(uses.sparkSession)  # numbers must not change when lost partitions are computed again
    uses = uses.distinct().checkpoint()
    counts = uses.groupBy("name").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= least)
    names = counts.orderBy("name").withColumn("id", F.monotonically_increasing_id()).checkpoint()

    numbered = uses.join(names, "name").select("user", "id", "users")
    sizes = numbered.groupBy("user").agg(F.ceil(F.count(F.lit(1)) / NAMES_PER_PART).cast("int").alias("parts"))
    numbered = numbered.join(sizes, "user").checkpoint()
    one = numbered.select("user", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"), F.col("id").alias("a"), F.col("users").alias("users_a"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)).alias("part")
    other = numbered.select("user", every, F.col("id").alias("b"), F.col("users").alias("users_b"))
    pairs = one.join(other, ["user", "part"]).where("a < b").groupBy("a", "b", "users_a", "users_b").agg(F.count(F.lit(1)).alias("n_users"))
    pairs = pairs.where(F.col("n_users") >= least).withColumn("similarity", F.col("n_users") / (F.col("users_a") + F.col("users_b") - F.col("n_users")))

    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way")
    both = pairs.select(ways, "n_users", "similarity").select("way.a", "way.b", "n_users", "similarity")
    top = top_k_per_group(both, ["a"], [F.desc("similarity"), F.desc("n_users"), F.asc("b")], k, spread_col="b")
    named = top.join(names.select(F.col("id").alias("a"), "name"), "a").join(names.select(F.col("id").alias("b"), F.col("name").alias("related_name")), "b")
    return named.select("name", F.col("rank").cast("int").alias("rank"), "related_name", "n_users", "similarity")

"""Stream runs and their commit logs: resume points, lag, validation, batch metrics.

A commit log row says that micro-batch ``batch_id`` of run ``run_id`` read
offsets ``[start_offset, end_offset)`` of one topic partition.  Messages are
matched to those ranges with the bucketed range join of
``sluice.operators.ranges`` and summed as they are matched, so that no task
holds the messages it counts.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.ranges import join_ranges

RANGE_COLS = ["run_id", "batch_id", "topic", "partition", "start_offset", "end_offset"]


def run_ranges(commits: DataFrame, run_id: str | None = None, distinct: bool = True) -> DataFrame:
    """Committed ranges of one run (or all runs).

    With ``distinct`` a range listed several times (a replayed batch) appears
    once; without it every commit row stays, as a sink that repeats replayed
    batches would see them.
    """
    c = commits if run_id is None else commits.where(F.col("run_id") == run_id)
    c = c.select(*RANGE_COLS, "committed_at")
    if distinct:
        c = c.groupBy(*RANGE_COLS).agg(F.max("committed_at").alias("committed_at"))
    return c


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Smallest and largest staged offset per topic partition."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")
    )


def resume_points(messages: DataFrame, commits: DataFrame, runs: DataFrame) -> DataFrame:
    """Where a restart of each stopped run continues, per partition of its topic.

    The resume point is the largest committed end offset of the run in that
    partition, or the partition's smallest staged offset when the run has no
    commit there.  Partitions are those present in the messages.
    """
    stopped = runs.where(F.col("stopped_at").isNotNull()).select("run_id", "topic")
    ends = commits.groupBy("run_id", "topic", "partition").agg(
        F.max("end_offset").alias("committed_end")
    )
    return (
        stopped.join(partition_bounds(messages), "topic")
        .join(ends, ["run_id", "topic", "partition"], "left")
        .withColumn("resume_offset", F.coalesce("committed_end", "min_offset"))
    )


def kafka_starting_offsets(points: DataFrame, run_id: str) -> str:
    """Kafka ``startingOffsets`` JSON for restarting ``run_id`` at its resume points.

    One entry per partition of the run's topic: a handful of rows, read on
    the driver to configure the source.
    """
    rows = points.where(F.col("run_id") == run_id).select("topic", "partition", "resume_offset").collect()
    spec: dict[str, dict[str, int]] = {}
    for r in rows:
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["resume_offset"])
    return json.dumps(spec, sort_keys=True)


def uncommitted_messages(messages: DataFrame, points: DataFrame) -> DataFrame:
    """Distinct coordinates each stopped run still has to process after a restart."""
    coords = messages.select("topic", "partition", "offset").distinct()
    p = points.select("run_id", "topic", "partition", "resume_offset")
    return coords.join(p, ["topic", "partition"]).where(
        F.col("offset") >= F.col("resume_offset")
    ).select("run_id", "topic", "partition", "offset")


def consumer_lag(messages: DataFrame, points: DataFrame) -> DataFrame:
    """Per stopped run and partition: committed end, staged end and offsets not yet committed."""
    coords = messages.select("topic", "partition", "offset").distinct()
    p = points.select("run_id", "topic", "partition", "committed_end", "max_offset")
    behind = (
        coords.join(p, ["topic", "partition"])
        .where(F.col("committed_end").isNull() | (F.col("offset") >= F.col("committed_end")))
        .groupBy("run_id", "partition")
        .agg(F.count(F.lit(1)).alias("lag"))
    )
    return (
        points.select(
            "run_id", "partition", "committed_end", (F.col("max_offset") + 1).alias("latest_end")
        )
        .join(behind, ["run_id", "partition"], "left")
        .withColumn("lag", F.coalesce("lag", F.lit(0)).cast("long"))
    )


def commit_log_problems(commits: DataFrame) -> DataFrame:
    """Problems in each run's commit log, one row per run, partition, batch and problem.

    ``gap`` / ``overlap``: the batch starts after / before the end of the
    previous batch id of the same run and partition.  ``replayed``: listed more
    than once with one range; ``mismatch``: listed with different ranges;
    ``empty``: a listed range holds no offset.  A batch listed with several
    ranges is compared with its neighbours by its lowest start and highest end.
    """
    keys = ["run_id", "topic", "partition", "batch_id"]
    per_batch = commits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count_distinct("start_offset", "end_offset").alias("n_ranges"),
        F.min("start_offset").alias("start_offset"),
        F.max("end_offset").alias("end_offset"),
        F.max((F.col("end_offset") <= F.col("start_offset")).cast("int")).alias("any_empty"),
    )
    order = Window.partitionBy("run_id", "topic", "partition").orderBy("batch_id")
    seq = per_batch.withColumn("prev_end", F.lag("end_offset").over(order))
    problem = F.array(
        F.when(F.col("start_offset") > F.col("prev_end"), F.lit("gap")),
        F.when(F.col("start_offset") < F.col("prev_end"), F.lit("overlap")),
        F.when((F.col("n_listed") > 1) & (F.col("n_ranges") == 1), F.lit("replayed")),
        F.when(F.col("n_ranges") > 1, F.lit("mismatch")),
        F.when(F.col("any_empty") == 1, F.lit("empty")),
    )
    return seq.select(*keys, F.explode(F.array_compact(problem)).alias("problem"))


def message_counts(decoded: DataFrame, good_col: str = "decode_error") -> DataFrame:
    """Coordinates of each staged row, with ``n_good``: 1 if it is good (decodable), else 0."""
    return decoded.select("topic", "partition", "offset", F.col(good_col).isNull().cast("long").alias("n_good"))


def batch_counts(counts: DataFrame, commits: DataFrame) -> DataFrame:
    """Per run and batch id: rows read and good rows, from the counts of each message.

    A message counts once per batch however many listed ranges of that batch
    hold it.
    """
    ranges = covered_offsets(commits, ("run_id", "batch_id", "topic", "partition"))
    return join_ranges(counts, ranges.hint("shuffle_hash")).groupBy("run_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("n_good").alias("n_good")
    )


def rate_limited_batches(rows: DataFrame, bounds: DataFrame, max_offsets: int) -> DataFrame:
    """Batch number of each row when every partition advances ``max_offsets`` per batch.

    Batch ``k`` covers offsets ``[s + k * max_offsets, s + (k + 1) * max_offsets)``
    of each partition, ``s`` being the partition's smallest offset in ``bounds``
    (see ``partition_bounds``); missing offsets count toward the limit.
    """
    starts = bounds.select("topic", "partition", F.col("min_offset").alias("__start"))
    return rows.join(starts, ["topic", "partition"]).withColumn(
        "batch_id", F.floor((F.col("offset") - F.col("__start")) / max_offsets).cast("long")
    ).drop("__start")


def covered_offsets(commits: DataFrame, part: Sequence[str] = ("run_id", "topic", "partition")) -> DataFrame:
    """Disjoint offset ranges that each run has committed, per partition (or other columns ``part``).

    Ranges that overlap or touch become one, so that equal sets of offsets give equal ranges
    however they were split into batches.
    """
    ranges = commits.where("end_offset > start_offset").select(*part, "start_offset", "end_offset").distinct()
    order = Window.partitionBy(*part).orderBy("start_offset", "end_offset")
    reach = F.max("end_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("start_offset") <= reach, 0).otherwise(1)
    numbered = ranges.withColumn("__new", starts).withColumn("__range", F.sum("__new").over(order))
    return numbered.groupBy(*part, "__range").agg(
        F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset")
    ).drop("__range")


def superseded_runs(runs: DataFrame, commits: DataFrame) -> DataFrame:
    """(run_id, superseded_by) for runs whose offsets a later run of the topic holds as well.

    Of several such runs the latest launched is named; launches at the same time are ordered by
    run id.  A run without commits holds nothing, so any later run of its topic supersedes it.
    """
    own = runs.select("run_id", "topic", "launched_at")
    covered = covered_offsets(commits).join(own.select("run_id", "topic"), ["run_id", "topic"], "left_semi").drop("topic")
    needed = own.join(covered.groupBy("run_id").agg(F.count(F.lit(1)).alias("needed")), "run_id", "left")
    later = own.select(F.col("run_id").alias("later"), "topic", F.col("launched_at").alias("later_at"))
    pairs = needed.join(later, "topic").where(
        F.struct("later_at", "later") > F.struct("launched_at", "run_id")
    )
    inner, outer = covered.alias("i"), covered.alias("o")
    held = (
        pairs.select("run_id", "later")
        .join(inner, "run_id")
        .join(outer, (F.col("o.run_id") == F.col("later")) & (F.col("o.partition") == F.col("i.partition")))
        .where("o.start_offset <= i.start_offset and o.end_offset >= i.end_offset")
        .groupBy(F.col("i.run_id").alias("run_id"), "later")
        .agg(F.count(F.lit(1)).alias("held"))
    )
    return (
        pairs.join(held, ["run_id", "later"], "left")
        .where(F.coalesce("held", F.lit(0)) == F.coalesce("needed", F.lit(0)))
        .groupBy("run_id")
        .agg(F.max_by("later", F.struct("later_at", "later")).alias("superseded_by"))
    )


# Ends and commits are compared within blocks of time of this length, then across the blocks.
_LAG_BLOCK_SECONDS = 3600


def batch_lag(commits: DataFrame, ends: DataFrame) -> DataFrame:
    """Per run and micro-batch: offsets of the topic that were still unread when it committed.

    ``ends`` lists observations (topic, partition, observed_at, start_offset, end_offset).  Every
    partition seen by the time of the commit counts, also one without records in the batch: its
    largest end so far, less the furthest offset that this or a lower batch of the run has read
    (without any, the partition's smallest start so far).  A partition never counts as negative.
    """
    batches = commits.groupBy("run_id", "topic", "batch_id").agg(F.max("committed_at").alias("committed_at"))
    ends = ends.withColumn("partition", F.col("partition").cast("int"))
    part = ["topic", "partition"]
    due = batches.join(ends.select(*part).distinct(), "topic")

    seen = ends.select(*part, F.col("observed_at").alias("at"), "start_offset", "end_offset")
    events = seen.unionByName(due.withColumnRenamed("committed_at", "at"), allowMissingColumns=True)
    events = events.withColumn("block", F.floor(F.unix_seconds("at") / _LAG_BLOCK_SECONDS))
    so_far = Window.partitionBy(*part, "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*part).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(*part, "block").agg(F.max("end_offset").alias("e"), F.min("start_offset").alias("s")).select(
        *part, "block", F.max("e").over(earlier).alias("end_before"), F.min("s").over(earlier).alias("start_before")
    )
    known = (
        events.select("*", F.max("end_offset").over(so_far).alias("e"), F.min("start_offset").over(so_far).alias("s"))
        .where("run_id is not null")
        .join(blocks, [*part, "block"])
        .select("run_id", "batch_id", *part, F.greatest("e", "end_before").alias("end"), F.least("s", "start_before").alias("start"))
    )
    read = commits.groupBy("run_id", "batch_id", *part).agg(F.max("end_offset").alias("read"))
    batch_order = Window.partitionBy("run_id", *part).orderBy("batch_id")
    position = F.coalesce(F.max("read").over(batch_order), "start")
    behind = known.join(read, ["run_id", "batch_id", *part], "left").withColumn("behind", F.greatest(F.col("end") - position, F.lit(0)))
    lag = behind.groupBy("run_id", "batch_id").agg(F.sum("behind").alias("lag"))
    return batches.join(lag, ["run_id", "batch_id"], "left").select(
        "run_id", "batch_id", "committed_at", F.coalesce("lag", F.lit(0)).cast("long").alias("lag")
    )

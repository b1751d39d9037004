"""Jobs over recorded stream runs: replaying commit logs, restarting, reconciling.

A replay writes a run's committed micro-batches through the same
``TableIngest`` writer a live stream uses.  Batches are grouped into waves:
wave 1 holds every batch once, wave 2 the batches committed twice (a
replayed batch), and so on.  Each wave is one Spark job, so a run of
thousands of 10-second batches replays in a few jobs while the sink still
sees every replay in order.  A job takes a bounded number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import commits as cm
from sluice.operators.payloads import decode_status, read_specs, split_specs
from sluice.operators.ranges import join_ranges
from sluice.operators.transforms import lowercase_column
from sluice.plans import inputs
from sluice.plans.decoding import TAG_SPEC, TAGS
from sluice.streaming.ingest import TableIngest
from sluice.streaming.runs import fresh_incarnation, fresh_table_name, new_run_id, run_checkpoint, run_table

# Runs the jobs below replay, as recorded in stream_runs.
APPEND_RUN = "sy1762041600000"      # ran to the end of the traffic
STOPPED_RUN = "sy1762048800000"     # stopped at 04:30, last batch never committed
REPLAYED_RUN = "sy1762056000000"    # last batch committed twice

# Batch ids that one job of a replay or backfill covers.
BATCHES_PER_WRITE = 1000


def listed_batches(commits: DataFrame, run_id: str, whole_batches: bool) -> DataFrame:
    """Ranges of a run with the wave (1, 2, ...) in which each is written.

    With ``whole_batches`` a batch replays as a whole: every distinct range of
    the batch is in waves 1 to n, n being the most times any of its ranges is
    listed.  Otherwise each commit row is its own write: the k-th listing of a
    range is in wave k, as a sink that appends every replay sees it.
    """
    c = commits.where(F.col("run_id") == run_id).select(*cm.RANGE_COLS, "committed_at")
    order = Window.partitionBy(*cm.RANGE_COLS).orderBy("committed_at")
    listed = c.withColumn("listing", F.row_number().over(order))
    if not whole_batches:
        return listed
    per_batch = listed.groupBy("run_id", "batch_id").agg(F.max("listing").alias("n_waves"))
    ranges = listed.where(F.col("listing") == 1).drop("listing")
    return ranges.join(per_batch, ["run_id", "batch_id"]).withColumn(
        "listing", F.explode(F.sequence(F.lit(1), F.col("n_waves")))
    ).drop("n_waves")


def batch_messages(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages tagged with the batch whose listed range holds them (copies stay rows)."""
    return join_ranges(messages, ranges.select(*cm.RANGE_COLS)).drop(
        "run_id", "start_offset", "end_offset"
    )


def replay_run(
    spark: SparkSession,
    folder: str,
    run_id: str,
    sink_mode: str = "idempotent",
    fmt: str | None = None,
    table: str | None = None,
    stages=(lowercase_column,),
    preview_rows: int = 10,
    files_per_batch: bool = False,
) -> TableIngest:
    """Write every committed batch of ``run_id`` to a table of the run, wave by wave.

    The table is a new one each time, named after the run (``<db>.<run_id>_<suffix>``), so
    replays can be repeated while tables of earlier ones remain.
    """
    info = inputs.run_info(spark, folder, run_id)
    topic = info["topic"]
    spec = TAG_SPEC if topic == TAGS else inputs.spec_of(spark, folder, topic)
    fmt = fmt or info["sink_format"]
    table = table or fresh_table_name(run_table(run_id, info["db_name"]))
    ingest = TableIngest(
        spark, spec, table, run_checkpoint(spark, table, fresh_incarnation()), topic=topic,
        stages=list(stages), fmt=fmt, on_bad="drop", sink_mode=sink_mode, run_id=run_id,
        preview_rows=preview_rows, files_per_batch=files_per_batch,
    )
    ingest.create_tables()
    listings = listed_batches(
        inputs.commits(spark, folder), run_id, whole_batches=sink_mode != "append"
    ).persist()
    try:
        group = F.floor(F.col("batch_id") / BATCHES_PER_WRITE)
        writes = listings.select("listing", group.alias("group")).distinct().orderBy("listing", "group").collect()
        msgs = inputs.topic(spark, folder, topic)
        for write in writes:
            ranges = listings.where((F.col("listing") == write["listing"]) & (group == write["group"]))
            ingest.write_batches(batch_messages(msgs, ranges), keep="table")
    finally:
        listings.unpersist()
    return ingest


def stream_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every committed batch of a finished run appended to its Parquet table."""
    ingest = replay_run(spark, folder, APPEND_RUN, fmt="parquet")
    return spark.read.table(ingest.table)


def micro_batch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Messages read and rows written per micro-batch of a run, from the sink's own log."""
    ingest = replay_run(spark, folder, APPEND_RUN, fmt="parquet")
    return spark.read.parquet(ingest.sink_log_path).select("batch_id", F.col("n_read").alias("n_messages"), "n_written")


def stream_preview(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows the per-batch preview showed for each batch of a run (at most ten)."""
    ingest = replay_run(spark, folder, APPEND_RUN, fmt="parquet")
    return spark.read.parquet(ingest.sink_log_path).select("batch_id", F.col("n_previewed").alias("n_rows"))


def replayed_batch_idempotent_sink(spark: SparkSession, folder: str) -> DataFrame:
    """A run whose last batch was replayed, into its Parquet table: the replay is skipped."""
    ingest = replay_run(spark, folder, REPLAYED_RUN, sink_mode="idempotent", fmt="parquet")
    return spark.read.table(ingest.table)


def replayed_batch_plain_hive(spark: SparkSession, folder: str) -> DataFrame:
    """The same replay into a plain unpartitioned table: the replayed batch appears again.

    The table is Parquet so every value reads back as written; an RCFile table
    (``fmt="rcfile"``, with Hive support) behaves the same on replay.
    """
    ingest = replay_run(spark, folder, REPLAYED_RUN, sink_mode="append", fmt="parquet")
    return spark.read.table(ingest.table)


def batch_partitioned_hive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch of the replayed run overwrites its own ``batch_id`` partition: one copy each."""
    ingest = replay_run(spark, folder, REPLAYED_RUN, sink_mode="overwrite_partition", fmt="parquet")
    return spark.read.table(ingest.table).select("name", "type", F.col("batch_id").cast("long"))


def restart_same_run(spark: SparkSession, folder: str) -> DataFrame:
    """Restart a stopped run under its own id: resume after its commits, write nothing twice.

    The run's table and sink log are first rebuilt from its committed batches
    (the state the run stopped in).  The restart then reads, per partition,
    from the resume point on, as the next batch; a second restart finds
    nothing new and writes nothing.
    """
    ingest = replay_run(spark, folder, STOPPED_RUN)
    msgs = inputs.topic(spark, folder, ingest.topic)
    for _ in range(2):
        commits = inputs.commits(spark, folder).unionByName(
            spark.read.parquet(ingest.commit_log_path).select(*cm.RANGE_COLS, "committed_at"),
            allowMissingColumns=True,
        )
        points = cm.resume_points(msgs, commits, inputs.runs(spark, folder)).where(
            F.col("run_id") == STOPPED_RUN
        )
        todo = msgs.join(points.select("topic", "partition", "resume_offset"), ["topic", "partition"]).where(
            F.col("offset") >= F.col("resume_offset")
        ).drop("resume_offset")
        next_batch = ingest.next_batch_id()
        ingest.write_batches(todo.withColumn("batch_id", F.lit(next_batch).cast("long")), keep="table")
    return spark.read.table(ingest.table)


def resume_uncommitted_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates each stopped run still has to process when restarted."""
    msgs = inputs.messages(spark, folder)
    points = cm.resume_points(msgs, inputs.commits(spark, folder), inputs.runs(spark, folder))
    return cm.uncommitted_messages(msgs, points)


def consumer_lag_at_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Per stopped run and partition, how far the committed offsets lag the staged end."""
    msgs = inputs.messages(spark, folder)
    points = cm.resume_points(msgs, inputs.commits(spark, folder), inputs.runs(spark, folder))
    return cm.consumer_lag(msgs, points)


def commit_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, overlaps, replays, mismatches and empty ranges in every run's commit log."""
    return cm.commit_log_problems(inputs.commits(spark, folder))


def live_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each run was behind its topic's end whenever a batch committed."""
    return cm.batch_lag(inputs.commits(spark, folder), inputs.topic_ends(spark, folder))


def _message_counts(spark: SparkSession, folder: str) -> DataFrame:
    accepted, _ = split_specs(read_specs(inputs.schemas(spark, folder)))
    status = decode_status(inputs.messages(spark, folder), accepted)
    return cm.message_counts(status)


def batch_ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and batch: messages read, good and bad rows, and the commit time."""
    commits = inputs.commits(spark, folder)
    counts = cm.batch_counts(_message_counts(spark, folder), commits)
    batches = commits.groupBy("run_id", "batch_id").agg(F.max("committed_at").alias("committed_at"))
    return (
        batches.join(counts, ["run_id", "batch_id"], "left")
        .select(
            "run_id", "batch_id",
            F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
            F.coalesce("n_good", F.lit(0)).cast("long").alias("n_good"),
            (F.coalesce("n_messages", F.lit(0)) - F.coalesce("n_good", F.lit(0))).cast("long").alias("n_bad"),
            "committed_at",
        )
    )


def run_table_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each run's table must hold given its commit log and sink format."""
    commits = inputs.commits(spark, folder)
    runs = inputs.runs(spark, folder).select("run_id", "table_name", "sink_format")
    counts = _message_counts(spark, folder)
    fmts = runs.select("run_id", "sink_format")
    per_range = cm.run_ranges(commits, distinct=True).join(fmts, "run_id").where(F.col("sink_format") != "rcfile")
    per_row = commits.select(*cm.RANGE_COLS).join(fmts, "run_id").where(F.col("sink_format") == "rcfile")
    ranges = per_range.select(*cm.RANGE_COLS).unionByName(per_row.select(*cm.RANGE_COLS))
    expected = (
        join_ranges(counts, ranges.hint("shuffle_hash"))
        .groupBy("run_id")
        .agg(F.sum("n_good").alias("expected_rows"))
    )
    return runs.join(expected, "run_id", "left").select(
        "run_id", "table_name", "sink_format",
        F.coalesce("expected_rows", F.lit(0)).cast("long").alias("expected_rows"),
    )


def backfill(ingest: TableIngest, messages: DataFrame, max_offsets: int) -> None:
    """Write ``messages`` batch by batch, each of ``max_offsets`` offsets per partition, to the end.

    One write takes up to ``BATCHES_PER_WRITE`` consecutive batches, each with its own entries in
    the logs, and is logged before the next one starts, so a backfill that was stopped continues
    after its last write.
    """
    bounds = cm.partition_bounds(messages)
    parts = bounds.collect()  # one row per Kafka partition
    if not parts:
        return
    starts = ingest.spark.createDataFrame(parts, bounds.schema)
    n_batches = max((p["max_offset"] - p["min_offset"]) // max_offsets for p in parts) + 1
    batches = cm.rate_limited_batches(messages, F.broadcast(starts), max_offsets)
    ingest.write_in_groups(batches, n_batches, BATCHES_PER_WRITE)


def rate_limited_backfill(spark: SparkSession, folder: str, max_offsets: int = 1000) -> DataFrame:
    """Replay user-tags in batches of at most ``max_offsets`` offsets per partition.

    Batch ``k`` covers offsets ``s + k*max .. s + (k+1)*max - 1`` of every
    partition (``s`` its smallest offset) and is written by one task, to a
    file of its own.  All rows land in the run table; the result is the
    messages read and rows written per batch, from the sink's log.
    """
    run_id = new_run_id()
    table = run_table(run_id)
    ingest = TableIngest(
        spark, TAG_SPEC, table, run_checkpoint(spark, table), topic=TAGS,
        stages=[lowercase_column], on_bad="drop", run_id=run_id, files_per_batch=True,
    )
    ingest.create_tables()
    backfill(ingest, inputs.topic(spark, folder, TAGS), max_offsets)
    return spark.read.parquet(ingest.sink_log_path).select(
        "batch_id", F.col("n_read").alias("n_messages"), "n_written"
    )


# Reference SQL (DuckDB dialect, over tables registered under their names),
# used by the tests to check the jobs above on small data.

_RESUME_POINTS_SQL = """
stopped AS (SELECT run_id, topic FROM stream_runs WHERE stopped_at IS NOT NULL),
parts AS (SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset
          FROM messages GROUP BY topic, "partition"),
ends AS (SELECT run_id, topic, "partition", max(end_offset) AS committed_end
         FROM offset_commits GROUP BY run_id, topic, "partition"),
points AS (
  SELECT s.run_id, s.topic, p."partition", e.committed_end, p.max_offset,
         coalesce(e.committed_end, p.min_offset) AS resume_offset
  FROM stopped s JOIN parts p ON p.topic = s.topic
  LEFT JOIN ends e ON e.run_id = s.run_id AND e.topic = s.topic AND e."partition" = p."partition"
)"""

RESUME_UNCOMMITTED_SQL = f"""
WITH {_RESUME_POINTS_SQL}
SELECT DISTINCT pt.run_id, m.topic, m."partition", m."offset"
FROM messages m JOIN points pt ON m.topic = pt.topic AND m."partition" = pt."partition"
WHERE m."offset" >= pt.resume_offset
"""

CONSUMER_LAG_SQL = f"""
WITH {_RESUME_POINTS_SQL}
SELECT pt.run_id, pt."partition", pt.committed_end, pt.max_offset + 1 AS latest_end,
       (SELECT count(DISTINCT m."offset") FROM messages m
        WHERE m.topic = pt.topic AND m."partition" = pt."partition"
          AND (pt.committed_end IS NULL OR m."offset" >= pt.committed_end)) AS lag
FROM points pt
"""

COMMIT_LOG_PROBLEMS_SQL = """
WITH b AS (
  SELECT run_id, topic, "partition", batch_id, count(*) AS n_listed,
         count(DISTINCT (start_offset, end_offset)) AS n_ranges,
         min(start_offset) AS s, max(end_offset) AS e,
         max(CASE WHEN end_offset <= start_offset THEN 1 ELSE 0 END) AS any_empty
  FROM offset_commits GROUP BY run_id, topic, "partition", batch_id
),
q AS (SELECT *, lag(e) OVER (PARTITION BY run_id, topic, "partition" ORDER BY batch_id) AS prev_end FROM b)
SELECT run_id, topic, "partition", batch_id, 'gap' AS problem FROM q WHERE s > prev_end
UNION ALL SELECT run_id, topic, "partition", batch_id, 'overlap' FROM q WHERE s < prev_end
UNION ALL SELECT run_id, topic, "partition", batch_id, 'replayed' FROM q WHERE n_listed > 1 AND n_ranges = 1
UNION ALL SELECT run_id, topic, "partition", batch_id, 'mismatch' FROM q WHERE n_ranges > 1
UNION ALL SELECT run_id, topic, "partition", batch_id, 'empty' FROM q WHERE any_empty = 1
"""

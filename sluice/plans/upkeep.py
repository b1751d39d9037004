"""Jobs that look after tables once they are written.

Repairing what an ingest had to leave out, keeping a table of current states, compacting the small
files of a live run, and finding the tables that later runs have replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.avro import NULL_PAYLOAD, Field, decode_avro, parse_spec
from sluice.operators import commits as cm
from sluice.operators.ranges import join_ranges
from sluice.operators.transforms import Stage, lowercase_column
from sluice.plans import inputs
from sluice.plans.decoding import CATALOG, CATALOG_SPEC, TAG_SPEC, TAGS
from sluice.plans.runs import APPEND_RUN, replay_run
from sluice.sinks.tables import compact_table, create_table, merge_by_key, merge_latest, replace_rows, with_offset_block
from sluice.sources.messages import key_text
from sluice.streaming.runs import fresh_table_name, new_run_id, run_table

# -- current states -----------------------------------------------------------

ITEM_ORDER = ["updated_at", "partition", "offset"]


def item_changes(messages: DataFrame, spec: str = CATALOG_SPEC) -> DataFrame:
    """What each message says of its item: new attributes, or that the item is deleted.

    Messages without a key and unreadable ones say nothing; a null payload deletes.
    """
    named = messages.select(key_text("key").alias("item_key"), F.col("timestamp").alias("updated_at"), "partition", "offset", "value")
    keep = ["item_key", *ITEM_ORDER]
    decoded = decode_avro(named.where("item_key is not null"), spec, keep=keep)
    deleted = F.coalesce(F.col("decode_error") == NULL_PAYLOAD, F.lit(False))
    readable = decoded.withColumn("deleted", deleted).where("deleted or decode_error is null")
    return readable.select("item_key", *[f.name for f in parse_spec(spec)], *ITEM_ORDER, "deleted")


def catalog_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current attributes of every catalog item: messages loaded, then later ones merged in."""
    table = f"{run_table(new_run_id())}_items"
    for messages in (inputs.messages(spark, folder), inputs.later_messages(spark, folder)):
        changes = item_changes(messages.where(F.col("topic") == CATALOG))
        create_table(spark, table, changes.schema, if_not_exists=True)
        merge_latest(changes, table, ["item_key"], ITEM_ORDER, remove_old=True)
    return spark.read.table(table).where("not deleted").select("item_key", "name", "type", "brand", "updated_at")


# -- quarantined messages -----------------------------------------------------

_COORDINATE = ["partition", "offset"]
_TRACES = "transform(filter(headers, h -> h.key = 'trace-id' and h.value is not null), h -> h.value)"


def _decoded(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Coordinates, payload, trace ids, decoded fields and ``decode_error``."""
    if "traces" not in messages.columns:
        messages = messages.withColumn("traces", F.expr(_TRACES))
    source = messages.select(*_COORDINATE, F.col("value").alias("payload"), "traces")
    return decode_avro(source, list(fields), value_col="payload")


def replay_quarantine(
    resent: DataFrame, table: str, quarantine: str, spec: str, stages: Sequence[Stage] = (), remove_old: bool = False
) -> int:
    """Write the quarantined messages that can be read now to their table; returns how many.

    A message can be read if its stored payload fits ``spec``, which may have been corrected, or if
    its producer sent it again: then the ``resent`` message with an equal trace id and the highest
    offset stands for it.  It keeps its own partition and offset.  Repaired messages leave the
    quarantine only once they are in the table, so that a replay can be stopped and repeated.
    """
    spark, fields = resent.sparkSession, parse_spec(spec)
    values = F.struct(*[f.name for f in fields]).alias("record")
    held = spark.read.table(quarantine)
    fixed = _decoded(held, fields).where("decode_error is null").select(*_COORDINATE, values)
    good = _decoded(resent, fields).where("decode_error is null")
    by_trace = good.select("partition", F.explode("traces").alias("trace"), F.col("offset").alias("sent_at"), values)
    last = by_trace.groupBy("partition", "trace").agg(F.max("sent_at").alias("sent_at"), F.max_by("record", "sent_at").alias("record"))
    again = (
        held.select(*_COORDINATE, F.explode("traces").alias("trace"))
        .join(last, ["partition", "trace"])
        .groupBy(*_COORDINATE)
        .agg(F.max_by("record", "sent_at").alias("record"))
    )
    repaired = fixed.unionByName(again.join(fixed, _COORDINATE, "left_anti"))
    rows = repaired.select(*_COORDINATE, "record.*")
    for stage in stages:
        rows = stage(rows)
    n = merge_by_key(with_offset_block(rows), table, _COORDINATE, ["partition", "offset_block"])
    spark.catalog.refreshTable(table)
    left = held.join(spark.read.table(table).select(*_COORDINATE), _COORDINATE, "left_anti")
    replace_rows(left, quarantine, remove_old=remove_old)
    return n


def _lower_name(rows: DataFrame) -> DataFrame:
    return lowercase_column(rows, "name")


def ingest_with_quarantine(messages: DataFrame, table: str, quarantine: str, spec: str, stages: Sequence[Stage] = ()) -> None:
    """Write messages to a new table keyed by partition and offset, unreadable ones to another."""
    spark, fields = messages.sparkSession, parse_spec(spec)
    decoded = _decoded(messages, fields)
    good = decoded.where("decode_error is null").select(*_COORDINATE, *[f.name for f in fields])
    for stage in stages:
        good = stage(good)
    good = with_offset_block(good)
    create_table(spark, table, good.schema, partition_by=["partition", "offset_block"])
    merge_by_key(good, table, _COORDINATE)
    bad = decoded.where("decode_error is not null").select(
        *_COORDINATE, F.col("payload").alias("value"), F.col("decode_error").alias("reason"), "traces"
    )
    create_table(spark, quarantine, bad.schema)
    bad.dropDuplicates(_COORDINATE).write.insertInto(quarantine)


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """A finished run's table once the messages that its producers sent again are repaired."""
    table = fresh_table_name(run_table(APPEND_RUN))
    quarantine = f"{table}_quarantine"
    ranges = cm.run_ranges(inputs.commits(spark, folder), APPEND_RUN)
    messages = join_ranges(inputs.topic(spark, folder, TAGS), ranges, how="left_semi")
    ingest_with_quarantine(messages, table, quarantine, TAG_SPEC, [_lower_name])
    resent = inputs.later_messages(spark, folder).where(F.col("topic") == TAGS)
    replay_quarantine(resent, table, quarantine, TAG_SPEC, [_lower_name], remove_old=True)
    return spark.read.table(table).select(*_COORDINATE, "name", "type")


# -- run tables ---------------------------------------------------------------


def compact_run_table(spark: SparkSession, folder: str) -> DataFrame:
    """A run's table, written batch by batch, after its many small files became few."""
    ingest = replay_run(spark, folder, APPEND_RUN, fmt="parquet", preview_rows=0, files_per_batch=True)
    compact_table(spark, ingest.table, remove_old=True)
    return spark.read.table(ingest.table)


def superseded_run_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run tables that can be dropped, as a later run of the topic holds all their offsets."""
    runs = inputs.runs(spark, folder)
    found = cm.superseded_runs(runs, inputs.commits(spark, folder))
    return runs.join(found, "run_id").select("run_id", "db_name", "table_name", "superseded_by")

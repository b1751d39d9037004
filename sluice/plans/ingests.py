"""Streaming ingest jobs: topic messages to run tables.

Each job launches a run (``sy<launch millis>``), creates the run's table
before the first batch, streams the staged message files of a data folder
with the message schema declared, decodes and transforms every micro-batch
and appends it to the table.  A live run takes one micro-batch per
processing-time trigger (10 s) until stopped; the jobs here are bounded runs,
which use Spark's ``availableNow`` trigger to process everything present and
then stop by themselves.  The returned DataFrame is the table as the run
left it.

With a Kafka deployment the file stream is swapped for
``sluice.sources.stream_topic``; nothing downstream changes.
"""

from __future__ import annotations

import logging
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.avro import Field, parse_spec, spec_schema
from sluice.operators.payloads import read_specs, rejected_specs, split_specs
from sluice.operators.specs import resolution
from sluice.operators.transforms import lowercase_column, trim_upper
from sluice.plans import inputs
from sluice.plans.decoding import CATALOG, CATALOG_SPEC, TAG_SPEC, TAGS, TELEMETRY
from sluice.sinks.tables import change_schema, create_table, merge_by_key, quote, with_offset_block
from sluice.sources.messages import MESSAGE_SCHEMA, key_text, stream_message_files
from sluice.streaming.ingest import BadMessageError, TableIngest, decode_messages, run_until_drained
from sluice.streaming.runs import fresh_incarnation, new_run_id, run_checkpoint, run_table

log = logging.getLogger("sluice.jobs")

TRIGGER_SECONDS = 10
SOURCE_FILE = "__file"
#: Telemetry after its producers reordered and widened fields, dropped ``raw`` and planned ``site``.
NEW_TELEMETRY_SPEC = "sensor:string,reading_id:long,value:double,scale:double,count:long,ok:boolean,site:string"
# Files of about this size form a micro-batch, so that a backlog is not cached as a whole.
BATCH_BYTES = 16 << 30


class SchemaMismatch(RuntimeError):
    """A staged message file whose columns differ from the declared message schema."""


def check_file_schemas(spark: SparkSession, files: list[str], expected: T.StructType = MESSAGE_SCHEMA) -> None:
    """Fail when a file's own schema differs from ``expected`` (names and types)."""
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    for path in files:
        got = [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(path).schema.fields]
        if got != want:
            raise SchemaMismatch(f"{path}: columns {got} differ from the declared {want}")


class FileCheckedIngest(TableIngest):
    """A ``TableIngest`` that first checks the schema of each micro-batch's files.

    The stream carries messages of every topic with the name of their file; they are decoded
    once their files have passed.
    """

    def decode(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))

    def foreach_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        files = batch_df.select(SOURCE_FILE).distinct().collect()
        check_file_schemas(self.spark, sorted(unquote(r[0]) for r in files))
        super().foreach_batch(super().decode(batch_df), batch_id)


def ddl_schema(spark: SparkSession, ddl: str) -> T.StructType:
    return spark.createDataFrame([], ddl).schema


def message_stream(spark: SparkSession, folder: str, name: str = inputs.MESSAGES_FILE) -> DataFrame:
    """The staged message files of a data folder as a stream."""
    # a pattern, so that one file and a folder of part files are both read as a stream
    path = f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]"
    return stream_message_files(spark, path, max_bytes_per_trigger=BATCH_BYTES)


def launch(
    spark: SparkSession,
    source: str | DataFrame,
    topic: str,
    spec: str | list[Field],
    stages=(),
    fmt: str = "parquet",
    on_bad: str = "drop",
    run_id: str | None = None,
    table: str | None = None,
    replace: bool = False,
    checked_files: bool = False,
    trigger_seconds: int = TRIGGER_SECONDS,
    bounded: bool = True,
    drain: bool = False,
    resume: bool = False,
    checkpoint: str | None = None,
    writer: type[TableIngest] = TableIngest,
    **options,
) -> TableIngest:
    """Run one ingest of ``topic`` into a run table and return its writer.

    ``source`` is a data folder or a stream of messages.
    A bounded run processes what is present with the ``availableNow``
    trigger and stops.  Otherwise the stream takes one micro-batch per
    ``trigger_seconds``: with ``drain`` it is stopped once everything present
    is processed, else it keeps running until ``ingest.stop()``.
    With ``resume`` the run ``run_id`` goes on in its table, after the last message it has read;
    another ``checkpoint`` lets it read a source from the start. ``options`` go to the ``writer``.
    """
    run_id = run_id or new_run_id()
    table = table or run_table(run_id)
    checkpoint = checkpoint or run_checkpoint(spark, table, fresh_incarnation() if replace else None)
    cls = FileCheckedIngest if checked_files else writer
    ingest = cls(
        spark, spec, table, checkpoint, topic=topic, stages=stages, fmt=fmt,
        on_bad=on_bad, run_id=run_id, **options,
    )
    ingest.create_tables(replace=replace, if_not_exists=resume)
    stream = message_stream(spark, source) if isinstance(source, str) else source
    if bounded:
        ingest.run_to_end(ingest.start(stream, available_now=True))
    elif drain:
        ingest.run_to_end(ingest.start(stream, trigger_seconds=trigger_seconds))
    else:
        ingest.query = ingest.start(stream, trigger_seconds=trigger_seconds)
    return ingest


def _read(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.table(table)


def topic_message_read(spark: SparkSession, folder: str) -> DataFrame:
    """Stream user-tags from its earliest offset into a run table of raw messages.

    Keys become text (invalid UTF-8 as U+FFFD), payload bytes stay untouched.
    The table is written by Spark's file sink, whose own log makes every
    micro-batch land exactly once.
    """
    run_id = new_run_id()
    table = f"{run_table(run_id)}_messages"
    stream = message_stream(spark, folder).where(F.col("topic") == TAGS).select(
        key_text("key").alias("msg_key"), "value", "partition", "offset"
    )
    create_table(spark, table, stream.schema)
    query = (
        stream.writeStream.option("checkpointLocation", f"{run_checkpoint(spark, table)}/stream")
        .trigger(availableNow=True)
        .toTable(table)
    )
    run_until_drained(query)
    spark.catalog.refreshTable(table)
    return _read(spark, table)


def tag_topic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """user-tags decoded, name lower-cased, appended to a new Parquet run table.

    Runs as the live job does, one micro-batch per 10-second processing-time
    trigger, and is stopped once every staged message is processed.
    """
    ingest = launch(spark, folder, TAGS, TAG_SPEC, stages=[lowercase_column], bounded=False, drain=True)
    return _read(spark, ingest.table)


def tag_topic_ingest_rcfile(spark: SparkSession, folder: str) -> DataFrame:
    """As ``tag_topic_ingest``, into a Hive RCFile table with the text columnar SerDe."""
    ingest = launch(spark, folder, TAGS, TAG_SPEC, stages=[lowercase_column], fmt="rcfile")
    return _read(spark, ingest.table)


def rcfile_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded, lower-cased user-tags rows written to an RCFile table and read back."""
    return tag_topic_ingest_rcfile(spark, folder)


def message_file_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """user-tags from staged message files, each file's schema checked against the declared one."""
    ingest = launch(spark, folder, TAGS, TAG_SPEC, stages=[lowercase_column], checked_files=True)
    return _read(spark, ingest.table)


def ingest_after_spec_change(spark: SparkSession, folder: str) -> DataFrame:
    """telemetry in one table whose record spec changes between two stagings of messages.

    Rows written before the change stay where they are and are read by the new spec. Producers
    still send the old layout, so later payloads are decoded by it and resolved to the new one.
    """
    old = inputs.fields_of(spark, folder, TELEMETRY)
    first = launch(spark, folder, TELEMETRY, old)
    to_new_spec = resolution(old, NEW_TELEMETRY_SPEC)
    change_schema(spark, first.table, spec_schema(parse_spec(NEW_TELEMETRY_SPEC)))
    launch(
        spark, message_stream(spark, folder, inputs.LATER_MESSAGES_FILE), TELEMETRY, old, stages=[to_new_spec],
        run_id=first.run_id, resume=True, checkpoint=run_checkpoint(spark, first.table, fresh_incarnation()),
    )
    return _read(spark, first.table)


def telemetry_topic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """telemetry decoded by its registered typed spec into the run's ORC table."""
    spec = inputs.spec_of(spark, folder, TELEMETRY)
    ingest = launch(spark, folder, TELEMETRY, spec, fmt="orc")
    return _read(spark, ingest.table)


def empty_topic_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest of legacy-tags, a topic without messages: the table exists, empty, with the spec's columns."""
    spec = inputs.spec_of(spark, folder, "legacy-tags")
    ingest = launch(spark, folder, "legacy-tags", spec)
    return _read(spark, ingest.table)


def ingest_quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """user-tags ingest that sends unreadable messages to a quarantine table; returns that table."""
    ingest = launch(spark, folder, TAGS, TAG_SPEC, stages=[lowercase_column], on_bad="quarantine")
    return _read(spark, ingest.quarantine_table)


def ingest_flag_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """user-tags ingest that keeps unreadable messages in the table, flagged with a reason."""
    ingest = launch(spark, folder, TAGS, TAG_SPEC, stages=[lowercase_column], on_bad="flag")
    return _read(spark, ingest.table)


def ingest_fail_on_bad_message(spark: SparkSession, folder: str) -> DataFrame:
    """The default policy: the ingest stops at the first unreadable message.

    Returns one row saying whether the run failed, its error and how many rows
    the table held when it stopped.
    """
    run_id = new_run_id()
    table = run_table(run_id)
    ingest = TableIngest(
        spark, TAG_SPEC, table, run_checkpoint(spark, table), topic=TAGS,
        stages=[lowercase_column], on_bad="fail", run_id=run_id,
    )
    ingest.create_tables()
    query = ingest.start(message_stream(spark, folder), available_now=True)
    failed, message = False, None
    try:
        ingest.run_to_end(query)
    except Exception as exc:  # the query surfaces the batch's BadMessageError
        failed, message = True, str(exc)
        if BadMessageError.__name__ not in message and "unreadable message" not in message:
            raise
    n = spark.read.table(table).count()
    return spark.createDataFrame(
        [(failed, message, n)], "failed boolean, error string, rows_in_table bigint"
    )


def custom_transform(spark: SparkSession, folder: str) -> DataFrame:
    """user-tags ingest with a user stage after lower-casing: type trimmed and upper-cased."""
    ingest = launch(spark, folder, TAGS, TAG_SPEC, stages=[lowercase_column, trim_upper])
    return _read(spark, ingest.table)


def replay_from_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """Two launches with fresh run ids; each reads every retained user-tags message."""
    counts = []
    for run in (1, 2):
        ingest = launch(spark, folder, TAGS, TAG_SPEC, stages=[lowercase_column])
        counts.append((run, ingest.table))
    parts = []
    for run, table in counts:
        ck = run_checkpoint(spark, table)
        parts.append(
            spark.read.parquet(f"{ck}/sink_log").agg(F.sum("n_read").alias("n_rows"))
            .select(F.lit(run).alias("run"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
        )
    return parts[0].unionByName(parts[1])


def run_scoped_table(spark: SparkSession, folder: str) -> DataFrame:
    """Two launches, each into its own ``test.sy<launch millis>`` table; both tables read back."""
    tables = []
    for _ in range(2):
        ingest = launch(spark, folder, TAGS, TAG_SPEC, stages=[lowercase_column])
        tables.append(ingest.table)
    first, second = (spark.read.table(t) for t in tables)
    return first.select(F.lit(1).alias("run"), "*").unionByName(second.select(F.lit(2).alias("run"), "*"))


def create_or_replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load a table from user-tags, then replace it with catalog-attrs fields 0 and 1."""
    run_id = new_run_id()
    table = run_table(run_id)
    launch(spark, folder, TAGS, TAG_SPEC, run_id=run_id, table=table)

    def first_two(df: DataFrame) -> DataFrame:
        return df.select(*df.columns[:2])

    launch(spark, folder, CATALOG, CATALOG_SPEC, stages=[first_two], run_id=run_id, table=table, replace=True)
    return _read(spark, table)


def exactly_once_merge_by_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert decoded user-tags rows by (topic, partition, offset); merging again changes nothing.

    The table is partitioned by topic, Kafka partition and offset block, so
    each merge reads only the keys of the blocks its rows fall in.
    """
    table = run_table(new_run_id())
    schema = "topic string, partition int, offset bigint, name string, type string, offset_block bigint"
    create_table(spark, table, ddl_schema(spark, schema), partition_by=["topic", "partition", "offset_block"])
    rows = decode_messages(inputs.topic(spark, folder, TAGS), TAG_SPEC)
    good = rows.where(F.col("decode_error").isNull()).select("topic", "partition", "offset", "name", "type")
    good = with_offset_block(lowercase_column(good, "name"))
    keys = ["topic", "partition", "offset"]
    prune = ["topic", "partition", "offset_block"]
    first = merge_by_key(good, table, keys, prune)
    again = merge_by_key(good, table, keys, prune)
    log.info("merge into %s: %d new rows, then %d on the repeat", table, first, again)
    return _read(spark, table).select("topic", "partition", "offset", "name", "type")


def spec_driven_topic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic decoded by its registered spec into one long row per field.

    Rejected specs are written, with their reason, to a table of their own.
    Each accepted topic is decoded once into a typed table (partition and
    offset, then the spec's fields), and the long rows are read from there.
    """
    specs = read_specs(inputs.schemas(spark, folder))
    accepted, _ = split_specs(specs)
    run_id = new_run_id()
    rejected_table = f"{run_table(run_id)}_rejected_specs"
    create_table(spark, rejected_table, ddl_schema(spark, "topic string, spec string, reason string"))
    rejected_specs(spark, specs).write.insertInto(rejected_table)
    msgs = inputs.messages(spark, folder)
    coords = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
    parts = []
    for number, (topic, fields) in enumerate(accepted.items()):
        typed_table = f"{run_table(run_id)}_{number}_{re.sub(r'[^A-Za-z0-9_]', '_', topic)}"
        create_table(spark, typed_table, T.StructType(coords.fields + spec_schema(fields).fields))
        dec = decode_messages(msgs, fields, topic).where(F.col("decode_error").isNull())
        dec.select("partition", "offset", *[quote(f.name) for f in fields]).write.insertInto(typed_table)
        typed = spark.read.table(typed_table)
        texts = []
        for pos, f in enumerate(fields):
            c = F.col(quote(f.name))
            text = F.lower(F.hex(c)) if f.kind == "bytes" else c.cast("string")
            texts.append(F.struct(F.lit(pos).alias("field_pos"), F.lit(f.name).alias("field_name"), text.alias("value_text")))
        parts.append(typed.select(F.lit(topic).alias("topic"), "partition", "offset", F.inline(F.array(*texts))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

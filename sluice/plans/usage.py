"""Jobs on what the topics say: related tags, tagging sessions, sensor statistics, a cleaned topic.

Those that read a topic as a stream process the staged files of a data folder and stop; with Kafka
as their source they run on, and their tables can be read at any time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import usage
from sluice.operators.transforms import lowercase_column
from sluice.plans.decoding import TAG_SPEC, TAGS, TELEMETRY, TELEMETRY_SPEC, decoded_topic
from sluice.plans.ingests import message_stream
from sluice.sources.messages import key_text
from sluice.streaming.ingest import decode_messages, run_until_drained
from sluice.streaming.publish import publish, republished
from sluice.streaming.runs import new_run_id, run_checkpoint, run_table
from sluice.streaming.summaries import Summary

#: Key of all users without a name of their own.
SHARED_KEY = "anonymous"


def publish_clean_topic(spark: SparkSession, folder: str) -> DataFrame:
    """user-tags with lower-cased names, written as messages of a new topic."""
    checkpoint = run_checkpoint(spark, run_table(new_run_id()))
    clean = republished(message_stream(spark, folder), TAGS, TAG_SPEC, [partial(lowercase_column, column="name")])
    run_until_drained(publish(clean, f"{checkpoint}/stream", folder=f"{checkpoint}/topic", available_now=True))
    return spark.read.schema(clean.schema).parquet(f"{checkpoint}/topic")


def related_tags(spark: SparkSession, folder: str) -> DataFrame:
    """For every tag name, the ten names most often used by the same users, as suggestions."""
    tags = lowercase_column(decoded_topic(spark, folder, TAGS, TAG_SPEC, ("key",)), "name")
    uses = tags.select(key_text("key").alias("user"), "name").where((F.col("user") != SHARED_KEY) & (F.col("name") != ""))
    return usage.related_names(uses)


def _summarised(spark: SparkSession, rows: DataFrame, summary: Summary) -> DataFrame:
    table = run_table(new_run_id())
    run_until_drained(summary.start(rows, table, run_checkpoint(spark, table), available_now=True))
    return summary.read(spark, table)


def sensor_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute statistics of every sensor; late readings count in their own window."""
    readings = decode_messages(message_stream(spark, folder), TELEMETRY_SPEC, TELEMETRY, also=["timestamp"])
    start = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 300) * 300).alias("window_start")
    rows = readings.where(F.col("decode_error").isNull()).select("partition", "offset", start, "sensor", "value", "ok")
    return usage.sensor_statistics(_summarised(spark, rows, usage.sensor_parts()))


def tagging_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of every user-tags key, which end after 30 quiet minutes."""
    tags = decode_messages(message_stream(spark, folder), TAG_SPEC, TAGS, also=["key", "timestamp"])
    good = lowercase_column(tags.where("decode_error is null and key is not null and timestamp is not null"), "name")
    rows = good.select("partition", "offset", key_text("key").alias("user_key"), F.unix_micros("timestamp").alias("at"), "name")
    parts = _summarised(spark, rows.withColumn("slot", usage.time_slot("at")), usage.tagging_parts())
    return usage.sessions(parts)

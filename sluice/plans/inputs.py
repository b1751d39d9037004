"""Reading a data folder: messages, commit logs, runs and the spec registry.

A data folder holds one Parquet dataset per table (``<folder>/<table>.parquet``).
Jobs take the folder as an argument and never name one themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.avro import Field, parse_spec
from sluice.sources.messages import MESSAGE_SCHEMA

MESSAGES_FILE = "messages.parquet"
LATER_MESSAGES_FILE = "later_messages.parquet"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, "messages"))


def topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return messages(spark, folder).where(F.col("topic") == name)


def later_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of a second staging, which carries the partitions on."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, "later_messages"))


def topic_ends(spark: SparkSession, folder: str) -> DataFrame:
    """How far each partition reached, over time."""
    return spark.read.parquet(table_path(folder, "topic_end_offsets"))


def commits(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "offset_commits"))


def runs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "stream_runs"))


def schemas(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "topic_schemas"))


def spec_of(spark: SparkSession, folder: str, topic_name: str) -> str:
    """The raw spec registered for one topic (one registry row, read on the driver)."""
    rows = schemas(spark, folder).where(F.col("topic") == topic_name).select("spec").collect()
    if not rows:
        raise KeyError(f"no spec registered for topic {topic_name!r}")
    return rows[0]["spec"]


def fields_of(spark: SparkSession, folder: str, topic_name: str) -> list[Field]:
    return parse_spec(spec_of(spark, folder, topic_name))


def run_info(spark: SparkSession, folder: str, run_id: str) -> dict:
    rows = runs(spark, folder).where(F.col("run_id") == run_id).collect()
    if not rows:
        raise KeyError(f"no run {run_id!r}")
    return rows[0].asDict()

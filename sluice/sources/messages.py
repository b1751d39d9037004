"""Topic messages: the rows a Kafka source delivers, read as batches or streams.

Every reader returns Kafka's source columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``, ``headers``), so
the decoding and sink stages downstream do not care whether the messages came
from a broker or from staged files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kafka source columns (with headers), as Spark's Kafka connector produces them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType(), True),
                        T.StructField("value", T.BinaryType(), True),
                    ]
                ),
                True,
            ),
            True,
        ),
    ]
)

COORDINATE = ["topic", "partition", "offset"]


def key_text(key: Column | str = "key") -> Column:
    """Message key bytes as UTF-8 text, invalid sequences as U+FFFD; null stays null."""
    key = F.col(key) if isinstance(key, str) else key
    return F.make_valid_utf8(key.cast("string"))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Staged messages (Parquet files with the Kafka source columns) as a batch."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_topic_batch(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """One topic of the staged messages; the topic filter reaches the Parquet scan."""
    return read_messages(spark, path).where(F.col("topic") == topic)


def stream_message_files(
    spark: SparkSession,
    directory: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Staged message files in ``directory`` as a stream, with the schema declared.

    The file source keeps the names of the files it has read in the query's
    checkpoint, so each file is read once and new files are picked up on the
    next trigger.  ``file_glob`` selects the files within the directory.
    A micro-batch takes at most ``max_files_per_trigger`` files, or files of about
    ``max_bytes_per_trigger`` bytes; only one of the two can be given.
    """
    reader = (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(directory)


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """One Kafka topic as a stream, from ``starting_offsets`` (``earliest`` replays it).

    ``starting_offsets`` may also be Kafka's JSON form, for example the resume
    points of a stopped run (see ``sluice.operators.commits.kafka_starting_offsets``).
    Consumer identity is owned by the query's checkpoint: a new checkpoint is a
    new consumer that starts from ``starting_offsets``.  Needs the
    ``spark-sql-kafka-0-10`` package on the cluster.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic, key as text, payload bytes untouched."""
    return messages.where(F.col("topic") == topic).select(
        key_text("key").alias("msg_key"), "value", "partition", "offset"
    )

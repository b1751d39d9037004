"""Offset audits of staged messages: coverage, gaps, copies and late records.

All of them first reduce messages to one row per (topic, partition, offset)
with a map-side combine, so a coordinate staged many times costs one row after
the first stage.  Questions that need offset order inside a Kafka partition
(gaps, running maxima) are answered in two levels: exactly inside fixed-size
offset buckets, then across the much smaller per-bucket summaries.  No task
ever holds a whole Kafka partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.ranges import DEFAULT_BUCKET

PARTITION = ["topic", "partition"]


def coordinates(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) with the number of staged copies."""
    return messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Rows, distinct offsets, offset range and missing offsets per topic partition."""
    return (
        coordinates(messages)
        .groupBy(*PARTITION)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_offsets"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
        .withColumn("n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets"))
    )


def offset_gaps(messages: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Each maximal run of absent offsets strictly inside a partition's staged range."""
    offs = coordinates(messages).select(
        *PARTITION, "offset", F.floor(F.col("offset") / bucket_size).alias("bucket")
    )
    in_bucket = Window.partitionBy(*PARTITION, "bucket").orderBy("offset")
    inner = (
        offs.withColumn("prev", F.lag("offset").over(in_bucket))
        .where(F.col("offset") - F.col("prev") > 1)
        .select(*PARTITION, (F.col("prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    )
    per_bucket = offs.groupBy(*PARTITION, "bucket").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    across = Window.partitionBy(*PARTITION).orderBy("bucket")
    cross = (
        per_bucket.withColumn("prev_hi", F.lag("hi").over(across))
        .where(F.col("lo") - F.col("prev_hi") > 1)
        .select(*PARTITION, (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(cross).withColumn(
        "n_missing", F.col("gap_end") - F.col("gap_start") + 1
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Coordinates staged more than once, with their number of copies."""
    return coordinates(messages).where(F.col("copies") > 1)


def late_messages(
    messages: DataFrame, max_delay_seconds: float = 60.0, bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    """Create-time records stamped more than ``max_delay_seconds`` before an earlier offset.

    For each record the reference time is the largest timestamp among records
    of the same partition with a smaller offset: the running maximum is taken
    inside offset buckets and carried in from the maxima of earlier buckets.
    """
    recs = (
        messages.where(F.col("timestampType") == 0)
        .groupBy("topic", "partition", "offset")
        .agg(F.max(F.unix_micros("timestamp")).alias("ts"))
        .withColumn("bucket", F.floor(F.col("offset") / bucket_size))
    )
    in_bucket = Window.partitionBy(*PARTITION, "bucket")
    before = in_bucket.orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = recs.withColumn("local_max", F.max("ts").over(before)).withColumn(
        "bucket_max", F.max("ts").over(in_bucket)
    )
    earlier_buckets = Window.partitionBy(*PARTITION).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = (
        local.groupBy(*PARTITION, "bucket")
        .agg(F.max("bucket_max").alias("bucket_max"))
        .withColumn("carry_max", F.max("bucket_max").over(earlier_buckets))
        .drop("bucket_max")
    )
    prev_max = F.greatest(F.col("local_max"), F.col("carry_max"))
    return (
        local.join(carry, on=[*PARTITION, "bucket"], how="left")
        .withColumn("lateness_us", prev_max - F.col("ts"))
        .where(F.col("lateness_us") > int(max_delay_seconds * 1_000_000))
        .select(*PARTITION, "offset", (F.col("lateness_us") / 1_000_000.0).alias("lateness_seconds"))
    )


def traffic_profile(messages: DataFrame, minutes: int = 1) -> DataFrame:
    """Messages and payload bytes per topic and record-time window.

    Sizes micro-batches and rate limits: a 10-second trigger must absorb the
    busiest window.  Windows follow the record timestamp.
    """
    window = F.window("timestamp", f"{minutes} minutes")
    return (
        messages.groupBy("topic", window.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("n_bytes"),
            F.count_distinct("partition").alias("partitions"),
        )
        .select(
            "topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "n_messages", "n_bytes", F.col("partitions").cast("int").alias("partitions"),
        )
    )

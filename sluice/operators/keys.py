"""Message-key profiles: skew ranking and distinct-count estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.sources.messages import key_text


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list, k: int, spread_col: str, spread: int = 256
) -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols``, with a ``rank`` column.

    Ranked in two rounds so that no task sorts a whole group: first inside
    ``spread`` hash slices of ``spread_col`` (each slice keeps its own top k),
    then over the at most ``spread * k`` survivors per group.
    """
    slice_col = F.pmod(F.xxhash64(spread_col), F.lit(spread))
    local = Window.partitionBy(*group_cols, slice_col).orderBy(*order_cols)
    survivors = df.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k).drop("__r")
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return survivors.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def hot_keys(messages: DataFrame, k: int = 20) -> DataFrame:
    """Per topic, the ``k`` non-null keys with most rows (ties: lower key bytes first)."""
    per_partition = (
        messages.where(F.col("key").isNotNull())
        .groupBy("topic", "key", "partition")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = per_partition.groupBy("topic", "key").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).cast("int").alias("partitions")
    )
    ranked = top_k_per_group(
        per_key, ["topic"], [F.col("n_rows").desc(), F.col("key").asc()], k, spread_col="key"
    )
    return ranked.select(
        "topic", F.col("rank").cast("int").alias("rank"), key_text("key").alias("msg_key"),
        "n_rows", "partitions",
    )


def distinct_key_estimate(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic, a HyperLogLog++ estimate of distinct non-null keys (compared as bytes)."""
    return messages.groupBy("topic").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("est_distinct_keys"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def case_only_key_variants(messages: DataFrame) -> DataFrame:
    """Keys of a topic that differ only in letter case, with their rows.

    Such keys hash to different Kafka partitions, so records a producer means
    for one entity are split and lose their per-key order.  One row per
    (topic, key), for keys whose lower-cased text is shared by another key.
    """
    per_key = (
        messages.where(F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("folded", F.lower(key_text("key")))
    )
    shared = per_key.groupBy("topic", "folded").agg(F.count(F.lit(1)).alias("variants")).where(
        F.col("variants") > 1
    )
    return per_key.join(shared, ["topic", "folded"]).select(
        "topic", F.col("folded").alias("folded_key"), key_text("key").alias("msg_key"), "n_rows",
        F.col("variants").cast("int").alias("variants"),
    )


def producer_retry_profile(messages: DataFrame) -> DataFrame:
    """Per topic and producer (from the ``producer`` header): messages and retries.

    A retried record carries one ``retry`` header per attempt; producers with
    many retries are the first suspects for staged copies and late records.
    Headers are read with array functions, without exploding the messages.
    """
    headers = F.coalesce(F.col("headers"), F.array().cast(messages.schema["headers"].dataType))
    producer = F.try_element_at(F.filter(headers, lambda h: h["key"] == "producer"), F.lit(1))["value"]
    retries = F.size(F.filter(headers, lambda h: h["key"] == "retry"))
    per_message = messages.select("topic", key_text(producer).alias("producer"), retries.alias("retries"))
    return per_message.groupBy("topic", "producer").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("retries") > 0).alias("n_retried"),
        F.sum("retries").cast("long").alias("retry_headers"),
    )

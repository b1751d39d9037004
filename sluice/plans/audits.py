"""Audit jobs over staged messages: offsets, copies, lateness, keys and payloads.

They read the whole ``messages`` table of a data folder (and the spec
registry where payloads are decoded) and return one report each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import keys, offsets, payloads
from sluice.operators.transforms import lowercase_column
from sluice.plans import inputs
from sluice.plans.decoding import TAG_SPEC, TAGS, decoded_topic


def _accepted(spark: SparkSession, folder: str):
    accepted, _ = payloads.split_specs(payloads.read_specs(inputs.schemas(spark, folder)))
    return accepted


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct offsets, range and missing offsets per topic partition."""
    return offsets.partition_offset_summary(inputs.messages(spark, folder))


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of missing offsets inside a partition's staged range."""
    return offsets.offset_gaps(inputs.messages(spark, folder))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages staged more than once, with their number of copies."""
    return offsets.duplicate_messages(inputs.messages(spark, folder))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Create-time messages stamped over a minute before an earlier offset of their partition."""
    return offsets.late_messages(inputs.messages(spark, folder))


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 busiest keys per topic, with their rows and partitions."""
    return keys.hot_keys(inputs.messages(spark, folder), 20)


def distinct_key_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys per topic (HyperLogLog++, about 1% standard error)."""
    return keys.distinct_key_estimate(inputs.messages(spark, folder))


def trending_tags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tag names of every UTC hour (ties: lower UTF-8 bytes first).

    A message counts in the hour of its own timestamp, however late it came, and once however
    often it is staged.  Empty names are left out.
    """
    tags = lowercase_column(decoded_topic(spark, folder, TAGS, TAG_SPEC, ("partition", "offset", "timestamp")), "name")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    once = tags.where(F.col("name") != "").select("partition", "offset", hour.alias("hour"), "name").dropDuplicates(
        ["partition", "offset"]
    )
    counts = once.groupBy("hour", "name").agg(F.count(F.lit(1)).alias("n_messages"))
    top = keys.top_k_per_group(counts, ["hour"], [F.desc("n_messages"), F.asc("name")], k, spread_col="name")
    return top.select("hour", F.col("rank").cast("int").alias("rank"), "name", "n_messages")


def payload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate payload size quantiles per topic, with the exact maximum."""
    return payloads.payload_size_quantiles(inputs.messages(spark, folder))


def bad_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable messages per topic and reason, by each topic's registered spec."""
    status = payloads.decode_status(inputs.messages(spark, folder), _accepted(spark, folder))
    return payloads.bad_message_counts(status)


def trailing_bytes_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload carries bytes after a complete record."""
    status = payloads.decode_status(inputs.messages(spark, folder), _accepted(spark, folder))
    return payloads.trailing_bytes(status)


def framed_payload_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads framed by a zero byte and a 4-byte schema id."""
    return payloads.framed_payloads(inputs.messages(spark, folder), _accepted(spark, folder))


def invalid_utf8_report(spark: SparkSession, folder: str) -> DataFrame:
    """String fields with invalid UTF-8 in otherwise readable payloads."""
    return payloads.invalid_utf8_fields(inputs.messages(spark, folder), _accepted(spark, folder))


# Reference SQL (DuckDB dialect, over tables registered under their names),
# used by the tests to check the jobs above on small data.

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing
FROM messages
GROUP BY topic, "partition"
"""

DUPLICATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM messages
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
s AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS n_missing
FROM s
WHERE "offset" - prev > 1
"""

LATE_MESSAGES_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") AS ts
  FROM messages WHERE "timestampType" = 0
),
m AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM r
)
SELECT topic, "partition", "offset", (prev_max - ts) / 1000000.0 AS lateness_seconds
FROM m
WHERE prev_max - ts > 60000000
"""

HOT_KEYS_SQL = """
WITH k AS (
  SELECT topic, key, count(*) AS n_rows, count(DISTINCT "partition") AS partitions
  FROM messages WHERE key IS NOT NULL GROUP BY topic, key
),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n_rows DESC, key ASC) AS rnk FROM k)
SELECT topic, CAST(rnk AS INTEGER) AS rank, decode(key) AS msg_key, n_rows, CAST(partitions AS INTEGER) AS partitions
FROM r
WHERE rnk <= 20
"""


def key_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that differ only in case, which split one entity across partitions."""
    return keys.case_only_key_variants(inputs.messages(spark, folder))


def topic_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, bytes and partitions per topic and minute of record time."""
    return offsets.traffic_profile(inputs.messages(spark, folder))


KEY_CASE_VARIANTS_SQL = """
WITH k AS (
  SELECT topic, key, count(*) AS n_rows, lower(decode(key)) AS folded
  FROM messages WHERE key IS NOT NULL GROUP BY topic, key
),
s AS (SELECT topic, folded, count(*) AS variants FROM k GROUP BY topic, folded HAVING count(*) > 1)
SELECT k.topic, k.folded AS folded_key, decode(k.key) AS msg_key, k.n_rows, CAST(s.variants AS INTEGER) AS variants
FROM k JOIN s ON k.topic = s.topic AND k.folded = s.folded
"""

TOPIC_TRAFFIC_PROFILE_SQL = """
SELECT topic, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
       count(*) AS n_messages, coalesce(sum(octet_length(value)), 0) AS n_bytes,
       CAST(count(DISTINCT "partition") AS INTEGER) AS partitions
FROM messages
GROUP BY ALL
"""


def producer_retry_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, retried messages and retry headers per topic and producer."""
    return keys.producer_retry_profile(inputs.messages(spark, folder))


PRODUCER_RETRY_PROFILE_SQL = """
WITH m AS (
  SELECT topic,
         decode(list_filter(headers, lambda h: h.key = 'producer')[1].value) AS producer,
         coalesce(len(list_filter(headers, lambda h: h.key = 'retry')), 0) AS retries
  FROM messages
)
SELECT topic, producer, count(*) AS n_messages, count(*) FILTER (WHERE retries > 0) AS n_retried,
       CAST(sum(retries) AS BIGINT) AS retry_headers
FROM m
GROUP BY topic, producer
"""

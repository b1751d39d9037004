"""Payload audits against each topic's registered record spec.

The registry (``topic_schemas``: one row per topic) is read on the driver to
choose a decoder per topic; the messages themselves are only ever handled by
Spark tasks.  Each topic is decoded by its own spec and the results are
combined with a union, so the topic filter reaches every Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.avro import Field, SpecError, decode_avro, parse_spec


def read_specs(topic_schemas: DataFrame) -> dict[str, str]:
    """topic -> raw spec, from a registry with one row per topic."""
    return {r["topic"]: r["spec"] for r in topic_schemas.select("topic", "spec").collect()}


def split_specs(specs: dict[str, str]) -> tuple[dict[str, list[Field]], dict[str, str]]:
    """Usable specs parsed into fields, and the reason each other spec is rejected."""
    accepted, rejected = {}, {}
    for topic, spec in sorted(specs.items()):
        try:
            accepted[topic] = parse_spec(spec)
        except SpecError as exc:
            rejected[topic] = str(exc)
    return accepted, rejected


def rejected_specs(spark, specs: dict[str, str]) -> DataFrame:
    """The rejected specs as a DataFrame (topic, spec, reason)."""
    _, rejected = split_specs(specs)
    rows = [(t, specs[t], r) for t, r in rejected.items()]
    return spark.createDataFrame(rows, "topic string, spec string, reason string")


def decode_status(
    messages: DataFrame, fields_by_topic: dict[str, list[Field]], start: int = 0
) -> DataFrame:
    """Every message of a topic with a spec, with ``decode_error``, ``record_end`` and ``size``.

    Decoded field values are dropped; this is the view the audits need.
    """
    cols = ["topic", "partition", "offset", "__payload"]
    parts = []
    for topic, fields in fields_by_topic.items():
        src = messages.where(F.col("topic") == topic).select(*cols[:3], F.col("value").alias("__payload"))
        dec = decode_avro(src, fields, value_col="__payload", start=start, end_col="record_end", keep=cols)
        parts.append(dec.select(*cols[:3], F.col("__payload").alias("value"), "decode_error", "record_end"))
    if not parts:
        raise ValueError("no topic has a usable spec")
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("size", F.octet_length("value"))


def bad_message_counts(status: DataFrame) -> DataFrame:
    """Unreadable messages per topic and reason."""
    return (
        status.where(F.col("decode_error").isNotNull())
        .groupBy("topic", F.col("decode_error").alias("reason"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def trailing_bytes(status: DataFrame) -> DataFrame:
    """Coordinates whose payload holds a complete record followed by more bytes."""
    return (
        status.where(F.col("decode_error").isNull() & (F.col("size") > F.col("record_end")))
        .groupBy("topic", "partition", "offset")
        .agg(F.max(F.col("size") - F.col("record_end")).cast("int").alias("n_trailing"))
    )


def framed_payloads(messages: DataFrame, fields_by_topic: dict[str, list[Field]]) -> DataFrame:
    """Payloads that are a zero byte, a 4-byte schema id and exactly one record."""
    framed = messages.where(
        (F.octet_length("value") >= 5) & (F.substring("value", 1, 1) == F.lit(b"\x00"))
    )
    status = decode_status(framed, fields_by_topic, start=5)
    return (
        status.where(F.col("decode_error").isNull() & (F.col("record_end") == F.col("size")))
        .groupBy("topic", "partition", "offset")
        .agg(F.max(F.conv(F.hex(F.substring("value", 2, 4)), 16, 10).cast("long")).alias("schema_id"))
    )


def invalid_utf8_fields(messages: DataFrame, fields_by_topic: dict[str, list[Field]]) -> DataFrame:
    """String fields whose bytes are not valid UTF-8, in payloads holding a complete record."""
    cols = ["topic", "partition", "offset"]
    parts = []
    for topic, fields in fields_by_topic.items():
        strings = [f for f in fields if f.kind == "string"]
        if not strings:
            continue
        src = messages.where(F.col("topic") == topic).select(*cols, "value")
        dec = decode_avro(src, fields, keep=cols, raw_strings=True).where(F.col("decode_error").isNull())
        flagged = F.array(
            *[
                F.when(~F.is_valid_utf8(F.col(f"{f.name}__bytes").cast("string")), F.lit(f.name))
                for f in strings
            ]
        )
        parts.append(
            dec.select(*cols, F.explode(F.array_compact(flagged)).alias("field_name"))
        )
    if not parts:
        raise ValueError("no topic has string fields")
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def payload_size_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p90 / p99 payload size per topic, exact maximum and count."""
    size = F.octet_length("value")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (
        messages.groupBy("topic")
        .agg(q.alias("q"), F.max(size).alias("max_bytes"), F.count("value").alias("n_nonnull"))
        .select(
            "topic",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
            F.col("max_bytes").cast("int").alias("max_bytes"),
            "n_nonnull",
        )
    )

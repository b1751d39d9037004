"""Publish a decoded and transformed topic as a new topic that other consumers can read."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.avro import Field, encode_avro, parse_spec
from sluice.streaming.ingest import decode_messages


def republished(
    messages: DataFrame, topic: str, fields: Sequence[Field] | str, stages: Sequence[Callable[[DataFrame], DataFrame]] = ()
) -> DataFrame:
    """(key, value, headers) of each readable message, its record passed through ``stages``.

    Key and headers stay as they were sent; the value is one Avro record and nothing else.
    Stages see the record's fields first, then the message's ``key`` and ``headers``, and keep them all.
    """
    fields = parse_spec(fields) if isinstance(fields, str) else list(fields)
    decoded = decode_messages(messages, fields, topic, also=["key", "headers"]).where(F.col("decode_error").isNull())
    rows = decoded.select(*[f"`{f.name}`" for f in fields], "key", "headers")
    for stage in stages:
        rows = stage(rows)
    return rows.select("key", encode_avro(fields).alias("value"), "headers")


def publish(
    messages: DataFrame,
    checkpoint: str,
    folder: str | None = None,
    topic: str | None = None,
    servers: str | None = None,
    trigger_seconds: int = 10,
    available_now: bool = False,
) -> StreamingQuery:
    """Write a stream of (key, value, headers) to a Kafka ``topic``, or as message files to ``folder``.

    Started again with the same ``checkpoint``, it goes on behind the last finished batch. Files
    hold every message once; Kafka may get those of an interrupted batch again.
    """
    if (folder is None) == (topic is None or servers is None):
        raise ValueError("name either a folder, or a topic and its servers")
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if folder:
        writer = writer.format("parquet").option("path", folder)
    else:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    return writer.trigger(**trigger).start()

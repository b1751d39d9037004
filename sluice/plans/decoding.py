"""Batch jobs that decode one topic and reshape its records.

Every job reads the whole topic from a data folder, decodes each payload by
the topic's record layout and returns a DataFrame; unreadable payloads are
left out.  They are pure projections over a filtered scan: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.avro import decode_avro, parse_spec
from sluice.operators.transforms import (
    apply_schema,
    lowercase_column,
    project_positional,
    stringify_fields,
)
from sluice.plans import inputs
from sluice.sources.messages import topic_messages

TAGS = "user-tags"
CATALOG = "catalog-attrs"
TELEMETRY = "telemetry"

# Record layouts of the three live topics, as registered.
TAG_SPEC = "name:string,type:string"
CATALOG_SPEC = "name:string,type:string,brand:string"
TELEMETRY_SPEC = "reading_id:long,sensor:string,value:double,scale:float,count:int,ok:boolean,raw:bytes"


def decoded_topic(spark: SparkSession, folder: str, topic: str, spec: str, keep=("partition", "offset")) -> DataFrame:
    """Good records of a topic: ``keep`` columns then the decoded fields."""
    src = inputs.topic(spark, folder, topic).select(*keep, F.col("value").alias("__payload"))
    out = decode_avro(src, spec, value_col="__payload", keep=list(keep))
    names = [f.name for f in parse_spec(spec)]
    return out.where(F.col("decode_error").isNull()).select(*keep, *names)


def tag_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of user-tags with the key as text and the payload untouched (batch read)."""
    return topic_messages(inputs.messages(spark, folder), TAGS)


def tag_records(spark: SparkSession, folder: str) -> DataFrame:
    """user-tags records (partition, offset, name, type) exactly as sent."""
    return decoded_topic(spark, folder, TAGS, TAG_SPEC)


def telemetry_records(spark: SparkSession, folder: str) -> DataFrame:
    """telemetry records decoded into typed columns."""
    return decoded_topic(spark, folder, TELEMETRY, TELEMETRY_SPEC)


def catalog_name_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fields 0 and 1 of catalog-attrs records, as name and type; brand and key dropped."""
    recs = decoded_topic(spark, folder, CATALOG, CATALOG_SPEC, keep=())
    return project_positional(recs, [0, 1], ["name", "type"])


def catalog_lowercased(spark: SparkSession, folder: str) -> DataFrame:
    """catalog-attrs records with only the first column lower-cased."""
    return lowercase_column(decoded_topic(spark, folder, CATALOG, CATALOG_SPEC, keep=()))


def telemetry_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded telemetry field rendered as a string, in spec order."""
    return stringify_fields(decoded_topic(spark, folder, TELEMETRY, TELEMETRY_SPEC, keep=()))


def telemetry_typed_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """telemetry fields as strings, given names and types again from the registered spec.

    The bytes field is left out; every other string is cast to the type its
    spec names, with unparsable text becoming null.
    """
    spec = parse_spec(inputs.spec_of(spark, folder, TELEMETRY))
    typed = [f for f in spec if f.kind != "bytes"]
    text = stringify_fields(decoded_topic(spark, folder, TELEMETRY, TELEMETRY_SPEC, keep=()))
    positional = text.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(text.columns) if i < len(typed)])
    return apply_schema(positional, typed)


# Reference SQL (DuckDB dialect) for the message read, batch or streamed,
# used by the tests.
TOPIC_MESSAGE_READ_SQL = """
SELECT decode(key) AS msg_key, value, "partition", "offset"
FROM messages
WHERE topic = 'user-tags'
"""

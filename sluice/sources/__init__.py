"""Message sources: staged message files and Kafka topics, as batches or streams."""

from sluice.sources.messages import (
    COORDINATE,
    MESSAGE_SCHEMA,
    key_text,
    read_messages,
    read_topic_batch,
    stream_message_files,
    stream_topic,
    topic_messages,
)

__all__ = [
    "COORDINATE",
    "MESSAGE_SCHEMA",
    "key_text",
    "read_messages",
    "read_topic_batch",
    "stream_message_files",
    "stream_topic",
    "topic_messages",
]

"""An ingest that writes a message once, however often its producer sent it.

A producer that retries a send can leave the same message at several offsets. Copies carry an
equal header, such as a trace id, and stay within one Kafka partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.streaming.ingest import PAYLOAD, TableIngest, decode_messages

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ID, _ALONE, _NOW = "__id", "__alone", "__now"


@dataclass
class FirstCopyIngest(TableIngest):
    """A ``TableIngest`` that writes the first readable message of each partition and ``header`` value.

    First means the earliest micro-batch, then the lowest offset. Messages without the header, and
    unreadable ones, count once per offset. What was written is remembered in the query's state,
    which outlives restarts and is kept on the executors' disks, not in their memory.

    ``remember``, an interval such as ``"2 days"``, bounds that state: a message is forgotten so
    long after it was read. Then it is open which of several copies in one micro-batch is written.
    """

    header: str = "trace-id"
    remember: str | None = None
    output_mode: ClassVar[str] = "update"

    def decode(self, messages: DataFrame) -> DataFrame:
        sent = F.filter("headers", lambda h: (h["key"] == self.header) & h["value"].isNotNull())
        decoded = decode_messages(messages.withColumn(_ID, F.get(sent, 0)["value"]), self.fields, self.topic, also=[_ID])
        if self.on_bad not in ("quarantine", "flag"):
            decoded = decoded.drop(PAYLOAD)
        columns = [c for c in decoded.columns if c != _ID]
        # Spark gives all rows of a micro-batch the same current time, also when it is run again
        keyed = decoded.withColumns({_ID: F.when(F.col("decode_error").isNull(), F.col(_ID)), _NOW: F.current_timestamp()})
        keyed = keyed.withColumn(_ALONE, F.when(F.col(_ID).isNull(), F.col("offset")))
        key = ["topic", "partition", _ID, _ALONE]
        if self.remember:
            return keyed.withWatermark(_NOW, self.remember).dropDuplicatesWithinWatermark(key).select(*columns)
        rest = [c for c in columns if c not in ("topic", "partition", "offset")]
        seen = keyed.groupBy(*key).agg(
            F.min(_NOW).alias("since"), F.max(_NOW).alias("until"), F.min(F.struct("offset", *rest)).alias("first")
        )
        new = seen.where((F.col("since") == F.current_timestamp()) & (F.col("until") == F.current_timestamp()))
        return new.select("topic", "partition", "first.*").select(*columns)

    def start(self, *args, **kwargs) -> StreamingQuery:
        before = self.spark.conf.get(STATE_STORE)
        self.spark.conf.set(STATE_STORE, ROCKSDB)  # a query takes its settings when it starts
        try:
            return super().start(*args, **kwargs)
        finally:
            self.spark.conf.set(STATE_STORE, before)

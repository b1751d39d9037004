"""Keep a stream condensed in a table, whatever order its messages arrive in.

Each micro-batch adds one row per group it touches, with measures that can be merged (sums, minima,
maxima). Readers merge the rows of a group, so late messages count where they belong, no window has
to be kept open, and no aggregate lies in the stream's state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.sinks.tables import create_table, overwrite_partitions, quote
from sluice.streaming.resent import ROCKSDB, STATE_STORE

MERGES = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Summary:
    """``groups`` name the columns to group by; ``measures`` map a name to (merge, aggregate).

    ``merge``, one of ``sum``, ``min`` and ``max``, joins the aggregates of several micro-batches.
    """

    groups: list[str]
    measures: dict[str, tuple[str, Column]]

    def of(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.groups).agg(*[aggregate.alias(name) for name, (_, aggregate) in self.measures.items()])

    def merged(self, parts: DataFrame) -> DataFrame:
        """One row per group from the rows that micro-batches have written."""
        return parts.groupBy(*self.groups).agg(*[MERGES[merge](name).alias(name) for name, (merge, _) in self.measures.items()])

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The merged rows of the micro-batches written by now, also if they are read several times while others follow."""
        spark.catalog.refreshTable(table)
        batches = spark.sql(f"SHOW PARTITIONS {quote(table)}").select(F.split_part("partition", F.lit("="), F.lit(2)).cast("long").alias("id"))
        last = batches.agg(F.coalesce(F.max("id"), F.lit(-1))).first()[0]
        return self.merged(spark.read.table(table).where(F.col("batch_id") <= last))

    def start(
        self, rows: DataFrame, table: str, checkpoint: str, trigger_seconds: int = 10, available_now: bool = False
    ) -> StreamingQuery:
        """Summarise the stream ``rows``, with columns partition and offset, into ``table``.

        Rows of an equal partition and offset are copies of one message and count once. The
        offsets seen lie in the query's state on the executors' disks. A micro-batch that is run
        again replaces its own partition of the table.
        """
        spark = rows.sparkSession
        schema = self.of(rows).withColumn("batch_id", F.lit(0).cast("long")).schema
        create_table(spark, table, schema, if_not_exists=True, partition_by=["batch_id"])

        def write(batch: DataFrame, batch_id: int) -> None:
            overwrite_partitions(self.of(batch).withColumn("batch_id", F.lit(batch_id).cast("long")), table)

        trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
        before = spark.conf.get(STATE_STORE)
        spark.conf.set(STATE_STORE, ROCKSDB)  # a query takes its settings when it starts
        try:
            once = rows.dropDuplicates(["partition", "offset"])
            return once.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()
        finally:
            spark.conf.set(STATE_STORE, before)

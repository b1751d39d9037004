"""The ingest: messages in, decoded and transformed rows appended to a table.

One ``TableIngest`` describes where rows go and how bad payloads are handled.
It writes *batches*: a DataFrame of messages with a ``batch_id`` column.  The
same writer serves

* a Structured Streaming query, through ``foreachBatch`` (one micro-batch per
  trigger, the batch id being the micro-batch id), and
* a replay of a commit log, where many batches are written by one Spark job.

Per write it decodes once (the decoded batch is persisted for the outputs
that follow), reports counts per batch, previews a few rows of each batch,
writes good rows to the table and handles bad rows by policy:

* ``fail`` (default): stop with an error naming the first unreadable message;
* ``drop``: leave bad rows out, only counting them;
* ``quarantine``: append bad rows, with their bytes and a reason, to a table
  beside the main one;
* ``flag``: keep bad rows in the main table with null fields, the reason and
  the payload bytes.

Sink modes decide what a replayed batch id does:

* ``idempotent`` (default): batch ids already in the sink log are skipped;
* ``append``: every write appends, so a replayed batch appears again, as in a
  plain Hive table;
* ``overwrite_partition``: the table is partitioned by ``batch_id`` and each
  batch overwrites its own partition.

The sink log and the run's own commit log (offset ranges per batch and
partition) are small Parquet datasets under the run's checkpoint folder.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.avro import Field, decode_avro, parse_spec
from sluice.operators.keys import top_k_per_group
from sluice.sinks.tables import append_rows, create_table, overwrite_partitions

log = logging.getLogger("sluice.ingest")

ON_BAD = ("fail", "drop", "quarantine", "flag")
SINK_MODES = ("idempotent", "append", "overwrite_partition")

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)

_COORD_COLS = ["topic", "partition", "offset"]
# Batches whose metrics and previews a writer keeps in memory; the sink log has them all.
RECENT_BATCHES = 1000

# Column carrying the raw payload next to the decoded fields, which may
# themselves include a field called "value".
PAYLOAD = "__payload"


class BadMessageError(RuntimeError):
    """An unreadable message under the ``fail`` policy."""


class UnloggedRowsError(RuntimeError):
    """A table holding rows that neither its sink log nor the batch to be written explains."""


class RunStopped(RuntimeError):
    """A batch that arrived after its run was asked to stop; a restart writes it."""


def decode_messages(
    messages: DataFrame, fields: Sequence[Field] | str, topic: str | None = None, also: Sequence[str] = ()
) -> DataFrame:
    """Coordinates, decoded fields and ``decode_error`` of each message.

    The payload bytes stay in column ``PAYLOAD``; any ``batch_id`` column and those named in
    ``also`` are kept.  A decoded field named like a coordinate column is not supported.
    """
    fields = parse_spec(fields) if isinstance(fields, str) else list(fields)
    src = messages if topic is None else messages.where(F.col("topic") == topic)
    keep = _COORD_COLS + (["batch_id"] if "batch_id" in messages.columns else []) + list(also)
    src = src.select(*keep, F.col("value").alias(PAYLOAD))
    return decode_avro(src, fields, value_col=PAYLOAD, keep=keep + [PAYLOAD])


def print_preview(batch_id: int, rows: list[Row]) -> None:
    print(f"batch {batch_id} preview ({len(rows)} rows)")
    for r in rows:
        print(f"  {tuple(r)}")


@dataclass
class TableIngest:
    """Where and how decoded rows are written; see the module docstring."""

    spark: SparkSession
    fields: list[Field] | str
    table: str
    checkpoint: str
    topic: str | None = None
    stages: Sequence[Callable[[DataFrame], DataFrame]] = ()
    fmt: str = "parquet"
    on_bad: str = "fail"
    quarantine_table: str | None = None
    sink_mode: str = "idempotent"
    preview_rows: int = 10
    preview: Callable[[int, list[Row]], None] | None = print_preview
    run_id: str | None = None
    # Latest (partition, start_offset, end_offset) of the topic; a live run then reports its lag.
    topic_ends: Callable[[], DataFrame] | None = None
    # Give every batch of a bulk write files of its own, as a live run does.
    files_per_batch: bool = False
    # Columns of each message's place (partition, offset) that rows start with.
    coordinates: Sequence[str] = ()
    output_mode: ClassVar[str] = "append"
    _read_to: dict[int, int] | None = field(default=None, init=False, repr=False)
    _logged: set[int] | None = field(default=None, init=False, repr=False)
    metrics: list[dict] = field(default_factory=list, init=False, repr=False)
    previews: dict[int, list[Row]] = field(default_factory=dict, init=False, repr=False)
    query: StreamingQuery | None = field(default=None, init=False, repr=False)
    _may_hold_unlogged: bool = field(default=True, init=False, repr=False)
    _writing: threading.Lock = field(default_factory=threading.Lock, init=False, repr=False)
    _stopped: bool = field(default=False, init=False, repr=False)

    def __post_init__(self) -> None:
        if isinstance(self.fields, str):
            self.fields = parse_spec(self.fields)
        if self.on_bad not in ON_BAD:
            raise ValueError(f"on_bad must be one of {ON_BAD}")
        if self.sink_mode not in SINK_MODES:
            raise ValueError(f"sink_mode must be one of {SINK_MODES}")
        if self.on_bad == "quarantine" and not self.quarantine_table:
            self.quarantine_table = f"{self.table}_quarantine"

    # -- shapes -------------------------------------------------------------

    def _good_rows(self, decoded: DataFrame) -> DataFrame:
        out = decoded.select(*self.coordinates, *[f.name for f in self.fields])
        for stage in self.stages:
            out = out.transform(stage)
        return out

    def row_schema(self) -> T.StructType:
        """Schema of the rows the stages produce, found from an empty decode."""
        empty = self.spark.createDataFrame([], "topic string, partition int, offset bigint, value binary")
        return self._good_rows(decode_messages(empty, self.fields)).schema

    def table_schema(self) -> T.StructType:
        schema = self.row_schema()
        fields = list(schema.fields)
        if self.on_bad == "flag":
            fields += [T.StructField("bad_reason", T.StringType()), T.StructField("value", T.BinaryType())]
        if self.sink_mode == "overwrite_partition":
            fields.append(T.StructField("batch_id", T.LongType()))
        return T.StructType(fields)

    @property
    def sink_log_path(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/sink_log"

    @property
    def commit_log_path(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/commits"

    @property
    def _start_path(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/rows_at_start"

    # -- lifecycle ----------------------------------------------------------

    def create_tables(self, replace: bool = False, if_not_exists: bool = False) -> None:
        """Create the table (and the quarantine table) before any batch runs."""
        parts = ["batch_id"] if self.sink_mode == "overwrite_partition" else None
        create_table(
            self.spark, self.table, self.table_schema(), self.fmt,
            replace=replace, if_not_exists=if_not_exists, partition_by=parts,
        )
        if self.on_bad == "quarantine":
            create_table(
                self.spark, self.quarantine_table, QUARANTINE_SCHEMA, "parquet" if self.fmt == "rcfile" else self.fmt,
                replace=replace, if_not_exists=if_not_exists,
            )
        self._may_hold_unlogged = if_not_exists
        if self.sink_mode == "idempotent" and self._log(self._start_path) is None:
            counts = [self._table_rows(t) if if_not_exists else 0 for t in (self.table, self.quarantine_table) if t]
            start = self.spark.createDataFrame([(counts[0], counts[-1])], "n_table_rows bigint, n_bad bigint")
            start.coalesce(1).write.parquet(self._start_path)
        self._load_sink_log()

    def _table_rows(self, table: str) -> int:
        self.spark.catalog.refreshTable(table)
        return self.spark.read.table(table).count()

    def _log(self, path: str) -> DataFrame | None:
        """A dataset under the checkpoint, or None before its first write."""
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _load_sink_log(self) -> None:
        """Read the batch ids already written, from the sink log under the checkpoint."""
        written = self._log(self.sink_log_path)
        rows = written.select("batch_id").distinct().collect() if written is not None else []
        self._logged = {int(r["batch_id"]) for r in rows}

    def next_batch_id(self) -> int:
        """One past the highest batch id in the sink log (0 for a new table)."""
        if self._logged is None:
            self._load_sink_log()
        return max(self._logged, default=-1) + 1

    # -- writing ------------------------------------------------------------

    def write_batches(self, messages: DataFrame, keep: str = "cache") -> list[dict]:
        """Write messages carrying a ``batch_id`` column; returns per-batch metrics.

        The decoded rows feed several outputs (counts and commit ranges,
        preview, the append, quarantine), so they are decoded once and kept:
        ``keep="cache"`` holds them in executor memory, right for a
        micro-batch; ``keep="table"`` writes them once as Parquet under the
        run's checkpoint folder and reads them back, which suits bulk writes
        such as a replay wave that may hold a whole run: one decode, outputs
        read only the columns they need, and nothing is lost with an
        executor.
        """
        return self.write_decoded(self.decode(messages), keep)

    def write_in_groups(self, messages: DataFrame, n_batches: int, group_size: int) -> None:
        """Write the batches below ``n_batches`` that are not in the sink log, in order, a group at a time.

        Each group of ``group_size`` consecutive batch ids is written and logged before the next
        one starts.  All messages are read and decoded once, into a folder per group.
        """
        first = self.next_batch_id()
        group = F.floor(F.col("batch_id") / group_size).cast("long")
        decoded = self.decode(messages.where(F.col("batch_id") >= first)).withColumn("batch_group", group)
        path = f"{self.checkpoint.rstrip('/')}/decoded/{uuid.uuid4().hex}"
        decoded.write.partitionBy("batch_group").parquet(path)
        try:
            kept = self.spark.read.schema(decoded.schema).parquet(path)
            for k in range(first // group_size, -(-n_batches // group_size)):
                self.write_decoded(kept.where(F.col("batch_group") == k).drop("batch_group"), keep="as is")
        finally:
            self._remove_own(path)

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decoded rows of this ingest's topic, as ``write_decoded`` takes them.

        Works on a batch or a stream; a streaming ingest decodes inside the
        query, so the plan is built once instead of for every micro-batch.
        """
        decoded = decode_messages(messages, self.fields, self.topic)
        if self.on_bad not in ("quarantine", "flag"):
            decoded = decoded.drop(PAYLOAD)
        return decoded

    def write_decoded(self, decoded: DataFrame, keep: str = "cache") -> list[dict]:
        """Write decoded rows carrying a ``batch_id`` column; see ``write_batches``.

        ``keep="as is"`` suits rows that lie in files already: every output reads them there.
        """
        if keep not in ("cache", "table", "as is"):
            raise ValueError("keep must be 'cache', 'table' or 'as is'")
        if self._logged is None:
            self._load_sink_log()
        unlogged = self._unlogged_rows()  # before anything is cached: a refresh compares cached plans
        path = None
        if keep == "table":
            path = f"{self.checkpoint.rstrip('/')}/decoded/{uuid.uuid4().hex}"
            decoded.write.parquet(path)
            decoded = self.spark.read.parquet(path)
        elif keep == "cache":
            decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
        # Offset range and counts per batch and Kafka partition: the run's
        # commit log, and summed per batch, the batch metrics.
        ranges = (
            decoded.groupBy("batch_id", "topic", "partition")
            .agg(
                F.min("offset").alias("start_offset"),
                (F.max("offset") + 1).alias("end_offset"),
                F.count(F.lit(1)).alias("n_read"),
                F.count_if(F.col("decode_error").isNull()).alias("n_good"),
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            stats = (
                ranges.groupBy("batch_id")
                .agg(F.sum("n_read").alias("n_read"), F.sum("n_good").alias("n_good"))
                .collect()
            )
            per_batch = {
                int(r["batch_id"]): {"n_read": r["n_read"], "n_good": r["n_good"], "n_bad": r["n_read"] - r["n_good"]}
                for r in stats
            }
            n_bad = sum(r["n_bad"] for r in per_batch.values())
            if self.on_bad == "fail" and n_bad:
                first = (
                    decoded.where(F.col("decode_error").isNotNull())
                    .agg(F.min(F.struct("batch_id", "partition", "offset", "topic", "decode_error")).alias("m"))
                    .first()["m"]
                )
                raise BadMessageError(
                    f"unreadable message in batch {first['batch_id']}: topic {first['topic']!r} "
                    f"partition {first['partition']} offset {first['offset']}: {first['decode_error']}"
                    f" ({n_bad} bad in this write)"
                )
            todo = sorted(b for b in per_batch if not (self.sink_mode == "idempotent" and b in self._logged))
            skipped = sorted(set(per_batch) - set(todo))
            if skipped:
                log.info("batches %s already in the sink log of %s; not written again", skipped, self.table)
            if not todo:
                return []
            if len(todo) == len(per_batch):
                current, current_ranges = decoded, ranges
            else:
                current = decoded.where(F.col("batch_id").isin(todo))
                current_ranges = ranges.where(F.col("batch_id").isin(todo))
            n_rows, shown = self._write(current, todo[0] if len(todo) == 1 else None, unlogged)
            metrics = [
                {
                    "run_id": self.run_id,
                    "batch_id": b,
                    "n_read": per_batch[b]["n_read"],
                    "n_written": per_batch[b]["n_good"] if self.on_bad != "flag" else per_batch[b]["n_read"],
                    "n_bad": per_batch[b]["n_bad"],
                    "n_previewed": shown.get(b, 0),
                }
                for b in todo
            ]
            for m in metrics:
                log.log(
                    logging.WARNING if m["n_bad"] else logging.INFO,
                    "batch %s of %s: %s read, %s written, %s bad",
                    m["batch_id"], self.table, m["n_read"], m["n_written"], m["n_bad"],
                )
            self._record(current_ranges, todo, metrics, n_rows)
            if self.topic_ends is not None:
                metrics[-1]["lag"] = lag = self._lag()
                log.info("%s is %s offsets behind its topic after batch %s", self.table, lag, todo[-1])
            self._may_hold_unlogged = False
            self.metrics = (self.metrics + metrics)[-RECENT_BATCHES:]
            return metrics
        finally:
            ranges.unpersist()
            decoded.unpersist()
            if path is not None:
                self._remove_own(path)

    def _remove_own(self, path: str) -> None:
        """Delete a folder of decoded rows that this writer has just made."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def _unlogged_rows(self) -> dict[str, int]:
        """Rows of each table that the sink log does not account for.

        Rows are in the table before the log names their batch, so a launch that ended in between
        leaves some.  Only the first write after a restart has to look.
        """
        if self.sink_mode != "idempotent" or not self._may_hold_unlogged:
            return {}
        logs = [d for d in (self._log(self._start_path), self._log(self.sink_log_path)) if d is not None]
        columns = {self.table: "n_table_rows"}
        if self.quarantine_table:
            columns[self.quarantine_table] = "n_bad"
        return {
            table: self._table_rows(table) - sum(d.agg(F.sum(column)).first()[0] or 0 for d in logs)
            for table, column in columns.items()
        }

    def _append(self, rows: DataFrame, table: str, unlogged: dict[str, int]) -> None:
        """Append ``rows``, unless an earlier launch did so and ended before it could log them."""
        found = unlogged.get(table, 0)
        if not found:
            append_rows(rows, table)
        elif found == rows.count():
            log.warning("%s rows of an unlogged batch are in %s already; not written again", found, table)
        else:
            raise UnloggedRowsError(f"{table} holds {found} rows more than its sink log accounts for")

    def _write(
        self, decoded: DataFrame, batch_id: int | None, unlogged: dict[str, int]
    ) -> tuple[int, dict[int, int]]:
        """Write one or more batches; returns the rows appended and how many of each were previewed."""
        good = decoded.where(F.col("decode_error").isNull())
        shown = self._preview(good, batch_id) if self.preview and self.preview_rows else {}
        out = self._good_rows_with_batch(good, batch_id)
        if self.on_bad == "flag":
            row_fields = [f for f in out.schema.fields if f.name != "batch_id"]
            flagged_good = out.select(
                *[f.name for f in row_fields], F.lit(None).cast("string").alias("bad_reason"),
                F.lit(None).cast("binary").alias("value"), "batch_id",
            )
            bad = decoded.where(F.col("decode_error").isNotNull()).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in row_fields],
                F.col("decode_error").alias("bad_reason"), F.col(PAYLOAD).alias("value"), "batch_id",
            )
            out = flagged_good.unionByName(bad)
        dealt = out
        if self.files_per_batch:
            dealt = out.repartitionById(RECENT_BATCHES, F.pmod("batch_id", F.lit(RECENT_BATCHES)).cast("int"))
        if self.sink_mode == "overwrite_partition":
            overwrite_partitions(dealt, self.table)
        else:
            self._append(dealt.drop("batch_id"), self.table, unlogged)
        if self.on_bad == "quarantine":
            bad = decoded.where(F.col("decode_error").isNotNull()).select(
                "topic", "partition", "offset", F.col(PAYLOAD).alias("value"),
                F.col("decode_error").alias("reason"),
            )
            self._append(bad, self.quarantine_table, unlogged)
        return out.count(), shown

    def _good_rows_with_batch(self, good: DataFrame, batch_id: int | None) -> DataFrame:
        """Stage output with ``batch_id`` last.

        Stages see the fields alone when all rows are of the batch ``batch_id``; with None, rows
        of several batches, they must pass the column ``batch_id`` through.
        """
        if batch_id is not None:
            return self._good_rows(good).withColumn("batch_id", F.lit(batch_id).cast("long"))
        out = good.select(*self.coordinates, *[f.name for f in self.fields], "batch_id")
        for stage in self.stages:
            out = stage(out)
            if "batch_id" not in out.columns:
                raise ValueError(f"stage {stage!r} dropped the batch_id column")
        cols = [c for c in out.columns if c != "batch_id"]
        return out.select(*cols, "batch_id")

    def _preview(self, good: DataFrame, batch_id: int | None) -> dict[int, int]:
        """Show up to ``preview_rows`` rows of every batch; which rows is unspecified."""
        rows = self._good_rows_with_batch(good, batch_id)
        if batch_id is not None:
            picked = rows.limit(self.preview_rows).collect()
        else:
            pick = rows.withColumn("__pick", F.monotonically_increasing_id())
            picked = top_k_per_group(
                pick, ["batch_id"], [F.col("__pick")], self.preview_rows, spread_col="__pick"
            ).drop("__pick", "rank").collect()
        by_batch: dict[int, list[Row]] = {}
        for r in picked:
            d = r.asDict()
            b = int(d.pop("batch_id"))
            by_batch.setdefault(b, []).append(Row(**d))
        for b in sorted(by_batch):
            self.preview(b, by_batch[b])
            self.previews[b] = by_batch[b]
        for b in list(self.previews)[:-RECENT_BATCHES]:
            del self.previews[b]
        return {b: len(shown) for b, shown in by_batch.items()}

    def _record(self, ranges: DataFrame, batch_ids: list[int], metrics: list[dict], n_rows: int) -> None:
        """Append the run's commit ranges and the sink log entries of these batches.

        The rows that their common write appended stand with the first of them.
        """
        ranges.select(
            "batch_id", "topic", "partition", "start_offset", "end_offset",
            F.lit(self.run_id).cast("string").alias("run_id"),
            F.current_timestamp().alias("committed_at"),
        ).write.mode("append").parquet(self.commit_log_path)
        log_rows = self.spark.createDataFrame(
            [
                (m["batch_id"], m["n_read"], m["n_written"], m["n_bad"], m["n_previewed"], 0 if i else n_rows)
                for i, m in enumerate(metrics)
            ],
            "batch_id bigint, n_read bigint, n_written bigint, n_bad bigint, n_previewed bigint, n_table_rows bigint",
        ).withColumn("committed_at", F.current_timestamp())
        log_rows.coalesce(1).write.mode("append").parquet(self.sink_log_path)
        self._logged.update(batch_ids)

    def _lag(self) -> int:
        """Offsets of the topic that this run has not read yet; a few rows per Kafka partition."""
        commits = self.spark.read.parquet(self.commit_log_path)
        if self._read_to is not None:
            commits = commits.where(F.col("batch_id") >= max(self._logged))
        ends = commits.groupBy("partition").agg(F.max("end_offset").alias("end")).collect()
        self._read_to = self._read_to or {}
        for r in ends:
            self._read_to[r["partition"]] = max(r["end"], self._read_to.get(r["partition"], 0))
        return sum(
            max(r["end_offset"] - self._read_to.get(r["partition"], r["start_offset"]), 0)
            for r in self.topic_ends().select("partition", "start_offset", "end_offset").collect()
        )

    # -- streaming ----------------------------------------------------------

    def refresh(self) -> None:
        """Drop cached listings of the run's tables in this session.

        Micro-batches are written from the streaming query's own session, so
        a session that read a table before the run may still hold its old
        file listing.
        """
        self.spark.catalog.refreshTable(self.table)
        if self.quarantine_table:
            self.spark.catalog.refreshTable(self.quarantine_table)

    def run_to_end(self, query: StreamingQuery) -> None:
        """Drain a bounded query of this ingest and refresh its tables."""
        try:
            run_until_drained(query)
        finally:
            self.refresh()

    def foreach_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of decoded rows (the stream decodes them)."""
        with self._writing:
            if self._stopped:
                raise RunStopped(f"{self.table}: stopped before batch {batch_id}")
            self.write_decoded(batch_df.withColumn("batch_id", F.lit(batch_id).cast("long")))

    def stop(self) -> None:
        """Stop the live query once the batch it is writing is complete."""
        with self._writing:
            self._stopped = True
        self.query.stop()
        self.refresh()

    def start(
        self,
        messages_stream: DataFrame,
        trigger_seconds: int | None = 10,
        available_now: bool = False,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming ingest; the table must already exist (``create_tables``)."""
        writer = self.decode(messages_stream).writeStream.foreachBatch(self.foreach_batch).option(
            "checkpointLocation", f"{self.checkpoint.rstrip('/')}/stream"
        ).outputMode(self.output_mode)
        if query_name:
            writer = writer.queryName(query_name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif trigger_seconds:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        return writer.start()


def run_until_drained(query: StreamingQuery, stop: bool = True) -> None:
    """Block until every input available now is processed, then stop the query.

    An ``availableNow`` query stops by itself; any other is stopped here.
    Raises the query's own error if a batch failed.
    """
    try:
        query.processAllAvailable()
    finally:
        if stop and query.isActive:
            query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc

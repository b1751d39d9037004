"""Streaming scenarios on message files the tests write themselves."""

import os
import tempfile
import threading
import time

import avro_reference as ref
import pytest
from pyspark.sql import functions as F

from sluice.__main__ import stream, stream_parser
from sluice.operators.transforms import lowercase_column, project_positional
from sluice.sources.messages import MESSAGE_SCHEMA, stream_message_files
from sluice.streaming.ingest import BadMessageError, TableIngest
from sluice.streaming.runs import new_run_id, run_checkpoint, run_table
from sluice.plans.ingests import FileCheckedIngest, SchemaMismatch
from sluice.plans import runs
from sluice.plans.runs import backfill

SPEC = "name:string,type:string"


def _messages(spark, records, partition=0, start=100, topic="user-tags"):
    """Made-up user-tags messages; ``records`` are (name, type) pairs or raw payload bytes."""
    rows = []
    for i, rec in enumerate(records):
        value = rec if isinstance(rec, (bytes, type(None))) else ref.encode_string(rec[0]) + ref.encode_string(rec[1])
        rows.append((b"k", value, topic, partition, start + i, None, 0, []))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _stage(spark, folder, df, name):
    df.coalesce(1).write.parquet(os.path.join(folder, "staging", name))
    part = [f for f in os.listdir(os.path.join(folder, "staging", name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "staging", name, part), os.path.join(folder, f"{name}.parquet"))


def _ingest(spark, folder, table=None, checkpoint=None, on_bad="drop", cls=TableIngest, create=True):
    run_id = new_run_id()
    table = table or run_table(run_id)
    ingest = cls(
        spark, SPEC, table, checkpoint or run_checkpoint(spark, table), topic="user-tags",
        stages=[lowercase_column], on_bad=on_bad, run_id=run_id,
    )
    if create:
        ingest.create_tables(if_not_exists=True)
    stream = stream_message_files(spark, folder, file_glob="*.parquet", max_files_per_trigger=1)
    ingest.run_to_end(ingest.start(stream, available_now=True))
    return ingest


def _table(spark, ingest):
    return sorted((r.name, r.type) for r in spark.read.table(ingest.table).collect())


def test_empty_input_creates_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="msgs-")
    ingest = _ingest(spark, folder)
    df = spark.read.table(ingest.table)
    assert df.columns == ["name", "type"] and df.count() == 0


def test_several_batches_restart_and_new_run(spark):
    folder = tempfile.mkdtemp(prefix="msgs-")
    _stage(spark, folder, _messages(spark, [("Alice", "A"), ("BOB", " Tag ")]), "f1")
    _stage(spark, folder, _messages(spark, [("ΟΔΟΣ", "B"), ("Alice", "A")], start=102), "f2")
    first = _ingest(spark, folder)
    want = sorted([("alice", "A"), ("bob", " Tag "), ("οδοσ", "B"), ("alice", "A")])
    assert _table(spark, first) == want
    assert [m["batch_id"] for m in first.metrics] == [0, 1]
    # a restart on the same checkpoint with no new files writes nothing
    again = _ingest(spark, folder, table=first.table, checkpoint=first.checkpoint, create=False)
    assert again.metrics == [] and _table(spark, first) == want
    # a new file is picked up by the restarted run
    _stage(spark, folder, _messages(spark, [("Carol", "C")], start=104), "f3")
    _ingest(spark, folder, table=first.table, checkpoint=first.checkpoint, create=False)
    assert _table(spark, first) == sorted(want + [("carol", "C")])
    # a new run id replays everything into its own table, leaving the first alone
    second = _ingest(spark, folder)
    assert second.table != first.table
    assert _table(spark, second) == sorted(want + [("carol", "C")])


def test_replayed_batch_is_written_once(spark):
    table = run_table(new_run_id())
    ingest = TableIngest(spark, SPEC, table, run_checkpoint(spark, table), topic="user-tags", stages=[lowercase_column], on_bad="drop")
    ingest.create_tables()
    batch = _messages(spark, [("X", "1"), ("Y", "2")]).withColumn("batch_id", F.lit(7).cast("long"))
    ingest.write_batches(batch)
    ingest.write_batches(batch)
    assert spark.read.table(table).count() == 2
    plain = TableIngest(spark, SPEC, table + "_plain", run_checkpoint(spark, table + "_plain"), topic="user-tags", on_bad="drop", sink_mode="append")
    plain.create_tables()
    plain.write_batches(batch)
    plain.write_batches(batch)
    assert spark.read.table(plain.table).count() == 4


def test_bad_message_policies_on_a_stream(spark):
    folder = tempfile.mkdtemp(prefix="msgs-")
    # made-up payloads: one good, one cut short, one null
    _stage(spark, folder, _messages(spark, [("Good", "G"), bytes.fromhex("0A416C"), None]), "f1")
    with pytest.raises(Exception) as err:
        _ingest(spark, folder, on_bad="fail")
    assert "unreadable message" in str(err.value) and "end_of_input" in str(err.value)
    quarantined = _ingest(spark, folder, on_bad="quarantine")
    assert _table(spark, quarantined) == [("good", "G")]
    reasons = sorted(r.reason for r in spark.read.table(quarantined.quarantine_table).collect())
    assert reasons == ["end_of_input", "null_payload"]
    flagged = _ingest(spark, folder, on_bad="flag")
    got = {(r.name, r.bad_reason) for r in spark.read.table(flagged.table).collect()}
    assert got == {("good", None), (None, "end_of_input"), (None, "null_payload")}
    assert issubclass(BadMessageError, RuntimeError)


def test_preview_shows_at_most_ten_rows_per_batch(spark):
    folder = tempfile.mkdtemp(prefix="msgs-")
    _stage(spark, folder, _messages(spark, [(f"N{i}", "t") for i in range(25)]), "f1")
    shown = {}
    run_id = new_run_id()
    table = run_table(run_id)
    ingest = TableIngest(spark, SPEC, table, run_checkpoint(spark, table), topic="user-tags", stages=[lowercase_column],
                         on_bad="drop", preview=lambda b, rows: shown.setdefault(b, rows))
    ingest.create_tables()
    ingest.run_to_end(ingest.start(stream_message_files(spark, folder), available_now=True))
    assert list(shown) == [0] and len(shown[0]) == 10
    assert all(r.name.startswith("n") for r in shown[0])


# Spark itself stops at a column of another type, before the names are compared
@pytest.mark.parametrize(("change", "error"), [
    (lambda df: df.withColumn("partition", F.col("partition").cast("long")), "PARQUET_COLUMN_DATA_TYPE_MISMATCH"),
    (lambda df: df.withColumnRenamed("value", "payload").drop("headers"), SchemaMismatch.__name__),
    (lambda df: df.drop("topic"), SchemaMismatch.__name__),
], ids=["retyped", "renamed", "missing"])
def test_file_with_other_columns_fails_the_run(spark, change, error):
    folder = tempfile.mkdtemp(prefix="msgs ")
    _stage(spark, folder, _messages(spark, [("A", "B")]), "f1")
    _stage(spark, folder, change(_messages(spark, [("C", "D")], start=200)), "f2")
    table = run_table(new_run_id())
    with pytest.raises(Exception) as err:
        _ingest(spark, folder, table=table, cls=FileCheckedIngest)
    assert error in str(err.value)
    spark.catalog.refreshTable(table)
    assert ("c", "D") not in {(r.name, r.type) for r in spark.read.table(table).collect()}


def test_default_run_prints_rows_and_warns_of_bad_messages(spark, capsys, caplog):
    folder = tempfile.mkdtemp(prefix="msgs-")
    # b"\x08a" is made up: it announces four bytes and holds one
    _stage(spark, folder, _messages(spark, [("Alice", "A"), b"\x08a"]), "f1")
    ingest = _ingest(spark, folder)
    assert "('alice', 'A')" in capsys.readouterr().out
    assert any(r.levelname == "WARNING" and "1 bad" in r.getMessage() for r in caplog.records)
    assert _table(spark, ingest) == [("alice", "A")]


def test_stage_may_choose_columns(spark):
    folder = tempfile.mkdtemp(prefix="msgs-")
    _stage(spark, folder, _messages(spark, [("Alice", "A")]), "f1")
    table = run_table(new_run_id())
    ingest = TableIngest(spark, SPEC, table, run_checkpoint(spark, table), stages=[lambda df: project_positional(df, [0], ["name"])])
    ingest.create_tables()
    ingest.run_to_end(ingest.start(stream_message_files(spark, folder), available_now=True))
    assert [tuple(r) for r in spark.read.table(table).collect()] == [("Alice",)]


@pytest.mark.parametrize("on_bad", ["drop", "quarantine"])
def test_rows_written_but_not_logged_are_not_written_again(spark, monkeypatch, on_bad):
    folder = tempfile.mkdtemp(prefix="msgs-")
    # b"\x08a" is made up: it announces four bytes and holds one
    _stage(spark, folder, _messages(spark, [("A", "1"), ("B", "2"), b"\x08a"]), "f1")
    table = run_table(new_run_id())

    def crash(*args):
        raise RuntimeError("ended before the log entry")

    with monkeypatch.context() as patch:
        patch.setattr(TableIngest, "_record", crash)
        with pytest.raises(Exception, match="ended before the log entry"):
            _ingest(spark, folder, table=table, on_bad=on_bad)
    _stage(spark, folder, _messages(spark, [("C", "3")], start=200), "f2")
    again = _ingest(spark, folder, table=table, on_bad=on_bad)
    assert _table(spark, again) == [("a", "1"), ("b", "2"), ("c", "3")]
    if on_bad == "quarantine":
        assert spark.read.table(again.quarantine_table).count() == 1


def test_stopped_backfill_continues(spark):
    messages = _messages(spark, [(f"N{i}", "t") for i in range(10)]).unionByName(
        _messages(spark, [("M0", "t"), ("M1", "t")], partition=1, start=5000)
    )
    table = run_table(new_run_id())

    def writer():
        return TableIngest(spark, SPEC, table, run_checkpoint(spark, table), topic="user-tags", on_bad="drop")

    first = writer()
    first.create_tables()
    backfill(first, messages.where("offset < 106 or partition = 1"), 3)
    assert [m["n_read"] for m in first.metrics] == [5, 3]
    second = writer()
    backfill(second, messages, 3)
    assert [(m["batch_id"], m["n_read"]) for m in second.metrics] == [(2, 3), (3, 1)]
    assert spark.read.table(table).count() == 12


def test_backfill_writes_several_batches_at_a_time(spark, monkeypatch):
    messages = _messages(spark, [(f"N{i}", "t") for i in range(10)])
    table = run_table(new_run_id())
    ingest = TableIngest(spark, SPEC, table, run_checkpoint(spark, table), topic="user-tags", files_per_batch=True)
    ingest.create_tables()
    writes, record = [], TableIngest._record
    monkeypatch.setattr(TableIngest, "_record", lambda self, ranges, ids, *rest: (writes.append(ids), record(self, ranges, ids, *rest)))
    monkeypatch.setattr(runs, "BATCHES_PER_WRITE", 3)
    backfill(ingest, messages, 2)
    assert writes == [[0, 1, 2], [3, 4]]
    assert [m["n_read"] for m in ingest.metrics] == [2] * 5
    assert spark.read.table(table).select(F.input_file_name()).distinct().count() == 5  # one per batch


def test_live_command_picks_up_files_until_stopped(spark):
    folder = tempfile.mkdtemp(prefix="msgs-")
    _stage(spark, folder, _messages(spark, [("Alice", "A")]), "f1")
    args = stream_parser().parse_args(["user-tags", SPEC, "--files", folder, "--trigger-seconds", "1"])
    stopped, result = threading.Event(), []
    live = threading.Thread(target=lambda: result.append(stream(spark, args, stopped)))
    live.start()
    time.sleep(4)
    _stage(spark, folder, _messages(spark, [("Bob", "B")], start=200), "f2")
    time.sleep(4)
    assert live.is_alive()
    stopped.set()
    live.join(60)
    assert _table(spark, result[0]) == [("alice", "A"), ("bob", "B")]
    assert not result[0].query.isActive

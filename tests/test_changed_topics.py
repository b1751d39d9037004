"""Ingests of topics whose producers send messages again or change the record spec."""

import math
import os
import tempfile
from collections import Counter

import avro_reference as ref
import brute
import pytest

from sluice.functions.avro import SpecError, parse_spec, spec_schema
from sluice.operators.specs import resolution
from sluice.plans import ingests
from sluice.sinks.tables import append_rows, change_schema, create_table
from sluice.sources.messages import MESSAGE_SCHEMA, stream_message_files
from sluice.streaming.resent import FirstCopyIngest
from sluice.streaming.runs import new_run_id, run_table


def _arrive(spark, folder, *messages):
    """Made-up user-tags messages: (partition, offset, name or None for a broken payload, trace id)."""
    rows = []
    for partition, offset, name, trace in messages:
        value = b"\x01" if name is None else ref.encode_string(name) + ref.encode_string("t")
        headers = [{"key": "trace-id", "value": None}, {"key": "trace-id", "value": trace}] if trace is not None else None
        rows.append((None, value, "user-tags", partition, offset, None, 0, headers))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def _written(spark, folder, before=None, **options):
    ingest = ingests.launch(
        spark, stream_message_files(spark, folder), "user-tags", "name:string,type:string", writer=FirstCopyIngest,
        coordinates=["partition", "offset"], run_id=before, resume=before is not None, **options,
    )
    return ingest, sorted(tuple(r)[:3] for r in spark.read.table(ingest.table).collect())


def test_a_resent_message_is_written_once_also_after_a_restart(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="resent-"), "messages")
    _arrive(
        spark, folder, (0, 5, "again", b"a"), (0, 2, "first", b"a"), (1, 2, "other partition", b"a"),
        (0, 1, None, b"b"), (0, 3, "readable", b"b"), (0, 7, "alone", None), (0, 8, "alone", None), (0, 9, "empty", b""),
    )
    ingest, rows = _written(spark, folder)
    want = [(0, 2, "first"), (0, 3, "readable"), (0, 7, "alone"), (0, 8, "alone"), (0, 9, "empty"), (1, 2, "other partition")]
    assert rows == want
    _arrive(spark, folder, (0, 1, "late copy", b"a"), (0, 20, "again", b"b"), (0, 21, "new", b"c"), (0, 22, "again", b""))
    assert _written(spark, folder, ingest.run_id)[1] == sorted(want + [(0, 21, "new")])


def test_a_time_limit_keeps_recent_messages_apart(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="resent-"), "messages")
    _arrive(spark, folder, (0, 1, "x", b"a"), (0, 2, "y", b"b"), (0, 3, None, b"c"))
    ingest, rows = _written(spark, folder, remember="1 day", on_bad="quarantine")
    assert rows == [(0, 1, "x"), (0, 2, "y")]
    assert spark.read.table(ingest.quarantine_table).count() == 1
    _arrive(spark, folder, (0, 4, "x", b"a"), (0, 5, "z", b"c"))
    assert _written(spark, folder, ingest.run_id, remember="1 day", on_bad="quarantine")[1] == [(0, 1, "x"), (0, 2, "y"), (0, 5, "z")]


def _plain(row):
    """A row whose floats compare by their bits."""
    return tuple(("nan" if math.isnan(x) else x.hex()) if isinstance(x, float) else x for x in row)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_rows_of_both_specs_read_alike(spark, folder, request):
    folder = request.getfixturevalue(folder)
    want = Counter()
    for m in brute.load(folder, "messages") + brute.load(folder, "later_messages"):
        if m["topic"] == "telemetry":
            fields, _, problem = brute.decode(m, brute.SPECS["telemetry"])
            if problem is None:
                reading, sensor, value, scale, count, ok, _ = fields
                want[_plain((sensor, reading, value, scale, count, ok, None))] += 1
    got = ingests.ingest_after_spec_change(spark, folder)
    assert dict(got.dtypes) == dict(sensor="string", reading_id="bigint", value="double", scale="double", count="bigint", ok="boolean", site="string")
    assert Counter(_plain(r) for r in got.collect()) == want
    some = got.where("count > 3 and scale < 1e9")  # filters on widened columns reach old files too
    assert some.count() == sum(n for r, n in want.items() if r[4] > 3 and r[3] != "nan" and float.fromhex(r[3]) < 1e9)


def test_incompatible_specs_are_refused():
    with pytest.raises(SpecError, match="b: string to long"):
        resolution("a:int,b:string", "b:long,a:long")
    with pytest.raises(SpecError, match="long to int"):
        resolution("a:long", "a:int")


def test_a_table_keeps_its_rows_when_its_columns_change(spark):
    table = run_table(new_run_id())
    create_table(spark, table, spec_schema(parse_spec("a:int,b:string")))
    append_rows(spark.createDataFrame([(1, "x"), (None, "y")], "a int, b string"), table)
    change_schema(spark, table, spec_schema(parse_spec("c:string,a:long")))
    append_rows(spark.createDataFrame([("new", 1 << 40)], "c string, a long"), table)
    assert Counter(map(tuple, spark.read.table(table).collect())) == Counter([(None, 1), (None, None), ("new", 1 << 40)])
    assert not spark.catalog.tableExists(f"{table}__next")
    orc = run_table(new_run_id())
    create_table(spark, orc, spec_schema(parse_spec("a:int")), fmt="orc")
    with pytest.raises(ValueError, match="Parquet"):
        change_schema(spark, orc, spec_schema(parse_spec("a:long")))

"""Jobs that look after written tables, against brute-force models and on made-up messages."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import avro_reference as ref
import brute
import pytest
from pyspark.sql import functions as F

from sluice.operators import commits as cm
from sluice.plans import runs, upkeep
from sluice.sinks import tables
from sluice.sources.messages import MESSAGE_SCHEMA
from sluice.streaming.ingest import TableIngest
from sluice.streaming.runs import new_run_id, run_checkpoint, run_table

START = datetime(2025, 11, 2)


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def both(folder, topic):
    return [[m for m in brute.load(folder, t) if m["topic"] == topic] for t in ("messages", "later_messages")]


def traces(m):
    return {h["value"] for h in m["headers"] or [] if h["key"] == "trace-id" and h["value"] is not None}


# -- current states -----------------------------------------------------------


def test_catalog_current_state(spark, folder):
    newest = {}
    for m in sum(both(folder, "catalog-attrs"), []):
        fields, _, problem = brute.decode(m, brute.SPECS["catalog-attrs"])
        if m["key"] is None or problem not in (None, "null_payload"):
            continue
        at = (m["timestamp"], m["partition"], m["offset"])
        key = m["key"].decode(errors="replace")
        newest[key] = max(newest.get(key, (at, fields)), (at, fields), key=lambda x: x[0])
    want = Counter((k, *fields, at[0].replace(tzinfo=None)) for k, (at, fields) in newest.items() if fields is not None)
    got = upkeep.catalog_current_state(spark, folder).withColumn("updated_at", F.to_timestamp_ntz(F.col("updated_at").cast("string")))
    assert rows(got) == want


def test_merges_in_any_order_give_the_same_state(spark):
    def message(key, fields, minute, offset):
        value = None if fields is None else b"".join(map(ref.encode_string, fields))
        return (key, value, "catalog-attrs", 0, offset, START + timedelta(minutes=minute), 0, [])

    old = [message(b"a", ("x", "t", "b"), 1, 1), message(b"b", ("y", "t", "b"), 5, 2), message(None, ("z", "t", "b"), 9, 3)]
    new = [message(b"a", None, 2, 4), message(b"b", ("late", "t", "b"), 4, 5), (b"b", b"\x01", "catalog-attrs", 0, 6, START + timedelta(hours=1), 0, [])]
    states = []
    for parts in ([old, new], [new, old], [new, old, new], [old + new]):
        table = f"{run_table(new_run_id())}_items"
        for part in parts:
            changes = upkeep.item_changes(spark.createDataFrame(part, MESSAGE_SCHEMA))
            tables.create_table(spark, table, changes.schema, if_not_exists=True)
            tables.merge_latest(changes, table, ["item_key"], upkeep.ITEM_ORDER)
        states.append(rows(spark.read.table(table).select("item_key", "name", "deleted")))
    assert states == [Counter([("a", None, True), ("b", "y", False)])] * 4


# -- quarantined messages -----------------------------------------------------


def test_quarantine_replay(spark, folder):
    first, later = both(folder, "user-tags")
    ranges = brute.run_ranges(folder, upkeep.APPEND_RUN)
    sent = defaultdict(list)
    for m in later:
        fields = brute.decode(m, brute.SPECS["user-tags"])[0]
        for t in traces(m) if fields else ():
            sent[m["partition"], t].append((m["offset"], fields))
    want = {}
    for m in first:
        if any(brute.in_range(m, c) for c in ranges):
            fields = brute.decode(m, brute.SPECS["user-tags"])[0]
            again = [s for t in traces(m) for s in sent[m["partition"], t]]
            fields = fields or (max(again)[1] if again else None)
            if fields:
                want[m["partition"], m["offset"]] = (brute.lower(fields[0]), fields[1])
    assert rows(upkeep.quarantine_replay(spark, folder)) == Counter((*k, *v) for k, v in want.items())


def test_replays_repair_by_resent_message_or_by_spec(spark):
    text = ref.encode_string

    def message(offset, value, trace=None):
        return (b"k", value, "user-tags", 0, offset, START, 0, [("trace-id", trace)] if trace else None)

    first = [message(1, text("A") + text("t"), b"1"), message(2, None, b"2"), message(3, text("only"), b"3"), message(4, b"\x01"), message(5, b"", b"5")]
    later = [message(10, text("B") + text("t"), b"2"), message(11, text("C") + text("t"), b"2"), message(12, text("A2") + text("t"), b"1"), message(13, None, b"5")]
    table = run_table(new_run_id())
    held = f"{table}_quarantine"
    upkeep.ingest_with_quarantine(spark.createDataFrame(first, MESSAGE_SCHEMA), table, held, "name:string,type:string")
    resent = spark.createDataFrame(later, MESSAGE_SCHEMA)
    state = lambda: (rows(spark.read.table(table).select("offset", "name", "type")), sorted(r.offset for r in spark.read.table(held).collect()))
    assert state() == (Counter([(1, "A", "t")]), [2, 3, 4, 5])
    for n in (1, 0):  # the second replay changes nothing
        assert upkeep.replay_quarantine(resent, table, held, "name:string,type:string") == n
        assert state() == (Counter([(1, "A", "t"), (2, "C", "t")]), [3, 4, 5])
    # message 3 turns out to have one field only
    one_field = [lambda df: df.withColumn("type", F.lit(None).cast("string"))]
    assert upkeep.replay_quarantine(resent.limit(0), table, held, "name:string", one_field) == 1
    assert state() == (Counter([(1, "A", "t"), (2, "C", "t"), (3, "only", None)]), [4, 5])


# -- compaction ---------------------------------------------------------------


def test_compact_run_table(spark, sf_small):
    folder = sf_small
    first, _ = both(folder, "user-tags")
    ranges = brute.run_ranges(folder, upkeep.APPEND_RUN)
    want = brute.tag_table(folder, [m for m in first if any(brute.in_range(m, c) for c in ranges)])
    got = upkeep.compact_run_table(spark, folder)
    assert rows(got) == want and len(got.inputFiles()) == 1


def small_files(spark, n=12):
    table = run_table(new_run_id())
    df = spark.range(500).selectExpr("cast(id % 90 as string) as name", "if(id % 7 = 0, null, 'T') as type")
    tables.create_table(spark, table, df.schema)
    df.repartition(n).write.insertInto(table)
    return table, rows(df)


def test_compaction_keeps_rows_and_takes_appends(spark):
    table, want = small_files(spark)
    assert tables.compact_table(spark, table, file_bytes=4000) < 12
    for _ in range(2):
        assert rows(spark.read.table(table)) == want
        assert tables.compact_table(spark, table) == 1
    spark.createDataFrame([("new", "T")], "name string, type string").write.insertInto(table)
    assert rows(spark.read.table(table)) == want + Counter([("new", "T")])


def test_failed_compaction_leaves_the_table(spark, monkeypatch):
    table, want = small_files(spark)
    files = spark.read.table(table).inputFiles()
    with pytest.raises(tables.ContentChanged):
        tables.replace_rows(spark.read.table(table).where("name != '5'"), table, same_rows=True, remove_old=True)

    def lost(df):
        raise RuntimeError("connection lost")

    monkeypatch.setattr(tables, "content_digest", lost)
    with pytest.raises(RuntimeError, match="connection lost"):
        tables.compact_table(spark, table, remove_old=True)
    spark.catalog.refreshTable(table)
    assert rows(spark.read.table(table)) == want
    assert sorted(spark.read.table(table).inputFiles()) == sorted(files)


# -- runs ---------------------------------------------------------------------


def offsets(commits, run_id):
    return {(c["partition"], o) for c in commits if c["run_id"] == run_id for o in range(c["start_offset"], c["end_offset"])}


def superseded(launches, commits):
    found = {}
    for r in launches:
        newer = [s for s in launches if s["topic"] == r["topic"] and (s["launched_at"], s["run_id"]) > (r["launched_at"], r["run_id"])]
        newer = [s for s in newer if offsets(commits, r["run_id"]) <= offsets(commits, s["run_id"])]
        if newer:
            found[r["run_id"]] = max((s["launched_at"], s["run_id"]) for s in newer)[1]
    return found


def test_superseded_run_tables(spark, folder):
    got = upkeep.superseded_run_tables(spark, folder).collect()
    assert {r.run_id: r.superseded_by for r in got} == superseded(brute.load(folder, "stream_runs"), brute.load(folder, "offset_commits"))
    assert all(r.table_name == r.run_id for r in got)


def test_split_and_overlapping_ranges_compare_alike(spark):
    launches = [dict(run_id=r, topic=t, launched_at=START + timedelta(hours=h)) for r, t, h in [
        ("a", "t", 0), ("b", "t", 1), ("c", "t", 1), ("d", "t", 2), ("e", "t", 3), ("empty", "t", 2), ("x", "T", 0), ("y", "T", 0),
    ]]
    ranges = {"a": [(0, 0, 10), (1, 5, 9)], "b": [(0, 0, 4), (0, 4, 10), (1, 5, 7), (1, 6, 9)], "c": [(0, 0, 10), (1, 5, 8)], "d": [(0, 0, 5), (0, 6, 12), (1, 5, 9), (1, 5, 9)], "e": [(0, 0, 12), (0, 3, 3)]}
    commits = [dict(run_id=r, batch_id=i, topic="t", partition=p, start_offset=s, end_offset=e) for r, own in ranges.items() for i, (p, s, e) in enumerate(own)]
    want = superseded(launches, commits)
    assert want == {"a": "b", "empty": "e", "x": "y"}
    got = cm.superseded_runs(spark.createDataFrame(launches), spark.createDataFrame(commits)).collect()
    assert {r.run_id: r.superseded_by for r in got} == want


def test_live_ingest_lag(spark, folder):
    commits, ends = brute.load(folder, "offset_commits"), brute.load(folder, "topic_end_offsets")
    batches = defaultdict(list)
    for c in commits:
        batches[c["run_id"], c["batch_id"]].append(c)
    chosen = sorted(batches)[:: max(1, len(batches) // 60)]
    want = {}
    for run_id, batch_id in chosen:
        own = batches[run_id, batch_id]
        at, lag = max(c["committed_at"] for c in own), 0
        seen = defaultdict(list)
        for e in ends:
            if e["topic"] == own[0]["topic"] and e["observed_at"] <= at:
                seen[e["partition"]].append(e)
        for p, listed in seen.items():
            read = [c["end_offset"] for c in commits if c["run_id"] == run_id and c["batch_id"] <= batch_id and c["partition"] == p]
            lag += max(max(e["end_offset"] for e in listed) - max(read, default=min(e["start_offset"] for e in listed)), 0)
        want[run_id, batch_id] = lag
    got = {(r.run_id, r.batch_id): r.lag for r in runs.live_ingest_lag(spark, folder).collect()}
    assert len(got) == len(batches)
    assert {k: got[k] for k in chosen} == want


def test_live_run_reports_its_lag(spark):
    table = run_table(new_run_id())
    ends = spark.createDataFrame([(0, 10, 25), (1, 3, 8)], "partition int, start_offset long, end_offset long")
    make = lambda: TableIngest(spark, "name:string", table, run_checkpoint(spark, table), on_bad="drop", topic_ends=lambda: ends)

    def write(ingest, batch, first, n):
        made = [(b"k", ref.encode_string("x"), "t", 0, first + i, START, 0, []) for i in range(n)]
        return ingest.write_batches(spark.createDataFrame(made, MESSAGE_SCHEMA).withColumn("batch_id", F.lit(batch).cast("long")))[-1]["lag"]

    ingest = make()
    ingest.create_tables()
    assert [write(ingest, 0, 10, 5), write(ingest, 1, 15, 2)] == [15, 13]
    restarted = make()
    restarted.create_tables(if_not_exists=True)
    assert write(restarted, 2, 17, 8) == 5

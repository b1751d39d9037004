"""Related tags, sessions, sensor statistics and the cleaned topic against plain Python."""

import datetime as dt
import math
import os
import tempfile
from collections import Counter, defaultdict

import avro_reference as ref
import brute
import pytest

from sluice.functions.avro import SpecError, encode_avro
from sluice.operators import usage as operators
from sluice.plans import usage
from sluice.sources.messages import MESSAGE_SCHEMA, stream_message_files
from sluice.streaming.ingest import run_until_drained
from sluice.streaming.publish import publish, republished
from sluice.streaming.runs import new_run_id, run_table

QUIET = dt.timedelta(minutes=30)


def _decoded(folder, topic, once):
    seen = set()
    for m in brute.topic_rows(folder, topic):
        values, _, problem = brute.decode(m, brute.SPECS[topic])
        if problem is None and not (once and (m["partition"], m["offset"]) in seen):
            seen.add((m["partition"], m["offset"]))
            yield m, values


def _text(key):
    return key.decode("utf-8", "replace")


def _utc(time):
    return time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def plain_sessions(messages):
    """(key, start) -> (end, messages, names) of (key, time, name) rows."""
    by_key, out = defaultdict(list), {}
    for key, at, name in messages:
        by_key[key].append((at, name))
    for key, rows in by_key.items():
        rows.sort()
        groups = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            groups.append([row]) if row[0] - before[0] >= QUIET else groups[-1].append(row)
        out |= {(key, g[0][0]): (g[-1][0], len(g), len({n for _, n in g})) for g in groups}
    return out


def plain_related(uses, k=10):
    users = defaultdict(set)
    for user, name in uses:
        users[name].add(user)
    out = {}
    common = {n: u for n, u in users.items() if len(u) > 1}
    for name, own in common.items():
        near = [(len(own & u) / len(own | u), len(own & u), other) for other, u in common.items() if other != name and len(own & u) > 1]
        near.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        out |= {(name, i + 1): (other, n, s) for i, (s, n, other) in enumerate(near[:k])}
    return out


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_clean_topic(spark, request, folder):
    folder = request.getfixturevalue(folder)
    plain = lambda headers: None if headers is None else tuple((h["key"], h["value"]) for h in headers)
    want = Counter()
    for m, (name, kind) in _decoded(folder, "user-tags", once=False):
        want[m["key"], ref.encode_string(brute.lower(name)) + ref.encode_string(kind), plain(m["headers"])] += 1
    got = usage.publish_clean_topic(spark, folder)
    assert got.columns == ["key", "value", "headers"]
    raw = lambda b: None if b is None else bytes(b)
    rows = [(raw(r.key), bytes(r.value), None if r.headers is None else tuple((h.key, raw(h.value)) for h in r.headers)) for r in got.collect()]
    assert Counter(rows) == want


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_sensor_statistics(spark, request, folder):
    folder = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for m, (_, sensor, value, _, _, ok, _) in _decoded(folder, "telemetry", once=True):
        at = m["timestamp"]
        groups[_utc(at.replace(minute=at.minute // 5 * 5, second=0, microsecond=0)), sensor].append((value, ok))
    got = {(_utc(r.window_start), r.sensor): tuple(r)[2:] for r in usage.sensor_rollup(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        values = [v for v, _ in rows if math.isfinite(v)]
        want = (min(values), max(values), pytest.approx(math.fsum(values) / len(values))) if values else (None,) * 3
        assert got[key] == (len(rows), sum(not ok for _, ok in rows), *want)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_tagging_sessions(spark, request, folder):
    folder = request.getfixturevalue(folder)
    messages = [(_text(m["key"]), _utc(m["timestamp"]), brute.lower(v[0])) for m, v in _decoded(folder, "user-tags", once=True) if m["key"] is not None]
    got = usage.tagging_sessions(spark, folder).collect()
    assert {(r.user_key, _utc(r.session_start)): (_utc(r.session_end), r.n_messages, r.n_names) for r in got} == plain_sessions(messages)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_related_tags(spark, request, folder):
    folder = request.getfixturevalue(folder)
    uses = [(_text(m["key"]), brute.lower(v[0])) for m, v in _decoded(folder, "user-tags", once=False) if m["key"] is not None]
    want = plain_related([(u, n) for u, n in uses if u != "anonymous" and n])
    assert {(r.name, r["rank"]): tuple(r)[2:] for r in usage.related_tags(spark, folder).collect()} == want


def test_related_names_of_busy_users(spark, monkeypatch):
    monkeypatch.setattr(operators, "NAMES_PER_PART", 7)
    uses = [(f"u{u}", f"n{n}") for u in range(12) for n in range(60) if (n * 7 + u * u) % (u + 2) < 2] * 2
    found = operators.related_names(spark.createDataFrame(uses, "user string, name string"), k=4)
    assert {(r.name, r["rank"]): tuple(r)[2:] for r in found.collect()} == plain_related(uses, 4)
    assert operators.related_names(spark.createDataFrame([], "user string, name string")).collect() == []


def test_a_late_message_joins_sessions_over_a_restart(spark):
    start = dt.datetime(2025, 11, 2, 3, 7, tzinfo=dt.timezone.utc)
    folder = tempfile.mkdtemp(prefix="sessions-")
    table, summary, rows, earlier = run_table(new_run_id()), operators.tagging_parts(), [], None
    # minutes after the start; the second arrival closes one gap and leaves one of exactly 30 minutes
    for number, arrival in enumerate([[0, 45, 100], [20, 130, 130 - 1e-6 / 60], [45]]):
        new = [(number, i, "k", start + dt.timedelta(minutes=m), f"n{m % 2}") for i, m in enumerate(arrival)]
        rows += new
        schema = "partition int, offset long, user_key string, time timestamp, name string"
        spark.createDataFrame([*new, new[0]], schema).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(schema).parquet(f"{folder}/in").selectExpr("*", "unix_micros(time) at")
        query = summary.start(stream.withColumn("slot", operators.time_slot("at")), table, f"{folder}/checkpoint", available_now=True)
        run_until_drained(query)
        found = operators.sessions(summary.read(spark, table))
        as_dict = lambda df: {(r.user_key, _utc(r.session_start)): (_utc(r.session_end), r.n_messages, r.n_names) for r in df.collect()}
        want = plain_sessions([(k, _utc(t), n) for _, _, k, t, n in rows])
        assert as_dict(found) == want
        if earlier:  # later batches do not mix into sessions that were read before them
            assert as_dict(earlier[0]) == earlier[1]
        earlier = found, want


def test_sessions_of_one_and_of_several_slots(spark):
    start, minute = dt.datetime(2025, 11, 2, 3, 0), dt.timedelta(minutes=1)
    # made-up use: names that come again within and across slots, gaps of exactly 30 minutes, one busy key
    rows = [(f"u{u}", start + minute * (u * 7 + m * (3 + u)), f"n{m * u % 5}") for u in range(30) for m in range(12)]
    rows += [("busy", start + minute * m, f"n{m % 9}") for m in range(600)] + [("busy", start + minute * 2000, None), ("busy", start + minute * 2031, None)]
    times = [(k, t.replace(tzinfo=dt.timezone.utc), n) for k, t, n in [*rows, *rows[:40]]]
    messages = spark.createDataFrame([*times, (None, times[0][1], "n")], "user_key string, time timestamp, name string").selectExpr("*", "unix_micros(time) at")
    summary = operators.tagging_parts()
    found = operators.sessions(summary.merged(summary.of(messages.withColumn("slot", operators.time_slot("at")))))
    assert [t for _, t in found.dtypes] == ["string", "timestamp", "timestamp", "bigint", "bigint"]
    want = plain_sessions([(k, t, n or "") for k, t, n in [*rows, *rows[:40]]])
    assert {(r.user_key, _utc(r.session_start)): (_utc(r.session_end), r.n_messages, r.n_names) for r in found.collect()} == want


def test_sessions_are_placed_once(spark):
    rows = spark.range(100).selectExpr("concat('u', id) user_key", "id * 7200000000 at", "'n' name").withColumn("slot", operators.time_slot("at"))
    summary = operators.tagging_parts()
    found = operators.sessions(summary.merged(summary.of(rows)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan  # the names and the totals both read the placed slots
    assert found.count() == 100


def test_publishing_goes_on_after_a_restart(spark):
    folder = tempfile.mkdtemp(prefix="publish-")
    for offset in range(2):
        value = ref.encode_string(f"Tag {offset}") + ref.encode_string("t") + b"more"
        spark.createDataFrame([(b"k", value, "tags", 0, offset, None, 0, None)], MESSAGE_SCHEMA).write.mode("append").parquet(f"{folder}/in")
        clean = republished(stream_message_files(spark, f"{folder}/in"), "tags", "name:string,type:string")
        run_until_drained(publish(clean, f"{folder}/checkpoint", folder=f"{folder}/out", available_now=True))
        rows = spark.read.parquet(f"{folder}/out").collect()
        assert sorted(bytes(r.value) for r in rows) == [ref.encode_string(f"Tag {i}") + ref.encode_string("t") for i in range(offset + 1)]
    with pytest.raises(ValueError, match="either"):
        publish(clean, f"{folder}/other", topic="t")


def test_lengths_of_written_strings(spark):
    texts = ["", "a" * 63, "a" * 64, "é" * 4096, "x" * 8191, "x" * 1_048_575, "x" * 1_048_576, None]
    rows = spark.createDataFrame([(t,) for t in texts], "name string").select("name", encode_avro("name:string").alias("v"))
    assert all((r.v is None) if r.name is None else bytes(r.v) == ref.encode_string(r.name) for r in rows.collect())
    with pytest.raises(SpecError, match="n"):
        encode_avro("n:int")

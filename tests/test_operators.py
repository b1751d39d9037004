"""Operators on rows the tests build: skewed groups, top-k, resume points, table guards."""

import json
import random

import avro_reference as ref
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.avro import decode_avro
from sluice.operators import commits as cm
from sluice.operators import keys, offsets
from sluice.sinks.tables import HiveSupportRequired, create_table, has_hive
from sluice.sources.messages import MESSAGE_SCHEMA


def _msgs(spark, rows):
    """Made-up messages: (topic, partition, offset, key, seconds) tuples."""
    import datetime as dt

    base = dt.datetime(2025, 11, 2)
    data = [
        (k.encode() if k is not None else None, b"\x00\x00", t, p, o, base + dt.timedelta(seconds=s), 0, [])
        for t, p, o, k, s in rows
    ]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def test_offset_audits_with_one_hot_coordinate(spark):
    rng = random.Random(3)
    rows = [("t", 0, 500, "hot", 10)] * 600  # a third of all rows are copies of one message
    offs = sorted(rng.sample(range(0, 5000), 1100))
    rows += [("t", rng.randrange(2), o, f"k{o % 7}", o) for o in offs]
    df = _msgs(spark, rows)
    # brute force
    coords = {}
    for t, p, o, k, s in rows:
        coords[(t, p, o)] = coords.get((t, p, o), 0) + 1
    dups = {k: v for k, v in coords.items() if v > 1}
    got = {(r.topic, r.partition, r.offset): r.copies for r in offsets.duplicate_messages(df).collect()}
    assert got == dups
    gaps = set()
    for part in (0, 1):
        present = sorted(o for (t, p, o) in coords if p == part)
        for a, b in zip(present, present[1:]):
            if b - a > 1:
                gaps.add(("t", part, a + 1, b - 1, b - a - 1))
    assert {tuple(r) for r in offsets.offset_gaps(df, bucket_size=64).collect()} == gaps


def test_late_messages_across_buckets(spark):
    rows = [("t", 0, o, None, o * 10) for o in range(200)]
    rows[150] = ("t", 0, 150, None, 100)  # stamped long before offset 149
    got = {(r.offset, r.lateness_seconds) for r in offsets.late_messages(_msgs(spark, rows), bucket_size=16).collect()}
    assert got == {(150, 1390.0)}


def test_top_k_matches_a_full_sort(spark):
    rng = random.Random(9)
    rows = [("a" if i % 3 else "b", f"key{rng.randrange(300)}", rng.randrange(50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k string, v int").groupBy("g", "k").agg(F.sum("v").alias("n"))
    got = keys.top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("k")], 7, spread_col="k", spread=16)
    got = {(r.g, r.rank): (r.k, r.n) for r in got.collect()}
    full = {}
    for r in df.collect():
        full.setdefault(r.g, []).append((-r.n, r.k))
    want = {}
    for g, items in full.items():
        for i, (neg, k) in enumerate(sorted(items)[:7]):
            want[(g, i + 1)] = (k, -neg)
    assert got == want


def test_resume_points_to_kafka_offsets(spark):
    msgs = _msgs(spark, [("t", 0, o, None, o) for o in range(10, 20)] + [("t", 1, o, None, o) for o in range(5, 9)])
    commits = spark.createDataFrame(
        [("r1", 0, "t", 0, 10, 15), ("r1", 1, "t", 0, 15, 17)],
        "run_id string, batch_id long, topic string, partition int, start_offset long, end_offset long",
    )
    runs = spark.createDataFrame([("r1", "t", "2025-11-02")], "run_id string, topic string, stopped_at string")
    points = cm.resume_points(msgs, commits, runs)
    assert json.loads(cm.kafka_starting_offsets(points, "r1")) == {"t": {"0": 17, "1": 5}}
    left = {(r.partition, r.offset) for r in cm.uncommitted_messages(msgs, points).collect()}
    assert left == {(0, 17), (0, 18), (0, 19)} | {(1, o) for o in range(5, 9)}


def test_rcfile_needs_hive(spark):
    if has_hive(spark):
        pytest.skip("session has Hive support")
    with pytest.raises(HiveSupportRequired):
        create_table(spark, "test.rc_guard", spark.range(1).schema, fmt="rcfile")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=30), st.integers(-(2**63), 2**63 - 1), st.booleans()), min_size=1, max_size=40))
def test_decode_property(spark, records):
    kinds = ["string", "long", "boolean"]
    payloads = [ref.encode_record(kinds, list(r)) for r in records]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, value binary")
    out = sorted(decode_avro(df, "s:string,n:long,b:boolean", keep=["id"]).collect(), key=lambda r: r.id)
    assert [(r.s, r.n, r.b) for r in out] == [tuple(r) for r in records]
    assert all(r.decode_error is None for r in out)

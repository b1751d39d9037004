"""Every decoding, ingest and replay job against a brute-force model of its result."""

import math
import struct
from collections import Counter, defaultdict

import brute
import pytest

from sluice.plans import audits, decoding, ingests, runs

FOLDERS = ["sf_small", "odd_dir"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def rows(df, *cols):
    cols = cols or df.columns
    return Counter(tuple(r[c] if not isinstance(r[c], (bytearray, memoryview)) else bytes(r[c]) for c in cols) for r in df.collect())


def test_avro_decode_strings(spark, folder):
    want = Counter()
    for m in brute.topic_rows(folder, "user-tags"):
        vals, _, err = brute.decode(m, brute.SPECS["user-tags"])
        if err is None:
            want[(m["partition"], m["offset"], vals[0], vals[1])] += 1
    assert rows(decoding.tag_records(spark, folder)) == want


def test_project_and_lowercase_catalog(spark, folder):
    good = [brute.decode(m, brute.SPECS["catalog-attrs"])[0] for m in brute.topic_rows(folder, "catalog-attrs")]
    good = [v for v in good if v is not None]
    assert rows(decoding.catalog_name_type(spark, folder)) == Counter((v[0], v[1]) for v in good)
    assert rows(decoding.catalog_lowercased(spark, folder)) == Counter((brute.lower(v[0]), v[1], v[2]) for v in good)


def _same_float(a, b):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b and (not isinstance(a, float) or math.copysign(1, a) == math.copysign(1, b))


def test_telemetry_typed_and_round_trip(spark, folder):
    want = []
    for m in brute.topic_rows(folder, "telemetry"):
        vals, _, err = brute.decode(m, brute.SPECS["telemetry"])
        if err is None:
            want.append(vals)
    got = decoding.telemetry_records(spark, folder).orderBy("partition", "offset").collect()
    assert len(got) == len(want)
    key = lambda v: (v[0], v[1], struct.pack("<d", v[2]), v[6])
    got_vals = sorted(([r.reading_id, r.sensor, r.value, r.scale, r["count"], r.ok, bytes(r.raw)] for r in got), key=key)
    want_vals = sorted(want, key=key)
    for g, w in zip(got_vals, want_vals):
        assert all(_same_float(a, b) for a, b in zip(g, w))
    # text and back: the casts round-trip to the decoded values
    typed = decoding.telemetry_typed_from_text(spark, folder).collect()
    back = sorted(([r.reading_id, r.sensor, r.value, r.scale, r["count"], r.ok] for r in typed), key=lambda v: (v[0], v[1], struct.pack("<d", v[2])))
    orig = sorted((v[:6] for v in want), key=lambda v: (v[0], v[1], struct.pack("<d", v[2])))
    assert len(back) == len(orig)
    for g, w in zip(back, orig):
        assert all(_same_float(a, b) for a, b in zip(g, w))


def test_tag_topic_ingest(spark, folder):
    assert rows(ingests.tag_topic_ingest(spark, folder)) == brute.tag_table(folder)


def test_trending_tags(spark, folder):
    hours, seen = defaultdict(Counter), set()
    for m in brute.topic_rows(folder, "user-tags"):
        vals, _, err = brute.decode(m, brute.SPECS["user-tags"])
        if err is None and vals[0] and (m["partition"], m["offset"]) not in seen:
            seen.add((m["partition"], m["offset"]))
            hours[m["timestamp"].strftime("%Y-%m-%d %H")][brute.lower(vals[0])] += 1
    want = Counter()
    for hour, names in hours.items():
        ranked = sorted(names.items(), key=lambda x: (-x[1], x[0].encode()))[:10]
        want.update((hour, i + 1, name, n) for i, (name, n) in enumerate(ranked))
    got = audits.trending_tags(spark, folder).selectExpr("date_format(hour, 'yyyy-MM-dd HH')", "rank", "name", "n_messages")
    assert rows(got) == want


def test_custom_transform(spark, folder):
    want = Counter()
    for (name, typ), n in brute.tag_table(folder).items():
        want[(name, typ.strip(" ").upper())] += n
    assert rows(ingests.custom_transform(spark, folder)) == want


def test_bad_message_policies(spark, folder):
    msgs = brute.topic_rows(folder, "user-tags")
    bad = Counter()
    flagged = Counter()
    for m in msgs:
        vals, _, err = brute.decode(m, brute.SPECS["user-tags"])
        if err:
            bad[(m["topic"], m["partition"], m["offset"], m["value"], err)] += 1
            flagged[(None, None, err, m["value"])] += 1
        else:
            flagged[(brute.lower(vals[0]), vals[1], None, None)] += 1
    assert rows(ingests.ingest_quarantine_bad_messages(spark, folder)) == bad
    assert rows(ingests.ingest_flag_bad_messages(spark, folder)) == flagged
    failed = ingests.ingest_fail_on_bad_message(spark, folder).first()
    assert failed.failed == bool(bad)
    if bad:
        assert "unreadable message" in failed.error


def test_exactly_once_merge(spark, folder):
    want = {}
    for m in brute.topic_rows(folder, "user-tags"):
        vals, _, err = brute.decode(m, brute.SPECS["user-tags"])
        if err is None:
            want[(m["topic"], m["partition"], m["offset"])] = (brute.lower(vals[0]), vals[1])
    got = rows(ingests.exactly_once_merge_by_offset(spark, folder))
    assert got == Counter(k + v for k, v in want.items())


def test_launches_and_tables(spark, folder):
    table = brute.tag_table(folder)
    n_msgs = len(brute.topic_rows(folder, "user-tags"))
    assert rows(ingests.replay_from_earliest(spark, folder)) == Counter({(1, n_msgs): 1, (2, n_msgs): 1})
    both = rows(ingests.run_scoped_table(spark, folder))
    want = Counter()
    for run in (1, 2):
        for k, n in table.items():
            want[(run,) + k] += n
    assert both == want
    cat = [brute.decode(m, brute.SPECS["catalog-attrs"])[0] for m in brute.topic_rows(folder, "catalog-attrs")]
    assert rows(ingests.create_or_replace_table(spark, folder)) == Counter((v[0], v[1]) for v in cat if v)
    empty = ingests.empty_topic_table(spark, folder)
    assert empty.columns == ["name", "type"] and empty.count() == 0


def _replay_expectation(folder, run_id, per_listing, with_batch=False):
    msgs = brute.topic_rows(folder, "user-tags")
    out = Counter()
    for m, c in brute.rows_in_ranges(msgs, brute.run_ranges(folder, run_id), per_listing):
        vals, _, err = brute.decode(m, brute.SPECS["user-tags"])
        if err is None:
            key = (brute.lower(vals[0]), vals[1]) + ((c["batch_id"],) if with_batch else ())
            out[key] += 1
    return out


def test_commit_log_replays(spark, folder):
    assert rows(runs.stream_to_table(spark, folder)) == _replay_expectation(folder, runs.APPEND_RUN, False)
    assert rows(runs.replayed_batch_idempotent_sink(spark, folder)) == _replay_expectation(folder, runs.REPLAYED_RUN, False)
    assert rows(runs.replayed_batch_plain_hive(spark, folder)) == _replay_expectation(folder, runs.REPLAYED_RUN, True)
    assert rows(runs.batch_partitioned_hive_ingest(spark, folder)) == _replay_expectation(folder, runs.REPLAYED_RUN, False, True)
    assert rows(runs.restart_same_run(spark, folder)) == brute.tag_table(folder)


def _batch_counts(folder, run_id):
    msgs = brute.topic_rows(folder, "user-tags")
    pairs = set()
    n_read, n_good = Counter(), Counter()
    for m, c in brute.rows_in_ranges(msgs, brute.run_ranges(folder, run_id), False):
        pairs.add((c["batch_id"], id(m)))
    by_id = {id(m): m for m in msgs}
    for b, mid in pairs:
        n_read[b] += 1
        if brute.decode(by_id[mid], brute.SPECS["user-tags"])[2] is None:
            n_good[b] += 1
    return n_read, n_good


def test_micro_batches_and_preview(spark, folder):
    n_read, n_good = _batch_counts(folder, runs.APPEND_RUN)
    assert rows(runs.micro_batch_ingest(spark, folder)) == Counter((b, n_read[b], n_good[b]) for b in n_read)
    assert rows(runs.stream_preview(spark, folder)) == Counter((b, min(10, n_good[b])) for b in n_read)


def test_rate_limited_backfill(spark, folder):
    msgs = brute.topic_rows(folder, "user-tags")
    start = {}
    for m in msgs:
        start[m["partition"]] = min(start.get(m["partition"], m["offset"]), m["offset"])
    read, good = Counter(), Counter()
    for m in msgs:
        k = (m["offset"] - start[m["partition"]]) // 1000
        read[k] += 1
        good[k] += brute.decode(m, brute.SPECS["user-tags"])[2] is None
    assert rows(runs.rate_limited_backfill(spark, folder)) == Counter((k, read[k], good[k]) for k in read)


def _status(folder):
    out = []
    for m in brute.load(folder, "messages"):
        kinds = brute.SPECS.get(m["topic"])
        if kinds:
            vals, end, err = brute.decode(m, kinds)
            out.append((m, vals, end, err))
    return out


def test_payload_audits(spark, folder):
    status = _status(folder)
    bad = Counter((m["topic"], err) for m, _, _, err in status if err)
    assert rows(audits.bad_message_report(spark, folder)) == Counter({(t, r, n): 1 for (t, r), n in bad.items()})
    trailing = {(m["topic"], m["partition"], m["offset"], len(m["value"]) - end) for m, _, end, err in status if err is None and len(m["value"]) > end}
    assert set(rows(audits.trailing_bytes_audit(spark, folder))) == trailing
    framed = set()
    for m, _, _, _ in status:
        v = m["value"]
        if v is not None and len(v) >= 5 and v[0] == 0:
            vals, end, err = brute.decode(m, brute.SPECS[m["topic"]], start=5)
            if err is None and end == len(v):
                framed.add((m["topic"], m["partition"], m["offset"], int.from_bytes(v[1:5], "big")))
    assert set(rows(audits.framed_payload_detect(spark, folder))) == framed
    names = {"user-tags": ["name", "type"], "catalog-attrs": ["name", "type", "brand"], "telemetry": ["reading_id", "sensor", "value", "scale", "count", "ok", "raw"]}
    invalid = set()
    for m, vals, end, err in status:
        if err is None:
            kinds = brute.SPECS[m["topic"]]
            pos = 0
            for i, kind in enumerate(kinds):
                sub, pos2 = brute.ref.read_record(m["value"], [kind], pos)
                if kind == "string":
                    n, p = brute.ref._int(m["value"], pos)
                    raw = bytes(m["value"][p:p + n])
                    try:
                        raw.decode("utf-8")
                    except UnicodeDecodeError:
                        invalid.add((m["topic"], m["partition"], m["offset"], names[m["topic"]][i]))
                pos = pos2
    assert set(rows(audits.invalid_utf8_report(spark, folder))) == invalid


def test_run_metrics_and_reconcile(spark, folder):
    msgs = brute.load(folder, "messages")
    commits = brute.load(folder, "offset_commits")
    good = {}
    for m in msgs:
        kinds = brute.SPECS.get(m["topic"])
        good[id(m)] = kinds is not None and brute.decode(m, kinds)[2] is None
    per_run_batch = defaultdict(set)
    for m, c in brute.rows_in_ranges(msgs, commits, False):
        per_run_batch[(c["run_id"], c["batch_id"])].add(id(m))
    by_id = {id(m): m for m in msgs}
    committed = defaultdict(lambda: None)
    for c in commits:
        k = (c["run_id"], c["batch_id"])
        committed[k] = max(committed[k], c["committed_at"]) if committed[k] else c["committed_at"]
    want = Counter()
    for k in committed:
        ids = per_run_batch.get(k, set())
        n = len(ids)
        g = sum(good[i] for i in ids)
        want[(k[0], k[1], n, g, n - g)] += 1
    got = Counter((r.run_id, r.batch_id, r.n_messages, r.n_good, r.n_bad) for r in runs.batch_ingest_metrics(spark, folder).collect())
    assert got == want
    fmt = {r["run_id"]: (r["table_name"], r["sink_format"]) for r in brute.load(folder, "stream_runs")}
    expected = Counter()
    for run_id, (table, sink) in fmt.items():
        rr = [c for c in commits if c["run_id"] == run_id]
        pairs = brute.rows_in_ranges(msgs, rr, per_listing=(sink == "rcfile"))
        expected[(run_id, table, sink, sum(good[id(m)] for m, _ in pairs))] += 1
    assert rows(runs.run_table_reconcile(spark, folder)) == expected
    del by_id


def test_key_estimates_and_sizes(spark, folder):
    msgs = brute.load(folder, "messages")
    keys, n_rows, sizes = defaultdict(set), Counter(), defaultdict(list)
    for m in msgs:
        n_rows[m["topic"]] += 1
        if m["key"] is not None:
            keys[m["topic"]].add(m["key"])
        if m["value"] is not None:
            sizes[m["topic"]].append(len(m["value"]))
    for r in audits.distinct_key_estimate(spark, folder).collect():
        exact = len(keys[r.topic])
        assert abs(r.est_distinct_keys - exact) <= 0.05 * exact
        assert r.n_rows == n_rows[r.topic]
    for r in audits.payload_size_quantiles(spark, folder).collect():
        s = sorted(sizes[r.topic])
        n = len(s)
        assert r.max_bytes == s[-1] and r.n_nonnull == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_spec_driven_long_rows(spark, folder):
    got = ingests.spec_driven_topic_ingest(spark, folder)
    names = {"user-tags": ["name", "type"], "catalog-attrs": ["name", "type", "brand"], "telemetry": ["reading_id", "sensor", "value", "scale", "count", "ok", "raw"]}
    by_topic = Counter(r.topic for r in got.select("topic").collect())
    for topic, kinds in brute.SPECS.items():
        n_good = sum(1 for m in brute.topic_rows(folder, topic) if brute.decode(m, kinds)[2] is None)
        assert by_topic[topic] == n_good * len(kinds)
    sample = got.where("topic = 'telemetry' AND field_name = 'raw'").limit(5).collect()
    for r in sample:
        assert r.value_text == r.value_text.lower()
    assert set(by_topic) <= set(names)

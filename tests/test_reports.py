"""Offset, key and commit-log reports against reference SQL run by DuckDB."""

import datetime as dt
import math

import duckdb
import pytest

from sluice.plans import audits, decoding, ingests, runs

TABLES = ["messages", "offset_commits", "stream_runs", "topic_schemas"]

CASES = [
    (decoding.tag_messages, decoding.TOPIC_MESSAGE_READ_SQL),
    (ingests.topic_message_read, decoding.TOPIC_MESSAGE_READ_SQL),
    (audits.partition_offset_summary, audits.PARTITION_OFFSET_SUMMARY_SQL),
    (audits.duplicate_message_report, audits.DUPLICATE_MESSAGES_SQL),
    (audits.offset_gap_report, audits.OFFSET_GAPS_SQL),
    (audits.late_message_report, audits.LATE_MESSAGES_SQL),
    (audits.hot_key_report, audits.HOT_KEYS_SQL),
    (runs.resume_uncommitted_messages, runs.RESUME_UNCOMMITTED_SQL),
    (runs.consumer_lag_at_stop, runs.CONSUMER_LAG_SQL),
    (runs.commit_log_validation, runs.COMMIT_LOG_PROBLEMS_SQL),
    (audits.key_case_variants, audits.KEY_CASE_VARIANTS_SQL),
    (audits.topic_traffic_profile, audits.TOPIC_TRAFFIC_PROFILE_SQL),
    (audits.producer_retry_profile, audits.PRODUCER_RETRY_PROFILE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    df = job(spark, path)
    cols, want = _duck(path, sql)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    key = lambda row: tuple((x is None, str(x)) for x in row)
    assert sorted(got, key=key) == sorted(want, key=key)

"""Brute-force Python models of the jobs, computed straight from the Parquet files."""

from __future__ import annotations

from collections import Counter, defaultdict

import avro_reference as ref
import pyarrow.parquet as pq

SPECS = {
    "user-tags": ["string", "string"],
    "catalog-attrs": ["string", "string", "string"],
    "telemetry": ["long", "string", "double", "float", "int", "boolean", "bytes"],
}


def load(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def lower(s: str) -> str:
    return s.replace("Σ", "σ").lower()


def decode(msg: dict, kinds: list[str], start: int = 0):
    try:
        vals, end = ref.read_record(msg["value"], kinds, start)
        return vals, end, None
    except ref.Problem as p:
        return None, None, p.reason


def topic_rows(folder: str, topic: str) -> list[dict]:
    return [m for m in load(folder, "messages") if m["topic"] == topic]


def tag_table(folder: str, msgs=None) -> Counter:
    """(lower(name), type) multiset of the good user-tags messages."""
    msgs = topic_rows(folder, "user-tags") if msgs is None else msgs
    out = Counter()
    for m in msgs:
        vals, _, err = decode(m, SPECS["user-tags"])
        if err is None:
            out[(lower(vals[0]), vals[1])] += 1
    return out


def run_ranges(folder: str, run_id: str):
    return [c for c in load(folder, "offset_commits") if c["run_id"] == run_id]


def in_range(m, c) -> bool:
    return m["topic"] == c["topic"] and m["partition"] == c["partition"] and c["start_offset"] <= m["offset"] < c["end_offset"]


def rows_in_ranges(msgs, ranges, per_listing: bool):
    """Messages inside the ranges: once per distinct range, or once per listing."""
    by_part = defaultdict(list)
    seen = set()
    for c in ranges:
        key = (c["batch_id"], c["topic"], c["partition"], c["start_offset"], c["end_offset"])
        if not per_listing:
            if key in seen:
                continue
            seen.add(key)
        by_part[(c["topic"], c["partition"])].append(c)
    out = []
    for m in msgs:
        for c in by_part.get((m["topic"], m["partition"]), []):
            if c["start_offset"] <= m["offset"] < c["end_offset"]:
                out.append((m, c))
    return out

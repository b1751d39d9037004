import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import periodic_runs


def plain_runs(words, times=4, min_words=6):
    """Every period is tried at every place; only the smallest one of a stretch counts."""
    n, found = len(words), {}
    for period in range(1, n // times + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, times * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((s, l, p) for (s, l), p in found.items())


def collapsed(words, runs):
    gone = {i for s, l, p in runs for i in range(s + p, s + l)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60) | st.lists(st.sampled_from([[0] * 7, [0, 1] * 5, [0, 1, 2] * 4, [2], [0, 0, 1] * 5, [1]]), max_size=8).map(lambda p: sum(p, [])))
def test_runs_equal_those_of_trying_every_period(words):
    assert periodic_runs.runs_of(words) == plain_runs(words)


def made_up_texts(seed, n):
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 8)):
            part = [rng.choice("a b c dé 日本 ff".split()) for _ in range(rng.randint(1, 12))]
            words += (part * rng.randint(1, 8))[: rng.randint(1, 90)]
        texts.append("".join(w + rng.choice([" ", " ", "\n", " \t "]) for w in words))
    return texts


def test_texts_in_spark(spark):
    texts = [None, "", " \n ", "one", "no " * 5, "no " * 6, "  a b\va b a b a b\n", "a a a a", *made_up_texts(5, 250)]
    texts += ["buy now " * 3000 + "end", " ".join(f"w{i % 500}" for i in range(2300))]
    rows = [(i // 2, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    want, reports = [], []
    for (i, text, _) in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        want.append((i, len(words), runs, collapsed(words, runs)))
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        milli = 1000 * best[1] // best[2] if runs else None
        reports.append((i, len(runs), *best, milli, sha("".join("%d,%d,%d\n" % r for r in runs)), sha(want[-1][3])))
    got = periodic_runs.repeated_runs(docs).collect()
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got) == sorted(want)
    key = lambda r: (r[0], r[6], r[7])
    assert sorted(map(tuple, periodic_runs.run_report(docs).collect()), key=key) == sorted(reports, key=key)


def test_empty_table(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("unit", [1, 3, 400])
def test_long_runs_take_steady_time(unit):
    words = [i % unit for i in range(40_000)]
    assert periodic_runs.runs_of(words) == [(0, 40_000, unit)]

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import repeated_passages, wordarrays


def plain(texts, window):
    """What stays of each text: windows are counted one by one."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - window + 1):
            if seen[t[i : i + window]] > 1:
                gone[i + 1 : i + 1 + window] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        out.append((len(t), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(t, gone[1:]) if not g)))
    return out


def made_up_texts(seed, n, letters):
    """Random texts that share passages of all lengths, some with one character changed."""
    rng = random.Random(seed)
    word = lambda k: "".join(rng.choices(letters, k=k))
    passages = [word(rng.randint(5, 60)) for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 6)):
            p = rng.choice(passages)
            cut = rng.randint(0, len(p))
            parts.append(rng.choice([p, p[cut:], p[:cut], word(rng.randint(0, 30)), p[:cut] + "é" + p[cut + 1 :]]))
        texts.append("".join(parts))
    return texts


CASES = {
    "random": made_up_texts(1, 150, "abcdefgh "),
    "two letters": made_up_texts(2, 80, "ab"),
    "odd": [None, "", "", "short", "x" * 500, "x" * 19, "ab" * 100, "x" * 20, "日本語の文章です。" * 4, "ß日本語の文章です。日本語", " " * 60, "0123456789abcdefghij", "0123456789abcdefghij"],
}


@pytest.mark.parametrize("part", [3, 20_000])
@pytest.mark.parametrize("name", CASES)
def test_same_as_counting_every_window(spark, monkeypatch, name, part):
    monkeypatch.setattr(repeated_passages, "PART_STRETCHES", part)
    texts = CASES[name]
    # a second column of an own name, repeated ids and a null id must not matter
    rows = [(None if i == 3 else i // 2, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string").repartition(5)
    found = repeated_passages.without_repeats(docs, window=20).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, [(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in found)
    want = sorted((-1 if r[0] is None else r[0], *p) for r, p in zip(rows, plain(texts, 20)))
    assert got == want


def test_long_text_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 64)
    texts = made_up_texts(3, 40, "abcd")
    joined = ["".join(texts[:20]), "".join(texts[10:]), texts[5]]
    column = repeated_passages.pa.array(joined)
    whole = {w: i for i, w in enumerate(joined)}
    windows = {(i, at) for w, i in whole.items() for at in range(len(w.encode()) - 19)}
    seen = []
    for row, at, data, offsets in repeated_passages._parts(column, 20):
        first, last, _ = repeated_passages.stretches(data, offsets, 20)
        text = np.searchsorted(offsets, first, "right") - 1
        seen += [(row + t, at + f - offsets[t] + k) for t, f, l in zip(text, first, last) for k in range(l - f + 1)]
    assert len(seen) == len(set(seen)) and set(seen) == windows


def test_empty_table(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_equal_blocks_have_equal_hashes():
    data = np.frombuffer(b"abcabcabd", np.uint8)
    hashes = wordarrays.block_hashes(data, 3)
    assert len(hashes) == 7 and hashes[0] == hashes[3] and hashes[3] != hashes[6]
    assert hashes[2] == wordarrays.span_hashes(data, np.array([2]), np.array([5]))[0]


def test_windows_of_many_stretches_are_sorted_in_little_memory():
    rng = np.random.default_rng(1)
    n, windows = 20_000, rng.integers(1, 151, 20_000, dtype=np.int32)
    anchor = rng.integers(0, n // 3, n)
    ones = np.ones(n, np.int64)
    texts = pa.array([rng.bytes(int(w) + 199) for w in windows], pa.binary())
    columns = {"_row": np.arange(n), "_text": np.arange(n), "start": np.zeros(n, np.int32), "windows": windows}
    table = pa.table({**columns, "anchor": anchor, "copies": ones, "parts": ones, "bytes": texts})
    table = pa.concat_tables([table, table.slice(0, 1)])  # only the first stretch is repeated
    tracemalloc.start()
    try:
        found = repeated_passages._sort_windows(200)(table)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()
    assert found.select(["_row", "start", "end"]).to_pylist() == [{"_row": 0, "start": 0, "end": int(windows[0]) + 199}] * 2

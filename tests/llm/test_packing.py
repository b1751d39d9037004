import json
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluice.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoders():
    plain = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        return packing.text_encoder(file.read()), lambda t: plain.encode(t, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t'sa1é�")), max_size=60))
def test_ids_equal_those_of_the_tokenizer_file(encoders, text):
    fast, plain = encoders
    assert fast(text) == plain(text)


def test_special_tokens_in_a_text_keep_their_ids(encoders):
    fast, plain = encoders
    for text in ["<|endoftext|>", "one  <|endoftext|>\n two<|endoftext|><|endoftext|>", "<|endoftext|" + " " * 300_000 + "<|endoftext|>"]:
        assert fast(text) == plain(text)
        assert fast(text).count(50256) == text.count("<|endoftext|>")


# Made-up texts for the test.
TEXTS = [None, "", "<|endoftext|>", " " * 300_000, "word " * 5000, "né\r\n\r\n日本語 🙂" * 700, "a" * 3000] + [f"Row {i}. " * (i % 170) for i in range(400)]


def test_pieces_fill_sequences_without_gaps(spark, encoders):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, bin int")
    found = packing.packed_documents(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        ids = np.array([*encoders[1](text or ""), 2], "<u4")
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert len(by_sequence) <= -(-sum(r.length for r in found) // 1024) + 2


def test_exchange_between_partitions_saves_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 50)
    rows = [(i, 0, 0, 20 + i * 37 % 700, 0) for i in range(600)] * 2
    table = spark.createDataFrame(rows, packing.PIECES)
    used = []
    for exchanges in (0, 2):
        monkeypatch.setattr(packing, "EXCHANGES", exchanges)
        fill = defaultdict(int)
        for r in packing.pack(table).collect():
            fill[r.sequence_id] += r.length
        assert sum(fill.values()) == sum(r[3] for r in rows) and max(fill.values()) <= 1024
        used.append(len(fill))
    assert packing.bin_lower_bound(np.array([r[3] for r in rows]), 1024) <= used[1] < used[0]


def test_empty_table(spark):
    assert packing.packed_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=7))
def test_lower_bound_never_exceeds_the_optimum(lengths):
    def fewest(left, bins):
        if not left:
            return len(bins)
        options = [fewest(left[1:], [*bins, left[0]])]
        for i, b in enumerate(bins):
            if b + left[0] <= 20 and b not in bins[:i]:
                options.append(fewest(left[1:], [*bins[:i], b + left[0], *bins[i + 1 :]]))
        return min(options)

    assert packing.bin_lower_bound(np.array(lengths, int), 20) <= fewest(lengths, [])

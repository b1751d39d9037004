import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluice.llm import token_alignment
from sluice.llm.packing import byte_alphabet
from sluice.llm.wordarrays import text_bytes

FOLDER = os.environ["TOKENIZER_DIR"]

# Made-up texts for the test.
TEXTS = [
    None, "", " ", "a", "The quick brown foxes jumped over  the lazy dogs.\n", "naïve façade — 日本語 🙂", "▁ stands for a space",
    "<|endoftext|> and </s> are plain here", "tabs\tand\r\n\r\nlines   ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa", "don't they'll 12345", "x\x00y\x7f",
    " " * 3000, "antidisestablishmentarianism " * 50, "The quick brown foxes jumped over  the lazy dogs.\n",
]


def plain(texts):
    """Contract columns of every text, by comparing all tokens of a text with each other."""
    a_model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    alphabet, spans = byte_alphabet(), []

    def placed(ids, of):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(of(i))))
            at += len(of(i))
        return out, b"".join(map(of, ids))

    def piece(i):
        p = b_model.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()

    for text in texts:
        a, data_a = placed(a_model.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(alphabet[c] for c in a_model.id_to_token(i)))
        b, data_b = placed(b_model.encode(text or ""), piece)
        spans.append((a, b) if text and data_a == data_b == b" " + text.encode() else ([], []))
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in spans]
    counts = Counter(p for own in links for p in own)
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(most.get(y, 0), n)
    rows = []
    for (a, b), own in zip(spans, links, strict=True):
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups, low = [], 0
        for high in ends:
            part = lambda side: ",".join(str(t[0]) for t in side if low < t[2] <= high)
            groups.append(f"{part(a)}|{part(b)}")
            low = high
        rows.append((len(a), len(b), len(ends), len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own), ";".join(groups)))
    return rows


def test_same_as_comparing_all_tokens(spark, monkeypatch, sf_small):
    given_texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").limit(40).collect()]
    texts = TEXTS + [t and t[:1500] for t in given_texts]
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 3000)
    files = [open(os.path.join(FOLDER, n), "rb").read() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    got = token_alignment.aligned(docs, files[0].decode(), files[1]).collect()
    assert sorted(map(tuple, got)) == sorted((i // 2, *row) for i, row in enumerate(plain(texts)))


def test_empty_table(spark):
    files = [open(os.path.join(FOLDER, n), "rb").read() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert token_alignment.aligned(spark.createDataFrame([], "doc_id long, text string"), files[0].decode(), files[1]).collect() == []


def test_different_words_are_encoded_together(monkeypatch):
    files = [open(os.path.join(FOLDER, n), "rb").read() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    both = token_alignment.TwoTokenizers(files[0].decode(), files[1])
    calls, encode = [], both.encode_a
    monkeypatch.setattr(both, "encode_a", lambda text: calls.append(text) or encode(text))
    texts = [" many words of one text", " one text of many words", " of  white\u3000 space \n", "", " of many\u2003 texts"]
    a, b, tokens = both.encode(*text_bytes(pa.array(texts)))
    assert len(calls) == 2  # the part that ends in white space is encoded by itself
    assert a.tolist() == [i for t in texts for i in encode(t)] and tokens.tolist() == [len(encode(t)) for t in texts]
    assert b.tolist() == [i for t in texts for i in both.pieces.encode(t[1:])]


intervals = st.lists(st.tuples(st.integers(0, 3), st.integers(1, 4)), max_size=8)


@given(intervals, intervals)
def test_intervals_with_gaps(gaps_a, gaps_b):
    sides = []
    for steps in (gaps_a, gaps_b):
        flat = np.cumsum([v for step in steps for v in step], dtype=np.int64)
        sides += [flat[::2], flat[1::2]]
    sa, ea, sb, eb = sides
    want = [(i, j) for i in range(len(sa)) for j in range(len(sb)) if sa[i] < eb[j] and sb[j] < ea[i]]
    assert list(zip(*(x.tolist() for x in token_alignment.overlaps(sa, ea, sb, eb)), strict=True)) == want
    group_a, group_b = token_alignment.coalesce(sa, ea, sb, eb)
    assert all(group_a[i] == group_b[j] for i, j in want)
    assert len({*group_a.tolist(), *group_b.tolist()}) == len(sa) + len(sb) - len(want)

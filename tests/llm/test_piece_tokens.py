import io
import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

from sluice.llm import piece_tokens
from sluice.llm.wordarrays import text_bytes


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def pieces(model):
    return piece_tokens.Pieces(model)


@pytest.fixture(scope="module")
def processor(model):
    return SentencePieceProcessor(model_proto=model)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n▁aé")), max_size=40))
def test_round_trip(pieces, text):
    assert pieces.decode(pieces.encode(text)) == text


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"], exclude_characters="▁"), st.sampled_from("  \n\taeinrst1é世")), max_size=60))
@example("the people said that internationally")
@example("a" + " " * 45 + "the   end  ")
@example("naïve 日本語 🙂\r\n\tdef f(x):\n        return x\x00")
def test_ids_equal_those_of_sentencepiece(processor, pieces, text):
    assert pieces.encode(text) == processor.encode(text)


short_texts = st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"], exclude_characters="▁"), st.sampled_from("  \n\taeinrst1é世")), max_size=60)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), short_texts), max_size=6))
@example(["the people said that internationally", None, "", "a" + " " * 80 + "the   end  ", "é" * 90, "the people", " "])
def test_ids_of_many_texts_equal_those_of_sentencepiece(processor, pieces, texts):
    column = piece_tokens.with_space(pa.array(texts, pa.string()))
    data, offsets = text_bytes(column)
    ids, bounds = pieces.encode_texts(data, offsets)
    assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [processor.encode(t or "") for t in texts]
    assert pieces.spelling.same(ids, bounds, data, offsets[:-1], offsets[1:]).all()


def test_words_are_read_side_by_side(model, monkeypatch):
    pieces = piece_tokens.Pieces(model)
    monkeypatch.setattr(pieces, "ids_of_unit", None)  # reads one word at a time
    data, offsets = text_bytes(pa.array([" many words ▁ in", " one text of many"]))
    ids, bounds = pieces.encode_texts(data, offsets)
    assert [pieces.decode(ids[a:b].tolist()) for a, b in pairwise(bounds)] == ["many words ▁ in", "one text of many"]


def test_other_bytes_are_noticed(pieces):
    data, offsets = text_bytes(pa.array([" many words", " of one", " text"]))
    ids, bounds = pieces.encode_texts(data, offsets)
    changed = data.copy()
    changed[offsets[1] + 1] += 1
    assert pieces.spelling.same(ids, bounds, changed, offsets[:-1], offsets[1:]).tolist() == [True, False, True]
    assert pieces.spelling.same(ids, bounds, data, offsets[:-1], offsets[1:] - [0, 0, 1]).tolist() == [True, True, False]


def test_ids_of_a_unigram_model():
    # Made-up sentences for the test.
    sentences = [f"the {a}er {b}ing {a}{b}s" for a in ("walk", "talk", "read", "sing") for b in ("run", "jump", "fish", "cook")] * 5
    written = io.BytesIO()
    SentencePieceTrainer.train(sentence_iterator=iter(sentences), model_writer=written, model_type="unigram", vocab_size=300, byte_fallback=True, hard_vocab_limit=False, normalization_rule_name="identity", remove_extra_whitespaces=False, minloglevel=2)
    own, given_ids = piece_tokens.Pieces(written.getvalue()), SentencePieceProcessor(model_proto=written.getvalue()).encode
    for text in [*sentences[:16], "the singer  talks é"]:
        assert own.encode(text) == given_ids(text)
        ids, _ = own.encode_texts(*text_bytes(pa.array([" " + text])))
        assert ids.tolist() == given_ids(text)


@pytest.mark.parametrize("text", ["the", "▁token", "internationally", "aé世b"])
def test_best_score_of_all_segmentations(pieces, text):
    gains = {p: s for p in pieces.automaton.keys() for s in [pieces.automaton.get(p)[1]] if p in text}

    def best(rest):
        if not rest:
            return 0.0
        options = [gains[rest[:n]] + best(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in gains]
        return max([*options, pieces.unknown_score + best(rest[1:])])

    found, at = 0.0, 0
    ids = pieces.best(text)
    while at < len(ids):
        if ids[at] in pieces.byte_of:
            at += next(len(c.encode()) for c in text if pieces.as_bytes(c)[0] == ids[at])
            found += pieces.unknown_score
        else:
            found += gains[pieces.text[ids[at]]]
            at += 1
    assert found == pytest.approx(best(text))


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "a" * 100_000, 0), (4, "  x \n", 0)], "doc_id long, text string, ids int")
    found = {r.doc_id: r for r in piece_tokens.tokenized(docs, model).collect()}
    assert all(r.exact for r in found.values()) and found[1].ids == found[2].ids == []
    assert piece_tokens.tokenized(docs.limit(0), model).collect() == []

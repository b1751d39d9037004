"""Encode and decode texts with the pieces of a SentencePiece model.

An Aho-Corasick automaton over all pieces reads a text once. At every position its output links
name the pieces that end there, and the best one of them is kept (Viterbi). The ids are those that
SentencePiece gives, so what is best depends on the model:

* unigram: the piece with which the segmentation up to here has the highest total score;
* BPE: the piece that merging leaves next to the piece kept where it starts. Only one does. Scores
  of BPE pieces are merge ranks and do not add up.

Characters that no piece covers fall back to byte pieces, so that decoding gives back every text exactly.

Each different word of a few MB of text is read once. For BPE, the automaton is a table over bytes and
takes a step in many words at a time.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.wordarrays import Spelling, joined, slices, span_hashes, text_bytes

SPACE = "▁"
#: Bytes of text whose different words are encoded together.
SLICE_BYTES = 2 << 20
#: Words that the table reads side by side, and the most bytes of such a word.
SIDE_BY_SIDE = 1 << 14
WORD_BYTES = 64
#: Encoded units, and pairs of pieces, that a process remembers.
CACHED = 1 << 18

#: Parts of a piece, each with the rank of the merge that takes it up.
Ends = list[tuple[str, float]]


class ByteTable:
    """An Aho-Corasick automaton over the bytes of BPE pieces that reads many words side by side."""

    def __init__(self, pieces: Pieces) -> None:
        children: list[dict[int, int]] = [{}]
        piece = [-1]
        for i, text in pieces.text.items():
            if text and " " not in text:
                state = 0
                for b in text.replace(SPACE, " ").encode():
                    state = children[state].setdefault(b, len(children))
                    if state == len(children):
                        children.append({})
                        piece.append(-1)
                piece[state] = i
        used = sorted({b for own in children for b in own})
        self.column = np.full(256, len(used))
        self.column[used] = np.arange(len(used))
        column = self.column.tolist()
        self.next = np.zeros((len(children), len(used) + 1), np.min_scalar_type(len(children)))
        back, last, queue = [0] * len(children), [0] * len(children), [0]
        for state in queue:  # grows: states in order of their depth
            shorter = self.next[back[state]].copy()
            self.next[state] = shorter
            last[state] = state if piece[state] >= 0 else last[back[state]]
            for b, child in children[state].items():
                back[child] = int(shorter[column[b]]) if state else 0
                self.next[state, column[b]] = child
                queue.append(child)
        # the state of the longest piece that ends in a state, and of the next shorter one; 0: none
        self.last = np.array(last, np.int32)
        self.shorter = self.last[back]
        self.piece = np.array(piece, np.int32)
        self.size = np.array([len(b) for b in pieces.raw])
        self.byte_ids = np.array([pieces.bytes.get(b, pieces.unknown) for b in range(256)])
        self.neighbours = pieces.neighbours
        self.pairs = np.full(1 << 21, -1)

    def stay_apart(self, before: np.ndarray, i: np.ndarray) -> np.ndarray:
        """``Pieces.stay_apart`` for many pairs; most are remembered."""
        pair = before.astype(np.int64) + 1 << 32 | i
        slot = (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(43)).view(np.int64)
        found = self.pairs[slot]
        new = np.flatnonzero(found >> 1 != pair)
        if len(new):
            different, of = np.unique(pair[new], return_inverse=True)
            apart = [self.neighbours((p >> 32) - 1, p & 0xFFFFFFFF) for p in different.tolist()]
            found[new] = (different << 1 | np.array(apart))[of]
            self.pairs[slot[new]] = found[new]
        return (found & 1).astype(bool)

    def encode(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, their words) of words of ``data``, the longest first; the ids of a word run from its end."""
        kept = np.full((length[0] + 1, len(start)), -1, np.int32)
        state = np.zeros(len(start), np.int32)
        for at in range(length[0]):
            n = np.searchsorted(-length, -at)
            state = self.next[state[:n], self.column[data[start[:n] + at]]]
            ends = self.last[state]
            word = np.flatnonzero(ends)
            ends = ends[word]
            while len(word):
                i = self.piece[ends]
                whole = self.stay_apart(kept[at + 1 - self.size[i], word], i)
                kept[at + 1, word[whole]] = i[whole]
                ends = self.shorter[ends]
                left = np.flatnonzero((ends > 0) & ~whole)
                word, ends = word[left], ends[left]
        ids, words, word, at = [], [], np.arange(len(start)), length
        while len(word):
            i = kept[at, word]
            ids.append(np.where(i < 0, self.byte_ids[data[start[word] + at - 1]], i))
            words.append(word)
            at = at - np.where(i < 0, 1, self.size[i])
            word, at = word[at > 0], at[at > 0]
        return np.concatenate(ids), np.concatenate(words)


class Pieces:
    """Encoder and decoder for the pieces of a serialised SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        spec = ModelProto.FromString(model)
        spec.normalizer_spec.add_dummy_prefix = False  # encode() puts it in front of a text's first part only
        given = SentencePieceProcessor(model_proto=spec.SerializeToString())
        n = given.get_piece_size()
        usual = [i for i in range(n) if not (given.is_control(i) or given.is_unknown(i) or given.is_unused(i) or given.is_byte(i))]
        scores = [given.get_score(i) for i in usual]
        self.text = {i: given.id_to_piece(i) for i in usual}
        self.length = {i: len(text) for i, text in self.text.items()}
        self.rank = {self.text[i]: -s for i, s in zip(usual, scores, strict=True)}
        self.ends: dict[int, tuple[Ends, Ends] | None] = {}
        self.neighbours = lru_cache(CACHED)(self.stay_apart)
        self.bytes = {int(given.id_to_piece(i)[1:-1], 16): i for i in range(n) if given.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.raw = [bytes([self.byte_of[i]]) if i in self.byte_of else self.text.get(i, "").replace(SPACE, " ").encode() for i in range(n)]
        self.automaton = ahocorasick.Automaton()
        for i, s in zip(usual, scores, strict=True):
            if self.text[i]:
                self.automaton.add_word(self.text[i], (len(self.text[i]), s, i))
        self.automaton.make_automaton()
        self.unknown_score = min(scores) - 10
        self.unknown = given.unk_id()
        # if no piece goes on with a space after another character, words are encoded one by one
        self.apart = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.text.values())
        self.units = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if self.apart else "(?s).+")
        self.ids_of_unit = self.merged if spec.trainer_spec.model_type == TrainerSpec.BPE else self.best
        self.known: dict[str, list[int]] = {}
        self.spelling = Spelling(self.raw)
        self.table = ByteTable(self) if spec.trainer_spec.model_type == TrainerSpec.BPE else None

    def best(self, unit: str) -> list[int]:
        """Ids of the segmentation of ``unit`` with the highest total score."""
        n = len(unit)
        score, kept = [0.0] + [-math.inf] * n, [-1] * (n + 1)
        done = 0

        def relax_unknown(upto: int) -> None:
            """Positions before ``upto`` are final; each may go on by a single unknown character."""
            nonlocal done
            while done < upto:
                if score[done] + self.unknown_score > score[done + 1]:
                    score[done + 1], kept[done + 1] = score[done] + self.unknown_score, -1
                done += 1

        for last, (length, gain, i) in self.automaton.iter(unit):
            end = last + 1
            relax_unknown(end - 1)
            total = score[end - length] + gain
            if total > score[end]:
                score[end], kept[end] = total, i
        relax_unknown(n)
        return self.path(unit, kept)

    def merged(self, unit: str) -> list[int]:
        """Ids of the pieces that merging the characters of ``unit`` by rank ends with."""
        kept = [-1] * (len(unit) + 1)
        neighbours = self.neighbours
        for last, (length, _, i) in self.automaton.iter(unit):
            end = last + 1
            if kept[end] < 0 and neighbours(kept[end - length], i):
                kept[end] = i
        return self.path(unit, kept)

    def path(self, unit: str, kept: list[int]) -> list[int]:
        """Ids from the piece kept at each position; -1 is a character without a piece."""
        ids, at = [], len(unit)
        while at:
            i = kept[at]
            if i >= 0:
                ids.append(i)
                at -= self.length[i]
            else:
                ids.extend(reversed(self.as_bytes(unit[at - 1])))
                at -= 1
        return ids[::-1]

    def ends_of(self, i: int) -> tuple[Ends, Ends] | None:
        """What stands at the left and at the right end of a piece while it is merged from characters.

        Each part comes with the rank of the merge that takes it up. None if merging ends otherwise.
        """
        if i not in self.ends:
            parts, left, right = list(self.text[i]), [], []
            while len(parts) > 1:
                rank, k = min((self.rank.get(a + b, math.inf), k) for k, (a, b) in enumerate(pairwise(parts)))
                if rank == math.inf:
                    break
                if k == 0:
                    left.append((parts[0], rank))
                if k == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            whole = (self.text[i], math.inf)
            self.ends[i] = ([*left, whole], [*right, whole]) if len(parts) == 1 else None
        return self.ends[i]

    def stay_apart(self, before: int, i: int) -> bool:
        """Whether merging leaves piece ``i`` whole behind piece ``before`` (-1: nothing to merge with).

        It does unless two parts that meet between them merge before either is taken up on its own
        side. Of equal ranks, the merge further left comes first.
        """
        own = self.ends_of(i)
        if own is None or before < 0:
            return own is not None
        lefts, rights = self.ends_of(before)[1], own[0]
        a = b = 0
        while True:
            (left, left_until), (right, right_until) = lefts[a], rights[b]
            rank = self.rank.get(left + right, math.inf)
            if rank < left_until and rank <= right_until and rank < math.inf:
                return False
            if left_until == right_until == math.inf:
                return True
            if left_until <= right_until:
                a += 1
            else:
                b += 1

    def segment(self, text: str) -> list[int]:
        """Ids of the best segmentation of ``text``, unit by unit."""
        units = self.units.findall(text.replace(" ", SPACE))
        if len(self.known) > CACHED:
            self.known.clear()
        for unit in set(units).difference(self.known):
            self.known[unit] = self.ids_of_unit(unit)
        return list(chain.from_iterable(map(self.known.__getitem__, units)))

    def as_bytes(self, text: str) -> list[int]:
        return [self.bytes.get(b, self.unknown) for b in text.encode()]

    def spell(self, text: str) -> list[int]:
        """Ids of a text or a part of it, without a space put in front."""
        ids: list[int] = []
        # the sign that stands for spaces is no space itself and is written in bytes
        for k, part in enumerate(text.split(SPACE)):
            ids.extend(self.as_bytes(SPACE) if k else ())
            ids.extend(self.segment(part))
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; a space is put in front, as SentencePiece does by default."""
        return self.spell(" " + text) if text else []

    def encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of ``data``, and their bounds: word i has those from bounds i to i + 1."""
        length = end - start
        order = np.argsort(-length, kind="stable")
        n_long = np.searchsorted(-length[order], -WORD_BYTES) if self.table else len(order)
        ids, words = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for word in order[:n_long].tolist():
            found = self.spell(data[start[word] : end[word]].tobytes().decode())
            ids.append(np.array(found[::-1], np.int64))
            words.append(np.full(len(found), word))
        for at in range(n_long, len(order), SIDE_BY_SIDE):
            chosen = order[at : at + SIDE_BY_SIDE]
            found, of = self.table.encode(data, start[chosen], length[chosen])
            ids.append(found)
            words.append(chosen[of])
        of = np.concatenate(words)[::-1]
        bounds = np.append(0, np.cumsum(np.bincount(of, minlength=len(start))))
        return np.concatenate(ids)[::-1][np.argsort(of, kind="stable")], bounds

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie in ``data`` with a space in front, and the bounds of each text's ids."""
        new = np.zeros(len(data) + 1, bool)
        if self.apart:
            space = data == ord(" ")
            new[1:-1] = space[1:] & ~space[:-1]
        new[offsets] = True
        edges = np.flatnonzero(new)
        start, end = edges[:-1], edges[1:]
        _, one, word = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        ids, bounds = self.encode_words(data, start[one], end[one])
        before = np.append(0, np.cumsum(np.diff(bounds)[word]))
        return joined(ids, bounds[word], bounds[word + 1]), before[np.searchsorted(edges, offsets)]

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, without the space put in front."""
        return b"".join(map(self.raw.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def with_space(texts: pa.Array) -> pa.Array:
    """Every text with a space in front; null and empty texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    none, space = (pa.scalar(t, pa.large_string()) for t in ("", " "))
    return pc.if_else(pc.equal(texts, none), texts, pc.binary_join_element_wise(none, texts, space))


@lru_cache(1)
def pieces_of(model: bytes) -> Pieces:
    """The encoder of ``model``, which the tasks of one Python process share with what it remembers."""
    return Pieces(model)


def tokenized(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids`` of the whole ``text`` and ``exact``: whether they decode to it again.

    A null or empty text has no ids. Own columns of these names are replaced.
    """
    docs = docs.drop("ids", "exact")
    schema = T.StructType([*docs.schema.fields, *T._parse_datatype_string("ids array<int>, exact boolean").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model)
        for batch in batches:
            for first, end, _, _ in slices(batch["text"], SLICE_BYTES):
                data, offsets = text_bytes(with_space(batch["text"].slice(first, end - first)))
                ids, bounds = pieces.encode_texts(data, offsets)
                exact = pieces.spelling.same(ids, bounds, data, offsets[:-1], offsets[1:])
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, lists, pa.array(exact)], schema.names)

    return docs.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document of a data folder, checked by decoding them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return tokenized(docs, model).select("doc_id", "ids", F.size("ids").alias("n_tokens"), "exact")

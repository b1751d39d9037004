"""Align the tokens of two tokenizers over the same texts, and count which ids go together.

Tokens are intervals of bytes. All tokens of both sides are sorted by start, and the largest end so
far is kept: where a start reaches it, a new group begins. Within a group, each token is linked with
the tokens of the other side that it overlaps.

How often two ids are linked in the whole corpus tells good matches from chance ones. Texts are
aligned in blocks of bounded size, and a block brings each of its id pairs into the count only once,
so that no pair is hot however common it is. The totals come back to the blocks in the same way.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.packing import byte_alphabet, text_encoder
from sluice.llm.piece_tokens import SPACE, pieces_of, with_space
from sluice.llm.storage import written
from sluice.llm.wordarrays import Spelling, joined, slices, span_hashes

#: Bytes of text whose links are counted together; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: White space in ASCII, and the first bytes of characters among which there is more of it.
WHITE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
WIDE_SPACE = [0xC2, 0xE1, 0xE2, 0xE3]
SIGN = SPACE.encode()

_LINKS = "block long, doc_id long, links array<int>, pairs array<struct<a:int,b:int,n:long>>"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def coalesce(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every interval of two lists: overlapping ones, also by way of others, share it.

    Each list is in order, without overlaps or empty intervals.
    """
    start, end = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(start), np.int64)
    group[order] = np.cumsum(np.append(False, start[order][1:] >= reach[:-1])[: len(start)])
    return group[: len(start_a)], group[len(start_a) :]


def overlaps(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index in a, index in b) of all overlapping intervals of two such lists, in order."""
    first, last = np.searchsorted(end_b, start_a, "right"), np.searchsorted(start_b, end_a, "left")
    n = last - first
    a = np.repeat(np.arange(len(start_a)), n)
    return a, np.arange(len(a)) + np.repeat(first - (np.cumsum(n) - n), n)


class TwoTokenizers:
    """Ids of texts, with a space put in front, under a byte-level vocabulary (a) and pieces (b).

    Neither side has a token that goes on with a space after another character, so that texts are cut
    before single spaces, and each different part is encoded only once.
    """

    def __init__(self, vocabulary: str, model: bytes) -> None:
        self.encode_a = text_encoder(vocabulary, special_ids=False)
        self.pieces = pieces_of(model)
        alphabet, spec = byte_alphabet(), json.loads(vocabulary)
        own = {t["content"] for t in spec.get("added_tokens", [])}
        a = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items() if token not in own}
        self.a, self.b = Spelling([a.get(i, b"") for i in range(max(a) + 1)]), self.pieces.spelling

    def _ids_a(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, n_joined: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of parts of ``data`` and their bounds; the first ``n_joined`` can be encoded as one text."""
        text = lambda a, b: joined(data, start[a:b], end[a:b]).tobytes().decode()
        ids = np.array(self.encode_a(text(0, n_joined)), np.int64)
        reach, edges = (np.append(0, np.cumsum(n)) for n in (self.a.size[ids], (end - start)[:n_joined]))
        bounds = np.searchsorted(reach, edges)
        if reach[-1] != edges[-1] or not np.array_equal(reach[bounds], edges):  # bytes without a token
            ids, bounds, n_joined = ids[:0], bounds[:1], 0
        rest = [self.encode_a(text(i, i + 1)) for i in range(n_joined, len(start))]
        ids = np.concatenate([ids, *(np.array(r, np.int64) for r in rest)])
        return ids, np.append(bounds, bounds[-1] + np.cumsum([len(r) for r in rest], dtype=np.int64))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids on both sides of texts with a space in front, and how many of a each text has.

        A text that is empty or not spelled in full by both sides has none.
        """
        wide = np.isin(data, WIDE_SPACE)
        white = WHITE[data] | wide
        white[1:] |= wide[:-1]
        white[2:] |= wide[:-2]
        new = np.zeros(len(data) + 1, bool)
        if self.pieces.apart:
            new[1:-2] = (data[1:-1] == ord(" ")) & ~white[:-2] & ~white[2:]
        new[offsets] = True
        edges = np.flatnonzero(new)
        start, end = edges[:-1], edges[1:]
        _, one, part = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        # what follows white space at the end of a part would change how it is split
        last = white[end[one] - 1]
        order = np.argsort(last, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        one, part = one[order], place[part]
        ids_a, ends_a = self._ids_a(data, start[one], end[one], np.count_nonzero(~last))
        ids_b, ends_b = self.pieces.encode_words(data, start[one], end[one])
        spelled = self.a.same(ids_a, ends_a, data, start[one], end[one]) & self.b.same(ids_b, ends_b, data, start[one], end[one])
        text = np.searchsorted(offsets, start, "right") - 1
        whole = np.bincount(text, ~spelled[part], len(offsets) - 1) == 0
        # pieces read the sign that stands for spaces as a space
        sign = np.flatnonzero((data[:-2] == SIGN[0]) & (data[1:-1] == SIGN[1]) & (data[2:] == SIGN[2]))
        whole[np.searchsorted(offsets, sign, "right") - 1] = False
        part, text = part[whole[text]], text[whole[text]]
        tokens = np.bincount(text, np.diff(ends_a)[part], len(offsets) - 1).astype(np.int64)
        return joined(ids_a, ends_a[part], ends_a[part + 1]), joined(ids_b, ends_b[part], ends_b[part + 1]), tokens


@lru_cache(1)
def tokenizers_of(vocabulary: str, model: bytes) -> TwoTokenizers:
    """Both tokenizers, which the tasks of one Python process share."""
    return TwoTokenizers(vocabulary, model)


def _links(both: TwoTokenizers, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids of a and b in one number, 1 if first of its token of a + 2 if of b) of all links, and each text's number of links."""
    a, b, tokens = both.encode(data, offsets)
    end_a, end_b = np.cumsum(both.a.size[a]), np.cumsum(both.b.size[b])
    start_a, start_b = end_a - both.a.size[a], end_b - both.b.size[b]
    at_a, at_b = overlaps(start_a, end_a, start_b, end_b)
    group_a, _ = coalesce(start_a, end_a, start_b, end_b)
    new_a, new_b = (np.diff(at, prepend=-1) != 0 for at in (at_a, at_b))
    assert np.array_equal(np.diff(group_a[at_a], prepend=-1) != 0, new_a & new_b)
    return a[at_a] << 32 | b[at_b], new_a + 2 * new_b.astype(np.int8), np.diff(np.searchsorted(at_a, np.cumsum([0, *tokens])))


def linked(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """The links of every text, one row each, as numbers of the id pairs of its block.

    A link is 4 x its pair's number, + 1 if it is the first of its token of a, + 2 if of b. Both
    together begin a group. The first row of a block has the pairs, with their links in the block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers_of(vocabulary, model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, end, _, _ in slices(batch["text"], BLOCK_BYTES):
                n = end - first
                parts = [_links(both, data, ends) for _, _, data, ends in slices(with_space(batch["text"].slice(first, n)))]
                linked_ids, begins, per_text = (np.concatenate(p) for p in zip(*parts, strict=True))
                pair, number, count = np.unique(linked_ids, return_inverse=True, return_counts=True)
                common = np.argsort(-count, kind="stable")
                rank = np.empty(len(pair), np.int64)
                rank[common] = np.arange(len(pair))
                links = (rank[number] * 4 + begins).astype(np.int32)
                offsets = np.append(0, np.cumsum(per_text)).astype(np.int32)
                fields = [(pair[common] >> 32).astype(np.int32), pair[common].astype(np.int32), count[common]]
                pairs = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["a", "b", "n"])
                held = pa.array([0] + [len(pairs)] * n, pa.int32())
                columns = [
                    pa.array(np.full(n, block)), batch["doc_id"].slice(first, n),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(links)), pa.ListArray.from_arrays(held, pairs, mask=pa.array(np.arange(n) > 0)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["block", "doc_id", "links", "pairs"])
                block += 1

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _LINKS)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """(a, b, total, best): links of each id pair, and whether none of b's other pairs has more."""
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    return totals.join(most, "b").select("a", "b", "total", F.expr("total = most").alias("best"))


def _texts(ids: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decimal ids, each followed by its separator (0: none), as bytes; and the length of each."""
    width = len(str(int(ids.max(initial=0))))
    digits = np.zeros((len(ids), width + 1), np.uint8)
    left = ids.copy()
    for k in range(width - 1, -1, -1):
        digits[:, k] = np.where((left > 0) | (k == width - 1), 48 + left % 10, 0)
        left //= 10
    digits[:, width] = separators
    return digits[digits != 0], np.count_nonzero(digits, axis=1)


def _group_texts(a: np.ndarray, b: np.ndarray, new_a: np.ndarray, new_b: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The groups of each text, ``a1,a2|b1;a3|b2``, from its links in order."""
    group = np.cumsum(new_a & new_b) - 1
    group_a, group_b = group[new_a], group[new_b]
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    place_a = np.arange(len(group_a)) + (np.cumsum(in_b) - in_b)[group_a]
    place_b = np.arange(len(group_b)) + np.cumsum(in_a)[group_b]
    ids, separators = np.empty(len(place_a) + len(place_b), np.int64), np.empty(len(place_a) + len(place_b), np.uint8)
    ids[place_a], ids[place_b] = a[new_a], b[new_b]
    separators[place_a] = np.where(np.diff(group_a, append=-1) != 0, ord("|"), ord(","))
    separators[place_b] = np.where(np.diff(group_b, append=-1) != 0, ord(";"), ord(","))
    tokens = np.concatenate([[0], np.cumsum(new_a.astype(np.int64) + new_b)])[offsets]
    separators[tokens[1:][np.diff(tokens) > 0] - 1] = 0
    data, lengths = _texts(ids, separators)
    ends = np.concatenate([[0], np.cumsum(lengths)])[tokens]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])


def _described(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """The rows of a block's ``texts`` with totals taken from its ``pairs``."""
    links = texts["links"].combine_chunks()
    offsets = links.offsets.to_numpy() - links.offsets[0].as_py()
    code = links.flatten().to_numpy()
    pair, new_a, new_b = code >> 2, (code & 1).astype(bool), (code & 2).astype(bool)
    of = {}
    for name in ("a", "b", "total", "best"):
        values = np.zeros(pairs.num_rows, np.int64)
        values[pairs["at"].to_numpy()] = pairs[name].to_numpy()
        of[name] = values[pair]

    def per_text(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets]))

    columns = [
        texts["doc_id"], per_text(new_a), per_text(new_b), per_text(new_a & new_b), per_text(np.ones(len(code))),
        per_text(of["best"]), per_text(of["total"]), _group_texts(of["a"], of["b"], new_a, new_b, offsets).cast(pa.string()),
    ]
    return pa.table(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def aligned(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """How the tokens of both tokenizers go together in every text of ``docs`` (doc_id, text).

    ``vocabulary`` is a byte-level BPE file in JSON that splits texts before words (a), ``model`` a
    serialised SentencePiece model (b); both get the text with a space in front. Returns the numbers of tokens, groups and links;
    ``n_best``, the links whose id pair is the most frequent of its b id in the corpus; ``count_sum``,
    the links in the corpus of every link's id pair, added up; and ``groups``, ``a1,a2|b1;a3|b2``.
    A text that is null, empty or not spelled in full by both has no tokens. Repeated rows count as
    often as they occur; other columns are ignored.
    """
    texts = written(linked(docs, vocabulary, model))
    pairs = texts.where("pairs is not null").select("block", F.posexplode("pairs").alias("at", "pair")).select("block", "at", "pair.*")
    known = pairs.join(pair_counts(pairs), ["a", "b"]).select(F.col("block").alias("in_block"), "at", "a", "b", "total", F.col("best").cast("int").alias("best"))
    blocks = texts.select("block", "doc_id", "links").groupBy("block")
    return blocks.cogroup(known.groupBy("in_block")).applyInArrow(_described, ALIGNED)


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document of a data folder, aligned between a byte-level BPE and a SentencePiece model."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = aligned(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(*found.columns[:-1], digest.alias("groups_sha256"))

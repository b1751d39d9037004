"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces, the first of which may be shorter.
The short pieces of each partition are packed by best-fit decreasing. Lower bounds from
dual-feasible functions certify the bin count of a partition; where a gap remains, the
documents of its emptiest bins go to a common pool that is partitioned anew and packed again.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.storage import checkpointed

SEQUENCE_TOKENS = 1024
#: Id that ends every document.
END_ID = 2
#: Short pieces packed by one task at a time.
PARTITION_PIECES = 20_000
#: Rounds in which partitions with a gap exchange documents.
EXCHANGES = 2

#: Pre-tokenisation of GPT-2 style byte-level BPE.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, and its byte.

    Printable Latin-1 bytes stand for themselves; the others take the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def text_encoder(vocabulary: str, special_ids: bool = True) -> Callable[[str], list[int]]:
    """Token ids of a text under a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    The vocabulary's special tokens have their own ids wherever a text spells them out, or are
    ordinary text without ``special_ids``.
    Where a merge's rank is its id, tiktoken encodes the same ids several times faster; other
    vocabularies, and texts that it cannot split, go through ``tokenizers`` itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(vocabulary)
    plain = Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = not special_ids
    slow = lambda text: plain.encode(text, add_special_tokens=False).ids
    added = spec.get("added_tokens", [])
    special = {t["content"]: t["id"] for t in added}
    alphabet, vocab = byte_alphabet(), spec["model"]["vocab"]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    merged = [vocab.get(a + b, -1) for a, b in pairs]
    pre = spec.get("pre_tokenizer") or {}
    same = pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True) and not spec.get("normalizer")
    same = same and not any(t.get(k) for t in added for k in ("lstrip", "rstrip", "single_word"))
    if not same or merged != list(range(256, 256 + len(merged))):
        return slow
    ranks = {bytes(alphabet[c] for c in token): i for token, i in vocab.items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all") if special_ids else fast.encode_ordinary(text)
        except ValueError:  # its pattern engine gives up on some very long runs of white space
            return slow(text)

    return encode


def pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document: its place, length and the CRC-32 of its ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
                ends = [*range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                for k, (start, end) in enumerate(zip([0, *ends], ends)):
                    rows.append((doc_id, k, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()], strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit_decreasing(lengths: np.ndarray, size: int) -> np.ndarray:
    """Bin number of each piece: longest first, into the fullest bin that still has room."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: dict[int, list[int]] = {}
    rooms: list[int] = []
    n = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        k = bisect_left(rooms, length)
        if k == len(rooms):
            b, room, n = n, size, n + 1
        else:
            room = rooms[k]
            b = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[k]
        bins[i] = b
        if left := room - length:
            if left not in open_bins:
                open_bins[left] = []
                insort(rooms, left)
            open_bins[left].append(b)
    return bins


def bin_lower_bound(lengths: np.ndarray, size: int) -> int:
    """Fewest bins that any packing needs, from two families of dual-feasible functions.

    One rounds lengths to multiples of size / (k + 1); the other lets pieces longer than
    size - t fill a bin, drops those shorter than t and keeps the rest.
    """
    counts = np.bincount(lengths, minlength=size + 1)
    x = np.arange(size + 1)
    best = -(-int(counts @ x) // size)
    for k in range(1, 21):
        whole = (k + 1) * x % size == 0
        value = np.where(whole, x * k, (k + 1) * x // size * size)
        best = max(best, -(-int(counts @ value) // (k * size)))
    totals, numbers = np.cumsum(counts * x), np.cumsum(counts)
    t = np.arange(1, size // 2 + 1)
    value = (numbers[size] - numbers[size - t]) * size + totals[size - t] - totals[t - 1]
    return max(best, int(-(-value.max() // size)) if len(t) else 0)


def _pack_partition(size: int, final: bool) -> Callable:
    """Packs the pieces of one partition; ``bin`` is null for pieces that go to the exchange."""

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy().astype(np.int64)
        bins = best_fit_decreasing(lengths, size)
        fill = np.bincount(bins, lengths).astype(np.int64)
        leave = np.zeros(len(fill), bool)
        if not final and len(fill) > bin_lower_bound(lengths, size):
            leave = fill < size
        order = np.lexsort((table["piece"].to_numpy(), table["doc_id"].fill_null(-1).to_numpy(), bins))
        before = np.cumsum(lengths[order]) - lengths[order]
        firsts = np.searchsorted(bins[order], np.arange(len(fill)))
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = before - before[firsts][bins[order]]
        gone = leave[bins]
        return table.append_column("bin", pa.array(bins, mask=gone)).append_column("offset", pa.array(offsets, mask=gone))

    return pack


def pack(rows: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``rows`` of :func:`pieces` with ``sequence_id`` and ``offset``, gapless in each sequence.

    Sequence numbers are unique but not dense. Repeated documents are packed as often as they
    occur, a null or empty text is packed as its end id alone, and no row gives no sequence.
    """
    columns = list(T._parse_datatype_string(PIECES).names)
    rows = checkpointed(rows.select(*columns))
    full = rows.where(F.col("length") == size).select(*columns, F.lit(0).alias("round"), F.struct(F.lit(0).cast("long").alias("part"), F.monotonically_increasing_id().alias("bin")).alias("place"), F.lit(0).cast("long").alias("offset"))
    done, left = [full], rows.where(F.col("length") < size)
    for turn in range(EXCHANGES + 1):
        n = left.count()
        if not n:
            break
        parts = -(-n // PARTITION_PIECES)
        final = parts == 1 or turn == EXCHANGES
        spread = left.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(parts)))
        schema = f"{PIECES}, part long, bin long, offset long"
        packed = checkpointed(spread.groupBy("part").applyInArrow(_pack_partition(size, final), schema))
        done.append(packed.where("bin is not null").select(*columns, F.lit(turn + 1).alias("round"), F.struct("part", "bin").alias("place"), "offset"))
        left = packed.where("bin is null").select(*columns)
        if final:
            break
    return _numbered(done, columns)


def _numbered(done: list[DataFrame], columns: list[str]) -> DataFrame:
    """One table of all rounds, each sequence with a number of its own.

    Full pieces take odd numbers, made of their row numbers. The bins of a round take even
    ones: the round, the partition and the bin within it stand in separate digits.
    """
    full, *rounds = done
    found = full.select(*columns, (F.col("place.bin") * 2 + 1).alias("sequence_id"), "offset")
    for packed in rounds:
        number = (F.col("place.part") * (1 << 32) + F.col("place.bin")) * (EXCHANGES + 1) + F.col("round") - 1
        found = found.unionByName(packed.select(*columns, (number * 2).alias("sequence_id"), "offset"))
    return found


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) placed in sequences of at most 1024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return pack(pieces(docs, file.read()))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a data folder as pieces placed in training sequences."""
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"))

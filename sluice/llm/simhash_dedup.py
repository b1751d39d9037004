"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Documents with equal fingerprints are merged first. Two fingerprints that differ in at most k
of 64 bits agree on at least two of k + 2 blocks of bits, so every pair of blocks makes a table
of buckets, and each close pair meets in a bucket. Inside a bucket, the distances of every
fingerprint to a set of reference fingerprints (pivots) are known: by the triangle inequality,
a pair whose distances to any pivot differ by more than k is discarded unseen. Survivors are
verified bit by bit. Only links that connect something new are kept, so that a bucket gives
fewer links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.membership import maybe_in, surely_not_in
from sluice.llm.storage import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Buckets with more fingerprints are split into parts of this size, which meet two by two.
BUCKET_PART = 2048
#: Buckets up to this size are compared all at once, by shifting their rows against each other.
SMALL_BUCKET = 24

#: Reference fingerprints: hashes of the numbers 0 to 15.
PIVOTS = np.array([xxhash.xxh64_intdigest(bytes([i]), HASH_SEED) for i in range(16)], np.uint64)

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_BYTE_TABLES = (np.arange(8) * 256).astype(np.int64)


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the XXH64 hashes of all word shingles of a lower-cased text.

    Words are divided by ASCII white space. A text of fewer words is one shingle, and a text
    without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    width = min(shingle, len(words))
    starts = (ends - lengths + 1)[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[width - 1 :].tolist(), strict=True)), np.uint64, len(starts))
    table = np.zeros(2048, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        table += np.bincount((part + _BYTE_TABLES).ravel(), minlength=2048)
    counts = table.reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; the 64 bits are held as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([simhash(t.as_py() or b"", shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(F.col("text").cast("string"), "UTF-8").alias("text"))
    return source.mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Signed 64-bit masks of every pair out of ``max_bits`` + 2 blocks."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - (1 << 64) if (m := a | b) >> 63 else m for a, b in combinations(blocks, 2)]


def spanning_links(marks: np.ndarray, tables: np.ndarray, max_bits: int) -> list[tuple[int, np.ndarray]]:
    """(root, members reached from it) over all close pairs of one bucket.

    ``tables`` holds the distances to the pivots. Rows are kept in order of the first pivot's
    distance, which bounds the part of the bucket that a fingerprint has to look at.
    """
    left = np.argsort(tables[:, 0], kind="stable")
    found = []
    while len(left):
        root, left = int(left[0]), left[1:]
        frontier, members = [root], []
        while frontier and len(left):
            x = frontier.pop()
            first = tables[left, 0]
            low = np.searchsorted(first, tables[x, 0] - max_bits)
            high = np.searchsorted(first, tables[x, 0] + max_bits, "right")
            near = left[low:high]
            passed = np.abs(tables[near] - tables[x]).max(axis=1, initial=0) <= max_bits
            passed[passed] = np.bitwise_count(marks[near[passed]] ^ marks[x]) <= max_bits
            if passed.any():
                new = near[passed]
                members.append(new)
                frontier.extend(new.tolist())
                left = np.concatenate([left[:low], near[~passed], left[high:]])
        if members:
            found.append((root, np.concatenate(members)))
    return found


def _bucket_links(bucket: np.ndarray, marks: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the nodes of whole buckets, whose rows stand together."""
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    size = np.diff(np.r_[first, len(bucket)])
    rows = np.repeat(size, size)
    tables = np.zeros((len(marks), len(PIVOTS)), np.int8)
    several = rows > 1
    tables[several] = np.bitwise_count(marks[several, None] ^ PIVOTS)
    a, b = [], []
    small = np.where((rows > 1) & (rows <= SMALL_BUCKET), bucket, -1)
    for shift in range(1, min(SMALL_BUCKET, len(bucket))):
        i = np.flatnonzero((small[:-shift] == small[shift:]) & (small[shift:] >= 0))
        if not len(i):
            break
        i = i[np.abs(tables[i] - tables[i + shift]).max(axis=1) <= max_bits]
        i = i[np.bitwise_count(marks[i] ^ marks[i + shift]) <= max_bits]
        a.append(nodes[i])
        b.append(nodes[i + shift])
    for s, n in zip(first[size > SMALL_BUCKET], size[size > SMALL_BUCKET], strict=True):
        for root, members in spanning_links(marks[s : s + n], tables[s : s + n], max_bits):
            a.append(np.full(len(members), nodes[s + root]))
            b.append(nodes[s + members])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` (node, fingerprint) at ``max_bits`` or fewer
    differing bits; nodes that are reached over others need not have a link of their own."""
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(max_bits))])
    keyed = nodes.select("node", "fingerprint", F.explode(tables).alias("k")).select("node", "fingerprint", "k.table", "k.bits")
    crowded = keyed.groupBy("table", "bits").count().where(F.col("count") > BUCKET_PART)
    crowded = crowded.select("table", "bits", F.ceil(F.col("count") / BUCKET_PART).alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    dealt = keyed.join(crowded, ["table", "bits"], "left").withColumn("meeting", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(meetings)))
    bucket = F.xxhash64("table", "bits", "meeting")
    rows = dealt.select(bucket.alias("bucket"), "node", "fingerprint").repartition("bucket").sortWithinPartitions("bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in (*batches, None):
            if batch is not None:
                held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            if not len(held[0]):
                continue
            # the last bucket may go on in the next batch
            end = len(held[0]) if batch is None else int(np.argmax(held[0] == held[0][-1]))
            bucket, node, mark = (h[:end] for h in held)
            held = [h[end:] for h in held]
            if end:
                _, dense = np.unique(bucket, return_inverse=True)
                a, b = _bucket_links(dense, mark.view(np.uint64), node, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of all ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links of at most
    ``max_bits`` differing bits. Null, empty and blank texts have the fingerprint 0 and are
    linked like any other. Rows that repeat a doc_id keep their own fingerprint.
    """
    marks = checkpointed(fingerprints(docs, shingle))
    nodes = checkpointed(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = components(fingerprint_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that have a near duplicate group with a smaller doc_id."""
    gone = checkpointed(near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id"))
    return surely_not_in(docs, gone, "doc_id").unionByName(maybe_in(docs, gone, "doc_id").join(gone, "doc_id", "left_anti").select(*docs.columns))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

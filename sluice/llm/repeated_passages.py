"""Cut out every passage of a given length in bytes that also stands somewhere else.

Every byte starts a suffix. To find repeated windows, suffixes are sorted by most-significant-digit
passes that go no deeper than the window, and groups of one suffix drop out after each pass. Where
whole windows agree, the final groups are exactly the repeated ones. A digit is a hashed block of
bytes, read in an order that the window itself fixes, so that neighbouring suffixes move together:

1. the *anchor*, the block with the smallest hash among all blocks of a quarter of a window's length
   in the window. Neighbouring windows share it, and form one *stretch*: a row for some 75 suffixes;
2. the bytes of the whole stretch: where two stretches agree, so do all their windows;
3. single windows, for stretches that share an anchor with different stretches only in part.

The first two passes are groupings with map-side combine. In the third, one of each different
stretches is sorted with others of its anchor, in parts of bounded size. Only where an anchor has
several parts, the windows that are new to a part are grouped once more. So a passage found in very
many documents is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.hot_keys import join_groups
from sluice.llm.membership import maybe_in, surely_not_in
from sluice.llm.storage import written
from sluice.llm.wordarrays import SLICE_BYTES, block_hashes, mix, slices, span_hashes

#: Bytes of a passage that must not stand anywhere else.
WINDOW = 200
#: Different stretches whose windows are sorted by one task at a time.
PART_STRETCHES = 20_000
#: Windows that such a task sorts at once; only a single anchor may have more.
SORTED_WINDOWS = 1 << 18

#: Bits that hold a place within a part of the texts; parts are shorter than 8 MB.
_PLACE = np.uint64(23)

_KEY = ["_row", "_text"]
_SPAN = [*_KEY, "start", "end"]
_STRETCH = "_row long, _text long, start int, windows int, anchor long, content long"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, for every place that has as many."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(first window, last window, anchor) of every run of windows with the same anchor.

    ``offsets`` bound the texts in ``data``; a window never reaches from one text into the next.
    """
    none = np.zeros(0, np.int64)
    long = np.flatnonzero(np.diff(offsets) >= window)
    if not len(long):
        return none, none, none.astype(np.uint64)
    block = max(window // 4, 1)
    hashes = block_hashes(data, block)
    at = np.arange(len(hashes), dtype=np.uint64)
    least = _least((hashes >> _PLACE << _PLACE) | at, window - block + 1)
    anchor = (least & ((np.uint64(1) << _PLACE) - np.uint64(1))).astype(np.int64)
    edge = np.zeros(len(anchor) + 1, np.int8)
    edge[offsets[long]] += 1
    edge[offsets[long + 1] - window + 1] -= 1
    inside = np.cumsum(edge[:-1]).astype(bool)
    new = np.ones(len(anchor) + 1, bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(inside & new[:-1])
    last = np.flatnonzero(inside & new[1:])
    return first, last, hashes[anchor[first]]


def _parts(column: pa.Array, window: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, place in its text, bytes, offsets) of bounded parts of a column of texts.

    A very long text is taken in overlapping parts that hold each of its windows once.
    """
    for row, end, data, offsets in slices(column, SLICE_BYTES):
        if end > row + 1 or len(data) <= 4 * SLICE_BYTES:
            yield row, 0, data, offsets
            continue
        for at in range(0, len(data) - window + 1, SLICE_BYTES):
            part = data[at : at + SLICE_BYTES + window - 1]
            yield row, at, part, np.array([0, len(part)])


def _stretch_rows(docs: DataFrame, window: int) -> DataFrame:
    """Every stretch of every text, with the hashes of its anchor and of all its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_key, text_key = (batch[c].to_numpy(zero_copy_only=False) for c in _KEY)
            for row, at, data, offsets in _parts(batch["text"], window):
                first, last, anchor = stretches(data, offsets, window)
                text = np.searchsorted(offsets, first, "right") - 1
                content = span_hashes(data, first, last + window)
                columns = [
                    row_key[row + text], text_key[row + text], (first - offsets[text] + at).astype(np.int32),
                    (last - first + 1).astype(np.int32), anchor.view(np.int64), content.view(np.int64),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["_row", "_text", "start", "windows", "anchor", "content"])

    return docs.select(*_KEY, "text").mapInArrow(run, _STRETCH)


def _with_bytes(docs: DataFrame, chosen: DataFrame, window: int) -> DataFrame:
    """The ``chosen`` stretches, each with its bytes."""
    columns = ["start", "windows", "anchor", "copies", "parts"]
    wanted = chosen.groupBy(*_KEY).agg(F.collect_list(F.struct(*columns)).alias("wanted"))
    held = maybe_in(docs, chosen, *_KEY).join(wanted, _KEY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["wanted"]
            rows = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy())
            fields = dict(zip(columns, wanted.flatten().flatten(), strict=True))
            texts = [memoryview(t.as_buffer()) for t in batch["text"]]
            ends = (fields["start"].to_numpy() + fields["windows"].to_numpy() + window - 1).tolist()
            parts = [texts[i][a:b] for i, a, b in zip(rows.tolist(), fields["start"].to_pylist(), ends, strict=True)]
            keys = [batch[c].take(pa.array(rows)) for c in _KEY]
            yield pa.RecordBatch.from_arrays([*keys, *fields.values(), pa.array(parts, pa.binary())], [*_KEY, *columns, "bytes"])

    schema = "_row long, _text long, start int, windows int, anchor long, copies long, parts long, bytes binary"
    return held.select(*_KEY, "text", "wanted").mapInArrow(run, schema)


def _by_anchor(table: pa.Table) -> Iterator[pa.Table]:
    """The stretches in pieces of some ``SORTED_WINDOWS`` windows, those of an anchor together."""
    anchor = table["anchor"].to_numpy()
    order = np.argsort(anchor, kind="stable")
    before = np.append(0, np.cumsum(table["windows"].to_numpy()[order], dtype=np.int64)[:-1])
    first = np.flatnonzero(np.append(True, np.diff(anchor[order]) != 0))
    piece = before[first] // SORTED_WINDOWS
    edges = [*first[np.append(True, np.diff(piece) != 0)], len(order)]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield table.take(pa.array(order[a:b]))


def _sort_windows(window: int):
    """Sorts the windows of a part's stretches; tells which are repeated, and which may yet be.

    Rows without an anchor are spans of repeated windows. For anchors with several parts, the others
    are windows to compare between parts: those found once, and one of each found more often.
    """

    def sort(table: pa.Table) -> pa.Table:
        column = {c: table[c].to_numpy() for c in (*_KEY, "start", "windows", "anchor", "copies", "parts")}
        stretch = np.repeat(np.arange(table.num_rows), column["windows"])
        begin = np.cumsum(column["windows"]) - column["windows"]
        within = np.arange(len(stretch)) - begin[stretch]
        data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
        at = np.arange(len(stretch)) + stretch * (window - 1)
        hashes = span_hashes(data, at, at + window)
        place = column["start"][stretch] + within
        _, one, group = np.unique(mix(hashes) + column["anchor"].view(np.uint64)[stretch], return_index=True, return_inverse=True)
        repeated = (np.bincount(group, column["copies"][stretch]) > 1)[group]
        single, split = column["copies"][stretch] == 1, column["parts"][stretch] > 1
        # neighbouring repeated windows of a stretch are one span
        hit = np.concatenate([[False], repeated & single, [False]])
        new = np.concatenate([[True], stretch[1:] != stretch[:-1], [True]])
        first = np.flatnonzero(hit[1:-1] & (~hit[:-2] | new[:-1]))
        last = np.flatnonzero(hit[1:-1] & (~hit[2:] | new[1:]))
        witness = np.zeros(len(stretch), bool)
        witness[one] = True
        left = np.flatnonzero(split & np.where(repeated, witness, single))
        rows = np.concatenate([first, left])
        is_left = np.arange(len(rows)) >= len(first)
        return pa.table(
            {
                **{k: column[k][stretch[rows]] for k in _KEY},
                "start": place[rows].astype(np.int32),
                "end": (place[np.concatenate([last, left])] + window).astype(np.int32),
                "anchor": pa.array(column["anchor"][stretch[rows]], mask=~is_left),
                "content": hashes[rows].view(np.int64),
                "copies": 1 + repeated[rows].astype(np.int64),
            }
        )

    return lambda table: pa.concat_tables(sort(piece) for piece in _by_anchor(table))


def _repeated_windows(docs: DataFrame, contents: DataFrame, window: int) -> DataFrame:
    """Spans of the repeated windows in stretches that occur once."""
    crowded = contents.groupBy("anchor").agg(F.expr(f"ceil(count(*) / {PART_STRETCHES})").alias("parts")).where("parts > 1")
    placed = contents.join(crowded, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)).cast("long"))
    tasks = -(-contents.count() // PART_STRETCHES) or 1
    task = F.pmod(F.xxhash64("anchor", F.pmod(F.xxhash64("_row", "start"), "parts")), F.lit(tasks))
    rows = _with_bytes(docs, placed, window).withColumn("task", task)
    schema = "_row long, _text long, start int, end int, anchor long, content long, copies long"
    sorted_ = written(rows.groupBy("task").applyInArrow(_sort_windows(window), schema))
    left = sorted_.where("anchor is not null")
    found = written(left.groupBy("anchor", "content").agg(F.sum("copies").alias("n")).where("n > 1"))
    late = join_groups(left.where("copies = 1"), found, ["anchor", "content"], "n", ["_row", "start"])
    return sorted_.where("anchor is null").select(*_SPAN).unionByName(late.select(*_SPAN))


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """(_row, _text, start, end): bytes covered by repeated windows; spans may overlap."""
    rows = _stretch_rows(docs, window)
    anchors = rows.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
    anchors = written(anchors.where("n > 1").selectExpr("anchor", "n", "low != high as mixed"))
    shared = written(join_groups(rows, anchors, ["anchor"], "n", ["_row", "start"]).drop("n"))
    span = [*_KEY, "start", F.expr(f"start + windows - 1 + {window}").alias("end")]
    mixed = shared.where("mixed")
    first = [F.first(c).alias(c) for c in (*_KEY, "start", "windows")]
    contents = written(mixed.groupBy("anchor", "content").agg(F.count("*").alias("copies"), *first))
    copied = contents.where("copies > 1").select("anchor", "content", "copies")
    copied = join_groups(mixed, copied, ["anchor", "content"], "copies", ["_row", "start"])
    alike = shared.where("not mixed").select(*span).unionByName(copied.select(*span))
    return written(alike.unionByName(_repeated_windows(docs, contents, window)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data, gone = text.as_buffer().to_pybytes() if text.is_valid else b"", []
            if spans.is_valid:
                start, end = (spans.values.field(k).to_numpy() for k in range(2))
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(end[order])
                new = np.append(True, start[1:] > reach[:-1])
                gone = list(zip(start[new].tolist(), reach[np.append(new[1:], True)].tolist(), strict=True))
            edges = [0, *(e for span in gone for e in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in gone])
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        columns = [batch["doc_id"], pa.array([t.as_buffer().size if t.is_valid else 0 for t in batch["text"]], pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the bytes of repeated passages.

    Returns doc_id, ``n_bytes`` of the text, the ``removed`` spans (start, end) in bytes and the
    ``kept`` bytes, which can begin or end within a character. A passage counts as repeated if it
    stands anywhere else, in the same text too; all its copies go. Null texts count as empty; rows
    that are equal in both columns repeat each other; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.select("*", F.xxhash64("doc_id", "text").alias("_row"), F.xxhash64("text", F.lit("text")).alias("_text"))
    spans = repeated_spans(docs, window)
    by_text = spans.groupBy(*_KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    touched = maybe_in(docs, spans, *_KEY).join(by_text, _KEY, "left").select("doc_id", "text", "spans")
    whole = surely_not_in(docs, spans, *_KEY).select("doc_id", "text", F.lit(None).cast(touched.schema["spans"].dataType).alias("spans"))
    schema = "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"
    return touched.unionByName(whole).mapInArrow(_cut, schema)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of a data folder once repeated passages are cut out."""
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )

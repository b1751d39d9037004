"""Words of many texts as numpy arrays, read straight from Arrow string buffers.

A word is a run of bytes that are not separators. Its hash comes from prefix sums of a
polynomial over the whole buffer, so hashing costs the same for short and long words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_RADIX = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_RADIX, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Space, tab, newline, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Every ASCII character but digits and letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and each text's offsets; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of whole texts of about ``limit`` bytes."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int, _kept: dict = {}) -> np.ndarray:
    have = _kept.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if n <= SLICE_BYTES + 1:
            _kept[base] = have
    return have[:n]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of every word of a slice; a text's end also ends its last word."""
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    opens[bounds] = inside[bounds]
    closes[bounds - 1] = inside[bounds - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return np.searchsorted(offsets, start, "right") - 1, start, end


def block_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` bytes from each place on, for every place that has as many."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_RADIX, len(data)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _powers(_INVERSE, len(data) - length + 1))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes have equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_RADIX, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start])


def text_hash(text: str) -> int:
    """The hash that :func:`span_hashes` gives to the bytes of ``text``."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])


def joined(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The ranges ``start`` to ``end`` of ``values``, one after another."""
    lengths = end - start
    return values[np.arange(lengths.sum()) + np.repeat(end - np.cumsum(lengths), lengths)]


class Spelling:
    """The bytes of every id of a vocabulary."""

    def __init__(self, of_id: list[bytes]) -> None:
        self.size = np.array([len(b) for b in of_id])
        self.ends = np.append(0, np.cumsum(self.size))
        self.data = np.frombuffer(b"".join(of_id), np.uint8)

    def same(self, ids: np.ndarray, bounds: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether ids ``bounds`` i to i + 1 have the bytes ``start`` i to ``end`` i of ``data``, for each i."""
        same = np.diff(np.append(0, np.cumsum(self.size[ids]))[bounds]) == end - start
        long = np.flatnonzero(same)
        ids, start, end = joined(ids, bounds[long], bounds[long + 1]), start[long], end[long]
        other = np.flatnonzero(joined(self.data, self.ends[ids], self.ends[ids + 1]) != joined(data, start, end))
        same[long[np.searchsorted(np.cumsum(end - start), other, "right")]] = False
        return same

"""Words of raw text as 64-bit hashes, computed for whole Arrow batches at once.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``, with A-Z
lower-cased.  Texts are handled as UTF-8 bytes, so no other letter changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IS_BREAK = np.zeros(256, dtype=bool)
IS_BREAK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: A random 64-bit value for each byte, and the odd base of the polynomial.
BYTE_VALUES = np.random.default_rng(20190101).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
#: Bytes hashed at once; bounds the working arrays, whatever a text's length.
STRIDE = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (for 64-bit hashes a plain sort beats ``np.unique``)."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


@lru_cache(maxsize=4)
def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each text begins (and the last ends).

    A null text counts as empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes in ``column`` (or one row)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(first, last - first)
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and how many words each text has."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~IS_BREAK[data]
    apart = np.empty(len(data) + 1, dtype=bool)  # no word continues over this place
    apart[0] = apart[-1] = True
    np.logical_not(inside[:-1], out=apart[1:-1])
    apart[offsets] = True
    starts = np.flatnonzero(inside & apart[:-1])
    np.logical_not(inside[1:], out=apart[1:-1])
    apart[offsets] = True
    ends = np.flatnonzero(inside & apart[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES[LOWER]) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, ordered by start; A-Z count as lower case by default."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, low + STRIDE)))
        high = int(ends[first:last].max())
        size = max(STRIDE, 1 << int(high - low).bit_length())
        sums = np.empty(high - low + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(values[data[low:high]] * powers(BASE, size)[:high - low], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[b] - sums[a]) * powers(BASE_INVERSE, size)[a] + (b - a).astype(np.uint64)
        first = last
    return mix(out)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a column's texts in order, and the number of words of each text."""
    data, offsets = text_buffer(column)
    starts, ends, counts = word_spans(data, offsets)
    return hash_spans(data, starts, ends), counts

"""Array views of text columns for Arrow-batched jobs: bytes, words and their hashes.

A text column arrives as one byte buffer with offsets, so hashing every word or window of a
batch is a handful of numpy passes with no Python object per word. White space is the six
ASCII characters space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # texts are worked through in slices of about this size; one text is never cut

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**64 - 1, 256, dtype=np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes back to back, and where each begins (one more entry than texts). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = column.buffers()
    at = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch in row slices of about `size` bytes of text, with the slice's bytes and offsets."""
    for batch in batches:
        data, at = utf8(batch.column(batch.schema.get_field_index(column)))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
            yield batch.slice(first, last - first), data[at[first] : at[last]], at[first : last + 1] - at[first]
            first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.full((2, 1 << bits), 1, np.uint64)
    base[1:], inverse[1:] = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 2**64))
    return np.cumprod(base), np.cumprod(inverse)


class RangeHash:
    """64-bit hashes of any ranges of a sequence, the same for equal ranges wherever they stand."""

    def __init__(self, values: np.ndarray):
        power, self._inverse = _powers(max(20, len(values).bit_length()))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self._sums[1:])

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self._sums[last] - self._sums[first]) * self._inverse[first] + (last - first).astype(np.uint64))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


class Words:
    """Every word of the texts: a hash, the byte range, and `at`, the first word of each text.

    `ranges` hashes any byte range, parts of words for example.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, lower: bool = False):
        if lower:
            data = LOWER[data]
        space = SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[at] = True
        opens, closes = ~space, ~space
        opens[1:] &= space[:-1] | cut[1:-1]
        closes[:-1] &= space[1:] | cut[1:-1]
        self.first, self.last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.at = np.searchsorted(self.first, at)
        self.ranges = RangeHash(byte_values(data))
        self.hash = self.ranges(self.first, self.last)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, text by text, and where each text's begin.

    A text of fewer words gives its whole sequence as one; a text without words gives none.
    """
    count = np.diff(words.at)
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    at = np.concatenate([[0], np.cumsum(n)])
    first = np.arange(at[-1]) - np.repeat(at[:-1] - words.at[:-1], n)
    last = np.minimum(first + size, np.repeat(words.at[1:], n))
    return RangeHash(words.hash)(first, last), at

"""Vectorised hashes of byte windows and word shingles.

The hash of ``text[i:j]`` is a polynomial in 64-bit arithmetic, read off prefix
sums: one cumulative sum per text gives the hash of any of its substrings. The
base is odd, so dividing by its powers is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd and 5 modulo 8: its powers have the longest period
_SCRAMBLE = 0xD6E8FEB86659FD93
_BLOCK = 1 << 20
_tables: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(_SCRAMBLE)
    x ^= x >> np.uint64(29)
    x *= np.uint64(_SCRAMBLE)
    x ^= x >> np.uint64(32)
    return x


def _powers(n: int) -> list[np.ndarray]:
    if not _tables or len(_tables[0]) < n:
        steps = [np.full(max(n, _BLOCK + 4096), x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64))]
        for x in steps:
            x[0] = 1
        _tables[:] = [np.cumprod(x, dtype=np.uint64) for x in steps]
    return _tables


class Prefixes:
    """Prefix sums of one text; ``hashes(i, j)`` are the hashes of ``text[i:j]``."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        self.inverse = _powers(n + 1)[1]
        self.sums = np.zeros(n + 1, np.uint64)
        values = text.astype(np.uint64)
        values += np.uint64(1)
        values *= _powers(n + 1)[0][:n]
        np.cumsum(values, out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all windows of ``length`` bytes, by start, before ``mix``."""
        return (self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut batches, without copies, so that what is derived from their texts stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each value of a string or binary column, without copies; null is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    nulls = column.is_null().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield data[0:0] if nulls[i] else data[ends[i] : ends[i + 1]]


def _word_hashes(text: np.ndarray) -> np.ndarray:
    text = np.where((text >= 65) & (text <= 90), text + np.uint8(32), text)
    inside = np.ones(len(text) + 2, np.int8)
    inside[[0, -1]] = 0
    inside[1:-1] = ~((text == 32) | ((text >= 9) & (text <= 13)))
    steps = np.diff(inside)
    return Prefixes(text).hashes(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1))


def word_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text, in order, A-Z lower-cased.

    Words are runs of bytes other than space and the controls 9 to 13. Long
    texts are taken in blocks that end between words.
    """
    found, at = [], 0
    while at < len(text):
        end = at + _BLOCK
        while end < len(text) and not (text[end] == 32 or 9 <= text[end] <= 13):
            end += 1
        found.append(_word_hashes(text[at:end]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i : len(hashes) - size + 1 + i]
    return np.unique(mix(out))

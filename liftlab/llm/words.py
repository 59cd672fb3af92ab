"""Words of many texts at once, as numpy arrays of 64-bit hashes.

The texts of an Arrow column lie end to end in one byte buffer. Word borders
and hashes are computed over that buffer without a loop over texts or words.
A hash is a polynomial over the word's bytes modulo 2^64, so the hash of any
prefix costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_table(separators: bytes) -> np.ndarray:
    """Random 64-bit value per byte, A-Z as a-z; 0 marks a separator."""
    table = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


# White space separates the words of shingles and language models.
BY_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
# Everything in ASCII but letters and digits separates the words of word lists.
BY_SIGN = bytes(b for b in range(128) if not chr(b).isalnum())


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of the given ones."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text starts (with the end); null texts are empty."""
    column = column.cast(pa.large_string()) if column.type != pa.large_string() else column
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64, count=column.offset + len(column) + 1)[column.offset:]
    body = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[ends[0]:ends[-1]], ends - ends[0]


def blocks(batches: Iterator[pa.RecordBatch], text_at: int = 1,
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of one hold about `size` bytes (one longer text stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = text_buffer(batch.column(text_at))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + size)) - 1)
            yield batch.slice(first, last - first)
            first = last


class Words:
    """The words of a block: `start` and `end` bytes, `first` word of each text (with the count), and hashes."""

    def __init__(self, column: pa.Array, separators: bytes = BY_SPACE):
        self.body, self.texts = text_buffer(column)
        n = len(self.body)
        values = _byte_table(separators)[self.body]
        inside = np.zeros(n + 1, dtype=bool)
        inside[:n] = values != 0
        begins = inside[:n].copy()
        begins[1:] &= ~inside[:n - 1]
        stops = inside[:n] & ~inside[1:]
        borders = self.texts[1:-1]
        borders = borders[(borders > 0) & (borders < n)]
        begins[borders] = inside[borders]
        stops[borders - 1] = inside[borders - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, self.texts)
        steps = np.full(n + 1, _BASE, dtype=np.uint64)
        steps[0] = 1
        values *= np.multiply.accumulate(steps)[:n]
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values, out=self._sums[1:])
        steps[1:] = _INVERSE
        self._back = np.multiply.accumulate(steps)[self.start]

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """64-bit hash of every word, or of its first `prefix` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        return mixed((self._sums[end] - self._sums[self.start]) * self._back)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts) - 1), np.diff(self.first))

"""Word and shingle hashes of whole texts, computed on the UTF-8 bytes of an Arrow batch.

A batch of texts is one byte buffer with offsets. Words are runs of bytes that
a 256-entry class table keeps, and their hashes come from one cumulative
polynomial sum over the buffer, so no word is ever a Python object. Shingle
hashes come from the same sum taken over the word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; working arrays take about forty times as much.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES + 2)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def lower_class(separators: str) -> np.ndarray:
    """Byte table that maps A-Z to a-z and the given ASCII characters to 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[ord(c) for c in separators]] = 0
    return table


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of texts of bounded size; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """Words of a slice: byte span and hash of each, and the offsets of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    _sums: np.ndarray | None = None

    def ngrams(self, first: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Hashes of the word runs that begin at ``first`` and hold ``size`` words."""
        if self._sums is None:
            terms = self.hashes * _power_table(_BASE, len(self.hashes))
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        return mix((self._sums[first + size] - self._sums[first]) * _power_table(_INVERSE, len(self.hashes) + 1)[first])


def words(data: np.ndarray, offsets: np.ndarray, byte_class: np.ndarray) -> Words:
    """Split a slice into words: runs of bytes whose class is not 0, never across texts."""
    kept = byte_class[data]
    inside = np.concatenate([kept != 0, [False]])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    closes = np.zeros(len(inside), bool)
    closes[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(kept * _power_table(_BASE, len(kept)), dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(kept) + 1)[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, byte_class: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one of none has none."""
    found = words(data, offsets, byte_class)
    counts = np.diff(found.offsets)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    first = np.arange(bounds[-1]) + np.repeat(found.offsets[:-1] - bounds[:-1], per_text)
    hashes = found.ngrams(first, np.repeat(np.minimum(counts, size), per_text))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(hashes[a:b])

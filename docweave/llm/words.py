"""Words of whole texts as numpy arrays, taken straight from Arrow string buffers.

A word is a maximal run of characters other than space and the control characters
0x09 to 0x0D, or other than the separators a caller names.  Separators are ASCII, so words
are found on the UTF-8 bytes without decoding.  Every word gets a 64-bit polynomial hash from prefix sums, so a
batch costs a few vectorised passes whatever its number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer text is handled whole, on its own.
SLICE_BYTES = 500_000
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << max(n - 1, 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


class Words:
    """Words of consecutive texts: byte bounds, hashes, and the first word of each text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = WHITE_SPACE):
        self.data, self.bounds = data, bounds
        n = len(data)
        inside = np.zeros(n + 1, bool)
        np.logical_not(separators[data], out=inside[:n])
        begins, ends = inside[:n].copy(), inside[:n].copy()
        begins[1:] &= ~inside[:n - 1]
        ends &= ~inside[1:]
        edge = bounds[(bounds > 0) & (bounds < n)]
        begins[edge] = inside[edge]
        ends[edge - 1] = inside[edge - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.first)

    def spans_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans ``starts`` to ``ends``; equal bytes give equal hashes."""
        power, inverse = _power_tables(len(self.data) + 1)
        if not hasattr(self, "_sums"):
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * power[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def hashes(self) -> np.ndarray:
        return self.spans_hash(self.starts, self.ends)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words inside one text, and each text's first run."""
        counts = np.maximum(self.counts - (width - 1), 0)
        first = np.concatenate(([0], np.cumsum(counts)))
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], counts)
        out = np.zeros(len(at), np.uint64)
        for i in range(width):
            out = mix(out + hashes[at + i])
        return out, first


def slices(texts: pa.Array, lower: bool = False, separators: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, int, Words]]:
    """Cut a string array into runs of about ``SLICE_BYTES``: (first row, end row, words); null counts as empty.

    ``lower`` turns A-Z to lower case first; ``separators`` marks the bytes between words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1)
        part = data[bounds[row]:bounds[end]]
        yield row, end, Words(_LOWER[part] if lower else part, bounds[row:end + 1] - bounds[row], separators)
        row = end

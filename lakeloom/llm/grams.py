"""Vectorised hashing of words and byte strings inside Arrow tasks.

A batch of texts is laid end to end in one byte array; words, shingles and
sliding-window fingerprints then come from a few array passes instead of a
Python loop per word.  Hashes are 64-bit: equal content always gets an equal
hash, and different content collides with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_MIX_A = np.uint64(0xFF51AFD7ED558CCD)
_MIX_B = np.uint64(0xC4CEB9FE1A85EC53)
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD6E8FEB86659FD93 | 1
_MASK = (1 << 64) - 1
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True  # space, tab to carriage return
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    out = values ^ (values >> np.uint64(33))
    out *= _MIX_A
    out ^= out >> np.uint64(33)
    out *= _MIX_B
    out ^= out >> np.uint64(33)
    return out


def powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the worker's life."""
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        full = np.full(max(size, 1 << 20), base, dtype=np.uint64)
        full[0] = 1
        known = _POWERS[base] = np.cumprod(full, dtype=np.uint64)
    return known[:size]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column end to end, and each row's start (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a batch: maximal runs of bytes other than ASCII white space.

    ``start``/``end`` are byte positions in the batch, ``hashes`` one 64-bit
    value per word and ``first`` the index of each text's first word (one more
    entry than there are texts).
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        raw, self.text_starts = text_bytes(column)
        self.raw = raw
        inside = ~BLANKS[raw]
        edge = np.empty(len(raw) + 1, dtype=bool)
        edge[0] = len(raw) > 0 and inside[0]
        edge[-1] = len(raw) > 0 and inside[-1]
        edge[1:-1] = inside[1:] != inside[:-1]
        cuts = self.text_starts[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(raw))])
        joined = cuts[inside[cuts] & inside[cuts - 1]]  # words that meet where one text ends
        bounds = np.flatnonzero(edge)
        if len(joined):
            bounds = np.sort(np.concatenate([bounds, joined, joined]), kind="stable")
        self.start, self.end = bounds[0::2], bounds[1::2]
        self.first = np.searchsorted(self.start, self.text_starts)
        self.hashes = self._hash(_ASCII_LOWER[raw[inside]] if lower else raw[inside])

    def _hash(self, letters: np.ndarray) -> np.ndarray:
        """Hashes from the bytes of all words, laid end to end."""
        if not len(self.start):
            return np.empty(0, np.uint64)
        length = self.end - self.start
        begins = np.concatenate([[0], np.cumsum(length)[:-1]])
        # The place inside the word selects the power, so equal words hash alike.
        place = np.arange(len(letters), dtype=np.int32) - np.repeat(begins.astype(np.int32), length)
        values = powers(_BASE, int(length.max()) + 1)[place]
        values *= _BYTE_CODES[letters]
        return mix(np.add.reduceat(values, begins) + length.astype(np.uint64))

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``size`` words, and whether it stays in one text."""
        return run_hashes(self.hashes, self.first, size)


def run_hashes(units: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of ``units[i:i+size]`` for each i, and whether that run stays in one row."""
    total = len(units) - size + 1
    if total <= 0:
        return np.empty(0, np.uint64), np.empty(0, bool)
    out = np.zeros(total, np.uint64)
    if size <= 16:
        for step in range(size):
            out += units[step:step + total] * np.uint64(pow(_WORD_BASE, step + 1, 1 << 64))
    else:
        raised = powers(_WORD_BASE, len(units) + 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(units * raised[:-1], dtype=np.uint64)])
        inverse = powers(pow(_WORD_BASE, -1, 1 << 64), total)
        out = (sums[size:] - sums[:total]) * inverse
    whole = np.ones(total, bool)
    for end in first[1:-1] if len(first) < 64 else ():
        whole[max(0, end - size + 1):min(end, total)] = False
    if len(first) >= 64:
        row_end = np.repeat(first[1:], np.diff(first))
        whole = np.arange(total) + size <= row_end[:total]
    return mix(out), whole


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest value in each run of ``width`` values (leftmost of equals)."""
    total = len(values) - width + 1
    if total <= 0:
        return np.empty(0, np.int64)
    best = np.arange(len(values), dtype=np.int64)
    span = 1
    while span * 2 <= width:  # doubling: minimum of runs of 1, 2, 4, ...
        left, right = best[:-span], best[span:]
        best = np.where(values[right] < values[left], right, left)
        span *= 2
    rest = width - span
    left, right = best[:total], best[rest:rest + total]
    return np.where(values[right] < values[left], right, left)

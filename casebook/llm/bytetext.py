"""Words, hashes and lookups over whole Arrow batches of text, as NumPy arrays.

A batch of strings is one byte buffer with row offsets. Words are found and
hashed for all rows at once, in slices of a few megabytes, so the memory a
task needs depends on the slice and on the longest single text only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: Bytes that belong to words: 0-9, A-Z, a-z and all of non-ASCII text.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Bytes that belong to tokens parted by ASCII white space.
NONSPACE = np.ones(256, bool)
NONSPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows and the rows' offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_slices(
    offsets: np.ndarray, limit: int = SLICE_BYTES, rows: int = 4096
) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``rows`` rows and ``limit`` bytes, or of one longer row."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1
        hi = min(max(hi, lo + 1), lo + rows, n)
        yield lo, hi
        lo = hi


def joined_ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``start[i], start[i] + 1, ...``, ``length[i]`` numbers each, one after the other."""
    stop = np.cumsum(length)
    return np.arange(stop[-1] if len(stop) else 0) + np.repeat(start - stop + length, length)


def find_words(
    data: np.ndarray, offsets: np.ndarray, belongs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of ``belongs`` bytes, and each row's number of runs."""
    inside = belongs[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    counts = np.diff(np.searchsorted(start, offsets))
    return start, end, counts


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _DOWN = None


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same for equal bytes anywhere."""
    global _UP, _DOWN
    if _UP is None:
        _UP, _DOWN = _powers(_BASE, _BLOCK + 1), _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)
    out = np.empty(len(start), np.uint64)
    lo = 0
    while lo < len(start):
        base = start[lo]
        hi = int(np.searchsorted(end, base + _BLOCK, "right"))
        if hi <= lo:  # one span longer than a block: add its blocks up
            total = 0
            for at in range(int(base), int(end[lo]), _BLOCK):
                part = data[at : min(at + _BLOCK, int(end[lo]))].astype(np.uint64) + np.uint64(1)
                total += int((part * _UP[: len(part)]).sum()) * pow(_BASE, at - int(base), 1 << 64)
            out[lo] = total & _MASK
            lo += 1
            continue
        part = data[base : end[hi - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * _UP[: len(part)])))
        s = start[lo:hi] - base
        out[lo:hi] = (sums[end[lo:hi] - base] - sums[s]) * _DOWN[s]
        lo = hi
    return mix(out)


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each row's number of them.

    A row of fewer words, but not none, has one shingle of all its words.
    """
    stop = np.cumsum(counts)
    first = stop - counts
    stop_of, at = np.repeat(stop, counts), np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    for j in range(size):
        part = padded[j : j + len(words)] * np.uint64(pow(_BASE, 2 * j + 1, 1 << 64))
        total += np.where(at + j < stop_of, part, np.uint64(0))
    keep = at + size <= stop_of
    keep[first[counts > 0]] = True
    return mix(total[keep]), np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)


def sum_by_row(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each row's consecutive values; 0 for a row without any."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    stop = np.cumsum(counts)
    return sums[stop] - sums[stop - counts]


class Lookup:
    """Positions of 64-bit keys in a fixed set of distinct keys, by open addressing."""

    def __init__(self, keys: np.ndarray):
        keys = keys.astype(np.uint64)
        bits = max(4, int(len(keys) * 2).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.at = np.full(1 << bits, -1, np.int32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.at[slot] < 0
            self.at[slot[free]] = left[free]
            won = free & (self.at[slot] == left)
            self.keys[slot[won]] = keys[left[won]]
            left, slot = left[~won], (slot[~won] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(_BASE)) >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1."""
        keys = keys.astype(np.uint64, copy=False)
        slot = self._slot(keys)
        at = self.at[slot]
        left = np.flatnonzero((at >= 0) & (self.keys[slot] != keys))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & self.mask
            found = self.at[slot]
            at[left] = found
            go = (found >= 0) & (self.keys[slot] != keys[left])
            left, slot = left[go], slot[go]
        return at

"""Suffix sorting with hash-compared suffixes.

Prefix polynomial hashes tell in constant time whether two suffixes agree on
their first n bytes, so a binary search finds where they part, and a
comparison takes logarithmic time.  A merge sort over these comparisons orders
many small sets of suffixes at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(4)
def powers(bits: int, base: int = BASE) -> np.ndarray:
    """base**i modulo 2**64 for i below 2**bits."""
    out = np.ones(1 << bits, np.uint64)
    for k in range(bits):
        out[1 << k:2 << k] = out[:1 << k] * np.uint64(pow(base, 1 << k, 1 << 64))
    return out


class ByteHashes:
    """Prefix hashes, modulo 2**64, of a byte array."""

    def __init__(self, data: np.ndarray):
        self.data = data
        bits = max(len(data), 1).bit_length()
        self.power, self.inverse = powers(bits), powers(bits, pow(BASE, -1, 1 << 64))
        self.sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * self.power[:len(data)], dtype=np.uint64))

    def spans(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The hash of each span, the same wherever it stands."""
        return (self.sums[stop] - self.sums[start]) * self.inverse[start]

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` bytes."""
        n = len(self.data) - length + 1
        return (self.sums[length:] - self.sums[:n]) * self.inverse[:n]

    def agree(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[a + length] - self.sums[a]) * self.power[b] == (self.sums[b + length] - self.sums[b]) * self.power[a]

    def extension(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """The number of bytes, up to ``most``, that the suffixes at ``a`` and ``b`` have in common."""
        low = np.where(self.agree(a, b, most), most, 0)
        high = np.where(low == most, most, most - 1)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.agree(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def same_bytes(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the windows are equal byte by byte, which no hash collision can feign."""
        view = np.lib.stride_tricks.sliding_window_view(self.data, length)
        return np.concatenate([np.zeros(0, bool), *((view[a[k:k + 4096]] == view[b[k:k + 4096]]).all(1)
                                                    for k in range(0, len(a), 4096))])


def sorted_suffixes(hashes: ByteHashes, starts: np.ndarray, cells: np.ndarray, most: int) -> np.ndarray:
    """Places of ``starts`` ordered by cell and, in a cell, by the first ``most`` bytes of the suffix."""
    order = np.argsort(cells, kind="stable")
    ranked = cells[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(cells) else np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(cells)))
    begin, size = np.repeat(first, size), np.repeat(size, size)
    width = 1
    while (open_ := np.flatnonzero(size > width)).size:
        place = open_ - begin[open_]
        run = place // width
        other = (run ^ 1) * width
        low, high = np.zeros(len(open_), np.int64), np.clip(size[open_] - other, 0, width)
        own, after = starts[order[open_]], run % 2 == 1
        while (busy := np.flatnonzero(low < high)).size:
            middle = (low[busy] + high[busy]) // 2
            theirs, ours = starts[order[begin[open_[busy]] + other[busy] + middle]], own[busy]
            common = hashes.extension(theirs, ours, most)
            equal = common == most
            at = np.where(equal, 0, common)
            before = np.where(equal, after[busy], hashes.data[theirs + at] < hashes.data[ours + at])
            low[busy], high[busy] = np.where(before, middle + 1, low[busy]), np.where(before, high[busy], middle)
        merged = order.copy()
        merged[begin[open_] + (run // 2) * 2 * width + place % width + low] = order[open_]
        order, width = merged, width * 2
    return order

"""Prefix polynomial hashes of many texts at once.

The hash of any span follows from two entries of a modular prefix array, so
span equality takes constant time and a longest common extension is found by
binary search.
"""

from __future__ import annotations

import numpy as np

PRIME = (1 << 31) - 1
BASES = (1_000_003_219, 1_618_033_991)


def reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo PRIME, a Mersenne prime, for values below 2**62."""
    x = (x & PRIME) + (x >> 31)
    x = (x & PRIME) + (x >> 31)
    return np.where(x == PRIME, 0, x)


def powers(base: int, n: int) -> np.ndarray:
    out = np.ones(max(n, 1), np.int64)
    have = 1
    while have < len(out):
        step = pow(base, have, PRIME)
        more = out[:len(out) - have][:have]
        out[have:have + len(more)] = reduced(more * step)
        have *= 2
    return out


class PrefixHashes:
    """Prefix arrays, modulo PRIME, over the code points of ``texts`` laid end to end."""

    def __init__(self, texts: list[str], base: int = BASES[0]):
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        longest = int(self.lengths.max(initial=0)) + 1
        self.inverse = powers(pow(base, -1, PRIME), longest)
        place = np.arange(len(points)) - np.repeat(self.starts, self.lengths)
        self.sums = np.append(0, np.cumsum(reduced(points * powers(base, longest)[place])))

    def spans(self, text: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Hashes of the spans; equal spans have equal hashes wherever they stand."""
        at = self.starts[text] + start
        return reduced((self.sums[at + length] - self.sums[at]) % PRIME * self.inverse[start])

    def common_extension(self, a: int, i: int, b: int, j: int) -> int:
        """How far text ``a`` from ``i`` on and text ``b`` from ``j`` on agree."""
        low, high = 0, int(min(self.lengths[a] - i, self.lengths[b] - j))
        texts, starts = np.array([a, b]), np.array([i, j])
        while low < high:
            middle = (low + high + 1) // 2
            one, other = self.spans(texts, starts, np.array([middle, middle]))
            low, high = (middle, high) if one == other else (low, middle - 1)
        return low

"""Longest common extensions of an integer array through a difference cover.

A difference cover modulo v holds few residues, yet for any two positions some
shift below v moves both onto covered residues.  So only the suffixes at
covered positions are sorted.  A query compares fewer than v items one by one
until both positions are covered.  A range minimum over the common lengths of
neighbours in suffix order gives the rest.
"""

from __future__ import annotations

import numpy as np

MODULUS = 31
COVER = (0, 1, 3, 8, 12, 18)  # every difference modulo 31 occurs between two of these


def _shifts() -> np.ndarray:
    """For each pair of residues, the least shift that moves both into the cover."""
    covered = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
    one, two = np.ogrid[:MODULUS, :MODULUS]
    out = np.full((MODULUS, MODULUS), -1)
    for shift in reversed(range(MODULUS)):
        out[covered[one + shift] & covered[two + shift]] = shift
    return out


SHIFTS = _shifts()


class CommonExtensions:
    """``items`` must end with a value that stands nowhere else in it."""

    def __init__(self, items: np.ndarray):
        self.items = items = np.ascontiguousarray(items, np.int32)
        self.places = np.flatnonzero(np.isin(np.arange(len(items)) % MODULUS, COVER))
        self.sample = np.full(len(items), -1, np.int32)
        self.sample[self.places] = np.arange(len(self.places))
        self._sort()

    def _sort(self) -> None:
        places, count = self.places, len(self.places)
        padded = np.concatenate([self.items, np.full(MODULUS, -1, np.int32)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, MODULUS)[places]
        names = [np.unique(rows.view(f"V{rows.itemsize * MODULUS}").ravel(), return_inverse=True)[1]]
        reach = MODULUS
        while count and names[-1].max() + 1 < count:  # each round doubles the length that the names compare
            after = places + reach
            follows = np.where(after < len(self.items), names[-1][self.sample[np.minimum(after, len(self.items) - 1)]], -1)
            names.append(np.unique(names[-1] * (count + 1) + follows + 1, return_inverse=True)[1])
            reach *= 2
        self.rank = names[-1].astype(np.int32)
        order = np.argsort(self.rank)
        one, two = places[order[:-1]], places[order[1:]]
        common = np.zeros(len(one), np.int64)
        for name in reversed(names[:-1]):
            reach //= 2
            common += reach * (name[self.sample[one + common]] == name[self.sample[two + common]])
        differ = rows[self.sample[one + common]] != rows[self.sample[two + common]]
        lowest = [(common + differ.argmax(1)).astype(np.int32)]
        while 2 << (len(lowest) - 1) <= len(common):
            half, last = 1 << (len(lowest) - 1), lowest[-1]
            lowest.append(np.concatenate([np.minimum(last[:-half], last[half:]), last[-half:]]))
        self.lowest = np.array(lowest)

    def lengths(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many items from ``one`` on equal those from ``two`` on, for each pair of different positions."""
        shift = SHIFTS[one % MODULUS, two % MODULUS]
        out, open_ = shift.copy(), np.arange(len(one))
        ended = np.zeros(len(one), bool)
        for step in range(int(shift.max(initial=0))):
            open_ = open_[shift[open_] > step]
            same = self.items[one[open_] + step] == self.items[two[open_] + step]
            out[open_[~same]], ended[open_[~same]] = step, True
            open_ = open_[same]
        rest = np.flatnonzero(~ended)
        ranks = self.rank[self.sample[np.stack([one[rest], two[rest]]) + shift[rest]]]
        low, high = ranks.min(0), ranks.max(0)
        level = np.frexp(high - low)[1] - 1
        out[rest] += np.minimum(self.lowest[level, low], self.lowest[level, high - (1 << level)])
        return out

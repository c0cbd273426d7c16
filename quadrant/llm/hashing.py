"""Vectorised 64-bit hashes and a hash index over numpy arrays."""

from __future__ import annotations

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64) + _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_slices(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each non-empty slice ``symbols[start:stop]``; the slices are sorted and disjoint."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = stops - starts
    place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    if len(place) != len(symbols):
        symbols = symbols[np.repeat(starts, sizes) + place]
    weights = mix(np.arange(int(sizes.max())))
    total = np.add.reduceat((symbols.astype(np.uint64) + np.uint64(1)) * weights[place], np.cumsum(sizes) - sizes)
    return mix(total)


class HashIndex:
    """Maps 64-bit keys to numbers from 0 up; looks many keys up at once."""

    def __init__(self, capacity: int) -> None:
        bits = max(4, int(2 * capacity - 1).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.full(1 << bits, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _GOLDEN) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key, -1 for unknown ones."""
        slots = self._slots(keys)
        found = self.values[slots]
        left = np.flatnonzero((found >= 0) & (self.keys[slots] != keys))
        while len(left):
            slots[left] = (slots[left] + 1) & self.mask
            found[left] = self.values[slots[left]]
            left = left[(found[left] >= 0) & (self.keys[slots[left]] != keys[left])]
        return found

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Adds distinct keys that are not in the index yet."""
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.values[slots[left]] < 0]
            self.keys[slots[free]], self.values[slots[free]] = keys[free], values[free]
            done = np.zeros(len(keys), bool)
            done[free] = (self.keys[slots[free]] == keys[free]) & (self.values[slots[free]] == values[free])
            left = left[~done[left]]
            slots[left] = (slots[left] + 1) & self.mask

"""A minimal perfect hash of 64-bit keys, built with whole-array operations.

Keys are thrown into a bit array; keys that land alone take their place, the
others go on to a next, smaller array.  A key's number is the count of taken
places before its own, so n keys get the numbers 0 to n-1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PLACES_PER_KEY = 2


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The levels (boolean arrays) for distinct ``keys``."""
    levels = []
    while len(keys):
        size = PLACES_PER_KEY * len(keys) + 1
        place = mixed(keys, len(levels)) % np.uint64(size)
        taken = np.bincount(place.astype(np.int64), minlength=size) == 1
        levels.append(taken)
        keys = keys[~taken[place]]
    return levels


def places(key: np.ndarray, sizes: list[int]) -> Iterator[int]:
    """Where one key lands on levels of these sizes."""
    for seed, size in enumerate(sizes):
        yield int(mixed(key, seed)[0] % np.uint64(size))


class PerfectHash:
    """Numbers of keys by their levels."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = np.cumsum([0, *(int(taken.sum()) for taken in levels)])
        self.before = [np.cumsum(taken) - 1 + n for taken, n in zip(levels, counts)]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was not built in gets any number or -1."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for seed, (taken, before) in enumerate(zip(self.levels, self.before)):
            place = mixed(keys[open_], seed) % np.uint64(len(taken))
            hit = taken[place]
            out[open_[hit]] = before[place[hit]]
            open_ = open_[~hit]
        return out

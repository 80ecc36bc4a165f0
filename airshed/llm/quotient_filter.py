"""Counting quotient filters for packed phrases of up to three words.

A phrase is three word numbers, the last one 0 for a phrase of two words.  An
invertible permutation turns them into a quotient, evenly spread whatever the
phrases are, and a remainder that is kept in full: equal entries are equal
phrases, so counts are exact.  A filter stores how many remainders each
quotient has, the sorted remainders in as few bytes as they need, and a
one-byte counter each.  Sorted filters merge into one by adding counters.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

BIG = 255  # counters from here on are kept apart


def scattered(rest: np.ndarray, width: int) -> np.ndarray:
    """``width`` even bits of each remainder."""
    x = (rest ^ (rest >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x >> np.uint64(64 - width)


def split(first: np.ndarray, second: np.ndarray, third: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotients (``width`` bits) and remainders (twice as many) of word numbers below ``2**width``."""
    rest = second.astype(np.uint64) << np.uint64(width) | third.astype(np.uint64)
    return first.astype(np.uint64) ^ scattered(rest, width), rest


def joined(quotient: np.ndarray, rest: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word numbers of quotients and remainders."""
    return (quotient ^ scattered(rest, width), rest >> np.uint64(width), rest & np.uint64((1 << width) - 1))


def added(quotient: np.ndarray, rest: np.ndarray, counts: np.ndarray,
          width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries in order, each once, with the sum of its counts."""
    if 3 * width <= 64:
        order = np.argsort(quotient << np.uint64(2 * width) | rest)
    else:
        order = np.lexsort((rest, quotient))
    quotient, rest = quotient[order], rest[order]
    new = np.ones(len(order), bool)
    new[1:] = (quotient[1:] != quotient[:-1]) | (rest[1:] != rest[:-1])
    at = np.flatnonzero(new)
    return quotient[at], rest[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def rest_bytes(width: int) -> int:
    return (2 * width + 7) // 8


def pack(quotient: np.ndarray, rest: np.ndarray, counts: np.ndarray, start: int, size: int, width: int) -> bytes:
    """The filter of sorted entries whose quotients lie in ``start .. start + size - 1``."""
    runs = np.bincount((quotient - np.uint64(start)).astype(np.int64), minlength=size)
    big = counts[counts >= BIG].astype("<i8")
    head = np.array([len(rest), len(big), start, size], "<i8")
    cut = rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :rest_bytes(width)]
    return b"".join([head.tobytes(), runs.astype("<u4").tobytes(), cut.tobytes(),
                     np.minimum(counts, BIG).astype(np.uint8).tobytes(), big.tobytes()])


def unpack(stored: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of a stored filter: quotients, remainders and counts."""
    n, n_big, start, size = np.frombuffer(stored, "<i8", 4).tolist()
    at, kept = 32 + 4 * size, rest_bytes(width)
    quotient = np.repeat(np.arange(start, start + size, dtype=np.uint64), np.frombuffer(stored, "<u4", size, 32))
    rest = np.zeros((n, 8), np.uint8)
    rest[:, :kept] = np.frombuffer(stored, np.uint8, n * kept, at).reshape(n, kept)
    counts = np.frombuffer(stored, np.uint8, n, at + n * kept).astype(np.int64)
    counts[counts == BIG] = np.frombuffer(stored, "<i8", n_big, at + n * (kept + 1))
    return quotient, rest.view("<u8").ravel(), counts


def merge(filters: Iterable[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All entries of some filters, with their counts added."""
    parts = [unpack(f, width) for f in filters]
    return added(*(np.concatenate(x) for x in zip(*parts)), width)

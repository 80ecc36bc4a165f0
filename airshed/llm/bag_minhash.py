"""BagMinHash signatures: two bags agree in a place with the probability of their weighted Jaccard similarity.

A shingle that occurs w times is a Poisson process of points over the weights
up to w.  Weights are cut at powers of two, and each cut has a process of its
own, so a higher weight only adds points.  Every point falls on one place of
the signature, which keeps its earliest point.  A process ends as soon as its
next point comes later than all places of its text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from airshed.llm.perfect_hash import mixed

SHINGLE_WORDS = 5
PLACES = 125
UNIT = 2.0 ** -53


def shingle_bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and count of the distinct shingles of some texts, in text order.

    Words are lower-cased and split at white space.  A text with fewer than
    five words is one shingle.
    """
    words = [t.lower().split() for t in texts]
    words = [w + [""] * (SHINGLE_WORDS - len(w)) for w in words]
    sizes = np.array([len(w) for w in words], np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    hashed = pd.util.hash_array(np.array([w for ws in words for w in ws], object))
    n = len(hashed) - SHINGLE_WORDS + 1
    shingle = np.zeros(max(n, 0), np.uint64)
    for i in range(SHINGLE_WORDS):
        shingle = shingle * np.uint64(0x9E3779B97F4A7C15) + hashed[i:n + i]
    whole = text[:n] == text[SHINGLE_WORDS - 1:]
    text, shingle = text[:n][whole], mixed(shingle[whole], 0)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    first = np.flatnonzero(np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])])[:len(text)])
    return text[first], shingle[first], np.diff(np.append(first, len(text)))


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int) -> np.ndarray:
    """An array of ``n_texts`` rows of ``PLACES`` 32-bit values."""
    earliest = np.full(n_texts * PLACES, np.inf)
    latest = np.full(n_texts, np.inf)
    # One process for the weights up to 1, and one from each power of two to the next.
    parts = [(text, mixed(shingle, 1), np.zeros(len(text)), np.ones(len(text)), count)]
    low = 1
    while (more := count > low).any():
        k = int(more.sum())
        parts.append((text[more], mixed(shingle[more], 1 + low), np.full(k, low), np.full(k, low), count[more]))
        low *= 2
    text, seed, low, width, count = (np.concatenate(x) for x in zip(*parts))
    time, step = np.zeros(len(text)), 0
    while len(text):
        draw = mixed(seed, 2 * step)
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(float) * UNIT) / width
        on = time < latest[text]
        if not on.all():
            text, seed, low, width, count, time = (x[on] for x in (text, seed, low, width, count, time))
        draw = mixed(seed, 2 * step + 1)
        place = (draw >> np.uint64(32)) * np.uint64(PLACES) >> np.uint64(32)
        weight = low + width * ((draw & np.uint64(0xFFFFFFFF)).astype(float) + 1) * 2.0 ** -32
        inside = weight <= count
        np.minimum.at(earliest, (text * PLACES + place.astype(np.int64))[inside], time[inside])
        latest = earliest.reshape(n_texts, PLACES).max(1)
        step += 1
    return (mixed(earliest.view(np.uint64), 0) >> np.uint64(32)).astype("<u4").reshape(n_texts, PLACES)


def occurrences(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int) -> list[bytes]:
    """Each bag as sorted distinct 32-bit values, one for every occurrence of a shingle.

    Sets of these overlap as the bags do.
    """
    rank = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    value = (mixed(np.repeat(shingle, count) + rank.astype(np.uint64), 7) >> np.uint64(32)).astype("<u4")
    bags = np.split(value, np.cumsum(np.bincount(text, count, n_texts).astype(np.int64))[:-1])
    return [np.unique(bag).tobytes() for bag in bags]


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two bags."""
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    both = np.concatenate([x, y])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)

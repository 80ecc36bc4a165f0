"""A BM25 index over benchmark items, searched with block-max bounds.

Scores are shares of the score that an item gives itself, so one threshold
fits short and long items.  Each term knows its best score in every block of
items.  A passage's weakest terms, which together stay under the threshold,
cannot make a match; only blocks that the other terms occur in are bounded,
and only blocks whose bound reaches the threshold are scored.  Passages are
searched side by side.
"""

from __future__ import annotations

import re

import numpy as np

WORD = re.compile(r"[^\W_]+")
BLOCK_ITEMS = 64
K1, B = 1.2, 0.75


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of some ranges, and for each the range it is from."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), owner


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, values, len(distinct))


class BenchmarkIndex:
    """Postings of ``items`` (lists of words)."""

    def __init__(self, items: list[list[str]]):
        self.vocabulary: dict[str, int] = {}
        codes = np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for ws in items for w in ws], np.int64)
        sizes = np.array([len(ws) for ws in items], np.int64)
        usual = max(1.0, sizes.sum() / max(1, len(items)))
        self.n_items, n_terms = len(items), len(self.vocabulary)
        pair, often = np.unique(codes * max(1, len(items)) + np.repeat(np.arange(len(items)), sizes), return_counts=True)
        term, self.item = pair // max(1, len(items)), pair % max(1, len(items))
        holds = np.bincount(term, minlength=n_terms)
        idf = np.log1p((len(items) - holds + 0.5) / (holds + 0.5))
        score = idf[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * sizes[self.item] / usual))
        self.score = score / np.bincount(self.item, score, len(items))[self.item] if len(pair) else score
        self.start = np.concatenate([[0], np.cumsum(holds)])
        self.n_blocks = len(items) // BLOCK_ITEMS + 1
        block = term * self.n_blocks + self.item // BLOCK_ITEMS
        first = np.flatnonzero(np.diff(block, prepend=-1))
        self.block = block[first] % self.n_blocks
        self.block_best = np.maximum.reduceat(self.score, first) if len(first) else np.zeros(0)
        self.block_start = np.concatenate([[0], np.cumsum(np.bincount(block[first] // self.n_blocks, minlength=n_terms))])
        self.best = np.maximum.reduceat(self.score, self.start[:-1]) if n_terms else np.zeros(0)

    def search(self, passage: np.ndarray, term: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (passage, item, score) with a score of at least ``least``.

        ``passage`` and ``term`` are the distinct known terms of the passages.
        """
        order = np.lexsort((self.best[term], passage))
        passage, term = passage[order], term[order]
        best = self.best[term]
        total = np.cumsum(best)
        new = np.flatnonzero(np.diff(passage, prepend=-1))
        reached = total - np.repeat((total - best)[new], np.diff(np.append(new, len(passage))))
        weak = reached < least
        weak_sum = np.bincount(passage[weak], best[weak], passage.max(initial=0) + 1)
        strong = np.flatnonzero(~weak)
        at, owner = spread(self.block_start[term[strong]], self.block_start[term[strong] + 1])
        key, bound = summed(passage[strong][owner] * self.n_blocks + self.block[at], self.block_best[at])
        open_ = key[bound + weak_sum[key // self.n_blocks] >= least - 1e-9]
        rows = np.flatnonzero(np.isin(passage, open_ // self.n_blocks))
        at, owner = spread(self.start[term[rows]], self.start[term[rows] + 1])
        item, owner = self.item[at], passage[rows][owner]
        inside = np.isin(owner * self.n_blocks + item // BLOCK_ITEMS, open_)
        key, score = summed(owner[inside] * max(1, self.n_items) + item[inside], self.score[at][inside])
        hit = score >= least
        return key[hit] // max(1, self.n_items), key[hit] % max(1, self.n_items), score[hit]

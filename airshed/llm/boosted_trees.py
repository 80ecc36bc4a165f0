"""A small gradient-boosted tree classifier over numeric features."""

from __future__ import annotations

import numpy as np

DEPTH, TREES, RATE, CUTS = 4, 60, 0.2, 24


class BoostedTrees:
    """Trees of full depth as arrays: feature and limit by node, value by leaf."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.trees, score = [], np.zeros(len(y))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS))) for column in x.T]
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            tree = self.grow(x, y - p, p * (1 - p), cuts)
            self.trees.append(tree)
            score += self.value(tree, x)

    def grow(self, x, slope, bend, cuts):
        feature, limit = np.zeros(2 ** DEPTH - 1, np.int64), np.full(2 ** DEPTH - 1, np.inf)
        node = np.zeros(len(x), np.int64)
        gain = lambda g, h: g * g / (h + 1)
        for level in range(DEPTH):
            for n in range(2 ** level - 1, 2 ** (level + 1) - 1):
                inside = node == n
                g, h, best = slope[inside], bend[inside], 1e-6
                for f, column_cuts in enumerate(cuts):
                    low = x[inside, f][:, None] <= column_cuts[:-1]
                    gl, hl = g @ low, h @ low
                    gains = gain(gl, hl) + gain(g.sum() - gl, h.sum() - hl) - gain(g.sum(), h.sum())
                    if gains.size and gains.max() > best:
                        best, feature[n], limit[n] = gains.max(), f, column_cuts[gains.argmax()]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
        leaf = node - (2 ** DEPTH - 1)
        total = lambda v: np.bincount(leaf, v, 2 ** DEPTH)
        return feature, limit, RATE * total(slope) / (total(bend) + 1)

    def value(self, tree, x):
        feature, limit, leaves = tree
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
        return leaves[node - (2 ** DEPTH - 1)]

    def keeps(self, x: np.ndarray) -> np.ndarray:
        """Whether each row's probability is at least one half."""
        return sum(self.value(tree, x) for tree in self.trees) >= 0

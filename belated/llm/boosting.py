"""Gradient-boosted trees over histograms, flattened into arrays.

Made for a bounded training sample that fits in memory; a fitted model is a
few small arrays that score any number of rows without a loop over them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: node k has the children 2k + 1 and 2k + 2.

    feature and threshold: [tree, inner node]; value: [tree, leaf].  A row goes
    right where its feature exceeds the threshold; NaN goes left.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(rows), self.base)
        each, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:  # all rows are at the same depth
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, smooth: float = 1.0, least: int = 10) -> BoostedTrees:
    """Fit to labels of 0 and 1 by log loss; a leaf keeps at least `least` rows where a split is possible."""
    count, width = rows.shape
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)], axis=1)
    rate_of_1 = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    inner = 2**depth - 1
    model = BoostedTrees(float(np.log(rate_of_1 / (1 - rate_of_1))), np.zeros((trees, inner), np.int64),
                         np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.full(count, model.base)
    cell = binned + np.arange(width) * bins
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cell).reshape(-1)
            sums = [np.bincount(at, np.repeat(x, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(2)
                    for x in (slope, curve, np.ones(count))]
            (g, h, n), (g1, h1, n1) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + smooth) + (g1 - g)**2 / (h1 - h + smooth) - g1**2 / (h1 + smooth)
            gain[(n < least) | (n1 - n < least)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-9):
                column, cut = divmod(int(best[k]), bins)
                model.feature[tree, first + k], model.threshold[tree, first + k] = column, cuts[column][cut]
            node = 2 * node + 1 + (rows[np.arange(count), model.feature[tree, node]] > model.threshold[tree, node])
        leaf = node - inner
        model.value[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smooth)
        total += model.value[tree][leaf]
    return model

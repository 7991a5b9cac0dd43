"""Gradient-boosted trees on histograms, for 0/1 labels and a few numeric features."""

from __future__ import annotations

import numpy as np

BINS = 64


class BoostedTrees:
    """Complete trees of one depth, kept as arrays: split features, thresholds and leaf values.

    Node i of a level has the nodes 2i and 2i + 1 below it, so all rows walk all
    trees with a few array look-ups per level.
    """

    def __init__(self, base: float, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray):
        self.base, self.features, self.thresholds, self.leaves = base, features, thresholds, leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        depth = self.leaves.shape[1].bit_length() - 1
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for level in range(depth):
                place = node + (1 << level) - 1
                node = 2 * node + (rows[at, features[place]] > thresholds[place])
            total += leaves[node]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        penalty: float = 1.0) -> BoostedTrees:
    """Fit by Newton steps on the log loss; with no rows or one label only, the trees stay flat."""
    positive = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(positive / (1 - positive)))
    inner = (1 << depth) - 1
    features = np.zeros((trees, inner), np.int64)
    thresholds = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, 1 << depth))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(base, features, thresholds, leaves)
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)])
    total = np.full(len(rows), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            width = 1 << level
            sums = [[np.bincount(node * BINS + column, value, width * BINS).reshape(width, BINS).cumsum(1) for column in binned]
                    for value in (slope, curve)]
            left_slope, left_curve = (np.stack(s, 1) for s in sums)
            all_slope, all_curve = left_slope[:, :, -1:], left_curve[:, :, -1:]
            gain = (left_slope ** 2 / (left_curve + penalty) + (all_slope - left_slope) ** 2 / (all_curve - left_curve + penalty)
                    - all_slope ** 2 / (all_curve + penalty))[:, :, :-1]
            best = gain.reshape(width, -1).argmax(1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            useful = gain.reshape(width, -1).max(1) > 1e-9
            features[tree, width - 1:2 * width - 1] = feature
            thresholds[tree, width - 1:2 * width - 1] = np.where(useful, edges[feature, cut], np.inf)
            node = 2 * node + (useful[node] & (binned[feature[node], np.arange(len(rows))] > cut[node]))
        leaves[tree] = rate * np.bincount(node, slope, 1 << depth) / (np.bincount(node, curve, 1 << depth) + penalty)
        total += leaves[tree][node]
    return BoostedTrees(base, features, thresholds, leaves)

"""Histogram gradient-boosted trees for a yes/no label, kept as flat arrays.

Trees are complete binary trees of one depth. Their split features, split
thresholds and leaf values are rows of three arrays, so a batch of rows walks
all of them with a few numpy operations per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Forest:
    """``features`` and ``thresholds`` hold one row per tree of inner nodes in heap order, ``leaves`` the leaf values."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of statistics."""
        total = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        least_rows: int = 10, shrink: float = 1.0) -> Forest:
    """Boost ``trees`` trees on the logistic loss; without both labels in the data the forest is the share of label 1."""
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    base, inner = np.log(share / (1 - share)), 2 ** depth - 1
    empty = np.zeros((0, inner))
    if len(np.unique(labels)) < 2:
        return Forest(base, empty.astype(np.int64), empty, np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)])
    total, features, thresholds, leaves = np.full(len(rows), base), [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = labels - p, p * (1 - p)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            for f, bins in enumerate(binned):
                cell = (node - first) * BINS + bins
                g, h, n = (np.bincount(cell, w, width * BINS).reshape(width, BINS).cumsum(axis=1)
                           for w in (gradient, curvature, None))
                gain = g ** 2 / (h + shrink) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + shrink) - g[:, -1:] ** 2 / (h[:, -1:] + shrink)
                gain = np.where((n >= least_rows) & (n[:, -1:] - n >= least_rows), gain, 0)[:, :len(cuts[f])]
                if not gain.size:
                    continue
                at = gain.argmax(axis=1)
                for k in np.flatnonzero(gain.max(axis=1) > best):
                    best[k], feature[first + k], threshold[first + k] = gain[k, at[k]], f, cuts[f][at[k]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curvature, inner + 1) + shrink)
        total += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(value)
    return Forest(base, np.array(features), np.array(thresholds), np.array(leaves))

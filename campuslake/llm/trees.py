"""Gradient-boosted trees on binned features, kept as flat arrays for numpy traversal.

The trainer fits a bounded sample in memory; scoring runs inside tasks on any number of rows.
All trees have the same depth, so node ``i`` has children ``2i + 1`` and ``2i + 2`` and a whole
batch descends one level per array operation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """``feature`` and ``threshold`` are (trees, inner nodes); ``leaf`` is (trees, leaves)."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float


def fit_forest(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.1,
    bins: int = 64,
    ridge: float = 2.0,
    least_rows: int = 5,
) -> Forest:
    """Fit the log-odds of ``y`` (0 or 1). Without rows of both classes the score is the mean, smoothed."""
    n, width = x.shape
    mean = (y.sum() + 0.5) / (n + 1.0)
    base = float(np.log(mean / (1 - mean)))
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    if n == 0 or y.min() == y.max():
        return Forest(feature, threshold, leaf, base)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(width)], axis=1)
    cells = binned + np.arange(width) * bins
    score = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            shape = (count, width, bins)

            def histogram(weights: np.ndarray | None) -> np.ndarray:
                each = None if weights is None else np.repeat(weights, width)
                return np.bincount(at, each, count * width * bins).reshape(shape).cumsum(axis=2)

            g, h, rows = histogram(gradient), histogram(curvature), histogram(None)
            g_all, h_all, rows_all = g[:, :, -1:], h[:, :, -1:], rows[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(rows < least_rows) | (rows_all - rows < least_rows)] = 0
            best = gain.reshape(count, -1).round(6).argmax(axis=1)  # of equally good splits, the first feature's
            for k in range(count):
                f, b = divmod(int(best[k]), bins)
                if gain[k, f, b] > 1e-9 and b < len(edges[f]):
                    feature[t, first + k], threshold[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        node -= inner
        g, h = np.bincount(node, gradient, leaves), np.bincount(node, curvature, leaves)
        leaf[t] = rate * g / (h + ridge)
        score += leaf[t, node]
    return Forest(feature, threshold, leaf, base)


def predict(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each row of ``x``."""
    rows = np.arange(len(x))
    score = np.full(len(x), forest.base)
    inner = forest.feature.shape[1]
    for feature, threshold, leaf in zip(forest.feature, forest.threshold, forest.leaf, strict=True):
        node = np.zeros(len(x), np.int64)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        score += leaf[node - inner]
    return 1 / (1 + np.exp(-score))

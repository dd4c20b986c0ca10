"""Histogram gradient-boosted trees for a yes-or-no label, kept as flat arrays.

Features are binned at quantiles once; each level of a tree is grown from the sums of gradients per
node, feature and bin. Trees are complete, so node k has the children 2k + 1 and 2k + 2 and a whole
batch of rows walks all trees with array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """feature and threshold: (tree, inner node); value: (tree, leaf). Rows go right above a threshold."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of x."""
        inner, rows = self.feature.shape[1], np.arange(len(x))
        total = np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def _best_splits(bins, gradient, hessian, node, n_nodes, n_bins, smoothing):
    """Per node: feature and bin with the largest gain; a node that nothing improves sends all rows left."""
    feature, cut, best = np.zeros(n_nodes, np.int64), np.full(n_nodes, n_bins), np.full(n_nodes, 1e-6)
    for f in range(bins.shape[1]):
        at = node * n_bins + bins[:, f]
        g, h = (np.bincount(at, w, n_nodes * n_bins).reshape(n_nodes, n_bins).cumsum(1) for w in (gradient, hessian))
        all_g, all_h = g[:, -1:], h[:, -1:]
        gain = g**2 / (h + smoothing) + (all_g - g) ** 2 / (all_h - h + smoothing) - all_g**2 / (all_h + smoothing)
        gain[(h < 1) | (all_h - h < 1)] = 0
        k = gain.argmax(1)
        top = gain[np.arange(n_nodes), k]
        better = top > best
        feature[better], cut[better], best[better] = f, k[better], top[better]
    return feature, cut


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, n_bins: int = 64, smoothing: float = 2.0
) -> Trees:
    """Fit to the rows of x with labels y by logistic loss; with no rows or one label the result is constant."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    model = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not 0 < y.sum() < len(y):
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins)[1:-1], method="lower")) for column in x.T]
    bins = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T, strict=True)], 1)
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first = 2**level - 1
            feature, cut = _best_splits(bins, gradient, hessian, node, first + 1, n_bins, smoothing)
            own = slice(first, 2 * first + 1)
            model.feature[t, own] = feature
            model.threshold[t, own] = [edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(feature, cut, strict=True)]
            node = 2 * node + (bins[np.arange(len(y)), feature[node]] > cut[node])
        g, h = (np.bincount(node, w, inner + 1) for w in (gradient, hessian))
        model.value[t] = rate * g / (h + smoothing)
        total += model.value[t][node]
    return model

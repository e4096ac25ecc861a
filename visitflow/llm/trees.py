"""Histogram gradient-boosted trees for a yes-or-no label, stored as flat arrays.

All trees are complete binary trees of one depth. Node i has the children 2i+1 and 2i+2,
so a whole batch walks all trees together with one array lookup per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray  # trees x leaves, in log-odds
    prior: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        count, inner = self.feature.shape
        trees = np.arange(count)
        total = np.full(len(rows), self.prior)
        for at in range(0, len(rows), 2048):
            part = rows[at : at + 2048]
            lines = np.arange(len(part))[:, None]
            node = np.zeros((len(part), count), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                right = part[lines, self.feature[trees, node]] > self.threshold[trees, node]
                node = 2 * node + 1 + right
            total[at : at + 2048] += self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.12, bins: int = 64, smoothing: float = 2.0) -> Trees:
    """Boost `trees` trees on logistic loss; splits are searched over per-feature quantile histograms.

    Without rows, or with one label only, the result is constant: the smoothed share of label 1.
    """
    inner = 2**depth - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share / (1 - share)))
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not 0 < labels.sum() < len(labels):
        return Trees(feature, threshold, leaf, prior)
    width = rows.shape[1]
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(width)], axis=1)
    score = np.full(len(rows), prior)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            best = np.full(nodes, 1e-6)
            split_bin = np.full(nodes, bins)
            for f in range(width):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, slope, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                h = np.bincount(cell, curve, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + smoothing) + (all_g - g) ** 2 / (all_h - h + smoothing) - all_g**2 / (all_h + smoothing)
                gain[:, len(edges[f]) :] = 0
                at = gain.argmax(axis=1)
                better = gain[np.arange(nodes), at] > best
                best[better] = gain[np.arange(nodes), at][better]
                split_bin[better] = at[better]
                feature[t, first : first + nodes][better] = f
                threshold[t, first : first + nodes][better] = edges[f][at[better]]
            chosen = node - first
            right = binned[np.arange(len(rows)), feature[t, node]] > split_bin[chosen]
            node = 2 * node + 1 + right
        g = np.bincount(node - inner, slope, inner + 1)
        h = np.bincount(node - inner, curve, inner + 1)
        leaf[t] = rate * g / (h + smoothing)
        score += leaf[t, node - inner]
    return Trees(feature, threshold, leaf, prior)

"""Small gradient-boosted trees for scoring feature rows inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Full binary trees of equal depth: per inner node a feature and a threshold, per leaf a value."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        inner = self.features.shape[1]
        each = np.arange(len(rows))
        for features, thresholds, values in zip(self.features, self.thresholds, self.values, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, features[node]] > thresholds[node])
            total += values[node - inner] if len(node) else 0
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 25, depth: int = 3, rate: float = 0.3, bins: int = 32) -> Trees:
    """Fit trees to 0/1 labels by Newton steps on the logistic loss, splitting at feature quantiles. Without rows there are no trees."""
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[:-1])) for c in rows.T if len(rows)]
    codes = [np.searchsorted(c, x, "left") for c, x in zip(cuts, rows.T, strict=False)]
    total, inner = np.full(len(rows), start), 2**depth - 1
    out = []
    for _ in range(trees if len(rows) else 0):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for f, (cut, code) in enumerate(zip(cuts, codes, strict=True)):
                cell = (node - first) * (len(cut) + 1) + code
                left, weight = (np.bincount(cell, x, width * (len(cut) + 1)).reshape(width, -1).cumsum(1) for x in (slope, bend))
                right, rest = left[:, -1:] - left, weight[:, -1:] - weight
                gain = left**2 / (weight + 1) + right**2 / (rest + 1) - left[:, -1:] ** 2 / (weight[:, -1:] + 1)
                at = gain[:, :-1].argmax(1)
                better = np.flatnonzero(gain[np.arange(width), at] > best + 1e-9)
                best[better] = gain[better, at[better]]
                features[first + better], thresholds[first + better] = f, cut[at[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > thresholds[node])
        leaf = node - inner
        values = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        total += values[leaf]
        out.append((features, thresholds, values))
    shapes = (inner, inner, inner + 1)
    return Trees(start, *(np.array([t[k] for t in out]).reshape(-1, n) for k, n in enumerate(shapes)))

"""Gradient-boosted decision trees for two classes, on binned features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BoostedTrees:
    """Trees of a fixed depth, each a list of (feature, bin) per inner node and leaf values."""

    edges: list[np.ndarray]
    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    slope: float = 1.0
    shift: float = 0.0

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(self.edges)], 1)

    def _leaf(self, bins: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        node = np.zeros(len(bins), np.int64)
        for _ in range(int(np.log2(len(features) + 1))):
            node = 2 * node + 1 + (bins[np.arange(len(bins)), features[node]] > cuts[node])
        return node - len(features)

    def _margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for features, cuts, values in self.trees:
            total += values[self._leaf(bins, features, cuts)]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of the positive class for every row."""
        return sigmoid(self.slope * self._margin(self._bins(x)) + self.shift) if len(x) else np.zeros(0)


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, l2: float = 1.0) -> BoostedTrees:
    """Fit on two thirds of the rows and calibrate the probabilities on the others."""
    other = np.arange(len(x)) % 3 == 2
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(x.shape[1])]
    model = BoostedTrees(edges, float(np.log((y[~other].mean() + 1e-3) / (1 - y[~other].mean() + 1e-3))))
    bins, truth = model._bins(x[~other]), y[~other]
    margin, wide = np.full(len(bins), model.base), BINS * bins.shape[1]
    places = bins + np.arange(bins.shape[1]) * BINS
    for _ in range(trees):
        p = sigmoid(margin)
        slope, bend = truth - p, p * (1 - p)
        inner = 2 ** depth - 1
        features, cuts = np.zeros(inner, np.int64), np.full(inner, BINS)
        node = np.zeros(len(bins), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * wide + places).ravel()
            sums = [np.bincount(cell, np.repeat(v, bins.shape[1]), count * wide).reshape(count, -1, BINS).cumsum(2)
                    for v in (slope, bend)]
            whole = [s[:, :, -1:] for s in sums]
            gain = sum(g * g / (h + l2) for g, h in ((sums[0], sums[1]), (whole[0] - sums[0], whole[1] - sums[1])))
            best = gain.reshape(count, -1).argmax(1)
            features[first:first + count], cuts[first:first + count] = best // BINS, best % BINS
            node = 2 * node + 1 + (bins[np.arange(len(bins)), features[node]] > cuts[node])
        leaf = node - inner
        values = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + l2)
        model.trees.append((features, cuts, values))
        margin += values[leaf]
    held, truth = model._margin(model._bins(x[other])), y[other]
    for _ in range(200):  # Platt scaling by Newton steps
        p = sigmoid(model.slope * held + model.shift)
        a = np.stack([held, np.ones_like(held)])
        step = np.linalg.solve((a * (p * (1 - p))) @ a.T + 1e-3 * np.eye(2), a @ (truth - p) - 1e-3 * np.array([model.slope - 1, model.shift]))
        model.slope, model.shift = model.slope + step[0], model.shift + step[1]
        if abs(step).max() < 1e-6:
            break
    return model

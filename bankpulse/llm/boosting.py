"""Gradient-boosted trees for a few numeric features and a bounded training table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of depth two; each row: three features, three cuts, four leaf values."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for (root, left, right), (a, b, c), leaves in zip(self.features, self.cuts, self.leaves):
            high = x[:, root] > a
            second = np.where(high, x[:, right] > c, x[:, left] > b)
            total += leaves[2 * high + second]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_cut(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, candidates: list[np.ndarray]) -> tuple[int, float]:
    """The feature and cut that lower the logistic loss most."""
    best = (0.0, 0, np.inf)
    for j, cuts in enumerate(candidates):
        if not len(cuts) or not len(x):
            continue
        place = np.searchsorted(cuts, x[:, j])
        g, h = (np.bincount(place, v, len(cuts) + 1) for v in (slope, curve))
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        right_g, right_h = g.sum() - left_g, h.sum() - left_h
        gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g.sum() ** 2 / (h.sum() + 1)
        i = int(np.argmax(gain))
        if gain[i] > best[0] + 1e-9:
            best = (float(gain[i]), j, float(cuts[i]))
    return best[1], best[2]


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, rate: float = 0.3) -> BoostedTrees:
    """Fit by Newton steps on the logistic loss; each tree splits once and each side once more."""
    mean = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    candidates = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, 33)))[:-1] if len(x) else np.zeros(0) for j in range(x.shape[1])]
    total, found = np.full(len(x), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        root, a = _best_cut(x, slope, curve, candidates)
        high = x[:, root] > a
        (left, b), (right, c) = (_best_cut(x[side], slope[side], curve[side], candidates) for side in (~high, high))
        leaf = 2 * high + np.where(high, x[:, right] > c, x[:, left] > b)
        leaves = rate * np.bincount(leaf, slope, 4) / (np.bincount(leaf, curve, 4) + 1)
        total += leaves[leaf]
        found.append(((root, left, right), (a, b, c), leaves))
    parts = [np.array(part) for part in zip(*found)]
    return BoostedTrees(*parts, start)

"""Gradient-boosted regression trees for a 0/1 label, and isotonic calibration of their scores."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic-loss boosting of depth-limited trees over binned features."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, least: float = 2.0):
        self.n_trees, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least
        self.start, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(col, np.linspace(0, 1, self.bins + 1)[1:-1])) for col in x.T]
        binned = np.stack([np.searchsorted(c, col, side="left") for c, col in zip(cuts, x.T, strict=True)], axis=1)
        rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(rate / (1 - rate)))
        margin = np.full(len(y), self.start)
        for _ in range(self.n_trees):
            p = 1 / (1 + np.exp(-margin))
            tree: dict[int, tuple] = {}
            node = np.ones(len(y), np.int64)
            self._grow(tree, 1, node, binned, cuts, y - p, p * (1 - p))
            self.trees.append(tree)
            margin += self._leaf_values(tree, x)
        return self

    def _grow(self, tree: dict, at: int, node: np.ndarray, binned, cuts, slope, curve) -> None:
        """Split node ``at`` where the loss falls most, or make it a leaf."""
        mine = np.flatnonzero(node == at)
        g, h = slope[mine].sum(), curve[mine].sum()
        best = (1e-6, None, None)
        if at < 1 << self.depth:
            for f, c in enumerate(cuts):
                if not len(c):
                    continue
                gl = np.cumsum(np.bincount(binned[mine, f], slope[mine], len(c) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[mine, f], curve[mine], len(c) + 1))[:-1]
                gain = gl ** 2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g ** 2 / (h + 1)
                gain[(hl < self.least) | (h - hl < self.least)] = 0
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (gain[k], f, k)
        if best[1] is None:
            tree[at] = (None, self.rate * g / (h + 1))
            return
        _, f, k = best
        tree[at] = (f, cuts[f][k])
        node[mine] = 2 * at + (binned[mine, f] > k)
        for child in (2 * at, 2 * at + 1):
            self._grow(tree, child, node, binned, cuts, slope, curve)

    @staticmethod
    def _leaf_values(tree: dict, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))

        def walk(at: int, rows: np.ndarray) -> None:
            feature, value = tree[at]
            if feature is None:
                out[rows] = value
            else:
                high = x[rows, feature] > value
                walk(2 * at, rows[~high])
                walk(2 * at + 1, rows[high])

        walk(1, np.arange(len(x)))
        return out

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1."""
        return self.start + sum((self._leaf_values(t, x) for t in self.trees), np.zeros(len(x)))


def isotonic(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing map from margin to observed rate, by pooling adjacent violators: (margins, rates)."""
    order = np.argsort(margin, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, rows, sum of margins
    for m, label in zip(margin[order].tolist(), y[order].tolist(), strict=True):
        blocks.append([label, 1, m])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    sums = np.array(blocks)
    return sums[:, 2] / sums[:, 1], (sums[:, 0] + 0.02) / (sums[:, 1] + 0.04)

"""Gradient-boosted trees on binned features, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees for the log-odds of class 1; row t of each array holds the nodes of tree t.

    A row goes to child ``2 n + 1`` of node n if its value is at most ``cut``, else
    to ``2 n + 2``. Nodes without a split have an infinite cut and pass their value on.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """All trees are walked at once, one level at a time."""
        total = np.full(len(rows), self.base)
        trees = np.arange(len(self.feature))
        for first in range(0, len(rows), 4096):
            some = rows[first : first + 4096]
            node = np.zeros((len(some), len(trees)), np.int64)
            for _ in range(self.depth):
                right = some[np.arange(len(some))[:, None], self.feature[trees, node]] > self.cut[trees, node]
                node = 2 * node + 1 + right
            total[first : first + 4096] += self.value[trees, node].sum(1)
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(rows)))


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64, least: int = 20, penalty: float = 1.0
) -> BoostedTrees:
    """Fit trees on 0/1 labels with logistic loss, finding splits in histograms of gradients.

    ``least`` is the smallest number of rows on either side of a split. Without
    both classes the result is the classes' smoothed share alone.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    size = 2 ** (depth + 1) - 1
    feature = np.zeros((trees, size), np.int64)
    cut = np.full((trees, size), np.inf)
    value = np.zeros((trees, size))
    model = BoostedTrees(feature, cut, value, base, depth)
    if len(np.unique(labels)) < 2:
        return model
    width = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(width)], 1)
    flat = binned + np.arange(width) * bins
    odds = np.full(len(rows), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = chance - labels, chance * (1 - chance)
        members = {0: np.arange(len(rows))}
        for node in range(size):
            at = members.pop(node, None)
            if at is None:
                continue
            g, h = slope[at].sum(), bend[at].sum()
            best = None
            if node < size // 2 and len(at) >= 2 * least:
                cells = flat[at].ravel()
                sums = [np.bincount(cells, w, width * bins).reshape(width, bins).cumsum(1)[:, :-1] for w in (np.repeat(slope[at], width), np.repeat(bend[at], width), None)]
                enough = (sums[2] >= least) & (len(at) - sums[2] >= least)
                gain = sums[0] ** 2 / (sums[1] + penalty) + (g - sums[0]) ** 2 / (h - sums[1] + penalty) - g**2 / (h + penalty)
                gain[~enough] = 0
                best = np.unravel_index(gain.argmax(), gain.shape)
                best = best if gain[best] > 1e-6 else None
            if best is None:
                step = -rate * g / (h + penalty)
                odds[at] += step
                below = [node]
                while below:  # its rows go left through nodes without splits
                    value[tree, below[0]] = step
                    below = [2 * below[0] + 1] if 2 * below[0] + 1 < size else []
                continue
            feature[tree, node], cut[tree, node] = best[0], edges[best[1], best[0]]
            left = binned[at, best[0]] <= best[1]
            members[2 * node + 1], members[2 * node + 2] = at[left], at[~left]
    return model

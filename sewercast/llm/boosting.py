"""Gradient-boosted trees on binned columns, scored from flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 4
TREES = 60
BINS = 64
RATE = 0.2
PENALTY = 1.0
MIN_WEIGHT = 2.0


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``."""

    start: float
    column: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # trees x inner nodes; greater values go right
    leaf: np.ndarray  # trees x leaves

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``values``."""
        total = np.full(len(values), self.start)
        rows = np.arange(len(values))
        inner = self.column.shape[1]
        for column, cut, leaf in zip(self.column, self.cut, self.leaf, strict=True):
            node = np.zeros(len(values), int)
            while len(node) and node[0] < inner:  # all rows are at the same depth
                node = 2 * node + 1 + (values[rows, column[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Trees for 0/1 labels under logistic loss, split on histograms of at most ``BINS`` bins a column.

    Without rows, or with one label only, every score is the smoothed share
    of label 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    if len(labels) == 0 or labels.min() == labels.max():
        return Trees(start, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(v, np.linspace(0, 1, BINS)[1:-1])) for v in values.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, values.T, strict=True)])  # value <= cut: left
    total = np.full(len(labels), start)
    columns, edges, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        column, edge = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(labels), int)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            split_at = np.full(width, BINS)
            for j, bins in enumerate(binned):
                place = (node - first) * BINS + bins
                s, w = (np.bincount(place, x, width * BINS).reshape(width, BINS).cumsum(1) for x in (slope, weight))
                s_all, w_all = s[:, -1:], w[:, -1:]
                gain = s ** 2 / (w + PENALTY) + (s_all - s) ** 2 / (w_all - w + PENALTY) - s_all ** 2 / (w_all + PENALTY)
                gain[(w < MIN_WEIGHT) | (w_all - w < MIN_WEIGHT)] = 0
                gain[:, len(cuts[j]):] = 0
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                split_at[better] = at[better]
                column[first:first + width][better] = j
                edge[first:first + width][better] = cuts[j][at[better]]
            here = node - first
            node = 2 * node + 1 + (binned[column[node], np.arange(len(node))] > split_at[here])
        spot = node - inner
        value = RATE * np.bincount(spot, slope, inner + 1) / (np.bincount(spot, weight, inner + 1) + PENALTY)
        total += value[spot]
        columns.append(column)
        edges.append(edge)
        leaves.append(value)
    return Trees(start, np.array(columns), np.array(edges), np.array(leaves))

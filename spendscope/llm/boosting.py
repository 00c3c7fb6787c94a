"""Histogram gradient-boosted trees for two classes, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth; node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    ``feature`` and ``threshold`` hold a row of inner nodes for each tree,
    ``leaf`` a row of leaf values. ``prior`` is the log-odds without any tree.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row, with all rows going down a tree together."""
        total = np.full(len(features), self.prior)
        rows = np.arange(len(features))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(features), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(
    features: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, penalty: float = 1.0
) -> BoostedTrees:
    """Fits trees to the log-loss by Newton steps, splitting at the edges of quantile bins.

    With no rows or only one class, the result has no trees and gives the smoothed
    share of class 1.
    """
    ones = float(labels.sum())
    prior = float(np.log((ones + 1) / (len(labels) - ones + 1)))
    n_inner = 2**depth - 1
    if not 0 < ones < len(labels):
        return BoostedTrees(prior, np.zeros((0, n_inner), np.int64), np.zeros((0, n_inner)), np.zeros((0, n_inner + 1)))
    edges = np.quantile(features, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], features[:, f]) for f in range(features.shape[1])])
    score, chosen, thresholds, leaves = np.full(len(labels), prior), [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, curvature = labels - chance, chance * (1 - chance)
        feature, threshold, place = np.zeros(n_inner, np.int64), np.full(n_inner, np.inf), np.zeros(len(labels), int)
        for level in range(depth):
            width = 2**level
            sums = np.stack(
                [
                    [np.bincount(place * _BINS + own, weight, width * _BINS) for weight in (gradient, curvature)]
                    for own in binned
                ]
            ).reshape(len(binned), 2, width, _BINS)
            left = sums.cumsum(-1)
            whole = left[..., -1:]
            value = lambda part: part[:, 0] ** 2 / (part[:, 1] + penalty)
            gain = (value(left) + value(whole - left) - value(whole))[..., :-1]  # feature, node, edge
            by_node = gain.transpose(1, 0, 2).reshape(width, -1)
            best = by_node.argmax(1)
            split = by_node[np.arange(width), best] > 1e-9
            own, edge = np.divmod(best, _BINS - 1)
            nodes = width - 1 + np.arange(width)
            feature[nodes], threshold[nodes] = own, np.where(split, edges[edge, own], np.inf)
            goes_right = split[place] & (binned[own[place], np.arange(len(labels))] > edge[place])
            place = 2 * place + goes_right
        weight = np.bincount(place, curvature, n_inner + 1) + penalty
        leaf = rate * np.bincount(place, gradient, n_inner + 1) / weight
        score += leaf[place]
        chosen.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return BoostedTrees(prior, np.array(chosen), np.array(thresholds), np.array(leaves))

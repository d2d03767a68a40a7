"""Gradient-boosted binary classifier with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """A flattened tree ensemble. A row goes ``left`` if its ``feature`` is at most ``threshold``.

    Both child pointers of a leaf refer to the leaf itself, so every row can take ``depth`` steps in
    every tree and traversal is vectorized across the batch.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of features."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(rows, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters.

    ``ridge`` is the L2 penalty on leaf weights. A split must reduce loss by more than ``min_gain``.
    """

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 128
    min_leaf_rows: int = 2
    ridge: float = 1.0
    min_gain: float = 0.5

    def fit(
        self, rows: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit an ensemble to 0/1 labels using Newton steps on the logistic loss.

        The probability is non-decreasing in features with a monotonic constraint of 1 and
        non-increasing in those with -1. With no training rows, the model always predicts 0.5.
        """
        builder = _TreeBuilder(self, rows, np.array(constraints))
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, roots = np.full(len(rows), bias), []
        for _ in range(self.n_trees):
            probabilities = _sigmoid(margins)
            roots.append(len(builder.nodes))
            margins += builder.add_tree(
                probabilities - labels, probabilities * (1 - probabilities)
            )
        return Forest(
            *map(np.array, zip(*builder.nodes)), np.array(roots), self.depth, bias
        )


class _TreeBuilder:
    """Grows trees on binned features and appends their nodes to a shared list."""

    def __init__(
        self, settings: BoostingParams, rows: np.ndarray, constraints: np.ndarray
    ) -> None:
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self._settings = settings
        self._rows = rows
        self._directions = constraints
        ranks = [np.searchsorted(np.sort(column), column) for column in rows.T]
        self._bins = np.array(ranks) * settings.n_bins // max(len(rows), 1)

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Grow one tree and return its contribution to each row's margin."""
        self._moments = np.array([gradients, hessians, np.ones_like(gradients)])
        self._steps = np.zeros(len(gradients))
        self._grow(np.arange(len(gradients)), self._settings.depth, -np.inf, np.inf)
        return self._steps

    def _grow(self, row_ids: np.ndarray, depth: int, low: float, high: float) -> int:
        """Add a subtree with leaf weights in ``[low, high]`` and return its root index."""
        node = len(self.nodes)
        weight, loss = self._best_leaf(self._moments[:, row_ids].sum(axis=1), low, high)
        self._steps[row_ids] = leaf_value = weight * self._settings.learning_rate
        self.nodes.append((0, 0.0, node, node, leaf_value))
        if not depth or not (split := self._best_split(row_ids, low, high, loss)):
            return node

        # Enforce monotonicity by dividing the allowed weight range between the two subtrees.
        feature, split_bin, midpoint = split
        bounds = {
            0: [(low, high), (low, high)],
            1: [(low, midpoint), (midpoint, high)],
            -1: [(midpoint, high), (low, midpoint)],
        }[self._directions[feature]]
        left_mask = self._bins[feature, row_ids] <= split_bin
        values = self._rows[row_ids, feature]
        threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
        left = self._grow(row_ids[left_mask], depth - 1, *bounds[0])
        right = self._grow(row_ids[~left_mask], depth - 1, *bounds[1])
        self.nodes[node] = (feature, threshold, left, right, 0.0)
        return node

    def _best_split(
        self, row_ids: np.ndarray, low: float, high: float, parent_loss: float
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and child weight midpoint, or ``None``."""
        settings = self._settings
        bins = self._bins[:, row_ids]
        histograms = [
            [np.bincount(column, moment, settings.n_bins) for column in bins]
            for moment in self._moments[:, row_ids]
        ]
        left_sums = np.cumsum(histograms, axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        left_weight, left_loss = self._best_leaf(left_sums, low, high)
        right_weight, right_loss = self._best_leaf(right_sums, low, high)

        is_valid = np.minimum(left_sums[2], right_sums[2]) >= max(
            settings.min_leaf_rows, 1
        )
        is_valid &= self._directions[:, None] * (right_weight - left_weight) >= 0
        gain = np.where(is_valid, parent_loss - left_loss - right_loss, -np.inf)
        best = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[best] <= settings.min_gain:
            return None
        return int(best[0]), int(best[1]), (left_weight[best] + right_weight[best]) / 2

    def _best_leaf(
        self, sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, ...]:
        """Return the optimal leaf weight within the bounds and the resulting change in loss."""
        gradient = sums[0]
        hessian = sums[1] + self._settings.ridge
        weight = np.clip(-gradient / hessian, low, high)
        return weight, gradient * weight + hessian * weight**2 / 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2

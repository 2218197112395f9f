"""Gradient-boosted classification trees with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. `ridge` is the L2 penalty on leaf values; `min_gain` is a split's minimum log-likelihood gain."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Forest:
    """Node arrays for all trees. A row moves to `left`, or to `left + 1` if its feature exceeds the threshold.

    A leaf has an infinite threshold and is its own left child, so all rows can take the same number of steps.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row. Traversal is vectorised across rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


class _TreeGrower:
    """Grows trees on binned features using Newton steps on the logistic loss."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, config: BoostingConfig
    ):
        self._directions = constraints[:, None]
        self._settings = config
        self._cuts = [_compute_bin_thresholds(column) for column in features.T]
        self._bins = np.array(
            [
                np.searchsorted(thresholds, column)
                for thresholds, column in zip(self._cuts, features.T)
            ]
        )
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def grow(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Append a tree and return its contribution to each row's margin."""
        stats = np.stack((gradients, hessians, np.ones(len(gradients))))
        updates = np.empty(len(gradients))
        pending = [(len(self.nodes), np.arange(len(gradients)), 0, -np.inf, np.inf)]
        self.nodes.append(None)
        while pending:
            node, rows, depth, lower, upper = pending.pop()
            split = (
                self._best_split(rows, stats[:, rows], lower, upper)
                if depth < self._settings.depth
                else None
            )
            if split is None:
                leaf_value = (
                    self._settings.learning_rate
                    * self._leaf(stats[:, rows].sum(axis=1), lower, upper)[0]
                )
                self.nodes[node], updates[rows] = (
                    0,
                    np.inf,
                    node,
                    leaf_value,
                ), leaf_value
                continue
            feature, split_bin, midpoint = split
            left = len(self.nodes)
            constraint = self._directions[feature, 0]
            self.nodes[node] = feature, self._cuts[feature][split_bin], left, 0.0
            self.nodes += None, None
            # A monotonic constraint requires that the leaf value ranges of the two subtrees never cross.
            bounds = (
                ((lower, midpoint), (midpoint, upper))[::constraint]
                if constraint
                else ((lower, upper),) * 2
            )
            is_right = self._bins[feature, rows] > split_bin
            pending += (left, rows[~is_right], depth + 1, *bounds[0]), (
                left + 1,
                rows[is_right],
                depth + 1,
                *bounds[1],
            )
        return updates

    def _leaf(
        self, totals: np.ndarray, lower: float, upper: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within the bounds and the resulting loss reduction."""
        gradient = totals[0]
        hessian = totals[1] + self._settings.ridge
        value = np.clip(-gradient / hessian, lower, upper)
        return value, -value * (gradient + 0.5 * hessian * value)

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, lower: float, upper: float
    ) -> tuple | None:
        bins = self._bins[:, rows]
        left_sums = np.array(
            [[np.bincount(column, stat, _BINS) for column in bins] for stat in stats]
        ).cumsum(axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        (left, left_gain), (right, right_gain) = self._leaf(
            left_sums, lower, upper
        ), self._leaf(right_sums, lower, upper)
        has_min_rows = (
            np.minimum(left_sums[2], right_sums[2]) >= self._settings.min_leaf_rows
        )
        is_valid = has_min_rows & (self._directions * (right - left) >= 0)
        gains = np.where(is_valid, left_gain + right_gain - left_gain[0, -1], -np.inf)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left[best] + right[best]) / 2)
            if gains[best] >= self._settings.min_gain
            else None
        )


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return thresholds midway between adjacent distinct values, at the quantiles and in the widest gaps."""
    values = np.unique(column)
    widest_gaps = np.argsort(np.diff(values), kind="stable")[-(_BINS // 8) :]
    quantiles = np.quantile(
        column, np.linspace(0, 1, _BINS - _BINS // 8 - 1), method="lower"
    )
    indices = np.union1d(
        widest_gaps, np.searchsorted(values, quantiles[quantiles < values[-1]])
    )
    return (values[indices] + values[indices + 1]) / 2


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    config: BoostingConfig,
) -> Forest:
    """Fit a classifier to 0/1 labels, non-decreasing in features with constraint 1 and non-increasing with -1.

    With no training rows, every predicted probability is 0.5.
    """
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    roots, nodes = [0], [(0, np.inf, 0, 0.0)]
    if len(labels) and config.trees:
        grower = _TreeGrower(features, constraints, config)
        margins = np.full(len(labels), prior)
        roots, nodes = [], grower.nodes
        for _ in range(config.trees):
            predicted = _sigmoid(margins)
            roots.append(len(nodes))
            margins += grower.grow(predicted - labels, predicted * (1 - predicted))
    return Forest(
        prior,
        config.depth,
        np.array(roots),
        *(np.array(column) for column in zip(*nodes))
    )

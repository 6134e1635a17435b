"""Gradient-boosted trees with monotonic constraints, and isotonic calibration of their scores.

Models are fitted on the features of a bounded sample. They are stored as a few flat arrays, which
are serialized with each task and support vectorized batch scoring.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cirrolake.llm.words import sorted_distinct

RISING, FREE, FALLING = 1, 0, -1


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel node arrays. A leaf is its own left and right child."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row. Traversal is vectorized across all rows and trees."""
        rows = np.arange(len(features))[:, None]
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            left_mask = features[rows, self.feature[nodes]] <= self.threshold[nodes]
            nodes = np.where(left_mask, self.left[nodes], self.right[nodes])
        return self.bias + self.value[nodes].sum(axis=1)


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for histogram-based Newton boosting with logistic loss."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    ridge: float = 1.0
    least_gain: float = 1.0
    bins: int = 64

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit a model to 0/1 labels with one monotonic constraint per feature.

        Scores are non-decreasing in ``RISING`` features and non-increasing in ``FALLING`` ones.
        With no training rows every margin is 0; with a single class, that class is always predicted.
        """
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        builder = _TreeBuilder(
            self, features, np.array(constraints), np.full(len(labels), bias)
        )
        roots = np.array([builder.add_tree(labels) for _ in range(self.trees)])
        return Forest(bias, self.depth, roots, *map(np.array, zip(*builder.nodes)))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return fewer than ``num_bins`` thresholds, each the midpoint of two adjacent distinct values.

    Half come from quantiles of all values and half from quantiles of the distinct values, so a
    sparse feature keeps its resolution over the non-zero range.
    """
    distinct = sorted_distinct(values)
    if len(distinct) < 2:
        return np.empty(0)
    levels = np.linspace(0, 1, num_bins // 2, endpoint=False)
    quantiles = np.concatenate(
        [np.quantile(sample, levels, method="lower") for sample in (values, distinct)]
    )
    lower_indices = sorted_distinct(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


class _TreeBuilder:
    """Appends trees to a shared node list and updates the training rows' margins."""

    def __init__(
        self,
        config: BoostingConfig,
        features: np.ndarray,
        constraints: np.ndarray,
        margins: np.ndarray,
    ):
        self.settings = config
        self.trends = constraints
        self.margins = margins
        self.cuts = [_compute_bin_edges(column, config.bins) for column in features.T]
        self.bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self.cuts, features.T)]
        )
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self, labels: np.ndarray) -> int:
        probabilities = sigmoid(self.margins)
        derivatives = np.stack(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        return self._add_node(
            np.arange(len(labels)), derivatives, self.settings.depth, -np.inf, np.inf
        )

    def _add_node(
        self,
        rows: np.ndarray,
        derivatives: np.ndarray,
        depth: int,
        low: float,
        high: float,
    ) -> int:
        """Build the subtree for ``rows``, with leaf values bounded by ``low`` and ``high``."""
        split = (
            self._best_split(rows, derivatives, low, high)
            if depth and len(rows) > 1
            else None
        )
        if split is None:
            step = (
                self.settings.learning_rate
                * self._leaf(derivatives[:, rows].sum(axis=1), low, high)[0]
            )
            self.margins[rows] += step
            self.nodes.append((0, 0.0, len(self.nodes), len(self.nodes), step))
            return len(self.nodes) - 1
        feature, split_bin, midpoint = split
        # Bound both subtrees of a constrained split at the midpoint so monotonicity holds at any depth.
        bounds = {
            RISING: [(low, midpoint), (midpoint, high)],
            FALLING: [(midpoint, high), (low, midpoint)],
        }
        left_bounds, right_bounds = bounds.get(self.trends[feature], [(low, high)] * 2)
        left_mask = self.bins[rows, feature] <= split_bin
        left = self._add_node(rows[left_mask], derivatives, depth - 1, *left_bounds)
        right = self._add_node(rows[~left_mask], derivatives, depth - 1, *right_bounds)
        self.nodes.append((feature, self.cuts[feature][split_bin], left, right, 0.0))
        return len(self.nodes) - 1

    def _leaf(
        self, derivative_sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within the bounds and its gain (twice the loss reduction)."""
        neg_gradient = derivative_sums[0]
        hessian = derivative_sums[1] + self.settings.ridge
        value = np.clip(neg_gradient / hessian, low, high)
        return value, value * (2 * neg_gradient - hessian * value)

    def _best_split(
        self, rows: np.ndarray, derivatives: np.ndarray, low: float, high: float
    ) -> tuple[int, int, float] | None:
        num_features = len(self.cuts)
        num_bins = self.settings.bins
        bins = (self.bins[rows] + num_bins * np.arange(num_features)).ravel()
        histograms = [
            np.bincount(bins, np.repeat(d[rows], num_features), num_features * num_bins)
            for d in derivatives
        ]
        left_sums = np.reshape(histograms, (2, num_features, num_bins)).cumsum(axis=2)
        total_sums = left_sums[:, :, -1:]
        left_value, left_gain = self._leaf(left_sums, low, high)
        right_value, right_gain = self._leaf(total_sums - left_sums, low, high)
        gain = left_gain + right_gain - self._leaf(total_sums, low, high)[1]
        gain[(right_value - left_value) * self.trends[:, None] < 0] = 0
        feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, split_bin] <= self.settings.least_gain:
            return None
        return (
            feature,
            split_bin,
            (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
        )


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from margins to observed positive rates."""

    margins: np.ndarray
    shares: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic calibration with the pool adjacent violators algorithm (PAVA).

    The result interpolates between pool centroids. With no rows, every margin maps to 0.
    """
    distinct, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [distinct * counts, np.bincount(inverse, labels), counts]
    ):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    margin_sums, positive_counts, row_counts = np.array(pools or [(0, 0, 1)]).T
    return Calibration(margin_sums / row_counts, positive_counts / row_counts)

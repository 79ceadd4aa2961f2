"""Gradient-boosted trees for two classes, with monotonic constraints, and isotonic calibration of their output.

They are fitted on a bounded sample. The result is a few flat arrays that a task applies to a batch at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_BINS = 128
_SHRINKAGE = 1.0
_MIN_SPLIT_GAIN = 1e-3


@dataclass(frozen=True)
class BoostedTrees:
    """The nodes of all trees. A row moves to ``left``, or to the node after it if it exceeds the threshold.

    A leaf leads to itself and cannot be exceeded, so all rows take ``depth`` steps in all trees together.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return self.bias + self.value[nodes].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(features))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit by Newton steps on the logistic loss, splitting on histograms of each feature.

    ``directions`` has 1 for a feature whose rise may never lower the output, -1 for one whose rise may never
    raise it, and 0 for a free one. Without rows the probability is one half.
    """
    cuts = [_compute_bin_thresholds(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(cut, column) for cut, column in zip(cuts, features.T)]
    )
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds = np.full(len(labels), bias)
    nodes, roots = [], []
    for _ in range(trees):
        predicted = _sigmoid(log_odds)
        residual = labels - predicted
        curvature = predicted * (1 - predicted)
        roots.append(len(nodes))
        nodes.append(None)
        growing = [(roots[-1], np.arange(len(labels)), depth, (-np.inf, np.inf))]
        while growing:
            node, rows, levels, bounds = growing.pop()
            split = (
                _find_best_split(
                    bins[rows], residual[rows], curvature[rows], directions, bounds
                )
                if levels
                else None
            )
            if split is None:
                value = (
                    learning_rate
                    * _compute_leaf_value_and_gain(
                        residual[rows].sum(), curvature[rows].sum(), bounds
                    )[0]
                )
                nodes[node] = (0, np.inf, node, value)
                log_odds[rows] += value
                continue
            feature, cut, left_bounds, right_bounds = split
            right = bins[rows, feature] > cut
            nodes[node] = (feature, cuts[feature][cut], len(nodes), 0.0)
            growing.append((len(nodes), rows[~right], levels - 1, left_bounds))
            growing.append((len(nodes) + 1, rows[right], levels - 1, right_bounds))
            nodes += [None, None]
    return BoostedTrees(*map(np.array, zip(*nodes)), np.array(roots), depth, bias)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A rising curve from raw scores to observed rates, straight between its points and flat beyond them."""

    scores: np.ndarray
    rates: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.rates)


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
    """Pool neighbouring scores until their rates of label 1 rise. Without rows every rate is 0."""
    distinct, index, counts = np.unique(scores, return_inverse=True, return_counts=True)
    pools = []
    for pool in zip(counts, np.bincount(index, labels), distinct * counts):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = tuple(map(sum, zip(pool, pools.pop())))
        pools.append(pool)
    rows, positives, score_sums = np.array(pools or [(1, 0, 0)], float).T
    return IsotonicCalibrator(score_sums / rows, positives / rows)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Thresholds halfway between neighbouring values, spread evenly over the distinct ones."""
    values = np.unique(column)
    between = (values[:-1] + values[1:]) / 2
    return (
        between
        if len(between) < _MAX_BINS
        else between[np.linspace(0, len(between) - 1, _MAX_BINS - 1).astype(int)]
    )


def _compute_leaf_value_and_gain(
    residual, curvature, bounds: tuple[float, float]
) -> tuple:
    """The best leaf value within the bounds, and by how much it lowers the loss."""
    value = np.clip(residual / (curvature + _SHRINKAGE), *bounds)
    return value, value * (residual - value * (curvature + _SHRINKAGE) / 2)


def _find_best_split(
    bins: np.ndarray,
    residual: np.ndarray,
    curvature: np.ndarray,
    directions: Sequence[int],
    bounds: tuple,
) -> tuple | None:
    """The feature and cut that gain most, with the bounds on the leaves left and right of it; None if none gains.

    Under a constrained feature the two sides' bounds meet in one point, so no later split can undo their order.
    """
    width = bins.shape[1]
    cells = (bins + np.arange(width) * _MAX_BINS).ravel()

    def up_to_cut(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(cells, np.repeat(weights, width), width * _MAX_BINS)
            .reshape(width, _MAX_BINS)
            .cumsum(axis=1)
        )

    left_residual = up_to_cut(residual)
    left_curvature = up_to_cut(curvature)
    right_curvature = left_curvature[:, -1:] - left_curvature
    left, left_gain = _compute_leaf_value_and_gain(
        left_residual, left_curvature, bounds
    )
    right, right_gain = _compute_leaf_value_and_gain(
        left_residual[:, -1:] - left_residual, right_curvature, bounds
    )
    allowed = (
        (left_curvature > 0)
        & (right_curvature > 0)
        & (np.array(directions)[:, None] * (right - left) >= 0)
    )
    gain = np.where(
        allowed,
        left_gain
        + right_gain
        - _compute_leaf_value_and_gain(residual.sum(), curvature.sum(), bounds)[1],
        0,
    )
    if gain.max() < _MIN_SPLIT_GAIN:
        return None
    feature = int(gain.max(axis=1).argmax())
    equally_good = np.flatnonzero(gain[feature] == gain.max())
    cut = equally_good[len(equally_good) // 2]
    if not directions[feature]:
        return feature, cut, bounds, bounds
    middle = (left[feature, cut] + right[feature, cut]) / 2
    lower = (bounds[0], middle)
    upper = (middle, bounds[1])
    return (
        (feature, cut, lower, upper)
        if directions[feature] > 0
        else (feature, cut, upper, lower)
    )

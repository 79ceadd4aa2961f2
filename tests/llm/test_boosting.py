"""Tests for boosted trees and isotonic calibration."""

import numpy as np
import pytest

from wardlake.llm.boosting import fit_forest, fit_isotonic


def test_forest_learns_feature_interaction_and_generalizes():
    features = np.random.default_rng(1).random((3_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_forest(features[:2_000], labels[:2_000], [0, 0, 0])
    assert (
        (forest.probability(features[2_000:]) > 0.5) == labels[2_000:]
    ).mean() > 0.97


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_with_non_monotonic_labels(direction):
    rng = np.random.default_rng(2)
    features = rng.random((2_000, 2))
    labels = rng.random(2_000) < 0.5 + 0.25 * np.sin(
        15 * features[:, 0]
    ) + 0.4 * direction * (features.prod(axis=1) - 0.25)
    grid = np.stack(
        np.meshgrid(np.linspace(0, 1, 200), np.linspace(0, 1, 30)), axis=-1
    ).reshape(-1, 2)

    def log_odds_deltas(constraints):
        return direction * np.diff(
            fit_forest(features, labels, constraints).log_odds(grid).reshape(30, 200)
        )

    assert log_odds_deltas([0, 0]).min() < -0.1
    assert (
        log_odds_deltas([direction, 0]).min() > -1e-12
        and log_odds_deltas([direction, 0]).max() > 0.1
    )


def test_vectorized_prediction_matches_tree_traversal():
    features = np.random.default_rng(3).random((300, 2))
    forest = fit_forest(features, features.sum(axis=1) > 1, [1, 0], trees=5)

    def get_leaf_value(node, row):
        while forest.left[node] != node:
            node = forest.left[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    expected = [
        forest.bias + sum(get_leaf_value(root, row) for root in forest.roots)
        for row in features
    ]
    assert forest.log_odds(features) == pytest.approx(expected)


def test_empty_training_set_gives_default_predictions():
    assert fit_forest(np.zeros((0, 2)), np.zeros(0), [0, 0]).probability(
        np.ones((1, 2))
    ) == [0.5]
    assert fit_isotonic(np.zeros(0), np.zeros(0))(np.ones(1)) == [0]


def test_isotonic_calibration_pools_adjacent_violators():
    calibration = fit_isotonic(
        np.array([1.0, 2, 3, 4, 5, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibration.scores.tolist() == [1, 3, 5]
    assert calibration(np.array([0, 3, 4, 9])) == pytest.approx([0, 1 / 3, 2 / 3, 1])

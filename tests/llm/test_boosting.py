import numpy as np
import pytest

from cirrolake.llm.boosting import FALLING, FREE, RISING, BoostingConfig, fit_isotonic


@pytest.fixture(scope="module")
def wavy():
    """Return features and noisy labels that trend with the first two features, but not monotonically."""
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    signal = (
        features[:, 0] - features[:, 1] + 0.4 * np.sin(15 * features[:, :2]).sum(axis=1)
    )
    return features, (signal + 0.2 * rng.standard_normal(3000) > 0).astype(int)


def test_vectorized_margins_match_recursive_tree_traversal(wavy):
    forest = BoostingConfig().fit(*wavy, [FREE] * 3)

    def traverse(row, node):
        if forest.left[node] == node:
            return forest.value[node]
        goes_left = row[forest.feature[node]] <= forest.threshold[node]
        return traverse(row, forest.left[node] if goes_left else forest.right[node])

    rows = wavy[0][:50]
    expected = [
        forest.bias + sum(traverse(row, root) for root in forest.roots) for row in rows
    ]
    assert forest.margins(rows) == pytest.approx(expected)


def test_learned_feature_interaction_generalizes_to_held_out_rows():
    features = np.random.default_rng(2).random((4000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = BoostingConfig().fit(
        features[:3000], labels[:3000].astype(int), [FREE] * 3
    )
    assert np.mean((forest.margins(features[3000:]) > 0) == labels[3000:]) > 0.96


@pytest.mark.parametrize(
    ("trends", "is_monotonic"), [([RISING, FALLING, FREE], True), ([FREE] * 3, False)]
)
def test_monotonic_constraints_hold_on_non_monotonic_data(wavy, trends, is_monotonic):
    forest = BoostingConfig(depth=5).fit(*wavy, trends)
    grid = np.stack(np.meshgrid(*[np.linspace(0, 1, 25)] * 3, indexing="ij"), axis=-1)
    margins = forest.margins(grid.reshape(-1, 3)).reshape(25, 25, 25)
    assert (np.diff(margins, axis=0).min() > -1e-12) == is_monotonic
    assert (np.diff(margins, axis=1).max() < 1e-12) == is_monotonic


@pytest.mark.parametrize(("labels", "sign"), [([], 0), ([1, 1, 1], 1), ([0], -1)])
def test_empty_or_single_class_training_data_gives_constant_prediction(labels, sign):
    forest = BoostingConfig().fit(
        np.arange(len(labels), dtype=float)[:, None], np.array(labels), [FREE]
    )
    assert set(np.sign(forest.margins(np.array([[-5.0], [5.0]])))) == {sign}


def test_calibration_pools_violators_and_ties():
    calibration = fit_isotonic(
        np.array([1.0, 2, 3, 4, 5, 5]), np.array([0, 1, 0, 0, 1, 0])
    )
    assert calibration(np.array([0.0, 3, 4, 9])) == pytest.approx(
        [0, 1 / 3, 5 / 12, 1 / 2]
    )


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(3)
    margins = rng.random(50_000)
    calibration = fit_isotonic(margins, rng.random(50_000) < margins**3)
    test_margins = np.linspace(0.05, 0.95, 19)
    assert calibration(test_margins) == pytest.approx(test_margins**3, abs=0.04)

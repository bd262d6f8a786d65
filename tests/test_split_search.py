"""Tests that the split search stays exact while skipping redundant work. No Spark session is required."""

import numpy as np
import pytest

from panelcast.models import trees
from panelcast.models.estimators import BoostedTrees, RandomForest
from panelcast.models.splits import Predictors
from tests import brute_force


def make_calendar_sample(seed: int, n_days: int = 120) -> tuple[np.ndarray, np.ndarray]:
    """Generate (x, y) with four features: continuous, heavily tied, weekday and month (ten days per month)."""
    rng = np.random.default_rng(seed)
    day = np.arange(n_days)
    x = np.column_stack(
        [
            rng.normal(size=n_days),
            rng.integers(20, size=n_days),
            day % 7,
            day // 10 % 12,
        ]
    )
    return x, x[:, 0] + (x[:, 1] > 8) + 2 * (x[:, 2] > 4) + np.sin(
        x[:, 3]
    ) + rng.normal(0, 0.3, n_days)


def test_weekday_and_month_are_not_presorted():
    predictors = Predictors([make_calendar_sample(seed)[0] for seed in range(3)])
    assert sorted(predictors.coarse) == [2, 3]
    assert predictors.order.shape == (2, 360)


@pytest.mark.parametrize("l2", [0.0, 1.0])
def test_splits_on_tied_and_calendar_features_match_brute_force(l2):
    samples = [make_calendar_sample(seed) for seed in range(4)]
    for (x, y), model in zip(
        samples, BoostedTrees(6, 3, 0.3, l2).fit_each(samples), strict=True
    ):
        expected = np.full(len(y), y.mean())
        for _ in range(6):
            expected += 0.3 * brute_force.tree_predictions(x, y - expected, x, 3, l2)
        assert set(model.feature) == {trees.LEAF, 0, 1, 2, 3}
        np.testing.assert_allclose(model.predict(x), expected, atol=1e-9)


def test_low_cardinality_threshold_is_midpoint_of_node_values():
    x = np.array([[0.0, 1], [0, 5]])
    other_x = np.array([[0.0, 2], [0, 3]])
    models = BoostedTrees(n_trees=1).fit_each(
        [(x, np.arange(2.0)), (other_x, np.arange(2.0))]
    )
    assert [model.threshold[0] for model in models] == [3.0, 2.5]


def test_non_finite_series_does_not_affect_other_series_in_batch():
    (x, y), estimator = make_calendar_sample(1), BoostedTrees(n_trees=10)
    [standalone_model], (nan_model, batched_model) = estimator.fit_each(
        [(x, y)]
    ), estimator.fit_each([(x, y * np.nan), (x, y)])
    assert np.isnan(nan_model.predict(x)).all()
    assert all(map(np.array_equal, standalone_model, batched_model))


def test_forest_split_search_deduplicates_bootstrap_rows(monkeypatch):
    original_search = trees.best_weighted_cuts
    recorded_sizes = []

    def search_spy(columns, with_ties, order, amounts, node_sizes, *args):
        recorded_sizes.append(node_sizes)
        return original_search(columns, with_ties, order, amounts, node_sizes, *args)

    monkeypatch.setattr(trees, "best_weighted_cuts", search_spy)
    [forest] = RandomForest(n_trees=10).fit_each([make_calendar_sample(2)])
    bootstrap_indices = np.random.default_rng(42).integers(120, size=(10, 120))
    assert recorded_sizes[0].tolist() == [
        len(set(indices)) for indices in bootstrap_indices
    ]
    assert np.concatenate(recorded_sizes).min() == 2
    assert (forest.cover[forest.roots] == 120).all()


def test_batched_forests_share_search_passes_and_match_standalone_fits(monkeypatch):
    samples = [
        make_calendar_sample(seed, n_days)
        for seed, n_days in enumerate([700, 1, 300, 40])
    ]
    estimator = RandomForest(n_trees=30, max_depth=6)
    original_search = trees.best_weighted_cuts
    node_counts = []
    standalone_forests = [estimator.fit_each([sample])[0] for sample in samples]

    def search_spy(counts, with_ties, order, units, node_sizes, *args):
        node_counts.append(len(node_sizes))
        return original_search(counts, with_ties, order, units, node_sizes, *args)

    monkeypatch.setattr(trees, "best_weighted_cuts", search_spy)
    for forest, expected in zip(
        estimator.fit_each(samples), standalone_forests, strict=True
    ):
        assert all(map(np.array_equal, forest, expected))
    assert node_counts[0] == 11 + 30 + 27 + 30
    assert len(node_counts) == 3 * 6


@pytest.mark.parametrize("n_days", [120, 2047, 2048, 5000])
def test_bootstrapped_tree_matches_brute_force_at_any_total_weight(n_days):
    x, y = make_calendar_sample(3, n_days)
    x = x.round(1)
    bootstrap_indices = np.random.default_rng(42).integers(n_days, size=n_days)
    [tree] = RandomForest(n_trees=1, max_depth=3).fit_each([(x, y)])
    expected = brute_force.tree_predictions(
        x[bootstrap_indices], y[bootstrap_indices], x[bootstrap_indices], 3
    )
    np.testing.assert_allclose(tree.predict(x[bootstrap_indices]), expected, atol=1e-9)


def test_fits_forests_with_different_feature_counts_in_one_call():
    (x, y), estimator = make_calendar_sample(4), RandomForest(n_trees=3)
    samples = [(x, y), (x[:, :2], y), (x[:50], y[:50])]
    for forest, sample in zip(estimator.fit_each(samples), samples, strict=True):
        assert all(map(np.array_equal, forest, estimator.fit_each([sample])[0]))

"""Tests that Shapley values from lookup tables match direct computation per leaf and row."""

import numpy as np
import pytest

from panelcast.models import attribution
from panelcast.models.attribution import shapley_values, tabulated_shapley_values
from panelcast.models.estimators import RandomForest
from panelcast.models.trees import LEAF, Trees
from panelcast.operators import backtest
from panelcast.operators.histories import History


def test_backtest_computes_shapley_values_without_per_row_quadrature(monkeypatch):
    x = np.random.default_rng(0).normal(size=(200, 7))
    y = np.sin(x).sum(axis=1)
    estimator = RandomForest(n_trees=5)
    [forest] = estimator.fit_each([(x[:161], y[:161])])
    expected = np.abs(shapley_values(forest, x[161:])[0]).mean(axis=0)

    monkeypatch.delattr(attribution, "_quadrature_terms")
    [result] = backtest._forecast_tabular(estimator, 0, True, [History(y, x, 160)])
    np.testing.assert_allclose(result["mean_abs_shap"], expected, rtol=1e-12)


@pytest.mark.parametrize(
    ("n_rows", "n_features"), [(0, 3), (1, 1), (40, 7), (40, 12), (1100, 4)]
)
def test_lookup_tables_support_any_row_and_feature_count(
    monkeypatch, n_rows, n_features
):
    monkeypatch.setattr(attribution, "_LEAVES_PER_GROUP", 50)
    rng = np.random.default_rng(n_features)
    x = rng.integers(6, size=(400, n_features)).astype(float)
    [forest] = RandomForest(n_trees=3).fit_each(
        [(x, x.sum(axis=1) + rng.normal(size=len(x)))]
    )
    x_eval = rng.integers(12, size=(n_rows, n_features)) / 2
    (values, base_value), (expected, expected_base_value) = tabulated_shapley_values(
        forest, x_eval
    ), shapley_values(forest, x_eval)
    np.testing.assert_allclose(values, expected, rtol=0, atol=1e-11, strict=True)
    assert base_value == expected_base_value


def test_lookup_tables_handle_single_node_tree_and_unreachable_leaf():
    fields = (
        [0, LEAF, 0, LEAF, LEAF, LEAF],
        [2.0, 0, 1, 0, 0, 0],
        [1, 1, 3, 3, 4, 0],
        [2, 1, 4, 3, 4, 0],
    )
    trees = Trees(
        *map(np.array, (*fields, [5, 0, 12.5, 10, 20, 7], [10, 6, 4, 3, 1, 10], [5, 1]))
    )
    values, base_value = tabulated_shapley_values(
        trees, np.array([[0.5, 0], [1.5, 1], [2.5, 2]])
    )
    assert base_value == pytest.approx(6)
    np.testing.assert_allclose(values, [[-2.5, 0], [-2.5, 0], [7.5, 0]])


def test_leaves_are_batched_by_feature_count(monkeypatch):
    x = np.random.default_rng(1).normal(size=(200, 7))
    original_lookup = attribution._looked_up
    feature_counts = []
    [forest] = RandomForest(n_trees=10).fit_each([(x, np.sin(x).sum(axis=1))])

    def lookup_spy(is_above, used_features, *args):
        feature_counts.append(len(used_features))
        return original_lookup(is_above, used_features, *args)

    monkeypatch.setattr(attribution, "_looked_up", lookup_spy)
    np.testing.assert_allclose(
        tabulated_shapley_values(forest, x)[0],
        shapley_values(forest, x)[0],
        rtol=0,
        atol=1e-12,
    )
    assert 0 < len(feature_counts) == len(set(feature_counts)) <= 7

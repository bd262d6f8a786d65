"""Tests for per-series models against brute-force reference implementations. Spark is not required."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.models.arima import ORDERS, ArimaFit, predict_differences, fit_orders
from panelcast.models.attribution import (
    impurity_importance,
    shapley_values,
    tabulated_shapley_values,
)
from panelcast.models.estimators import BoostedTrees, RandomForest, Ridge
from panelcast.models.packing import pack_trees, unpack_trees
from panelcast.models.trees import LEAF, Trees
from panelcast.models.unit_root import dickey_fuller
from tests import brute_force
from tests.support import make_seasonal_series


def sample(seed: int, n_rows: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Generate regression data with one continuous, one low-cardinality and one constant feature."""
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.normal(size=n_rows), rng.integers(4, size=n_rows), np.ones(n_rows)]
    )
    return x, np.sin(2 * x[:, 0]) + x[:, 1] + rng.normal(0, 0.3, n_rows)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    n_rows=st.integers(1, 40),
    depth=st.integers(0, 4),
    l2=st.sampled_from([0.0, 1.0]),
)
def test_boosting_matches_brute_force(seed, n_rows, depth, l2):
    x, y = sample(seed, n_rows)
    x_eval = np.vstack([x, sample(seed + 1)[0]])
    expected = np.full(len(x_eval), y.mean())
    for _ in range(4):
        expected += 0.3 * brute_force.tree_predictions(
            x, y - expected[:n_rows], x_eval, depth, l2
        )

    [model] = BoostedTrees(
        n_trees=4, max_depth=depth, learning_rate=0.3, l2=l2
    ).fit_each([(x, y)])
    np.testing.assert_allclose(model.predict(x_eval), expected, atol=1e-9)


def test_forest_matches_brute_force_on_same_bootstrap_samples():
    x, y = sample(3, 60)
    x, x_eval = x[:, :1], sample(4)[0][:, :1]
    bootstrap_indices = np.random.default_rng(42).integers(len(y), size=(10, len(y)))
    expected = np.mean(
        [
            brute_force.tree_predictions(x[idx], y[idx], x_eval, 6)
            for idx in bootstrap_indices
        ],
        axis=0,
    )
    [forest] = RandomForest(n_trees=10, max_depth=6).fit_each([(x, y)])
    np.testing.assert_allclose(forest.predict(x_eval), expected, atol=1e-9)


def test_forest_considers_all_features_and_breaks_ties_evenly():
    x, y = sample(5, 200)
    [stumps] = RandomForest(max_depth=1).fit_each([(x[:, [0, 1, 1, 2]], 10 * x[:, 1])])
    importance = impurity_importance(stumps, 4)
    assert importance[0] == importance[3] == 0
    assert 0.3 < importance[1] < 0.7


@pytest.mark.parametrize(
    "estimator",
    [RandomForest(n_trees=20), BoostedTrees(n_trees=20), BoostedTrees(20, l2=1.0)],
)
def test_fit_is_independent_of_other_series_in_batch(estimator):
    x, y = sample(1)
    others = [(sample(2, 7)[0], 1e12 * sample(2, 7)[1]), (x, np.full(len(y), 0.1))]
    [unbatched], (_, batched, constant) = estimator.fit_each(
        [(x, y)]
    ), estimator.fit_each([others[0], (x, y), others[1]])
    assert np.array_equal(unbatched.predict(x), batched.predict(x))
    assert (constant.predict(x) == 0.1).all() and (constant.feature == LEAF).all()


def test_split_threshold_separates_adjacent_floats():
    x = np.array([[np.nextafter(1.0, 0)], [1.0]])
    y = np.array([0.0, 1.0])
    [model] = BoostedTrees(n_trees=1, learning_rate=1.0).fit_each([(x, y)])
    assert model.predict(x).tolist() == [0.0, 1.0]


@pytest.mark.parametrize(
    "estimator",
    [RandomForest(n_trees=20), BoostedTrees(20, l2=1.0), RandomForest(1, 0)],
)
@pytest.mark.parametrize("scale", [0.0, 1e-200, -1.0, 1e100])
def test_pack_trees_round_trip_is_bit_exact(estimator, scale):
    x, y = sample(7, 300)
    [model] = estimator.fit_each([(x, scale * y)])
    assert [field.tobytes() for field in unpack_trees(pack_trees(model))] == [
        field.tobytes() for field in model
    ]


def test_ridge_solves_normal_equations():
    x, y = sample(6)
    design = np.column_stack([np.ones(len(y)), x])
    coefficients = np.linalg.solve(
        design.T @ design + np.diag([0, 1, 1, 1]), design.T @ y
    )
    np.testing.assert_allclose(Ridge().fit(x, y).predict(x), design @ coefficients)


def test_tree_attributions_match_hand_computed_values():
    fields = (
        [0, LEAF, 1, LEAF, LEAF],
        [0.5, 0, 0.5, 0, 0],
        [1, 1, 3, 3, 4],
        [2, 1, 4, 3, 4],
    )
    tree = Trees(*map(np.array, (*fields, [5, 0, 12.5, 10, 20], [10, 6, 4, 3, 1], [5])))
    values, base_value = shapley_values(tree, np.ones((1, 3)))
    assert base_value == pytest.approx(5) and values[0].tolist() == [
        pytest.approx(9.75),
        pytest.approx(5.25),
        0,
    ]
    np.testing.assert_allclose(impurity_importance(tree, 3), [5 / 6, 1 / 6, 0])


@pytest.mark.parametrize(
    "estimator", [RandomForest(n_trees=10), BoostedTrees(n_trees=10)]
)
def test_shapley_values_sum_to_prediction(estimator):
    x = np.random.default_rng(0).normal(size=(300, 9))
    [model] = estimator.fit_each([(x, np.sin(x).sum(axis=1))])
    values, base_value = shapley_values(model, -x)
    np.testing.assert_allclose(
        base_value + values.sum(axis=1), model.predict(-x), atol=1e-11
    )


def simulate_arima(ar: list[float], ma: list[float], n: int, seed: int) -> np.ndarray:
    innovations = np.random.default_rng(seed).normal(size=n)
    return np.cumsum(
        np.linalg.cholesky(brute_force.arma_covariance(ar, ma, n)) @ innovations
    )


def is_stable(coefficients: np.ndarray) -> bool:
    return bool((np.abs(np.roots([1, *coefficients])) < 1).all())


EDGE_CASE_SERIES = {
    "weekly": make_seasonal_series(150, seed=1),
    "white noise": np.random.default_rng(2).normal(size=100),
    "random walk": simulate_arima([], [], 100, seed=3),
    "one spike": np.where(np.arange(80) == 40, 1e6, 0.0),
    "long interpolated gap": np.concatenate(
        [
            make_seasonal_series(30, 4),
            np.linspace(9, 30, 150),
            3 * make_seasonal_series(20, 5),
        ]
    ),
    "tiny values": 1e-12 * make_seasonal_series(90, seed=6),
}


@pytest.mark.parametrize("name", EDGE_CASE_SERIES)
def test_arima_reaches_local_maximum_of_exact_likelihood(name):
    diffs = np.diff(EDGE_CASE_SERIES[name])
    fits = fit_orders(EDGE_CASE_SERIES[name])
    rng = np.random.default_rng(0)
    assert tuple(fits) == ORDERS
    for (p, q), fit in fits.items():
        assert is_stable(-fit.ar) and is_stable(fit.ma)
        assert fit.log_likelihood == pytest.approx(
            brute_force.arma_log_likelihood(diffs, fit.ar, fit.ma), abs=1e-5
        )
        assert (
            fit.log_likelihood >= brute_force.arma_log_likelihood(diffs, [], []) - 1e-9
        )
        assert (
            fits[1, 1].log_likelihood - 1e-9
            <= fit.log_likelihood
            <= fits[2, 2].log_likelihood + 1e-9
        )
        for _ in range(30):
            ar = fit.ar + rng.normal(0, 0.003, p)
            ma = fit.ma + rng.normal(0, 0.003, q)
            if is_stable(-ar) and is_stable(ma):
                assert (
                    brute_force.arma_log_likelihood(diffs, ar, ma)
                    < fit.log_likelihood + 0.01
                )


def test_arima_recovers_known_coefficients():
    fit = fit_orders(simulate_arima([0.6, -0.3], [0.4], 2000, seed=1))[2, 1]
    np.testing.assert_allclose([*fit.ar, *fit.ma], [0.6, -0.3, 0.4], atol=0.08)


@pytest.mark.parametrize(
    ("ar", "ma"), [([0.5], [-0.999]), ([0.9, -0.5], [0.3]), ([0.2, 0.3], [-1.5, 0.55])]
)
def test_arima_forecasts_are_conditional_expectations(ar, ma):
    diffs = np.diff(make_seasonal_series(40, seed=1))
    one_step_forecasts = [
        brute_force.arma_expectation(diffs[:n], ar, ma, 1)[0] for n in range(len(diffs))
    ]
    expected = [*one_step_forecasts, *brute_force.arma_expectation(diffs, ar, ma, 10)]
    fit = ArimaFit(np.array(ar), np.array(ma), log_likelihood=0.0)
    np.testing.assert_allclose(predict_differences(fit, diffs, 10), expected, atol=1e-9)


def test_arima_returns_no_fits_for_constant_series():
    assert fit_orders(np.full(100, 0.1)) == {}


@pytest.mark.parametrize(
    "name", ["weekly", "white noise", "random walk", "long interpolated gap"]
)
def test_dickey_fuller_matches_brute_force(name):
    assert dickey_fuller(EDGE_CASE_SERIES[name]) == pytest.approx(
        brute_force.dickey_fuller(EDGE_CASE_SERIES[name])
    )


@pytest.mark.parametrize(
    "levels",
    [
        np.full(90, 0.1),
        np.linspace(1, 2, 90),
        0.9 ** np.arange(90),
        np.arange(90) % 7,
        [1, 2],
    ],
)
def test_dickey_fuller_returns_none_for_degenerate_series(levels):
    assert dickey_fuller(np.asarray(levels, dtype=float)) is None


def test_arima_reports_non_convergence_at_max_iterations(monkeypatch):
    levels = simulate_arima([0.6, -0.3], [0.4], 300, seed=1)
    assert all(fit.has_converged for fit in fit_orders(levels).values())
    monkeypatch.setattr("panelcast.models.arima._MAX_ITERATIONS", 1)
    with pytest.warns(UserWarning, match="still improving"):
        assert not fit_orders(levels)[1, 1].has_converged


@pytest.mark.parametrize("n_rows", [129, 255, 256, 700])
def test_tabulated_shapley_values_match_direct_computation(n_rows):
    rng = np.random.default_rng(n_rows)
    x = rng.integers(6, size=(n_rows, 7)).astype(float)
    [forest] = RandomForest(n_trees=3).fit_each(
        [(x, x[:, 0] * x[:, 3] + rng.normal(size=n_rows))]
    )
    # Use multiples of 0.5 so that some values fall exactly on split thresholds.
    x_eval = rng.integers(12, size=x.shape) / 2
    np.testing.assert_allclose(
        tabulated_shapley_values(forest, x_eval)[0],
        shapley_values(forest, x_eval)[0],
        atol=1e-11,
    )

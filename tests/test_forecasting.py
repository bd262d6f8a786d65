"""Test grouped model fits against a brute-force reference where one exists, and by holdout accuracy otherwise."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from panelcast import ForecastConfig, PanelSpec
from panelcast.jobs import model_store
from panelcast.models.estimators import BoostedTrees, RandomForest
from panelcast.operators import backtest, studies
from panelcast.operators.histories import pack_histories
from panelcast.operators.model_search import search_hyperparameters
from panelcast.operators.pooled import pooled_forecast, build_pooled_forest
from panelcast.operators.series import daily_series
from panelcast.plans import forecasting
from tests import brute_force
from tests.support import (
    assert_same_rows,
    day,
    get_part_file_mtimes,
    make_panel_df,
    make_seasonal_series,
    make_series_rows,
    collect_tuples,
)

TREE_QUERIES = {
    "RandomForest": forecasting.random_forest_forecast,
    "GradientBoosting": forecasting.gradient_boosting_forecast,
    "RegularizedBoosting": forecasting.regularized_boosting_forecast,
}
SMALL_MODELS = {
    "forest": RandomForest(n_trees=10),
    "boosting": BoostedTrees(n_trees=10),
}


@pytest.fixture(scope="module")
def sample_series(sample_dir):
    return brute_force.daily_series(sample_dir)


@pytest.fixture(scope="module")
def tree_forecasts(spark, sample_dir):
    return {
        name: query(spark, sample_dir).toPandas().sort_values("obs_date")
        for name, query in TREE_QUERIES.items()
    }


def assert_beats_naive_on_holdout(
    forecasts: pd.DataFrame, series: dict, group_cols
) -> None:
    groups = dict(list(forecasts.sort_values("obs_date").groupby(group_cols)))
    naive_error = 0.0
    assert groups.keys() == series.keys()
    for key, values in series.items():
        holdout = values.iloc[brute_force.split_no(values) + 1 :]
        assert list(groups[key].obs_date) == list(holdout.index.date)
        np.testing.assert_allclose(groups[key].actual, holdout, atol=1e-12)
        naive_error += values.diff()[holdout.index].abs().sum()
    assert (forecasts.actual - forecasts.prediction).abs().sum(
        skipna=False
    ) < naive_error


@pytest.mark.parametrize("model", TREE_QUERIES)
def test_tree_models_beat_naive_baseline(tree_forecasts, sample_series, model):
    assert_beats_naive_on_holdout(tree_forecasts[model], sample_series, "country")


def test_sector_forecasts_beat_naive_baseline(spark, sample_dir):
    group_cols = ["country", "sector"]
    forecasts = forecasting.sector_level_forecast(spark, sample_dir).toPandas()
    assert_beats_naive_on_holdout(
        forecasts, brute_force.daily_series(sample_dir, group_cols), group_cols
    )


def test_forest_predictions_stay_within_training_range(tree_forecasts, sample_series):
    for country, rows in tree_forecasts["RandomForest"].groupby("country"):
        train = sample_series[country].iloc[
            30 : brute_force.split_no(sample_series[country]) + 1
        ]
        assert rows.prediction.between(train.min(), train.max()).all()


def test_backtest_scores_match_individual_forecasts(
    spark, sample_dir, tree_forecasts, sample_series
):
    expected = []
    for country, series in sample_series.items():
        country_forecasts = {
            name: rows[rows.country == country] for name, rows in tree_forecasts.items()
        }
        scores = {
            name: brute_force.metrics(rows.actual, rows.prediction)
            for name, rows in country_forecasts.items()
        }
        best, n_train = (
            max(scores, key=lambda name: round(scores[name][0], 4)),
            brute_force.split_no(series) - 29,
        )
        expected += [
            (
                country,
                name,
                n_train,
                len(country_forecasts[name]),
                *scores[name],
                name == best,
            )
            for name in scores
        ]
    assert_same_rows(
        collect_tuples(forecasting.holdout_backtest(spark, sample_dir)), expected
    )


def test_model_comparison_on_short_constant_and_linear_series(spark, awkward_dir):
    scores = (
        forecasting.model_comparison(spark, awkward_dir)
        .toPandas()
        .set_index(["country", "model_name"])
    )
    assert (
        set(scores.index.unique("country"))
        == brute_force.daily_series(awkward_dir).keys()
    )
    assert (scores.is_best.groupby("country").sum() == 1).all() and scores.r2.equals(
        scores.r2.round(4)
    )
    assert scores.n_test["Ninety"].to_dict() == {
        "ARIMA": 18,
        "RandomForest": 17,
        "GradientBoosting": 17,
    }
    assert (scores.r2["Flat"] == 1).all() and scores.is_best["Flat", "ARIMA"]
    assert scores.rmse["Two points", "ARIMA"] < 0.01


def test_ridge_backtest_matches_closed_form_solution(spark, awkward_dir):
    expected = []
    for country, series in brute_force.daily_series(awkward_dir).items():
        test_start = brute_force.split_no(series) + 1
        train, test = np.split(
            np.insert(brute_force.predictor_rows(series, 30), 0, 1, axis=1),
            [test_start - 30],
        )
        coefs = np.linalg.solve(
            train.T @ train + np.diag([0] + [1] * 7),
            train.T @ series.values[30:test_start],
        )
        holdout_rows = zip(
            series.index.date[test_start:], series.values[test_start:], test @ coefs
        )
        expected += [(country, "Ridge", *row) for row in holdout_rows]
    assert_same_rows(
        collect_tuples(forecasting.custom_estimator_backtest(spark, awkward_dir)),
        expected,
        tolerance=1e-7,
    )


def test_stationarity_matches_reference_dickey_fuller(spark, sample_dir, sample_series):
    rows = forecasting.stationarity_test(spark, sample_dir).collect()
    assert {row.country for row in rows} == sample_series.keys()
    for row in rows:
        values = sample_series[row.country].values
        if np.ptp(values) == 0:
            assert row[1:] == (None,) * 4
        else:
            assert (row.used_lag, row.adf_stat) == pytest.approx(
                brute_force.dickey_fuller(values)
            )
            # -2.862 is the standard ADF critical value at the 5% significance level.
            assert row.is_stationary == (row.p_value < 0.05) == (row.adf_stat < -2.862)


def test_arima_queries_are_consistent_and_match_dense_reference(spark, tiny_dir):
    fits = (
        forecasting.arima_order_selection(spark, tiny_dir)
        .toPandas()
        .set_index("country")
    )
    forecasts = (
        forecasting.arima_forecast(spark, tiny_dir)
        .toPandas()
        .sort_values("horizon")
        .set_index("country")
    )
    errors = (
        forecasting.arima_one_step_backtest(spark, tiny_dir)
        .toPandas()
        .set_index("country")
    )
    for country, series in brute_force.daily_series(tiny_dir).items():
        y, split, country_fits, rows = (
            series.values,
            brute_force.split_no(series),
            fits.loc[country],
            forecasts.loc[country],
        )
        assert len(country_fits) == 4 and (country_fits.n_train == split).all()
        assert (
            list(rows.obs_date) == list(series.index.date[split:])
            and rows.horizon.iloc[0] == 1
        )
        if np.ptp(y[:split]) == 0:
            assert (
                not country_fits.is_selected.any()
                and rows.p.isna().all()
                and (rows.prediction == y[0]).all()
            )
            continue
        [best] = country_fits[country_fits.is_selected].itertuples()
        assert (
            best.aic
            == country_fits.aic.min()
            == pytest.approx(-2 * best.log_likelihood + 2 * (best.p + best.q + 1))
        )
        assert set(zip(rows.p, rows.q)) == {(best.p, best.q)}
        multi_step_forecast = (
            y[split - 1]
            + brute_force.arma_expectation(
                np.diff(y[:split]), best.ar, best.ma, len(rows)
            ).cumsum()
        )
        np.testing.assert_allclose(rows.prediction, multi_step_forecast, rtol=1e-7)
        cholesky_factor = np.linalg.cholesky(
            brute_force.arma_covariance(best.ar, best.ma, len(y) - 1)
        )
        innovations = cholesky_factor.diagonal() * np.linalg.solve(
            cholesky_factor, np.diff(y)
        )
        expected = [
            np.sqrt(np.mean(e**2))
            for e in (
                np.diff(y)[split:],
                (y[split:] - multi_step_forecast)[1:],
                innovations[split:],
            )
        ]
        np.testing.assert_allclose(
            errors.loc[country, "naive_rmse":"arima_one_step_rmse"], expected, rtol=1e-6
        )


def test_one_step_arima_beats_multi_step_forecast(spark, sample_dir, tree_forecasts):
    errors = (
        forecasting.arima_one_step_backtest(spark, sample_dir)
        .toPandas()
        .set_index("country")
    )
    assert errors.arima_one_step_rmse.sum() < errors.arima_blind_rmse.sum()
    for country, rows in tree_forecasts["RandomForest"].groupby("country"):
        assert errors.forest_rmse[country] == pytest.approx(
            brute_force.metrics(rows.actual, rows.prediction)[1]
        )


def test_rolling_origin_folds_cover_last_30_percent(spark, sample_dir, sample_series):
    folds = forecasting.rolling_origin_backtest(spark, sample_dir).collect()
    assert len(folds) == 3 * len(sample_series)
    for fold in folds:
        series = sample_series[fold.country]
        start, end = ((tenths + fold.fold_no) * len(series) // 10 for tenths in (6, 7))
        assert (fold.test_start, fold.n_train, fold.n_test) == (
            series.index[start].date(),
            start - 30,
            end - start,
        )
        assert fold.naive_mae == pytest.approx(
            series.diff().iloc[start:end].abs().mean()
        )
    assert sum(fold.mae for fold in folds) < sum(fold.naive_mae for fold in folds)


def test_forest_drivers_detect_weekly_seasonality(spark, awkward_dir):
    drivers = (
        forecasting.forest_drivers(spark, awkward_dir)
        .toPandas()
        .sort_values("shap_rank")
        .set_index("country")
    )
    assert set(drivers.index) == brute_force.daily_series(awkward_dir).keys()
    weekly = drivers.loc["Ninety"]
    constant = drivers.loc["Flat"]
    assert set(weekly.feature[:2]) == {
        "lag_7",
        "day_of_week",
    } and weekly.importance.sum() == pytest.approx(1)
    assert weekly.mean_abs_shap.is_monotonic_decreasing and (weekly.n_test == 17).all()
    assert (
        list(constant.feature) == brute_force.FEATURES
        and not constant.importance.any()
        and not constant.mean_abs_shap.any()
    )


def test_tradeoff_recommends_cheapest_accurate_model(spark, sample_dir, sample_series):
    models = (
        forecasting.accuracy_cost_tradeoff(spark, sample_dir)
        .toPandas()
        .set_index("model_name")
    )
    assert (
        set(models.index) == {"ARIMA", *TREE_QUERIES}
        and (models.n_series == len(sample_series)).all()
    )
    assert (models.mean_fit_seconds > 0).all() and models.interpretability_rank[
        "ARIMA"
    ] == 1
    accurate = models[models.error_vs_naive <= 1.05 * models.error_vs_naive.min()]
    cheapest = (
        accurate.mean_parameters
        * accurate.mean_fit_seconds
        * accurate.steps_per_forecast
    ).idxmin()
    assert list(models.index[models.is_recommended]) == [cheapest]


@pytest.mark.parametrize(("steps", "winner"), [(10.0, "quick"), (30.0, "legible")])
def test_interpretability_can_change_recommendation(spark, steps, winner):
    rows = [
        ("quick", 0, 0.5, 1.0, 9.0, steps),
        ("legible", 0, 0.52, 2.0, 9.0, 10.0),
        ("crude", 0, 0.9, 0.1, 3.0, 2.0),
    ]
    columns = [
        "model_name",
        "n_failed",
        "error_vs_naive",
        "mean_fit_seconds",
        "mean_parameters",
        "steps_per_forecast",
    ]
    recommendations = studies.recommend_model(
        spark.createDataFrame(rows, columns), slack=0.05
    )
    assert collect_tuples(
        recommendations.where("is_recommended").select("model_name")
    ) == [(winner,)]


def test_hyperparameter_search_selects_by_validation_rmse_and_beats_naive_baseline(
    spark, tiny_dir
):
    results = forecasting.model_settings_search(spark, tiny_dir).toPandas()
    series = brute_force.daily_series(tiny_dir)
    assert set(results.country) == series.keys()
    for country, rows in results.groupby("country"):
        y = series[country].values
        rows = rows.sort_values(["lag_days", "max_depth"], ascending=[False, True])
        validation_start = 3 * len(y) // 5 + 1
        test_start = 4 * len(y) // 5 + 1
        assert (
            list(rows.is_selected)
            == list(rows.test_rmse.notna())
            == list(range(6) == rows.validation_rmse.argmin())
        )
        assert set(zip(rows.n_validation, rows.n_test)) == {
            (test_start - validation_start, len(y) - test_start)
        }
        np.testing.assert_allclose(
            rows.naive_rmse,
            brute_force.metrics(y[test_start:], y[test_start - 1 : -1])[1],
            atol=1e-12,
        )
    selected = results[results.is_selected]
    assert selected.test_rmse.sum() < selected.naive_rmse.sum()


def test_hyperparameter_search_selects_seasonal_lag_without_test_leakage(spark):
    values = np.resize([1.0, 5.0, 2.0, 1.0, 9.0, 4.0, 1.0, 7.0, 3.0, 8.0, 6.0], 100)
    rows = make_series_rows("A", values) + make_series_rows(
        "B", np.where(np.arange(100) > 80, 50.0, values)
    )

    class FirstFeatureEstimator:
        def fit(self, x, y):
            self.n_train = len(y)

        def predict(self, x):
            return x[:, 0] + self.n_train / 1000

    results = search_hyperparameters(
        daily_series(make_panel_df(spark, rows)),
        [(1, 30), (11, 1)],
        {"copy": FirstFeatureEstimator()},
    )
    selected = results.where("is_selected").select(
        "country", "lag_days", "validation_rmse", "test_rmse"
    )
    shifted_rmse = brute_force.metrics(
        np.full(19, 50.0), np.append(values[70:81], [50.0] * 8) + 0.051
    )[1]
    assert_same_rows(
        collect_tuples(selected),
        [("A", "11,1", 0.031, 0.051), ("B", "11,1", 0.031, shifted_rmse)],
    )


def run(spark, rows, estimators, **options):
    return backtest.run_models(
        pack_histories(daily_series(make_panel_df(spark, rows))), estimators, **options
    )


def collect_country_forecasts(runs, country: str) -> list[tuple]:
    predictions = backtest.extract_predictions(runs).where(F.col("country") == country)
    return sorted(
        collect_tuples(predictions.select("model_name", "obs_date", "prediction"))
    )


def test_forecasts_are_independent_of_row_order_partitioning_and_other_countries(
    spark, setting
):
    country_rows = [
        row
        for seed in range(5)
        for row in make_series_rows(
            "A", make_seasonal_series(120, seed, 3.0**-seed), f"sector {seed}"
        )
    ]
    expected = collect_country_forecasts(
        run(spark, country_rows, SMALL_MODELS, arima=True), "A"
    )
    setting("spark.sql.shuffle.partitions", 3)
    all_rows = country_rows + [
        row
        for seed in range(30)
        for row in make_series_rows(f"other {seed}", make_seasonal_series(100, seed))
    ]
    shuffled_rows = [
        all_rows[i] for i in np.random.default_rng(0).permutation(len(all_rows))
    ]
    assert (
        collect_country_forecasts(
            run(spark, shuffled_rows, SMALL_MODELS, arima=True), "A"
        )
        == expected
    )


def test_models_have_no_target_leakage(spark):
    values = make_seasonal_series(100, seed=1)
    perturbed = np.where(np.arange(100) >= 81, 99.0, values)
    runs = run(
        spark,
        make_series_rows("A", values) + make_series_rows("B", perturbed),
        SMALL_MODELS,
        arima=True,
    )
    for before, after in zip(
        collect_country_forecasts(runs, "A"),
        collect_country_forecasts(runs, "B"),
        strict=True,
    ):
        if before[0] == "ARIMA" or before[1] == day(81):
            assert before == after


def test_fit_failures_are_isolated_per_series(spark):
    class NonNegativeMeanEstimator:
        def fit(self, x, y):
            if y.min() < 0:
                raise ValueError("negative target")
            self.mean = y.mean()

        def predict(self, x):
            return [self.mean] * len(x)

    rows = [
        row
        for level in range(-1, 30)
        for row in make_series_rows(str(level), [level] * 100)
    ]
    runs = run(
        spark,
        rows + make_series_rows("short", [1]),
        {"Fussy": NonNegativeMeanEstimator()},
    )
    failures = dict(
        collect_tuples(runs.where("failure IS NOT NULL").select("country", "failure"))
    )
    assert failures.keys() == {"-1", "short"} and "negative target" in failures["-1"]
    errors = dict(collect_tuples(backtest.score_runs(runs).select("country", "rmse")))
    assert errors == {
        str(level): 0.0 if level >= 0 else None for level in range(-1, 30)
    }


def test_supports_custom_panel_spec_and_config(spark):
    spec = PanelSpec("sold_on", "shop", "aisle", "revenue")
    config = ForecastConfig((2, 14), 3, train_fraction=0.29)
    panel = spark.createDataFrame(
        make_series_rows("A", make_seasonal_series(100, seed=1)), spec.schema
    )
    histories = pack_histories(daily_series(panel, spec), spec, config)
    runs = backtest.run_models(histories, SMALL_MODELS, config, explain=["boosting"])
    assert set(
        collect_tuples(
            backtest.score_runs(runs, spec).select("shop", "n_train", "n_test")
        )
    ) == {("A", 16, 70)}
    assert {
        row.feature
        for row in backtest.extract_attributions(runs, spec, config).collect()
    } == set(config.features)


def test_pooled_forest_beats_naive_baseline(spark, sample_dir):
    series = brute_force.daily_series(sample_dir, min_days=1)
    calendar = pd.date_range(
        min(s.index[0] for s in series.values()),
        max(s.index[-1] for s in series.values()),
    )
    naive_errors = pd.concat(
        {country: values.diff().iloc[30:] for country, values in series.items()}
    )
    naive_errors = naive_errors[
        naive_errors.index.get_level_values(1) > calendar[4 * len(calendar) // 5]
    ]
    forecasts = forecasting.pooled_forest_forecast(spark, sample_dir).toPandas()
    assert sorted(zip(forecasts.country, pd.to_datetime(forecasts.obs_date))) == sorted(
        naive_errors.index
    )
    assert (forecasts.actual - forecasts.prediction).abs().sum(
        skipna=False
    ) < naive_errors.abs().sum()


def test_pooled_boosting_transfers_seasonality_to_new_country_at_different_scale(spark):
    rows = make_series_rows(
        "Old", make_seasonal_series(400, seed=1)
    ) + make_series_rows("New", make_seasonal_series(50, 2, level=0.001), first_day=350)
    forecasts = pooled_forecast(
        make_panel_df(spark, rows), GBTRegressor(maxIter=3, maxDepth=3, seed=42)
    )
    new_country_forecasts = forecasts.where("country = 'New'").toPandas()
    assert len(new_country_forecasts) == 20
    np.testing.assert_allclose(
        new_country_forecasts.prediction, new_country_forecasts.actual, rtol=0.05
    )


def test_pooled_forest_is_independent_of_partitioning(spark, setting):
    panel = make_panel_df(
        spark,
        [
            row
            for seed in range(3)
            for row in make_series_rows(str(seed), make_seasonal_series(55, seed))
        ],
    )
    forest = build_pooled_forest().setNumTrees(5)
    forecasts = sorted(collect_tuples(pooled_forecast(panel, forest)))
    assert (
        np.mean([abs(actual - prediction) for _, _, actual, prediction in forecasts])
        < 0.3
    )
    setting("spark.sql.shuffle.partitions", 29)
    assert_same_rows(
        collect_tuples(pooled_forecast(panel.repartition(3), forest)), forecasts
    )


def test_pooled_forest_falls_back_to_rolling_mean_without_training_data(spark):
    forecasts = pooled_forecast(
        make_panel_df(spark, make_series_rows("A", range(32))), build_pooled_forest()
    )
    assert sorted(collect_tuples(forecasts)) == [
        ("A", day(30), 30.0, 26.0),
        ("A", day(31), 31.0, 27.0),
    ]


def test_next_day_forecasts_stay_within_training_range(spark, tiny_dir):
    expected = []
    for country, series in brute_force.daily_series(tiny_dir).items():
        y = series.values[30:]
        forecast_date = series.index[-1] + pd.Timedelta(days=1)
        expected.append((country, forecast_date.date(), len(y), y.min(), y.max()))
    rows = forecasting.next_day_forecast(spark, tiny_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(row.train_min <= row.prediction <= row.train_max for row in rows)


def test_model_store_fits_only_missing_or_stale_models(spark, tmp_path):
    values = make_seasonal_series(101, seed=1)
    forest = RandomForest(n_trees=10)
    store_dir = str(tmp_path)
    rows = make_series_rows("A", values[:100]) + make_series_rows("B", values)
    assert (
        model_store.save_missing_models(
            daily_series(make_panel_df(spark, rows)), forest, store_dir
        )
        == 2
    )
    initial_mtimes = get_part_file_mtimes(tmp_path)

    series = daily_series(
        make_panel_df(
            spark,
            [row for country in "ABC" for row in make_series_rows(country, values)],
        )
    )
    assert (
        model_store.save_missing_models(series, forest, store_dir, series_per_commit=1)
        == 2
    )
    assert model_store.save_missing_models(series, forest, store_dir) == 0
    assert initial_mtimes.items() <= get_part_file_mtimes(tmp_path).items()

    history = pd.Series(values, pd.date_range(day(0), periods=101))
    [reference_model] = forest.fit_each(
        [(brute_force.predictor_rows(history, 30), values[30:])]
    )
    [prediction] = reference_model.predict(
        np.array([brute_force.predictors(values, pd.Timestamp(day(101)))])
    )
    forecasts = model_store.forecast_next_day(series, forest, store_dir).select(
        "country", "obs_date", "prediction"
    )
    assert_same_rows(
        collect_tuples(forecasts),
        [(country, day(101), prediction) for country in "ABC"],
        tolerance=1e-12,
    )


def test_data_or_hyperparameter_change_refits_only_affected_models(spark, tmp_path):
    values = make_seasonal_series(100, seed=1)
    forest = RandomForest(n_trees=3)
    store_dir = str(tmp_path)
    original, revised = (
        daily_series(
            make_panel_df(
                spark, make_series_rows("A", values) + make_series_rows("B", n * values)
            )
        )
        for n in (1, 10)
    )
    assert [
        model_store.save_missing_models(series, forest, store_dir)
        for series in (original, revised, revised)
    ] == [2, 1, 0]
    assert (
        model_store.save_missing_models(
            revised, RandomForest(n_trees=3, max_depth=2), store_dir
        )
        == 2
    )
    a, b = sorted(model_store.forecast_next_day(revised, forest, store_dir).collect())
    assert b.train_max == pytest.approx(
        10 * a.train_max
    ) and b.prediction == pytest.approx(10 * a.prediction, rel=0.05)

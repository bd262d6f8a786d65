"""Queries that fit models for each country with at least 90 days of history, holding out the last 20% for testing."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.jobs import model_store
from panelcast.models.estimators import Ridge
from panelcast.operators import backtest, diagnostics, evaluation, studies
from panelcast.operators.backtest import TREE_MODELS, get_tree_models
from panelcast.operators.evaluation import (
    BOOSTING,
    FOREST,
    METRICS,
    REGULARIZED_BOOSTING,
)
from panelcast.operators.features import holdout_features
from panelcast.operators.histories import pack_histories
from panelcast.operators.model_search import search_hyperparameters
from panelcast.operators.pooled import pooled_forecast, build_pooled_forest
from panelcast.operators.series import daily_series, filter_by_min_history
from panelcast.plans.tables import read_facts
from panelcast.session import new_work_folder


def _load_eligible_series(
    spark: SparkSession, data_dir: str, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    return filter_by_min_history(daily_series(read_facts(spark, data_dir), spec))


def _load_histories(
    spark: SparkSession, data_dir: str, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    return pack_histories(_load_eligible_series(spark, data_dir, spec), spec)


def _tree_forecast(
    spark: SparkSession, data_dir: str, model: str, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    runs = backtest.run_models(
        _load_histories(spark, data_dir, spec), get_tree_models(model)
    )
    return backtest.extract_predictions(runs, spec).select(
        *spec.series_key, spec.date, "actual", "prediction"
    )


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each country's daily series at the 5% significance level."""
    return diagnostics.stationarity(_load_eligible_series(spark, data_dir))


def arima_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients, likelihood and AIC for the four ARIMA orders on each country's training period."""
    return diagnostics.arima_orders(_load_eligible_series(spark, data_dir)).drop(
        "has_converged"
    )


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multi-step hold-out forecasts from each country's best ARIMA model, using only training data."""
    runs = backtest.run_models(
        pack_histories(_load_eligible_series(spark, data_dir), features=False),
        {},
        arima=True,
    )
    return backtest.extract_predictions(runs).select(
        "country", "obs_date", "horizon", "actual", "prediction", "p", "q"
    )


def random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead hold-out forecasts from a per-country random forest."""
    return _tree_forecast(spark, data_dir, FOREST)


def gradient_boosting_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead hold-out forecasts from per-country gradient-boosted trees."""
    return _tree_forecast(spark, data_dir, BOOSTING)


def regularized_boosting_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead hold-out forecasts from per-country boosted trees with an L2 penalty on leaf weights."""
    return _tree_forecast(spark, data_dir, REGULARIZED_BOOSTING)


def sector_level_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gradient boosting forecasts per country and sector, to show which sectors drive changes."""
    return _tree_forecast(spark, data_dir, BOOSTING, EMISSIONS.by_category())


def pooled_forest_forecast(
    spark: SparkSession, data_dir: str, n_partitions: int | None = None
) -> DataFrame:
    """Forecast with a single random forest pooled across all countries, including those with short histories."""
    return pooled_forecast(
        read_facts(spark, data_dir), build_pooled_forest(), n_partitions=n_partitions
    )


def custom_estimator_backtest(
    spark: SparkSession, data_dir: str, estimators: Mapping[str, object] | None = None
) -> DataFrame:
    """Return hold-out forecasts from named estimators with ``fit`` and ``predict`` (default: ridge regression)."""
    runs = backtest.run_models(
        _load_histories(spark, data_dir), estimators or {"Ridge": Ridge()}
    )
    return backtest.extract_predictions(runs).select(
        "country", "model_name", "obs_date", "actual", "prediction"
    )


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three tree models on the same hold-out split and flag the best per country."""
    scores = backtest.score_runs(
        backtest.run_models(_load_histories(spark, data_dir), TREE_MODELS)
    )
    return evaluation.with_is_best(scores).select(
        "country", "model_name", "n_train", "n_test", *METRICS, "is_best"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ARIMA, random forest and boosting per country on the fact table, rounding metrics to four decimals."""
    runs = backtest.run_models(
        _load_histories(spark, data_dir), get_tree_models(FOREST, BOOSTING), arima=True
    )
    return evaluation.with_is_best(
        evaluation.round_metrics(backtest.score_runs(runs), 4)
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hold-out metrics for three naive baselines: 1-day lag, 7-day lag and 7-day rolling mean."""
    baselines = ["lag_1", "lag_7", "roll_mean_7"]
    predictions = evaluation.baseline_predictions(
        holdout_features(_load_eligible_series(spark, data_dir)), baselines
    )
    scores = evaluation.regression_metrics(
        predictions, ["country", "model_name"], perfect_within=1e-9
    )
    return scores.withColumnRenamed("n_days", "n_test")


def arima_one_step_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one-step-ahead ARIMA and random forest forecasts, alongside multi-step ARIMA and the naive baseline."""
    return studies.compare_one_step_forecasts(_load_histories(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gradient boosting with the naive baseline, refitting at three successive forecast origins."""
    return studies.evaluate_rolling_origin(
        _load_histories(spark, data_dir), TREE_MODELS[BOOSTING]
    )


def accuracy_cost_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model accuracy, training time, size and interpretability across countries, and recommend a model."""
    return studies.compare_accuracy_and_cost(_load_histories(spark, data_dir))


def model_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune lags and boosted tree depth per country on the validation set, and evaluate the best on the hold-out."""
    models_by_depth = {
        str(depth): replace(TREE_MODELS[BOOSTING], max_depth=depth)
        for depth in (2, 3, 4)
    }
    results = search_hyperparameters(
        daily_series(read_facts(spark, data_dir)),
        [(1, 7, 30), (1, 2, 3, 7, 14, 30)],
        models_by_depth,
    )
    results = results.withColumnRenamed("model_name", "max_depth")
    return results.withColumn("max_depth", results.max_depth.cast("int"))


def forest_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impurity-based and SHAP feature importances for each country's random forest."""
    runs = backtest.run_models(
        _load_histories(spark, data_dir), get_tree_models(FOREST), explain=[FOREST]
    )
    attributions = backtest.extract_attributions(runs)
    return attributions.select(
        "country", "feature", "n_test", "importance", "mean_abs_shap", "shap_rank"
    )


def next_day_forecast(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Fit and save a random forest on each country's full history, then load it to forecast the next day.

    Reuse the same ``model_folder`` to fit only the countries whose model is missing or stale.
    """
    series = _load_eligible_series(spark, data_dir)
    folder = model_folder or new_work_folder(spark, "models")
    model_store.save_missing_models(series, TREE_MODELS[FOREST], folder)
    return model_store.forecast_next_day(series, TREE_MODELS[FOREST], folder)

"""Fit models to every series and forecast its holdout period.

``run_models`` does all the fitting and returns one compact row per series and model, called a "run". Spark derives
predictions, metrics and feature rankings from the runs. The fitted trees are far larger than the data, so they
stay local to their Spark task.
"""

import time
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.models.arima import predict_differences, fit_orders_batch
from panelcast.models.attribution import impurity_importance, tabulated_shapley_values
from panelcast.models.estimators import BoostedTrees, RandomForest, fit_each
from panelcast.models.trees import Trees
from panelcast.operators.evaluation import (
    ARIMA,
    BOOSTING,
    FOREST,
    REGULARIZED_BOOSTING,
    regression_metrics,
)
from panelcast.operators.histories import Columns, History, map_histories

# Default tree models and their hyperparameters.
TREE_MODELS = {
    FOREST: RandomForest(n_trees=100, max_depth=10, seed=42),
    BOOSTING: BoostedTrees(n_trees=200, max_depth=3, learning_rate=0.1),
    REGULARIZED_BOOSTING: BoostedTrees(
        n_trees=300, max_depth=4, learning_rate=0.05, l2=1.0
    ),
}

# Schema of a run. Daily arrays start at day index ``first_test_no``. For ARIMA, ``prediction`` is a multi-step forecast
# that uses no test data. ``one_step`` uses the actuals of all earlier days, as does every tabular prediction.
_RUN_FIELDS = {
    "model_name": "string",
    "p": "int",
    "q": "int",
    "n_train": "bigint",
    "n_parameters": "bigint",
    "steps_per_forecast": "double",
    "fit_seconds": "double",
    "failure": "string",
    "first_test_no": "int",
    "actual": "array<double>",
    "previous": "array<double>",
    "prediction": "array<double>",
    "one_step": "array<double>",
    "importance": "array<double>",
    "mean_abs_shap": "array<double>",
}
_DAY_ARRAYS = ("actual", "previous", "prediction", "one_step")
_FEATURE_ARRAYS = ("importance", "mean_abs_shap")


def get_tree_models(*names: str) -> dict[str, object]:
    return {name: TREE_MODELS[name] for name in names}


def run_models(
    histories: DataFrame,
    estimators: Mapping[str, object],
    config: ForecastConfig = DEFAULT_CONFIG,
    *,
    arima: bool = False,
    explain: Collection[str] = (),
) -> DataFrame:
    """Backtest the named ``estimators``, and optionally ARIMA, on the output of ``pack_histories``.

    Estimators train on data up to and including the split date; ARIMA excludes the split date. Tree models named
    in ``explain`` also get feature attributions. If a fit raises, its run records the error in ``failure`` and
    has no predictions; other series are unaffected.
    """

    def backtest_models(lot: list[History]) -> Iterator[Columns]:
        runs_by_model = (
            [
                _backtest_batch(
                    ARIMA, _forecast_arima, lot, train_from=0, test_after_split=0
                )
            ]
            if arima
            else []
        )
        for name, estimator in estimators.items():
            forecast_fn = partial(
                _forecast_tabular, estimator, config.warm_up, name in explain
            )
            runs_by_model.append(
                _backtest_batch(
                    name,
                    forecast_fn,
                    lot,
                    train_from=config.warm_up,
                    test_after_split=1,
                )
            )
        for runs in zip(*runs_by_model):
            yield {field: [run.get(field) for run in runs] for field in _RUN_FIELDS}

    runs = map_histories(
        histories,
        backtest_models,
        ", ".join(f"{name} {dtype}" for name, dtype in _RUN_FIELDS.items()),
    )
    arima_label = F.when(
        F.col("p").isNotNull(), F.format_string("ARIMA(%d, 1, %d)", "p", "q")
    )
    return runs.withColumn("model_label", F.coalesce(arima_label, "model_name"))


def _backtest_batch(
    name: str,
    forecast_fn: Callable,
    lot: list[History],
    train_from: int,
    test_after_split: int,
) -> list[dict]:
    runs = _forecast_with_failure_isolation(forecast_fn, lot)
    for run, (y, _, split_idx) in zip(runs, lot):
        test_start = split_idx + test_after_split
        run.update(
            model_name=name,
            n_train=max(0, test_start - train_from),
            first_test_no=test_start,
        )
        run.update(actual=y[test_start:], previous=y[test_start - 1 : -1])
    return runs


def _forecast_with_failure_isolation(
    forecast_fn: Callable[[list[History]], Iterator[dict]], lot: list[History]
) -> list[dict]:
    try:
        return list(forecast_fn(lot))
    except MemoryError:
        raise
    except Exception as error:
        if len(lot) == 1:
            return [{"failure": repr(error)}]
        return [
            run
            for history in lot
            for run in _forecast_with_failure_isolation(forecast_fn, [history])
        ]


def _forecast_arima(lot: list[History]) -> Iterator[dict]:
    start_time = time.process_time()
    fits_by_series = fit_orders_batch([y[:split_idx] for y, _, split_idx in lot])
    fit_seconds = (time.process_time() - start_time) / max(
        1, sum(map(bool, fits_by_series))
    )

    for fits, (y, _, split_idx) in zip(fits_by_series, lot):
        y_train = y[:split_idx]
        n_test = len(y) - split_idx
        if np.ptp(y_train) == 0:
            yield {
                "prediction": np.full(n_test, y_train[-1]),
                "one_step": y[split_idx - 1 : -1],
            }
            continue
        if not fits:
            raise ArithmeticError("no ARIMA order could be fitted")
        (p, q), best_fit = min(fits.items(), key=lambda item: item[1].aic)
        yield {
            "p": p,
            "q": q,
            "n_parameters": p + q + 1,
            "steps_per_forecast": p + q,
            "fit_seconds": fit_seconds,
            "prediction": y_train[-1]
            + predict_differences(best_fit, np.diff(y_train), n_test)[
                -n_test:
            ].cumsum(),
            "one_step": (y[:-1] + predict_differences(best_fit, np.diff(y)))[-n_test:],
        }


def _forecast_tabular(
    estimator, warm_up: int, explain: bool, lot: list[History]
) -> Iterator[dict]:
    if min(history.split_no for history in lot) < warm_up:
        raise ValueError("no training day has predictors")
    train_sets = [
        (x[warm_up : split_idx + 1].copy(), y[warm_up : split_idx + 1].copy())
        for y, x, split_idx in lot
    ]
    start_time = time.process_time()
    models = fit_each(estimator, train_sets)
    fit_seconds = (time.process_time() - start_time) / len(lot)

    for model, history in zip(models, lot):
        x_test = history.x[history.split_no + 1 :].copy()
        prediction = np.asarray(model.predict(x_test), dtype=float).reshape(len(x_test))
        if not np.isfinite(prediction).all():
            raise ArithmeticError("a prediction is not finite")
        run = {
            "fit_seconds": fit_seconds,
            "prediction": prediction,
            "one_step": prediction,
        }
        if isinstance(model, Trees):
            run["n_parameters"] = len(model.feature)
            run["steps_per_forecast"] = model.decisions_per_prediction()
        if explain:
            run["importance"] = impurity_importance(model, x_test.shape[1])
            run["mean_abs_shap"] = np.abs(
                tabulated_shapley_values(model, x_test)[0]
            ).mean(axis=0)
        yield run


def extract_predictions(runs: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Explode each run into one row per test day. ``horizon`` is the forecast horizon of ``prediction`` in days."""
    metadata_cols = [
        name for name in runs.columns if name not in _DAY_ARRAYS + _FEATURE_ARRAYS
    ]
    daily_values = F.arrays_zip(
        *(
            F.coalesce(name, F.array().cast("array<double>")).alias(name)
            for name in _DAY_ARRAYS
        )
    )
    step = F.col("step")
    return runs.select(
        *metadata_cols, F.posexplode(daily_values).alias("step", "day")
    ).select(
        *metadata_cols,
        F.date_add("first_date", F.col("first_test_no") + step).alias(spec.date),
        F.when(F.col("model_name") == ARIMA, step + 1).otherwise(1).alias("horizon"),
        "day.*",
    )


def score_runs(runs: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Compute holdout metrics for each run, along with its model label and train and test sizes."""
    group_cols = [*spec.series_key, "model_name", "model_label", "n_train"]
    return regression_metrics(
        extract_predictions(runs, spec), group_cols
    ).withColumnRenamed("n_days", "n_test")


def extract_attributions(
    runs: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return impurity ``importance`` and test-set ``mean_abs_shap`` for each explained run and feature."""
    attributions = F.arrays_zip(
        F.lit(config.features).alias("feature"), *_FEATURE_ARRAYS
    )
    n_test = F.size("actual").cast("long").alias("n_test")
    exploded = runs.select(
        *spec.series_key, "model_name", n_test, F.inline(attributions)
    )
    return with_shap_rank(exploded, [*spec.series_key, "model_name"], config)


def with_shap_rank(
    df: DataFrame, partition_cols: list[str], config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank features by descending ``mean_abs_shap``, breaking ties by their order in ``config.features``."""
    feature_position = F.array_position(F.lit(config.features), F.col("feature"))
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("mean_abs_shap"), feature_position
    )
    return df.withColumn("shap_rank", F.row_number().over(rank_window))

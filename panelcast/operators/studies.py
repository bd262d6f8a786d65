"""Backtests for evaluating and comparing models. Each takes the output of ``pack_histories``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.operators.backtest import (
    TREE_MODELS,
    extract_predictions,
    run_models,
    get_tree_models,
)
from panelcast.operators.evaluation import ARIMA, FOREST


def _absolute_error(forecast_col: str) -> Column:
    return F.abs(F.col("actual") - F.col(forecast_col))


def compare_one_step_forecasts(
    histories: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compare the RMSE of naive, multi-step ARIMA, one-step ARIMA and random forest forecasts on the same days.

    The default comparison favors tree models, which see all previous actuals while ARIMA sees no test-period data.
    """
    predictions = extract_predictions(
        run_models(histories, get_tree_models(FOREST), config, arima=True), spec
    )
    test_df = predictions.filter(
        F.col(spec.date) > F.date_add("first_date", F.col("split_no"))
    )

    def rmse(model_name: str, forecast_col: str) -> Column:
        return F.sqrt(
            F.avg(
                F.when(
                    F.col("model_name") == model_name,
                    _absolute_error(forecast_col) ** 2,
                )
            )
        )

    return test_df.groupBy(*spec.series_key).agg(
        F.count_if(F.col("model_name") == FOREST).alias("n_test"),
        rmse(FOREST, "previous").alias("naive_rmse"),
        rmse(ARIMA, "prediction").alias("arima_blind_rmse"),
        rmse(ARIMA, "one_step").alias("arima_one_step_rmse"),
        rmse(FOREST, "prediction").alias("forest_rmse"),
    )


def evaluate_rolling_origin(
    histories: DataFrame,
    estimator,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
    n_folds: int = 3,
    n_blocks: int = 10,
) -> DataFrame:
    """Split each history into ``n_blocks``, and run expanding-window cross-validation on the last ``n_folds``."""

    def block_start(block_no: Column) -> Column:
        return F.floor(block_no * F.size("days") / n_blocks).cast("int")

    test_block = F.col("fold_no") + (n_blocks - n_folds - 1)
    folds = histories.withColumn(
        "fold_no", F.explode(F.sequence(F.lit(1), F.lit(n_folds)))
    ).withColumns(
        {
            "split_no": block_start(test_block) - 1,
            "days": F.slice("days", 1, block_start(test_block + 1)),
        }
    )
    predictions = extract_predictions(
        run_models(folds, {"refitted": estimator}, config), spec
    )
    return predictions.groupBy(*spec.series_key, "fold_no").agg(
        F.min(spec.date).alias("test_start"),
        F.max("n_train").alias("n_train"),
        F.count("*").alias("n_test"),
        F.avg(_absolute_error("prediction")).alias("mae"),
        F.avg(_absolute_error("previous")).alias("naive_mae"),
    )


def compare_accuracy_and_cost(
    histories: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
    slack: float = 0.05,
) -> DataFrame:
    """Return accuracy and cost metrics per model, flagging one model as ``is_recommended``.

    All models forecast the same days one step ahead. ``error_vs_naive`` is the geometric mean, over non-constant
    series, of the MAE relative to the naive previous-day baseline. ``mean_parameters`` counts coefficients or tree
    nodes. ``steps_per_forecast`` counts the terms or decision nodes evaluated for one forecast; fewer steps make
    the model easier to interpret. See ``recommend_model`` for the selection criteria.
    """
    predictions = extract_predictions(
        run_models(histories, TREE_MODELS, config, arima=True), spec
    )
    test_df = predictions.filter(
        F.col(spec.date) > F.date_add("first_date", F.col("split_no"))
    )
    series_metrics = test_df.groupBy(*spec.series_key, "model_name").agg(
        F.try_divide(
            F.sum(_absolute_error("one_step")), F.sum(_absolute_error("previous"))
        ).alias("error_vs_naive"),
        F.max("fit_seconds").alias("fit_seconds"),
        F.max("n_parameters").alias("n_parameters"),
        F.max("steps_per_forecast").alias("steps_per_forecast"),
        F.bool_or(F.col("failure").isNotNull()).alias("has_failed"),
    )
    error = F.col("error_vs_naive")
    ranked_df = series_metrics.withColumn(
        "is_best", error == F.min(error).over(Window.partitionBy(*spec.series_key))
    )
    model_metrics = ranked_df.groupBy("model_name").agg(
        F.count("*").alias("n_series"),
        F.count_if("has_failed").alias("n_failed"),
        F.count_if("is_best").alias("n_wins"),
        F.count_if(error < 1).alias("n_beats_naive"),
        F.exp(F.avg(F.log(error))).alias("error_vs_naive"),
        F.avg("fit_seconds").alias("mean_fit_seconds"),
        F.avg("n_parameters").alias("mean_parameters"),
        F.avg("steps_per_forecast").alias("steps_per_forecast"),
    )
    return recommend_model(model_metrics, slack)


def recommend_model(model_metrics: DataFrame, slack: float) -> DataFrame:
    """Flag the lowest-cost model among those with the fewest failures and an error within ``slack`` of the best.

    ``relative_cost`` is the geometric mean of fit time, model size and steps per forecast, each divided by its
    minimum across models. The unpartitioned windows are safe because there is only one row per model.
    """
    error = F.col("error_vs_naive")
    fit_seconds = F.col("mean_fit_seconds")
    model_size = F.col("mean_parameters")
    steps = F.col("steps_per_forecast")

    def ratio_to_min(metric: Column) -> Column:
        return F.try_divide(metric, F.min(metric).over(Window.partitionBy()))

    best_error = F.first(error).over(Window.orderBy("n_failed", error.asc_nulls_last()))
    scored_df = model_metrics.withColumns(
        {
            "relative_cost": F.cbrt(
                ratio_to_min(fit_seconds)
                * ratio_to_min(model_size)
                * ratio_to_min(steps)
            ),
            "explained_by": F.when(
                F.col("model_name") == ARIMA, "its coefficients"
            ).otherwise("exact Shapley values"),
            "interpretability_rank": F.rank().over(
                Window.orderBy(steps.asc_nulls_last())
            ),
            "is_accurate_enough": F.coalesce(
                error <= (1 + slack) * best_error, F.lit(False)
            ),
        }
    )
    sort_order = [
        "n_failed",
        F.desc("is_accurate_enough"),
        F.asc_nulls_last("relative_cost"),
        "model_name",
    ]
    return scored_df.withColumn(
        "is_recommended", F.row_number().over(Window.orderBy(*sort_order)) == 1
    )

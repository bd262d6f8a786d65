"""Evaluation metrics and model comparison.

Predictions are in long format: one row per series, ``model_name`` and date, with ``actual`` and ``prediction``.
"""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.functions.numeric import is_finite, percent, round_half_even
from panelcast.operators.joins import skew_aware_join
from panelcast.operators.ranking import median_by_position, with_positions
from panelcast.operators.tuning import materialize_if_large

ARIMA = "ARIMA"
FOREST = "RandomForest"
BOOSTING = "GradientBoosting"
REGULARIZED_BOOSTING = "RegularizedBoosting"
# Ties between models are broken in this order; any other models follow, sorted by name.
TIE_BREAK_ORDER = (ARIMA, FOREST, BOOSTING)
METRICS = ("r2", "rmse", "mae", "mape")


def is_scorable() -> Column:
    return is_finite("actual") & is_finite("prediction")


def deduplicate_scorable_rows(
    prediction_log: DataFrame, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Drop unscorable and duplicate rows from a batch or streaming prediction log."""
    return prediction_log.filter(is_scorable()).dropDuplicates(
        [*spec.series_key, "model_name", spec.date]
    )


def error_metrics() -> list[Column]:
    """Return aggregates for ``rmse``, ``mae`` and ``mape``. A zero actual makes ``mape`` very large but finite."""
    abs_error = F.abs(F.col("actual") - F.col("prediction"))
    return [
        F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
        F.avg(abs_error).alias("mae"),
        (
            100
            * F.avg(
                abs_error / F.greatest(F.abs("actual"), F.lit(sys.float_info.epsilon))
            )
        ).alias("mape"),
    ]


def regression_metrics(
    predictions: DataFrame, group_cols: Sequence[str], perfect_within: float = 0.0
) -> DataFrame:
    """Compute ``n_days`` and the four metrics per group. Metrics are null for groups with no predictions.

    ``r2`` is null with fewer than two scored days. For constant actuals it is 1 if ``rmse`` is at most
    ``perfect_within``, and 0 otherwise.
    """
    scored_actual = F.when(F.col("prediction").isNotNull(), F.col("actual"))
    stats = predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_days"),
        F.count(scored_actual).alias("n_scored"),
        F.when(
            F.min(scored_actual) < F.max(scored_actual), F.var_pop(scored_actual)
        ).alias("variance"),
        *error_metrics(),
    )
    rmse = F.col("rmse")
    r2 = F.coalesce(
        1 - F.try_divide(rmse * rmse, "variance"),
        (rmse <= perfect_within).cast("double"),
    )
    return stats.select(
        *group_cols,
        "n_days",
        F.when(F.col("n_scored") >= 2, r2).alias("r2"),
        "rmse",
        "mae",
        "mape",
    )


def round_metrics(scores: DataFrame, digits: int) -> DataFrame:
    return scores.withColumns({name: round_half_even(name, digits) for name in METRICS})


def model_sort_key() -> Column:
    """Return a sort key that orders models by ``TIE_BREAK_ORDER``, followed by any others by name."""
    position = F.array_position(F.lit(list(TIE_BREAK_ORDER)), F.col("model_name"))
    return F.struct(position == 0, position, F.col("model_name"))


def select_best_models(
    scores: DataFrame, spec: PanelSpec = EMISSIONS, digits: int = 4
) -> DataFrame:
    """Select each series' best model by ``r2`` rounded to ``digits`` decimals, and count the models with an ``r2``."""
    by_series = scores.filter(F.col("r2").isNotNull()).groupBy(*spec.series_key)
    best_r2 = F.max(round_half_even("r2", digits))
    return by_series.agg(
        _best_model_name(digits).alias("model_name"),
        best_r2.alias("r2"),
        F.count("*").alias("n_models"),
    )


def with_is_best(
    scores: DataFrame, spec: PanelSpec = EMISSIONS, digits: int = 4
) -> DataFrame:
    """Flag each series' best model in one backtest. A window is safe because there are few models per series."""
    best_model = _best_model_name(digits).over(Window.partitionBy(*spec.series_key))
    return scores.withColumn("is_best", F.col("model_name").eqNullSafe(best_model))


def _best_model_name(digits: int) -> Column:
    sort_key = F.struct(-round_half_even("r2", digits), model_sort_key())
    return F.min_by("model_name", F.when(F.col("r2").isNotNull(), sort_key))


def build_leaderboard(
    scores: DataFrame,
    spec: PanelSpec = EMISSIONS,
    baseline: str = ARIMA,
    digits: int = 4,
) -> DataFrame:
    """Return each model's median ``r2`` and the number of series it scored, won and beat ``baseline`` on."""
    valid_scores = materialize_if_large(
        scores.filter(F.col("r2").isNotNull()).select(
            *spec.series_key, "model_name", "r2"
        )
    )
    model = F.col("model_name")
    r2 = round_half_even("r2", digits)
    per_series = valid_scores.groupBy(*spec.series_key).agg(
        _best_model_name(digits).alias("winner"),
        F.max(F.when(model == baseline, r2)).alias("baseline_r2"),
    )
    comparisons = skew_aware_join(
        valid_scores, per_series, spec.series_key, spread_by=["model_name"]
    ).withColumns(
        {
            "is_best": model == F.col("winner"),
            "beats_baseline": r2 > F.col("baseline_r2"),
        }
    )
    ranked = with_positions(comparisons, "r2", ["model_name"])
    return ranked.groupBy("model_name").agg(
        F.count("*").alias("n_series"),
        F.count_if("is_best").alias("n_wins"),
        F.count_if("beats_baseline").alias("n_beats_baseline"),
        median_by_position("r2").alias("median_r2"),
    )


def error_by_horizon(predictions: DataFrame) -> DataFrame:
    """Compute MAE, bias and weighted percentage error per model and forecast horizon, across all series."""
    error = F.col("prediction") - F.col("actual")
    return predictions.groupBy("model_name", "horizon").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        percent(F.sum(F.abs(error)), F.sum(F.abs("actual"))).alias(
            "weighted_pct_error"
        ),
    )


def pivot_predictions(
    predictions: DataFrame,
    model_cols: Mapping[str, str],
    spec: PanelSpec = EMISSIONS,
    anchor: str = FOREST,
) -> DataFrame:
    """Pivot to one column per model in ``model_cols``, keeping only the days covered by the ``anchor`` model."""
    model = F.col("model_name")
    finite_prediction = F.when(is_finite("prediction"), F.col("prediction"))
    wide_df = predictions.groupBy(*spec.series_key, spec.date).agg(
        F.bool_or(model == anchor).alias("is_covered"),
        F.max(F.when(model == anchor, F.col("actual"))).alias("actual"),
        *(
            F.max(F.when(model == name, finite_prediction)).alias(column)
            for name, column in model_cols.items()
        ),
    )
    return wide_df.filter("is_covered").drop("is_covered")


def baseline_predictions(
    features: DataFrame, baseline_cols: Sequence[str], spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Build naive baselines for benchmarking fitted models, using a feature such as ``lag_7`` as the prediction."""
    return features.withColumnRenamed("y", "actual").unpivot(
        [*spec.series_key, spec.date, "actual"],
        list(baseline_cols),
        "model_name",
        "prediction",
    )

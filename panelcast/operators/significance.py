"""Significance test for differences in forecast accuracy between models (Diebold and Mariano 1995)."""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS, PanelSpec

# Constants for the error function approximation in Abramowitz and Stegun, formula 7.1.26 (accurate to 1.5e-7).
_ERF_SCALE = 0.3275911
_ERF_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def compare_forecast_accuracy(
    predictions: DataFrame,
    spec: PanelSpec = EMISSIONS,
    bandwidth: int = 7,
    min_days: int = 10,
    alpha: float = 0.05,
) -> DataFrame:
    """Run a Diebold-Mariano test on squared errors per series and model pair, over the ``n_days`` both predicted.

    ``predictions`` must be unique per series, model and day. Errors less than ``bandwidth`` days apart may be
    autocorrelated. The test is skipped with fewer than ``min_days`` days or a constant loss differential.
    ``better_model`` is set only if the result is significant at level ``alpha``.
    """
    join_keys = [*spec.series_key, spec.date]
    pair_keys = [*spec.series_key, "model_a", "model_b"]
    error = F.col("actual") - F.col("prediction")
    losses = predictions.select(*join_keys, "model_name", error * error)
    diffs_df = (
        losses.toDF(*join_keys, "model_a", "loss_a")
        .join(losses.toDF(*join_keys, "model_b", "loss_b"), join_keys)
        .filter(F.col("model_a") < F.col("model_b"))
        .select(
            *pair_keys,
            spec.date,
            (F.col("loss_a") - F.col("loss_b")).alias("difference")
        )
    )

    pair_window = Window.partitionBy(*pair_keys).orderBy(spec.date)

    def bartlett_weighted_lag(offset: int) -> Column:
        weight = (
            1
            - F.datediff(spec.date, F.lag(spec.date, offset).over(pair_window))
            / bandwidth
        )
        return F.when(
            weight > 0, weight * F.lag("deviation", offset).over(pair_window)
        ).otherwise(0.0)

    deviation = F.col("deviation")
    pair_stats = (
        diffs_df.withColumn(
            "deviation",
            F.col("difference")
            - F.avg("difference").over(Window.partitionBy(*pair_keys)),
        )
        .withColumn(
            "variance",
            deviation
            * (deviation + 2 * sum(map(bartlett_weighted_lag, range(1, bandwidth)))),
        )
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("n_days"),
            F.avg("difference").alias("mean_difference"),
            F.when(F.min("difference") < F.max("difference"), F.sum("variance")).alias(
                "variance"
            ),
        )
    )
    is_testable = (F.col("n_days") >= min_days) & (F.col("variance") > 0)
    statistic = F.when(
        is_testable,
        F.try_divide(F.col("n_days") * F.col("mean_difference"), F.sqrt("variance")),
    )
    z_critical = NormalDist().inv_cdf(1 - alpha / 2)
    better_model = F.when(statistic < -z_critical, F.col("model_a")).when(
        statistic > z_critical, F.col("model_b")
    )
    results_df = pair_stats.withColumn("test_stat", statistic).withColumn(
        "p_value", _two_sided_p_value("test_stat")
    )
    return results_df.withColumn("better_model", better_model).drop("variance")


def _two_sided_p_value(statistic_col: str) -> Column:
    x = F.abs(statistic_col) / math.sqrt(2)
    t = 1 / (1 + _ERF_SCALE * x)
    return F.exp(-x * x) * sum(
        coefficient * t**power for power, coefficient in enumerate(_ERF_COEFFICIENTS, 1)
    )

"""Approximate aggregations using fixed-size sketches, which merge map-side to minimize shuffled data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.functions.periods import month_label, month_start

# 2**14 hashes per sketch: counts up to that size are exact, and larger ones have a standard error of 0.8%.
_LOG_SKETCH_SIZE = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def distinct_profile(df: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Count rows and approximate distinct entities, days and keys per category, with overall totals under null.

    A union of theta sketches keeps exactly the smallest hashes of the set, so the estimates are independent
    of row order and duplicates.
    """
    sketch_cols = {
        "approx_entities": [spec.entity],
        "approx_days": [spec.date],
        "approx_keys": spec.key,
    }
    sketches = df.groupBy(spec.category).agg(
        F.count("*").alias("n_rows"),
        *(
            F.theta_sketch_agg(F.xxhash64(*cols), _LOG_SKETCH_SIZE).alias(name)
            for name, cols in sketch_cols.items()
        ),
    )
    metrics = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, _LOG_SKETCH_SIZE)).alias(
                name
            )
            for name in sketch_cols
        ),
    ]
    return (
        sketches.groupBy(spec.category)
        .agg(*metrics)
        .unionByName(sketches.agg(*metrics), allowMissingColumns=True)
    )


def monthly_quantiles(
    panel: DataFrame, levels: Mapping[str, float], spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Estimate value quantiles per category and month across entities. ``levels`` maps column names to quantiles."""
    grouped = panel.groupBy(spec.category, month_start(spec.date).alias("year_month"))
    return _approx_quantiles(grouped, F.col(spec.value), levels).withColumn(
        "year_month", month_label("year_month")
    )


def error_bands(predictions: DataFrame, levels: Mapping[str, float]) -> DataFrame:
    """Estimate quantiles of the error relative to the prediction, per model and ``weeks_ahead``."""
    weeks_ahead = F.ceil(F.col("horizon") / 7).cast("int").alias("weeks_ahead")
    grouped = predictions.filter(F.col("prediction") != 0).groupBy(
        "model_name", weeks_ahead
    )
    return _approx_quantiles(
        grouped,
        F.try_divide(F.col("actual") - F.col("prediction"), F.abs("prediction")),
        levels,
    )


def _approx_quantiles(
    grouped: GroupedData, value: Column, levels: Mapping[str, float]
) -> DataFrame:
    quantiles = F.percentile_approx(value, list(levels.values()), _QUANTILE_ACCURACY)
    summary = grouped.agg(F.count("*").alias("n_rows"), quantiles.alias("quantiles"))
    return summary.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(levels)}
    ).drop("quantiles")

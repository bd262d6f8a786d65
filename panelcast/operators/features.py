"""Lag, rolling-window and calendar features for daily series.

The input is the output of ``daily_series``. The window functions reuse its partitioning and add no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.operators.series import (
    series_window,
    filter_by_min_history,
    split_day_no,
)


def with_features(
    series: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Add the ``config.features`` columns. During the warm-up period they may be null or use a partial window."""
    window = series_window(spec)
    trailing_window = window.rowsBetween(-config.window, -1)
    feature_exprs = [
        *(F.lag("y", lag).over(window) for lag in config.lags),
        F.avg("y").over(trailing_window),
        F.stddev_samp("y").over(trailing_window),
        F.weekday(spec.date),
        F.month(spec.date),
    ]
    return series.withColumns(dict(zip(config.features, feature_exprs, strict=True)))


def build_feature_table(
    series: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the target ``y`` and its features for every day after the warm-up period."""
    return _select_model_columns(with_features(series, spec, config), spec, config)


def split_features(
    series: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build the feature table for series with enough history. ``is_test`` flags the rows after the split day."""
    features = with_features(filter_by_min_history(series, config), spec, config)
    return _select_model_columns(
        features,
        spec,
        config,
        (F.col("day_no") > split_day_no(config)).alias("is_test"),
    )


def holdout_features(
    series: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    return split_features(series, spec, config).filter("is_test").drop("is_test")


def get_lookback_rows(
    series: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the trailing rows needed to predict each series' next day, excluding series that are too short."""
    n_days = F.col("n_days")
    return series.filter(
        (n_days >= config.warm_up) & (F.col("day_no") >= n_days - config.warm_up)
    )


def next_day_features(
    series: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return one feature row per series for the day after its last date, with a null ``y``."""
    is_last_day = F.col("day_no") == F.col("n_days") - 1
    day_offset = F.col("ahead")
    extended = (
        get_lookback_rows(series, config)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), is_last_day.cast("int"))))
        .withColumns(
            {
                spec.date: F.date_add(spec.date, day_offset),
                "day_no": F.col("day_no") + day_offset,
                "y": F.when(day_offset == 0, F.col("y")),
            }
        )
    )
    return _select_model_columns(
        with_features(extended, spec, config).filter(day_offset == 1), spec, config
    )


def _select_model_columns(
    features: DataFrame, spec: PanelSpec, config: ForecastConfig, *extra_cols: Column
) -> DataFrame:
    after_warm_up = features.filter(F.col("day_no") >= config.warm_up)
    return after_warm_up.select(
        *spec.series_key, spec.date, "y", *config.features, *extra_cols
    )

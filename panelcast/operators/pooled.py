"""A global MLlib model trained on all series, which also covers series too short for a per-series model."""

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.functions.periods import days_between_inclusive
from panelcast.operators.features import build_feature_table
from panelcast.operators.series import daily_series, split_day_no
from panelcast.session import materialize


def build_pooled_forest() -> RandomForestRegressor:
    """Build a random forest with the per-series settings. MLlib picks split thresholds from ``maxBins`` quantiles."""
    return RandomForestRegressor(
        numTrees=100, maxDepth=10, featureSubsetStrategy="all", maxBins=64, seed=42
    )


def pooled_forecast(
    panel: DataFrame,
    regressor: Estimator,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
    n_partitions: int | None = None,
) -> DataFrame:
    """Train an MLlib regressor through the split day of the panel's full date range, and predict all later days.

    Series differ in scale by orders of magnitude, so lags and labels are centered on the rolling mean and scaled
    by the recent level. If the training set is empty, the prediction falls back to the rolling mean.

    Bootstrap samples are drawn per partition, so ``n_partitions`` affects the result just as the seed does. It
    defaults to 8 plus one per million panel rows, which makes the model reproducible on any cluster.
    """
    first_date = F.min(spec.date)
    last_date = F.max(spec.date)
    split_date_expr = F.date_add(
        first_date, split_day_no(config, days_between_inclusive(first_date, last_date))
    )
    split_date, n_rows = panel.select(split_date_expr, F.count("*")).first()
    *lag_cols, mean_col, std_col = config.history_features
    center = F.col(mean_col)
    scale = F.abs(mean_col) + F.col(std_col)

    def normalize(value: Column) -> Column:
        return F.nanvl(F.coalesce(F.try_divide(value, scale), F.lit(0.0)), F.lit(0.0))

    scaled_features = {
        f"relative_{name}": normalize(F.col(name) - center) for name in lag_cols
    }
    scaled_features[f"relative_{std_col}"] = normalize(F.col(std_col))
    feature_cols = ["day_of_week", *scaled_features, mean_col, "month_no"]
    keys = [*spec.series_key, spec.date]
    # Bootstrap sampling also depends on row order. This sort order sends adjacent rows down the same tree branches,
    # which halves the training time.
    features_df = materialize(
        build_feature_table(daily_series(panel, spec), spec, config)
        .repartition(n_partitions or 8 + n_rows // 10**6, *keys)
        .withColumns(scaled_features)
        .drop(*lag_cols)
        .sortWithinPartitions(*feature_cols, *keys)
    )
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(features_df)
    label = normalize(F.col("y") - center)
    train = assembled_df.filter(F.col(spec.date) <= split_date).select(
        "features", label.alias("label")
    )
    test = assembled_df.filter(F.col(spec.date) > split_date)

    scored = (
        test.withColumn("prediction", F.lit(0.0))
        if train.isEmpty()
        else regressor.fit(train).transform(test)
    )
    return scored.select(
        *keys,
        F.col("y").alias("actual"),
        (center + scale * F.col("prediction")).alias("prediction"),
    )

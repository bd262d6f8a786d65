"""Inference and explainability queries for pretrained forests stored in a table."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import forests
from panelcast.operators.features import build_feature_table, holdout_features
from panelcast.operators.series import daily_series
from panelcast.plans.tables import read_facts, read_table


def _load_series_and_forests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return daily_series(read_facts(spark, data_dir)), read_table(
        spark, data_dir, "forest_trees"
    )


def stored_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every historical feature row with its country's stored forest."""
    series, trees = _load_series_and_forests(spark, data_dir)
    return forests.predict(build_feature_table(series), trees)


def stored_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impurity-based feature importance for each stored forest."""
    return forests.importance(read_table(spark, data_dir, "forest_trees"))


def stored_forest_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for the stored forests' predictions on the holdout set."""
    series, trees = _load_series_and_forests(spark, data_dir)
    return forests.explain(holdout_features(series), trees)


def stored_forest_shap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stored forest's features by mean absolute SHAP value on the holdout set."""
    return forests.rank_features_by_shap(stored_forest_shap(spark, data_dir)).drop(
        "n_days"
    )


def approx_shap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute SHAP value over the full history, with one lookup per split-outcome pattern.

    All days and leaves are included, so rounding is the only source of error.
    """
    series, trees = _load_series_and_forests(spark, data_dir)
    return forests.rank_features_by_pattern_shap(build_feature_table(series), trees)


def stored_forest_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast the next 30 days for each country with its stored forest."""
    return forests.forecast_recursive(
        *_load_series_and_forests(spark, data_dir), n_ahead=30
    )

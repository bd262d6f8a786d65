"""Queries that prepare per-country daily time series for modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.config import DEFAULT_CONFIG, ForecastConfig
from panelcast.operators import series
from panelcast.operators.features import build_feature_table, split_features
from panelcast.plans.tables import read_facts, read_selected_countries


def filled_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per country, with missing dates linearly interpolated and flagged."""
    return series.daily_series(read_facts(spark, data_dir)).drop("day_no", "n_days")


def feature_table_build(
    spark: SparkSession,
    data_dir: str,
    lags: Sequence[int] = DEFAULT_CONFIG.lags,
    country: str | None = None,
) -> DataFrame:
    """Build the table of daily totals and their features, optionally filtered to one country."""
    facts = read_facts(spark, data_dir)
    selected_facts = (
        facts if country is None else series.filter_to_entity(facts, country)
    )
    return build_feature_table(
        series.daily_series(selected_facts), config=ForecastConfig(lags=tuple(lags))
    )


def feature_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelled countries' feature rows with a train/test flag, for externally trained models."""
    return split_features(series.daily_series(read_facts(spark, data_dir)))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps per country and sector, and count the days in each gap with an incomplete daily total."""
    return series.coverage_gaps(read_facts(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's 80/20 split date and the train and test sizes for ARIMA and the tree models."""
    return series.chronological_split(read_facts(spark, data_dir))


def history_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which of the selected countries have enough history to be modelled."""
    return series.check_history_length(
        read_facts(spark, data_dir), read_selected_countries(spark, data_dir)
    )

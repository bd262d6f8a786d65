"""Fit each series' model once, persist it in a Parquet table, and forecast from the saved models.

A model is much larger than its training data. It is therefore packed into one row together with the features for the
day after its training period, so it can be scored in place without being shuffled.
"""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.operators import forests
from panelcast.operators.features import next_day_features
from panelcast.operators.histories import pack_histories
from panelcast.session import materialize, stored
from panelcast.sources.parquet import read_or_empty

log = logging.getLogger(__name__)

_FITS_PER_CORE_AND_COMMIT = 1000
# Keep row groups small: readers decode up to thousands of a group's rows per batch, and each row is an entire model.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}


def save_missing_models(
    series_df: DataFrame,
    estimator,
    folder: str,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
    series_per_commit: int | None = None,
) -> int:
    """Fit and append a model for each series that has none for its current data and settings; return the count.

    Models are committed in batches, so an interrupted run resumes with the remaining series. All trees of a model
    are stored in one row, so each model is saved atomically.
    """
    spark = series_df.sparkSession
    version_key = [*spec.series_key, "fingerprint"]
    histories_df = _build_fingerprinted_histories(series_df, estimator, spec, config)
    predictors = F.array(*config.features).alias("next_predictors")
    next_day_df = next_day_features(series_df, spec, config).select(
        *spec.series_key, predictors
    )
    histories_df = histories_df.join(next_day_df, spec.series_key, "left")
    missing_df = materialize(
        histories_df.join(
            _read_packed_models(spark, folder, spec), version_key, "left_anti"
        )
    )
    n_missing = missing_df.count()
    series_per_commit = (
        series_per_commit
        or _FITS_PER_CORE_AND_COMMIT * spark.sparkContext.defaultParallelism
    )
    n_batches = math.ceil(n_missing / series_per_commit)
    for batch_id in range(n_batches):
        batch_df = missing_df.filter(
            F.pmod(F.xxhash64(*spec.series_key), F.lit(n_batches)) == batch_id
        )
        models_df = forests.fit_forests(batch_df, estimator, config, packed=True)
        models_df.withColumn("features", F.lit(config.features)).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).parquet(folder, "append")
    log.info("fitted and saved %d models in %s", n_missing, folder)
    return n_missing


def read_models(
    spark: SparkSession, folder: str, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Read all saved trees, including those fitted on older data or with different settings."""
    return forests.unpack_forests(
        _read_packed_models(spark, folder, spec).drop("next_predictors")
    )


def forecast_next_day(
    series_df: DataFrame,
    estimator,
    folder: str,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Forecast each series one day ahead using its saved model, and include the model's training range."""
    version_key = [*spec.series_key, "fingerprint"]
    current_versions_df = stored(
        _build_fingerprinted_histories(series_df, estimator, spec, config).select(
            version_key
        ),
        "model-versions",
    )
    forecasts_df = _read_packed_models(series_df.sparkSession, folder, spec).select(
        *version_key,
        F.date_add("trained_through", 1).alias(spec.date),
        "n_train",
        "train_min",
        "train_max",
        forests.packed_prediction("next_predictors").alias("prediction"),
    )
    # Materialize the forecasts first, or the optimizer pushes the join below the projection and shuffles the trees.
    return (
        stored(forecasts_df, "model-forecasts")
        .join(current_versions_df, version_key, "left_semi")
        .drop("fingerprint")
    )


def _read_packed_models(spark: SparkSession, folder: str, spec: PanelSpec) -> DataFrame:
    """Read packed models. Rows without ``features`` are unpacked trees and are skipped, so their series are refitted."""
    metadata_schema = "fingerprint bigint, trained_through date, features array<string>, next_predictors array<double>"
    models_df = read_or_empty(
        spark,
        folder,
        f"{spec.series_schema}, {metadata_schema}, {forests.PACKED_SCHEMA}",
    )
    return models_df.filter(F.col("features").isNotNull())


def _build_fingerprinted_histories(
    series_df: DataFrame, estimator, spec: PanelSpec, config: ForecastConfig
) -> DataFrame:
    """Pack histories with a ``fingerprint`` of all model inputs. The estimator's ``repr`` must include its settings."""
    settings = F.lit(repr((estimator, config.features)))
    return pack_histories(series_df, spec, config).withColumn(
        "fingerprint", F.xxhash64(settings, "first_date", "days.y")
    )

"""Monitor each series' one-day-ahead error as updates arrive, and refit its model when drift is detected."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.operators import forests
from panelcast.operators.features import with_features
from panelcast.operators.histories import pack_histories
from panelcast.operators.series import (
    daily_series,
    series_window,
    filter_by_min_history,
)
from panelcast.operators.tuning import fits_broadcast
from panelcast.session import materialize, stored
from panelcast.sources.filesystem import list_completed_subfolders
from panelcast.sources.keyed_table import KeyedTable
from panelcast.streaming.feed import LatestValueSink


@dataclass(frozen=True)
class DriftRule:
    """A model has drifted if its recent out-of-sample MAE exceeds ``ratio`` times the naive forecast's MAE.

    The naive forecast repeats the previous day's value. Comparing against it on the same days distinguishes a
    stale model from a series that has merely become harder to predict.
    """

    min_days: int = 7
    max_days: int = 28
    ratio: float = 1.1


class DriftRefitSink(LatestValueSink):
    """Maintains each series' current model in ``models`` and the error of every scored day in ``errors``.

    A model is versioned by its ``trained_through`` date and scored only on later days. While it is current, those
    days are rescored after each revision. A series gets its first model once it has enough history. New models are
    appended to ``models`` without rewriting those of other series.

    Every batch reads the models, so each is one row of ``packed_trees``; ``forests.unpack_forests`` lists its trees.
    """

    def __init__(
        self,
        facts: DataFrame,
        estimator,
        rule: DriftRule,
        folder: str,
        spec: PanelSpec = EMISSIONS,
        config: ForecastConfig = DEFAULT_CONFIG,
    ) -> None:
        spark, key = facts.sparkSession, spec.series_key
        super().__init__(spark, folder, spec)
        self._facts = facts
        self._estimator = estimator
        self._rule = rule
        self._config = config
        self._recent = self._recent_part(facts, config.min_days)
        metadata_schema = (
            f"{spec.series_schema}, trained_through date, features array<string>"
        )
        self.models = KeyedTable(
            spark,
            f"{folder}/packed_models",
            f"{metadata_schema}, {forests.PACKED_SCHEMA}",
            key,
        )
        self.models.create_if_absent(self._first_models())
        error_schema = f"{spec.series_schema}, `{spec.date}` date, trained_through date, error double, naive_error double"
        self.errors = KeyedTable(
            spark, f"{folder}/errors", error_schema, [*key, spec.date], spec.date
        )

    def model_history(self) -> DataFrame:
        """Return one row per series and model version, numbered from 1, with its out-of-sample error metrics."""
        version_key = [*self._spec.series_key, "trained_through"]
        metrics = self.errors.read().groupBy(*version_key).agg(*_error_aggregates())
        version_window = Window.partitionBy(*self._spec.series_key).orderBy(
            "trained_through"
        )
        return metrics.join(self._current_versions(), version_key, "full").select(
            *self._spec.series_key,
            F.row_number().over(version_window).alias("model_no"),
            "trained_through",
            F.coalesce("n_days", F.lit(0)).alias("n_days"),
            "mae",
            "naive_mae",
            F.lead("trained_through").over(version_window).isNull().alias("is_current"),
        )

    def _refresh(self, updates: DataFrame) -> None:
        spec = self._spec
        key = self._spec.series_key
        rule = self._rule
        series = filter_by_min_history(
            daily_series(self._on_top_of(self._recent), spec, only=updates),
            self._config,
        )
        series = materialize(series.join(self._current_versions(), key, "left"))
        errors = materialize(self._errors_on_unseen_days(series))
        self.errors.upsert(errors)

        recent_metrics = (
            errors.filter(F.col("days_ago") < rule.max_days)
            .groupBy(*key)
            .agg(*_error_aggregates())
        )
        drifted = recent_metrics.filter(
            (F.col("n_days") >= rule.min_days)
            & (F.col("mae") > rule.ratio * F.col("naive_mae"))
        )
        without_model = series.filter(
            F.col("trained_through").isNull() & (F.col("day_no") == 0)
        )
        refit_keys = stored(
            drifted.select(key).union(without_model.select(key)), "due-series"
        )
        if not refit_keys.isEmpty():
            # Filter to the series being refit first to avoid shuffling all facts when joining the updates.
            facts = (
                self._facts.join(refit_keys, key, "left_semi")
                if fits_broadcast(refit_keys)
                else self._facts
            )
            self.models.upsert(
                self._fit(daily_series(self._on_top_of(facts), spec, only=refit_keys))
            )

    def _errors_on_unseen_days(self, series: DataFrame) -> DataFrame:
        spec, config = self._spec, self._config
        days_since_cutoff = F.datediff(spec.date, "trained_through")
        key_cols = [*spec.series_key, spec.date]
        out_of_sample = (
            with_features(
                series.filter(days_since_cutoff > -config.warm_up), spec, config
            )
            .withColumn(
                "naive_error", F.abs(F.col("y") - F.lag("y").over(series_window(spec)))
            )
            .filter(days_since_cutoff > 0)
        )
        return forests.predict_packed(
            out_of_sample, self.models.read(), spec, config
        ).select(
            *key_cols,
            "trained_through",
            F.abs(F.col("y") - F.col("prediction")).alias("error"),
            "naive_error",
            (F.col("n_days") - 1 - F.col("day_no")).alias("days_ago"),
        )

    def _current_versions(self) -> DataFrame:
        return self.models.read().select(*self._spec.series_key, "trained_through")

    def _first_models(self) -> DataFrame:
        """Fit initial models on the loaded facts, or pack existing models if they are stored as one row per tree."""
        spark = self._facts.sparkSession
        spec = self._spec
        folder = f"{self._folder}/models"
        if not list_completed_subfolders(spark, folder):
            return self._fit(
                filter_by_min_history(daily_series(self._facts, spec), self._config)
            )
        schema = f"{spec.series_schema}, trained_through date, {forests.FITTED_SCHEMA}"
        trees = KeyedTable(spark, folder, schema, [*spec.series_key, "tree_id"]).read()
        return forests.pack_forests(trees, self._config).withColumn(
            "features", F.lit(self._config.features)
        )

    def _fit(self, series: DataFrame) -> DataFrame:
        histories = pack_histories(series, self._spec, self._config)
        models = forests.fit_forests(
            histories, self._estimator, self._config, packed=True
        )
        return models.withColumn("features", F.lit(self._config.features))


def _error_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_days"),
        F.avg("error").alias("mae"),
        F.avg("naive_error").alias("naive_mae"),
    ]

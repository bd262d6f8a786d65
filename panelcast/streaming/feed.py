"""Sinks for the publisher's feed. Updates can be arbitrarily late, so state is kept in tables with no watermark.

Every step of a micro-batch is idempotent, so resuming from a checkpoint neither loses nor duplicates rows.
Call ``compact`` on a job's tables periodically to keep reads fast.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, PanelSpec
from panelcast.jobs import refresh
from panelcast.jobs.loads import read_or_build_parquet
from panelcast.operators.joins import upsert_rows
from panelcast.operators.revisions import (
    latest_versions,
    filter_invalid_updates,
    filter_valid_updates,
)
from panelcast.operators.series import latest_stretch
from panelcast.session import run_concurrently
from panelcast.sources.keyed_table import KeyedTable
from panelcast.streaming.runner import write_batch


class LatestValueSink:
    """Upserts the latest valid update per key into ``latest`` and quarantines invalid updates in ``unusable``."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: PanelSpec = EMISSIONS
    ) -> None:
        self._folder, self._spec = folder, spec
        schema = f"{spec.schema}, published_at timestamp_ntz, update_id bigint"
        resolve = partial(latest_versions, spec=spec)
        self.latest = KeyedTable(
            spark, f"{folder}/latest", schema, spec.key, spec.date, resolve
        )

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        return updates.writeStream.foreachBatch(self._apply).option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        valid_updates = filter_valid_updates(updates, self._spec)
        write_invalid = partial(
            write_batch,
            filter_invalid_updates(updates, self._spec),
            f"{self._folder}/unusable",
            batch_id,
        )
        run_concurrently(
            updates.sparkSession,
            [write_invalid, partial(self.latest.upsert, valid_updates)],
        )
        self._refresh(valid_updates)

    def _refresh(self, updates: DataFrame) -> None:
        """Refresh the tables derived from ``latest``. A no-op unless overridden by a subclass."""

    def _recent_part(self, facts: DataFrame, n_days: int) -> DataFrame:
        """Return a stored extract of recent facts to avoid a full scan per batch. Updates never need older facts."""
        build_extract = partial(
            latest_stretch, facts.select(self._spec.columns), n_days, self._spec
        )
        return read_or_build_parquet(
            facts.sparkSession, f"{self._folder}/recent_facts", build_extract
        )[0]

    def _on_top_of(self, facts: DataFrame) -> DataFrame:
        """Return ``facts`` with the latest updates applied."""
        return upsert_rows(
            facts.select(self._spec.columns), self.latest.read(), self._spec.key
        )


class RollingAverageSink(LatestValueSink):
    """Maintains daily totals and their rolling average in ``table``, initialized from ``facts``."""

    def __init__(
        self, facts: DataFrame, folder: str, spec: PanelSpec = EMISSIONS
    ) -> None:
        super().__init__(facts.sparkSession, folder, spec)
        self._facts = facts
        self.table = refresh.get_or_create_rolling_averages(
            facts, f"{folder}/rolling_averages", spec
        )

    def _refresh(self, updates: DataFrame) -> None:
        # Filter to the affected days first to avoid a second shuffle of all facts when joining the updates.
        join_keys = [self._spec.entity, self._spec.date]
        facts = self._facts.join(
            updates.select(join_keys).distinct(), join_keys, "left_semi"
        )
        refresh.refresh_rolling_averages(
            self.table, self._on_top_of(facts), updates, self._spec
        )


class NextDayForecastSink(LatestValueSink):
    """Maintains each stored forest's forecast for the day after the latest observation in ``table``."""

    def __init__(
        self,
        facts: DataFrame,
        trees: DataFrame,
        folder: str,
        spec: PanelSpec = EMISSIONS,
    ) -> None:
        super().__init__(facts.sparkSession, folder, spec)
        self._recent = self._recent_part(facts, DEFAULT_CONFIG.warm_up)
        self._trees = trees
        self.table = refresh.get_or_create_next_day_forecasts(
            self._recent, trees, f"{folder}/forecasts", spec
        )

    def _refresh(self, updates: DataFrame) -> None:
        refresh.refresh_next_day_forecasts(
            self.table, self._trees, self._on_top_of(self._recent), updates, self._spec
        )

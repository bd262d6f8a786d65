"""Stateful streaming aggregations whose updated rows are upserted into a table after each micro-batch.

Duplicates can arrive at any time, so keys are never evicted from the state store. Read the stream through
``get_session`` or ``stateful_session``, which keep that state in RocksDB rather than on the heap.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.functions.periods import month_label
from panelcast.operators.evaluation import error_metrics, deduplicate_scorable_rows
from panelcast.operators.revisions import publication_lag
from panelcast.sources.keyed_table import KeyedTable


class Monitor:
    """Upserts the updated rows of the streaming aggregation ``figures`` into ``table``."""

    def __init__(self, figures: DataFrame, table: KeyedTable, checkpoint: str) -> None:
        self._figures = figures
        self.table = table
        self._checkpoint = checkpoint

    def writer(self) -> DataStreamWriter:
        update_writer = self._figures.writeStream.outputMode("update")
        upsert_writer = update_writer.foreachBatch(
            lambda batch_df, _batch_id: self.table.upsert(batch_df)
        )
        return upsert_writer.option("checkpointLocation", self._checkpoint)


def publication_monitor(
    spark: SparkSession, updates: DataFrame, folder: str, spec: PanelSpec = EMISSIONS
) -> Monitor:
    """Build a monitor of the feed's volume and freshness per publication date."""
    metrics = publication_lag(updates, spec)
    table = KeyedTable(spark, f"{folder}/figures", metrics.schema, ["published_on"])
    return Monitor(metrics, table, f"{folder}/checkpoint")


def accuracy_monitor(
    spark: SparkSession,
    predictions: DataFrame,
    folder: str,
    spec: PanelSpec = EMISSIONS,
) -> Monitor:
    """Build a monitor of error metrics per model, series and month from a stream of scored predictions."""
    key = [*spec.series_key, "model_name", "year_month"]
    by_month = (
        deduplicate_scorable_rows(predictions, spec)
        .withColumn("year_month", month_label(spec.date))
        .groupBy(*key)
    )
    metrics = by_month.agg(F.count("*").alias("n_days"), *error_metrics())
    table = KeyedTable(
        spark, f"{folder}/figures", metrics.schema, key, date="year_month"
    )
    return Monitor(metrics, table, f"{folder}/checkpoint")

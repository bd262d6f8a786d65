"""Queries that replay an archived table through a streaming job in micro-batches and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.analytics import round_columns
from panelcast.operators.backtest import TREE_MODELS
from panelcast.operators.evaluation import BOOSTING
from panelcast.operators.tuning import compute_partitions
from panelcast.plans.tables import (
    parse_sheet_rows,
    read_facts,
    read_selected_countries,
    read_table,
    restore_workbooks,
    get_session_for_table,
)
from panelcast.session import new_work_folder, stateful_session
from panelcast.sources.workbooks import watch_workbook_files
from panelcast.streaming.feed import (
    LatestValueSink,
    NextDayForecastSink,
    RollingAverageSink,
)
from panelcast.streaming.ingest import DeduplicatedFactSink, WorkbookIngestSink
from panelcast.streaming.monitors import accuracy_monitor, publication_monitor
from panelcast.streaming.refit import DriftRefitSink, DriftRule
from panelcast.streaming.runner import (
    catch_up,
    files_per_batch,
    replay,
    replay_in_order,
)


def _replay(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay(read_table(spark, data_dir, table), new_work_folder(spark, table))


def _replay_with_state(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    session = stateful_session(
        spark, compute_partitions(read_table(spark, data_dir, table))
    )
    return replay(read_table(session, data_dir, table), new_work_folder(spark, table))


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each workbook's clean rows to a staging table exactly once and return the ingestion ledger."""
    batch_size = files_per_batch(read_table(spark, data_dir, "workbooks").count())
    job = WorkbookIngestSink(
        spark,
        new_work_folder(spark, "workbook_ingest"),
        read_selected_countries(spark, data_dir),
    )
    catch_up(
        job.writer(
            watch_workbook_files(spark, restore_workbooks(spark, data_dir), batch_size)
        )
    )
    return (
        job.ledger()
        .drop("file_path", "skip_reason", "batch_id")
        .withColumnRenamed("total", "total_mtco2")
    )


def stream_sheet_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sheet rows into a fact table, keeping the first valid row per key regardless of arrival order."""
    job = DeduplicatedFactSink(
        spark,
        new_work_folder(spark, "first_rows"),
        read_selected_countries(spark, data_dir),
    )
    catch_up(job.writer(parse_sheet_rows(_replay(spark, data_dir, "sheet_rows"))))
    return job.table.read()


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed updates and return the latest published value for each key."""
    job = LatestValueSink(spark, new_work_folder(spark, "latest_values"))
    catch_up(job.writer(_replay(spark, data_dir, "emission_updates")))
    return job.latest.read().drop("published_at")


def stream_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each country's daily totals and 30-day rolling average as new days and revisions arrive."""
    spark = get_session_for_table(spark, data_dir, "daily_emissions")
    job = RollingAverageSink(
        read_facts(spark, data_dir), new_work_folder(spark, "rolling_averages")
    )
    catch_up(job.writer(_replay(spark, data_dir, "emission_updates")))
    averages = round_columns(job.table.read(), total=2, rolling_avg=2)
    return averages.withColumnsRenamed(
        {"total": "daily_mtco2", "rolling_avg": "rolling_30d_avg"}
    )


def stream_next_day_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each stored forest's next-day forecast whenever its country receives an update."""
    trees = read_table(spark, data_dir, "forest_trees")
    job = NextDayForecastSink(
        read_facts(spark, data_dir), trees, new_work_folder(spark, "next_day_forecasts")
    )
    catch_up(job.writer(_replay(spark, data_dir, "emission_updates")))
    return job.table.read()


def stream_model_refit(
    spark: SparkSession,
    data_dir: str,
    period_days: int = 30,
    feed: str = "emission_updates",
) -> DataFrame:
    """Replay the feed and return each country's boosted model versions with their out-of-sample errors.

    A model is refitted and replaced when it underperforms the naive previous-day baseline. Refit timing depends on
    the data seen so far, so the feed is replayed in publication order and drift is checked every ``period_days``.
    """
    updates = read_table(spark, data_dir, feed)
    folder = new_work_folder(spark, "refits")
    job = DriftRefitSink(
        read_facts(spark, data_dir), TREE_MODELS[BOOSTING], DriftRule(), folder
    )
    for stream in replay_in_order(
        updates, "published_at", f"{folder}/feed", period_days
    ):
        catch_up(job.writer(stream))
    return job.model_history()


def stream_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the feed's volume, invalid updates and lag per publication date."""
    updates = _replay_with_state(spark, data_dir, "emission_updates")
    monitor = publication_monitor(spark, updates, new_work_folder(spark, "publication"))
    catch_up(monitor.writer())
    return monitor.table.read()


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly error metrics per model and country as scored predictions arrive."""
    predictions = _replay_with_state(spark, data_dir, "forecast_log")
    monitor = accuracy_monitor(spark, predictions, new_work_folder(spark, "accuracy"))
    catch_up(monitor.writer())
    return monitor.table.read()

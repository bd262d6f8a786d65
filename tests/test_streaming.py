"""Tests that streams restarted after a mid-batch failure produce the same results as uninterrupted runs."""

import datetime
import itertools

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from panelcast.models.estimators import BoostedTrees
from panelcast.plans import ingest, streams, streams_sql
from panelcast.plans.revisions_sql import IS_USABLE
from panelcast.plans.tables import (
    SCHEMAS,
    read_selected_countries,
    read_table,
    restore_workbooks,
)
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.workbooks import watch_workbook_files
from panelcast.streaming import ingest as streaming_ingest
from panelcast.streaming.feed import LatestValueSink
from panelcast.streaming.refit import DriftRefitSink, DriftRule
from panelcast.streaming.runner import catch_up, replay, replay_in_order
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_panel_df,
    make_seasonal_series,
    make_series_rows,
    sql,
    collect_tuples,
)


def inject_failure_after_call(
    monkeypatch, target, attr_name: str, call_no: int
) -> None:
    """Patch a function to raise after call number `call_no` completes, before the stream can commit the batch."""
    original_func = getattr(target, attr_name)
    call_counter = itertools.count(1)

    def failing_wrapper(*args):
        original_func(*args)
        if next(call_counter) == call_no:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(target, attr_name, failing_wrapper)


def stop_and_resume(writer) -> None:
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        catch_up(writer)
    catch_up(writer)


@pytest.mark.parametrize(
    ("name", "upsert_no"),
    [
        ("stream_sheet_keep_first", 2),
        ("stream_fact_upsert", 1),
        ("stream_rolling_average", 3),
        ("stream_next_day_scoring", 4),
        ("stream_publication_lag", 2),
        ("stream_forecast_accuracy", 2),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, monkeypatch, awkward_dir, name, upsert_no
):
    inject_failure_after_call(monkeypatch, KeyedTable, "upsert", upsert_no)
    monkeypatch.setattr(streams, "catch_up", stop_and_resume)
    assert_matches_sql(
        getattr(streams, name)(spark, awkward_dir),
        awkward_dir,
        getattr(streams_sql, name.upper()),
    )


def test_invalid_updates_are_quarantined_exactly_once(
    spark, monkeypatch, awkward_dir, tmp_path
):
    inject_failure_after_call(monkeypatch, KeyedTable, "upsert", 2)
    stream_df = replay(
        read_table(spark, awkward_dir, "emission_updates"), f"{tmp_path}/feed"
    )
    stop_and_resume(LatestValueSink(spark, str(tmp_path)).writer(stream_df))
    quarantined_df = spark.read.parquet(f"{tmp_path}/unusable")
    assert quarantined_df.select("batch_id").distinct().count() == 3
    assert_matches_sql(
        quarantined_df.drop("batch_id"),
        awkward_dir,
        f"FROM emission_updates WHERE NOT {IS_USABLE}",
    )


def test_workbooks_are_staged_exactly_once(spark, monkeypatch, sample_dir, tmp_path):
    inject_failure_after_call(monkeypatch, streaming_ingest, "write_batch", 3)
    sink = streaming_ingest.WorkbookIngestSink(
        spark, str(tmp_path), read_selected_countries(spark, sample_dir)
    )
    stop_and_resume(
        sink.writer(
            watch_workbook_files(
                spark, restore_workbooks(spark, sample_dir), files_per_batch=15
            )
        )
    )
    assert_same_rows(
        collect_tuples(sink.staging()),
        collect_tuples(ingest.workbook_to_clean_csv(spark, sample_dir)),
        tolerance=0,
    )
    assert_matches_sql(
        sink.ledger().select("file_id"), sample_dir, "SELECT file_id FROM workbooks"
    )


def test_ingest_ledger_records_loaded_and_skipped_files(spark, awkward_dir):
    total = make_seasonal_series(80, 9).sum()
    loaded_rows = [
        (9, "loaded", 80, 0, 80, total),
        (10, "loaded", 12, 3, 8, 20.0),
        (-1, "loaded", 0, 0, 0, 0.0),
    ]
    skipped_rows = [(file_id, "skipped", 0, 0, 0, 0.0) for file_id in range(11, 15)]
    assert_same_rows(
        collect_tuples(streams.stream_workbook_ingest(spark, awkward_dir)),
        loaded_rows + skipped_rows,
    )


@pytest.mark.parametrize(
    "stopped_upsert_no", [2, 3], ids=["before the swap", "after the swap"]
)
def test_model_is_replaced_only_on_drift(
    spark, monkeypatch, tmp_path, stopped_upsert_no
):
    inject_failure_after_call(monkeypatch, KeyedTable, "upsert", stopped_upsert_no)
    values = make_seasonal_series(190, seed=1)
    rows = make_series_rows("Steady", values) + make_series_rows(
        "Drifting", np.where(np.arange(190) < 100, values, 3 * values)
    )
    rows += make_series_rows("Late starter", values[60:], first_day=60)
    noon = datetime.time(12)
    update_rows = [
        (i, datetime.datetime.combine(row[0], noon), *row)
        for i, row in enumerate(rows)
        if row[0] >= day(100)
    ]
    facts_df = make_panel_df(spark, [row for row in rows if row[0] < day(100)])

    updates_df = spark.createDataFrame(update_rows, SCHEMAS["emission_updates"])
    for period_no, stream_df in enumerate(
        replay_in_order(updates_df, "published_at", f"{tmp_path}/feed", period_days=30)
    ):
        sink = DriftRefitSink(
            facts_df, BoostedTrees(n_trees=60), DriftRule(), str(tmp_path)
        )
        (catch_up if period_no else stop_and_resume)(sink.writer(stream_df))

    history = sorted(sink.model_history().collect())
    assert [(*row[:4], row.is_current) for row in history] == [
        ("Drifting", 1, day(99), 30, False),
        ("Drifting", 2, day(129), 60, True),
        ("Late starter", 1, day(159), 30, True),
        ("Steady", 1, day(99), 90, True),
    ]
    assert history[1].mae < history[1].naive_mae < history[0].mae


@pytest.mark.parametrize(
    ("period_days", "delivered"), [(7, [2, 3, 4]), (30, [3, 4]), (100, [4])]
)
def test_replays_feed_once_per_publication_period(
    spark, tmp_path, period_days, delivered
):
    feed_df = spark.createDataFrame(
        [(day(offset),) for offset in (0, 6, 7, 70)], "published_on date"
    )
    period_streams = replay_in_order(
        feed_df, "published_on", str(tmp_path), period_days
    )
    assert [
        spark.read.parquet(str(tmp_path)).count() for _ in period_streams
    ] == delivered


def test_each_country_with_sufficient_history_has_one_current_model(spark, tiny_dir):
    current_models_df = (
        streams.stream_model_refit(spark, tiny_dir)
        .filter("is_current")
        .select("country")
    )
    eligible_countries_sql = "SELECT country FROM daily_emissions GROUP BY country HAVING max(obs_date) - min(obs_date) >= 89"
    assert_same_rows(
        collect_tuples(current_models_df),
        sql(
            tiny_dir, streams_sql.with_revised_facts(eligible_countries_sql)
        ).fetchall(),
    )

"""Tests that incremental refreshes scan only data an update batch can affect and match a full rebuild."""

import re

import pytest

from panelcast import EMISSIONS, ForecastConfig
from panelcast.jobs import refresh
from panelcast.operators import analytics, reach
from panelcast.operators.features import build_feature_table
from panelcast.operators.joins import upsert_rows
from panelcast.operators.series import daily_series
from panelcast.session import stored
from tests.support import (
    assert_same_rows,
    day,
    make_panel_df,
    get_query_plan,
    make_seasonal_series,
    make_series_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def facts(spark):
    rows = make_series_rows("Full", make_seasonal_series(600, 1)) + make_series_rows(
        "Other", make_seasonal_series(600, 2)
    )
    rows += make_series_rows("Gap", make_seasonal_series(100, 3)) + make_series_rows(
        "Gap", make_seasonal_series(100, 4), first_day=500
    )
    return stored(make_panel_df(spark, rows), "facts")


@pytest.fixture
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", 5000)


def revised(spark, facts, day_offsets: dict[str, int]):
    updates_df = stored(
        make_panel_df(
            spark,
            [
                (day(offset), country, "Power", 99.0)
                for country, offset in day_offsets.items()
            ],
        ),
        "touched",
    )
    return upsert_rows(facts, updates_df, EMISSIONS.key), updates_df


def get_table_filters(plan: str, table: str) -> list[str]:
    filters = re.findall(rf"Location: .*/{table}-.*\n(.*)", plan)
    assert filters
    return filters


def test_affected_month_filters_are_pushed_down(spark, facts):
    _, updates_df = revised(spark, facts, {"Full": 3, "Gap": 40, "Other": 590})
    filtered_df = reach.filter_to_affected_months(facts, updates_df, EMISSIONS)
    date_ranges = re.findall(
        r"GreaterThanOrEqual\(obs_date,(\S+?)\),LessThanOrEqual\(obs_date,(\S+?)\)",
        get_query_plan(filtered_df),
    )
    assert date_ranges == [("2024-01-01", "2024-02-29"), ("2025-08-01", "2025-08-31")]


def test_pushdown_filters_oldest_revisions_by_entity_and_others_by_shared_date(
    spark, monkeypatch, facts
):
    monkeypatch.setattr(reach, "_MOST_NAMES_IN_FILTER", 1)
    start_dates_df = reach.find_lookback_starts(
        *revised(spark, facts, {"Full": 3, "Gap": 502, "Other": 590}), 5, EMISSIONS
    )
    assert dict(collect_tuples(start_dates_df.select("country", "start"))) == {
        "Full": None,
        "Gap": day(97),
        "Other": day(585),
    }
    filtered_df = reach.filter_from_start_dates(facts, start_dates_df, EMISSIONS)
    assert (
        f"Or(EqualTo(country,Full),GreaterThanOrEqual(obs_date,{day(97)}))"
        in get_query_plan(filtered_df)
    )
    assert dict(collect_tuples(filtered_df.groupBy("country").count())) == {
        "Full": 600,
        "Gap": 103,
        "Other": 15,
    }


@pytest.mark.usefixtures("whole_plans")
def test_feature_refresh_near_long_gap_prunes_scans_and_matches_rebuild(spark, facts):
    before_df = stored(build_feature_table(daily_series(facts)), "features")
    current_df, updates_df = revised(spark, facts, {"Gap": 500})
    changes_df = refresh.compute_changed_features(
        before_df, current_df, updates_df, EMISSIONS, ForecastConfig()
    )
    for filters in get_table_filters(
        get_query_plan(changes_df), "facts"
    ) + get_table_filters(get_query_plan(changes_df), "features"):
        assert (
            "EqualTo(country,Gap)" in filters
            and f"GreaterThanOrEqual(obs_date,{day(69)})" in filters
        )
    after_df = upsert_rows(before_df, changes_df, ["country", "obs_date"])
    assert_same_rows(
        collect_tuples(after_df),
        collect_tuples(build_feature_table(daily_series(current_df))),
    )


@pytest.mark.usefixtures("whole_plans")
def test_rolling_averages_are_recomputed_with_one_window_lookback(spark, facts):
    def compute_averages(panel_df):
        return analytics.with_rolling_average(
            analytics.daily_totals(panel_df).drop("n_rows")
        )

    before_df, (current_df, updates_df) = stored(
        compute_averages(facts), "averages"
    ), revised(spark, facts, {"Gap": 502})
    changes_df = refresh.compute_changed_averages(
        before_df, current_df, updates_df, EMISSIONS
    )
    assert all(
        f"GreaterThanOrEqual(obs_date,{day(73)})" in filters
        for filters in get_table_filters(get_query_plan(changes_df), "averages")
    )
    assert all(
        "LessThanOrEqual(obs_date,2025-05-31)" in filters
        for filters in get_table_filters(get_query_plan(changes_df), "facts")
    )
    assert changes_df.count() == 30
    assert_same_rows(
        collect_tuples(upsert_rows(before_df, changes_df, ["country", "obs_date"])),
        collect_tuples(compute_averages(current_df)),
    )


@pytest.mark.usefixtures("whole_plans", "without_broadcasts")
def test_feature_refresh_for_large_batch_aggregates_once_and_matches_rebuild(
    spark, facts
):
    before_df = stored(build_feature_table(daily_series(facts)), "features")
    current_df, updates_df = revised(spark, facts, {"Gap": 500, "Full": 3})
    changes_df = refresh.compute_changed_features(
        before_df, current_df, updates_df, EMISSIONS, ForecastConfig()
    )
    assert "/facts-" not in get_query_plan(changes_df)
    after_df = upsert_rows(
        before_df, stored(changes_df, "changes"), ["country", "obs_date"]
    )
    assert_same_rows(
        collect_tuples(after_df),
        collect_tuples(build_feature_table(daily_series(current_df))),
    )

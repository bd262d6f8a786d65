"""Tests that large update batches are merged into a base table with a single shuffle."""

import datetime
import re

import pytest

from panelcast.config import EMISSIONS
from panelcast.jobs import refresh
from tests.support import (
    assert_same_rows,
    day,
    make_panel_df,
    get_query_plan,
    make_series_rows,
    collect_tuples,
)

UNCHANGED_ROWS = [*make_series_rows("B", [3.0]) * 2, (None, "B", None, 4.0)]
EXPECTED_MERGED_ROWS = [
    *((*row, "unchanged") for row in UNCHANGED_ROWS),
    (day(0), "A", "Power", 7.0, "updated"),
    (day(1), "A", "Power", 8.0, "inserted"),
]


@pytest.fixture
def revised(spark, tmp_path, without_broadcasts):
    table = refresh.get_or_create_mutable_facts(
        make_panel_df(spark, make_series_rows("A", [1.0]) + UNCHANGED_ROWS),
        str(tmp_path),
    )
    schema = f"update_id long, published_at timestamp_ntz, {EMISSIONS.schema}"
    for month, values in ((2, [7.0]), (1, [6.0, 8.0])):
        rows = [
            (month, datetime.datetime(2025, month, 1), *row)
            for row in make_series_rows("A", values)
        ]
        refresh.apply_updates(table, spark.createDataFrame(rows, schema))
    return table


def shuffles_of(frame) -> list[str]:
    frame.collect()
    return re.findall(
        r"- Exchange (\w+)",
        get_query_plan(frame, "simple").partition("Initial Plan")[0],
    )


def test_merge_on_read_shuffles_table_once(revised):
    merged_df = refresh.with_change_kind(revised.read())
    assert shuffles_of(merged_df) == ["hashpartitioning"]
    assert_same_rows(collect_tuples(merged_df), EXPECTED_MERGED_ROWS)


def test_compaction_shuffles_table_once(revised, monkeypatch):
    written_dfs = []
    with monkeypatch.context() as patch:
        patch.setattr(revised, "_write", lambda df, *_: written_dfs.append(df))
        revised.compact()
    assert list(map(shuffles_of, written_dfs)) == [["rangepartitioning"]]
    assert len(revised.compact()) == 3
    assert_same_rows(
        collect_tuples(refresh.with_change_kind(revised.read())), EXPECTED_MERGED_ROWS
    )

"""Tests that full-table shuffles use more partitions as the table grows, without changing query results."""

import pytest

from panelcast.operators.tuning import get_tuned_session
from panelcast.plans.tables import read_facts
from panelcast.session import shuffle_partitions
from tests.support import assert_matches_sql, collect_tuples
from tests.test_queries_against_sql import QUERIES, SQL_STATEMENTS

WHOLE_TABLE_QUERIES = [
    "revision_upsert",
    "compacted_revisions",
    "incremental_feature_refresh",
    "duplicate_key_conflicts",
    "constraint_violations",
    "sheet_full_refresh",
    "stream_rolling_average",
]


@pytest.fixture
def small_tasks(spark, monkeypatch, setting, tiny_dir):
    """Configure one shuffle partition and a target task size of one third of the fact rows."""
    setting("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(
        "panelcast.operators.tuning._ROWS_PER_TASK",
        read_facts(spark, tiny_dir).count() // 3,
    )


def test_tuned_session_scales_with_row_count_and_preserves_other_config(spark, setting):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    assert get_tuned_session(spark.range(10)) is spark
    sessions = [
        get_tuned_session(spark.range(n_rows)) for n_rows in (5_000_000, 10_000_000)
    ]
    assert [shuffle_partitions(session) for session in (spark, *sessions)] == [
        8,
        10,
        20,
    ]
    assert sessions[0].conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("name", WHOLE_TABLE_QUERIES)
def test_shuffle_partitions_scale_with_table_size(spark, tiny_dir, name):
    result_df = QUERIES[name](spark, tiny_dir)
    assert shuffle_partitions(result_df.sparkSession) > shuffle_partitions(spark) == 1
    assert_matches_sql(result_df, tiny_dir, SQL_STATEMENTS[name])

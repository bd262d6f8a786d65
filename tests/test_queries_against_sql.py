"""Compare every query that has a SQL equivalent against DuckDB on sample data, edge cases and empty tables."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest
from panelcast.plans.catalog import named_queries
from tests.support import assert_matches_sql

QUERIES = named_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
QUERIES_REQUIRING_DATA = {
    "explorer_kpis",
    "explorer_pages",
    "workbook_to_clean_csv",
    "target_forecast_run",
}


def compare(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name])


def run_checks_concurrently(request, check) -> dict[str, Future]:
    """Run ``check`` concurrently for selected tests using the fixture. Running small jobs serially leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(check, name)
            for name in (test.callspec.params["name"] for test in reversed(tests))
        }


@pytest.fixture(scope="module")
def on_sample_data(request, spark, sample_dir):
    return run_checks_concurrently(request, partial(compare, spark, sample_dir))


@pytest.fixture(scope="module")
def on_edge_cases(request, spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return run_checks_concurrently(request, partial(compare, session, awkward_dir))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_sample_data(on_sample_data, name):
    on_sample_data[name].result()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_edge_cases_with_shuffle_joins(on_edge_cases, name):
    on_edge_cases[name].result()

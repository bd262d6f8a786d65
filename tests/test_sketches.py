"""Tests for approximate quantiles and distinct counts against exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.sketches import distinct_profile
from panelcast.plans import analytics, ingest
from panelcast.plans.ingest_sql import COMPLETE_SHEET_ROWS
from tests.support import sql, collect_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates_df, exact_groups, probabilities) -> None:
    groups = {
        (key1, key2): np.array(values) for key1, key2, values in exact_groups.fetchall()
    }
    rows = collect_tuples(estimates_df)
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for key1, key2, n_rows, *quantiles in rows:
        values = groups[key1, key2]
        assert n_rows == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            assert quantile in values
            assert (
                np.mean(values < quantile) <= probability + 0.01
                and np.mean(values <= quantile) >= probability - 0.01
            )


def test_sector_quantiles(spark, data_dir):
    statement = "SELECT sector, strftime(obs_date, '%Y-%m'), list(mtco2_per_day) FROM daily_emissions GROUP BY ALL"
    assert_quantiles(
        analytics.approx_sector_quantiles(spark, data_dir),
        sql(data_dir, statement),
        [0.5, 0.9, 0.99],
    )


def test_sheet_profile(spark, data_dir):
    statement = f"""
        SELECT sector, count(*), count(DISTINCT country), count(DISTINCT obs_date),
               count(DISTINCT (obs_date, country, sector))
        FROM ({COMPLETE_SHEET_ROWS}) GROUP BY ROLLUP (sector)
    """
    exact_counts = {row[:2]: row[2:] for row in sql(data_dir, statement).fetchall()}
    approx_counts = {
        row[:2]: row[2:]
        for row in collect_tuples(ingest.approx_sheet_profile(spark, data_dir))
    }
    assert approx_counts == {
        key: pytest.approx(counts, rel=0.05) for key, counts in exact_counts.items()
    }


def test_distinct_profile_ignores_duplicates_and_order_above_sketch_capacity(spark):
    input_df = spark.range(60_000, numPartitions=1).select(
        F.date_from_unix_date((F.col("id") % 500).cast("int")).alias("obs_date"),
        F.col("id").cast("string").alias("country"),
        F.lit("Power").alias("sector"),
    )
    baseline, with_duplicates = (
        set(collect_tuples(distinct_profile(df).drop("n_rows")))
        for df in (input_df, input_df.union(input_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert all(
        estimates == pytest.approx([60_000, 500, 60_000], rel=0.05)
        for _, *estimates in baseline
    )

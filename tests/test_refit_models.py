"""Tests that the drift monitor stores each model losslessly as a single packed row."""

import pytest

from panelcast.models.estimators import BoostedTrees
from panelcast.operators import forests
from panelcast.operators.features import build_feature_table
from panelcast.operators.histories import pack_histories
from panelcast.operators.series import daily_series
from panelcast.sources.keyed_table import KeyedTable
from panelcast.streaming.refit import DriftRefitSink, DriftRule
from tests.support import (
    make_panel_df,
    get_query_plan,
    make_seasonal_series,
    make_series_rows,
    collect_tuples,
)

BOOSTING_MODEL = BoostedTrees(n_trees=20)


@pytest.fixture
def facts(spark):
    return make_panel_df(
        spark,
        make_series_rows("A", make_seasonal_series(100, seed=1))
        + make_series_rows("B", make_seasonal_series(120, seed=2)),
    )


def test_packed_models_use_one_row_each_and_match_unpacked_predictions(facts, tmp_path):
    models_df = DriftRefitSink(
        facts, BOOSTING_MODEL, DriftRule(), str(tmp_path)
    ).models.read()
    series_df = daily_series(facts)
    assert models_df.count() == 2

    expected_df = forests.predict(
        build_feature_table(series_df),
        forests.fit_forests(pack_histories(series_df), BOOSTING_MODEL),
    )
    scored_df = forests.predict_packed(
        build_feature_table(series_df), models_df
    ).select("country", "obs_date", "y", "prediction")
    assert get_query_plan(scored_df, "simple").count("ArrowEvalPython") == 1
    assert sorted(collect_tuples(scored_df)) == sorted(collect_tuples(expected_df))


def test_existing_models_in_row_per_tree_format_are_preserved(spark, facts, tmp_path):
    trees_df = forests.fit_forests(
        pack_histories(daily_series(facts)), BoostedTrees(n_trees=3)
    )
    KeyedTable(
        spark, f"{tmp_path}/models", trees_df.schema, ["country", "tree_id"]
    ).create_if_absent(trees_df)
    loaded_df = forests.unpack_forests(
        DriftRefitSink(facts, BOOSTING_MODEL, DriftRule(), str(tmp_path)).models.read()
    )
    assert sorted(collect_tuples(loaded_df.select(trees_df.columns))) == sorted(
        collect_tuples(trees_df)
    )

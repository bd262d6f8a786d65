"""Tests for which training columns the pooled model shuffles and materializes."""

import re

from panelcast.operators import pooled
from tests.support import make_panel_df, get_query_plan, make_series_rows


def test_shuffles_only_raw_lags_and_materializes_only_relative_lags(spark, monkeypatch):
    original_materialize = pooled.materialize
    calls = []

    def materialize_spy(df):
        calls.append((df.columns, get_query_plan(df)))
        return original_materialize(df)

    monkeypatch.setattr(pooled, "materialize", materialize_spy)
    pooled.pooled_forecast(
        make_panel_df(spark, make_series_rows("A", range(32))),
        pooled.build_pooled_forest(),
    )
    [(columns, plan)] = calls
    shuffle_input = re.findall(r"\) Exchange\nInput .*", plan)[-1]
    assert re.findall(r"\w*lag_\d+", shuffle_input) == ["lag_1", "lag_7", "lag_30"]
    assert [name for name in columns if "lag_" in name] == [
        "relative_lag_1",
        "relative_lag_7",
        "relative_lag_30",
    ]

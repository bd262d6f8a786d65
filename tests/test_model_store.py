"""Tests that model persistence is compact and lossless."""

from panelcast.jobs import model_store
from panelcast.models.estimators import RandomForest
from panelcast.operators import forests
from panelcast.operators.histories import pack_histories
from panelcast.operators.series import daily_series
from tests.support import (
    make_panel_df,
    make_seasonal_series,
    make_series_rows,
    collect_tuples,
)


def test_saved_forest_is_compact_and_round_trips(spark, tmp_path):
    series_df = daily_series(
        make_panel_df(spark, make_series_rows("A", make_seasonal_series(300, seed=1)))
    )
    estimator = RandomForest()
    model_dir = str(tmp_path)
    model_store.save_missing_models(series_df, estimator, model_dir)
    saved_df = model_store.read_models(spark, model_dir)
    fitted_df = forests.fit_forests(pack_histories(series_df), estimator)
    trees = collect_tuples(saved_df.select(fitted_df.columns))
    assert trees == collect_tuples(fitted_df)
    assert sum(path.stat().st_size for path in tmp_path.glob("part-*")) < 7 * sum(
        len(tree[-1]) for tree in trees
    )

    forecast_df = model_store.forecast_next_day(series_df, estimator, model_dir).select(
        "country", "obs_date", "prediction"
    )
    assert collect_tuples(forecast_df) == collect_tuples(
        forests.predict_next_day(series_df, saved_df)
    )

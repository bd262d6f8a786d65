"""Tests for how hyperparameter search batches series for an estimator."""

from types import SimpleNamespace

import numpy as np

from panelcast.operators.model_search import search_hyperparameters
from panelcast.operators.series import daily_series
from tests.support import make_panel_df, make_series_rows, collect_tuples


def test_series_with_same_best_params_are_refitted_in_one_batch(spark, monkeypatch):
    class BatchSizeOffsetEstimator:
        """Stub estimator that predicts the previous day's value plus the number of series in the fit batch."""

        def fit_each(self, samples):
            return [SimpleNamespace(predict=lambda x: x[:, 0] + len(samples))] * len(
                samples
            )

    monkeypatch.setattr(
        "panelcast.operators.histories.compute_partitions", lambda df: 1
    )
    rows = [
        row
        for level, country in enumerate("ABC")
        for row in make_series_rows(country, np.full(100, level))
    ]
    results_df = search_hyperparameters(
        daily_series(make_panel_df(spark, rows)),
        [(1, 30)],
        {"off": BatchSizeOffsetEstimator()},
    )
    assert sorted(collect_tuples(results_df.select("country", "test_rmse"))) == [
        (country, 3.0) for country in "ABC"
    ]

"""Test that batched ARIMA fits share optimizer steps without affecting per-series results."""

import numpy as np

from panelcast.models import arima
from panelcast.operators import backtest
from panelcast.operators.histories import History
from tests.support import make_seasonal_series


def test_batch_needs_no_more_likelihood_calls_than_single_series(monkeypatch):
    original_log_likelihood = arima._log_likelihood
    call_counts = []

    def log_likelihood_spy(*args):
        call_counts[-1] += 1
        return original_log_likelihood(*args)

    monkeypatch.setattr(arima, "_log_likelihood", log_likelihood_spy)
    history = History(make_seasonal_series(150, seed=1), np.empty((150, 0)), 120)
    for n_series in (1, 5):
        call_counts.append(0)
        assert len(list(backtest._forecast_arima([history] * n_series))) == n_series
    assert call_counts[1] == call_counts[0] > 0


def test_batched_fits_match_individual_fits():
    def summarize_fits(fits: dict) -> dict:
        return {
            order: (*fit.ar, *fit.ma, fit.log_likelihood, fit.has_converged)
            for order, fit in fits.items()
        }

    invalid_series = [
        np.full(90, 0.1),
        np.array([1.0, 2.0]),
        np.append(make_seasonal_series(90, seed=1), np.nan),
    ]
    batch = [
        make_seasonal_series(400, seed=2),
        *invalid_series,
        1e-9 * make_seasonal_series(30, seed=3),
        make_seasonal_series(129, seed=4).cumsum(),
    ]
    batch_fits = arima.fit_orders_batch(batch)
    assert list(map(len, batch_fits)) == [4, 0, 0, 0, 4, 4]
    assert list(map(summarize_fits, batch_fits)) == [
        summarize_fits(arima.fit_orders(levels)) for levels in batch
    ]

"""Test that ARIMA filters a series once for all coefficient sets that differ only in their AR terms."""

import numpy as np

from panelcast.models import arima


def test_filter_is_reused_across_ar_terms_but_not_across_series(monkeypatch):
    rng = np.random.default_rng(0)
    original_irfft = np.fft.irfft
    batch_sizes = []
    series = {
        0: arima._Series.of(rng.normal(size=200)),
        2: arima._Series.of(rng.normal(size=40)),
    }
    params = np.array(
        [
            [0.1, 0, 0.3, 0.2],
            [0.1, 0, 0.4, 0.2],
            [0.2, 0, 0.3, 0.2],
            [0.1, 0.5, 0.3, 0.2],
        ]
        * 2
    )
    series_ids = np.array([0, 2]).repeat(4)
    expected = [
        arima._log_likelihood(series, series_ids[[i]], params[[i]])[0] for i in range(8)
    ]

    def irfft_spy(spectra):
        batch_sizes.append(len(spectra))
        return original_irfft(spectra)

    monkeypatch.setattr(np.fft, "irfft", irfft_spy)
    np.testing.assert_allclose(
        arima._log_likelihood(series, series_ids, params), expected, rtol=1e-14
    )
    assert batch_sizes == [2, 2]

"""Augmented Dickey-Fuller (ADF) test regression."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A column is collinear with the preceding ones if its orthogonal component, relative to its norm, is below this.
_TOLERANCE = 1e-9


def dickey_fuller(levels: np.ndarray) -> tuple[int, float] | None:
    """Return the lag order that minimises AIC, and the t-statistic of the lagged level at that order.

    Return None if the series is too short or constant, or if the fit is singular or perfect.
    """
    max_lags = min(math.ceil(12 * (len(levels) / 100) ** 0.25), len(levels) // 2 - 2)
    if max_lags < 0 or np.ptp(levels) == 0:
        return None
    levels = levels / np.ptp(levels)
    # The candidate models are nested, so one QR factorisation gives the residual sum of squares for all of them.
    r_factor, is_independent = _qr_factorise(levels, max_lags)
    rss = np.cumsum(r_factor[:1:-1, -1] ** 2)[::-1]
    with np.errstate(divide="ignore"):
        aic = (len(levels) - 1 - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1)
    lags = int(
        np.where(np.logical_and.accumulate(is_independent)[1:-1], aic, np.inf).argmin()
    )

    r_factor, is_independent = _qr_factorise(levels, lags)
    if not is_independent.all():
        return None
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(len(levels) - 2 * lags - 3)
    return lags, float(
        level_row @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(level_row))
    )


def _qr_factorise(levels: np.ndarray, lags: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the R factor of [constant, lagged level, lagged diffs, diff] and a mask of linearly independent columns."""
    diffs = sliding_window_view(np.diff(levels), lags + 1)[:, ::-1]
    lagged_level = levels[lags:-1] - levels[lags]
    matrix = np.column_stack(
        [np.ones(len(diffs)), lagged_level, diffs[:, 1:], diffs[:, 0]]
    )
    r_factor = np.linalg.qr(matrix, mode="r")
    return r_factor, np.abs(r_factor.diagonal()) > _TOLERANCE * np.linalg.norm(
        matrix, axis=0
    )

"""ARIMA(p, 1, q) without drift for p, q <= 2, fitted by exact Gaussian maximum likelihood.

Filtering the daily differences with zero initial conditions gives residuals that differ from the true innovations
only by the impulse response to two unknown presample terms. Integrating those out (Ljung and Box, 1979) yields
the exact likelihood without a loop over days, vectorized across many coefficient sets.
"""

import warnings
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np

ORDERS = ((1, 1), (1, 2), (2, 1), (2, 2))

# Bounds on the partial autocorrelations, which keep every fit stationary and invertible.
_AR_LIMIT, _MA_LIMIT = 1 - 1e-6, 1 - 1e-4
_DIFFERENCE_STEP = 2e-4
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 100
# Number of impulse response terms computed for all series at once; more would not fit in the CPU cache.
_SHARED_ECHO_TERMS = 65


class ArimaFit(NamedTuple):
    ar: np.ndarray
    ma: np.ndarray
    log_likelihood: float
    has_converged: bool = True

    @property
    def aic(self) -> float:
        return -2 * self.log_likelihood + 2 * (len(self.ar) + len(self.ma) + 1)


class _Series(NamedTuple):
    """Daily differences scaled by their maximum absolute value, and their FFT, zero-padded for convolution."""

    changes: np.ndarray
    scale: float
    spectrum: np.ndarray

    @classmethod
    def of(cls, diffs: np.ndarray) -> "_Series":
        scale = np.abs(diffs).max()
        return cls(
            diffs / scale,
            scale,
            np.fft.rfft(diffs / scale, 256 * -(-len(diffs) // 128)),
        )


def fit_orders(levels: np.ndarray) -> dict[tuple[int, int], ArimaFit]:
    """Fit each order in ``ORDERS``, omitting any that fail. A constant series yields an empty result."""
    return fit_orders_batch([levels])[0]


def fit_orders_batch(batch: list[np.ndarray]) -> list[dict[tuple[int, int], ArimaFit]]:
    """Fit several series as in ``fit_orders``, optimizing them together to amortize NumPy's call overhead."""
    fits = [{} for _ in batch]
    optima = [{} for _ in batch]
    diffs_by_series = dict(enumerate(map(np.diff, batch)))
    with np.errstate(all="ignore"):
        series = {
            idx: _Series.of(diffs)
            for idx, diffs in diffs_by_series.items()
            if len(diffs) >= 2 and diffs.any()
        }
    for p, q in ORDERS if series else ():
        free_dims = [*range(p), *range(2, 2 + q)]
        starts = []
        for idx in series:
            # Warm-start from the lower orders' optima so that a higher order never fits worse.
            nested = [
                point
                for (i, j), point in optima[idx].items()
                if i <= p and j <= q and i + j == p + q - 1
            ]
            starts += [
                (idx, point) for point in nested or [[0.0, 0, 0, 0], [0.5, 0, 1.0, 0]]
            ]
        owners, points = map(np.array, zip(*starts))
        with np.errstate(all="ignore"):
            points, values, is_improving = _maximize_newton(
                partial(_log_likelihood, series), owners, points, free_dims
            )
        for idx, (diffs, scale, _) in series.items():
            rows = (owners == idx).nonzero()[0]
            best = rows[values[rows].argmax()]
            has_converged = not is_improving[rows].any()
            if not np.isfinite(values[best]):
                continue
            optima[idx][p, q] = points[best]
            (ar, ma), loglik = _to_arma_coefficients(points[best, None]), float(
                values[best] - len(diffs) * np.log(scale)
            )
            fits[idx][p, q] = ArimaFit(ar[:p, 0], ma[:q, 0], loglik, has_converged)
            if not has_converged:
                warnings.warn(
                    f"ARIMA({p}, 1, {q}) was still improving after {_MAX_ITERATIONS} steps",
                    stacklevel=2,
                )
    return fits


def predict_differences(
    fit: ArimaFit, diffs: np.ndarray, horizon: int = 0
) -> np.ndarray:
    """Return one-step-ahead Kalman filter predictions of ``diffs``, followed by a forecast for ``horizon`` days."""
    (ar_1, ar_2), (ma_1, ma_2) = (
        [*terms.tolist(), 0.0][:2] for terms in (fit.ar, fit.ma)
    )
    var_1, var_2, cov = map(
        float, _initial_covariance(np.array([ar_1, ar_2]), np.array([ma_1, ma_2]))
    )
    state_1, state_2, predictions = 0.0, 0.0, []
    for observed in diffs.tolist() + [None] * horizon:
        predictions.append(state_1)
        diff = state_1 if observed is None else observed
        error_var = 1 + var_1
        innovation = (diff - state_1) / error_var
        state_1 = ar_1 * diff + (ma_1 + cov) * innovation + state_2
        state_2 = ar_2 * diff + ma_2 * innovation
        var_1 = var_1 / error_var
        var_2 = var_2 - cov**2 / error_var
        cov = cov / error_var
        var_1, var_2, cov = (
            ma_1**2 * var_1 - 2 * ma_1 * cov + var_2,
            ma_2**2 * var_1,
            ma_2 * (ma_1 * var_1 - cov),
        )
    return np.array(predictions)


def _to_arma_coefficients(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map unconstrained points to ARMA coefficients via partial autocorrelations (Monahan, 1984).

    The MA terms use sine because, unlike tanh, it reaches the bound, where an over-differenced series has its optimum.
    """
    ar_pacf = _AR_LIMIT * np.tanh(points.T[:2])
    ma_pacf = _MA_LIMIT * np.sin(points.T[2:])
    return np.array([ar_pacf[0] * (1 - ar_pacf[1]), ar_pacf[1]]), np.array(
        [ma_pacf[0] * (ma_pacf[1] - 1), -ma_pacf[1]]
    )


def _initial_covariance(ar, ma):
    """Return the variances and covariance of the presample contributions to the first two differences.

    Assumes unit innovation variance.
    """
    first, second = ar + ma
    rho = ar[0] / (1 - ar[1])
    pure_ar_variance = 1 / ((1 - rho**2) * (1 - ar[1] ** 2))
    var_1 = pure_ar_variance * (first**2 + second**2 + 2 * rho * first * second)
    lag_covariance = pure_ar_variance * (
        rho * (first**2 + second**2) + first * second * (1 + ar[0] * rho + ar[1])
    )
    return (
        var_1,
        ar[1] ** 2 * var_1 + second**2,
        ar[1] * lag_covariance + first * second,
    )


def _log_likelihood(
    series: dict[int, _Series], owners: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Compute the exact log-likelihood at each point, with the innovation variance profiled out.

    ``owners`` holds the series index of each point and must be sorted.
    """
    ar, ma = _to_arma_coefficients(points)
    filters, filter_ids = _distinct_filters(owners, ma)
    initial_response = np.column_stack(
        [np.ones(filters.shape[1]), -filters[0], filters[0] ** 2 - filters[1]]
    )
    response = _extend_impulse_response(initial_response, filters, _SHARED_ECHO_TERMS)
    n = np.empty(len(points))
    products = np.empty((6, len(points)))
    series_ids, starts = np.unique(owners, return_index=True)
    for idx, rows, span in zip(
        series_ids, _slices(starts), _slices(np.minimum.reduceat(filter_ids, starts))
    ):
        n[rows], local_ids = len(series[idx].changes), filter_ids[rows] - span.start
        products[:, rows] = _inner_products(
            series[idx], response[span], ar[:, rows], filters[:, span], local_ids
        )

    # 2 x 2 regression of the residuals on the impulse response and its lag, using the presample terms' prior.
    var_1, var_2, cov = _initial_covariance(ar, ma)
    h11, h22, h12, r1, r2, rss = products
    cov_det = np.maximum(var_1 * var_2 - cov**2, 0)
    determinant = (
        1 + var_1 * h11 + var_2 * h22 + 2 * cov * h12 + cov_det * (h11 * h22 - h12**2)
    )
    explained = (
        r1**2 * (var_1 + cov_det * h22)
        + r2**2 * (var_2 + cov_det * h11)
        + 2 * r1 * r2 * (cov - cov_det * h12)
    )
    variance = (rss - explained / determinant) / n
    loglik = -n / 2 * (np.log(2 * np.pi * variance) + 1) - np.log(determinant) / 2
    return np.where(np.isfinite(loglik), loglik, -np.inf)


def _distinct_filters(
    owners: np.ndarray, ma: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate MA coefficients within each series, returning the distinct filters and each point's filter index.

    Points that differ only in their AR terms share a filter.
    """
    keys = np.array([*ma, owners])
    order = np.lexsort(keys)
    filter_ids = np.empty(len(owners), dtype=np.intp)
    is_new = np.append(True, np.diff(keys[:, order]).any(axis=0))
    filter_ids[order] = is_new.cumsum() - 1
    return ma[:, order[is_new]], filter_ids


def _slices(starts: np.ndarray) -> Iterator[slice]:
    return map(slice, starts, [*starts[1:], None])


def _extend_impulse_response(
    response: np.ndarray, ma: np.ndarray, n: int
) -> np.ndarray:
    """Extend the impulse response of the inverse MA filter to ``n`` terms.

    Each iteration uses the last two known terms to roughly double the length.
    """
    result = np.empty((len(response), n))
    end = min(n, response.shape[1])
    result[:, :end] = response[:, :end]
    while n_new := min(end - 1, n - end):
        last = result[:, end - 1, None]
        previous = ma[1, :, None] * result[:, end - 2, None]
        np.subtract(
            last * result[:, 1 : n_new + 1],
            previous * result[:, :n_new],
            out=result[:, end : end + n_new],
        )
        end += n_new
    return result


def _inner_products(
    series: _Series,
    response: np.ndarray,
    ar: np.ndarray,
    ma: np.ndarray,
    ma_ids: np.ndarray,
) -> list:
    """Compute the likelihood's inner products of the impulse response, its lag and the residuals for one series.

    The series is filtered once per ``ma`` filter and its ``response``. ``ma_ids`` maps each ``ar`` to its filter.
    """
    n = len(series.changes)
    fft_size = 2 * (len(series.spectrum) - 1)
    response = _extend_impulse_response(response, ma, n)
    # Pad explicitly, because NumPy only vectorizes the FFT across rows that are already padded.
    padded = np.zeros((len(response), fft_size))
    padded[:, :n] = response
    filtered = np.fft.irfft(np.fft.rfft(padded) * series.spectrum)[ma_ids, :n]
    resid = filtered.copy()
    response = response.take(ma_ids, axis=0)
    lagged = response[:, :-1]
    resid[:, 1:] -= ar[0, :, None] * filtered[:, :-1]
    resid[:, 2:] -= ar[1, :, None] * filtered[:, :-2]
    gram_terms = [
        np.vecdot(response, response),
        np.vecdot(lagged, lagged),
        np.vecdot(response[:, 1:], lagged),
    ]
    return [
        *gram_terms,
        np.vecdot(response, resid),
        np.vecdot(lagged, resid[:, 1:]),
        np.vecdot(resid, resid),
    ]


def _maximize_newton(
    objective, owners: np.ndarray, starts: np.ndarray, free_dims: list[int]
) -> tuple[np.ndarray, ...]:
    """Maximize ``objective`` over ``free_dims`` with damped Newton steps.

    For each starting point, return the final point, its objective value and whether it was still improving.
    """
    k = len(free_dims)
    axes = np.eye(starts.shape[1])[free_dims]
    i, j = np.array(list(combinations(range(k), 2))).T
    stencil = _DIFFERENCE_STEP * np.vstack([axes, -axes, axes[i] + axes[j]])
    radii = np.array([3.0, 0.6, 0.12, 0.02, 0.002])[:, None]
    points = starts.copy()
    values = objective(owners, starts)
    active = np.isfinite(values).nonzero()[0]

    def evaluate_steps(steps):
        candidates = points[active, None] + steps
        return objective(
            owners[active].repeat(candidates.shape[1]), np.vstack(candidates)
        ).reshape(len(active), -1)

    for _ in range(_MAX_ITERATIONS):
        if not len(active):
            break
        deltas = np.nan_to_num(
            evaluate_steps(stencil) - values[active, None], neginf=0.0
        )
        forward = deltas[:, :k]
        backward = deltas[:, k : 2 * k]
        mixed = deltas[:, 2 * k :]
        hessian = (forward + backward)[:, None] * np.eye(k)
        hessian[:, j, i] = mixed - forward[:, i] - forward[:, j]
        # Take the Newton step along each principal axis, capped at a trust radius; try several radii.
        curvature, basis = np.linalg.eigh(-hessian / _DIFFERENCE_STEP**2)
        gradient = (forward - backward)[:, None] / (
            2 * _DIFFERENCE_STEP
        ) @ basis + 1e-12
        steps = (
            gradient
            / np.maximum(curvature[:, None], np.abs(gradient) / radii)
            @ basis.mT
            @ axes
        )
        candidate_values = evaluate_steps(steps)
        gain = candidate_values.max(axis=1) - values[active]
        points[active] += (
            steps[np.arange(len(active)), candidate_values.argmax(axis=1)]
            * (gain > 0)[:, None]
        )
        values[active] += gain.clip(min=0)
        active = active[gain > _TOLERANCE]
    return points, values, np.isin(np.arange(len(points)), active)

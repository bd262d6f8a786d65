"""Per-series statistical diagnostics: stationarity tests and ARIMA order selection."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.models.arima import ORDERS, fit_orders
from panelcast.models.unit_root import dickey_fuller
from panelcast.operators.histories import (
    Columns,
    History,
    map_histories,
    pack_histories,
)

# MacKinnon's (1994) approximation of the Dickey-Fuller distribution with a constant: polynomial
# coefficients (lowest power first) for test statistics on either side of the knot, and their valid range.
_LEFT_TAIL_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_RIGHT_TAIL_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
_LOWEST, _KNOT, _HIGHEST = -18.83, -1.61, 2.74


def stationarity(
    series: DataFrame, spec: PanelSpec = EMISSIONS, alpha: float = 0.05
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each full series. Results are null if the regression is degenerate."""
    histories = pack_histories(series, spec, features=False)
    adf_results = map_histories(
        histories, _run_adf_tests, "used_lag int, adf_stat double, p_value double"
    )
    return adf_results.drop("first_date", "split_no").withColumn(
        "is_stationary", F.col("p_value") < alpha
    )


def _run_adf_tests(histories: list[History]) -> Iterator[Columns]:
    for history in histories:
        lag, statistic = dickey_fuller(history.y) or (None, None)
        yield {
            "used_lag": [lag],
            "adf_stat": [statistic],
            "p_value": [None if lag is None else _p_value(statistic)],
        }


def _p_value(statistic: float) -> float:
    if not _LOWEST <= statistic <= _HIGHEST:
        return float(statistic > _HIGHEST)
    z = np.polynomial.polynomial.polyval(
        statistic,
        _LEFT_TAIL_COEFFICIENTS if statistic <= _KNOT else _RIGHT_TAIL_COEFFICIENTS,
    )
    return math.erfc(-z / math.sqrt(2)) / 2


def arima_orders(
    series: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit all four ARIMA orders on the days before each series' split day. ``is_selected`` flags the lowest AIC."""
    fits = map_histories(
        pack_histories(series, spec, config, features=False),
        _fit_arima_per_series,
        "p int, q int, n_train bigint, ar array<double>, ma array<double>, log_likelihood double, aic double,"
        " has_converged boolean",
    )
    aic_window = Window.partitionBy(*spec.series_key).orderBy(
        F.asc_nulls_last("aic"), "p", "q"
    )
    is_selected = (F.row_number().over(aic_window) == 1) & F.col("aic").isNotNull()
    return fits.drop("first_date", "split_no").withColumn("is_selected", is_selected)


def _fit_arima_per_series(histories: list[History]) -> Iterator[Columns]:
    p, q = zip(*ORDERS)
    for history in histories:
        fits = fit_orders(history.y[: history.split_no])
        estimates = {
            name: [
                getattr(fits[order], name) if order in fits else None
                for order in ORDERS
            ]
            for name in ("ar", "ma", "log_likelihood", "aic", "has_converged")
        }
        yield {"p": p, "q": q, "n_train": [history.split_no] * len(ORDERS), **estimates}

"""Slow reference implementations of the models and the workbook reader, written directly from their definitions."""

import contextlib
import datetime
import html
import io
import itertools
import math
import re
import zipfile

import numpy as np
import pandas as pd

from panelcast.config import DEFAULT_CONFIG
from tests.support import SHEET_HEADERS

FEATURES = DEFAULT_CONFIG.features


def daily_series(
    data_dir: str, group_by: str | list[str] = "country", min_days: int = 90
) -> dict[object, pd.Series]:
    facts = pd.read_parquet(f"{data_dir}/daily_emissions.parquet").astype(
        {"obs_date": "datetime64[ns]"}
    )
    totals = {
        key: rows.groupby("obs_date")["mtco2_per_day"].agg(math.fsum)
        for key, rows in facts.groupby(group_by)
    }
    interpolated = {
        key: values.resample("D").mean().interpolate() for key, values in totals.items()
    }
    return {
        key: values for key, values in interpolated.items() if len(values) >= min_days
    }


def predictors(history: np.ndarray, obs_date: pd.Timestamp) -> list[float]:
    return [
        history[-1],
        history[-7],
        history[-30],
        np.mean(history[-7:]),
        np.std(history[-7:], ddof=1),
        obs_date.weekday(),
        obs_date.month,
    ]


def predictor_rows(series: pd.Series, start: int, end: int | None = None) -> np.ndarray:
    return np.array(
        [
            predictors(series.values[:i], series.index[i])
            for i in range(start, end or len(series))
        ]
    )


def split_no(series: pd.Series) -> int:
    return 4 * len(series) // 5


def metrics(actual, prediction) -> tuple[float, float, float, float]:
    actual, errors = np.asarray(actual), np.abs(np.subtract(actual, prediction))
    r2 = (
        1 - np.sum(errors**2) / np.sum((actual - actual.mean()) ** 2)
        if np.ptp(actual)
        else float(not errors.any())
    )
    mape = 100 * np.mean(errors / np.maximum(np.abs(actual), np.finfo(float).eps))
    return float(r2), math.sqrt(np.mean(errors**2)), float(errors.mean()), float(mape)


def tree_predictions(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, max_depth: int, l2: float = 0.0
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its predictions for ``x_test``."""
    best_gain, best_split = 1e-10, None
    for feature in range(x.shape[1] if max_depth else 0):
        for low, high in itertools.pairwise(np.unique(x[:, feature])):
            left_mask = x[:, feature] <= low
            gain = sum(
                y[mask].sum() ** 2 / (mask.sum() + l2)
                for mask in (left_mask, ~left_mask)
            ) - y.sum() ** 2 / (len(y) + l2)
            if gain > best_gain + 1e-10:
                best_gain = gain
                best_split = (feature, (low + high) / 2)
    predictions = np.full(len(x_test), y.sum() / (len(y) + l2))
    for compare in (np.less_equal, np.greater) if best_split else ():
        train_mask = compare(x[:, best_split[0]], best_split[1])
        test_mask = compare(x_test[:, best_split[0]], best_split[1])
        predictions[test_mask] = tree_predictions(
            x[train_mask], y[train_mask], x_test[test_mask], max_depth - 1, l2
        )
    return predictions


def expected_leaf_value(
    nodes: list[dict], row: list[float], coalition: frozenset[str], node_index: int = 0
) -> float:
    node = nodes[node_index]
    if node["feature"] is None:
        return node["node_value"]
    children = [node["left_node"], node["right_node"]]
    if node["feature"] in coalition:
        return expected_leaf_value(
            nodes,
            row,
            coalition,
            children[int(row[FEATURES.index(node["feature"])] > node["threshold"])],
        )
    return (
        sum(
            nodes[child]["cover"] * expected_leaf_value(nodes, row, coalition, child)
            for child in children
        )
        / node["cover"]
    )


def coalition_value(
    forest: list[list[dict]],
    row: list[float],
    coalition: frozenset[str] = frozenset(FEATURES),
) -> float:
    return math.fsum(
        expected_leaf_value(nodes, row, coalition) for nodes in forest
    ) / len(forest)


def shapley_values(forest: list[list[dict]], row: list[float]) -> list[float]:
    """Return each feature's weighted mean marginal contribution over all subsets of the other features."""
    n = len(FEATURES)
    subsets = [
        frozenset(subset)
        for size in range(n + 1)
        for subset in itertools.combinations(FEATURES, size)
    ]
    payoffs = {subset: coalition_value(forest, row, subset) for subset in subsets}
    return [
        sum(
            (payoffs[s | {feature}] - payoffs[s]) / (n * math.comb(n - 1, len(s)))
            for s in subsets
            if feature not in s
        )
        for feature in FEATURES
    ]


def arma_covariance(ar, ma, n: int) -> np.ndarray:
    """Return the covariance matrix of n consecutive ARMA observations with unit innovation variance."""
    transition = np.eye(3, k=1)
    loading = np.append([1.0, *ma], [0.0] * (2 - len(ma)))
    transition[: len(ar), 0] = ar
    state_cov = np.linalg.solve(
        np.eye(9) - np.kron(transition, transition), np.kron(loading, loading)
    ).reshape(3, 3)
    autocovariances = [
        lagged[0, 0]
        for lagged in itertools.accumulate(
            range(n), lambda acc, _: transition @ acc, initial=state_cov
        )
    ]
    return np.array(autocovariances)[
        np.abs(np.subtract.outer(np.arange(n), np.arange(n)))
    ]


def arma_log_likelihood(diffs: np.ndarray, ar, ma) -> float:
    n = len(diffs)
    covariance = arma_covariance(ar, ma, len(diffs))
    variance = diffs @ np.linalg.solve(covariance, diffs) / n
    return (
        -n / 2 * (math.log(2 * math.pi * variance) + 1)
        - np.linalg.slogdet(covariance)[1] / 2
    )


def arma_expectation(observed: np.ndarray, ar, ma, horizon: int) -> np.ndarray:
    n = len(observed)
    covariance = arma_covariance(ar, ma, len(observed) + horizon)
    return covariance[n:, :n] @ np.linalg.solve(covariance[:n, :n], observed)


def dickey_fuller(levels: np.ndarray) -> tuple[int, float]:
    diffs = np.diff(levels)
    max_lags = math.ceil(12 * (len(levels) / 100) ** 0.25)

    def fit_ols(lags: int, start: int) -> tuple[float, float]:
        x = np.array(
            [[1, levels[t], *diffs[t - lags : t]] for t in range(start, len(diffs))]
        )
        coefficients = np.linalg.lstsq(x, diffs[start:])[0]
        rss = np.sum((diffs[start:] - x @ coefficients) ** 2)
        std_error = math.sqrt(rss / (len(x) - lags - 2) * np.linalg.inv(x.T @ x)[1, 1])
        return len(x) * math.log(rss) + 2 * lags, coefficients[1] / std_error

    best_lags = min(range(max_lags + 1), key=lambda lags: fit_ols(lags, max_lags)[0])
    return best_lags, float(fit_ols(best_lags, best_lags)[1])


def workbook_rows(content: bytes) -> list[tuple]:
    """Parse a workbook into typed rows using regular expressions. Only simple XML markup is supported."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}
    sheet = re.search(r'name="datas" sheetId="(\d+)"', parts["xl/workbook.xml"])
    shared_strings = re.findall(
        r"<si><t[^>]*>(.*?)</t>", parts.get("xl/sharedStrings.xml", "")
    )
    epoch = (
        datetime.date(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else datetime.date(1899, 12, 30)
    )
    xml = parts[f"xl/worksheets/sheet{sheet[1]}.xml"] if sheet else ""
    rows = {1: {}}
    for column, row_no, attributes, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', xml
    ):
        text = re.sub("<[^>]*>", "", body)
        text = html.unescape(
            shared_strings[int(text)] if 't="s"' in attributes else text
        )
        if text:
            rows.setdefault(int(row_no), {})[column] = (
                text if "t=" in attributes else float(text)
            )

    def parse_date(cell) -> datetime.date | None:
        for date_format in ("%d/%m/%Y", "%Y-%m-%d"):
            with contextlib.suppress(ValueError):
                return datetime.datetime.strptime(
                    str(cell).strip(" "), date_format
                ).date()
        return (
            epoch + datetime.timedelta(int(cell)) if isinstance(cell, float) else None
        )

    def parse_number(cell) -> float | None:
        with contextlib.suppress(TypeError, ValueError):
            return (
                float(cell)
                if str(cell).isascii() and math.isfinite(float(cell))
                else None
            )

    columns = {header: column for column, header in rows.pop(1).items()}
    if not set(SHEET_HEADERS) <= columns.keys():
        return []
    selected_cells = {
        row_no: [cells.get(columns[header]) for header in SHEET_HEADERS]
        for row_no, cells in rows.items()
    }
    return [
        (n, parse_date(c[1]), c[0], c[2], parse_number(c[3]))
        for n, c in selected_cells.items()
        if c != [None] * 4
    ]

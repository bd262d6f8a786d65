"""Sums, ratios and rounding."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Adding and then subtracting this number rounds a double to a multiple of 2**-20.
_COARSE_GRID = 1.5 * 2.0**32
# Every double at or above this threshold is an integer.
_INTEGER_ONLY_THRESHOLD = 2.0**52


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_finite(column: Column | str) -> Column:
    """Return false for NaN (which Spark orders above infinity) and both infinities, and null for null input."""
    return F.abs(column) < float("inf")


def stable_sum(column: Column | str) -> Column:
    """Sum doubles independently of row order and partitioning.

    A plain sum differs in its low-order bits between runs, which is enough to break a tie in a ranking or
    change a tree split. Each value is therefore split into a coarse part and a remainder. For totals below
    2**33 both parts have spare precision, so they sum with negligible rounding error, and both support
    map-side aggregation. Larger totals are as accurate as a plain sum.
    """
    value = as_column(column)
    coarse = (value + _COARSE_GRID) - _COARSE_GRID
    return F.sum(coarse) + F.sum(value - coarse)


def stable_sum_local(values: np.ndarray) -> float:
    """Compute ``stable_sum`` over a NumPy array, for use inside a task."""
    coarse = (values + _COARSE_GRID) - _COARSE_GRID
    return coarse.sum() + (values - coarse).sum()


def mean_and_stddev(values: Sequence[float]) -> tuple[float, float]:
    """Return the mean and sample stddev, bit-identical to a Spark window's. Constant input has a stddev of 0."""
    total = mean = m2 = 0.0
    for count, value in enumerate(values, start=1):
        delta = value - mean
        total = total + value
        mean = mean + delta / count
        m2 = m2 + delta * (delta - delta / count)
    return total / len(values), math.sqrt(m2 / (len(values) - 1))


def deterministic_sum(df: DataFrame, column: str) -> Column:
    """Sum a column reproducibly, using an exact sum for decimals and ``stable_sum`` otherwise."""
    return (
        F.sum(column)
        if isinstance(df.schema[column].dataType, DecimalType)
        else stable_sum(column)
    )


def round_half_away(column: Column | str, digits: int) -> Column:
    """Round a double or decimal half away from zero and return a double, avoiding string conversion."""
    value = as_column(column)
    scaled = F.abs(value) * 10**digits
    rounded = F.signum(value) * F.floor(scaled + 0.5) / 10**digits
    return F.when(scaled < _INTEGER_ONLY_THRESHOLD, rounded + 0.0).otherwise(value)


def round_half_even(column: Column | str, digits: int) -> Column:
    """Round half to even, matching NumPy."""
    return F.rint(as_column(column) * 10.0**digits) / 10.0**digits + 0.0


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return F.try_divide(100 * as_column(part), as_column(total))


def percent_change(current: Column | str, previous: Column | str) -> Column:
    return percent(as_column(current) - as_column(previous), previous)

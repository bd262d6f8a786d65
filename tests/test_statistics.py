"""Tests for forecast comparison and anomaly detection."""

import itertools
import math

import numpy as np
import pytest

from panelcast.operators.anomalies import detect_anomalies
from tests.support import day, make_panel_df, sql, collect_tuples


def test_detects_anomalies_only_with_sufficient_same_weekday_history(spark):
    # The eight baseline values have a median of 4.5 and a median absolute deviation (MAD) of 2.
    baseline = [(day(7 * week), float(week + 1)) for week in range(8)]
    cases = {
        "high": (56, 24.6),
        "at the limit": (56, 24.5),
        "low": (84, -16.0),
        "too late": (91, 99.0),
    }
    cases["other weekday"] = (57, 99.0)
    rows = [
        (obs_date, name, "Power", x)
        for name, (offset, value) in cases.items()
        for obs_date, x in [*baseline, (day(offset), value)]
    ]
    assert sorted(collect_tuples(detect_anomalies(make_panel_df(spark, rows)))) == [
        (day(56), "high", "Power", 24.6, 8, 4.5, 2.0, "high"),
        (day(84), "low", "Power", -16.0, 8, 4.5, 2.0, "low"),
    ]

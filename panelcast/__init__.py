"""Cleaning, analytics and forecasting of daily panel data on Apache Spark."""

import sys

from pyspark import cloudpickle

from panelcast.config import EMISSIONS, ForecastConfig, PanelSpec

__all__ = ["EMISSIONS", "ForecastConfig", "PanelSpec"]

# Pickle the few functions that run in Python workers by value, so executors need NumPy and
# PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

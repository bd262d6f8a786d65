"""Detect spikes and drops that pass data cleaning but distort totals and models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.operators.tuning import where_last

_ROUNDING_TOLERANCE = 1e-9


def detect_anomalies(
    panel: DataFrame,
    spec: PanelSpec = EMISSIONS,
    n_weeks: int = 12,
    min_periods: int = 8,
    mad_threshold: float = 10.0,
) -> DataFrame:
    """Return rows more than ``mad_threshold`` median absolute deviations (MAD) from their baseline median.

    A row's baseline is the values for the same entity, category and weekday over the previous ``n_weeks``, so later
    dates never change a result. ``expected`` is the baseline median and ``spread`` is its MAD; both are robust to a
    few outliers. Rows with fewer than ``min_periods`` baseline values are skipped.
    """
    weekday_window = Window.partitionBy(
        spec.entity, spec.category, F.weekday(spec.date)
    ).orderBy(F.unix_date(spec.date))
    baseline_values = F.sort_array(
        F.collect_list(spec.value).over(weekday_window.rangeBetween(-7 * n_weeks, -7))
    )
    with_baseline = (
        panel.select(*spec.columns, baseline_values.alias("peers"))
        .withColumn("n_peers", F.size("peers").cast("long"))
        .transform(where_last, F.col("n_peers") >= min_periods)
        .withColumn("expected", _median("peers"))
        .withColumn(
            "distances",
            F.sort_array(F.transform("peers", lambda x: F.abs(x - F.col("expected")))),
        )
        .select(
            *spec.columns, "n_peers", "expected", _median("distances").alias("spread")
        )
    )
    deviation = F.col(spec.value) - F.col("expected")
    anomalies = where_last(
        with_baseline,
        F.abs(deviation) > mad_threshold * F.col("spread") + _ROUNDING_TOLERANCE,
    )
    return anomalies.withColumn(
        "direction", F.when(deviation > 0, "high").otherwise("low")
    )


def _median(sorted_values: str) -> Column:
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2

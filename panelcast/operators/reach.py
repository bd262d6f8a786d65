"""Select the part of a long history that an incremental batch can affect, so that the scan skips the rest.

A join alone prunes no files, so each selection also adds a bounded literal predicate that is pushed down to Parquet.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import PanelSpec
from panelcast.functions.periods import month_start
from panelcast.operators.joins import skew_aware_join
from panelcast.session import stored

_MOST_NAMES_IN_FILTER = 100


def filter_to_affected_months(
    df: DataFrame, changed_df: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Filter ``df`` to the months present in ``changed_df``. The predicate has at most one date range per month."""
    months = (
        changed_df.select(month_start(spec.date), F.last_day(spec.date))
        .distinct()
        .collect()
    )
    date_ranges = []
    for start_date, end_date in sorted(months):
        if date_ranges and (start_date - date_ranges[-1][1]).days == 1:
            start_date = date_ranges.pop()[0]
        date_ranges.append((start_date, end_date))
    return df.filter(
        _any_of([F.col(spec.date).between(*bounds) for bounds in date_ranges])
    )


def filter_from_start_dates(
    df: DataFrame, starts: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Return the rows of each series in ``starts`` on or after its ``start``, or all of them if ``start`` is null.

    The pushed-down predicate lists the entities with the earliest start dates and uses one cutoff date for the
    rest, so a few old corrections do not trigger a scan of every series' history.
    """

    def on_or_after(start: datetime.date | None) -> Column:
        return F.lit(True) if start is None else F.col(spec.date) >= start

    earliest_starts = (
        starts.select(spec.entity, "start")
        .orderBy("start")
        .take(_MOST_NAMES_IN_FILTER + 1)
    )
    entities = [entity for entity, _ in earliest_starts[:_MOST_NAMES_IN_FILTER]]
    entity_filter = [
        F.col(spec.entity).isin(entities) & on_or_after(row.start)
        for row in earliest_starts[:1]
    ]
    date_filter = [
        on_or_after(row.start) for row in earliest_starts[_MOST_NAMES_IN_FILTER:]
    ]
    salt_by = [name for name in spec.key if name in df.columns]
    joined = skew_aware_join(
        df.filter(_any_of(entity_filter + date_filter)),
        starts,
        spec.series_key,
        spread_by=salt_by,
    )
    return joined.filter(
        F.col("start").isNull() | (F.col(spec.date) >= F.col("start"))
    ).drop("start")


def find_lookback_starts(
    observed_df: DataFrame, changed_df: DataFrame, n_days: int, spec: PanelSpec
) -> DataFrame:
    """Return each changed series' ``first_touched`` date and its ``start``, ``n_days`` observed days earlier.

    ``start`` is null if there are fewer observed days. A short lookback window is searched first; only series with
    gaps or short histories fall back to an unbounded search.
    """
    key = spec.series_key

    def find_starts(series: DataFrame) -> DataFrame:
        days = filter_from_start_dates(observed_df, series, spec).filter(
            F.col(spec.date) < F.col("first_touched")
        )
        days = days.select(*key, F.col(spec.date).alias("start")).distinct()
        ranked = days.withColumn(
            "days_back",
            F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("start"))),
        )
        starts = ranked.filter(F.col("days_back") == n_days).drop("days_back")
        return stored(series.drop("start").join(starts, key, "left"), "reach")

    first_changes = stored(
        changed_df.groupBy(*key).agg(F.min(spec.date).alias("first_touched")), "touched"
    )
    bounded = find_starts(
        first_changes.withColumn("start", F.date_sub("first_touched", 2 * n_days))
    )
    missing = bounded.filter(F.col("start").isNull())
    return (
        bounded
        if missing.isEmpty()
        else bounded.filter(F.col("start").isNotNull()).union(find_starts(missing))
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine ``conditions`` with OR as a balanced tree, so the expression stays shallow for long lists."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])

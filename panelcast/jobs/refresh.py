"""Idempotent incremental refreshes of stored tables after revisions.

Derived tables are refreshed from ``current_df``, the facts with all revisions applied, and ``updates_df``, the
rows of the latest batch, which determine what to recompute.
"""

from dataclasses import replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.functions.periods import month_start
from panelcast.operators import analytics, forests
from panelcast.operators.features import build_feature_table
from panelcast.operators.reach import (
    filter_to_affected_months,
    find_lookback_starts,
    filter_from_start_dates,
)
from panelcast.operators.revisions import latest_versions, filter_valid_updates
from panelcast.operators.series import daily_series, series_window
from panelcast.operators.tuning import fits_broadcast
from panelcast.session import materialize, stored
from panelcast.sources.keyed_table import KeyedTable

# A feature whose absolute difference is within this tolerance counts as unchanged.
FEATURE_TOLERANCE = 1e-7


def _get_or_create_table(
    df: DataFrame, folder: str, key: list[str], date: str | None, resolve=None
) -> KeyedTable:
    """Return the table in ``folder``. ``df`` is evaluated and written only if the table does not exist yet."""
    table = KeyedTable(df.sparkSession, folder, df.schema, key, date, resolve)
    table.create_if_absent(df)
    return table


def get_or_create_mutable_facts(
    facts_df: DataFrame, folder: str, spec: PanelSpec = EMISSIONS
) -> KeyedTable:
    """Return a writable copy of ``facts_df`` that tracks each row's original ``loaded_value`` and current version."""
    null_version = {
        "published_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("long"),
    }
    initial_df = facts_df.select(spec.columns).withColumns(
        {"loaded_value": F.col(spec.value), **null_version}
    )
    resolve_latest = partial(
        latest_versions, spec=spec, also=[F.max("loaded_value").alias("loaded_value")]
    )
    return _get_or_create_table(initial_df, folder, spec.key, spec.date, resolve_latest)


def apply_updates(
    table: KeyedTable, updates_df: DataFrame, spec: PanelSpec = EMISSIONS
) -> None:
    """Upsert the valid updates into the mutable fact table. An older version never replaces a newer one."""
    table.upsert(
        filter_valid_updates(updates_df, spec).withColumn(
            "loaded_value", F.lit(None).cast("double")
        )
    )


def with_change_kind(revised_df: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Return the mutable facts as a panel with each row labelled ``inserted``, ``updated`` or ``unchanged``."""
    loaded_value = F.col("loaded_value")
    change_kind = (
        F.when(loaded_value.isNull(), "inserted")
        .when(loaded_value != F.col(spec.value), "updated")
        .otherwise("unchanged")
    )
    return revised_df.select(*spec.columns, change_kind.alias("change_kind"))


def get_or_create_monthly_totals(
    facts_df: DataFrame, folder: str, spec: PanelSpec = EMISSIONS
) -> KeyedTable:
    monthly_df = analytics.monthly_totals(facts_df, spec).withColumn(
        "was_refreshed", F.lit(False)
    )
    return _get_or_create_table(
        monthly_df, folder, [spec.entity, "month"], date="month"
    )


def refresh_monthly_totals(
    table: KeyedTable,
    current_df: DataFrame,
    updates_df: DataFrame,
    spec: PanelSpec = EMISSIONS,
) -> None:
    """Recompute and upsert totals only for the (entity, month) pairs in ``updates_df``."""
    month = month_start(spec.date).alias("month")
    months_df = updates_df.select(spec.entity, month).distinct()
    affected_df = (
        filter_to_affected_months(current_df, updates_df, spec)
        .select("*", month)
        .join(months_df, table.key, "left_semi")
    )
    table.upsert(
        analytics.monthly_totals(affected_df, spec).withColumn(
            "was_refreshed", F.lit(True)
        )
    )


def get_or_create_features(
    facts_df: DataFrame,
    folder: str,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> KeyedTable:
    features_df = build_feature_table(daily_series(facts_df, spec), spec, config)
    return _get_or_create_table(
        features_df, folder, [*spec.series_key, spec.date], date=spec.date
    )


def refresh_features(
    table: KeyedTable,
    current_df: DataFrame,
    updates_df: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Upsert and return the new or changed feature rows, with their ``change_kind``."""
    changes_df = materialize(
        compute_changed_features(table.read(), current_df, updates_df, spec, config)
    )
    table.upsert(changes_df)
    return changes_df


def compute_changed_features(
    features_df: DataFrame,
    current_df: DataFrame,
    updates_df: DataFrame,
    spec: PanelSpec,
    config: ForecastConfig,
) -> DataFrame:
    """Recompute the updated series' features from the start of their lookback window and diff against ``features_df``.

    A revision can affect a preceding gap of any length, but nothing earlier than the previous observed day.
    """
    daily_key = [*spec.series_key, spec.date]
    if not fits_broadcast(updates_df.select(spec.key)):
        # With updates too large to broadcast, every scan of the current facts shuffles them, so aggregate only once.
        totals_df = analytics.totals_by(current_df, daily_key, spec).select(
            *daily_key, F.col("total").alias(spec.value)
        )
        updated_keys_df = updates_df.select(spec.series_key).distinct()
        current_df = stored(
            totals_df.join(updated_keys_df, spec.series_key, "left_semi"),
            "touched-totals",
        )
    starts_df = find_lookback_starts(current_df, updates_df, config.warm_up + 1, spec)
    recomputed_df = build_feature_table(
        daily_series(filter_from_start_dates(current_df, starts_df, spec), spec),
        spec,
        config,
    )
    value_columns = ["y", *config.history_features]
    existing_df = filter_from_start_dates(features_df, starts_df, spec).select(
        *daily_key, F.struct(*value_columns).alias("stored")
    )
    has_changed = reduce(
        or_,
        (
            F.abs(F.col(name) - F.col("stored")[name]) > FEATURE_TOLERANCE
            for name in value_columns
        ),
    )
    change_kind = F.when(F.col("stored").isNull(), "inserted").when(
        has_changed, "updated"
    )
    diff_df = recomputed_df.join(existing_df, daily_key, "left").select(
        *recomputed_df.columns, change_kind.alias("change_kind")
    )
    return diff_df.filter(F.col("change_kind").isNotNull())


def get_or_create_rolling_averages(
    facts_df: DataFrame, folder: str, spec: PanelSpec = EMISSIONS
) -> KeyedTable:
    """Return the table of daily totals and rolling averages, stored unrounded so later refreshes can reuse them."""
    averages_df = analytics.with_rolling_average(
        analytics.daily_totals(facts_df, spec).drop("n_rows"), spec
    )
    return _get_or_create_table(
        averages_df, folder, [spec.entity, spec.date], date=spec.date
    )


def refresh_rolling_averages(
    table: KeyedTable,
    current_df: DataFrame,
    updates_df: DataFrame,
    spec: PanelSpec = EMISSIONS,
) -> None:
    """Recompute totals for the updated days and upsert them along with the later rolling averages they change."""
    table.upsert(compute_changed_averages(table.read(), current_df, updates_df, spec))


def compute_changed_averages(
    averages_df: DataFrame,
    current_df: DataFrame,
    updates_df: DataFrame,
    spec: PanelSpec,
) -> DataFrame:
    """Return the new or changed daily totals and rolling averages.

    Facts are read only for the updated days, and ``averages_df`` from one window before each entity's first updated day.
    """
    spec, daily_key, value_columns = (
        replace(spec, per_category=False),
        [spec.entity, spec.date],
        ["total", "rolling_avg"],
    )
    days_df = stored(updates_df.select(daily_key).distinct(), "touched-days")
    totals_df = analytics.daily_totals(
        filter_to_affected_months(current_df, days_df, spec).join(
            days_df, daily_key, "left_semi"
        ),
        spec,
    )
    starts_df = find_lookback_starts(
        averages_df, days_df, analytics.ROLLING_DAYS - 1, spec
    )
    joined_df = (
        filter_from_start_dates(averages_df, starts_df, spec)
        .select(*daily_key, F.struct(*value_columns).alias("stored"))
        .join(totals_df, daily_key, "full")
    )
    recomputed_df = analytics.with_rolling_average(
        joined_df.withColumn("total", F.coalesce("total", "stored.total")), spec
    )
    recomputed_df = recomputed_df.withColumn(
        "n_touched_so_far", F.count("n_rows").over(series_window(spec))
    )
    return recomputed_df.filter(
        (F.col("n_touched_so_far") > 0)
        & ~F.col("stored").eqNullSafe(F.struct(*value_columns))
    )


def get_or_create_next_day_forecasts(
    facts_df: DataFrame, trees_df: DataFrame, folder: str, spec: PanelSpec = EMISSIONS
) -> KeyedTable:
    predictions_df = forests.predict_next_day(
        daily_series(facts_df, spec), trees_df, spec
    )
    return _get_or_create_table(predictions_df, folder, spec.series_key, date=None)


def refresh_next_day_forecasts(
    table: KeyedTable,
    trees_df: DataFrame,
    current_df: DataFrame,
    updates_df: DataFrame,
    spec: PanelSpec = EMISSIONS,
) -> None:
    """Recompute and upsert next-day forecasts for the updated entities only."""
    table.upsert(
        forests.predict_next_day(
            daily_series(current_df, spec, only=updates_df), trees_df, spec
        )
    )

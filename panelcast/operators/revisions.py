"""Latest-version and point-in-time queries over the publisher's change feed of new and revised values.

Each update is a panel row with its full new value, an ``update_id`` and the UTC timestamp ``published_at``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.functions.periods import month_start
from panelcast.operators.analytics import totals_by
from panelcast.operators.cleaning import is_storable
from panelcast.operators.tuning import aggregate_by_sorting

VERSION = ("published_at", "update_id")


def filter_valid_updates(updates: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    return updates.filter(is_storable(spec)).select(*spec.columns, *VERSION)


def filter_invalid_updates(
    updates: DataFrame, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    return updates.filter(~is_storable(spec))


def latest_versions(
    usable: DataFrame,
    spec: PanelSpec = EMISSIONS,
    within: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest update per key by ``published_at``, breaking ties by the highest ``update_id``.

    ``within`` lists extra grouping columns, and ``also`` lists extra aggregates to compute for each group.
    """
    latest = F.max(F.struct(*VERSION, spec.value)).alias("latest")
    return (
        aggregate_by_sorting(usable, [*spec.key, *within], latest, *also)
        .select("*", "latest.*")
        .drop("latest")
    )


def totals_as_of(updates: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Return daily totals as of the end of each month with publications, alongside the ``final_total``.

    ``as_of`` is the first day of the following month. Each version is exploded only over the months in which it
    was the latest for its key, which avoids a cross join of updates and months.
    """
    valid_df = filter_valid_updates(updates, spec)
    as_of_df = valid_df.withColumn(
        "as_of", F.add_months(month_start(F.col("published_at").cast("date")), 1)
    )
    month_ends = as_of_df.select(F.collect_set("as_of")).scalar()
    versions = latest_versions(as_of_df, spec, within=["as_of"]).withColumns(
        {
            "replaced": F.lead("as_of").over(
                Window.partitionBy(*spec.key).orderBy("as_of")
            ),
            "month_ends": month_ends,
        }
    )
    valid_to = F.col("replaced")
    valid_dates = F.filter(
        "month_ends",
        lambda day: (day >= F.col("as_of")) & (valid_to.isNull() | (day < valid_to)),
    )
    snapshots = versions.select(*spec.columns, F.explode(valid_dates).alias("as_of"))
    return totals_by(snapshots, ["as_of", spec.entity, spec.date], spec).select(
        "as_of",
        spec.entity,
        spec.date,
        "n_rows",
        F.col("total").alias("known_total"),
        F.max_by("total", "as_of")
        .over(Window.partitionBy(spec.entity, spec.date))
        .alias("final_total"),
    )


def publication_lag(updates: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Summarize a batch or streaming feed's volume and freshness per publication day, deduplicated by ``update_id``."""
    published_on = F.col("published_at").cast("date")
    lag_days = F.when(is_storable(spec), F.datediff(published_on, spec.date))
    lags_df = updates.select(
        "update_id", published_on.alias("published_on"), lag_days.alias("lag")
    )
    deduplicated_df = lags_df.dropDuplicates(["update_id"])
    return deduplicated_df.groupBy("published_on").agg(
        F.count("*").alias("n_updates"),
        F.count_if(F.col("lag").isNull()).alias("n_unusable"),
        F.avg("lag").alias("mean_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )

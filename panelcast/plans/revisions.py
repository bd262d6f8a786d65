"""Batch queries that apply the publisher's revisions to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS
from panelcast.functions.periods import month_label, month_start
from panelcast.jobs import refresh
from panelcast.operators import revisions
from panelcast.operators.joins import upsert_rows
from panelcast.plans.tables import read_facts, read_table, get_session_for_table
from panelcast.session import new_work_folder
from panelcast.sources.parquet import write_parquet


def _load_revised_facts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the facts with the latest revisions upserted, and all valid updates from the feed."""
    valid_updates = revisions.filter_valid_updates(
        read_table(spark, data_dir, "emission_updates")
    )
    return (
        upsert_rows(
            read_facts(spark, data_dir),
            revisions.latest_versions(valid_updates),
            EMISSIONS.key,
        ),
        valid_updates,
    )


def revision_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the feed into a mutable copy of the fact table and return each row with its change type."""
    spark = get_session_for_table(spark, data_dir, "daily_emissions")
    folder = folder or new_work_folder(spark, "revised")
    updates = read_table(spark, data_dir, "emission_updates")
    table = refresh.get_or_create_mutable_facts(
        read_facts(spark, data_dir), f"{folder}/facts"
    )
    write_parquet(revisions.filter_invalid_updates(updates), f"{folder}/unusable")
    refresh.apply_updates(table, updates)
    return refresh.with_change_kind(table.read())


def compacted_revisions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert ``long_feed`` in monthly batches and return the fact table compacted into a single base snapshot."""
    spark = get_session_for_table(spark, data_dir, "daily_emissions")
    table = refresh.get_or_create_mutable_facts(
        read_facts(spark, data_dir), folder or new_work_folder(spark, "compacted")
    )
    feed = read_table(spark, data_dir, "long_feed")
    published_on = F.col("published_at").cast("date")
    for month_bounds in sorted(
        feed.select(month_start(published_on), F.last_day(published_on))
        .distinct()
        .collect()
    ):
        refresh.apply_updates(table, feed.filter(published_on.between(*month_bounds)))
    table.compact()
    return refresh.with_change_kind(table.read())


def daily_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time daily totals as of each month end, alongside the final totals."""
    totals = revisions.totals_as_of(read_table(spark, data_dir, "emission_updates"))
    return totals.withColumnRenamed("n_rows", "n_sectors")


def incremental_monthly_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Recompute only the months affected by the feed and return the stored monthly totals."""
    table = refresh.get_or_create_monthly_totals(
        read_facts(spark, data_dir), folder or new_work_folder(spark, "monthly")
    )
    refresh.refresh_monthly_totals(table, *_load_revised_facts(spark, data_dir))
    year_month = month_label("month").alias("year_month")
    total = F.col("total").alias("total_mtco2")
    return table.read().select("country", year_month, total, "n_rows", "was_refreshed")


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the feature rows added or changed by the feed into the stored feature table and return them."""
    spark = get_session_for_table(spark, data_dir, "daily_emissions")
    table = refresh.get_or_create_features(
        read_facts(spark, data_dir), folder or new_work_folder(spark, "features")
    )
    return refresh.refresh_features(table, *_load_revised_facts(spark, data_dir))

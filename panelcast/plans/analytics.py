"""Descriptive queries of emissions by country, sector and period."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import PanelSpec
from panelcast.functions.numeric import is_finite
from panelcast.jobs import comparisons
from panelcast.operators import analytics, anomalies, sketches
from panelcast.operators.joins import skew_aware_join
from panelcast.operators.suite import stack_analyses, build_standard_analyses
from panelcast.plans.tables import (
    DEFAULT_TARGET,
    REPORT_SECTORS,
    REPORT_YEARS,
    read_facts,
    read_table,
)
from panelcast.session import materialize, new_work_folder

log = logging.getLogger(__name__)

ORDER_REVENUE = PanelSpec(
    date="o_orderdate",
    entity="r_name",
    category="o_orderpriority",
    value="o_totalprice",
)


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's total emissions and its mean per sector and day."""
    totals = analytics.entity_totals(read_facts(spark, data_dir))
    return totals.withColumnsRenamed(
        {"total": "total_mtco2", "avg_row": "avg_sector_day"}
    )


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by emissions and compute each one's share of the global total."""
    ranking = analytics.entity_ranking(read_facts(spark, data_dir))
    return ranking.withColumnsRenamed(
        {"total": "total_mtco2", "pct_share": "pct_of_world"}
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total emissions and the sector count per country and observed day."""
    totals = analytics.daily_totals(read_facts(spark, data_dir))
    return totals.withColumnsRenamed({"total": "daily_total", "n_rows": "n_sectors"})


def monthly_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per country, in long format for trend charts."""
    return analytics.monthly_trend(read_facts(spark, data_dir)).withColumnRenamed(
        "total", "total_mtco2"
    )


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's average daily emissions by day of the week, starting on Sunday."""
    return analytics.weekday_pattern(read_facts(spark, data_dir)).withColumnRenamed(
        "avg_daily", "avg_daily_mtco2"
    )


def year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot emissions to one row per country and one column per report year."""
    return analytics.year_pivot(read_facts(spark, data_dir), REPORT_YEARS)


def sector_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot emissions to one row per country and one column for each of the six report sectors."""
    return analytics.category_matrix(read_facts(spark, data_dir), REPORT_SECTORS)


def sector_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's total and share of emissions per country."""
    shares = analytics.category_breakdown(read_facts(spark, data_dir))
    return shares.withColumnsRenamed(
        {"total": "total_mtco2", "pct_share": "pct_of_country"}
    )


def global_sector_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's share of global emissions."""
    shares = analytics.category_shares(read_facts(spark, data_dir))
    return shares.withColumnsRenamed(
        {"total": "total_mtco2", "pct_share": "pct_of_world"}
    )


def sector_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's share of global emissions by month."""
    shares = analytics.category_share_trend(read_facts(spark, data_dir))
    return shares.withColumnsRenamed(
        {"total": "total_mtco2", "pct_share": "pct_of_month"}
    )


def rolling_30d_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily totals with a rolling average over the last 30 observed days."""
    smoothed = analytics.rolling_average(read_facts(spark, data_dir))
    return smoothed.withColumnsRenamed(
        {"total": "daily_mtco2", "rolling_avg": "rolling_30d_avg"}
    )


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth per country, without adjusting for partial years."""
    return analytics.yearly_change(read_facts(spark, data_dir)).withColumnRenamed(
        "total", "total_mtco2"
    )


def year_to_date_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth for the same year-to-date period, so partial years are comparable."""
    return analytics.year_to_date_change(read_facts(spark, data_dir)).withColumnRenamed(
        "total", "ytd_mtco2"
    )


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top five days by emissions."""
    return analytics.peak_days(read_facts(spark, data_dir)).withColumnRenamed(
        "total", "daily_total"
    )


def overview_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard KPIs as a cube over country, sector and year; a null dimension means all values."""
    renames = {
        "total": "total_mtco2",
        "n_entities": "n_countries",
        "avg_daily": "avg_daily_mtco2",
    }
    return analytics.subtotals(read_facts(spark, data_dir)).withColumnsRenamed(renames)


def approx_sector_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 daily emissions per sector and month, across all countries."""
    return sketches.monthly_quantiles(
        read_facts(spark, data_dir), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def analysis_suite(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Run the seven standard analyses for the target country and union the results, labelled by analysis name."""
    analyses = build_standard_analyses(read_facts(spark, data_dir), target)
    results = materialize(stack_analyses(analyses))
    row_counts = results.select(
        *(F.count_if(F.col("analysis") == name).alias(name) for name in analyses)
    ).first()
    log.info("rows per analysis of %r: %s", target, row_counts.asDict())
    return results


def comparison_reports(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the five country comparison reports in display order and read their metrics back in long format."""
    folder = output_folder or new_work_folder(spark, "comparisons")
    reports = comparisons.write_comparisons(
        read_facts(spark, data_dir), folder, REPORT_YEARS, REPORT_SECTORS
    )
    return comparisons.read_report_metrics(spark, reports)


def unusual_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies relative to the same country, sector and weekday over the previous twelve weeks."""
    outliers = anomalies.detect_anomalies(
        read_facts(spark, data_dir)
    ).withColumnRenamed("expected", "expected_mtco2")
    return outliers.select(
        "country", "sector", *outliers.drop("country", "sector").columns
    )


def order_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by order revenue with the country ranking logic, using decimals to keep sums exact."""
    orders, customer, nation, region = (
        read_table(spark, data_dir, name)
        for name in ("orders", "customer", "nation", "region")
    )
    regions = nation.join(region, nation.n_regionkey == region.r_regionkey).filter(
        F.col("r_name").isNotNull()
    )
    customer_regions = customer.join(
        regions, customer.c_nationkey == regions.n_nationkey
    ).select(F.col("c_custkey").alias("o_custkey"), "r_name")
    valid_orders = (
        orders.dropna(subset=["o_orderdate", "o_orderpriority"])
        .filter(is_finite("o_totalprice"))
        .withColumn("o_totalprice", F.col("o_totalprice").cast("decimal(28, 2)"))
    )
    panel = skew_aware_join(
        valid_orders, customer_regions, ["o_custkey"], spread_by=["o_orderkey"]
    )
    ranking = analytics.entity_ranking(panel, ORDER_REVENUE)
    return ranking.withColumnsRenamed({"r_name": "entity", "total": "total_value"})

"""The five cross-entity comparisons, written as CSV reports in display order."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.functions.periods import month_start
from panelcast.operators import analytics
from panelcast.operators.ranking import with_positions
from panelcast.session import stored
from panelcast.sources.csv_reports import Report, write_csvs

_HEADERS = {"total": "total_mtco2", "pct_share": "pct_of_world"}
_PERIOD_LABELS = ("year_label", "year_month")


def sort_for_display(
    name: str, df: DataFrame, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Sort a comparison report in display order. Return ``df`` unchanged if ``name`` is not a comparison."""
    sort_keys = {
        "country_ranking": [F.desc("total_mtco2"), "rank_position", spec.entity],
        "year_pivot": [*map(F.desc, df.columns[1:2]), spec.entity],
        "sector_matrix": [spec.entity],
        "yearly_change": [spec.entity, "year_label"],
        "monthly_by_country": [spec.entity, "year_month"],
    }
    return df.orderBy(*sort_keys[name]) if name in sort_keys else df


def write_comparisons(
    panel_df: DataFrame,
    folder: str,
    years: Sequence[int],
    categories: Mapping[str, str],
    spec: PanelSpec = EMISSIONS,
) -> dict[str, Report]:
    """Overwrite the five reports in ``folder``. Four of them reuse monthly totals computed in one scan of the panel."""
    monthly_df = analytics.totals_by(
        panel_df,
        [month_start(spec.date).alias(spec.date), spec.entity, spec.category],
        spec,
    )
    monthly_df = stored(
        monthly_df.withColumnRenamed("total", spec.value), "monthly-totals"
    )
    results = {
        # Rank on exact totals, because rounding error in the monthly sums could break true ties.
        "country_ranking": analytics.entity_ranking(panel_df, spec),
        "year_pivot": analytics.year_pivot(monthly_df, years, spec),
        "sector_matrix": analytics.category_matrix(monthly_df, categories, spec),
        "yearly_change": analytics.yearly_change(monthly_df, spec),
        "monthly_by_country": analytics.monthly_trend(monthly_df, spec),
    }
    reports = {
        name: sort_for_display(name, df.withColumnsRenamed(_HEADERS), spec)
        for name, df in results.items()
    }
    write_csvs(reports, folder)
    return {
        name: Report(f"{folder}/{name}", df.schema.toNullable().toDDL())
        for name, df in reports.items()
    }


def read_report_metrics(
    spark: SparkSession, reports: Mapping[str, Report], spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Read and unpivot the reports to one row per metric. ``row_no`` numbers the source rows across a report's files."""

    def read_report(name: str) -> DataFrame:
        df = reports[name].read(spark)
        period = next(
            (F.col(label) for label in _PERIOD_LABELS if label in df.columns),
            F.lit(None).cast("string"),
        )
        metrics = (
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(column).cast("double").alias("figure"),
            )
            for column, dtype in df.dtypes
            if dtype != "string"
        )
        # A report file is never split across partitions, so the ids follow its row order.
        position = F.struct("_metadata.file_name", F.monotonically_increasing_id())
        columns = {
            "report_name": F.lit(name),
            "place": position,
            "period_label": period,
            "figures": F.array(*metrics),
        }
        return df.select(
            spec.entity, *(column.alias(alias) for alias, column in columns.items())
        )

    combined_df = stored(
        reduce(lambda a, b: a.union(b), map(read_report, reports)), "report-rows"
    )
    return with_positions(combined_df, "place", ["report_name"]).select(
        "report_name",
        F.col("sort_position").alias("row_no"),
        spec.entity,
        "period_label",
        F.inline("figures"),
    )

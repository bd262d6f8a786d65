"""The seven standard analyses for a target entity."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.operators import analytics


@dataclass(frozen=True)
class Analysis:
    """An analysis result (a label column followed by one or two metric columns) and its display order."""

    rows: DataFrame
    order: tuple[Column | str, ...]

    def in_order(self) -> DataFrame:
        return self.rows.orderBy(*self.order)


def build_standard_analyses(
    panel: DataFrame,
    target: str,
    spec: PanelSpec = EMISSIONS,
    share: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[str, Analysis]:
    """Build totals for all entities and six analyses of ``target``, whose filter is pushed down to the scan.

    Five analyses use the same daily totals, which are computed once if they run in a single query plan. To reuse
    the totals across separate jobs, pass a function such as ``materialize`` as ``share``.
    """
    target_df = panel.filter(F.col(spec.entity) == target)
    daily_df = analytics.daily_totals(target_df, spec).withColumnRenamed(
        "total", spec.value
    )
    daily_df = share(daily_df) if share else daily_df
    total_desc = F.desc("total")

    def to_analysis(result_df: DataFrame, *order: Column | str) -> Analysis:
        return Analysis(result_df.drop(spec.entity, "weekday_no", "peak_rank"), order)

    return {
        "country_totals": Analysis(
            analytics.entity_totals(panel, spec), (total_desc, spec.entity)
        ),
        "sector_breakdown": to_analysis(
            analytics.category_shares(target_df, spec), total_desc, spec.category
        ),
        "monthly_trend": to_analysis(
            analytics.monthly_trend(daily_df, spec), "year_month"
        ),
        "rolling_30d_avg": to_analysis(
            analytics.rolling_average(daily_df, spec), spec.date
        ),
        "yearly_change": to_analysis(
            analytics.yearly_change(daily_df, spec), "year_label"
        ),
        "weekday_pattern": to_analysis(
            analytics.weekday_pattern(daily_df, spec), "weekday_no"
        ),
        "top_emission_days": to_analysis(
            analytics.peak_days(daily_df, spec), "peak_rank"
        ),
    }


def stack_analyses(analyses: dict[str, Analysis]) -> DataFrame:
    """Union all results into one DataFrame with columns ``analysis``, ``label``, ``figure_1`` and ``figure_2``."""

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        label_col, metric_col, *extra_cols = df.columns
        return df.select(
            F.lit(name).alias("analysis"),
            F.col(label_col).cast("string").alias("label"),
            F.col(metric_col).alias("figure_1"),
            (F.col(extra_cols[0]) if extra_cols else F.lit(None))
            .cast("double")
            .alias("figure_2"),
        )

    return reduce(
        lambda a, b: a.union(b),
        (align_schema(name, analysis.rows) for name, analysis in analyses.items()),
    )

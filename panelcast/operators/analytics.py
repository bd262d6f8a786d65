"""Panel aggregations: totals, shares, pivots and trends.

Every operator aggregates before shuffling. Windows run only over an entity's days, months or years,
so window partition size is bounded by the date range, regardless of the entity's row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.functions.numeric import (
    percent,
    percent_change,
    round_half_away,
    deterministic_sum,
)
from panelcast.functions.periods import (
    WEEKDAY_NAMES,
    month_and_day,
    month_label,
    month_start,
)
from panelcast.operators.joins import skew_aware_join
from panelcast.operators.ranking import with_positions
from panelcast.operators.tuning import materialize_if_large

ROLLING_DAYS = 30


def totals_by(
    panel: DataFrame, group_cols: Sequence[Column | str], spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Return the unrounded ``total`` and ``n_rows`` for each group."""
    return panel.groupBy(*group_cols).agg(
        deterministic_sum(panel, spec.value).alias("total"),
        F.count("*").alias("n_rows"),
    )


def round_columns(df: DataFrame, **digits: int) -> DataFrame:
    """Round the named columns to the given decimal places, rounding half away from zero."""
    return df.withColumns(
        {name: round_half_away(name, places) for name, places in digits.items()}
    )


def daily_totals(panel: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Sum across categories, returning one row per entity and observed date."""
    return totals_by(panel, [spec.entity, spec.date], spec)


def monthly_totals(panel: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Return unrounded totals per entity and ``month``, represented by the first day of the month."""
    return totals_by(panel, [spec.entity, month_start(spec.date).alias("month")], spec)


def monthly_trend(panel: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Return monthly totals in long format for charts. Incomplete months are neither imputed nor scaled."""
    monthly = monthly_totals(panel, spec)
    return round_columns(
        monthly.select(spec.entity, month_label("month").alias("year_month"), "total"),
        total=1,
    )


def entity_totals(panel: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Return each entity's total and its mean per input row (one category on one day)."""
    totals = totals_by(panel, [spec.entity], spec)
    means = totals.select(
        spec.entity, "total", (F.col("total") / F.col("n_rows")).alias("avg_row")
    )
    return round_columns(means, total=1, avg_row=3)


def entity_ranking(panel: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Return each entity's total, share of the grand total and rank. Ranking uses the unrounded totals."""
    totals = totals_by(panel, [spec.entity], spec).drop("n_rows")
    ranked = with_positions(_with_overall_share(totals), "total", descending=True)
    return round_columns(
        ranked.select(spec.entity, "total", "pct_share", "rank_position"),
        total=1,
        pct_share=1,
    )


def category_shares(panel: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Return each category's total and share across all entities."""
    totals = totals_by(panel, [spec.category], spec).drop("n_rows")
    return round_columns(_with_overall_share(totals), total=1, pct_share=1)


def category_breakdown(panel: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Return each category's total and share within its entity."""
    totals = totals_by(panel, [spec.entity, spec.category], spec).drop("n_rows")
    return round_columns(
        _with_share_within(totals, spec.entity, spec), total=1, pct_share=1
    )


def category_share_trend(panel: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Return each category's unrounded monthly total and share across all entities."""
    totals = totals_by(
        panel, [month_start(spec.date).alias("month"), spec.category], spec
    ).drop("n_rows")
    shares = _with_share_within(totals, "month", spec)
    return shares.select(
        month_label("month").alias("year_month"), spec.category, "total", "pct_share"
    )


def _with_overall_share(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "pct_share",
        percent("total", totals.select(deterministic_sum(totals, "total")).scalar()),
    )


def _with_share_within(totals: DataFrame, group_col: str, spec: PanelSpec) -> DataFrame:
    """Add ``pct_share`` within each group. Uses a join instead of a window because category cardinality is unbounded."""
    totals = materialize_if_large(totals)
    group_totals = totals.groupBy(group_col).agg(
        deterministic_sum(totals, "total").alias("whole")
    )
    joined = skew_aware_join(
        totals, group_totals, [group_col], spread_by=[spec.category]
    )
    return joined.withColumn("pct_share", percent("total", "whole")).drop("whole")


def year_pivot(
    panel: DataFrame, years: Sequence[int], spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Pivot to one row per entity with a ``yr_<year>`` total for each listed year, or 0 for years with no data."""
    return _pivot(
        panel, {f"yr_{year}": F.year(spec.date) == year for year in years}, spec
    )


def category_matrix(
    panel: DataFrame, columns: Mapping[str, str], spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Pivot to one row per entity with a total per category. ``columns`` maps categories to output column names."""
    return _pivot(
        panel,
        {name: F.col(spec.category) == category for category, name in columns.items()},
        spec,
    )


def _pivot(
    panel: DataFrame, conditions: Mapping[str, Column], spec: PanelSpec
) -> DataFrame:
    wide = panel.select(
        spec.entity,
        *(
            F.when(condition, F.col(spec.value)).otherwise(0).alias(name)
            for name, condition in conditions.items()
        ),
    )
    totals = wide.groupBy(spec.entity).agg(
        *(deterministic_sum(wide, name).alias(name) for name in conditions)
    )
    return round_columns(totals, **dict.fromkeys(conditions, 1))


def weekday_pattern(
    panel: DataFrame, spec: PanelSpec = EMISSIONS, week_start: str = "Sunday"
) -> DataFrame:
    """Average each entity's observed daily totals by weekday, numbering weekdays from 1 at ``week_start``."""
    daily = daily_totals(panel, spec)
    means = daily.groupBy(spec.entity, F.weekday(spec.date).alias("weekday")).agg(
        (deterministic_sum(daily, "total") / F.count("*")).alias("avg_daily")
    )
    return means.select(
        spec.entity,
        (
            F.pmod(F.col("weekday") - WEEKDAY_NAMES.index(week_start), F.lit(7)) + 1
        ).alias("weekday_no"),
        F.lit(list(WEEKDAY_NAMES))[F.col("weekday")].alias("weekday_name"),
        round_half_away("avg_daily", 2).alias("avg_daily"),
    )


def with_rolling_average(
    daily: DataFrame, spec: PanelSpec = EMISSIONS, days: int = ROLLING_DAYS
) -> DataFrame:
    """Add the rolling mean of ``total`` over the last ``days`` observed days. Missing days are skipped, not filled."""
    rolling_window = (
        Window.partitionBy(spec.entity).orderBy(spec.date).rowsBetween(1 - days, 0)
    )
    return daily.withColumn("rolling_avg", F.avg("total").over(rolling_window))


def rolling_average(
    panel: DataFrame, spec: PanelSpec = EMISSIONS, days: int = ROLLING_DAYS
) -> DataFrame:
    """Return daily totals and their rolling average. Each entity's first rows use a partial window."""
    daily = daily_totals(panel, spec).drop("n_rows")
    return round_columns(
        with_rolling_average(daily, spec, days), total=2, rolling_avg=2
    )


def peak_days(
    panel: DataFrame, spec: PanelSpec = EMISSIONS, top_n: int = 5
) -> DataFrame:
    """Return each entity's ``top_n`` days by total rounded to 2 decimals, breaking ties by earliest date."""
    rank_window = Window.partitionBy(spec.entity).orderBy(F.desc("total"), spec.date)
    daily = round_columns(daily_totals(panel, spec), total=2)
    ranked = daily.select(
        spec.entity,
        F.row_number().over(rank_window).alias("peak_rank"),
        spec.date,
        "total",
    )
    return ranked.filter(F.col("peak_rank") <= top_n)


def yearly_change(panel: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Return yearly totals rounded to whole numbers, and the year-over-year change in those rounded totals."""
    yearly = round_columns(
        totals_by(panel, [spec.entity, F.year(spec.date).alias("year_no")], spec),
        total=0,
    )
    changes = yearly.select(
        spec.entity,
        F.format_string("%04d", "year_no").alias("year_label"),
        "total",
        percent_change("total", _previous_year_total(spec)).alias("yoy_change_pct"),
    )
    return round_columns(changes, yoy_change_pct=2)


def year_to_date_change(panel: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Compare year-to-date totals with the prior year, cutting both off at the month and day of the panel's latest date."""
    cutoff = panel.select(month_and_day(F.max(spec.date))).scalar()
    daily = daily_totals(panel.filter(month_and_day(spec.date) <= cutoff), spec)
    ytd_totals = daily.groupBy(spec.entity, F.year(spec.date).alias("year_no")).agg(
        F.count("*").alias("n_days"), deterministic_sum(daily, "total").alias("total")
    )
    return ytd_totals.withColumn(
        "ytd_change_pct", percent_change("total", _previous_year_total(spec))
    )


def _previous_year_total(spec: PanelSpec) -> Column:
    """Return the prior year's total, or null. Uses a range frame because ``lag`` would skip over missing years."""
    return F.max("total").over(
        Window.partitionBy(spec.entity).orderBy("year_no").rangeBetween(-1, -1)
    )


def subtotals(panel: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Compute totals and distinct day and entity counts by entity, category and year. Null marks a rolled-up dimension.

    A cube with two distinct counts would expand the input 24-fold. Instead, the dates for each entity,
    category and year are pre-aggregated into a 366-bit bitmap, and only those aggregates are cubed.
    """
    day = F.dayofyear(spec.date)
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), day % 64)
    bitmap_cols = {
        f"days_{word}": F.when(F.shiftright(day, 6) == word, day_bit).otherwise(0)
        for word in range(6)
    }
    base_agg = panel.groupBy(
        spec.entity, spec.category, F.year(spec.date).alias("year_no")
    ).agg(
        deterministic_sum(panel, spec.value).alias("total"),
        *(F.bit_or(bits).alias(name) for name, bits in bitmap_cols.items()),
    )
    total = deterministic_sum(base_agg, "total").alias("total")
    day_bitmaps = [F.bit_or(name).alias(name) for name in bitmap_cols]

    def roll_up(df: DataFrame, column: str):
        dimensions = [spec.entity, spec.category, "year_no"]
        return df.groupingSets(
            [dimensions, [name for name in dimensions if name != column]], *dimensions
        )

    # Count each entity only in its first year to avoid double counting in the all-years subtotal.
    year_window = Window.partitionBy(spec.entity, spec.category).orderBy("year_no")
    per_entity = (
        roll_up(base_agg, spec.category)
        .agg(total, *day_bitmaps)
        .withColumn("nth_year", F.row_number().over(year_window))
    )
    per_year = roll_up(per_entity, spec.entity).agg(
        total,
        sum(F.bit_count(F.bit_or(name)) for name in bitmap_cols).alias("n_days"),
        F.count("*").alias("n_present"),
        F.count_if(F.col("nth_year") == 1).alias("n_new"),
    )
    n_entities = F.when(F.grouping("year_no") == 1, F.sum("n_new")).otherwise(
        F.sum("n_present")
    )
    cube = roll_up(per_year, "year_no").agg(
        total, F.sum("n_days").alias("n_days"), n_entities.alias("n_entities")
    )
    return cube.withColumn("avg_daily", F.col("total") / F.col("n_days"))

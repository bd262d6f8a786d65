"""Daily time series: gap filling, gap detection and train/test splits.

A series has one row per day, so window size is bounded by the date range rather than the data volume.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.errors import NoDataError
from panelcast.functions.periods import days_between_inclusive
from panelcast.operators.analytics import totals_by
from panelcast.operators.joins import skew_aware_join
from panelcast.operators.tuning import compute_partitions


def series_window(spec: PanelSpec) -> WindowSpec:
    return Window.partitionBy(*spec.series_key).orderBy(spec.date)


def filter_to_entity(
    panel: DataFrame, entity: str, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Return the rows for ``entity``, raising ``NoDataError`` if there are none."""
    entity_df = panel.filter(F.col(spec.entity) == entity)
    if entity_df.isEmpty():
        raise NoDataError(
            f"there are no rows for {spec.entity} {entity!r}; names must match exactly"
        )
    return entity_df


def daily_series(
    panel: DataFrame, spec: PanelSpec = EMISSIONS, only: DataFrame | None = None
) -> DataFrame:
    """Build gap-filled daily totals, optionally restricted to the series keys in ``only``. See ``fill_gaps``."""
    daily_df = totals_by(panel, [*spec.series_key, spec.date], spec)
    if only is not None:
        # Spark pushes this below the aggregation if it can broadcast the keys; otherwise only the totals are shuffled.
        daily_df = daily_df.join(
            only.select(spec.series_key).distinct(), spec.series_key, "left_semi"
        )
    return fill_gaps(daily_df, spec)


def fill_gaps(daily_df: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Return each observed ``total`` as ``y``, and fill missing days by linear interpolation.

    Does not extrapolate beyond a series' date range. Also adds ``is_interpolated``, the zero-based ``day_no``
    and the series length ``n_days``.
    """
    window = series_window(spec)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.col("total").cast("double")
    first_date = F.min(spec.date).over(full_window)
    # The window reuses this shuffle. Fix the partition count, as later steps are CPU-heavy despite the small data size.
    partitioned_df = daily_df.filter(total.isNotNull()).repartition(
        compute_partitions(daily_df), *spec.series_key
    )
    observed_df = partitioned_df.select(
        *spec.series_key,
        spec.date,
        total.alias("y"),
        F.lead(total).over(window).alias("next_y"),
        F.coalesce(
            F.datediff(F.lead(spec.date).over(window), spec.date), F.lit(1)
        ).alias("gap"),
        F.datediff(spec.date, first_date).alias("day_no"),
        days_between_inclusive(first_date, F.max(spec.date).over(full_window)).alias(
            "n_days"
        ),
    )
    step, y = F.col("step"), F.col("y")
    return observed_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("gap") - 1))
    ).select(
        *spec.series_key,
        F.date_add(spec.date, step).alias(spec.date),
        F.when(step == 0, y)
        .otherwise(y + (F.col("next_y") - y) / F.col("gap") * step)
        .alias("y"),
        (step > 0).alias("is_interpolated"),
        (F.col("day_no") + step).alias("day_no"),
        "n_days",
    )


def latest_stretch(
    panel: DataFrame, n_days: int, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Return the rows needed for each series' last ``n_days``, including the observation before an overlapping gap."""
    days_ago = F.datediff(
        F.max(spec.date).over(Window.partitionBy(*spec.series_key)), spec.date
    )
    observed_df = (
        panel.select(*spec.series_key, spec.date)
        .distinct()
        .withColumn("days_ago", days_ago)
    )
    start_date = F.coalesce(
        F.max(F.when(F.col("days_ago") >= n_days - 1, F.col(spec.date))),
        F.min(spec.date),
    )
    starts_df = observed_df.groupBy(*spec.series_key).agg(start_date.alias("start"))
    joined_df = skew_aware_join(panel, starts_df, spec.series_key, spread_by=spec.key)
    return joined_df.filter(F.col(spec.date) >= F.col("start")).select(panel.columns)


def filter_by_min_history(
    series: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep only the series with enough history to be modelled."""
    return series.filter(F.col("n_days") >= config.min_days)


def split_day_no(
    config: ForecastConfig = DEFAULT_CONFIG, n_days: Column | None = None
) -> Column:
    """Return the index of the split day: ARIMA's first test day and the tabular models' last training day."""
    series_length = F.col("n_days") if n_days is None else n_days
    return F.floor(series_length * F.lit(Decimal(str(config.train_fraction)))).cast(
        "int"
    )


def series_spans(panel: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Return each series' ``first_date``, ``last_date`` and length in calendar days, without building the series."""
    spans_df = panel.groupBy(*spec.series_key).agg(
        F.min(spec.date).alias("first_date"), F.max(spec.date).alias("last_date")
    )
    return spans_df.withColumn(
        "n_days", days_between_inclusive("first_date", "last_date")
    )


def chronological_split(
    panel: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return each series' split date and train/test sizes for ARIMA (``series_*``) and tree models (``feature_*``)."""
    split_no = split_day_no(config)
    n_days = F.col("n_days")
    zero = F.lit(0).cast("long")
    return series_spans(panel, spec).withColumns(
        {
            "split_date": F.date_add("first_date", split_no),
            "series_train": split_no.cast("long"),
            "series_test": n_days - split_no,
            "feature_train": F.greatest(split_no + 1 - config.warm_up, zero),
            "feature_test": F.greatest(
                n_days - F.greatest(split_no + 1, F.lit(config.warm_up)), zero
            ),
        }
    )


def check_history_length(
    panel: DataFrame,
    entities_df: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Report the history length of each entity in ``entities_df``, and whether it is long enough to model."""
    observed_df = panel.select(spec.entity, spec.date).distinct()
    spans_df = observed_df.groupBy(spec.entity).agg(
        days_between_inclusive(F.min(spec.date), F.max(spec.date)).alias("n_days"),
        F.count("*").alias("n_observed_days"),
    )
    return (
        entities_df.select(spec.entity)
        .distinct()
        .join(spans_df, spec.entity, "left")
        .fillna(0, ["n_days", "n_observed_days"])
        .withColumn(
            "n_feature_rows", F.greatest(F.col("n_days") - config.warm_up, F.lit(0))
        )
        .withColumn("is_modelled", F.col("n_feature_rows") >= config.min_feature_rows)
    )


def coverage_gaps(panel: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Find ranges of consecutive missing days for each entity and category.

    ``n_partial_days`` counts the gap days on which other categories reported, so the daily total is understated
    rather than interpolated. It is computed as a difference of row numbers over the entity's observed days.
    """
    next_date = F.lead(spec.date).over(series_window(spec.by_category()))
    date_pairs = panel.select(
        spec.entity,
        spec.category,
        F.col(spec.date).alias("before"),
        next_date.alias("after"),
    )
    gaps_df = date_pairs.filter(F.datediff("after", "before") > 1)
    row_number = F.row_number().over(Window.partitionBy(spec.entity).orderBy(spec.date))
    observed_df = (
        panel.select(spec.entity, spec.date)
        .distinct()
        .withColumn("number", row_number.cast("long"))
    )
    return (
        gaps_df.join(
            observed_df.toDF(spec.entity, "before", "before_no"),
            [spec.entity, "before"],
        )
        .join(
            observed_df.toDF(spec.entity, "after", "after_no"), [spec.entity, "after"]
        )
        .select(
            spec.entity,
            spec.category,
            F.date_add("before", 1).alias("gap_start"),
            F.date_sub("after", 1).alias("gap_end"),
            (days_between_inclusive("before", "after") - 2).alias("n_days"),
            (F.col("after_no") - F.col("before_no") - 1).alias("n_partial_days"),
        )
    )

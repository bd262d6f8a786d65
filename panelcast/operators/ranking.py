"""Exact row numbers, ranks and medians for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import materialize


def with_positions(
    df: DataFrame, column: str, group_cols: Sequence[str] = (), descending: bool = False
) -> DataFrame:
    """Sort each group by the non-null ``column``, and add ``sort_position``, ``rank_position`` and ``n_group``.

    Equivalent to SQL's ``ROW_NUMBER()``, ``RANK()`` and ``COUNT(*)``, without moving a whole group into one task:
    rows are range-partitioned and numbered in parallel, and only per-partition summaries pass through a group-wide
    window. The remaining columns break ties, so even a run of equal values can be split across partitions.
    """
    if not group_cols:
        return with_positions(
            df.withColumn("_all", F.lit(0)), column, ["_all"], descending
        ).drop("_all")
    order = [F.desc(column) if descending else F.asc(column)]
    tie_breakers = [name for name in df.columns if name not in (*group_cols, column)]
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned = df.repartitionByRange(*group_cols, *order, *tie_breakers).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    range_window = Window.partitionBy(*group_cols, "_range").orderBy(*order)
    ranked_df = partitioned.withColumns(
        {
            "_row": F.row_number().over(range_window.orderBy(*order, *tie_breakers)),
            "_rank": F.rank().over(range_window),
        }
    )

    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    starts_new_value = ~F.lag("_last").over(group_window).eqNullSafe(F.col("_last"))
    continues_tie = F.lag("_last").over(group_window) == F.col("_first")
    partition_stats = (
        ranked_df.groupBy(*group_cols, "_range")
        .agg(
            F.count("*").alias("_size"),
            F.min_by(column, "_rank").alias("_first"),
            F.max_by(column, "_rank").alias("_last"),
            F.max("_rank").alias("_last_rank"),
        )
        .withColumn("_offset", F.sum("_size").over(group_window) - F.col("_size"))
        .withColumn(
            "_last_rank",
            F.when(starts_new_value, F.col("_offset") + F.col("_last_rank")),
        )
        .select(
            *group_cols,
            "_range",
            "_offset",
            F.when(continues_tie, F.max("_last_rank").over(preceding_window)).alias(
                "_inherited_rank"
            ),
            F.sum("_size").over(full_window).alias("n_group"),
        )
    )
    global_rank = F.coalesce(
        F.when(F.col("_rank") == 1, F.col("_inherited_rank")),
        F.col("_offset") + F.col("_rank"),
    )
    return ranked_df.join(partition_stats, [*group_cols, "_range"]).select(
        *df.columns,
        (F.col("_offset") + F.col("_row")).alias("sort_position"),
        global_rank.alias("rank_position"),
        "n_group",
    )


def median_by_position(column: str) -> Column:
    """Return an aggregate for the exact median of a group that ``with_positions`` has sorted by ``column``."""
    is_middle_row = F.abs(2 * F.col("sort_position") - F.col("n_group") - 1) <= 1
    return F.avg(F.when(is_middle_row, F.col(column)))

"""Performance tuning helpers that change how a query executes without changing its results."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import materialize, shuffle_partitions, sql_settings

_MIN_BYTES_PER_EXTRA_TASK = 2**20
_MAX_TASKS_PER_CORE = 32
_ROWS_PER_TASK = 500_000
_SHUFFLE_BYTES_PER_TASK = 8 * 2**20


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It greatly overestimates the size of joins."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether the estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(frame)
        <= sql_settings(frame.sparkSession).autoBroadcastJoinThreshold()
    )


def compute_partitions(frame: DataFrame) -> int:
    """Return the partition count for CPU-bound work on ``frame`` that involves little data.

    Adaptive query execution coalesces partitions by size, which would queue all model fits on a few cores. This count
    is at least one per core, and grows with the estimated size up to ``spark.sql.shuffle.partitions``. Large input
    files raise it further, to many tasks per core, so that retrying a failed task is cheap.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    limit = shuffle_partitions(frame.sparkSession)
    n_by_estimate = (
        min(limit, estimated_bytes(frame) // _MIN_BYTES_PER_EXTRA_TASK)
        if limit > cores
        else cores
    )
    n_by_file_size = min(
        _MAX_TASKS_PER_CORE * cores,
        _largest_source_bytes(frame) // _MIN_BYTES_PER_EXTRA_TASK,
    )
    return max(cores, n_by_estimate, n_by_file_size)


def _largest_source_bytes(frame: DataFrame) -> int:
    """Return the size of the largest file-based source that ``frame`` reads. Joins do not inflate this value."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    leaves = map(leaves.apply, range(leaves.size()))
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    return max(
        (
            rel.sizeInBytes()
            for rel in relations
            if "HadoopFs" in rel.getClass().getName()
        ),
        default=0,
    )


def get_tuned_session(table: DataFrame) -> SparkSession:
    """Return a session for reading ``table`` that scales task count, rather than task size, with the row count.

    Spark sizes tasks by compressed bytes, and a panel row grows tenfold or more in a sorter or hash table. A large
    panel therefore gets a new session with the caller's settings, but with scan and shuffle partitions sized by row
    count. A table that is small for the cluster uses its existing session.
    """
    spark = table.sparkSession
    n_tasks = math.ceil(table.count() / _ROWS_PER_TASK)
    if n_tasks <= min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism):
        return spark
    conf_overrides = {
        "spark.sql.files.minPartitionNum": max(
            n_tasks, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.shuffle.partitions": max(n_tasks, shuffle_partitions(spark)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_BYTES_PER_TASK,
    }
    tuned_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | conf_overrides
    ).items() - tuned_session.conf.getAll.items():
        tuned_session.conf.set(name, value)
    return tuned_session


def repartition_for_parallelism(
    frame: DataFrame, unique_columns: Sequence[str]
) -> DataFrame:
    """Repartition a highly compressed input that few tasks would read, before expensive per-row work.

    Inputs large enough to occupy half of the cores are returned unchanged.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    min_split_bytes = sql_settings(frame.sparkSession).filesOpenCostInBytes()
    is_small = estimated_bytes(frame) < min_split_bytes * cores / 2
    return frame.repartition(cores, *unique_columns) if is_small else frame


def where_last(frame: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, which would recompute expensive columns for every reference to them."""
    return (
        frame.withColumn("_is_kept", F.explode(F.array(condition)))
        .filter("_is_kept")
        .drop("_is_kept")
    )


def materialize_if_large(frame: DataFrame) -> DataFrame:
    """Materialize an aggregate that will be reused, unless its input is cheap to read again."""
    return frame if fits_broadcast(frame) else materialize(frame)


def aggregate_by_sorting(
    frame: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` for struct aggregates, for which Spark uses sort-based aggregation.

    The sort is fast only when its first column has high cardinality, so a hash of the keys is added as a prefix.
    """
    return (
        frame.groupBy(F.hash(*keys).alias("_sort_prefix"), *keys)
        .agg(*aggregates)
        .drop("_sort_prefix")
    )

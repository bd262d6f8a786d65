"""Replay a stored table as a stream, and run a streaming query until all available data is processed."""

import math
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panelcast.sources.filesystem import ANY_FILE_AGE

# Default micro-batch count for streams whose final state does not depend on batch boundaries.
REPLAY_BATCHES = 3


def watch_parquet(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Return a stream of the rows in the Parquet files that arrive in ``folder``."""
    return (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=files_per_batch, **ANY_FILE_AGE)
        .parquet(folder)
    )


def files_per_batch(n_files: int, n_batches: int = REPLAY_BATCHES) -> int:
    return max(1, math.ceil(n_files / n_batches))


def replay(rows: DataFrame, folder: str, n_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay all ``rows`` of an archived feed as a stream of several micro-batches, in no particular order."""
    spark = rows.sparkSession
    rows_per_file = math.ceil(
        rows.count() / (n_batches * spark.sparkContext.defaultParallelism)
    )
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    n_files = len(spark.read.schema(rows.schema).parquet(folder).inputFiles())
    return watch_parquet(
        spark, folder, rows.schema, files_per_batch(n_files, n_batches)
    )


def replay_in_order(
    rows: DataFrame, time_col: str, folder: str, period_days: int
) -> Iterator[DataFrame]:
    """Append ``rows`` to ``folder`` one period at a time in ``time_col`` order, yielding the stream after each.

    Periods start from the earliest date, and empty periods are skipped.
    """
    if period_days < 1:
        raise ValueError("a period must have at least one day")
    date_col = F.col(time_col).cast("date")
    dates = sorted(rows.select(F.collect_set(date_col)).first()[0])
    for _, period in groupby(
        dates, key=lambda date: (date - dates[0]).days // period_days
    ):
        period_dates = list(period)
        rows.filter(date_col.between(period_dates[0], period_dates[-1])).write.parquet(
            folder, mode="append"
        )
        yield rows.sparkSession.readStream.schema(rows.schema).parquet(folder)


def catch_up(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream's checkpoint in micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Append to a Parquet table exactly once: a retried batch overwrites its own partition."""
    rows.write.parquet(f"{folder}/batch_id={batch_id}", mode="overwrite")

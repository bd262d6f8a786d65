"""The interface between Spark DataFrames and the per-series models.

Spark aggregates, fills gaps and computes features. Each series is then packed into one row, whose size is
bounded by its date range, and the rows are repartitioned evenly. Each task processes its rows in small batches.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.operators.features import with_features
from panelcast.operators.series import split_day_no
from panelcast.operators.tuning import compute_partitions

Columns = Mapping[str, Sequence]

# Fitting series in batches amortizes NumPy's call overhead; a task holds one batch of models in memory at a time.
DAYS_PER_LOT = 24_576


class History(NamedTuple):
    """One series indexed by day number: target values, a feature matrix of shape (days, features) and the split day."""

    y: np.ndarray
    x: np.ndarray
    split_no: int


def pack_histories(
    series: DataFrame,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
    features: bool = True,
) -> DataFrame:
    """Collect each series into one row with its key, ``first_date``, ``split_no`` and a sorted ``days`` array."""
    rows = with_features(series, spec, config) if features else series
    day_struct = F.struct("day_no", "y", *(config.features if features else []))
    return rows.groupBy(*spec.series_key).agg(
        F.min(spec.date).alias("first_date"),
        split_day_no(config, F.count("*")).alias("split_no"),
        F.sort_array(F.collect_list(day_struct)).alias("days"),
    )


def map_histories(
    histories: DataFrame,
    func: Callable[[list[History]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of histories. It must return one mapping of output columns per history, in order.

    The result has the columns of ``histories`` except ``days``, followed by the columns in ``schema``.
    """
    passthrough_schema = histories.drop("days").schema
    result_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(result_schema)
    passthrough_cols = passthrough_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            for row_idx, columns in enumerate(func(_unpack_histories(batch))):
                indices = pa.array(
                    [row_idx] * len(next(iter(columns.values()))), pa.int32()
                )
                passthrough = {
                    name: batch[name].take(indices) for name in passthrough_cols
                }
                yield pa.RecordBatch.from_pydict(
                    {**passthrough, **columns}, arrow_schema
                )

    return histories.repartition(compute_partitions(histories)).mapInArrow(
        process_batches, result_schema
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each record batch into slices of about ``DAYS_PER_LOT`` days."""
    for batch in batches:
        n_days = batch["days"].value_lengths().to_numpy()
        n_slices = max(1, n_days.sum() // DAYS_PER_LOT)
        slice_ids = (n_days.cumsum() - n_days) * n_slices // max(1, n_days.sum())
        _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)


def _unpack_histories(batch: pa.RecordBatch) -> list[History]:
    _, *fields = batch["days"].flatten().flatten()
    stacked = np.column_stack(
        [field.to_numpy(zero_copy_only=False) for field in fields]
    )
    matrices = np.split(stacked, batch["days"].value_lengths().to_numpy().cumsum()[:-1])
    return [
        History(matrix[:, 0].copy(), matrix[:, 1:], split_no)
        for matrix, split_no in zip(matrices, batch["split_no"].to_pylist())
    ]

"""Streaming sinks that ingest and clean raw data. Each job stores its tables and checkpoint under one folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.operators.cleaning import (
    is_complete,
    keep_first,
    filter_listed_entities,
    filter_loadable_rows,
)
from panelcast.sources import workbooks
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.parquet import read_or_empty
from panelcast.streaming.runner import write_batch

_LEDGER_SCHEMA = (
    "file_id bigint, file_path string, skip_reason string, file_status string, n_rows bigint, n_junk bigint,"
    " n_appended bigint, total double, batch_id bigint"
)


class WorkbookIngestSink:
    """Appends each new workbook's valid rows to ``staging`` exactly once, and its load summary to ``ledger``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listed: DataFrame | None,
        layout: workbooks.SheetLayout = workbooks.EMISSIONS_SHEET,
        spec: PanelSpec = EMISSIONS,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._listed = listed
        self._layout = layout
        self._spec = spec

    def writer(self, files: DataFrame) -> DataStreamWriter:
        """Build the stream writer for ``files``, a stream from ``watch_workbook_files``."""
        return files.writeStream.foreachBatch(self._append).option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )

    def staging(self) -> DataFrame:
        return read_or_empty(
            self._spark, f"{self._folder}/staging", self._spec.schema
        ).select(self._spec.columns)

    def ledger(self) -> DataFrame:
        return read_or_empty(self._spark, f"{self._folder}/ledger", _LEDGER_SCHEMA)

    def _append(self, files: DataFrame, batch_id: int) -> None:
        decoded_df = workbooks.decode_workbooks(
            files, self._layout, self._spec
        ).persist()
        try:
            valid_df = filter_listed_entities(
                workbooks.sheet_rows(decoded_df).filter(is_complete(self._spec)),
                self._listed,
                self._spec,
            )
            write_batch(valid_df, f"{self._folder}/staging", batch_id)
            write_batch(
                workbooks.build_file_ledger(decoded_df, self._listed, self._spec),
                f"{self._folder}/ledger",
                batch_id,
            )
        finally:
            decoded_df.unpersist()


class DeduplicatedFactSink:
    """Deduplicates valid sheet rows by key, keeping the first by file and row position, even if it arrives last."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listed: DataFrame | None,
        spec: PanelSpec = EMISSIONS,
    ) -> None:
        self._folder = folder
        self._listed = listed
        self._spec = spec
        schema = f"{spec.schema}, file_id bigint, row_no bigint"
        self.table = KeyedTable(
            spark,
            f"{folder}/facts",
            schema,
            spec.key,
            spec.date,
            partial(keep_first, spec=spec),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for ``stream_df``, which holds typed sheet rows with ``file_id`` and ``row_no``."""
        return stream_df.writeStream.foreachBatch(self._merge).option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )

    def _merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        self.table.upsert(filter_loadable_rows(batch_df, self._listed, self._spec))

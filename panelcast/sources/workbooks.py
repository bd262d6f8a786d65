"""Read a folder of XLSX exports as a batch or streaming DataFrame.

Files are decoded in parallel. A file is not splittable, but the format limits a sheet to 1,048,576 rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.functions.numeric import stable_sum
from panelcast.functions.parsing import parse_date, parse_number, serial_to_date
from panelcast.operators.cleaning import is_complete, with_is_listed
from panelcast.operators.tuning import compute_partitions, estimated_bytes
from panelcast.sources.archive import extract_file_number
from panelcast.sources.filesystem import ANY_FILE_AGE, require_input
from panelcast.sources.xlsx import InvalidWorkbookError, read_columns

WORKBOOK_POSITION = ("file_id", "file_path", "row_no")

_FILE_PATTERN = "*.[xX][lL][sS][xX]"
_ZIPPED_BYTES_PER_TASK = 64 * 2**20
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_CELLS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "skip_reason": pa.string(),
        "is_1904": pa.bool_(),
        "row_no": pa.int64(),
        "is_serial": pa.bool_(),
        **dict.fromkeys(["date", "entity", "category", "value"], pa.string()),
    }
)


@dataclass(frozen=True)
class SheetLayout:
    """The name of the data sheet and its four column headers. The defaults match the emissions export."""

    sheet: str = "datas"
    date: str = "date"
    entity: str = "country"
    category: str = "sector"
    value: str = "MtCO2 per day"


EMISSIONS_SHEET = SheetLayout()


def read_workbooks(
    spark: SparkSession,
    folder: str,
    layout: SheetLayout = EMISSIONS_SHEET,
    spec: PanelSpec = EMISSIONS,
) -> DataFrame:
    """Decode every workbook in ``folder``; see ``decode_workbooks``."""
    require_input(spark, folder)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", _FILE_PATTERN)
        .load(folder)
    )
    return decode_workbooks(files, layout, spec)


def watch_workbook_files(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Return a stream of the raw workbook files that arrive in ``folder``."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**ANY_FILE_AGE)
    )
    return reader.options(
        pathGlobFilter=_FILE_PATTERN, maxFilesPerTrigger=files_per_batch
    ).load(folder)


def decode_workbooks(
    files: DataFrame, layout: SheetLayout = EMISSIONS_SHEET, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Return typed sheet rows with their source file and ``row_no``, plus one status row per file (null ``row_no``).

    An invalid file produces only its status row, with ``skip_reason`` set.
    """
    sheet_name = layout.sheet
    headers = (layout.date, layout.entity, layout.category, layout.value)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                yield _extract_cells(path.as_py(), content.as_py(), sheet_name, headers)

    # Repartition: the scan packs the largest files into the same tasks, and decoding costs far more than the shuffle.
    n_tasks = max(
        compute_partitions(files), estimated_bytes(files) // _ZIPPED_BYTES_PER_TASK
    )
    cells = (
        files.select("path", "content")
        .repartition(n_tasks, "path")
        .mapInArrow(decode_batches, from_arrow_schema(_CELLS_SCHEMA))
    )
    date_from_serial = serial_to_date(parse_number("date"), F.col("is_1904"))
    return cells.select(
        extract_file_number("file_path").alias("file_id"),
        "file_path",
        "skip_reason",
        "row_no",
        F.when(F.col("is_serial"), date_from_serial)
        .otherwise(parse_date("date"))
        .alias(spec.date),
        F.col("entity").alias(spec.entity),
        F.col("category").alias(spec.category),
        parse_number("value").alias(spec.value),
    )


def _extract_cells(
    path: str, content: bytes, sheet_name: str, headers: tuple[str, ...]
) -> pa.RecordBatch:
    rows, is_1904, skip_reason = [], False, None
    try:
        rows, is_1904 = read_columns(content, sheet_name, headers)
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can fail in the zip, deflate or XML layer, each with its own exception types.
        skip_reason = (
            str(error)
            if isinstance(error, InvalidWorkbookError)
            else f"unreadable: {error!r}"
        )
    rows.append((None,) * (2 + len(headers)))
    metadata_cols = ([value] * len(rows) for value in (path, skip_reason, is_1904))
    return pa.record_batch([*metadata_cols, *zip(*rows)], schema=_CELLS_SCHEMA)


def sheet_rows(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where(F.col("row_no").isNotNull()).drop("skip_reason")


def skipped_files(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where(F.col("skip_reason").isNotNull()).select(
        "file_id", "file_path", "skip_reason"
    )


def build_file_ledger(
    decoded_df: DataFrame, listed_entities: DataFrame, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Summarize each file: status, row count, incomplete row count, and count and sum of complete, listed rows."""
    is_data_row = F.col("row_no").isNotNull()
    is_accepted = is_complete(spec) & F.col("is_listed")
    by_file = with_is_listed(decoded_df, listed_entities, spec).groupBy(
        "file_id", "file_path", "skip_reason"
    )
    return by_file.agg(
        F.when(F.col("skip_reason").isNull(), "loaded")
        .otherwise("skipped")
        .alias("file_status"),
        F.count_if(is_data_row).alias("n_rows"),
        F.count_if(is_data_row & ~is_complete(spec)).alias("n_junk"),
        F.count_if(is_accepted).alias("n_appended"),
        stable_sum(F.when(is_accepted, F.col(spec.value)).otherwise(0.0)).alias(
            "total"
        ),
    )

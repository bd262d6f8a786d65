"""Helpers to unpack source files archived as table rows and to parse file IDs from file names."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.tuning import repartition_for_parallelism
from panelcast.sources.filesystem import full_uri, write_marker


def extract_file_number(path: Column | str) -> Column:
    """Extract a file name's numeric suffix, e.g. 17 from ``export_0017.xlsx``, or null if there is none."""
    return F.regexp_extract(path, r"((?:(?<=/)-)?[0-9]+)\.[^./]*\z", 1).try_cast("long")


def unpack_files(
    archive: DataFrame, content_col: str, folder: str, extension: str
) -> str:
    """Write each archived row to ``<folder>/<file_id>.<extension>`` on the executors and return ``folder``.

    Each file is written to a temporary path and renamed once complete, so task failures and retries are safe.
    """
    write_marker(archive.sparkSession, f"{folder}/_ARCHIVE", "")
    uri = full_uri(archive.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        for batch in batches:
            for file_id, data in zip(*batch.columns):
                with fs.open_output_stream(temp_path) as stream:
                    # Spark's file sources skip zero-byte files, which would hide them from reports.
                    stream.write(data.as_py() or b"\n")
                fs.move(temp_path, f"{root}/{file_id.as_py()}.{extension}")
            yield batch.select(["file_id"])

    files_df = repartition_for_parallelism(
        archive.select("file_id", F.col(content_col).cast("binary")), ["file_id"]
    )
    files_df.mapInArrow(write_partition, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
    return folder

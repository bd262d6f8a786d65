"""Path checks and marker file utilities for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

from panelcast.errors import NoDataError

# By default a file stream ignores files over a week older than the newest one, which can skip restored copies.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def full_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, defaulting to the session's file system scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders of ``folder`` that have a ``_SUCCESS`` marker."""
    return [
        marker.getPath().getParent().getName()
        for marker in _glob_status(spark, folder, "/*/_SUCCESS")
    ]


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, glob_path = _resolve_hadoop_path(
        spark, re.sub(r"[][*?{}\\]", r"\\\g<0>", folder) + pattern
    )
    return fs.globStatus(glob_path) or ()


def require_input(spark: SparkSession, folder: str) -> None:
    if not exists(spark, folder):
        raise NoDataError(f"the input folder {folder} does not exist")


def require_safe_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` holds anything other than Spark output, to prevent data loss from a mistyped path."""

    def count_matches(pattern: str) -> int:
        return len(_glob_status(spark, folder, pattern))

    fs, path = _resolve_hadoop_path(spark, folder)
    if fs.exists(path) and (
        fs.isFile(path)
        or count_matches("/*") > count_matches("/{part-*,_*,.*.crc,.spark-*,*=*}")
    ):
        raise FileExistsError(
            f"{folder} holds files that Spark did not write; choose another output folder"
        )


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()

"""Read and write plain Parquet tables, including tables that do not exist yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.sources.filesystem import exists, require_safe_overwrite


def write_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` and return a DataFrame that reads it back."""
    require_safe_overwrite(df.sparkSession, folder)
    df.write.parquet(folder, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so using it launches no tasks."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(folder)
        if exists(spark, folder)
        else empty_table(spark, schema)
    )

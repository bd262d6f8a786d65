"""Catalog-backed fact table, stored as Parquet, partitioned by year and sorted by entity and date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.operators.cleaning import enforce_constraints
from panelcast.sources.filesystem import require_safe_overwrite


@dataclass(frozen=True)
class FactTable:
    """The catalog table ``<database>.<name>``, stored under ``folder`` or, by default, the database location."""

    database: str
    name: str = "daily_emissions"
    folder: str | None = None
    spec: PanelSpec = EMISSIONS

    @property
    def full_name(self) -> str:
        return f"{self.database}.{self.name}"

    def replace(self, panel: DataFrame) -> None:
        """Validate ``panel`` and overwrite the whole table. Rerun to recover from an interrupted load.

        A single shuffle produces the table layout and also co-locates equal keys for validation.
        """
        spark, spec = panel.sparkSession, self.spec
        sort_cols = ["year_no", spec.entity, spec.date, spec.category]
        df = (
            panel.select(*spec.columns, F.year(spec.date).alias("year_no"))
            .repartitionByRange(*sort_cols)
            .persist()
        )
        try:
            enforce_constraints(df, spec, partitioned_by=["year_no"])
            # With an explicit path, files left by an interrupted run are overwritten instead of blocking the load.
            path = f"{self._database_folder(spark)}/{self.name}"
            require_safe_overwrite(spark, path)
            sorted_df = df.sortWithinPartitions(*sort_cols)
            sorted_df.write.saveAsTable(
                self.full_name, "parquet", "overwrite", partitionBy="year_no", path=path
            )
        finally:
            df.unpersist()
        spark.sql(
            "ANALYZE TABLE IDENTIFIER(:name) COMPUTE STATISTICS NOSCAN",
            {"name": self.full_name},
        )

    def _database_folder(self, spark: SparkSession) -> str:
        location_clause = " LOCATION :folder" if self.folder else ""
        sql_args = {"database": self.database, "folder": self.folder}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database){location_clause}",
            sql_args,
        )
        return self.folder or spark.catalog.getDatabase(self.database).locationUri

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.full_name).select(self.spec.columns)

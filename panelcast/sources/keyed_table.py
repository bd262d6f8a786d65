"""A merge-on-read Parquet table: upserts are appended as deltas and merged at read time."""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.operators.tuning import aggregate_by_sorting, fits_broadcast
from panelcast.sources.filesystem import list_completed_subfolders
from panelcast.sources.parquet import empty_table


class KeyedTable:
    """A single-writer table with a unique, non-null ``key``, stored as plain Parquet in ``folder``.

    The current state is the latest ``base`` snapshot merged with all later deltas (``delivery`` folders). Each is
    a versioned, immutable folder that becomes visible only once fully written. The cost of an upsert therefore
    depends only on its delta, and an interrupted write loses no data.

    By default, the latest delta for a key takes precedence. If a delta may contain duplicate keys, or an earlier
    row may be preferred, pass ``resolve``, which deduplicates conflicting rows to one per key. The base is
    clustered by its ``date`` column, so that date filters skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        date: str | None = None,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self._folder = folder
        self._date = date
        self._resolve = resolve
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def create_if_absent(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not exist. The keys in ``df`` must be unique."""
        if not list_completed_subfolders(self.spark, self._folder):
            self._write_base(df, 0)

    def upsert(self, changes: DataFrame) -> None:
        """Update matching keys and insert new ones by appending ``changes``, without reading existing rows."""
        changes = changes.select(self.schema.names)
        version = self._versions()[2] + 1
        resolved_df = (
            self._resolve(changes).select(self.schema.names)
            if self._resolve
            else changes
        )
        self._write(
            resolved_df.withColumn("_delivery", F.lit(version)), "delivery", version
        )

    def read(self) -> DataFrame:
        base_paths, delta_paths, _ = self._versions()
        return self._merge(base_paths, delta_paths)

    def compact(self) -> list[str]:
        """Compact the deltas into a new base without changing any rows. Safe to run concurrently with the writer.

        Returns the obsolete folders, which can be expired once in-flight reads have finished.
        """
        base_paths, delta_paths, version = self._versions()
        if not delta_paths:
            return []
        if self._resolve and self._date in self.key:
            # Range partitioning on the key co-locates conflicting rows and clusters by date in a single shuffle.
            sort_cols = [self._date, *(name for name in self.key if name != self._date)]
            df = self._resolve_together(
                self._read_numbered(base_paths + delta_paths).repartitionByRange(
                    *sort_cols
                )
            )
            self._write(df.sortWithinPartitions(*sort_cols), "base", version)
        else:
            self._write_base(self._merge(base_paths, delta_paths), version)
        return base_paths + delta_paths

    def _versions(self) -> tuple[list[str], list[str], int]:
        """Return the latest base path (if any), the paths of later deltas, and the highest version number."""
        versions = {"base": [], "delivery": []}
        for name in list_completed_subfolders(self.spark, self._folder):
            if not (match := re.match(r"(base|delivery)-(\d+)-", name)):
                raise FileExistsError(
                    f"{self._folder} holds {name}, which is no part of a keyed table"
                )
            versions[match[1]].append((int(match[2]), f"{self._folder}/{name}"))
        base = sorted(versions["base"])[-1:]
        deltas = [
            delta for delta in versions["delivery"] if not base or delta[0] > base[0][0]
        ]
        return (
            [path for _, path in base],
            [path for _, path in deltas],
            max(base + deltas, default=(0,))[0],
        )

    def _merge(self, base_paths: list[str], delta_paths: list[str]) -> DataFrame:
        base_df = (
            self.spark.read.schema(self.schema).parquet(*base_paths)
            if base_paths
            else empty_table(self.spark, self.schema)
        )
        if not delta_paths:
            return base_df
        changes = self._read_numbered(delta_paths)
        if (
            self._resolve
            and base_paths
            and not fits_broadcast(changes.select(self.key))
        ):
            return self._resolve_together(self._read_numbered(base_paths + delta_paths))
        unchanged_df = base_df.join(changes, self.key, "left_anti")
        if self._resolve:
            matched_df = base_df.join(changes, self.key, "left_semi")
            changes = self._resolve(matched_df.unionByName(changes.drop("_delivery")))
        elif len(delta_paths) > 1:
            latest_values = [
                F.max_by(name, "_delivery").alias(name)
                for name in self.schema.names
                if name not in self.key
            ]
            changes = aggregate_by_sorting(changes, self.key, *latest_values)
        return unchanged_df.select(self.schema.names).union(
            changes.select(self.schema.names)
        )

    def _read_numbered(self, paths: list[str]) -> DataFrame:
        """Read ``paths`` with the ``_delivery`` version column, which is null for base rows."""
        return self.spark.read.schema(
            StructType(list(self.schema)).add("_delivery", "integer")
        ).parquet(*paths)

    def _resolve_together(self, versioned_df: DataFrame) -> DataFrame:
        """Resolve keys found in a delta and pass the rest through. Shuffles once unless keys are co-located."""
        latest_version = F.max("_delivery").over(Window.partitionBy(*self.key))
        tagged_df = versioned_df.withColumn("_delivery", latest_version)
        is_unchanged = F.col("_delivery").isNull()
        payload = F.array(
            F.struct(*(name for name in tagged_df.columns if name not in self.key))
        )

        def filter_rows(condition: Column) -> DataFrame:
            # Unlike a plain filter, this needs the same columns in both branches, so Spark reuses the shuffle.
            return tagged_df.select(
                *self.key, F.inline(F.when(condition, payload))
            ).select(self.schema.names)

        return filter_rows(is_unchanged).union(
            self._resolve(filter_rows(~is_unchanged)).select(self.schema.names)
        )

    def _write_base(self, df: DataFrame, version: int) -> None:
        df = df.select(self.schema.names)
        if self._date:
            # Rebalancing coalesces small months and splits a skewed month across many tasks.
            with_month = df.withColumn(
                "_month", F.col(self._date).cast("string").substr(1, len("yyyy-mm"))
            )
            df = (
                with_month.hint("rebalance", "_month")
                .sortWithinPartitions("_month", *self.key)
                .drop("_month")
            )
        self._write(df, "base", version)

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        df.write.parquet(f"{self._folder}/{kind}-{version}-{uuid.uuid4().hex}")

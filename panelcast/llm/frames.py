"""DataFrame transformations shared by the corpus operators."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import shuffle_partitions, stored

ROW_KEY = ["id_hash", "content_hash"]


def row_key(*content_cols: str) -> list[Column]:
    """Return the ``ROW_KEY`` columns, which distinguish documents by content even if ids are null or duplicated."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(*content_cols).alias("content_hash"),
    ]


def with_row_key(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Add the row key and nest the original columns in a ``document`` struct to avoid name collisions."""
    return docs.select(*row_key(*content_cols), F.struct("*").alias("document"))


def limit_rows_per_key(docs: DataFrame, max_rows: int, *content_cols: str) -> DataFrame:
    """Apply ``with_row_key`` and keep at most ``max_rows`` rows per key.

    Each task drops its excess rows before the shuffle, so duplicates of one row may make up any fraction of the
    table. If the ids are unique, which is checked using only the id column, no text is shuffled.
    """
    keyed_docs = with_row_key(docs, *content_cols)
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return keyed_docs
    row_number = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
    return (
        keyed_docs.withColumn("position", row_number)
        .filter(F.col("position") <= max_rows)
        .drop("position")
    )


def replicate_rows(
    docs: DataFrame, copy_counts: DataFrame, *content_cols: str
) -> DataFrame:
    """Deduplicate ``docs`` by row key, then repeat each row by its key's total ``n_copies`` in ``copy_counts``."""
    copies_per_key = (
        copy_counts.filter("n_copies > 0")
        .groupBy(ROW_KEY)
        .agg(F.sum("n_copies").alias("n_copies"))
    )
    return (
        limit_rows_per_key(docs, 1, *content_cols)
        .join(stored(copies_per_key, "wanted-copies"), ROW_KEY)
        .select("document", F.explode(F.sequence(F.lit(1), "n_copies")))
        .select("document.*")
    )


def has_finite_components(vector_col: str) -> Column:
    """Return a predicate that is false if the vector is null or has a null, NaN or infinite component."""
    return F.coalesce(F.forall(vector_col, lambda x: F.abs(x) < math.inf), F.lit(False))


def search_in_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    queries_per_block: int,
    rows_per_shard: int,
) -> DataFrame:
    """Hash-partition ``queries`` into blocks and ``corpus`` into shards, and call ``search_fn`` once per combination.

    Neither side is broadcast, so both may be of any size. A block or a shard may be empty.
    """
    n_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    n_shards = max(1, math.ceil(corpus.count() / rows_per_shard))
    # Tiles are small but CPU-intensive, so adaptive query execution must not coalesce their partitions.
    spark = corpus.sparkSession
    n_partitions = min(
        4 * n_blocks * n_shards,
        max(4 * spark.sparkContext.defaultParallelism, shuffle_partitions(spark)),
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        df = df.withColumn(bucket_col, F.pmod(F.hash(*df.columns), F.lit(n_buckets)))
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return df.repartition(n_partitions, "block", "shard").groupBy("block", "shard")

    blocks = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    # The queries may be derived from the corpus, and a cogroup needs distinct column references on its two sides.
    shards = group_by_tile(
        corpus.toDF(*corpus.columns), "shard", n_shards, "block", n_blocks
    )
    return blocks.cogroup(shards).applyInArrow(search_fn, schema)

"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.tuning import fits_broadcast
from panelcast.session import shuffle_partitions


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Equi-join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Uses a plain join if either side is known to be small: Spark either broadcasts it or has too few rows for skew
    to matter. Otherwise each key that would overfill a shuffle partition is salted with a hash of ``spread_by``, and
    only those keys' lookup rows are replicated. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    join_keys = list(on)
    if fits_broadcast(lookup_df) or fits_broadcast(df):
        return df.join(lookup_df, join_keys, how)

    # There are always fewer hot keys than shuffle partitions, which bounds the broadcast size.
    hot_keys = F.broadcast(_find_hot_keys(df, join_keys))

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return side_df.join(
            hot_keys, F.xxhash64(*join_keys) == F.col("_key_hash"), "left"
        ).fillna({"_n_salts": 1})

    row_salt = F.pmod(F.xxhash64(*spread_by), "_n_salts") + 1
    all_salts = F.explode(F.sequence(F.lit(1), "_n_salts"))
    salted_df = with_salt_count(df).select(*df.columns, row_salt.alias("_salt"))
    replicated_df = with_salt_count(lookup_df).select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def upsert_rows(df: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``df`` on the unique ``key``: replace matching rows and insert the rest."""
    return (
        df.join(updates, list(key), "left_anti")
        .select(df.columns)
        .union(updates.select(df.columns))
    )


def _find_hot_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return the keys with more rows than an average shuffle partition, and the number of salts each needs.

    Keys are identified by hash so that skew on null keys is also detected.
    """
    counts = df.groupBy(F.xxhash64(*join_keys).alias("_key_hash")).count()
    partition_size = counts.select(
        F.sum("count") / shuffle_partitions(df.sparkSession)
    ).scalar()
    return counts.select(
        "_key_hash", F.ceil(F.col("count") / partition_size).alias("_n_salts")
    ).filter("_n_salts > 1")

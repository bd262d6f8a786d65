"""Tests for batching series within a task for model fitting."""

from pyspark.sql import functions as F

from panelcast.operators import histories


def test_map_histories_splits_partition_into_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(histories, "compute_partitions", lambda df: 1)
    days = F.transform(
        F.sequence(F.lit(0), F.lit(599)),
        lambda i: F.struct(i.alias("day_no"), (i / 2).alias("y")),
    )
    series_df = spark.range(200).select(
        "id", F.lit(480).alias("split_no"), days.alias("days")
    )
    rows = histories.map_histories(
        series_df, lambda batch: [{"size": [len(batch)]}] * len(batch), "size int"
    ).collect()
    assert sorted(row.id for row in rows) == list(range(200))
    assert all(40 <= row.size <= 80 for row in rows)

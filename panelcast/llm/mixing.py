"""Mix sources to target weights by systematic sampling, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import ROW_KEY, replicate_rows, row_key
from panelcast.session import stored

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimal sums are exact, so results do not depend on partition boundaries.
_COPIES_TYPE = "decimal(24, 15)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .select("source", _source_sort_key(), F.lit(1).alias("one"))
    )
    # Number the sources with a running total of ones to avoid a single-partition sort.
    numbered = _with_running_total(
        stored(sources, "sources"), "one", within="one", order=["source_key"]
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source",
        weights[((F.col("running_total") - 1) % len(cycle)).cast("int")].alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a per-row sampling plan: ``doc_id``, ``size``, ``source_size``, ``target``, ``n_copies`` and row key.

    Sizes are word counts. ``budget`` times the corpus size is allocated in proportion to ``weights(source, weight)``.
    Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed to other sources.

    Within a source, documents map to consecutive intervals whose lengths are their expected copy counts. After a
    random per-source offset, a document is sampled once for each integer in its interval. Documents are sorted by
    size, so the sampled word count differs from the target by at most the source's longest document. Sampling is
    deterministic.

    Null is treated as a regular source. A source with no words or no positive weight has target zero and is not
    sampled. Null and empty texts have size zero and are sampled normally. Size ties are broken by row hash,
    duplicate rows are sampled individually, and ids may be null. Empty input returns no rows. Texts are never
    truncated. All other columns are ignored, regardless of name.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = docs.select(
        "doc_id", *row_key("text", "source"), _source_sort_key(), size.alias("size")
    )
    # The row id only breaks ties between duplicates, so that range partitioning can split them across partitions.
    sizes = stored(sizes.withColumn("row", F.monotonically_increasing_id()), "sizes")
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_sort_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = stored(
        sources.join(weights, "source_key", "left").fillna({"weight": 0.0}),
        "source-sizes",
    )
    sources = sources.withColumn(
        "target", _compute_target_size(sources, budget, max_copies)
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _COPIES_TYPE
    )
    plan = sizes.join(sources, "source_key").withColumn("expected", expected_copies)
    plan = _with_running_total(
        plan, "expected", within="source_key", order=["size", *ROW_KEY, "row"]
    )
    offset = (
        F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(2**32)) / 2**32
    ).cast(_COPIES_TYPE)
    interval_end = F.col("running_total") + offset
    n_copies = (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast(
        "long"
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", n_copies.alias("n_copies"), *ROW_KEY
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mix``, preserving all columns."""
    return replicate_rows(
        docs, plan_mix(docs, weights, budget, max_copies, seed), "text", "source"
    )


def _source_sort_key() -> Column:
    """Return a non-null key that sorts by source with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1")).alias(
        "source_key"
    )


def _compute_target_size(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Compute target sizes by water-filling: raise the words per unit weight until no more sources are capped."""
    cap = F.col("source_size") * max_copies
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        n_capped, corpus_size, capped_size, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(F.col("weight") * words_per_weight, cap.cast("double"))
        words_per_weight = (budget * corpus_size - capped_size) / uncapped_weight
        prev_n_capped = n_capped


def _with_running_total(
    df: DataFrame, value_col: str, within: str, order: Sequence[str]
) -> DataFrame:
    """Add a per-group running total of ``value_col`` without shuffling a whole group to one task.

    Rows are range-partitioned, and the group-wide window processes only one subtotal per partition.
    """
    partitioned = stored(
        df.repartitionByRange(within, *order).withColumn(
            "range", F.spark_partition_id()
        ),
        "ranges",
    )
    decimal_type = "decimal(34, 15)"
    totals = partitioned.groupBy(within, "range").agg(F.sum(value_col).alias("total"))
    offset_window = (
        Window.partitionBy(within)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offset = F.coalesce(F.sum("total").over(offset_window), F.lit(0)).cast(
        decimal_type
    )
    running_window = (
        Window.partitionBy(within, "range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = partitioned.join(
        totals.select(within, "range", partition_offset.alias("before")),
        [within, "range"],
    )
    running_total = F.col("before") + F.sum(value_col).over(running_window).cast(
        decimal_type
    )
    return joined.select(*df.columns, running_total.alias("running_total"))

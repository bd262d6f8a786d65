"""Parse, validate and deduplicate raw rows into a panel with one row per key, and audit the rejected rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.errors import ConstraintError
from panelcast.functions.numeric import is_finite
from panelcast.functions.parsing import empty_to_null, parse_date, parse_number
from panelcast.operators.joins import skew_aware_join
from panelcast.operators.tuning import aggregate_by_sorting, where_last

# DataFrames are unordered, so "first" is defined by a row's position in the source files.
SHEET_POSITION = ("file_id", "row_no")
INVALID_ROW_REASONS = ("bad_date", "bad_value", "missing_name")


def normalize_columns(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``renames`` to the column names, then trim and lowercase them. Values are unchanged."""
    return df.toDF(
        *((renames or {}).get(name, name).strip().lower() for name in df.columns)
    )


def with_parsed_cells(
    raw_df: DataFrame, date_text: str, value_text: str, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Parse two string columns into the panel's date and value columns. Unparseable values become null."""
    return raw_df.withColumns(
        {spec.date: parse_date(date_text), spec.value: parse_number(value_text)}
    )


def with_null_for_empty_names(
    rows: DataFrame, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    return rows.withColumns(
        {name: empty_to_null(name) for name in (spec.entity, spec.category)}
    )


def _is_missing(col_name: str) -> Column:
    return F.col(col_name).isNull() | (F.col(col_name) == "")


def _is_value_invalid(spec: PanelSpec) -> Column:
    return F.col(spec.value).isNull() | ~is_finite(spec.value)


def has_key(spec: PanelSpec = EMISSIONS) -> Column:
    return (
        F.col(spec.date).isNotNull()
        & ~_is_missing(spec.entity)
        & ~_is_missing(spec.category)
    )


def is_complete(spec: PanelSpec = EMISSIONS) -> Column:
    """Check that all four fields are populated. Footer rows are detected by this check, not by position."""
    return has_key(spec) & ~_is_value_invalid(spec)


def has_long_name(spec: PanelSpec = EMISSIONS) -> Column:
    return (
        F.greatest(F.length(spec.entity), F.length(spec.category))
        > spec.max_name_length
    )


def is_storable(spec: PanelSpec = EMISSIONS) -> Column:
    """Check that a row satisfies the fact table's column constraints. Never evaluates to null."""
    return is_complete(spec) & ~has_long_name(spec)


def drop_incomplete(rows: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    return where_last(rows, is_complete(spec))


def filter_listed_entities(
    rows: DataFrame, listed: DataFrame | None, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Keep rows whose entity has an exact match in the ``listed`` allowlist, or all rows if it is None."""
    if listed is None:
        return rows
    entities = listed.select(spec.entity).distinct()
    return skew_aware_join(
        rows, entities, [spec.entity], "left_semi", spread_by=rows.columns
    ).select(rows.columns)


def filter_loadable_rows(
    rows: DataFrame, listed: DataFrame | None, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Keep rows of listed entities that satisfy the column constraints, without deduplicating."""
    return where_last(filter_listed_entities(rows, listed, spec), is_storable(spec))


def with_is_listed(
    rows: DataFrame, listed: DataFrame | None, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    if listed is None:
        return rows.withColumn("is_listed", F.lit(True))
    entities = (
        listed.select(spec.entity).distinct().withColumn("is_listed", F.lit(True))
    )
    return skew_aware_join(
        rows, entities, [spec.entity], "left", spread_by=rows.columns
    ).fillna({"is_listed": False})


def with_rejection_reason(
    rows: DataFrame, listed: DataFrame | None, spec: PanelSpec = EMISSIONS
) -> DataFrame:
    """Add a ``reason`` column naming the first failed row-level check, or null if the row is valid."""
    reason = (
        F.when(F.col(spec.date).isNull(), "bad_date")
        .when(_is_value_invalid(spec), "bad_value")
        .when(_is_missing(spec.entity) | _is_missing(spec.category), "missing_name")
        .when(~F.col("is_listed"), f"unlisted_{spec.entity}")
        .when(has_long_name(spec), "name_too_long")
    )
    return with_is_listed(rows, listed, spec).select(
        *rows.columns, reason.alias("reason")
    )


def keep_first(
    rows: DataFrame,
    position: Sequence[str] = SHEET_POSITION,
    spec: PanelSpec = EMISSIONS,
) -> DataFrame:
    """Keep the row with the lowest ``position`` per key. Map-side aggregation avoids skew from hot keys."""
    other_cols = [name for name in rows.columns if name not in (*spec.key, *position)]
    first_rows = aggregate_by_sorting(
        rows, spec.key, F.min(F.struct(*position, *other_cols)).alias("first")
    )
    return first_rows.select(*spec.key, "first.*").select(rows.columns)


def deduplicate_keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    position: Sequence[str],
    spec: PanelSpec = EMISSIONS,
) -> DataFrame:
    """Return each group's first value by ``position``, even if null, and its row count as ``n_rows``."""
    first_value = F.min_by(spec.value, F.struct(*position)).alias(spec.value)
    return aggregate_by_sorting(rows, keys, first_value, F.count("*").alias("n_rows"))


def clean_panel(
    rows: DataFrame,
    listed: DataFrame | None,
    position: Sequence[str] = SHEET_POSITION,
    spec: PanelSpec = EMISSIONS,
) -> DataFrame:
    """Return the first loadable row per key, with its position. Invalid rows are dropped before deduplication."""
    return keep_first(
        filter_loadable_rows(rows.select(*spec.columns, *position), listed, spec),
        position,
        spec,
    )


def validate_and_deduplicate(
    rows: DataFrame,
    listed: DataFrame | None,
    position: Sequence[str] = SHEET_POSITION,
    spec: PanelSpec = EMISSIONS,
) -> DataFrame:
    """Validate, deduplicate and count the raw rows in a single pass.

    Rows with a null ``reason`` form the clean panel, where ``n_rows`` is the key's count before deduplication.
    Each rejection reason adds one summary row with a null key and the number of rows rejected.
    """
    key_cols = [
        F.when(F.col("reason").isNull(), F.col(name)).alias(name) for name in spec.key
    ]
    validated = with_rejection_reason(rows, listed, spec).select(
        "reason", *key_cols, spec.value, *position
    )
    return deduplicate_keep_first(validated, [*spec.key, "reason"], position, spec)


def get_accepted_rows(validated: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).select(spec.columns)


def build_load_audit(validated: DataFrame, spec: PanelSpec = EMISSIONS) -> DataFrame:
    """Summarize the output of ``validate_and_deduplicate`` as one audit row that accounts for every raw row."""
    reason = F.col("reason")
    return validated.agg(
        _count_rows(F.lit(True)).alias("rows_in"),
        _count_rows(reason.isin(*INVALID_ROW_REASONS)).alias("junk_rows"),
        _count_rows(reason == f"unlisted_{spec.entity}").alias("unlisted_rows"),
        _count_rows(reason == "name_too_long").alias("too_long_rows"),
        (_count_rows(reason.isNull()) - F.count_if(reason.isNull())).alias(
            "duplicate_rows"
        ),
        F.count_if(reason.isNull()).alias("rows_out"),
        F.count_distinct(spec.entity).alias("n_entities"),
        F.count_distinct(spec.date).alias("n_days"),
    )


def _count_rows(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("n_rows"))), F.lit(0))


def get_rejected_rows(
    rows: DataFrame,
    listed: DataFrame | None,
    position: Sequence[str] = SHEET_POSITION,
    spec: PanelSpec = EMISSIONS,
) -> DataFrame:
    """Return every row that ``clean_panel`` drops, with its rejection ``reason``.

    The anti join uses the unique row position as its join key, so duplicate panel keys cannot cause skew.
    """
    # Force a sort-merge join: this narrow side looks small to the planner but has nearly as many rows as the input.
    accepted_positions = (
        clean_panel(rows, listed, position, spec).select(*position).hint("merge")
    )
    # The join sorts faster with the highest-cardinality column first.
    rejected = rows.join(
        accepted_positions, list(reversed(position)), "left_anti"
    ).select(rows.columns)
    return with_rejection_reason(rejected, listed, spec).fillna({"reason": "duplicate"})


def find_key_conflicts(
    rows: DataFrame,
    position: Sequence[str] = SHEET_POSITION,
    spec: PanelSpec = EMISSIONS,
) -> DataFrame:
    """Find keys whose complete rows have conflicting values. The first ``position`` column identifies the file."""
    file_col, *row_order_cols = position
    row_order = (
        F.struct(*row_order_cols) if len(row_order_cols) > 1 else F.col(*row_order_cols)
    )
    per_file = (
        drop_incomplete(rows, spec)
        .groupBy(*spec.key, file_col)
        .agg(
            F.count("*").alias("n_rows"),
            F.min_by(spec.value, row_order).alias("kept_value"),
            F.max_by(spec.value, row_order).alias("latest_value"),
            F.min(spec.value).alias("min_value"),
            F.max(spec.value).alias("max_value"),
        )
    )
    per_key = per_file.groupBy(*spec.key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.min_by("kept_value", file_col).alias("kept_value"),
        F.max_by("latest_value", file_col).alias("latest_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    return per_key.filter(F.col("min_value") < F.col("max_value"))


def constraint_violations(
    rows: DataFrame,
    spec: PanelSpec = EMISSIONS,
    empty_is_null: bool = True,
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows that violate each of the fact table's seven constraints. A row may violate several.

    Input already partitioned by the key and the key-derived ``partitioned_by`` columns is not reshuffled.
    """
    normalized = with_null_for_empty_names(rows, spec) if empty_is_null else rows
    per_key = normalized.groupBy(*spec.key, *partitioned_by).agg(
        F.count("*").alias("n_rows"),
        F.count_if(_is_value_invalid(spec)).alias("n_without_value"),
    )
    name_cols = (spec.entity, spec.category)
    has_non_null_key = (
        F.isnotnull(spec.date) & F.isnotnull(spec.entity) & F.isnotnull(spec.category)
    )
    rules = {
        "null_date": _count_rows(F.isnull(spec.date)),
        "null_value": F.coalesce(F.sum("n_without_value"), F.lit(0)),
        **{f"null_{name}": _count_rows(F.isnull(name)) for name in name_cols},
        **{
            f"long_{name}": _count_rows(F.length(name) > spec.max_name_length)
            for name in name_cols
        },
        "duplicate_key": _count_rows(has_non_null_key) - F.count_if(has_non_null_key),
    }
    counts = per_key.agg(*(count.alias(rule) for rule, count in rules.items()))
    return counts.unpivot([], list(rules), "rule_name", "n_rows").withColumn(
        "passed", F.col("n_rows") == 0
    )


def enforce_constraints(
    panel: DataFrame, spec: PanelSpec = EMISSIONS, partitioned_by: Sequence[str] = ()
) -> None:
    """Raise ``ConstraintError`` if any row violates a table constraint, since Parquet cannot enforce them."""
    rules = constraint_violations(
        panel, spec, empty_is_null=False, partitioned_by=partitioned_by
    ).collect()
    if violations := {rule.rule_name: rule.n_rows for rule in rules if not rule.passed}:
        raise ConstraintError(f"refusing to load; rows per broken rule: {violations}")

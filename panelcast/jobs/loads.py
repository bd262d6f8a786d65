"""Full loads from raw source data into a clean dataset or the fact table. Each load returns and logs its counts."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.errors import NoDataError
from panelcast.operators import cleaning
from panelcast.session import materialize
from panelcast.sources import workbooks
from panelcast.sources.csv_extracts import LINE_POSITION, CsvExtracts
from panelcast.sources.csv_reports import tidy_layout, write_csv
from panelcast.sources.fact_table import FactTable
from panelcast.sources.filesystem import is_write_complete
from panelcast.sources.parquet import write_parquet

log = logging.getLogger(__name__)


def clean_workbooks(
    spark: SparkSession,
    workbook_folder: str,
    output_folder: str,
    listed: DataFrame | None,
    layout: workbooks.SheetLayout = workbooks.EMISSIONS_SHEET,
    spec: PanelSpec = EMISSIONS,
) -> tuple[DataFrame, dict[str, int]]:
    """Write the complete workbook rows for the ``listed`` entities to ``<output_folder>/clean`` as sorted CSV.

    Duplicate keys are kept in source order. Unusable files are recorded in ``<output_folder>/skipped_files``.
    Returns the written rows with their source position, and the load counts.
    """
    decoded_df = materialize(
        workbooks.read_workbooks(spark, workbook_folder, layout, spec)
    )
    is_file = F.col("row_no").isNull()
    is_skipped = F.col("skip_reason").isNotNull()
    counts = decoded_df.select(
        F.count_if(is_file & ~is_skipped).alias("files_read"),
        F.count_if(is_skipped).alias("files_skipped"),
        F.count_if(~is_file & ~cleaning.is_complete(spec)).alias("junk_rows"),
    ).first()
    write_csv(workbooks.skipped_files(decoded_df), f"{output_folder}/skipped_files")
    if not counts.files_read:
        raise NoDataError(
            f"no readable workbook in {workbook_folder}; see {output_folder}/skipped_files"
        )

    clean_df = cleaning.filter_listed_entities(
        cleaning.drop_incomplete(workbooks.sheet_rows(decoded_df), spec), listed, spec
    )
    write_csv(
        tidy_layout(clean_df, spec, then_by=workbooks.WORKBOOK_POSITION),
        f"{output_folder}/clean",
    )
    log.info("cleaned workbooks into %s: %s", output_folder, counts.asDict())
    return clean_df, counts.asDict()


def load_csv_extracts(
    spark: SparkSession, folder: str, table: FactTable, skipped_folder: str
) -> dict[str, int]:
    """Overwrite ``table`` with the first record per key from a folder of tidy CSV files.

    Values are validated after deduplication, so a key is dropped if its first value is invalid. Files with an invalid
    header are skipped and recorded in ``skipped_folder``.
    """
    spec = table.spec
    extracts = CsvExtracts(spark, folder, spec)
    keyed_df = extracts.records().filter(
        F.col("has_valid_header")
        & cleaning.has_key(spec)
        & ~cleaning.has_long_name(spec)
    )
    deduped_df = materialize(
        cleaning.deduplicate_keep_first(keyed_df, spec.key, LINE_POSITION, spec)
    )
    has_value = F.col(spec.value).isNotNull()
    table.replace(deduped_df.filter(has_value))

    skipped_df = extracts.files_with_wrong_header()
    write_csv(skipped_df, skipped_folder)
    counts = deduped_df.select(
        F.coalesce(F.sum(F.col("n_rows") - 1), F.lit(0)).alias("duplicate_rows"),
        F.count_if(~has_value).alias("bad_values"),
        F.count_if(has_value).alias("rows_out"),
        F.count_distinct(F.when(has_value, F.col(spec.entity))).alias("n_entities"),
    ).first()
    audit = {"files_skipped": skipped_df.count(), **counts.asDict()}
    log.info(
        "loaded %s into %s: %s; skipped files are in %s",
        folder,
        table.full_name,
        audit,
        skipped_folder,
    )
    return audit


def load_sheet_rows(
    df: DataFrame, listed: DataFrame | None, table: FactTable
) -> dict[str, int]:
    """Overwrite ``table`` with the first valid row per key for the ``listed`` entities, and count all rejected rows."""
    validated_df = materialize(
        cleaning.validate_and_deduplicate(df, listed, spec=table.spec)
    )
    table.replace(cleaning.get_accepted_rows(validated_df, table.spec))
    audit = cleaning.build_load_audit(validated_df, table.spec).first().asDict()
    log.info("refreshed %s: %s", table.full_name, audit)
    return audit


def read_or_build_parquet(
    spark: SparkSession, folder: str, build_fn: Callable[[], DataFrame]
) -> tuple[DataFrame, bool]:
    """Return the Parquet data in ``folder`` and whether it already existed.

    ``build_fn`` is called only if the data is missing, empty, or partially written by an interrupted run.
    """
    if (
        is_write_complete(spark, folder)
        and not (stored_df := spark.read.parquet(folder)).isEmpty()
    ):
        return stored_df, True
    stored_df = write_parquet(build_fn(), folder)
    # The next call overwrites an empty dataset, so the result must not reference its files.
    return (stored_df.limit(0) if stored_df.isEmpty() else stored_df), False

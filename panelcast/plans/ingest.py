"""Queries that read, validate, clean and load raw data. Output is written to a new shared work folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS
from panelcast.functions.numeric import stable_sum
from panelcast.jobs import loads
from panelcast.operators import analytics, cleaning, sketches
from panelcast.operators.series import fill_gaps
from panelcast.plans.tables import (
    new_fact_table,
    parse_sheet_rows,
    read_facts,
    read_selected_countries,
    read_sheet_rows,
    restore_csv_files,
    restore_workbooks,
    get_session_for_table,
)
from panelcast.session import materialize, new_work_folder
from panelcast.sources import workbooks
from panelcast.sources.csv_extracts import CsvExtracts
from panelcast.sources.csv_reports import read_tidy_csv, tidy_layout, write_csv
from panelcast.sources.database import DatabaseTable, configured_url, embedded_url
from panelcast.sources.fact_table import FactTable
from panelcast.sources.parquet import write_parquet

log = logging.getLogger(__name__)


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all workbook data sheets as typed rows, including footers, with their source file and row number."""
    decoded = materialize(
        workbooks.read_workbooks(spark, restore_workbooks(spark, data_dir))
    )
    report_folder = new_work_folder(spark, "skipped_files")
    write_csv(workbooks.skipped_files(decoded), report_folder)
    log.info("skipped workbooks are listed with their reasons in %s", report_folder)
    return workbooks.sheet_rows(decoded).drop("file_path")


def workbook_to_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete workbook rows for the selected countries to sorted CSV and read them back."""
    output = new_work_folder(spark, "clean_csv")
    loads.clean_workbooks(
        spark,
        restore_workbooks(spark, data_dir),
        output,
        read_selected_countries(spark, data_dir),
    )
    return read_tidy_csv(spark, f"{output}/clean")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV extract records with their line numbers; malformed lines are kept and flagged."""
    return (
        CsvExtracts(spark, restore_csv_files(spark, data_dir))
        .records()
        .drop("file_path", "has_valid_header")
    )


def csv_to_fact_table(
    spark: SparkSession, data_dir: str, table: FactTable | None = None
) -> DataFrame:
    """Fully refresh and return the fact table from the CSV extracts, keeping the first record per key."""
    table = table or new_fact_table(spark)
    loads.load_csv_extracts(
        spark,
        restore_csv_files(spark, data_dir),
        table,
        new_work_folder(spark, "skipped_files"),
    )
    return table.read(spark)


def typed_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise raw sheet headers and parse day-first dates and numbers; invalid or empty text becomes null."""
    rows = cleaning.with_null_for_empty_names(
        parse_sheet_rows(spark.read.parquet(f"{data_dir}/sheet_rows.parquet"))
    )
    return rows.select(*cleaning.SHEET_POSITION, *EMISSIONS.columns)


def clean_sheet_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid sheet row per key for the selected countries, without persisting the result."""
    cleaned = cleaning.clean_panel(
        read_sheet_rows(spark, data_dir), read_selected_countries(spark, data_dir)
    )
    return cleaned.select(EMISSIONS.columns)


def sheet_full_refresh(
    spark: SparkSession, data_dir: str, table: FactTable | None = None
) -> DataFrame:
    """Run a validated full refresh from the raw sheet rows and return the fact table."""
    spark = get_session_for_table(spark, data_dir, "sheet_rows")
    table = table or new_fact_table(spark)
    loads.load_sheet_rows(
        read_sheet_rows(spark, data_dir),
        read_selected_countries(spark, data_dir),
        table,
    )
    return table.read(spark)


def rejected_sheet_rows(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write and return the quarantine table: each rejected raw row, unchanged, with its first rejection reason."""
    rejected = cleaning.get_rejected_rows(
        read_sheet_rows(spark, data_dir), read_selected_countries(spark, data_dir)
    )
    quarantine_folder = (
        f"{output_folder or new_work_folder(spark, 'rejected')}/quarantine"
    )
    return write_parquet(
        rejected.drop(EMISSIONS.date, EMISSIONS.value), quarantine_folder
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys with conflicting values, and the value retained by keep-first deduplication."""
    spark = get_session_for_table(spark, data_dir, "sheet_rows")
    renames = {
        f"{prefix}_value": f"{prefix}_mtco2"
        for prefix in ("kept", "latest", "min", "max")
    }
    return cleaning.find_key_conflicts(
        read_sheet_rows(spark, data_dir)
    ).withColumnsRenamed(renames)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw sheet rows that violate each fact table constraint."""
    spark = get_session_for_table(spark, data_dir, "sheet_rows")
    return cleaning.constraint_violations(read_sheet_rows(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw sheet row once by outcome: invalid, unlisted country, name too long, duplicate or loaded."""
    validated = cleaning.validate_and_deduplicate(
        read_sheet_rows(spark, data_dir), read_selected_countries(spark, data_dir)
    )
    return cleaning.build_load_audit(validated).withColumnRenamed(
        "n_entities", "n_countries"
    )


def approx_sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sheet rows with approximate distinct counts of countries, days and keys, per sector and overall."""
    profile = sketches.distinct_profile(
        cleaning.drop_incomplete(read_sheet_rows(spark, data_dir))
    )
    return profile.withColumnRenamed("approx_entities", "approx_countries")


def clean_table_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country totals from two runs: the first builds the clean table and the second reuses it."""
    folder = new_work_folder(spark, "clean_panel")

    def load_totals(run_no: int) -> DataFrame:
        panel, was_reused = loads.read_or_build_parquet(
            spark, folder, lambda: clean_sheet_panel(spark, data_dir)
        )
        return analytics.totals_by(panel, ["country"]).select(
            F.lit(run_no).alias("run_no"),
            "country",
            F.lit(was_reused).alias("was_reused"),
            "n_rows",
            F.col("total").alias("total_mtco2"),
        )

    return load_totals(1).union(load_totals(2))


def tidy_csv_export(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Export the fact table to CSV, sorted by country, date and sector, and read it back."""
    spark = get_session_for_table(spark, data_dir, "daily_emissions")
    folder = f"{output_folder or new_work_folder(spark, 'export')}/daily_emissions"
    write_csv(tidy_layout(read_facts(spark, data_dir)), folder)
    return read_tidy_csv(spark, folder)


def database_load(
    spark: SparkSession, data_dir: str, url: str | None = None, max_connections: int = 8
) -> DataFrame:
    """Load the fact table into a relational database and summarise the loaded rows per country."""
    table = DatabaseTable(
        url or configured_url(spark) or embedded_url(spark),
        max_connections=max_connections,
    )
    table.replace(read_facts(spark, data_dir))
    by_country = table.read_stored(spark).groupBy("country")
    return by_country.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("sector").alias("n_sectors"),
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        stable_sum("mtco2_per_day").alias("total_mtco2"),
    )


def database_series_read(
    spark: SparkSession, data_dir: str, url: str | None = None, max_connections: int = 8
) -> DataFrame:
    """Read the selected countries' daily series from a relational database and fill date gaps.

    If no database URL is passed or configured, the fact table is first loaded into an embedded database.
    """
    url = url or configured_url(spark)
    table = DatabaseTable(url or embedded_url(spark), max_connections=max_connections)
    if url is None:
        table.replace(read_facts(spark, data_dir))
    countries = read_selected_countries(spark, data_dir).distinct()
    series = materialize(
        fill_gaps(table.read_daily_totals(countries)).select("country", "obs_date", "y")
    )
    report_folder = new_work_folder(spark, "countries_without_rows")
    write_csv(
        countries.join(series.select("country").distinct(), "country", "left_anti"),
        report_folder,
    )
    log.info("requested countries without rows are listed in %s", report_folder)
    return series

"""Schemas and readers for the Parquet tables in an emissions data directory, plus the study's constants."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelcast.config import EMISSIONS
from panelcast.operators.cleaning import (
    SHEET_POSITION,
    normalize_columns,
    with_parsed_cells,
)
from panelcast.operators.forests import NODES_TYPE
from panelcast.operators.tuning import repartition_for_parallelism, get_tuned_session
from panelcast.session import new_work_folder, shared_folder
from panelcast.sources.archive import unpack_files
from panelcast.sources.fact_table import FactTable

DEFAULT_TARGET = "Korvelia"

# Years and sectors shown in the comparison reports. Each sector maps to its output column name.
REPORT_YEARS = (2024, 2025, 2026)
REPORT_SECTORS = {
    "Power": "power",
    "Industry": "industry",
    "Ground Transport": "ground_transport",
    "Residential": "residential",
    "Domestic Aviation": "domestic_aviation",
    "International Aviation": "intl_aviation",
}

# Column name mapping for inputs that still use the original sheet headers.
_SHEET_HEADERS = {"date": "date_text", "MtCO2 per day": "mtco2_text"}
_FEED_SCHEMA = f"update_id bigint, published_at timestamp_ntz, {EMISSIONS.schema}"

# Schemas declare only the columns that the queries use.
SCHEMAS = {
    "sheet_rows": "file_id bigint, row_no bigint, country string, date_text string, sector string, mtco2_text string",
    "workbooks": "file_id bigint, file_bytes binary",
    "csv_files": "file_id bigint, csv_text string",
    "selected_countries": "country string",
    "daily_emissions": "obs_date date, country string, sector string, mtco2_per_day double",
    "emission_updates": _FEED_SCHEMA,
    "long_feed": _FEED_SCHEMA,
    "forecast_log": "country string, model_name string, obs_date date, horizon int, actual double, prediction double",
    "forest_trees": f"tree_id bigint, country string, nodes {NODES_TYPE}",
    "saved_views": "view_id bigint, country string, sectors array<string>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def get_session_for_table(
    spark: SparkSession, data_dir: str, name: str
) -> SparkSession:
    """Return a session tuned for a full shuffle or sort of the named table; see ``get_tuned_session``."""
    return get_tuned_session(read_table(spark, data_dir, name))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_emissions")


def read_selected_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "selected_countries")


def parse_sheet_rows(raw_df: DataFrame) -> DataFrame:
    """Normalize the column names of raw sheet rows and add typed date and value columns."""
    return with_parsed_cells(
        normalize_columns(raw_df, _SHEET_HEADERS),
        date_text="date_text",
        value_text="mtco2_text",
    )


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sheet_rows(
        repartition_for_parallelism(
            read_table(spark, data_dir, "sheet_rows"), SHEET_POSITION
        )
    )


def restore_workbooks(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived workbooks into a new directory and return its path."""
    archive = read_table(spark, data_dir, "workbooks")
    return unpack_files(
        archive, "file_bytes", new_work_folder(spark, "workbooks"), "xlsx"
    )


def restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived CSV extracts into a new directory and return its path."""
    return unpack_files(
        read_table(spark, data_dir, "csv_files"),
        "csv_text",
        new_work_folder(spark, "extracts"),
        "csv",
    )


def new_fact_table(spark: SparkSession) -> FactTable:
    """Return a uniquely named table in the work database, so queries with no target never overwrite existing data."""
    return FactTable(
        "panelcast_work",
        f"emissions_{uuid.uuid4().hex}",
        f"{shared_folder(spark)}/warehouse",
    )

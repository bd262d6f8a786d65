"""Clean, load, analyse and forecast daily emissions on Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig
from panelcast.errors import DataError
from panelcast.jobs import comparisons, loads, reports
from panelcast.operators.backtest import TREE_MODELS, get_tree_models
from panelcast.operators.cleaning import clean_panel
from panelcast.plans.catalog import named_queries
from panelcast.plans.tables import REPORT_SECTORS, REPORT_YEARS, parse_sheet_rows
from panelcast.session import get_session
from panelcast.sources.csv_reports import write_csv
from panelcast.sources.database import DatabaseTable
from panelcast.sources.fact_table import FactTable
from panelcast.sources.workbooks import WORKBOOK_POSITION

log = logging.getLogger(__name__)


def clean_workbooks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert a folder of exported workbooks into one tidy, sorted CSV dataset."""
    loads.clean_workbooks(
        spark, options.workbooks, options.output, _listed(spark, options)
    )


def load_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the fact table with the first valid record per key from a folder of tidy CSV files."""
    loads.load_csv_extracts(
        spark,
        options.extracts,
        _get_fact_table(options),
        f"{options.output}/skipped_files",
    )


def load_sheet_rows(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the fact table with the first valid row per key from a table of raw sheet rows."""
    parsed_df = parse_sheet_rows(spark.read.parquet(options.sheet_rows))
    loads.load_sheet_rows(parsed_df, _listed(spark, options), _get_fact_table(options))


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the fact table in a relational database from a Parquet copy."""
    DatabaseTable(options.url).replace(spark.read.parquet(options.facts))


def study_target(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the full pipeline for one country: clean, load, analyse, fit three models and select the best."""
    table = _get_fact_table(options)
    allowlist_df = _listed(spark, options)
    settings = _get_model_settings(options)
    reports.run_target_study(
        spark,
        options.workbooks,
        options.output,
        options.target,
        table,
        allowlist_df,
        **settings,
    ).show()


def export_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit and explain models for every country, and write the reports for the dashboard and the explorer."""
    allowlist_df = _listed(spark, options)

    def build_clean_panel() -> DataFrame:
        df, _ = loads.clean_workbooks(
            spark, options.workbooks, options.output, allowlist_df
        )
        return clean_panel(df, None, WORKBOOK_POSITION).select(EMISSIONS.columns)

    reports.export_dashboard(
        spark,
        build_clean_panel,
        options.output,
        options.target,
        allowlist_df,
        **_get_model_settings(options),
    )


def compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the five cross-country comparisons as CSV reports, in display order."""
    comparisons.write_comparisons(
        spark.read.parquet(options.facts), options.output, REPORT_YEARS, REPORT_SECTORS
    )


def list_queries(_spark: None, _options: argparse.Namespace) -> None:
    """List the predefined queries and their descriptions."""
    for name, query_fn in named_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over a folder of Parquet tables; write its result as CSV, or preview it."""
    result_df = comparisons.sort_for_display(
        options.name, named_queries()[options.name](spark, options.data_dir)
    )
    if options.csv:
        write_csv(result_df, f"{options.csv}/{options.name}")
    else:
        result_df.show(truncate=False)


def _listed(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(options.selected) if options.selected else None


def _get_model_settings(options: argparse.Namespace) -> dict:
    models = get_tree_models(*options.models)
    seeded = {
        name: replace(model, seed=options.seed)
        for name, model in models.items()
        if hasattr(model, "seed")
    }
    config = ForecastConfig(tuple(options.lags), options.window, options.train_fraction)
    return {"estimators": models | seeded, "config": config}


def _get_fact_table(options: argparse.Namespace) -> FactTable:
    database, _, name = options.table.rpartition(".")
    return FactTable(database or "default", name)


_ARGUMENTS = {
    "workbooks": {
        "help": "folder of XLSX files; the number that ends a name gives their order"
    },
    "extracts": {
        "help": "folder of CSV files; the number that ends a name gives their order"
    },
    "sheet_rows": {
        "help": "Parquet data with file_id, row_no, country, date_text, sector and mtco2_text"
    },
    "output": {
        "help": "folder for the reports; those of an earlier run are overwritten"
    },
    "target": {"help": "the country in focus, spelled exactly as in the data"},
    "facts": {"help": "Parquet data with the fact table's four columns"},
    "url": {"help": "JDBC URL of the database"},
    "name": {
        "help": "a name shown by list-queries",
        "choices": named_queries(),
        "metavar": "name",
    },
    "data_dir": {"help": "folder with one <table>.parquet per table"},
    "--csv": {
        "help": "write the whole result to a folder of the query's name in this one"
    },
    "--selected": {
        "help": "Parquet table whose country column lists the countries to keep (default: all)"
    },
    "--table": {
        "help": "the fact table (default: %(default)s)",
        "default": "emissions.daily_emissions",
    },
    "--models": {
        "help": "tree models",
        "nargs": "+",
        "choices": TREE_MODELS,
        "default": list(reports.REPORT_MODELS),
    },
    "--lags": {
        "help": "days back that the trees see",
        "nargs": "+",
        "type": int,
        "default": DEFAULT_CONFIG.lags,
    },
    "--window": {
        "help": "days of the rolling mean and deviation",
        "type": int,
        "default": DEFAULT_CONFIG.window,
    },
    "--train-fraction": {
        "help": "share of days to train on",
        "type": float,
        "default": DEFAULT_CONFIG.train_fraction,
    },
    "--seed": {
        "help": "seed of the forest's samples (default: %(default)s)",
        "type": int,
        "default": 42,
    },
}
_MODEL_OPTIONS = ["--models", "--lags", "--window", "--train-fraction", "--seed"]

_COMMANDS: dict[Callable, Sequence[str]] = {
    clean_workbooks: ["workbooks", "output", "--selected"],
    load_csv: ["extracts", "output", "--table"],
    load_sheet_rows: ["sheet_rows", "--selected", "--table"],
    publish: ["facts", "url"],
    study_target: [
        "workbooks",
        "output",
        "target",
        "--selected",
        "--table",
        *_MODEL_OPTIONS,
    ],
    export_dashboard: ["workbooks", "output", "target", "--selected", *_MODEL_OPTIONS],
    compare: ["facts", "output"],
    list_queries: [],
    query: ["name", "data_dir", "--csv"],
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    try:
        options.run(None if options.run is list_queries else get_session(), options)
    except (DataError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    return 0

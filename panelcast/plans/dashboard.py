"""Dashboard and explorer queries, and the two end-to-end report pipelines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelcast.config import DEFAULT_CONFIG, ForecastConfig
from panelcast.jobs.explorer_pages import ExplorerPages
from panelcast.jobs.reports import REPORT_MODELS, export_dashboard, run_target_study
from panelcast.operators import evaluation, explorer
from panelcast.plans.ingest import clean_sheet_panel
from panelcast.plans.scoring import best_model, forecast_table, regression_metrics
from panelcast.plans.stored_forests import stored_forest_shap_ranking
from panelcast.plans.tables import (
    DEFAULT_TARGET,
    new_fact_table,
    read_facts,
    read_selected_countries,
    read_table,
    restore_workbooks,
)
from panelcast.session import new_work_folder, stored
from panelcast.sources.fact_table import FactTable


def _views(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    return explorer.tidy_views(
        read_table(spark, data_dir, "saved_views"), "sectors", target
    )


def dimension_values(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the sorted country and sector options for the explorer's filters, with defaults flagged."""
    return explorer.dimension_values(read_facts(spark, data_dir), target)


def view_daily_series(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the daily time series for each saved view, filtered to its country and sectors."""
    series = explorer.view_series(
        _views(spark, data_dir, target), read_facts(spark, data_dir)
    )
    return series.withColumnRenamed("total", "daily_total")


def explorer_kpis(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the KPIs for each saved view: total, daily average and best model."""
    kpis = explorer.view_kpis(
        _views(spark, data_dir, target),
        read_facts(spark, data_dir),
        best_model(spark, data_dir),
    )
    return kpis.drop("n_days").withColumnsRenamed(
        {"total": "total_mtco2", "avg_daily": "avg_daily_mtco2"}
    )


def view_model_scores(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return metrics for the logged forecasts of each saved view's country, rounded to three decimals."""
    scores = evaluation.round_metrics(regression_metrics(spark, data_dir), 3)
    return explorer.view_reports(_views(spark, data_dir, target), scores)


def view_forecast_lines(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the logged forecasts and actual values for each saved view's country."""
    forecasts = forecast_table(spark, data_dir).drop("regularized_boosting")
    return explorer.view_reports(_views(spark, data_dir, target), forecasts)


def view_drivers(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the SHAP feature ranking for each saved view's country, computed once per stored forest."""
    shap_ranking = stored(stored_forest_shap_ranking(spark, data_dir), "drivers")
    return explorer.view_reports(_views(spark, data_dir, target), shap_ranking)


def explorer_pages(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    exported_folder: str | None = None,
) -> DataFrame:
    """Summarise each saved view's page from exported reports, running the export first if no folder is given."""
    if exported_folder is None:
        exported_folder = new_work_folder(spark, "dashboard")
        dashboard_export(spark, data_dir, target, exported_folder)
    renames = {
        "total": "total_mtco2",
        "avg_daily": "avg_daily_mtco2",
        "holdout_total": "holdout_mtco2",
    }
    pages = ExplorerPages(exported_folder, _views(spark, data_dir, target))
    return pages.summary().withColumnsRenamed({**renames, "n_days": "n_chart_days"})


def target_forecast_run(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    output_folder: str | None = None,
    table: FactTable | None = None,
    estimators: Mapping[str, object] = REPORT_MODELS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the full pipeline for the target country, from workbook ingestion to the three-model comparison."""
    workbooks = restore_workbooks(spark, data_dir)
    output = output_folder or new_work_folder(spark, "target_study")
    table = table or new_fact_table(spark)
    countries = read_selected_countries(spark, data_dir)
    return run_target_study(
        spark, workbooks, output, target, table, countries, estimators, config
    )


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    output_folder: str | None = None,
    estimators: Mapping[str, object] = REPORT_MODELS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit and explain models for each selected country, write all reports, and return the model comparison."""
    output = output_folder or new_work_folder(spark, "dashboard")
    countries = read_selected_countries(spark, data_dir)
    return export_dashboard(
        spark,
        lambda: clean_sheet_panel(spark, data_dir),
        output,
        target,
        countries,
        estimators,
        config=config,
    )

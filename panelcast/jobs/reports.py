"""End-to-end report jobs: a study of one target entity and the export of all dashboard reports."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.errors import NoDataError
from panelcast.jobs.loads import clean_workbooks, read_or_build_parquet
from panelcast.operators import backtest, cleaning, evaluation
from panelcast.operators.diagnostics import stationarity
from panelcast.operators.evaluation import ARIMA, BOOSTING, FOREST
from panelcast.operators.explorer import slice_rows
from panelcast.operators.histories import pack_histories
from panelcast.operators.series import (
    chronological_split,
    daily_series,
    filter_by_min_history,
    filter_to_entity,
    series_spans,
)
from panelcast.operators.suite import build_standard_analyses
from panelcast.session import materialize, run_concurrently
from panelcast.sources.csv_reports import read_csv, tidy_layout, write_csvs
from panelcast.sources.fact_table import FactTable
from panelcast.sources.workbooks import WORKBOOK_POSITION

log = logging.getLogger(__name__)

REPORT_MODELS = backtest.get_tree_models(FOREST, BOOSTING)

# Maps model comparison columns to the headers that dashboards expect.
SCORE_HEADERS = {
    "model_label": "model",
    "r2": "R2",
    "rmse": "RMSE",
    "mae": "MAE",
    "mape": "MAPE",
}


def run_target_study(
    spark: SparkSession,
    workbook_folder: str,
    output_folder: str,
    target: str,
    table: FactTable,
    listed: DataFrame | None = None,
    estimators: Mapping[str, object] = REPORT_MODELS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load the workbooks, select the best model for ``target`` and return the model comparison as written.

    Cleans the workbooks, overwrites ``table``, and writes these CSV reports under ``output_folder``: the seven
    standard analyses, the split bounds, the stationarity test, the model comparison and three chart tables.
    """
    spec = table.spec
    workbook_rows, _ = clean_workbooks(
        spark, workbook_folder, output_folder, listed, spec=spec
    )
    table.replace(
        materialize(
            cleaning.clean_panel(workbook_rows, None, WORKBOOK_POSITION, spec).select(
                spec.columns
            )
        )
    )
    facts = table.read(spark)
    target_facts = filter_to_entity(facts, target, spec)
    split = chronological_split(target_facts, spec, config)
    bounds = split.first()
    if not bounds.feature_train or not bounds.feature_test:
        raise NoDataError(
            f"{bounds.n_days} days of {target!r} are too few to train and test on"
        )
    log.info("split of %r: %s", target, bounds.asDict())

    series = materialize(daily_series(target_facts, spec))
    stationarity_result, runs = _materialize_concurrently(
        stationarity(series, spec), _run_all_models(series, estimators, spec, config)
    )
    log.info("stationarity of %r: %s", target, stationarity_result.first().asDict())
    scores = evaluation.with_is_best(
        evaluation.round_metrics(backtest.score_runs(runs, spec), 3), spec, digits=3
    )
    comparison = scores.orderBy(evaluation.model_sort_key()).select(
        *SCORE_HEADERS,
        "model_name",
        F.lit(bounds.split_date).alias("split_date"),
        "n_test",
        "is_best",
    )
    forecasts = backtest.extract_predictions(runs, spec).select(
        "model_name", spec.date, "horizon", "actual", "prediction"
    )
    importance = backtest.extract_attributions(runs, spec, config).select(
        "feature", "importance"
    )
    analyses = build_standard_analyses(facts, target, spec, share=materialize)
    reports = {
        **{f"analyses/{name}": result.in_order() for name, result in analyses.items()},
        "split": split,
        "stationarity": stationarity_result,
        "model_comparison": comparison.withColumnsRenamed(SCORE_HEADERS),
        "charts/daily_series": series.select(spec.date, "y", "is_interpolated").orderBy(
            spec.date
        ),
        "charts/forecasts": forecasts.orderBy(evaluation.model_sort_key(), spec.date),
        "charts/feature_importance": importance.orderBy(
            F.desc("importance"), "feature"
        ),
    }
    write_csvs(reports, output_folder)
    extra_schema = "model_name string, split_date date, n_test bigint, is_best boolean"
    saved_comparison = _read_comparison(
        spark, f"{output_folder}/model_comparison", extra_schema
    )
    return saved_comparison.select(
        "model_name",
        "model_label",
        "split_date",
        "n_test",
        *evaluation.METRICS,
        "is_best",
    )


def export_dashboard(
    spark: SparkSession,
    build_clean_panel: Callable[[], DataFrame],
    output_folder: str,
    target: str,
    listed: DataFrame | None = None,
    estimators: Mapping[str, object] = REPORT_MODELS,
    spec: PanelSpec = EMISSIONS,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit and explain models for every entity, overwrite all reports and return ``model_comparison_all`` as written.

    The clean panel in ``<output_folder>/clean_panel`` is reused if it exists. Every model is fitted once, and
    the target's reports are filtered from the same results. Entities with insufficient history are listed in
    ``skipped``, and fits that raised an exception in ``failed_fits``.
    """
    panel, _ = read_or_build_parquet(
        spark, f"{output_folder}/clean_panel", build_clean_panel
    )
    runs = materialize(
        _run_all_models(
            filter_by_min_history(daily_series(panel, spec), config),
            estimators,
            spec,
            config,
        )
    )

    scores = evaluation.round_metrics(backtest.score_runs(runs, spec), 4)
    comparison = scores.select(
        *SCORE_HEADERS, spec.entity, "model_name", "n_test"
    ).withColumnsRenamed(SCORE_HEADERS)
    models = {name: name for name in (ARIMA, *estimators)}
    pivoted = evaluation.pivot_predictions(
        backtest.extract_predictions(runs, spec),
        models,
        spec,
        anchor=next(iter(estimators)),
    )
    forecasts = pivoted.select(
        F.col(spec.date).alias("date"), "actual", *models, spec.entity
    )
    attributions = backtest.extract_attributions(runs, spec, config)
    comparison, forecasts, attributions = _materialize_concurrently(
        comparison, forecasts, attributions
    )
    spans = series_spans(panel, spec).select(spec.entity, "n_days")
    if listed is not None:
        spans = (
            listed.select(spec.entity)
            .distinct()
            .join(spans, spec.entity, "left")
            .fillna({"n_days": 0})
        )

    def sort_by_entity(df: DataFrame, *sort_cols) -> DataFrame:
        return df.orderBy(spec.entity, *sort_cols)

    def get_target_rows(df: DataFrame, *sort_cols) -> DataFrame:
        return slice_rows(df, target, spec=spec).orderBy(*sort_cols)

    reports = {
        "daily_emissions": tidy_layout(panel, spec),
        "model_comparison_all": sort_by_entity(comparison, evaluation.model_sort_key()),
        "forecasts_all": sort_by_entity(forecasts, "date"),
        "shap_all": sort_by_entity(attributions, "shap_rank").select(
            "feature", "mean_abs_shap", spec.entity
        ),
        "model_comparison": get_target_rows(
            comparison, evaluation.model_sort_key()
        ).drop(spec.entity),
        "forecasts": get_target_rows(forecasts, "date"),
        "feature_importance": get_target_rows(
            attributions, F.desc("importance"), "feature"
        ).select("feature", "importance"),
        "shap_importance": get_target_rows(attributions, "shap_rank").select(
            "feature", "mean_abs_shap"
        ),
        "skipped": spans.filter(F.col("n_days") < config.min_days),
        "failed_fits": runs.filter(F.col("failure").isNotNull()).select(
            spec.entity, "model_name", "failure"
        ),
    }
    write_csvs(reports, output_folder)
    log.info("wrote %s to %s", ", ".join(reports), output_folder)
    extra_schema = f"`{spec.entity}` string, model_name string, n_test bigint"
    saved_comparison = _read_comparison(
        spark, f"{output_folder}/model_comparison_all", extra_schema
    )
    return saved_comparison.select(
        spec.entity, "model_name", "model_label", "n_test", *evaluation.METRICS
    )


def _read_comparison(spark: SparkSession, folder: str, extra_schema: str) -> DataFrame:
    comparison = read_csv(
        spark,
        folder,
        f"model string, R2 double, RMSE double, MAE double, MAPE double, {extra_schema}",
    )
    return comparison.withColumnsRenamed(
        {header: name for name, header in SCORE_HEADERS.items()}
    )


def _run_all_models(
    series: DataFrame,
    estimators: Mapping[str, object],
    spec: PanelSpec,
    config: ForecastConfig,
) -> DataFrame:
    histories = pack_histories(series, spec, config)
    return backtest.run_models(
        histories, estimators, config, arima=True, explain=[FOREST]
    )


def _materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )

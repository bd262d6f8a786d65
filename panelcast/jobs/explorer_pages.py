"""Explorer pages served from the files of a dashboard export. No models are fitted here."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, EMISSIONS, ForecastConfig, PanelSpec
from panelcast.errors import NoDataError
from panelcast.functions.numeric import stable_sum
from panelcast.jobs.reports import SCORE_HEADERS
from panelcast.operators import evaluation, explorer
from panelcast.operators.backtest import with_shap_rank
from panelcast.operators.joins import skew_aware_join
from panelcast.session import stored
from panelcast.sources.csv_reports import Report, read_for_entities, read_tidy_csv
from panelcast.sources.filesystem import require_input


class ExplorerPages:
    """Builds the dashboard panels for each of the ``tidy_views`` from the ``export_dashboard`` reports in ``folder``.

    A missing or empty all-entity report falls back to the target's report, and a report without an entity column
    applies to every view. If both reports are missing, the panel is empty. ``models`` lists the exported models.
    """

    def __init__(
        self,
        folder: str,
        views_df: DataFrame,
        models: Sequence[str] = evaluation.TIE_BREAK_ORDER,
        spec: PanelSpec = EMISSIONS,
        config: ForecastConfig = DEFAULT_CONFIG,
    ) -> None:
        spark = views_df.sparkSession
        daily_path = f"{folder}/daily_emissions"
        require_input(spark, daily_path)
        self._views = views_df
        self._spec = spec
        self._panel = stored(read_tidy_csv(spark, daily_path, spec), "panel")
        if self._panel.isEmpty():
            raise NoDataError(f"{daily_path} has no rows; export the dashboard first")
        entity_ddl = f"`{spec.entity}` string"

        def read_report(
            name: str,
            schema: str,
            fallback_name: str,
            fallback_has_entity: bool = False,
        ) -> DataFrame:
            fallback = Report(
                f"{folder}/{fallback_name}",
                (
                    schema
                    if fallback_has_entity
                    else schema.replace(f", {entity_ddl}", "")
                ),
            )
            return read_for_entities(
                views_df, Report(f"{folder}/{name}", schema), fallback, spec
            ).drop("report_used")

        scores = f"model string, R2 double, RMSE double, MAE double, MAPE double, {entity_ddl}, model_name string"
        scores = read_report(
            "model_comparison_all", f"{scores}, n_test bigint", "model_comparison"
        )
        self._scores = scores.withColumnsRenamed(
            {header: name for name, header in SCORE_HEADERS.items()}
        )
        forecast_schema = ", ".join(
            [
                "date date, actual double",
                *(f"`{model}` double" for model in models),
                entity_ddl,
            ]
        )
        self._forecasts = read_report(
            "forecasts_all", forecast_schema, "forecasts", True
        ).withColumnRenamed("date", spec.date)
        shap_df = read_report(
            "shap_all",
            f"feature string, mean_abs_shap double, {entity_ddl}",
            "shap_importance",
        )
        self._drivers = with_shap_rank(shap_df, [spec.entity], config)

    def daily_lines(self) -> DataFrame:
        return explorer.view_series(self._views, self._panel, self._spec)

    def scores(self) -> DataFrame:
        return explorer.view_reports(
            self._views, evaluation.round_metrics(self._scores, 3), self._spec
        )

    def forecast_lines(self) -> DataFrame:
        return explorer.view_reports(self._views, self._forecasts, self._spec)

    def drivers(self) -> DataFrame:
        return explorer.view_reports(self._views, self._drivers, self._spec)

    def summary(self) -> DataFrame:
        """Return one row per view with its KPIs and a summary of each dashboard panel."""
        entity = self._spec.entity
        best_models_df = evaluation.select_best_models(self._scores, self._spec)
        model_counts_df = self._scores.groupBy(entity).agg(
            F.count("*").alias("n_models")
        )
        holdout_df = self._forecasts.groupBy(entity).agg(
            F.count("*").alias("n_forecast_days"),
            stable_sum("actual").alias("holdout_total"),
        )
        top_driver_df = self._drivers.filter(F.col("shap_rank") == 1).select(
            entity, F.col("feature").alias("top_driver")
        )
        panels_df = stored(
            model_counts_df.join(holdout_df, entity, "full").join(
                top_driver_df, entity, "full"
            ),
            "panels",
        )
        kpis_df = stored(
            explorer.view_kpis(self._views, self._panel, best_models_df, self._spec),
            "figures",
        )
        pages_df = skew_aware_join(
            kpis_df, panels_df, [entity], "left", spread_by=["view_id"]
        )
        columns = [
            "total",
            "avg_daily",
            "n_days",
            "n_models",
            "best_model",
            "best_r2",
            *holdout_df.columns[1:],
        ]
        return pages_df.fillna(0, ["n_models", "n_forecast_days"]).select(
            "view_id", entity, *columns, "top_driver"
        )

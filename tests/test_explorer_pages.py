"""Test explorer pages served from report files. The CSV fixtures contain synthetic data."""

import pytest
from panelcast.plans import dashboard, ingest_sql
from panelcast.plans.dashboard_sql import VIEW_DAILY_SERIES
from panelcast.plans.tables import SCHEMAS
from tests.awkward_tables import NAMES, TARGET
from tests.support import assert_same_rows, sql, collect_tuples

CSV_FIXTURES = {
    "daily_emissions": "date,country,sector,mtco2_per_day\n2024-01-01,NA,x,1\n2024-01-01,NA,y,2\n2024-01-02,NA,x,5",
    "model_comparison_all": (
        "model,R2,RMSE,MAE,MAPE,country,model_name,n_test\n"
        'RandomForest,0.5004,1,1,1,NA,RandomForest,2\n"ARIMA(1, 1, 1)",0.5004,2,2,2,NA,ARIMA,3'
    ),
    "forecasts_all": "date,actual,ARIMA,RandomForest,GradientBoosting,country",
    "forecasts": "date,actual,ARIMA,RandomForest,GradientBoosting,country\n2024-01-02,5,4,6,,NA",
    "shap_importance": "feature,mean_abs_shap\nmonth_no,0.5\nlag_7,0.5",
}


def test_builds_pages_from_real_export(spark, awkward_dir):
    pages = dashboard.explorer_pages(spark, awkward_dir).collect()
    series_sql = VIEW_DAILY_SERIES.replace(
        "daily_emissions", f"({ingest_sql.SHEET_FULL_REFRESH})"
    )
    expected = sql(
        awkward_dir,
        f"SELECT view_id, sum(daily_total), count(*) FROM ({series_sql}) GROUP BY ALL",
    ).fetchall()
    assert_same_rows(
        [
            (row.view_id, row.total_mtco2, row.n_chart_days)
            for row in pages
            if row.n_chart_days
        ],
        expected,
    )
    for row in pages:
        is_modelled = row.country in (TARGET, *NAMES[2:])
        assert (
            row.n_models == 3 * is_modelled
            and bool(row.n_forecast_days) == bool(row.top_driver) == is_modelled
        )

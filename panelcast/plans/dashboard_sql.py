"""DuckDB SQL for the explorer queries."""

from panelcast.plans.scoring_sql import BEST_MODEL, FORECAST_TABLE, REGRESSION_METRICS
from panelcast.plans.tables import DEFAULT_TARGET

DIMENSION_VALUES = f"""
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY dim_value) AS sort_position,
       dimension = 'sector'
       OR row_number() OVER (PARTITION BY dimension ORDER BY dim_value <> '{DEFAULT_TARGET}', dim_value) = 1
       AS is_default
FROM (
    SELECT 'country' AS dimension, country AS dim_value FROM daily_emissions
    UNION SELECT 'sector', sector FROM daily_emissions
)
"""

_VIEWS = f"SELECT view_id, coalesce(country, '{DEFAULT_TARGET}') AS country, sectors FROM saved_views"

VIEW_DAILY_SERIES = f"""
SELECT view_id, obs_date, fsum(mtco2_per_day) AS daily_total
FROM ({_VIEWS}) JOIN daily_emissions USING (country)
WHERE sectors IS NULL OR list_contains(sectors, sector) GROUP BY ALL
"""

VIEW_MODEL_SCORES = f"""
SELECT view_id, country, model_name, n_days, round_even(COLUMNS(['r2', 'rmse', 'mae', 'mape']) * 1000, 0) / 1000
FROM ({_VIEWS}) JOIN ({REGRESSION_METRICS}) USING (country)
"""

EXPLORER_KPIS = f"""
SELECT view_id, country, coalesce(fsum(daily_total), 0) AS total_mtco2,
       total_mtco2 / nullif(count(obs_date), 0) AS avg_daily_mtco2,
       any_value(model_name) AS best_model, any_value(r2) AS best_r2
FROM ({_VIEWS}) LEFT JOIN ({VIEW_DAILY_SERIES}) USING (view_id) LEFT JOIN ({BEST_MODEL}) USING (country)
GROUP BY view_id, country
"""

VIEW_FORECAST_LINES = f"""
SELECT view_id, country, obs_date, actual, arima, random_forest, gradient_boosting
FROM ({_VIEWS}) JOIN ({FORECAST_TABLE}) USING (country)
"""

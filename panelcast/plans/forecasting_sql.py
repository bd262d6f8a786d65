"""DuckDB SQL for the baseline backtest, the only forecasting query that needs no model fitting."""

from panelcast.plans.scoring_sql import ERROR_METRICS, R_SQUARED
from panelcast.plans.series_sql import FEATURE_SPLIT

BASELINE_BACKTEST = f"""
SELECT country, model_name, count(*) AS n_test,
       if(min(actual) = max(actual), (sqrt(avg((actual - prediction) ** 2)) < 1e-9)::DOUBLE, {R_SQUARED}) AS r2,
       {ERROR_METRICS}
FROM (
    UNPIVOT (SELECT country, y AS actual, lag_1, lag_7, roll_mean_7 FROM ({FEATURE_SPLIT}) WHERE is_test)
    ON lag_1, lag_7, roll_mean_7 INTO NAME model_name VALUE prediction
)
GROUP BY country, model_name
"""

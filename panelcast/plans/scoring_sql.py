"""DuckDB SQL for the queries over logged predictions."""

SCORABLE_LOG = "SELECT DISTINCT * FROM forecast_log WHERE isfinite(actual) AND isfinite(prediction)"

ERROR_METRICS = """
sqrt(avg((actual - prediction) ** 2)) AS rmse, avg(abs(actual - prediction)) AS mae,
100 * avg(abs(actual - prediction) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
"""

R_SQUARED = "1 - sum((actual - prediction) ** 2) / (var_pop(actual) * count(*))"

REGRESSION_METRICS = f"""
SELECT country, model_name, count(*) AS n_days,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN bool_and(actual = prediction)::DOUBLE
            ELSE {R_SQUARED} END AS r2,
       {ERROR_METRICS}
FROM ({SCORABLE_LOG}) GROUP BY country, model_name
"""

_RANKED_MODELS = f"""
SELECT country, model_name, r2, round_even(r2 * 10000, 0) / 10000 AS rounded_r2,
       count(*) OVER (PARTITION BY country) AS n_models,
       max(rounded_r2) FILTER (model_name = 'ARIMA') OVER (PARTITION BY country) AS arima_r2,
       row_number() OVER (
           PARTITION BY country
           ORDER BY rounded_r2 DESC,
                    list_position(['ARIMA', 'RandomForest', 'GradientBoosting'], model_name), model_name
       ) AS place
FROM ({REGRESSION_METRICS}) WHERE r2 IS NOT NULL
"""

BEST_MODEL = f"SELECT country, model_name, rounded_r2 AS r2, n_models FROM ({_RANKED_MODELS}) WHERE place = 1"

MODEL_LEADERBOARD = f"""
SELECT model_name, count(*) AS n_countries, count(*) FILTER (place = 1) AS n_wins,
       count(*) FILTER (rounded_r2 > arima_r2) AS n_beats_arima, median(r2) AS median_r2
FROM ({_RANKED_MODELS}) GROUP BY model_name
"""

FORECAST_TABLE = """
SELECT country, obs_date, max(actual) FILTER (model_name = 'RandomForest') AS actual,
       max(finite) FILTER (model_name = 'ARIMA') AS arima,
       max(finite) FILTER (model_name = 'RandomForest') AS random_forest,
       max(finite) FILTER (model_name = 'GradientBoosting') AS gradient_boosting,
       max(finite) FILTER (model_name = 'RegularizedBoosting') AS regularized_boosting
FROM (SELECT *, if(isfinite(prediction), prediction, NULL) AS finite FROM forecast_log)
GROUP BY country, obs_date HAVING bool_or(model_name = 'RandomForest')
"""

ERROR_BY_HORIZON = f"""
SELECT model_name, horizon, count(*) AS n_rows, avg(abs(prediction - actual)) AS mae, avg(prediction - actual) AS bias,
       100 * sum(abs(prediction - actual)) / nullif(sum(abs(actual)), 0) AS weighted_pct_error
FROM ({SCORABLE_LOG}) GROUP BY ALL
"""

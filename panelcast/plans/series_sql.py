"""DuckDB SQL for the queries that prepare daily time series."""

from panelcast.plans.analytics_sql import DAILY_TOTALS

_SPANS = """
SELECT country, min(obs_date) AS first_date, max(obs_date) AS last_date, last_date - first_date + 1 AS n_days
FROM daily_emissions GROUP BY country
"""

_NUMBERED_SERIES = f"""
WITH observed AS ({DAILY_TOTALS}),
calendar AS (
    SELECT *, first_date + day_no::INTEGER AS obs_date FROM (SELECT *, unnest(range(n_days)) AS day_no FROM ({_SPANS}))
)
SELECT c.country, c.obs_date, a.obs_date < c.obs_date AS is_interpolated, day_no, n_days,
       a.daily_total + if(
           is_interpolated, (b.daily_total - a.daily_total) / (b.obs_date - a.obs_date) * (c.obs_date - a.obs_date), 0
       ) AS y
FROM calendar c
ASOF JOIN observed a ON c.country = a.country AND c.obs_date >= a.obs_date
ASOF JOIN observed b ON c.country = b.country AND c.obs_date <= b.obs_date
"""

FILLED_DAILY_SERIES = (
    f"SELECT country, obs_date, y, is_interpolated FROM ({_NUMBERED_SERIES})"
)

_NUMBERED_FEATURES = f"""
SELECT country, obs_date, y, lag(y, 1) OVER days AS lag_1, lag(y, 7) OVER days AS lag_7, lag(y, 30) OVER days AS lag_30,
       avg(y) OVER week AS roll_mean_7, stddev_samp(y) OVER week AS roll_std_7,
       (isodow(obs_date) - 1)::INTEGER AS day_of_week, month(obs_date)::INTEGER AS month_no, day_no, n_days
FROM ({_NUMBERED_SERIES})
WINDOW days AS (PARTITION BY country ORDER BY obs_date),
       week AS (PARTITION BY country ORDER BY obs_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY lag_30 IS NOT NULL
"""

FEATURE_TABLE_BUILD = f"SELECT * EXCLUDE (day_no, n_days) FROM ({_NUMBERED_FEATURES})"

FEATURE_SPLIT = f"""
SELECT * EXCLUDE (day_no, n_days), day_no > 4 * n_days // 5 AS is_test FROM ({_NUMBERED_FEATURES}) WHERE n_days >= 90
"""

NEXT_DAY_FEATURES = f"""
SELECT country, tomorrow AS obs_date, NULL::DOUBLE AS y, past[-1] AS lag_1, past[-7] AS lag_7, past[-30] AS lag_30,
       list_avg(past[-7:]) AS roll_mean_7, list_stddev_samp(past[-7:]) AS roll_std_7,
       isodow(tomorrow) - 1 AS day_of_week, month(tomorrow) AS month_no
FROM (
    SELECT country, max(obs_date) + 1 AS tomorrow, list(y ORDER BY obs_date) AS past
    FROM ({_NUMBERED_SERIES}) WHERE n_days >= 30 GROUP BY country
)
"""

COVERAGE_GAPS = """
WITH gaps AS (
    SELECT country, sector, obs_date + 1 AS gap_start,
           lead(obs_date) OVER (PARTITION BY country, sector ORDER BY obs_date) - 1 AS gap_end
    FROM daily_emissions QUALIFY gap_end >= gap_start
)
SELECT *, gap_end - gap_start + 1 AS n_days, (
    SELECT count(DISTINCT obs_date) FROM daily_emissions other
    WHERE other.country = gaps.country AND obs_date BETWEEN gap_start AND gap_end
) AS n_partial_days
FROM gaps
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT country, first_date, last_date, n_days, first_date + split_no::INTEGER AS split_date,
       count(*) FILTER (day_no < split_no) AS series_train, count(*) FILTER (day_no >= split_no) AS series_test,
       count(*) FILTER (day_no BETWEEN 30 AND split_no) AS feature_train,
       count(*) FILTER (day_no >= 30 AND day_no > split_no) AS feature_test
FROM (SELECT *, 4 * n_days // 5 AS split_no, unnest(range(n_days)) AS day_no FROM ({_SPANS})) GROUP BY ALL
"""

HISTORY_GATE = """
SELECT country, coalesce(max(obs_date) - min(obs_date) + 1, 0) AS n_days, count(DISTINCT obs_date) AS n_observed_days,
       greatest(n_days - 30, 0) AS n_feature_rows, n_feature_rows >= 60 AS is_modelled
FROM selected_countries LEFT JOIN daily_emissions USING (country) GROUP BY country
"""

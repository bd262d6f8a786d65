"""DuckDB SQL for the expected final state of each stream, regardless of how its input is batched."""

from panelcast.plans.analytics_sql import ROLLING_30D_AVERAGE
from panelcast.plans.ingest_sql import FIRST_SHEET_ROWS
from panelcast.plans.revisions_sql import IS_USABLE, LATEST_UPDATES, with_revised_facts
from panelcast.plans.scoring_sql import ERROR_METRICS, SCORABLE_LOG
from panelcast.plans.stored_forests_sql import STORED_FOREST_NEXT_DAY

STREAM_SHEET_KEEP_FIRST = FIRST_SHEET_ROWS

STREAM_FACT_UPSERT = LATEST_UPDATES

STREAM_ROLLING_AVERAGE = with_revised_facts(ROLLING_30D_AVERAGE)

STREAM_NEXT_DAY_SCORING = with_revised_facts(STORED_FOREST_NEXT_DAY)

STREAM_PUBLICATION_LAG = f"""
SELECT published_on, count(*) AS n_updates, count(*) FILTER (NOT is_usable) AS n_unusable,
       avg(published_on - obs_date) FILTER (is_usable) AS mean_lag_days,
       (max(published_on - obs_date) FILTER (is_usable))::INTEGER AS max_lag_days
FROM (SELECT DISTINCT *, published_at::DATE AS published_on, {IS_USABLE} AS is_usable FROM emission_updates)
GROUP BY published_on
"""

STREAM_FORECAST_ACCURACY = f"""
SELECT country, model_name, strftime(obs_date, '%Y-%m') AS year_month, count(*) AS n_days, {ERROR_METRICS}
FROM ({SCORABLE_LOG}) GROUP BY ALL
"""

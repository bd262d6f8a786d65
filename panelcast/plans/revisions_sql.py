"""DuckDB SQL for the revision queries. Each statement fully recomputes what its query refreshes incrementally."""

from panelcast.config import DEFAULT_CONFIG
from panelcast.plans.series_sql import FEATURE_TABLE_BUILD

IS_USABLE = """coalesce(
    obs_date IS NOT NULL AND isfinite(mtco2_per_day)
    AND length(country) BETWEEN 1 AND 50 AND length(sector) BETWEEN 1 AND 50, false
)"""

LATEST_UPDATES = f"""
SELECT obs_date, country, sector, mtco2_per_day, update_id FROM emission_updates WHERE {IS_USABLE}
QUALIFY row_number() OVER (PARTITION BY obs_date, country, sector ORDER BY published_at DESC, update_id DESC) = 1
"""

REVISION_UPSERT = f"""
SELECT obs_date, country, sector, coalesce(latest.mtco2_per_day, loaded.mtco2_per_day) AS mtco2_per_day,
       CASE WHEN loaded.mtco2_per_day IS NULL THEN 'inserted'
            WHEN loaded.mtco2_per_day <> latest.mtco2_per_day THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM daily_emissions loaded FULL JOIN ({LATEST_UPDATES}) latest USING (obs_date, country, sector)
"""

COMPACTED_REVISIONS = REVISION_UPSERT.replace("emission_updates", "long_feed")


def with_revised_facts(statement: str) -> str:
    """Rewrite ``statement`` to read the fact table with all updates upserted."""
    return statement.replace("daily_emissions", f"({REVISION_UPSERT})")


INCREMENTAL_MONTHLY_REFRESH = f"""
SELECT country, strftime(obs_date, '%Y-%m') AS year_month, fsum(revised.mtco2_per_day) AS total_mtco2,
       count(*) AS n_rows, count(update_id) > 0 AS was_refreshed
FROM ({REVISION_UPSERT}) revised LEFT JOIN ({LATEST_UPDATES}) USING (obs_date, country, sector) GROUP BY ALL
"""

_HAS_MOVED = " OR ".join(
    f"abs(fresh.{name} - old.{name}) > 1e-7"
    for name in ["y", *DEFAULT_CONFIG.history_features]
)

INCREMENTAL_FEATURE_REFRESH = f"""
WITH fresh AS MATERIALIZED ({with_revised_facts(FEATURE_TABLE_BUILD)}), old AS MATERIALIZED ({FEATURE_TABLE_BUILD})
SELECT fresh.*, if(old.y IS NULL, 'inserted', 'updated') AS change_kind
FROM fresh LEFT JOIN old USING (country, obs_date)
WHERE old.y IS NULL OR {_HAS_MOVED}
"""

DAILY_TOTALS_AS_OF = f"""
WITH usable AS (SELECT * FROM emission_updates WHERE {IS_USABLE}),
known AS (
    SELECT * FROM (SELECT DISTINCT last_day(published_at) + 1 AS as_of FROM usable) JOIN usable ON published_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, obs_date, country, sector ORDER BY published_at DESC, update_id DESC
    ) = 1
),
finals AS (SELECT country, obs_date, fsum(mtco2_per_day) AS final_total FROM ({LATEST_UPDATES}) GROUP BY ALL)
SELECT as_of, country, obs_date, count(*) AS n_sectors, fsum(mtco2_per_day) AS known_total, final_total
FROM known JOIN finals USING (country, obs_date) GROUP BY ALL
"""

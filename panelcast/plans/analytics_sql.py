"""DuckDB SQL for the descriptive queries."""

from panelcast.plans.tables import DEFAULT_TARGET, REPORT_SECTORS, REPORT_YEARS

COUNTRY_TOTALS = """
SELECT country, round(fsum(mtco2_per_day), 1) AS total_mtco2,
       round(fsum(mtco2_per_day) / count(*), 3) AS avg_sector_day
FROM daily_emissions GROUP BY ALL
"""

COUNTRY_RANKING = """
WITH totals AS (SELECT country, fsum(mtco2_per_day) AS total FROM daily_emissions GROUP BY ALL)
SELECT country, round(total, 1) AS total_mtco2,
       round(100 * total / (SELECT nullif(fsum(total), 0) FROM totals), 1) AS pct_of_world,
       rank() OVER (ORDER BY total DESC) AS rank_position
FROM totals
"""

DAILY_TOTALS = """
SELECT country, obs_date, fsum(mtco2_per_day) AS daily_total, count(*) AS n_sectors
FROM daily_emissions GROUP BY ALL
"""

MONTHLY_BY_COUNTRY = """
SELECT country, strftime(obs_date, '%Y-%m') AS year_month, round(fsum(mtco2_per_day), 1) AS total_mtco2
FROM daily_emissions GROUP BY ALL
"""

WEEKDAY_PATTERN = f"""
SELECT country, (dayofweek(obs_date) + 1)::INTEGER AS weekday_no, dayname(obs_date) AS weekday_name,
       round(fsum(daily_total) / count(*), 2) AS avg_daily_mtco2
FROM ({DAILY_TOTALS}) GROUP BY ALL
"""

_PIVOT_CELL = "round(coalesce(fsum(mtco2_per_day) FILTER ({}), 0), 1) AS {}"
_YEAR_CELLS = ", ".join(
    _PIVOT_CELL.format(f"year(obs_date) = {year}", f"yr_{year}")
    for year in REPORT_YEARS
)
_SECTOR_CELLS = ", ".join(
    _PIVOT_CELL.format(f"sector = '{sector}'", name)
    for sector, name in REPORT_SECTORS.items()
)

YEAR_PIVOT = f"SELECT country, {_YEAR_CELLS} FROM daily_emissions GROUP BY country"

SECTOR_MATRIX = f"SELECT country, {_SECTOR_CELLS} FROM daily_emissions GROUP BY country"

SECTOR_BREAKDOWN = """
SELECT country, sector, round(total, 1) AS total_mtco2,
       round(100 * total / nullif(fsum(total) OVER (PARTITION BY country), 0), 1) AS pct_of_country
FROM (SELECT country, sector, fsum(mtco2_per_day) AS total FROM daily_emissions GROUP BY ALL)
"""

GLOBAL_SECTOR_SHARE = """
SELECT sector, round(total, 1) AS total_mtco2, round(100 * total / nullif(fsum(total) OVER (), 0), 1) AS pct_of_world
FROM (SELECT sector, fsum(mtco2_per_day) AS total FROM daily_emissions GROUP BY ALL)
"""

SECTOR_SHARE_TREND = """
SELECT *, 100 * total_mtco2 / nullif(fsum(total_mtco2) OVER (PARTITION BY year_month), 0) AS pct_of_month
FROM (
    SELECT strftime(obs_date, '%Y-%m') AS year_month, sector, fsum(mtco2_per_day) AS total_mtco2
    FROM daily_emissions GROUP BY ALL
)
"""

ROLLING_30D_AVERAGE = f"""
SELECT country, obs_date, round(daily_total, 2) AS daily_mtco2,
       round(sum(daily_total) OVER recent / count(*) OVER recent, 2) AS rolling_30d_avg
FROM ({DAILY_TOTALS})
WINDOW recent AS (PARTITION BY country ORDER BY obs_date ROWS 29 PRECEDING)
"""

YEARLY_CHANGE = """
WITH years AS (
    SELECT country, year(obs_date) AS year_no, round(fsum(mtco2_per_day)) AS total FROM daily_emissions GROUP BY ALL
), paired AS (
    SELECT *, if(lag(year_no) OVER by_year = year_no - 1, lag(total) OVER by_year, NULL) AS previous
    FROM years WINDOW by_year AS (PARTITION BY country ORDER BY year_no)
)
SELECT country, printf('%04d', year_no) AS year_label, total AS total_mtco2,
       round(100 * (total - previous) / nullif(previous, 0), 2) AS yoy_change_pct
FROM paired
"""

YEAR_TO_DATE_CHANGE = """
WITH years AS (
    SELECT country, year(obs_date)::INTEGER AS year_no, count(DISTINCT obs_date) AS n_days,
           fsum(mtco2_per_day) AS ytd_mtco2
    FROM daily_emissions
    WHERE strftime(obs_date, '%m-%d') <= (SELECT strftime(max(obs_date), '%m-%d') FROM daily_emissions)
    GROUP BY ALL
)
SELECT years.*, 100 * (ytd_mtco2 - previous) / nullif(previous, 0) AS ytd_change_pct
FROM years LEFT JOIN (SELECT country, year_no + 1 AS year_no, ytd_mtco2 AS previous FROM years) USING (country, year_no)
"""

PEAK_DAYS = f"""
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY total DESC, obs_date))::INTEGER AS peak_rank,
       obs_date, total AS daily_total
FROM (SELECT country, obs_date, round(daily_total, 2) AS total FROM ({DAILY_TOTALS}))
QUALIFY peak_rank <= 5
"""

OVERVIEW_SUBTOTALS = """
SELECT country, sector, year_no, fsum(mtco2_per_day) AS total_mtco2, count(DISTINCT obs_date) AS n_days,
       count(DISTINCT country) AS n_countries, total_mtco2 / n_days AS avg_daily_mtco2
FROM (SELECT *, year(obs_date)::INTEGER AS year_no FROM daily_emissions)
GROUP BY CUBE (country, sector, year_no) HAVING count(*) > 0
"""

ANALYSIS_SUITE = f"""
SELECT 'country_totals' AS analysis, country AS label, total_mtco2 AS figure_1, avg_sector_day AS figure_2
FROM ({COUNTRY_TOTALS})
UNION ALL
SELECT * EXCLUDE (country) FROM (
    SELECT country, 'sector_breakdown', sector, total_mtco2, pct_of_country FROM ({SECTOR_BREAKDOWN})
    UNION ALL SELECT country, 'monthly_trend', year_month, total_mtco2, NULL FROM ({MONTHLY_BY_COUNTRY})
    UNION ALL SELECT country, 'rolling_30d_avg', obs_date::VARCHAR, daily_mtco2, rolling_30d_avg
              FROM ({ROLLING_30D_AVERAGE})
    UNION ALL SELECT country, 'yearly_change', year_label, total_mtco2, yoy_change_pct FROM ({YEARLY_CHANGE})
    UNION ALL SELECT country, 'weekday_pattern', weekday_name, avg_daily_mtco2, NULL FROM ({WEEKDAY_PATTERN})
    UNION ALL SELECT country, 'top_emission_days', obs_date::VARCHAR, daily_total, NULL FROM ({PEAK_DAYS})
) WHERE country = '{DEFAULT_TARGET}'
"""

ORDER_REVENUE_RANKING = """
WITH totals AS (
    SELECT r_name AS entity, sum(o_totalprice::DECIMAL(28, 2)) AS total
    FROM orders
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    WHERE o_orderdate IS NOT NULL AND o_orderpriority IS NOT NULL AND r_name IS NOT NULL AND isfinite(o_totalprice)
    GROUP BY ALL
)
SELECT entity, round(total, 1)::DOUBLE AS total_value,
       round(100 * total / nullif(sum(total) OVER (), 0), 1)::DOUBLE AS pct_share,
       rank() OVER (ORDER BY total DESC) AS rank_position
FROM totals
"""

UNUSUAL_VALUES = """
WITH compared AS (
    SELECT own.country, own.sector, own.obs_date, own.mtco2_per_day, count(*) AS n_peers,
           median(peer.mtco2_per_day) AS expected_mtco2, mad(peer.mtco2_per_day) AS spread
    FROM (SELECT *, obs_date - 7 * unnest(range(1, 13))::INTEGER AS peer_date FROM daily_emissions) own
    JOIN daily_emissions peer ON (peer.country, peer.sector, peer.obs_date) = (own.country, own.sector, peer_date)
    GROUP BY ALL
)
SELECT *, if(mtco2_per_day > expected_mtco2, 'high', 'low') AS direction
FROM compared WHERE n_peers >= 8 AND abs(mtco2_per_day - expected_mtco2) > 10 * spread + 1e-9
"""

COMPARISON_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report_name, * FROM (
        SELECT row_number() OVER (ORDER BY {order}) AS row_no, country, {period}::VARCHAR AS period_label,
               COLUMNS(lambda name: name NOT IN ('country', '{period}'))::DOUBLE
        FROM ({statement})
    ) UNPIVOT INCLUDE NULLS (figure FOR column_name IN (COLUMNS(* EXCLUDE (row_no, country, period_label))))
    """
    for name, statement, period, order in [
        (
            "country_ranking",
            COUNTRY_RANKING,
            "NULL",
            "total_mtco2 DESC, rank_position, country",
        ),
        ("year_pivot", YEAR_PIVOT, "NULL", "yr_2024 DESC, country"),
        ("sector_matrix", SECTOR_MATRIX, "NULL", "country"),
        ("yearly_change", YEARLY_CHANGE, "year_label", "country, year_label"),
        ("monthly_by_country", MONTHLY_BY_COUNTRY, "year_month", "country, year_month"),
    ]
)

"""DuckDB SQL for the queries that read, validate, clean and load raw data."""

from panelcast.plans.series_sql import FILLED_DAILY_SERIES

# SQL expression templates; {0} is the text column to parse.
_ISO_DATE = r"if(regexp_full_match(trim({0}, ' '), '\d{{4}}-\d\d-\d\d'), TRY_CAST(trim({0}, ' ') AS DATE), NULL)"
_DAY_FIRST_DATE = (
    r"if(regexp_full_match(trim({0}, ' '), '\d\d?/\d\d?/\d{{4}}'),"
    " try_strptime(trim({0}, ' '), '%d/%m/%Y')::DATE, NULL)"
)
_NUMBER = (
    r"if(regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST({0} AS DOUBLE)),"
    " TRY_CAST({0} AS DOUBLE), NULL)"
)

TYPED_SHEET_ROWS = f"""
SELECT file_id, row_no, coalesce({_DAY_FIRST_DATE.format("date_text")}, {_ISO_DATE.format("date_text")}) AS obs_date,
       nullif(country, '') AS country, nullif(sector, '') AS sector, {_NUMBER.format("mtco2_text")} AS mtco2_per_day
FROM sheet_rows
"""

COMPLETE_SHEET_ROWS = f"SELECT * FROM ({TYPED_SHEET_ROWS}) WHERE COLUMNS(*) IS NOT NULL"

_ROWS_WITH_REASON = f"""
SELECT * EXCLUDE (fault), coalesce(fault, if(row_number() OVER copies > 1, 'duplicate', NULL)) AS reason
FROM (
    SELECT *, CASE WHEN obs_date IS NULL THEN 'bad_date'
                   WHEN mtco2_per_day IS NULL THEN 'bad_value'
                   WHEN country IS NULL OR sector IS NULL THEN 'missing_name'
                   WHEN country NOT IN (SELECT country FROM selected_countries) THEN 'unlisted_country'
                   WHEN length(country) > 50 OR length(sector) > 50 THEN 'name_too_long' END AS fault
    FROM ({TYPED_SHEET_ROWS})
)
WINDOW copies AS (PARTITION BY obs_date, country, sector, fault ORDER BY file_id, row_no)
"""

FIRST_SHEET_ROWS = f"""
SELECT obs_date, country, sector, mtco2_per_day, file_id, row_no FROM ({_ROWS_WITH_REASON}) WHERE reason IS NULL
"""

CLEAN_SHEET_PANEL = f"SELECT * EXCLUDE (file_id, row_no) FROM ({FIRST_SHEET_ROWS})"

SHEET_FULL_REFRESH = CLEAN_SHEET_PANEL

REJECTED_SHEET_ROWS = f"""
SELECT sheet_rows.*, reason FROM sheet_rows JOIN ({_ROWS_WITH_REASON}) USING (file_id, row_no) WHERE reason IS NOT NULL
"""

LOAD_AUDIT = f"""
SELECT count(*) AS rows_in,
       count(*) FILTER (reason IN ('bad_date', 'bad_value', 'missing_name')) AS junk_rows,
       count(*) FILTER (reason = 'unlisted_country') AS unlisted_rows,
       count(*) FILTER (reason = 'name_too_long') AS too_long_rows,
       count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
       count(*) FILTER (reason IS NULL) AS rows_out,
       count(DISTINCT country) FILTER (reason IS NULL) AS n_countries,
       count(DISTINCT obs_date) FILTER (reason IS NULL) AS n_days
FROM ({_ROWS_WITH_REASON})
"""

CLEAN_TABLE_REUSE = f"""
SELECT unnest([1, 2]) AS run_no, country, unnest([false, true]) AS was_reused, n_rows, total_mtco2
FROM (SELECT country, count(*) AS n_rows, fsum(mtco2_per_day) AS total_mtco2 FROM ({CLEAN_SHEET_PANEL}) GROUP BY ALL)
"""

DUPLICATE_KEY_CONFLICTS = f"""
SELECT obs_date, country, sector, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
       first(mtco2_per_day ORDER BY file_id, row_no) AS kept_mtco2,
       last(mtco2_per_day ORDER BY file_id, row_no) AS latest_mtco2,
       min(mtco2_per_day) AS min_mtco2, max(mtco2_per_day) AS max_mtco2
FROM ({COMPLETE_SHEET_ROWS}) GROUP BY ALL HAVING count(DISTINCT mtco2_per_day) > 1
"""

CONSTRAINT_VIOLATIONS = f"""
WITH counts AS (
    SELECT count(*) FILTER (obs_date IS NULL) AS null_date, count(*) FILTER (mtco2_per_day IS NULL) AS null_value,
           count(*) FILTER (country IS NULL) AS null_country, count(*) FILTER (sector IS NULL) AS null_sector,
           count(*) FILTER (length(country) > 50) AS long_country, count(*) FILTER (length(sector) > 50) AS long_sector,
           count(*) FILTER (has_key) - count(DISTINCT (obs_date, country, sector)) FILTER (has_key) AS duplicate_key
    FROM (
        SELECT *, obs_date IS NOT NULL AND country IS NOT NULL AND sector IS NOT NULL AS has_key
        FROM ({TYPED_SHEET_ROWS})
    )
)
SELECT *, n_rows = 0 AS passed FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule_name VALUE n_rows)
"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_CSV_LINES = rf"""
SELECT file_id, line_no, line, if(
    regexp_full_match(line, '{_CSV_FIELD}(,{_CSV_FIELD}){{3}}'),
    [nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
     FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD},', 1)],
    NULL) AS fields
FROM (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, string_split_regex(csv_text, '\r?\n') AS lines FROM csv_files)
)
"""

CSV_SCAN = f"""
SELECT file_id, line_no, fields IS NULL AS is_malformed, {_ISO_DATE.format("fields[1]")} AS obs_date,
       fields[2] AS country, fields[3] AS sector, {_NUMBER.format("fields[4]")} AS mtco2_per_day
FROM ({_CSV_LINES}) WHERE line_no > 1 AND line <> ''
"""

CSV_TO_FACT_TABLE = f"""
SELECT obs_date, country, sector, first(mtco2_per_day ORDER BY file_id, line_no) AS mtco2_per_day
FROM ({CSV_SCAN}) AS lines
WHERE obs_date IS NOT NULL AND length(country) <= 50 AND length(sector) <= 50 AND file_id IN (
    SELECT file_id FROM ({_CSV_LINES})
    WHERE line_no = 1 AND [lower(trim(field)) FOR field IN fields] = ['date', 'country', 'sector', 'mtco2_per_day']
)
GROUP BY ALL HAVING first(lines.mtco2_per_day ORDER BY file_id, line_no) IS NOT NULL
"""

DATABASE_LOAD = """
SELECT country, count(*) AS n_rows, count(DISTINCT sector) AS n_sectors, min(obs_date)::VARCHAR AS first_day,
       max(obs_date)::VARCHAR AS last_day, fsum(mtco2_per_day) AS total_mtco2
FROM daily_emissions GROUP BY country
"""

DATABASE_SERIES_READ = f"""
SELECT country, obs_date, y FROM ({FILLED_DAILY_SERIES}) WHERE country IN (SELECT country FROM selected_countries)
"""

"""DuckDB SQL stating what the overviews return."""

READING_TOTALS = """
SELECT code, element, yy, grouping(code) = 0 AS by_code, grouping(element) = 0 AS by_element, grouping(yy) = 0 AS by_year,
    count(*) AS n_rows, count(*) FILTER (value IS NULL OR value = -9999) AS n_missing, count(DISTINCT station) AS n_stations
FROM (SELECT *, substr(station, 1, 2) AS code, date // 10000 AS yy FROM observations)
GROUP BY CUBE (code, element, yy)"""

# Exact answers; the job's days and quantiles are estimates.
COUNTRY_RAIN_PROFILE = r"""
WITH countries AS (
    SELECT DISTINCT regexp_extract(line, '(?s)^\s*(\S+)\s+(.*\S)\s*$', 1) AS code, regexp_extract(line, '(?s)^\s*(\S+)\s+(.*\S)\s*$', 2) AS country
    FROM country_lines
)
SELECT country, count(*) AS n_values, max(value) AS max_value, count(DISTINCT date) AS n_days, list_sort(list(value)) AS ordered
FROM observations JOIN countries ON code = substr(station, 1, 2)
WHERE element = 'PRCP' AND value >= 0 AND date // 10000 BETWEEN 1991 AND 2020 AND code <> '' AND country <> ''
GROUP BY country"""

MODEL_DATA_REVISIONS = """
WITH readings AS (
    SELECT DISTINCT station, date, obstime, loaded_at, max(value) OVER (PARTITION BY station, date, obstime, loaded_at) AS value
    FROM observations WHERE element = 'PRCP'
), known AS (
    SELECT model_id, station, date, obstime, min(loaded_at) > max(trained_at) AS added,
        max((loaded_at, value)) FILTER (loaded_at <= trained_at) AS old, max((loaded_at, value)) AS new
    FROM readings, saved_models GROUP BY ALL
), changes AS (
    SELECT *, NOT added AND old[2] IS DISTINCT FROM new[2] AS revised FROM known
)
SELECT m.model_id, m.trained_at, count(*) FILTER (NOT added) AS n_known, count(*) FILTER (revised) AS n_revised,
    count(*) FILTER (added) AS n_added, count(DISTINCT (station, date // 10000)) FILTER (revised OR added) AS n_station_years
FROM saved_models m LEFT JOIN changes USING (model_id) GROUP BY m.model_id, m.trained_at"""

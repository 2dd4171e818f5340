"""DuckDB SQL stating what the data-quality jobs return."""

from pluvia.plans.common_sql import CATALOGUE, PRCP_READINGS, STATION_YEAR_MEANS, with_ctes

ELEMENT_YEAR_MEANS = """
SELECT station, CAST(floor(date / 10000) AS INTEGER) AS yy, element, avg(value) AS avg_value, count(*) AS n_rows
FROM observations WHERE element IS NOT NULL
GROUP BY ALL"""

STATION_MONTH_MEANS = """
SELECT station, CAST(floor(date / 10000) AS INTEGER) AS yy, CAST(floor(date / 100) % 100 AS INTEGER) AS mm,
       avg(value) AS avg_prcp, count(value) AS n_values
FROM observations WHERE element = 'PRCP' AND date IS NOT NULL
GROUP BY ALL"""

STATION_YEAR_COVERAGE = """
SELECT station, CAST(floor(date / 10000) AS INTEGER) AS yy, count(DISTINCT date) AS n_days,
       min(date) AS first_date, max(date) AS last_date
FROM observations WHERE element = 'PRCP' AND date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL"""

QUALITY_FLAG_COUNTS = """
WITH d AS (
    SELECT station, date, element, value, mflag, qflag, sflag, obstime, loaded_at, count(*) AS copies
    FROM observations WHERE element = 'PRCP' GROUP BY ALL
)
SELECT station, CAST(floor(date / 10000) AS INTEGER) AS yy,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN value IS NULL THEN copies ELSE 0 END) AS BIGINT) AS n_null,
       CAST(sum(CASE WHEN value = -9999 THEN copies ELSE 0 END) AS BIGINT) AS n_missing_marker,
       CAST(sum(CASE WHEN qflag IS NOT NULL THEN copies ELSE 0 END) AS BIGINT) AS n_qflag,
       CAST(sum(CASE WHEN mflag = 'T' THEN copies ELSE 0 END) AS BIGINT) AS n_trace,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeated
FROM d GROUP BY 1, 2"""

STATION_YEAR_MEAN_QUALITY_FILTERED = """
SELECT station, CAST(floor(date / 10000) AS INTEGER) AS yy, avg(value) AS avg_prcp, count(value) AS n_values
FROM observations
WHERE element = 'PRCP' AND qflag IS NULL AND value IS DISTINCT FROM -9999
GROUP BY ALL"""

DUPLICATE_READINGS = """
SELECT station, date, element, obstime, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM observations GROUP BY ALL HAVING count(*) >= 2"""

CURRENT_READINGS = """current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY station, date, element, obstime
            ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
        FROM observations)
    WHERE rn = 1
)"""

STATION_YEAR_MEAN_CURRENT = with_ctes(CURRENT_READINGS) + """
SELECT station, CAST(floor(date / 10000) AS INTEGER) AS yy, avg(value) AS avg_prcp, count(value) AS n_values
FROM current WHERE element = 'PRCP' GROUP BY ALL"""

STATION_ANOMALY = with_ctes(PRCP_READINGS, STATION_YEAR_MEANS) + """
SELECT station, yy, avg_prcp, avg(avg_prcp) OVER w AS station_mean,
       avg_prcp - avg(avg_prcp) OVER w AS anomaly, count(*) OVER w AS n_years
FROM means WHERE avg_prcp IS NOT NULL AND yy IS NOT NULL
WINDOW w AS (PARTITION BY station)"""

UNMATCHED_STATIONS = with_ctes(CATALOGUE) + """
SELECT station, count(*) AS n_rows, count(CASE WHEN element = 'PRCP' THEN 1 END) AS n_prcp
FROM observations WHERE station NOT IN (SELECT station FROM catalogue)
GROUP BY station"""

STATIONS_NEVER_REPORTING = with_ctes(CATALOGUE) + """
SELECT c.station, c.n_lines, (SELECT count(*) FROM observations o WHERE o.station = c.station) AS n_other
FROM (SELECT station, count(*) AS n_lines FROM catalogue GROUP BY station) c
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.station = c.station AND o.element = 'PRCP')"""

PRCP_VALUE_COUNTS = """
SELECT station, CAST(floor(date / 10000) AS INTEGER) AS yy, count(value) AS n_values
FROM observations WHERE element = 'PRCP' AND value IS NOT NULL GROUP BY ALL"""

STATION_YEAR_MEAN_COVERED_300_DAYS = """
SELECT station, CAST(floor(date / 10000) AS INTEGER) AS yy, avg(value) AS avg_prcp, count(value) AS n_values,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN date END) AS n_days
FROM observations WHERE element = 'PRCP' AND qflag IS NULL AND value <> -9999
GROUP BY ALL HAVING count(DISTINCT CASE WHEN value IS NOT NULL THEN date END) >= 300"""

"""DuckDB SQL stating what the catalogue and country-list jobs return."""

from pluvia.plans.common_sql import CATALOGUE, COUNTRIES, DECIMAL_RE, TOKEN_RE, with_ctes

CATALOGUE_ROWS = with_ctes(CATALOGUE) + "SELECT station, latitude, longitude FROM catalogue"

COUNTRY_ROWS = with_ctes(COUNTRIES) + "SELECT code, country FROM countries"

CATALOGUE_ZERO_DEFAULTS = f"""
SELECT t[1] AS station,
       CASE WHEN len(t) < 2 THEN 0.0 WHEN regexp_full_match(t[2], '{DECIMAL_RE}') THEN CAST(t[2] AS DOUBLE) END AS latitude,
       CASE WHEN len(t) < 3 THEN 0.0 WHEN regexp_full_match(t[3], '{DECIMAL_RE}') THEN CAST(t[3] AS DOUBLE) END AS longitude
FROM (SELECT regexp_extract_all(line, '{TOKEN_RE}') AS t FROM station_lines)
WHERE len(t) >= 1"""

STATION_COUNTRIES = with_ctes(CATALOGUE, COUNTRIES) + """
SELECT s.station, s.latitude, s.longitude, c.code, c.country
FROM catalogue s JOIN countries c ON substr(s.station, 1, 2) = c.code"""

STATIONS_WITHOUT_COUNTRY = with_ctes(CATALOGUE, COUNTRIES) + """
SELECT station, substr(station, 1, 2) AS code, count(*) AS n_lines
FROM catalogue WHERE substr(station, 1, 2) NOT IN (SELECT code FROM countries)
GROUP BY station"""

NEXT_CATALOGUE = CATALOGUE.replace("catalogue AS", "following AS").replace("station_lines", "station_lines_next")

CATALOGUE_CHANGES = with_ctes(CATALOGUE, NEXT_CATALOGUE) + """,
gone AS (SELECT station, latitude, longitude FROM catalogue EXCEPT SELECT station, latitude, longitude FROM following),
came AS (SELECT station, latitude, longitude FROM following EXCEPT SELECT station, latitude, longitude FROM catalogue),
years AS (SELECT station, count(DISTINCT date // 10000) AS n_years FROM observations WHERE element = 'PRCP' GROUP BY station)
SELECT station, coalesce(n_years, 0) AS n_years,
       CASE WHEN station NOT IN (SELECT station FROM catalogue) THEN 'added'
            WHEN station NOT IN (SELECT station FROM following) THEN 'removed' ELSE 'moved' END AS change
FROM (SELECT station FROM gone UNION SELECT station FROM came) LEFT JOIN years USING (station)"""

"""DuckDB SQL stating what the history jobs return."""

from pluvia.plans.common_sql import (
    CATALOGUE,
    COUNTRIES,
    FIRST_TOKEN_COUNTRIES,
    HISTORY,
    PRCP_READINGS,
    STATION_YEAR_MEANS,
    with_ctes,
)

STATION_YEAR_MEAN = with_ctes(PRCP_READINGS, STATION_YEAR_MEANS) + "SELECT station, yy, avg_prcp FROM means"

COUNTRY_YEAR_HISTORY = (with_ctes(PRCP_READINGS, STATION_YEAR_MEANS, COUNTRIES, HISTORY)
                        + "SELECT country, yy, avg_prcp FROM history")

COUNTRY_YEAR_HISTORY_FIRST_TOKEN = (with_ctes(PRCP_READINGS, STATION_YEAR_MEANS, FIRST_TOKEN_COUNTRIES, HISTORY)
                                    + "SELECT country, yy, avg_prcp FROM history")

HISTORY_FOR_YEARS_2000_2004 = (with_ctes(PRCP_READINGS, STATION_YEAR_MEANS, COUNTRIES, HISTORY)
                               + "SELECT country, yy, avg_prcp FROM history WHERE yy BETWEEN 2000 AND 2004")

HISTORY_YEAR_COUNT = (with_ctes(PRCP_READINGS, STATION_YEAR_MEANS, COUNTRIES, HISTORY)
                      + "SELECT count(DISTINCT yy) AS n_years FROM history")

COUNTRY_STATION_COUNTS = with_ctes(PRCP_READINGS, COUNTRIES) + """
SELECT c.country, p.yy, count(DISTINCT p.station) AS n_stations,
       count(DISTINCT CASE WHEN p.prcp IS NOT NULL THEN p.station END) AS n_with_values
FROM prcp p JOIN countries c ON substr(p.station, 1, 2) = c.code
GROUP BY c.country, p.yy"""

EXACT_STATIONS_PER_COUNTRY_YEAR = with_ctes(PRCP_READINGS, COUNTRIES) + """
SELECT c.country, p.yy, CAST(count(DISTINCT p.station) AS DOUBLE) AS n_stations
FROM prcp p JOIN countries c ON substr(p.station, 1, 2) = c.code
GROUP BY c.country, p.yy"""

TOP_TEN_COUNTRIES_PER_YEAR = with_ctes(PRCP_READINGS, STATION_YEAR_MEANS, COUNTRIES, HISTORY) + """
SELECT yy, rank, country, avg_prcp FROM (
    SELECT yy, CAST(rank() OVER (PARTITION BY yy ORDER BY avg_prcp DESC) AS INTEGER) AS rank, country, avg_prcp
    FROM history WHERE avg_prcp IS NOT NULL)
WHERE rank <= 10"""

COUNTRY_TREND = with_ctes(PRCP_READINGS, STATION_YEAR_MEANS, COUNTRIES, HISTORY) + """
SELECT country, count(*) AS n_years,
       CASE WHEN count(DISTINCT yy) >= 2 THEN regr_slope(avg_prcp, CAST(yy AS DOUBLE)) END AS slope,
       min(yy) AS first_year, max(yy) AS last_year
FROM history WHERE avg_prcp IS NOT NULL
GROUP BY country"""

COUNTRY_YEAR_TEMPERATURES = with_ctes(COUNTRIES) + """,
means AS (
    SELECT station, CAST(floor(date / 10000) AS INTEGER) AS yy, element, avg(value) AS mean
    FROM observations WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL
)
SELECT c.country, m.yy, m.element, avg(m.mean) AS avg_value
FROM means m JOIN countries c ON substr(m.station, 1, 2) = c.code
GROUP BY ALL"""

COUNTRY_YEAR_HISTORY_QUALITY_FILTERED = with_ctes(COUNTRIES) + """,
means AS (
    SELECT station, CAST(floor(date / 10000) AS INTEGER) AS yy, avg(value) AS avg_prcp
    FROM observations
    WHERE element = 'PRCP' AND qflag IS NULL AND value IS DISTINCT FROM -9999
    GROUP BY ALL
),
""" + HISTORY.strip() + """
SELECT country, yy, avg_prcp FROM history"""

WORLD_YEAR_MEANS = with_ctes(CATALOGUE) + """,
means AS (
    SELECT station, date // 10000 AS yy, avg(value) AS v FROM observations
    WHERE element = 'PRCP' AND qflag IS NULL AND value <> -9999 AND date IS NOT NULL GROUP BY ALL),
located AS (
    SELECT yy, station, v, CASE WHEN latitude = 90 THEN 85 ELSE 5 * floor(latitude / 5) END AS south,
           CASE WHEN longitude = 180 THEN -180 ELSE 5 * floor(longitude / 5) END AS west
    FROM means JOIN catalogue USING (station) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
cells AS (SELECT yy, sin(radians(south + 5)) - sin(radians(south)) AS area, avg(v) AS v FROM located GROUP BY yy, south, west)
SELECT yy, count(*) AS n_cells, (SELECT count(DISTINCT station) FROM located l WHERE l.yy = c.yy) AS n_stations,
       sum(v * area) / sum(area) AS avg_prcp
FROM cells c GROUP BY yy"""

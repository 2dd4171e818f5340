"""DuckDB SQL stating what the streaming and incremental jobs return once caught up."""

from pluvia.plans.common_sql import PRCP_READINGS, with_ctes

STATION_YEAR_MEAN_AND_COUNT = with_ctes(PRCP_READINGS) + """
SELECT station, yy, avg(prcp) AS avg_prcp, count(prcp) AS n_values FROM prcp GROUP BY station, yy"""

CURRENT_READINGS = """
SELECT station, date, element, value, mflag, qflag, sflag, obstime, loaded_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY station, date, element, obstime
        ORDER BY loaded_at DESC, value DESC NULLS LAST, mflag DESC NULLS LAST,
                 qflag DESC NULLS LAST, sflag DESC NULLS LAST) AS rn
    FROM observations)
WHERE rn = 1"""

STATION_YEAR_MEAN_BEFORE_APRIL_CUTOFF = """
WITH r AS (
    SELECT station, CAST(floor(date / 10000) AS INTEGER) AS yy, value,
           loaded_at < make_timestamp(CAST(floor(date / 10000) AS BIGINT) + 1, 4, 1, 0, 0, 0) AS counted
    FROM observations WHERE element = 'PRCP' AND date IS NOT NULL
)
SELECT station, yy, avg(CASE WHEN counted THEN value END) AS avg_prcp,
       count(CASE WHEN NOT counted THEN 1 END) AS n_late
FROM r GROUP BY station, yy
HAVING count(CASE WHEN counted THEN 1 END) > 0"""

SILENT_STATIONS = """
WITH loads AS (SELECT DISTINCT station, loaded_at FROM network_readings), gaps AS (
    SELECT *, lead(loaded_at) OVER (PARTITION BY station ORDER BY loaded_at) AS resumed_at, max(loaded_at) OVER () AS clock FROM loads
)
SELECT station, loaded_at AS last_loaded, loaded_at + INTERVAL 30 DAY AS alarm_at, resumed_at FROM gaps
WHERE resumed_at > loaded_at + INTERVAL 30 DAY OR (resumed_at IS NULL AND clock >= loaded_at + INTERVAL 30 DAY)"""

READINGS_SENT_ONCE = """
WITH RECURSIVE kept AS (
    SELECT station, date, value, min(loaded_at) AS loaded_at FROM network_readings GROUP BY station, date, value
    UNION ALL
    SELECT k.station, k.date, k.value, min(r.loaded_at)
    FROM kept k JOIN network_readings r ON r.station = k.station AND r.date IS NOT DISTINCT FROM k.date
        AND r.value IS NOT DISTINCT FROM k.value AND r.loaded_at > k.loaded_at + INTERVAL 30 DAY
    GROUP BY k.station, k.date, k.value
)
SELECT * FROM kept"""

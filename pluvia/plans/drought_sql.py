"""DuckDB SQL stating what the drought jobs return."""

from pluvia.plans.history_sql import COUNTRY_YEAR_HISTORY_QUALITY_FILTERED

STATION_DRY_SPELLS = """
WITH daily AS (
    SELECT station, d AS day, year(d) AS yy, max(value) >= 10 AS wet
    FROM (SELECT station, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS d, value
          FROM observations
          WHERE element = 'PRCP' AND value <> -9999 AND qflag IS NULL)
    WHERE d IS NOT NULL
    GROUP BY station, d
),
runs AS (
    SELECT station, yy, count(*) AS length FROM (
        SELECT station, yy, day,
               (day - DATE '1970-01-01') - row_number() OVER (PARTITION BY station, yy ORDER BY day) AS run
        FROM daily WHERE NOT wet)
    GROUP BY station, yy, run
)
SELECT d.station, CAST(d.yy AS INTEGER) AS yy, count(*) AS n_days, count(CASE WHEN NOT wet THEN 1 END) AS n_dry_days,
       coalesce((SELECT max(length) FROM runs r WHERE r.station = d.station AND r.yy = d.yy), 0) AS max_dry_spell
FROM daily d GROUP BY d.station, d.yy"""

COUNTRY_DROUGHT_YEARS = f"""
WITH history AS ({COUNTRY_YEAR_HISTORY_QUALITY_FILTERED}),
normals AS (SELECT country, median(avg_prcp) AS normal FROM history WHERE yy IS NOT NULL GROUP BY country)
SELECT country, yy, avg_prcp, normal, CASE WHEN normal <> 0 THEN avg_prcp / normal END AS ratio,
       coalesce(CASE WHEN normal <> 0 THEN avg_prcp / normal END < 0.8, false) AS is_drought
FROM history JOIN normals USING (country) WHERE avg_prcp IS NOT NULL AND yy IS NOT NULL"""

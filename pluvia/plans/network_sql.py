"""DuckDB SQL stating what the jobs over nearby stations return."""

from pluvia.plans.common_sql import CATALOGUE, with_ctes


def distance_km(a: str, b: str) -> str:
    return (f"(2 * 6371 * asin(sqrt(least(1, pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude))"
            f" * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))))")


DAILY = """daily AS (
    SELECT station, date, value FROM (
        SELECT *, row_number() OVER (PARTITION BY station, date ORDER BY loaded_at DESC, value DESC NULLS LAST) AS version
        FROM network_readings WHERE date IS NOT NULL)
    WHERE version = 1 AND value >= 0
)"""

NEAR = f"""near AS (
    SELECT DISTINCT a.station, b.station AS other FROM network_stations a JOIN network_stations b
    ON a.station <> b.station AND {distance_km('a', 'b')} <= 50
)"""

SUSPECT = """suspect AS (
    SELECT station, date, value, n_neighbours, centre, spread FROM (
        SELECT *, list_aggregate(list_transform(roots, lambda r: abs(r - centre)), 'median') AS spread FROM (
            SELECT d.station, d.date, d.value, count(*) AS n_neighbours, median(sqrt(o.value)) AS centre, list(sqrt(o.value)) AS roots
            FROM daily d JOIN near n ON n.station = d.station JOIN daily o ON o.station = n.other AND o.date = d.date
            GROUP BY d.station, d.date, d.value))
    WHERE n_neighbours >= 3 AND abs(sqrt(value) - centre) > 5 * greatest(spread, 2)
)"""

ACCEPTED = "accepted AS (SELECT * FROM daily ANTI JOIN suspect USING (station, date))"

SUSPECT_READINGS = with_ctes(DAILY, NEAR, SUSPECT) + "SELECT * FROM suspect"

COMPLETE_DAYS = with_ctes(DAILY, NEAR, SUSPECT, ACCEPTED, """known AS (
    SELECT station, value, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM accepted
    WHERE try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL
)""", "levels AS (SELECT station, avg(value) AS level, min(day) AS first, max(day) AS last FROM known GROUP BY station)", """days AS (
    SELECT station, level, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM levels
)""", """fills AS (
    SELECT d.station, d.day, avg(k.value * d.level / l.level) AS value
    FROM days d JOIN near n ON n.station = d.station JOIN known k ON k.station = n.other AND k.day = d.day
    JOIN levels l ON l.station = k.station AND l.level > 0 GROUP BY d.station, d.day
)""") + """SELECT d.station, CAST(strftime(d.day, '%Y%m%d') AS INTEGER) AS date, coalesce(k.value, f.value) AS value, k.value IS NULL AS filled
FROM days d LEFT JOIN known k ON k.station = d.station AND k.day = d.day LEFT JOIN fills f ON f.station = d.station AND f.day = d.day"""

RETURN_LEVELS = with_ctes(DAILY, NEAR, SUSPECT, ACCEPTED, """maxima AS (
    SELECT station, max(value) AS x FROM accepted GROUP BY station, date // 10000 HAVING count(*) >= 300
)""", "ranked AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY x) AS i, count(*) OVER (PARTITION BY station) AS n FROM maxima)", """moments AS (
    SELECT station, n, avg(x) AS b0, avg(x * (i - 1) / (n - 1)) AS b1, avg(x * (i - 1) * (i - 2) / ((n - 1) * (n - 2))) AS b2
    FROM ranked WHERE n >= 20 GROUP BY station, n
)""", "shapes AS (SELECT *, 2 * b1 - b0 AS s, 2 / (3 + (6 * b2 - 6 * b1 + b0) / (2 * b1 - b0)) - ln(2) / ln(3) AS c FROM moments)",
    "curves AS (SELECT *, 7.859 * c + 2.9554 * c * c AS k FROM shapes)",
    "fits AS (SELECT *, gamma(1 + k) AS g, s * k / ((1 - pow(2, -k)) * gamma(1 + k)) AS a FROM curves)") + "SELECT station, n AS n_years, " + ", ".join(
    f"b0 - a * (1 - g) / k + a * (1 - pow(-ln(1 - 1 / {t}.0), k)) / k AS level_{t}" for t in (10, 50, 100)) + " FROM fits"

RAIN_ESTIMATES = with_ctes(CATALOGUE, """places AS (
    SELECT DISTINCT station, latitude, longitude FROM catalogue WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)""", """levels AS (
    SELECT station, avg(mean) AS level FROM (
        SELECT station, avg(value) AS mean FROM observations
        WHERE element = 'PRCP' AND qflag IS NULL AND value IS DISTINCT FROM -9999 AND date IS NOT NULL GROUP BY station, date // 10000)
    WHERE mean IS NOT NULL GROUP BY station
)""", f"""pairs AS (
    SELECT p.*, s.level, {distance_km('p', 's')} AS km
    FROM (SELECT * FROM places ANTI JOIN levels USING (station)) p LEFT JOIN (SELECT * FROM places JOIN levels USING (station)) s ON true
)""", "ranked AS (SELECT *, rank() OVER (PARTITION BY station, latitude, longitude ORDER BY round(km * 1e6)) AS place FROM pairs)") + """
SELECT station, latitude, longitude, min(km) AS nearest_km,
    CASE WHEN min(km) <= 0.001 THEN avg(level) FILTER (km <= 0.001) ELSE sum(level / pow(km, 2)) / sum(1 / pow(km, 2)) END AS avg_prcp
FROM ranked WHERE place <= 5 OR km <= 0.001 GROUP BY station, latitude, longitude"""

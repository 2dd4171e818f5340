"""Shared pieces of the DuckDB SQL that states what each job returns.

Each job module has a companion ``*_sql.py`` whose constants are complete queries over
views named like the input tables (``observations``, ``station_lines``,
``country_lines``, ``saved_models``). The tests run them in DuckDB and compare.
"""

# A decimal number token, as the catalogue parser accepts it.
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Token pattern: runs of characters other than white space and the no-break space.
TOKEN_RE = r"[^\s\x{00A0}]+"

PRCP_READINGS = """prcp AS (
    SELECT station, date, CAST(floor(date / 10000) AS INTEGER) AS yy, value AS prcp
    FROM observations WHERE element = 'PRCP'
)"""

STATION_YEAR_MEANS = """means AS (
    SELECT station, yy, avg(prcp) AS avg_prcp FROM prcp GROUP BY station, yy
)"""

CATALOGUE = f"""catalogue AS (
    SELECT t[1] AS station, CAST(t[2] AS DOUBLE) AS latitude, CAST(t[3] AS DOUBLE) AS longitude
    FROM (SELECT regexp_extract_all(line, '{TOKEN_RE}') AS t FROM station_lines)
    WHERE len(t) >= 3
      AND regexp_full_match(t[2], '{DECIMAL_RE}')
      AND regexp_full_match(t[3], '{DECIMAL_RE}')
)"""

COUNTRIES = r"""countries AS (
    SELECT code, country FROM (
        SELECT regexp_extract(line, '(?s)^\s*(\S+)\s+(.*\S)\s*$', 1) AS code,
               regexp_extract(line, '(?s)^\s*(\S+)\s+(.*\S)\s*$', 2) AS country
        FROM country_lines)
    WHERE code <> '' AND country <> ''
)"""

FIRST_TOKEN_COUNTRIES = f"""countries AS (
    SELECT t[1] AS code, t[2] AS country
    FROM (SELECT regexp_extract_all(line, '{TOKEN_RE}') AS t FROM country_lines)
    WHERE len(t) >= 2
)"""

HISTORY = """history AS (
    SELECT c.country, m.yy, avg(m.avg_prcp) AS avg_prcp
    FROM means m JOIN countries c ON substr(m.station, 1, 2) = c.code
    GROUP BY c.country, m.yy
)"""

FEATURES = """features AS (
    SELECT m.avg_prcp, m.station, m.yy, s.latitude, s.longitude
    FROM means m JOIN catalogue s ON m.station = s.station
)"""

TRAINABLE = """trainable AS (
    SELECT * FROM features WHERE avg_prcp IS NOT NULL AND yy IS NOT NULL
)"""

# The model the saved-model jobs use by default: the lowest model id.
MODEL = """model AS (
    SELECT * FROM saved_models ORDER BY model_id LIMIT 1
)"""

SPLIT_HASH = "CAST(('0x' || substr(md5(station || '|' || CAST(yy AS VARCHAR) || '|0'), 1, 8)) AS BIGINT)"


def scaled(x: str, lo: str, hi: str, k: str) -> str:
    """Min-max scaling, 0 when the bounds coincide."""
    return f"(CASE WHEN ({hi}) = ({lo}) THEN 0.0 ELSE (({x}) - ({lo})) / (({hi}) - ({lo})) * ({k}) END)"


def model_prediction(prefix: str = "model.") -> str:
    """Scaled prediction of a saved model over ``yy``, ``latitude`` and ``longitude``."""
    p = prefix
    return (f"({p}weights[1] * {scaled('yy', p + 'year_min', p + 'year_max', p + 'scale')}"
            f" + {p}weights[2] * {scaled('latitude', p + 'lat_min', p + 'lat_max', p + 'scale')}"
            f" + {p}weights[3] * {scaled('longitude', p + 'lon_min', p + 'lon_max', p + 'scale')}"
            f" + {p}intercept)")


def unscale(p: str, prefix: str = "model.") -> str:
    return f"(({p}) / {prefix}scale * ({prefix}label_max - {prefix}label_min) + {prefix}label_min)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"

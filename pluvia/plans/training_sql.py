"""DuckDB SQL stating what the feature and training jobs return.

The descent fits are recursive queries applying the same update to the training
moments, one row per iteration.
"""

from pluvia.plans.common_sql import (
    CATALOGUE,
    FEATURES,
    PRCP_READINGS,
    SPLIT_HASH,
    STATION_YEAR_MEANS,
    TRAINABLE,
    scaled,
    with_ctes,
)

_FEATURE_CTES = (PRCP_READINGS, STATION_YEAR_MEANS, CATALOGUE, FEATURES)

FEATURE_ROWS = with_ctes(*_FEATURE_CTES) + "SELECT avg_prcp, station, yy, latitude, longitude FROM features"

ROUNDED_FEATURE_ROWS = (with_ctes(*_FEATURE_CTES)
                        + "SELECT round(avg_prcp, 0) AS avg_prcp, station, yy, latitude, longitude FROM features")


def _bounds(year_min: float, year_max: float) -> str:
    return f"""b AS (
    SELECT CAST(min(avg_prcp) AS DOUBLE) AS label_min, CAST(max(avg_prcp) AS DOUBLE) AS label_max,
           {year_min:.1f} AS year_min, {year_max:.1f} AS year_max,
           min(latitude) AS lat_min, max(latitude) AS lat_max,
           min(longitude) AS lon_min, max(longitude) AS lon_max
    FROM trainable
)"""


FINAL_FEATURE_BOUNDS = with_ctes(*_FEATURE_CTES, TRAINABLE, _bounds(1990, 2050)) + "SELECT * FROM b"


def _scaled_rows(k: float, fraction: float) -> str:
    return f"""s AS (
    SELECT station, yy,
           {scaled('avg_prcp', 'label_min', 'label_max', str(k))} AS label,
           {scaled('yy', 'year_min', 'year_max', str(k))} AS year_s,
           {scaled('latitude', 'lat_min', 'lat_max', str(k))} AS lat_s,
           {scaled('longitude', 'lon_min', 'lon_max', str(k))} AS lon_s,
           {SPLIT_HASH} AS h,
           {SPLIT_HASH} / 4294967296.0 < {fraction} AS is_train
    FROM trainable, b
)"""


FINAL_SCALED_ROWS = (with_ctes(*_FEATURE_CTES, TRAINABLE, _bounds(1990, 2050), _scaled_rows(3.0, 0.8))
                     + "SELECT station, yy, label, year_s, lat_s, lon_s FROM s")

FINAL_SPLIT = (with_ctes(*_FEATURE_CTES, TRAINABLE, _bounds(1990, 2050), _scaled_rows(3.0, 0.8))
               + "SELECT station, yy, h, is_train FROM s")

_MOMENTS = """m AS (
    SELECT avg(year_s * year_s) AS g11, avg(year_s * lat_s) AS g12, avg(year_s * lon_s) AS g13, avg(year_s) AS g14,
           avg(lat_s * lat_s) AS g22, avg(lat_s * lon_s) AS g23, avg(lat_s) AS g24,
           avg(lon_s * lon_s) AS g33, avg(lon_s) AS g34,
           avg(year_s * label) AS c1, avg(lat_s * label) AS c2, avg(lon_s * label) AS c3, avg(label) AS c4
    FROM s WHERE is_train
)"""


def _descent(iterations: int, step: float, reg: float, intercept: bool) -> str:
    w4 = "1.0" if intercept else "0.0"
    use4 = "1.0" if intercept else "0.0"
    e = f"({step} / sqrt(gd.t + 1))"

    def upd(i: int) -> str:
        g = {1: ("g11", "g12", "g13", "g14", "c1"), 2: ("g12", "g22", "g23", "g24", "c2"),
             3: ("g13", "g23", "g33", "g34", "c3"), 4: ("g14", "g24", "g34", "1.0", "c4")}[i]
        grad = f"(m.{g[0]} * gd.w1 + m.{g[1]} * gd.w2 + m.{g[2]} * gd.w3 + {'' if g[3] == '1.0' else 'm.'}{g[3]} * gd.w4 - m.{g[4]})"
        if i == 4 and not intercept:
            return "0.0"
        return f"gd.w{i} * (1 - {e} * {reg}) - {e} * {grad}"

    return f"""gd(t, w1, w2, w3, w4, done) AS (
    SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, {w4}::DOUBLE, false
    UNION ALL
    SELECT t + 1, n1, n2, n3, n4,
           t + 1 > 1 AND sqrt((n1 - w1) ^ 2 + (n2 - w2) ^ 2 + (n3 - w3) ^ 2 + (n4 - w4) ^ 2)
                         < 0.001 * greatest(sqrt(n1 ^ 2 + n2 ^ 2 + n3 ^ 2 + n4 ^ 2 * {use4}), 1.0)
    FROM (SELECT gd.t, gd.w1, gd.w2, gd.w3, gd.w4,
                 {upd(1)} AS n1, {upd(2)} AS n2, {upd(3)} AS n3, {upd(4)} AS n4
          FROM gd, m WHERE NOT gd.done AND gd.t < {iterations})
),
fit AS (SELECT * FROM gd ORDER BY t DESC LIMIT 1)"""


def _fit_query(k, fraction, year_min, iterations, step, reg, intercept) -> str:
    return ("WITH RECURSIVE " + ",\n".join([*_FEATURE_CTES, TRAINABLE, _bounds(year_min, 2050),
                                            _scaled_rows(k, fraction), _MOMENTS,
                                            _descent(iterations, step, reg, intercept)]) + """
SELECT [fit.w1, fit.w2, fit.w3] AS weights, fit.w4 AS intercept, CAST(fit.t AS INTEGER) AS iterations,
       fit.done AS converged,
       (SELECT avg((label - (fit.w1 * year_s + fit.w2 * lat_s + fit.w3 * lon_s + fit.w4)) ^ 2)
        FROM s WHERE NOT is_train) AS test_mse
FROM fit""")


FINAL_PRESET_FIT = _fit_query(3.0, 0.8, 1990, 500, 1.0, 10.0, True)

PROTOTYPE_PRESET_FIT = _fit_query(1.0, 0.6, 1950, 5000, 0.1, 0.0, False)

SAVED_MODELS = """
SELECT model_id, preset, trained_at, scale, weights, intercept, label_min, label_max, year_min, year_max,
       lat_min, lat_max, lon_min, lon_max, iterations, converged
FROM saved_models"""

TRAINED_FINAL_MODEL = ("WITH RECURSIVE " + ",\n".join([*_FEATURE_CTES, TRAINABLE, _bounds(1990, 2050),
                                                        _scaled_rows(3.0, 0.8), _MOMENTS,
                                                        _descent(500, 1.0, 10.0, True)]) + """
SELECT 'final' AS preset, 3.0 AS scale, [fit.w1, fit.w2, fit.w3] AS weights, fit.w4 AS intercept,
       b.label_min, b.label_max, b.year_min, b.year_max, b.lat_min, b.lat_max, b.lon_min, b.lon_max,
       CAST(fit.t AS INTEGER) AS iterations, fit.done AS converged,
       (SELECT avg((label - (fit.w1 * year_s + fit.w2 * lat_s + fit.w3 * lon_s + fit.w4)) ^ 2)
        FROM s WHERE NOT is_train) AS test_mse
FROM fit, b""")


def final_fit_ctes() -> list[str]:
    """CTEs ending in ``b`` (bounds), ``s`` (scaled rows) and ``fit`` (final-preset weights)."""
    return [*_FEATURE_CTES, TRAINABLE, _bounds(1990, 2050), _scaled_rows(3.0, 0.8), _MOMENTS,
            _descent(500, 1.0, 10.0, True)]


def _determinant(m: list[list[str]]) -> str:
    """A determinant written out as its permutation expansion."""
    from itertools import permutations

    terms = []
    for perm in permutations(range(len(m))):
        inversions = sum(1 for i in range(len(perm)) for j in range(i + 1, len(perm)) if perm[i] > perm[j])
        sign = "-" if inversions % 2 else "+"
        terms.append(f"{sign} " + " * ".join(m[i][perm[i]] for i in range(len(m))))
    return "(" + " ".join(terms) + ")"


def _exact_fit_ctes() -> list[str]:
    g = [["m.g11", "m.g12", "m.g13", "m.g14"],
         ["m.g12", "m.g22", "m.g23", "m.g24"],
         ["m.g13", "m.g23", "m.g33", "m.g34"],
         ["m.g14", "m.g24", "m.g34", "1.0"]]
    c = ["m.c1", "m.c2", "m.c3", "m.c4"]
    cols = []
    for j in range(4):
        gj = [[c[i] if k == j else g[i][k] for k in range(4)] for i in range(4)]
        cols.append(f"{_determinant(gj)} / {_determinant(g)} AS w{j + 1}")
    solve = "fit AS (SELECT " + ",\n       ".join(cols) + " FROM m)"
    return [*_FEATURE_CTES, TRAINABLE, _bounds(1990, 2050), _scaled_rows(3.0, 0.8), _MOMENTS, solve]


def exact_fit_ctes() -> list[str]:
    """CTEs ending in ``b`` (bounds), ``s`` (scaled rows) and ``fit`` (exact least-squares weights)."""
    return _exact_fit_ctes()


def _exact_fit_query() -> str:
    return (with_ctes(*_exact_fit_ctes()) + """
SELECT [fit.w1, fit.w2, fit.w3] AS weights, fit.w4 AS intercept,
       (SELECT avg((label - (fit.w1 * year_s + fit.w2 * lat_s + fit.w3 * lon_s + fit.w4)) ^ 2)
        FROM s WHERE NOT is_train) AS test_mse
FROM fit""")


# Exact least squares with intercept on the final preset's scaling and split, by Cramer's rule
# on the normal equations.
EXACT_LEAST_SQUARES_FIT = _exact_fit_query()

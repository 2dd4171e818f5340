"""DuckDB SQL stating what the forecast and saved-model jobs return."""

from pluvia.plans.common_sql import (
    CATALOGUE,
    COUNTRIES,
    FEATURES,
    FIRST_TOKEN_COUNTRIES,
    HISTORY,
    MODEL,
    PRCP_READINGS,
    STATION_YEAR_MEANS,
    TRAINABLE,
    model_prediction,
    scaled,
    unscale,
    with_ctes,
)
from pluvia.plans.training_sql import exact_fit_ctes, final_fit_ctes


def _station_predictions(year_expr: str) -> str:
    return f"""preds AS (
    SELECT station, yy, latitude, longitude, {unscale(model_prediction())} AS prediction
    FROM (SELECT station, {year_expr} AS yy, latitude, longitude FROM catalogue), model
)"""


def _country_forecast(year: int, countries: str = COUNTRIES) -> str:
    return with_ctes(CATALOGUE, countries, MODEL, _station_predictions(str(year))) + """
SELECT c.country, avg(p.prediction) AS avg_prcp
FROM preds p JOIN countries c ON substr(p.station, 1, 2) = c.code
GROUP BY c.country"""


COUNTRY_FORECAST_2020 = _country_forecast(2020)

STATION_FORECAST_2016 = (with_ctes(CATALOGUE, MODEL, _station_predictions("2016"))
                         + "SELECT station, prediction, latitude, longitude FROM preds")

MULTI_YEAR_COUNTRY_FORECAST = with_ctes(CATALOGUE, COUNTRIES, MODEL) + f""",
grid AS (SELECT station, CAST(y AS INTEGER) AS yy, latitude, longitude FROM catalogue, range(2025, 2031) r(y)),
preds AS (SELECT station, yy, {unscale(model_prediction())} AS prediction FROM grid, model)
SELECT c.country, p.yy, avg(p.prediction) AS avg_prcp
FROM preds p JOIN countries c ON substr(p.station, 1, 2) = c.code
GROUP BY c.country, p.yy"""

LEGACY_MODE_COUNTRY_FORECAST_2020 = with_ctes(CATALOGUE, FIRST_TOKEN_COUNTRIES, MODEL) + f""",
cb AS (SELECT min(latitude) AS a, max(latitude) AS b, min(longitude) AS c, max(longitude) AS d FROM catalogue),
preds AS (
    SELECT station,
           (model.weights[1] * {scaled('2020', 'model.year_min', 'model.year_max', 'model.scale')}
            + model.weights[2] * {scaled('latitude', 'cb.a', 'cb.b', 'model.scale')}
            + model.weights[3] * {scaled('longitude', 'cb.c', 'cb.d', 'model.scale')}
            + model.intercept) / model.scale * 8000 AS prediction
    FROM catalogue, model, cb
)
SELECT c.country, avg(p.prediction) AS avg_prcp
FROM preds p JOIN countries c ON substr(p.station, 1, 2) = c.code
GROUP BY c.country"""

FORECAST_2020_VS_HISTORY_2020 = with_ctes(
    PRCP_READINGS, STATION_YEAR_MEANS, CATALOGUE, COUNTRIES, HISTORY, MODEL, _station_predictions("2020")) + """,
fc AS (SELECT c.country, avg(p.prediction) AS forecast
       FROM preds p JOIN countries c ON substr(p.station, 1, 2) = c.code GROUP BY c.country)
SELECT fc.country, fc.forecast, h.avg_prcp AS observed, fc.forecast - h.avg_prcp AS change
FROM fc JOIN history h ON h.country = fc.country AND h.yy = 2020
WHERE h.avg_prcp IS NOT NULL"""

_TRAINABLE_CTES = (PRCP_READINGS, STATION_YEAR_MEANS, CATALOGUE, FEATURES, TRAINABLE, MODEL)

SAVED_MODEL_PREDICTIONS = with_ctes(*_TRAINABLE_CTES) + f"""
SELECT station, yy, avg_prcp, {model_prediction()} AS prediction_scaled,
       {unscale(model_prediction())} AS prediction
FROM trainable, model"""

SAVED_MODEL_ERRORS = with_ctes(*_TRAINABLE_CTES[:-1]) + f"""
SELECT model.model_id, count(*) AS n_rows,
       avg(({scaled('avg_prcp', 'model.label_min', 'model.label_max', 'model.scale')} - {model_prediction()}) ^ 2) AS mse
FROM trainable, saved_models model
GROUP BY model.model_id"""

RESIDUALS_BY_COUNTRY = with_ctes(*_TRAINABLE_CTES, COUNTRIES) + f""",
r AS (SELECT station, avg_prcp - {unscale(model_prediction())} AS residual FROM trainable, model)
SELECT c.country, count(*) AS n_rows, avg(r.residual) AS mean_residual, avg(abs(r.residual)) AS mean_abs_residual
FROM r JOIN countries c ON substr(r.station, 1, 2) = c.code
GROUP BY c.country"""

EXTRAPOLATED_STATIONS = with_ctes(CATALOGUE, MODEL) + """
SELECT station, latitude, longitude,
       latitude < model.lat_min OR latitude > model.lat_max AS lat_outside,
       longitude < model.lon_min OR longitude > model.lon_max AS lon_outside
FROM catalogue, model
WHERE latitude < model.lat_min OR latitude > model.lat_max
   OR longitude < model.lon_min OR longitude > model.lon_max"""

def _trained_country_forecast(fit_ctes: list[str], recursive: bool) -> str:
    head = "WITH RECURSIVE " if recursive else "WITH "
    return head + ",\n".join([*fit_ctes, COUNTRIES]) + f""",
preds AS (
    SELECT c.station,
           (fit.w1 * {scaled('2020', 'b.year_min', 'b.year_max', '3.0')}
            + fit.w2 * {scaled('c.latitude', 'b.lat_min', 'b.lat_max', '3.0')}
            + fit.w3 * {scaled('c.longitude', 'b.lon_min', 'b.lon_max', '3.0')}
            + fit.w4) / 3.0 * (b.label_max - b.label_min) + b.label_min AS prediction
    FROM catalogue c, fit, b
)
SELECT co.country, avg(p.prediction) AS avg_prcp
FROM preds p JOIN countries co ON substr(p.station, 1, 2) = co.code
GROUP BY co.country"""


TRAINED_COUNTRY_FORECAST_2020 = _trained_country_forecast(final_fit_ctes(), recursive=True)

EXACT_MODEL_COUNTRY_FORECAST_2020 = _trained_country_forecast(exact_fit_ctes(), recursive=False)

"""Forecast jobs: score the catalogue for a target year and roll predictions up by country."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvia.operators import features as feat, model as mdl
from pluvia.operators.joins import join_coordinates, join_countries
from pluvia.plans import history as hist
from pluvia.plans.tables import (
    COMPARISON_HISTORY_YEAR,
    COUNTRY_FORECAST_YEAR,
    MULTI_YEAR_FORECAST_YEARS,
    STATION_FORECAST_YEAR,
    Tables,
)
from pluvia.plans.training import build_features_job, feature_rows, train_and_evaluate_job
from pluvia.session import run_dir
from pluvia.sources.files import COUNTRY_VALUE_CSV, read_csv, write_single_csv

# Unscaling range of the country forecast in the layout of older exports.
LEGACY_LABEL_BOUNDS = (0.0, 8000.0)


def forecast_grid(stations: DataFrame, year: int) -> DataFrame:
    """Every catalogue row, with or without readings, paired with the target year."""
    return stations.select("station", F.lit(int(year)).alias("yy"), "latitude", "longitude")


def station_forecast(stations: DataFrame, model: mdl.LinearModel, year: int,
                     bounds: feat.Bounds | None = None) -> DataFrame:
    """Prediction in input units for every catalogue row in ``year``, with its coordinates."""
    return (mdl.predict(forecast_grid(stations, year), model, bounds)
            .select("station", "prediction", "latitude", "longitude"))


def country_forecast(stations: DataFrame, countries: DataFrame, model: mdl.LinearModel, year: int,
                     bounds: feat.Bounds | None = None) -> DataFrame:
    """Unweighted mean of the station predictions per country name.

    A station listed twice counts twice; a code listed under two names feeds both.
    """
    preds = station_forecast(stations, model, year, bounds).select("station", "prediction")
    return (join_countries(preds, countries)
            .groupBy("country").agg(F.avg("prediction").alias("avg_prcp")))


def write_country_forecast(forecast: DataFrame, output: str, year: int, mode: str = "errorifexists") -> str:
    """One quoted headerless ``country,avg_prcp`` CSV file under ``<output>/prediction/<year>``."""
    path = f"{output}/prediction/{int(year)}"
    write_single_csv(forecast.select("country", "avg_prcp"), path, mode)
    return path


def write_station_forecast(forecast: DataFrame, output: str, year: int, mode: str = "errorifexists") -> str:
    """One headerless ``prediction,latitude,longitude`` CSV file in ``<output>/<year>``."""
    path = f"{output}/{int(year)}"
    write_single_csv(forecast.select("prediction", "latitude", "longitude"), path, mode)
    return path


def read_country_forecast(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, COUNTRY_VALUE_CSV)


def catalogue_bounds(stations: DataFrame, model: mdl.LinearModel) -> feat.Bounds:
    """The model's bounds with latitude and longitude taken over the whole catalogue."""
    r = stations.agg(F.min("latitude").alias("a"), F.max("latitude").alias("b"),
                     F.min("longitude").alias("c"), F.max("longitude").alias("d")).first()
    b = model.bounds
    return feat.Bounds(b.label_min, b.label_max, b.year_min, b.year_max,
                       float(r["a"]), float(r["b"]), float(r["c"]), float(r["d"]))


def forecast_by_country_job(spark: SparkSession, obs: DataFrame, station_lines: DataFrame,
                            countries: DataFrame, year: int, output: str,
                            mode: str = "errorifexists", preset: str = "final") -> DataFrame:
    """Main entry point: features, training, evaluation and the country forecast for ``year``.

    Writes the station copies and the feature table (``<output>/features``), saves the
    fitted model with its bounds (``<output>/model``), logs the test error and writes the
    forecast under ``<output>/prediction/<year>``. Returns the forecast file read back.
    ``mode`` applies to every folder written, so a rerun refuses or replaces as asked.
    """
    return _train_and_forecast(spark, obs, station_lines, countries, year, output, mode, preset)[0]


def _train_and_forecast(spark: SparkSession, obs: DataFrame, station_lines: DataFrame, countries: DataFrame, year: int,
                        output: str, mode: str = "errorifexists", preset: str = "final") -> tuple[DataFrame, mdl.FitResult]:
    build_features_job(spark, obs, station_lines, output, mode)
    fit = train_and_evaluate_job(spark, f"{output}/features", f"{output}/model", mode, preset)
    stations = spark.read.parquet(f"{output}/stations/stations")
    path = write_country_forecast(country_forecast(stations, countries, fit.model, year),
                                  output, year, mode)
    return read_country_forecast(spark, path), fit


def forecast_interval_by_country(spark: SparkSession, tables_dir: str, year: int = COUNTRY_FORECAST_YEAR) -> DataFrame:
    """The trained country forecast with the model's typical error on held-out station-years.

    ``spread`` is the root of the mean squared residual of the test split, in input units;
    it and the interval are null when nothing was held out.
    """
    t = Tables(spark, tables_dir)
    forecast, fit = _train_and_forecast(spark, t.observations(), t.station_lines(), t.countries(), year,
                                        run_dir(spark, "forecast_interval_by_country"))
    b, spread = fit.model.bounds, None
    if fit.test_mse is not None and not math.isnan(fit.test_mse):
        spread = math.sqrt(fit.test_mse) / fit.model.scale * (b.label_max - b.label_min)
    error = F.lit(spread).cast("double")
    return forecast.select("country", "avg_prcp", error.alias("spread"), (F.col("avg_prcp") - error).alias("low"),
                           (F.col("avg_prcp") + error).alias("high"))


def forecast_by_country(spark: SparkSession, tables_dir: str, year: int = COUNTRY_FORECAST_YEAR) -> DataFrame:
    """Train the final preset from the raw tables and forecast mean precipitation per country."""
    t = Tables(spark, tables_dir)
    return forecast_by_country_job(spark, t.observations(), t.station_lines(), t.countries(), year,
                                   run_dir(spark, "forecast_by_country"))


def forecast_by_country_saved_model(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                                    year: int = COUNTRY_FORECAST_YEAR) -> DataFrame:
    """Country forecast from a saved model (lowest id by default), without retraining."""
    t = Tables(spark, tables_dir)
    model = mdl.select_model(t.saved_models(), model_id)
    out = run_dir(spark, "forecast_by_country_saved_model")
    path = write_country_forecast(country_forecast(t.stations(), t.countries(), model, year), out, year)
    return read_country_forecast(spark, path)


def forecast_by_country_legacy_mode(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                                       year: int = COUNTRY_FORECAST_YEAR) -> DataFrame:
    """Country forecast reproducing older exports: catalogue-wide coordinate bounds, a fixed
    ``0..8000`` unscaling range and first-word country names."""
    t = Tables(spark, tables_dir)
    model = mdl.select_model(t.saved_models(), model_id)
    stations = t.stations()
    b = catalogue_bounds(stations, model)
    b = feat.Bounds(LEGACY_LABEL_BOUNDS[0], LEGACY_LABEL_BOUNDS[1], b.year_min, b.year_max,
                    b.lat_min, b.lat_max, b.lon_min, b.lon_max)
    return country_forecast(stations, t.countries(names="first_token"), model, year, b)


def forecast_by_station(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                        year: int = STATION_FORECAST_YEAR) -> DataFrame:
    """Prediction for every catalogue row in the target year from a saved model.

    Also writes one headerless ``prediction,latitude,longitude`` CSV file named by the year.
    """
    t = Tables(spark, tables_dir)
    model = mdl.select_model(t.saved_models(), model_id)
    out = run_dir(spark, "forecast_by_station")
    stations = t.stations()
    write_station_forecast(station_forecast(stations, model, year), out, year)
    return station_forecast(stations, model, year)


def multi_year_forecast_job(spark: SparkSession, stations: DataFrame, countries: DataFrame, model: mdl.LinearModel,
                            years, output: str, mode: str = "errorifexists") -> DataFrame:
    """Country forecasts for several years from one model, without retraining per year.

    The catalogue rows are expanded by the (deduplicated) year list with ``explode``, so
    every year is scored in one scan; the result is stored once as Parquet
    (``<output>/forecast``) and each year is then written as one CSV file under
    ``<output>/prediction/<year>`` from that table. Returns the stored table.
    """
    ys = sorted({int(y) for y in years})
    grid = stations.select("station", F.explode(F.array(*[F.lit(y) for y in ys])).alias("yy"),
                           "latitude", "longitude")
    preds = mdl.predict(grid, model).select("station", "yy", "prediction")
    result = (join_countries(preds, countries)
              .groupBy("country", "yy").agg(F.avg("prediction").alias("avg_prcp")))
    result.write.mode(mode).parquet(f"{output}/forecast")
    stored = spark.read.parquet(f"{output}/forecast")
    for y in ys:
        write_country_forecast(stored.where(F.col("yy") == F.lit(y)), output, y, mode)
    return stored.select("country", F.col("yy").cast("int").alias("yy"), "avg_prcp")


def multi_year_country_forecast(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                                years=MULTI_YEAR_FORECAST_YEARS) -> DataFrame:
    """Country forecasts for several target years from one saved model (lowest id by default)."""
    t = Tables(spark, tables_dir)
    model = mdl.select_model(t.saved_models(), model_id)
    return multi_year_forecast_job(spark, t.stations(), t.countries(), model, years,
                                   run_dir(spark, "multi_year_country_forecast"))


def forecast_vs_history(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                        year: int = COUNTRY_FORECAST_YEAR,
                        history_year: int = COMPARISON_HISTORY_YEAR) -> DataFrame:
    """Each country's forecast for ``year`` against its observed mean in ``history_year``."""
    t = Tables(spark, tables_dir)
    model = mdl.select_model(t.saved_models(), model_id)
    countries = t.countries()
    forecast = country_forecast(t.stations(), countries, model, year).withColumnRenamed("avg_prcp", "forecast")
    obs = t.observations().where(hist.dates_in_years("date", [history_year]))
    observed = (hist.country_history(obs, countries)
                .where(F.col("avg_prcp").isNotNull())
                .select("country", F.col("avg_prcp").alias("observed")))
    return (forecast.join(observed, "country")
            .select("country", "forecast", "observed", (F.col("forecast") - F.col("observed")).alias("change")))


def country_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A saved-model country forecast written as one quoted CSV file and read back."""
    return forecast_by_country_saved_model(spark, tables_dir)


def _trainable(t: Tables) -> DataFrame:
    return feat.trainable_rows(feature_rows(t.observations(), t.stations()))


def predict_saved_model(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Every trainable feature row scored with a saved model, scaled and in input units."""
    t = Tables(spark, tables_dir)
    model = mdl.select_model(t.saved_models(), model_id)
    return (mdl.predict(_trainable(t), model)
            .select("station", "yy", "avg_prcp", "prediction_scaled", "prediction"))


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of every saved model on all trainable rows, in scaled label units."""
    t = Tables(spark, tables_dir)
    return mdl.evaluate_models(_trainable(t), t.saved_models())


def residuals_by_country(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Mean and mean absolute error of a saved model per country on historical station-years."""
    t = Tables(spark, tables_dir)
    model = mdl.select_model(t.saved_models(), model_id)
    res = (mdl.predict(_trainable(t), model)
           .select("station", (F.col("avg_prcp") - F.col("prediction")).alias("residual")))
    return (join_countries(res, t.countries())
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("residual").alias("mean_residual"),
                 F.avg(F.abs("residual")).alias("mean_abs_residual")))


def extrapolated_stations(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Catalogue rows outside a saved model's coordinate bounds, where it extrapolates."""
    t = Tables(spark, tables_dir)
    b = mdl.select_model(t.saved_models(), model_id).bounds
    lat_out = (F.col("latitude") < b.lat_min) | (F.col("latitude") > b.lat_max)
    lon_out = (F.col("longitude") < b.lon_min) | (F.col("longitude") > b.lon_max)
    return (t.stations().select("station", "latitude", "longitude",
                                lat_out.alias("lat_outside"), lon_out.alias("lon_outside"))
            .where(F.col("lat_outside") | F.col("lon_outside")))


def forecast_by_country_exact(spark: SparkSession, tables_dir: str, year: int = COUNTRY_FORECAST_YEAR) -> DataFrame:
    """Country forecast from the exact least-squares fit on the final preset's scaling and split.

    Same pipeline as :func:`forecast_by_country` (features, fit, saved model, CSV under
    ``prediction/<year>``), with the model that actually minimises the training error.
    """
    t = Tables(spark, tables_dir)
    return forecast_by_country_job(spark, t.observations(), t.station_lines(), t.countries(), year,
                                   run_dir(spark, "forecast_by_country_exact"), preset="exact")


def _fits_by_year(rows: DataFrame, years: DataFrame) -> list[tuple]:
    """For each of ``years``, the rows before it and the least-squares weights fitted to them: constant, year, latitude, longitude.

    One row of sums per year comes to the Spark driver. Years without a unique fit are left out.
    """
    x = [F.lit(1.0), (F.col("yy") - 2000) / 100, F.col("latitude") / 90, F.col("longitude") / 180]
    pairs = [(i, j) for i in range(4) for j in range(i + 1)]
    sums = rows.groupBy("yy").agg(*(F.sum(x[i] * x[j]) for i, j in pairs), *(F.sum(c * F.col("avg_prcp")) for c in x))
    sums = years.join(sums, "yy", "left")
    squares, products, fits = np.zeros((4, 4)), np.zeros(4), []
    for yy, *found in sorted(sums.collect()):
        if np.linalg.matrix_rank(squares, tol=1e-11 * max(1.0, squares.max()), hermitian=True) == 4:
            w = np.linalg.solve(squares, products) / (1, 100, 90, 180)
            fits.append((yy, round(squares[0, 0]), float(w[0] - 2000 * w[1]), *w[1:].tolist()))
        if found[0] is None:  # only stations without coordinates reported
            continue
        for (i, j), value in zip(pairs, found):
            squares[i, j] += value
            squares[j, i] = squares[i, j]
        products += found[len(pairs):]
    return fits


def backtest(means: DataFrame, stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Errors of country forecasts made from earlier years only, against those of the long-run mean.

    Forecasts are linear, so a country's mean forecast is the forecast for its mean coordinates.
    """
    fits = means.sparkSession.createDataFrame(
        _fits_by_year(join_coordinates(means, stations), means.select("yy").distinct()), "yy int, n_train bigint, w double, w_year double, w_lat double, w_lon double")
    centres = join_countries(stations, countries).groupBy("country").agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    earlier = Window.partitionBy("country").orderBy("yy").rowsBetween(Window.unboundedPreceding, -1)
    observed = hist.country_year_means(means, countries).withColumn("naive", F.avg("avg_prcp").over(earlier)).where("naive IS NOT NULL")
    forecast = F.expr("w + w_year * yy + w_lat * lat + w_lon * lon")
    return (observed.join(centres, "country").join(fits, "yy").groupBy("yy", "n_train")
            .agg(F.count(F.lit(1)).alias("n_countries"), F.median(F.abs(forecast - F.col("avg_prcp"))).alias("median_error"),
                 F.median(F.abs(F.col("naive") - F.col("avg_prcp"))).alias("median_naive_error")))


def backtest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good the forecast of each past year would have been."""
    t = Tables(spark, tables_dir)
    means = hist.known_means(t.observations())
    return backtest(means, t.stations(), t.countries())

"""Feature ETL and training jobs: features, bounds, scaling, split, fits and the model store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia import schemas
from pluvia.operators import climate, features as feat, model as mdl
from pluvia.operators.joins import join_coordinates
from pluvia.plans.catalogue import prepare_stations_job
from pluvia.plans.history import station_year_means
from pluvia.plans.tables import Tables
from pluvia.session import run_dir
from pluvia.sources.files import read_features, write_table
from pluvia.sources.models import load_models, save_models

log = logging.getLogger(__name__)


def feature_rows(obs: DataFrame, stations: DataFrame, rounded: bool = False, min_days: int | None = None) -> DataFrame:
    """Station-year PRCP means joined to catalogue coordinates.

    The readings are filtered and aggregated before the join, so only station-year
    rows meet the catalogue. ``min_days`` leaves out years with usable readings on fewer days.
    """
    means = station_year_means(obs, min_days)
    if rounded:
        means = climate.rounded_means(means)
    return join_coordinates(means, stations)


def build_features_job(spark: SparkSession, obs: DataFrame, station_lines: DataFrame, output: str,
                       mode: str = "errorifexists", rounded: bool = False, min_days: int | None = None) -> DataFrame:
    """Feature ETL: parse the catalogue once (Parquet and station text copies), aggregate the
    readings, join, and write the feature table to ``<output>/features``. Returns the table
    read back, which also cuts the lineage for the jobs that train on it."""
    prepared = prepare_stations_job(spark, station_lines, f"{output}/stations", mode, report=False)
    stations = spark.read.parquet(prepared.parquet_path)
    path = f"{output}/features"
    write_table(feature_rows(obs, stations, rounded, min_days), path, mode)
    return read_features(spark, path)


def _features(spark: SparkSession, tables_dir: str, job: str, rounded: bool = False, min_days: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return build_features_job(spark, t.observations(), t.station_lines(), run_dir(spark, job), rounded=rounded,
                              min_days=min_days)


def fit_frame(spark: SparkSession, fit: mdl.FitResult) -> DataFrame:
    m = fit.model
    return spark.createDataFrame(
        [(list(m.weights), m.intercept, m.iterations, m.converged, fit.test_mse)],
        "weights array<double>, intercept double, iterations int, converged boolean, test_mse double")


def train_and_evaluate_job(spark: SparkSession, features_path: str, model_path: str,
                           mode: str = "errorifexists", preset: str = "final") -> mdl.FitResult:
    """Training entry point: read the feature table, fit, evaluate and save the model.

    The model store receives weights, intercept and all eight scaling bounds together, so
    scoring never recomputes bounds; the test error and split sizes are reported in
    ``<model_path>_evaluation``. Fails on an empty training split or non-finite weights.
    """
    fit = mdl.fit_model(read_features(spark, features_path), preset)
    log.info("preset %s: test mean squared error %.6g on %d rows (trained on %d)",
             preset, fit.test_mse, fit.n_test, fit.n_train)
    save_models(mdl.models_frame(spark, [fit.model]), model_path, mode)
    evaluation_frame(spark, fit).write.mode(mode).parquet(f"{model_path}_evaluation")
    return fit


def evaluation_frame(spark: SparkSession, fit: mdl.FitResult) -> DataFrame:
    """One row reporting a fit: model id, preset, split sizes and test error (scaled units)."""
    m = fit.model
    return spark.createDataFrame(
        [(m.model_id, m.preset, fit.n_train, fit.n_test, fit.test_mse, m.iterations, m.converged)],
        "model_id bigint, preset string, n_train bigint, n_test bigint, test_mse double, "
        "iterations int, converged boolean")


def build_features(spark: SparkSession, tables_dir: str, min_days: int | None = None) -> DataFrame:
    """Feature table: station-year mean precipitation with station coordinates."""
    return _features(spark, tables_dir, "build_features", min_days=min_days)


def build_features_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table whose station-year mean is rounded to a whole number."""
    return _features(spark, tables_dir, "build_features_rounded", rounded=True)


def features_parquet_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows stored as Parquet in the current and the legacy layout, read back.

    The legacy copy (``yy`` bigint, ``longitude`` text) is made from the current one as read
    back, and its rows are returned, so they have passed through both.
    """
    t = Tables(spark, tables_dir)
    out = run_dir(spark, "features_parquet_round_trip")
    rows = feature_rows(t.observations(), t.stations())
    write_table(rows, f"{out}/current", mode="errorifexists")
    current = read_features(spark, f"{out}/current")
    legacy = current.select("avg_prcp", "station", F.col("yy").cast("bigint").alias("yy"), "latitude",
                            F.col("longitude").cast("string").alias("longitude"))
    write_table(legacy, f"{out}/legacy", mode="errorifexists")
    return read_features(spark, f"{out}/legacy")


def feature_bounds(spark: SparkSession, tables_dir: str, preset: str = "final") -> DataFrame:
    """Scaling bounds of the trainable feature rows, with the preset's fixed years."""
    p = feat.preset(preset)
    t = Tables(spark, tables_dir)
    rows = feat.trainable_rows(feature_rows(t.observations(), t.stations()))
    return feat.bounds_frame(rows, p.year_min, p.year_max)


def min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trainable feature rows scaled to the final preset's ``0..3`` range."""
    p = feat.PRESETS["final"]
    rows = feat.trainable_rows(_features(spark, tables_dir, "min_max_scale"))
    scaled = feat.scale_features(rows, feat.feature_bounds(rows, p), p.scale)
    return scaled.select("station", "yy", "label", "year_s", "lat_s", "lon_s")


def train_test_split(spark: SparkSession, tables_dir: str, train_fraction: float = 0.8) -> DataFrame:
    """Stable hash split of the trainable feature rows."""
    t = Tables(spark, tables_dir)
    rows = feat.trainable_rows(feature_rows(t.observations(), t.stations()))
    return feat.with_split(rows, train_fraction).select("station", "yy", "h", "is_train")


def _fit(spark: SparkSession, tables_dir: str, preset: str, split: str = "hash") -> mdl.FitResult:
    return mdl.fit_model(_features(spark, tables_dir, f"fit_{preset}_{split}"), preset, split)


def fit_linear_model_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final preset: full-batch descent with L2 penalty 10 and intercept, and its test error."""
    return fit_frame(spark, _fit(spark, tables_dir, "final"))


def fit_linear_model_prototype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prototype preset: unpenalised descent without intercept on ``0..1`` scaled features."""
    return fit_frame(spark, _fit(spark, tables_dir, "prototype"))


def fit_least_squares_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact least squares on the final preset's scaling and split."""
    fit = _fit(spark, tables_dir, "exact")
    return spark.createDataFrame([(list(fit.model.weights), fit.model.intercept, fit.test_mse)],
                                 "weights array<double>, intercept double, test_mse double")


def fit_linear_model_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final preset with a seeded random 80/20 split instead of the key hash."""
    return fit_frame(spark, _fit(spark, tables_dir, "final", split="random"))


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the feature table, train the final preset, save it and return the saved model."""
    out = run_dir(spark, "train_and_evaluate")
    t = Tables(spark, tables_dir)
    build_features_job(spark, t.observations(), t.station_lines(), out)
    train_and_evaluate_job(spark, f"{out}/features", f"{out}/model")
    evaluation = spark.read.parquet(f"{out}/model_evaluation").select("model_id", "test_mse")
    cols = [c for c in schemas.MODEL_COLUMNS if c not in ("model_id", "trained_at")]
    return load_models(spark, f"{out}/model").join(evaluation, "model_id").select(*cols, "test_mse")


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved models written to a new model store and loaded back."""
    path = run_dir(spark, "model_round_trip")
    save_models(Tables(spark, tables_dir).saved_models(), path)
    return load_models(spark, path)

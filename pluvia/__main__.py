"""Command line for the end-to-end pipelines: ``python -m pluvia <command> ...``.

Every command reads its inputs from explicit paths, writes into ``--output`` with the save
mode ``--mode`` (default: refuse an existing folder) and prints where it wrote. Readings
are Parquet (``--observations-format parquet``) or the headerless daily CSV export;
catalogue and country list are text files, or Parquet tables with a ``line`` column.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from pluvia.operators import model as mdl
from pluvia.plans import catalogue, forecast, history, training
from pluvia.session import build_session
from pluvia.sources.catalogue import read_countries, read_lines, read_stations
from pluvia.sources.models import load_models
from pluvia.sources.observations import read_observations


def _lines(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return read_lines(spark, path) if fmt == "text" else spark.read.parquet(path).select("line")


def _inputs(p: argparse.ArgumentParser, observations=False, stations=False, countries=False) -> None:
    if observations:
        p.add_argument("--observations", required=True)
        p.add_argument("--observations-format", choices=["parquet", "csv"], default="parquet")
    if stations:
        p.add_argument("--stations", required=True, help="station catalogue lines")
    if countries:
        p.add_argument("--countries", required=True, help="country list lines")
    if stations or countries:
        p.add_argument("--lines-format", choices=["text", "parquet"], default="text")


def parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="python -m pluvia", description=__doc__.splitlines()[0])
    ap.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    sub = ap.add_subparsers(dest="command", required=True)

    p = sub.add_parser("forecast-by-country", help="features, training and the country forecast for a year")
    _inputs(p, observations=True, stations=True, countries=True)
    p.add_argument("--year", type=int, required=True)
    p.add_argument("--preset", choices=["final", "prototype", "exact"], default="final")

    p = sub.add_parser("history-by-country", help="country-year means, one CSV file per year")
    _inputs(p, observations=True, countries=True)
    p.add_argument("--years", type=int, nargs="*", default=None, help="only these years")
    p.add_argument("--names", choices=["full", "first_token"], default="full")
    p.add_argument("--min-days", type=int, default=None, help="leave out station-years with usable readings on fewer days")

    p = sub.add_parser("build-features", help="station-year means with coordinates, as Parquet")
    _inputs(p, observations=True, stations=True)
    p.add_argument("--rounded", action="store_true", help="round the means to whole numbers")
    p.add_argument("--min-days", type=int, default=None, help="leave out station-years with usable readings on fewer days")

    p = sub.add_parser("prepare-stations", help="parse the catalogue into Parquet and station text")
    _inputs(p, stations=True)

    p = sub.add_parser("train-and-evaluate", help="fit a preset on a feature table and save the model")
    p.add_argument("--features", required=True)
    p.add_argument("--preset", choices=["final", "prototype", "exact"], default="final")

    p = sub.add_parser("forecast-by-station", help="predict every catalogue station for a year")
    _inputs(p, stations=True)
    p.add_argument("--models", required=True, help="model store written by train-and-evaluate")
    p.add_argument("--model-id", type=int, default=None, help="default: the lowest id in the store")
    p.add_argument("--year", type=int, required=True)

    p = sub.add_parser("forecast-by-country-saved-model", help="the country forecast for a year from a saved model")
    _inputs(p, stations=True, countries=True)
    p.add_argument("--models", required=True, help="model store written by train-and-evaluate")
    p.add_argument("--model-id", type=int, default=None, help="default: the lowest id in the store")
    p.add_argument("--year", type=int, required=True)

    for name, sp in sub.choices.items():
        sp.add_argument("--output", required=True)
        sp.add_argument("--mode", choices=["errorifexists", "overwrite"], default="errorifexists")
    return ap


def run(args: argparse.Namespace, spark: SparkSession) -> str:
    out, mode = args.output.rstrip("/"), args.mode
    if args.command == "forecast-by-country":
        obs = read_observations(spark, args.observations, args.observations_format)
        countries = read_countries(_lines(spark, args.countries, args.lines_format))
        df = forecast.forecast_by_country_job(spark, obs, _lines(spark, args.stations, args.lines_format),
                                              countries, args.year, out, mode, args.preset)
        return f"{df.count()} countries forecast for {args.year} in {out}/prediction/{args.year}"
    if args.command == "history-by-country":
        obs = read_observations(spark, args.observations, args.observations_format)
        countries = read_countries(_lines(spark, args.countries, args.lines_format), names=args.names)
        df = history.history_export_job(spark, obs, countries, out, mode, years=args.years,
                                        min_days=args.min_days)
        return f"{df.count()} country-years in {out}"
    if args.command == "build-features":
        obs = read_observations(spark, args.observations, args.observations_format)
        df = training.build_features_job(spark, obs, _lines(spark, args.stations, args.lines_format), out, mode,
                                         rounded=args.rounded, min_days=args.min_days)
        return f"{df.count()} feature rows in {out}/features"
    if args.command == "prepare-stations":
        r = catalogue.prepare_stations_job(spark, _lines(spark, args.stations, args.lines_format), out, mode)
        return f"{r.n_kept} stations kept, {r.n_malformed} malformed and {r.n_blank} blank lines dropped, in {out}"
    if args.command == "train-and-evaluate":
        fit = training.train_and_evaluate_job(spark, args.features, f"{out}/model", mode, args.preset)
        return (f"model {fit.model.model_id} ({fit.model.preset}) in {out}/model: "
                f"test mean squared error {fit.test_mse:.6g} on {fit.n_test} rows")
    if args.command == "forecast-by-station":
        model = mdl.select_model(load_models(spark, args.models), args.model_id)
        stations = read_stations(_lines(spark, args.stations, args.lines_format))
        path = forecast.write_station_forecast(forecast.station_forecast(stations, model, args.year), out,
                                               args.year, mode)
        return f"station forecast for {args.year} with model {model.model_id} in {path}"
    if args.command == "forecast-by-country-saved-model":
        model = mdl.select_model(load_models(spark, args.models), args.model_id)
        stations = read_stations(_lines(spark, args.stations, args.lines_format))
        countries = read_countries(_lines(spark, args.countries, args.lines_format))
        path = forecast.write_country_forecast(forecast.country_forecast(stations, countries, model, args.year), out,
                                               args.year, mode)
        return f"country forecast for {args.year} with model {model.model_id} in {path}"
    raise ValueError(args.command)


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(args.master)
    print(run(args, spark))
    return 0


if __name__ == "__main__":
    sys.exit(main())

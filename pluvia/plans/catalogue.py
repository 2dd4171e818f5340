"""Catalogue and country-list jobs: parsing, text round trips and coverage gaps."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.operators import climate, joins
from pluvia.plans.tables import Tables
from pluvia.session import run_dir
from pluvia.sources import catalogue as cat
from pluvia.sources.files import (
    read_country_text,
    read_station_text,
    write_country_text,
    write_station_text,
    write_table,
)

log = logging.getLogger(__name__)


@dataclass
class PreparedStations:
    parquet_path: str
    text_path: str
    n_lines: int | None
    n_blank: int | None
    n_malformed: int | None
    n_kept: int | None


def prepare_stations_job(spark: SparkSession, lines: DataFrame, output: str,
                         mode: str = "errorifexists", report: bool = True) -> PreparedStations:
    """Parse the catalogue and store it as Parquet and as three-space station text.

    The parsed rows are written to Parquet first and the text copy is taken from that
    table, so the lines are parsed once. With ``report`` the lines are also counted
    (total, blank, malformed and dropped, kept) into ``<output>/report``; malformed lines
    never fail the job.
    """
    parquet_path, text_path = f"{output}/stations", f"{output}/stationtextformat"
    write_table(cat.read_stations(lines), parquet_path, mode)
    stations = spark.read.parquet(parquet_path)
    write_station_text(stations, text_path, mode)
    if not report:
        return PreparedStations(parquet_path, text_path, None, None, None, None)
    report = cat.catalogue_report(lines)
    report.write.mode(mode).parquet(f"{output}/report")
    r = spark.read.parquet(f"{output}/report").first()
    if r["n_malformed"]:
        log.warning("catalogue: dropped %d malformed of %d lines", r["n_malformed"], r["n_lines"])
    return PreparedStations(parquet_path, text_path, r["n_lines"], r["n_blank"], r["n_malformed"], r["n_kept"])


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station id, latitude and longitude of every well-formed catalogue line; logs how many are not."""
    t = Tables(spark, tables_dir)
    r = cat.catalogue_report(t.station_lines()).first()
    log.info("catalogue: dropped %d malformed of %d lines", r["n_malformed"], r["n_lines"])
    return t.stations()


def read_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-letter code and full name of every country line that has both."""
    return Tables(spark, tables_dir).countries()


def catalogue_with_zero_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient catalogue parse where a missing coordinate becomes 0."""
    return cat.read_stations_zero_defaults(Tables(spark, tables_dir).station_lines())


def prepare_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue preparation: Parquet and station text copies; returns the Parquet rows."""
    prepared = prepare_stations_job(spark, Tables(spark, tables_dir).station_lines(), run_dir(spark, "prepare_stations"))
    return spark.read.parquet(prepared.parquet_path).select("station", "latitude", "longitude")


def station_text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows written as one station text file and read back."""
    path = run_dir(spark, "station_text_round_trip")
    write_station_text(Tables(spark, tables_dir).stations(), path)
    return read_station_text(spark, path)


def country_text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country rows written as one country text file and read back."""
    path = run_dir(spark, "country_text_round_trip")
    write_country_text(Tables(spark, tables_dir).countries(), path)
    return read_country_text(spark, path)


def station_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue row with the country its id prefix names."""
    t = Tables(spark, tables_dir)
    return joins.station_countries(t.stations(), t.countries())


def stations_without_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued stations whose id prefix is not a listed country code."""
    t = Tables(spark, tables_dir)
    return joins.stations_without_country(t.stations(), t.countries())


def compare_catalogues(current: DataFrame, following: DataFrame, obs: DataFrame) -> DataFrame:
    """Stations added, removed or moved between two catalogues, with the years each has readings for.

    A station may be listed at several places; it has moved if the set of them differs.
    """
    old, new = F.bool_or(F.col("version") == 0), F.bool_or(F.col("version") == 1)
    places = (current.withColumn("version", F.lit(0)).unionByName(following.withColumn("version", F.lit(1)))
              .groupBy("station", "latitude", "longitude").agg(old.alias("old"), new.alias("new")))
    change = F.when(~F.bool_or("old"), "added").when(~F.bool_or("new"), "removed").otherwise("moved")
    changed = (places.groupBy("station").agg(change.alias("change"), F.bool_or(F.col("old") != F.col("new")).alias("differs"))
               .where("differs").drop("differs"))
    years = (climate.select_element(obs).where(F.col("yy").isNotNull()).select("station", "yy").distinct()
             .groupBy("station").agg(F.count(F.lit(1)).alias("n_years")))
    return changed.join(years, "station", "left").select("station", "change", F.coalesce("n_years", F.lit(0)).cast("bigint").alias("n_years"))


def catalogue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next station catalogue changes, and how many feature years each change touches."""
    t = Tables(spark, tables_dir)
    return compare_catalogues(t.stations(), cat.read_stations(t.next_station_lines()), t.observations())

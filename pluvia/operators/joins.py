"""Joins of measurements with the catalogue and the country list, and their gap reports.

Spark chooses how to join: it broadcasts a dimension that is smaller than its own limit and
shuffles both sides on the key otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.functions import country_code


def join_coordinates(means: DataFrame, stations: DataFrame) -> DataFrame:
    """Feature rows: station-year means with their catalogue coordinates (inner join).

    A station listed k times gives k rows per year; stations missing from the catalogue
    and catalogued stations without means give none.
    """
    st = stations.select("station", "latitude", "longitude")
    return (means.join(st, "station")
            .select("avg_prcp", "station", "yy", "latitude", "longitude"))


def join_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Label rows keyed by ``station`` with every country whose code is the id's prefix.

    Unmatched rows are dropped; a code listed twice labels a row twice.
    """
    c = countries.select("code", "country")
    return df.join(c, country_code(df["station"]) == c["code"]).drop("code")


def station_countries(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Every catalogue row paired with each country row its id prefix matches."""
    c = countries.select("code", "country")
    return (stations.join(c, country_code(stations["station"]) == c["code"])
            .select("station", "latitude", "longitude", "code", "country"))


def stations_without_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct catalogue ids whose prefix is no country code, with their catalogue row count."""
    c = countries.select("code").distinct()
    with_code = stations.select("station", country_code("station").alias("code"))
    return (with_code.join(c, "code", "left_anti")
            .groupBy("station", "code").agg(F.count(F.lit(1)).alias("n_lines")))


def unmatched_stations(obs: DataFrame, stations: DataFrame, element: str = "PRCP") -> DataFrame:
    """Station ids in the feed that are absent from the catalogue, with their row counts.

    The feed is first reduced to one row per station (partial aggregates before the
    shuffle), so the anti join only sees station-sized inputs.
    """
    per_station = (obs.groupBy("station")
                   .agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count(F.when(F.col("element") == F.lit(element), 1)).alias("n_prcp")))
    ids = stations.select("station").distinct()
    return per_station.join(ids, "station", "left_anti")


def stations_never_reporting(obs: DataFrame, stations: DataFrame, element: str = "PRCP") -> DataFrame:
    """Catalogued ids with no reading of ``element``, with their catalogue and other-row counts."""
    lines = stations.groupBy("station").agg(F.count(F.lit(1)).alias("n_lines"))
    per_station = (obs.groupBy("station")
                   .agg(F.count(F.when(F.col("element") == F.lit(element), 1)).alias("n_elem"),
                        F.count(F.lit(1)).alias("n_all")))
    return (lines.join(per_station, "station", "left")
            .where(F.coalesce(F.col("n_elem"), F.lit(0)) == 0)
            .select("station", "n_lines", F.coalesce(F.col("n_all"), F.lit(0)).cast("bigint").alias("n_other")))


def locate_predictions(predictions: DataFrame, stations: DataFrame) -> DataFrame:
    """Add catalogue coordinates to per-station predictions, joined on the station id."""
    st = stations.select("station", "latitude", "longitude")
    return predictions.join(st, "station")

"""Rainfall by comparison with nearby stations: daily records of a dense network checked, completed
and summed up, and means estimated where nothing was measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.operators import network
from pluvia.operators.neighbours import SAME_KM, nearest, stations_nearby
from pluvia.plans.history import known_means
from pluvia.plans.tables import Tables
from pluvia.session import stored


def _compared(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """All daily values with what their neighbours say, and each station's neighbours."""
    t = Tables(spark, tables_dir)
    near = stored(stations_nearby(t.network_stations(), network.NEAR_KM), "network-neighbours")
    return network.compared_values(network.daily_values(t.network_readings()), near), near


def accepted_values(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Daily values that agree with those of nearby stations or cannot be compared, stored, and each station's neighbours."""
    compared, near = _compared(spark, tables_dir)
    return stored(compared.where("NOT suspect").select("station", "date", "value"), "network-accepted"), near


def suspect_daily_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rainfall far from what at least three stations within 50 km measured on the same day."""
    return _compared(spark, tables_dir)[0].where("suspect").drop("suspect")


def complete_daily_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rainfall without gaps: missing and suspect days are filled from nearby stations."""
    return network.completed_days(*accepted_values(spark, tables_dir))


def station_return_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rainfall to expect once in 10, 50 and 100 years, for stations with 20 covered years."""
    return network.return_levels(accepted_values(spark, tables_dir)[0])


def station_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years in which a station's record changed against its neighbours', as when its gauge was moved."""
    return network.station_breaks(*accepted_values(spark, tables_dir))


def rainfall_regimes(spark: SparkSession, tables_dir: str, regimes: int = network.REGIMES) -> DataFrame:
    """Stations grouped by how much rain falls in each month of the year."""
    accepted, _ = accepted_values(spark, tables_dir)
    return network.rainfall_regimes(stored(network.monthly_profiles(accepted), "network-profiles"), regimes)


def rain_estimates(stations: DataFrame, means: DataFrame, n: int = 5) -> DataFrame:
    """Mean rainfall of each catalogued place whose station has no mean, from the ``n`` nearest places that have one.

    Each counts by one over its squared distance; sources at the place itself count alone.
    """
    places = stations.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select("station", "latitude", "longitude").distinct()
    levels = means.groupBy("station").agg(F.avg("avg_prcp").alias("level"))
    sources = stored(places.join(levels, "station"), "rain-sources")
    unknown = stored(places.join(levels, "station", "left_anti"), "rain-unknown")
    place, km, level = ["station", "latitude", "longitude"], F.col("km"), F.col("other_level")
    here = km <= SAME_KM
    found = nearest(unknown, sources, n).groupBy(*place).agg(
        F.avg(F.when(here, level)).alias("here"), (F.sum(F.when(~here, level / km**2)) / F.sum(F.when(~here, 1 / km**2))).alias("around"),
        F.min(level).alias("least"), F.max(level).alias("most"), F.min("km").alias("nearest_km"))
    # Rounding must not carry a mean of equal levels past them.
    mean = F.least(F.greatest(F.coalesce("here", "around"), F.col("least")), F.col("most"))
    return unknown.join(found.select(*place, mean.alias("avg_prcp"), "nearest_km"), place, "left")


def station_rain_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rainfall at catalogued stations without usable measurements, from the nearest stations that have some."""
    t = Tables(spark, tables_dir)
    return rain_estimates(t.stations(), known_means(t.observations()))

"""Readings as they were known at any time: each version of a reading with the time it was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvia.functions import year_of
from pluvia.operators.climate import PRCP

READING = ["station", "date", "obstime"]


def reading_versions(obs: DataFrame, element: str = PRCP) -> DataFrame:
    """One row per version of a reading, valid from ``valid_from`` until before ``valid_to`` (null: still valid).

    Of versions loaded at the same time the greatest value counts.
    """
    versions = obs.where(F.col("element") == element).groupBy(*READING, F.col("loaded_at").alias("valid_from")).agg(F.max("value").alias("value"))
    later = Window.partitionBy(*READING).orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(later))


def _valid_at(time: Column) -> Column:
    return (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))


def readings_as_of(versions: DataFrame, time: str) -> DataFrame:
    """The readings as they were known at ``time``, a text such as ``2020-01-31 12:00:00``."""
    return versions.where(_valid_at(F.to_timestamp_ntz(F.lit(time)))).select(*READING, "value")


def revisions_since_training(versions: DataFrame, models: DataFrame) -> DataFrame:
    """Per model, the readings known when it was trained, those revised since, those added since, and
    the station-years that either touches.

    Every version is held against the training times of all models, which are few.
    """
    reading = Window.partitionBy(*READING)
    now = F.max(F.struct("valid_from", "value")).over(reading)["value"]
    compared = versions.withColumns({"now": now, "first": F.min("valid_from").over(reading)})
    time, known = F.col("trained_at"), _valid_at(F.col("trained_at"))
    added = (F.col("valid_from") == F.col("first")) & (F.col("first") > time)
    revised = known & ~F.col("value").eqNullSafe(F.col("now"))
    times = models.select("model_id", "trained_at")
    years = compared.join(times, known | added).groupBy("model_id", "station", year_of("date").alias("yy")).agg(
        F.count(F.when(known, 1)).alias("known"), F.count(F.when(revised, 1)).alias("revised"), F.count(F.when(added, 1)).alias("added"))
    sums = years.groupBy("model_id").agg(
        F.sum("known").alias("n_known"), F.sum("revised").alias("n_revised"), F.sum("added").alias("n_added"),
        F.count(F.when(F.col("revised") + F.col("added") > 0, 1)).alias("n_station_years"))
    return times.join(sums, "model_id", "left").fillna(0)

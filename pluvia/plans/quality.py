"""Data-quality and coverage jobs over the readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvia.operators import climate, joins, readings
from pluvia.plans.tables import Tables


def element_year_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value and row count per station, year and element, for every element in the feed."""
    return climate.element_year_means(Tables(spark, tables_dir).observations())


def station_month_prcp_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily precipitation and non-null count per station, year and month."""
    return climate.station_month_means(Tables(spark, tables_dir).observations())


def station_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with a precipitation value per station-year, with the first and last such day."""
    return climate.station_year_coverage(Tables(spark, tables_dir).observations())


def quality_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, missing-marker, failed-check, trace and repeated counts per station-year."""
    return climate.quality_flag_counts(Tables(spark, tables_dir).observations())


def station_year_mean_quality_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-year mean after dropping readings with a quality flag or the missing marker."""
    return climate.station_year_mean_quality_filtered(Tables(spark, tables_dir).observations())


def duplicate_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered more than once, with their distinct values and load times."""
    return readings.duplicate_readings(Tables(spark, tables_dir).observations())


def station_year_mean_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-year mean precipitation over the current version of every reading."""
    current = readings.current_readings(Tables(spark, tables_dir).observations())
    return climate.station_year_mean(climate.select_element(current), with_count=True)


def station_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-year mean against the station's long-run mean of yearly means."""
    obs = Tables(spark, tables_dir).observations()
    return climate.station_anomaly(climate.station_year_mean(climate.select_element(obs)))


def approx_daily_prcp_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily precipitation per station-year."""
    return climate.approx_daily_quantiles(Tables(spark, tables_dir).observations())


def unmatched_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations in the feed that the catalogue lacks, whose readings coordinate joins drop."""
    t = Tables(spark, tables_dir)
    return joins.unmatched_stations(t.observations(), t.stations())


def stations_never_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued stations without any precipitation reading."""
    t = Tables(spark, tables_dir)
    return joins.stations_never_reporting(t.observations(), t.stations())


# Distinct reading days a station-year needs for its mean to count as covered (about 80% of a year).
MIN_COVERED_DAYS = 300


def station_year_mean_covered(spark: SparkSession, tables_dir: str, min_days: int = MIN_COVERED_DAYS) -> DataFrame:
    """Station-year mean precipitation only where the year has enough distinct reading days."""
    return climate.station_year_mean_covered(Tables(spark, tables_dir).observations(), min_days)

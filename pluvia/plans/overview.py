"""Overviews of the feed: totals, rainfall profiles of countries, and how far readings were revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvia.operators import summaries, versions
from pluvia.plans.tables import Tables
from pluvia.session import stored

# Period of the country profiles: the climate normal.
PROFILE_YEARS = (1991, 2020)


def reading_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, missing values and stations by country code, element and year, with every subtotal."""
    return summaries.reading_totals(Tables(spark, tables_dir).observations())


def country_rain_profile(spark: SparkSession, tables_dir: str, first: int = PROFILE_YEARS[0], last: int = PROFILE_YEARS[1]) -> DataFrame:
    """Median, 90th percentile and maximum of daily rainfall per country, from stored summaries of station-years."""
    t = Tables(spark, tables_dir)
    kept = stored(summaries.rain_summaries(t.observations()), "rain-summaries")
    return summaries.country_profile(kept, t.countries(), first, last)


def model_data_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each saved model, how far its readings have since been revised or completed."""
    t = Tables(spark, tables_dir)
    return versions.revisions_since_training(stored(versions.reading_versions(t.observations()), "reading-versions"), t.saved_models())

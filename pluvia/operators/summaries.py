"""Overviews of the readings: totals at every level, and small summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.functions import country_code, year_of
from pluvia.operators.climate import MISSING_MARKER, PRCP
from pluvia.operators.joins import join_countries

#: Sizes of the sketches: counts of days are good to about 1%, ranks to about 0.4%.
DAYS_BITS, VALUES_K = 14, 800


def reading_totals(obs: DataFrame) -> DataFrame:
    """Readings, missing ones and stations by country code, element and year, with every subtotal.

    ``by_code``, ``by_element`` and ``by_year`` tell a column that was not grouped by from one
    that is null in the readings. Readings are counted per station first, so only those counts
    are multiplied by the eight ways of grouping.
    """
    missing = F.col("value").isNull() | (F.col("value") == MISSING_MARKER)
    counts = obs.groupBy("station", "element", year_of("date").alias("yy")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(missing, 1)).alias("missing"))

    def grouped_by(column: str) -> Column:
        return F.grouping(column) == 0

    return counts.withColumn("code", country_code()).cube("code", "element", "yy").agg(
        grouped_by("code").alias("by_code"), grouped_by("element").alias("by_element"), grouped_by("yy").alias("by_year"),
        F.sum("rows").alias("n_rows"), F.sum("missing").alias("n_missing"), F.count_distinct("station").alias("n_stations"))


def rain_summaries(obs: DataFrame) -> DataFrame:
    """One small row per station and year: how many values, the greatest, and sketches of the days and values."""
    rain = obs.where((F.col("element") == PRCP) & (F.col("value") >= 0) & F.col("date").isNotNull())
    return rain.groupBy("station", year_of("date").alias("yy")).agg(
        F.count(F.lit(1)).alias("n_values"), F.max("value").alias("max_value"),
        F.hll_sketch_agg("date", DAYS_BITS).alias("days"), F.kll_sketch_agg_bigint("value", VALUES_K).alias("values"))


def country_profile(summaries: DataFrame, countries: DataFrame, first: int, last: int) -> DataFrame:
    """Typical and heavy daily rainfall per country over some years, from the summaries alone."""
    period = join_countries(summaries.where(F.col("yy").between(first, last)), countries.select("code", "country").distinct())
    merged = period.groupBy("country").agg(
        F.sum("n_values").alias("n_values"), F.max("max_value").alias("max_value"),
        F.hll_union_agg("days").alias("days"), F.kll_merge_agg_bigint("values", VALUES_K).alias("values"))

    def quantile(q: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("values", F.lit(q)).cast("int")

    return merged.select("country", "n_values", "max_value", F.hll_sketch_estimate("days").alias("n_days"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))

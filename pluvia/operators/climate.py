"""Aggregations over the readings: station-year, station-month, element and quality profiles.

Every mean here is a built-in ``avg`` whose partial aggregate runs before the shuffle, so
a station that holds a large share of the feed reaches the exchange as one partial row
per task and key, not as its raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia import schemas
from pluvia.functions import month_of, year_of

PRCP = "PRCP"

# Value the feed uses for a missing measurement.
MISSING_MARKER = -9999

# Measurement flag of a trace amount.
TRACE_FLAG = "T"
# A day with less precipitation is dry: 1 mm, in the readings' tenths of a millimetre.
WET_DAY = 10


def select_element(obs: DataFrame, element: str = PRCP) -> DataFrame:
    """Readings of one element, compared exactly as written (case and spaces matter).

    Returns ``station, date, yy, prcp`` where ``prcp`` is the reading's value. The filter
    is a plain equality on a scan column, so it reaches the Parquet reader.
    """
    return (obs.where(F.col("element") == F.lit(element))
            .select("station", "date", year_of("date").alias("yy"), F.col("value").alias("prcp")))


def station_year_mean(readings: DataFrame, with_count: bool = False) -> DataFrame:
    """Mean of the daily readings per station and year; NULLs skipped, zeros counted.

    It is a mean of daily values, not a yearly total. A station-year whose readings are
    all NULL keeps a NULL mean. ``with_count`` adds ``n_values``, the non-null count.
    """
    aggs = [F.avg("prcp").alias("avg_prcp")]
    if with_count:
        aggs.append(F.count("prcp").alias("n_values"))
    return readings.groupBy("station", "yy").agg(*aggs)


def rounded_means(means: DataFrame) -> DataFrame:
    """Station-year means rounded to whole numbers, halves away from zero."""
    return means.select("station", "yy", F.round("avg_prcp", 0).alias("avg_prcp"))


def quality_filtered(readings_with_flags: DataFrame) -> DataFrame:
    """Drop readings that failed a quality check or carry the missing marker."""
    return readings_with_flags.where(
        F.col("qflag").isNull() & ~F.coalesce(F.col("value") == MISSING_MARKER, F.lit(False)))


def station_year_mean_quality_filtered(obs: DataFrame, element: str = PRCP) -> DataFrame:
    """Station-year mean and count after dropping flagged readings and missing markers."""
    kept = quality_filtered(obs.where(F.col("element") == F.lit(element)))
    return station_year_mean(
        kept.select("station", year_of("date").alias("yy"), F.col("value").alias("prcp")),
        with_count=True)


def element_year_means(obs: DataFrame) -> DataFrame:
    """Mean value and row count per station, year and element, for every element.

    Elements are grouped as written, so odd spellings form their own groups; rows with a
    NULL element are left out.
    """
    return (obs.where(F.col("element").isNotNull())
            .groupBy("station", year_of("date").alias("yy"), "element")
            .agg(F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("n_rows")))


def station_month_means(obs: DataFrame, element: str = PRCP) -> DataFrame:
    """Mean daily value and non-null count per station, year and month (no calendar check)."""
    return (obs.where((F.col("element") == F.lit(element)) & F.col("date").isNotNull())
            .groupBy("station", year_of("date").alias("yy"), month_of("date").alias("mm"))
            .agg(F.avg("value").alias("avg_prcp"), F.count("value").alias("n_values")))


def station_year_coverage(obs: DataFrame, element: str = PRCP) -> DataFrame:
    """Distinct days with a non-null reading, and the first and last such day, per station-year."""
    return (obs.where((F.col("element") == F.lit(element))
                      & F.col("date").isNotNull() & F.col("value").isNotNull())
            .groupBy("station", year_of("date").alias("yy"))
            .agg(F.count_distinct("date").alias("n_days"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def quality_flag_counts(obs: DataFrame, element: str = PRCP) -> DataFrame:
    """Data-quality profile per station-year of one element's readings.

    Counts rows, NULL values, missing markers, failed quality checks, trace amounts and
    repeated rows (rows minus distinct rows over all nine columns, NULLs equal). Identical
    rows are first collapsed with a count, so the second aggregation sees each distinct
    row once; both steps combine partial aggregates before their shuffle.
    """
    cols = schemas.OBSERVATION_COLUMNS
    distinct_rows = (obs.where(F.col("element") == F.lit(element))
                     .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")))
    copies = F.col("copies")

    def count_where(cond):
        return F.sum(F.when(cond, copies).otherwise(F.lit(0))).cast("bigint")

    return (distinct_rows
            .groupBy("station", year_of("date").alias("yy"))
            .agg(F.sum(copies).cast("bigint").alias("n_rows"),
                 count_where(F.col("value").isNull()).alias("n_null"),
                 count_where(F.col("value") == MISSING_MARKER).alias("n_missing_marker"),
                 count_where(F.col("qflag").isNotNull()).alias("n_qflag"),
                 count_where(F.col("mflag") == TRACE_FLAG).alias("n_trace"),
                 (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("n_repeated")))


def station_anomaly(means: DataFrame) -> DataFrame:
    """Departure of each station-year mean from the station's mean of yearly means.

    Station-years with a NULL mean or year are left out; each remaining year weighs the
    same. The window shuffles station-year rows, which are few per station.
    """
    kept = means.where(F.col("avg_prcp").isNotNull() & F.col("yy").isNotNull())
    w = Window.partitionBy("station")
    return (kept
            .withColumn("station_mean", F.avg("avg_prcp").over(w))
            .withColumn("n_years", F.count(F.lit(1)).over(w))
            .select("station", "yy", "avg_prcp", "station_mean",
                    (F.col("avg_prcp") - F.col("station_mean")).alias("anomaly"), "n_years"))


def approx_daily_quantiles(obs: DataFrame, element: str = PRCP, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the daily values per station-year.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error about
    ``1 / accuracy``), so a very busy station costs memory bounded by the sketch, not by
    its readings. Every returned value is one of the group's values.
    """
    return (obs.where((F.col("element") == F.lit(element)) & F.col("value").isNotNull())
            .groupBy("station", year_of("date").alias("yy"))
            .agg(F.count("value").alias("n_values"),
                 F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"))
            .select("station", "yy", "n_values",
                    F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


def valid_daily_precipitation(obs: DataFrame, element: str = PRCP, wet_from: int = WET_DAY) -> DataFrame:
    """One row per station and calendar day with at least one usable reading.

    Usable means non-null, not the missing marker and not failed by a quality check;
    impossible days such as 20110230 have no calendar date and are left out. ``wet`` is
    true when any reading of the day reaches ``wet_from``. Readings are reduced per day with
    partial aggregation, so an hourly station contributes one row per day.
    """
    day = F.to_date(F.try_to_timestamp(F.col("date").cast("string"), F.lit("yyyyMMdd")))
    usable = (quality_filtered(obs.where((F.col("element") == F.lit(element)) & F.col("value").isNotNull()))
              .select("station", day.alias("day"), "value")
              .where(F.col("day").isNotNull()))
    return (usable.groupBy("station", "day")
            .agg((F.max("value") >= wet_from).alias("wet"))
            .withColumn("yy", F.year("day")))


def consecutive_dry_days(daily: DataFrame) -> DataFrame:
    """Longest run of consecutive dry calendar days per station-year.

    A day without usable readings breaks a run, as a wet day does. The day number minus the
    count of dry days so far stays the same along a run and grows at each break, so it names
    the run. The window partitions hold at most one station-year of days.
    """
    so_far = F.count_if(~F.col("wet")).over(Window.partitionBy("station", "yy").orderBy("day"))
    runs = (daily.withColumn("run", F.datediff("day", F.lit("1970-01-01")) - so_far)
            .groupBy("station", "yy", "run")
            .agg(F.count(F.lit(1)).alias("days"), F.count_if(~F.col("wet")).alias("dry")))
    return runs.groupBy("station", "yy").agg(
        F.sum("days").alias("n_days"), F.sum("dry").alias("n_dry_days"), F.max("dry").alias("max_dry_spell"))


def station_year_mean_covered(obs: DataFrame, min_days: int, element: str = PRCP) -> DataFrame:
    """Station-year means restricted to years with at least ``min_days`` distinct reading days.

    Only usable readings count, for the days and for the mean: missing markers and readings
    that failed a quality check are left out. ``n_days`` counts distinct dates with a non-null
    value (as written, no calendar check).
    """
    readings = quality_filtered(obs.where(F.col("element") == F.lit(element)))
    return (readings.groupBy("station", year_of("date").alias("yy"))
            .agg(F.avg("value").alias("avg_prcp"), F.count("value").alias("n_values"),
                 F.count_distinct(F.when(F.col("value").isNotNull(), F.col("date"))).alias("n_days"))
            .where(F.col("n_days") >= F.lit(int(min_days))))

"""History jobs: station-year and country-year precipitation means and their exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvia.functions import year_of
from pluvia.operators import climate
from pluvia.operators.joins import join_countries
from pluvia.plans.tables import HISTORY_EXPORT_YEARS, Tables
from pluvia.session import run_dir
from pluvia.sources.files import COUNTRY_VALUE_CSV, read_csv_by_year, write_csv_by_year


def dates_in_years(date: str, years) -> F.Column:
    """``floor(date / 10000) IN years`` as ranges of ``date``, which Parquet can skip on."""
    ranges = [(F.col(date) >= y * 10000) & (F.col(date) < (y + 1) * 10000) for y in sorted({int(y) for y in years})]
    if not ranges:
        return F.lit(False)
    cond = ranges[0]
    for r in ranges[1:]:
        cond = cond | r
    return cond


def station_year_means(obs: DataFrame, min_days: int | None = None) -> DataFrame:
    """Station-year mean precipitation of a readings DataFrame.

    With ``min_days``, only of years with usable readings on so many days.
    """
    if min_days is not None:
        return climate.station_year_mean_covered(obs, min_days).select("station", "yy", "avg_prcp")
    return climate.station_year_mean(climate.select_element(obs))


def country_year_means(means: DataFrame, countries: DataFrame) -> DataFrame:
    """Unweighted mean of station-year means per country and year.

    Station means are aggregated first and only then joined, so readings are never
    pooled across stations; NULL station means are skipped and an all-NULL country-year
    stays NULL.
    """
    return (join_countries(means, countries)
            .groupBy("country", "yy").agg(F.avg("avg_prcp").alias("avg_prcp")))


def country_history(obs: DataFrame, countries: DataFrame, min_days: int | None = None) -> DataFrame:
    return country_year_means(station_year_means(obs, min_days), countries)


def export_history(history: DataFrame, output: str, mode: str = "errorifexists") -> None:
    """One quoted headerless ``country,avg_prcp`` CSV file per year, folder ``yy=<year>``."""
    write_csv_by_year(history.select("country", "avg_prcp", "yy"), output, mode)


def read_history_export(spark: SparkSession, output: str) -> DataFrame:
    return read_csv_by_year(spark, output, COUNTRY_VALUE_CSV).select("country", "yy", "avg_prcp")


def history_export_job(spark: SparkSession, obs: DataFrame, countries: DataFrame, output: str,
                       mode: str = "errorifexists", years=None, min_days: int | None = None) -> DataFrame:
    """History export of every year present, or of ``years`` only; returns the export read back.

    ``min_days`` leaves out station-years with usable readings on fewer days.

    The year filter is applied to the readings, ahead of the aggregation, so it reaches
    the scan and only the requested years are aggregated.
    """
    if years is not None:
        obs = obs.where(dates_in_years("date", years))
    export_history(country_history(obs, countries, min_days), output, mode)
    return read_history_export(spark, output)


def station_year_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily precipitation per station and year."""
    return station_year_means(Tables(spark, tables_dir).observations())


def history_by_country(spark: SparkSession, tables_dir: str, min_days: int | None = None) -> DataFrame:
    """Country-year history written as one CSV file per year, read back."""
    t = Tables(spark, tables_dir)
    return history_export_job(spark, t.observations(), t.countries(), run_dir(spark, "history_by_country"), min_days=min_days)


def history_by_country_first_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-year history with names cut to their first word, as older exports have them."""
    t = Tables(spark, tables_dir)
    return history_export_job(spark, t.observations(), t.countries(names="first_token"),
                              run_dir(spark, "history_by_country_first_token"))


def history_for_years(spark: SparkSession, tables_dir: str, years=HISTORY_EXPORT_YEARS) -> DataFrame:
    """Country-year history of the requested years only, one CSV file per year with data."""
    t = Tables(spark, tables_dir)
    return history_export_job(spark, t.observations(), t.countries(), run_dir(spark, "history_for_years"),
                              years=years)


def count_history_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct years in the country-year history."""
    t = Tables(spark, tables_dir)
    return (country_history(t.observations(), t.countries())
            .agg(F.count_distinct("yy").alias("n_years")))


def country_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with a precipitation reading, and with a non-null one, per country and year.

    Readings are reduced to one row per station-year before the join, so the distinct
    counts run over station-years, not raw readings.
    """
    t = Tables(spark, tables_dir)
    per_station = (climate.select_element(t.observations())
                   .groupBy("station", "yy").agg(F.count("prcp").alias("n_values")))
    return (join_countries(per_station, t.countries())
            .groupBy("country", "yy")
            .agg(F.count_distinct("station").alias("n_stations"),
                 F.count_distinct(F.when(F.col("n_values") > 0, F.col("station"))).alias("n_with_values")))


def approx_distinct_stations_per_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of reporting stations per country and year.

    Readings are first reduced to distinct station-years (partial aggregation, so a busy
    station collapses before the shuffle); the sketch is then merged across tasks, one
    small register array per country-year whatever the feed size; relative error about 1%.
    """
    t = Tables(spark, tables_dir)
    readings = climate.select_element(t.observations()).select("station", "yy").distinct()
    return (join_countries(readings, t.countries())
            .groupBy("country", "yy")
            .agg(F.approx_count_distinct("station", 0.01).cast("double").alias("n_stations")))


def country_precip_ranking(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` wettest countries of each year; ties share a rank and may exceed ``top`` rows."""
    t = Tables(spark, tables_dir)
    hist = country_history(t.observations(), t.countries()).where(F.col("avg_prcp").isNotNull())
    w = Window.partitionBy("yy").orderBy(F.col("avg_prcp").desc())
    return (hist.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("yy", "rank", "country", "avg_prcp"))


def country_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of each country's yearly mean over its history years.

    The mean of undated readings counts in ``n_years`` but has no place on the time line.
    """
    t = Tables(spark, tables_dir)
    hist = country_history(t.observations(), t.countries()).where(F.col("avg_prcp").isNotNull())
    return (hist.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_years"),
                 F.regr_slope(F.col("avg_prcp"), F.col("yy").cast("double")).alias("slope"),
                 F.min("yy").alias("first_year"), F.max("yy").alias("last_year")))


def history_by_country_quality_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-year history from station-year means that leave out readings with a
    quality flag or the missing marker, so failed checks and -9999 do not bias the means."""
    t = Tables(spark, tables_dir)
    means = climate.station_year_mean_quality_filtered(t.observations()).drop("n_values")
    return country_year_means(means, t.countries())


def country_year_element_means(spark: SparkSession, tables_dir: str, elements: tuple[str, ...] = ("TMAX", "TMIN")) -> DataFrame:
    """Unweighted mean of the station-year means of each element per country and year."""
    t = Tables(spark, tables_dir)
    means = (t.observations().where(F.col("element").isin(*elements))
             .groupBy("station", year_of("date").alias("yy"), "element").agg(F.avg("value").alias("mean")))
    return join_countries(means, t.countries()).groupBy("country", "yy", "element").agg(F.avg("mean").alias("avg_value"))


def known_means(obs: DataFrame) -> DataFrame:
    """Station-year means of usable readings, where both mean and year are known."""
    means = climate.station_year_mean_quality_filtered(obs).select("station", "yy", "avg_prcp")
    return means.where(F.col("avg_prcp").isNotNull() & F.col("yy").isNotNull())


def area_weighted_means(means: DataFrame, stations: DataFrame, cell: int = 5) -> DataFrame:
    """Mean of station-year means per year over the globe, each cell of ``cell`` degrees weighted by its area.

    Cells include their southern and western edges. Catalogue rows off the globe are left out.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    row = F.least(F.floor(lat / cell), F.lit(90 // cell - 1))
    first = F.row_number().over(Window.partitionBy("station").orderBy("latitude", "longitude")) == 1
    places = (stations.where(lat.between(-90, 90) & lon.between(-180, 180))
              .select("station", row.alias("row"), F.floor(F.when(lon == 180, -180).otherwise(lon) / cell).alias("column"),
                      first.cast("int").alias("first")))
    cells = (means.join(places, "station").groupBy("yy", "row", "column")
             .agg(F.avg("avg_prcp").alias("mean"), F.sum("first").alias("stations")))
    area = F.sin(F.radians((F.col("row") + 1) * cell)) - F.sin(F.radians(F.col("row") * cell))
    return cells.groupBy("yy").agg(F.count(F.lit(1)).alias("n_cells"), F.sum("stations").alias("n_stations"),
                                   (F.sum(F.col("mean") * area) / F.sum(area)).alias("avg_prcp"))


def world_year_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean precipitation of the observed land per year, so that dense networks do not dominate."""
    t = Tables(spark, tables_dir)
    return area_weighted_means(known_means(t.observations()), t.stations())

"""File sinks and their readers: Parquet tables, three-space text files and quoted CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field separator of the station and country text files.
TEXT_SEPARATOR = "   "


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Persist a table as Parquet. ``mode`` is Spark's save mode; the default refuses to
    replace an existing folder, so a rerun never silently overwrites earlier output."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table, accepting both layouts.

    Current tables store ``yy`` as int and ``longitude`` as double; older ones store
    ``yy`` as bigint and ``longitude`` as text. Both come back in the current layout.
    """
    df = spark.read.parquet(path)
    return df.select(
        F.col("avg_prcp").cast("double").alias("avg_prcp"),
        F.col("station").cast("string").alias("station"),
        F.col("yy").cast("int").alias("yy"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"))


def write_single_text(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as a single text file.

    The rows are gathered into one partition only for the write, after the upstream
    work has run in parallel. Meant for catalogue- or country-sized outputs.
    """
    lines.repartition(1).write.mode(mode).text(path)


def write_station_text(stations: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Station text file: id, latitude and longitude joined by three spaces, one trailing space."""
    line = F.concat(F.concat_ws(TEXT_SEPARATOR, F.col("station"),
                                F.col("latitude").cast("string"),
                                F.col("longitude").cast("string")), F.lit(" "))
    write_single_text(stations.select(line.alias("value")), path, mode)


def read_station_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a station text file back: split on two spaces, trim each field, cast."""
    parts = F.split(F.col("value"), "  ")
    fields = F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != "")
    return (spark.read.text(path)
            .select(fields.alias("f"))
            .where(F.size("f") >= 3)
            .select(F.get("f", 0).alias("station"),
                    F.get("f", 1).cast("double").alias("latitude"),
                    F.get("f", 2).cast("double").alias("longitude")))


def write_country_text(countries: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Country text file: code and name joined by three spaces."""
    line = F.concat_ws(TEXT_SEPARATOR, F.col("code"), F.col("country"))
    write_single_text(countries.select(line.alias("value")), path, mode)


def read_country_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a country text file back: split at the first run of two or more spaces, trim."""
    pattern = r"(?s)^(.*?) {2,}(.*)$"
    return (spark.read.text(path)
            .select(F.trim(F.regexp_extract("value", pattern, 1)).alias("code"),
                    F.trim(F.regexp_extract("value", pattern, 2)).alias("country"))
            .where(F.col("code") != ""))


def write_single_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One headerless CSV file; fields are quoted where needed, doubles at full precision."""
    (df.repartition(1).write.mode(mode)
     .option("header", "false").option("quoteAll", "false").option("escape", '"')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headerless CSV written by this package with its declared schema."""
    return (spark.read.schema(schema).option("header", "false").option("escape", '"')
            .option("multiLine", "true").csv(path))


def write_csv_by_year(df: DataFrame, path: str, mode: str = "errorifexists", year_col: str = "yy") -> None:
    """One headerless CSV file per year, in folders ``<year_col>=<year>``.

    Clustering by year first gives every year folder exactly one file while the years
    are still written in parallel.
    """
    (df.repartition(year_col).write.mode(mode).partitionBy(year_col)
     .option("header", "false").option("escape", '"').csv(path))


def read_csv_by_year(spark: SparkSession, path: str, schema: str, year_col: str = "yy") -> DataFrame:
    """Read a per-year CSV export back, the year coming from the folder names."""
    full = f"{schema}, {year_col} int"
    return (spark.read.schema(full).option("header", "false").option("escape", '"')
            .option("multiLine", "true").csv(path))


# Layout of the country exports: a name and a mean.
COUNTRY_VALUE_CSV = "country string, avg_prcp double"

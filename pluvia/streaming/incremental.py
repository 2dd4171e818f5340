"""Incremental maintenance of the current readings, the station-year means and the
feature table as batches of readings arrive in ``loaded_at`` order.

Every job takes one batch and a batch id. Readings and means are kept as one reduced delta per
batch and merged on reading, so a batch never rewrites what others stored. Applied ids are
recorded: a batch replayed after a stop is skipped, and one that was cut short replaces its own
delta. The merged table does not depend on where the batch boundaries fell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia import schemas
from pluvia.operators import climate
from pluvia.operators.joins import join_coordinates
from pluvia.operators.readings import current_readings
from pluvia.streaming.tables import (
    batch_applied,
    compact,
    partition_filter,
    partition_values,
    read_or_none,
    record_batch,
    store_batch,
    write_partitions,
)

SUMS_SCHEMA = "station string, prcp_sum bigint, n_values bigint, yy int, batch string"
CURRENT_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.OBSERVATIONS.fields) + ", batch string"
FEATURES_SCHEMA = "avg_prcp double, station string, latitude double, longitude double, yy int"
CATALOGUE_SCHEMA = "station string, latitude double, longitude double"


def batches_by_load_time(obs: DataFrame, boundaries) -> list[tuple[str, DataFrame]]:
    """Cut a feed into arrival batches at the given ``loaded_at`` boundaries.

    Boundaries are ``yyyy-MM-dd[ HH:mm:ss]`` texts read as timestamps without time zone.
    Batch ``i`` holds the rows with ``boundaries[i-1] <= loaded_at < boundaries[i]``; the
    first and last batches are open-ended, so every row falls in exactly one batch. Each
    batch is a filter on the scan, pushed down to Parquet.
    """
    bounds = [F.to_timestamp_ntz(F.lit(str(b))) for b in sorted(str(b) for b in boundaries)]
    out = []
    for i in range(len(bounds) + 1):
        cond = F.lit(True)
        if i > 0:
            cond = cond & (F.col("loaded_at") >= bounds[i - 1])
        if i < len(bounds):
            cond = cond & (F.col("loaded_at") < bounds[i])
        out.append((f"{i:04d}", obs.where(cond)))
    return out


# ---------------------------------------------------------------------------------------
# Station-year means

def refresh_station_year_means(spark: SparkSession, batch: DataFrame, table: str, batch_id: str) -> bool:
    """Add one batch of readings to the table of station-year sums.

    Returns False when the batch was applied before.
    """
    if batch_applied(spark, table, batch_id):
        return False
    sums = (climate.select_element(batch).groupBy("station", "yy")
            .agg(F.sum("prcp").cast("bigint").alias("prcp_sum"), F.count("prcp").alias("n_values")))
    store_batch(sums, table, batch_id)
    record_batch(spark, table, batch_id)
    return True


def _station_year_sums(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.schema(SUMS_SCHEMA).parquet(table).groupBy("station", "yy")
            .agg(F.sum("prcp_sum").cast("bigint").alias("prcp_sum"), F.sum("n_values").cast("bigint").alias("n_values")))


def read_station_year_means(spark: SparkSession, table: str) -> DataFrame:
    """The maintained means: ``station, yy, avg_prcp, n_values``."""
    return _station_year_sums(spark, table).select(
        "station", "yy", F.when(F.col("n_values") > 0, F.col("prcp_sum") / F.col("n_values")).alias("avg_prcp"), "n_values")


def compact_station_year_means(spark: SparkSession, table: str, into: str) -> None:
    """Merge the batches so far into the new table ``into``."""
    compact(spark, _station_year_sums(spark, table), table, into)


# ---------------------------------------------------------------------------------------
# Current readings

def upsert_observation_corrections(spark: SparkSession, batch: DataFrame, table: str, batch_id: str) -> bool:
    """Add one batch of readings, re-delivered and re-issued ones included.

    Per reading identity the latest ``loaded_at`` wins (then the greatest value), within the
    batch before it is stored and among batches on reading. Returns False for a replayed batch.
    """
    if batch_applied(spark, table, batch_id):
        return False
    store_batch(current_readings(batch), table, batch_id)
    record_batch(spark, table, batch_id)
    return True


def read_current_readings(spark: SparkSession, table: str) -> DataFrame:
    """The current version of every reading. A filter on station, date, element or obstime reaches the files."""
    return current_readings(spark.read.schema(CURRENT_SCHEMA).parquet(table))


def compact_current_readings(spark: SparkSession, table: str, into: str) -> None:
    """Merge the batches so far into the new table ``into``, ordered by date so that readers can skip files."""
    merged = read_current_readings(spark, table).repartitionByRange("date", "station").sortWithinPartitions("date", "station")
    compact(spark, merged, table, into)


# ---------------------------------------------------------------------------------------
# Feature table

def _catalogue_signature(stations: DataFrame) -> DataFrame:
    """Per station: listing count and an order-free hash of its coordinates.

    Two catalogues list a station identically exactly when the signatures agree (up to
    a 64-bit hash collision), without gathering a station's listings into one row.
    """
    return (stations.groupBy("station")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64("latitude", "longitude").cast("decimal(38,0)")).alias("sig")))


def changed_stations(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Station ids whose catalogue listings differ between two catalogue versions."""
    new_sig = _catalogue_signature(new)
    if old is None:
        return new_sig.select("station")
    old_sig = _catalogue_signature(old)
    j = old_sig.alias("o").join(new_sig.alias("n"), "station", "full_outer")
    same = F.col("o.n").eqNullSafe(F.col("n.n")) & F.col("o.sig").eqNullSafe(F.col("n.sig"))
    return j.where(~same).select("station")


def refresh_features(spark: SparkSession, batch: DataFrame, stations: DataFrame, table: str,
                     batch_id: str) -> bool:
    """Keep the feature table equal to the feature ETL over all readings so far and the
    current catalogue.

    ``table`` is a folder that holds the feature ``rows``, the station-year ``means`` and the
    ``catalogue`` last used. A batch rewrites the years that it has readings of, and those in
    which a station reported whose listing changed. Returns False for a replayed batch.
    """
    if batch_applied(spark, table, batch_id):
        return False
    refresh_station_year_means(spark, batch, f"{table}/means", batch_id)
    rows = (join_coordinates(read_station_year_means(spark, f"{table}/means"), stations)
            .select("avg_prcp", "station", "latitude", "longitude", "yy"))
    changed = changed_stations(read_or_none(spark, f"{table}/catalogue", CATALOGUE_SCHEMA), stations)
    sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{table}/means")
    touched = sums.where(F.col("batch") == F.lit(str(batch_id))).select("yy").union(sums.join(changed, "station", "left_semi").select("yy"))
    years = touched.distinct()
    # A row without a station marks each year, so that one that has no features left is replaced too.
    marks = years.select(*(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns if c != "yy"), "yy")
    now = rows.where(partition_filter("yy", partition_values(years, "yy"))).unionByName(marks)
    write_partitions(now, f"{table}/rows", "yy", "dynamic")
    if not changed.isEmpty():
        stations.select("station", "latitude", "longitude").write.mode("overwrite").parquet(f"{table}/catalogue")
    record_batch(spark, table, batch_id)
    return True


def read_feature_table(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.schema(FEATURES_SCHEMA).parquet(f"{table}/rows").where("station IS NOT NULL")
            .select("avg_prcp", "station", "yy", "latitude", "longitude"))

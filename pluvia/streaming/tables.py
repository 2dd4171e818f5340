"""Parquet tables that grow batch by batch.

Two ways to take a batch in. ``store_batch`` keeps each batch in its own partition and leaves
merging to the reader, so a batch writes about its own size; ``compact`` merges the batches so
far into a new table. ``upsert_by_key`` replaces rows in place: the changed partitions are
computed into one staging folder inside the table, used again by every batch, and copied over
with dynamic partition overwrite. Folders starting with an underscore are invisible to
Spark's readers, so staging data and the batch log never show up as table rows.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_LOG_SCHEMA = "batch_id string, applied_at timestamp_ntz"


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def partition_filter(col: str, values: list) -> Column:
    """``col IN values``, with a None in ``values`` matching NULL."""
    keys = [v for v in values if v is not None]
    cond = F.col(col).isin(keys) if keys else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def partition_values(df: DataFrame, col: str) -> list:
    """Distinct values of a partition column; as many as there are partitions touched."""
    return [r[0] for r in df.select(col).distinct().collect()]


def batch_applied(spark: SparkSession, table: str, batch_id: str) -> bool:
    log = read_or_none(spark, f"{table}/_batches", BATCH_LOG_SCHEMA)
    return log is not None and log.where(F.col("batch_id") == F.lit(str(batch_id))).limit(1).count() > 0


def record_batch(spark: SparkSession, table: str, batch_id: str) -> None:
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    (spark.createDataFrame([(str(batch_id), now)], BATCH_LOG_SCHEMA)
     .write.mode("append").parquet(f"{table}/_batches"))


def store_batch(rows: DataFrame, table: str, batch_id: str) -> None:
    """Keep ``rows`` as the partition ``batch`` of the table; a batch stored again replaces itself."""
    (rows.withColumn("batch", F.lit(str(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))


def compact(spark: SparkSession, merged: DataFrame, table: str, into: str) -> None:
    """Start the new table ``into`` with ``merged``, the batches of ``table`` as one.

    It takes over the log of applied batches, so that later ones can go there.
    """
    store_batch(merged, into, "merged")
    log = read_or_none(spark, f"{table}/_batches", BATCH_LOG_SCHEMA)
    if log is not None:
        log.coalesce(1).write.parquet(f"{into}/_batches")


def overwrite_partitions(spark: SparkSession, rows: DataFrame, table: str, partition_col: str) -> None:
    """Replace the partitions present in ``rows`` with ``rows``; leave the others alone.

    ``rows`` may read from ``table`` itself: it is stored in the staging folder first.
    """
    staging = f"{table}/_staging"
    rows.write.mode("overwrite").parquet(staging)
    write_partitions(spark.read.schema(rows.schema).parquet(staging), table, partition_col, "dynamic")


def write_partitions(rows: DataFrame, table: str, partition_col: str, replace: str) -> None:
    """Write ``rows``, replacing the partitions they touch (``dynamic``) or the whole table (``static``)."""
    (rows.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", replace)
     .partitionBy(partition_col).parquet(table))


def null_safe_key_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    return left.join(right, cond, how)


def upsert_by_key(spark: SparkSession, table: str, updates: DataFrame, keys: list[str], partition_col: str,
                  schema: str) -> None:
    """Replace rows of ``table`` whose ``keys`` appear in ``updates`` (NULL keys equal), insert the rest.

    Only the partitions ``updates`` touches are read and rewritten. Applying the same
    updates twice leaves the same table, so a replayed batch needs no bookkeeping.
    """
    touched = partition_values(updates, partition_col)
    old = read_or_none(spark, table, schema)
    merged = updates
    if old is not None and touched:
        kept = null_safe_key_join(old.where(partition_filter(partition_col, touched)),
                                  updates.select(*keys), keys, "left_anti")
        merged = kept.unionByName(updates)
    overwrite_partitions(spark, merged, table, partition_col)

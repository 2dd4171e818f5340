"""The daily readings feed: declared-schema reads and the validated load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvia import schemas
from pluvia.functions import year_of


def read_observations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the readings with the declared schema, never an inferred one.

    ``fmt="parquet"`` reads the nine-column table. ``fmt="csv"`` reads the headerless
    eight-column export of the feed; ``loaded_at`` is then NULL. Values are returned as
    they stand: no trimming, case change, flag filtering or de-duplication.
    """
    if fmt == "parquet":
        df = spark.read.schema(schemas.OBSERVATIONS).parquet(path)
    elif fmt == "csv":
        df = (spark.read.schema(schemas.OBSERVATIONS_CSV)
              .option("header", "false").option("mode", "PERMISSIVE").csv(path)
              .withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")))
    else:
        raise ValueError(f"unknown observations format {fmt!r}")
    return df.select(*schemas.OBSERVATION_COLUMNS)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """The eight fields of each ``line`` of the headerless CSV feed, beside the line itself.

    Blank lines are skipped and a trailing carriage return is dropped. Empty and missing fields,
    and numbers that are not whole or don't fit an int, are NULL; further fields are ignored.
    """
    fields = schemas.OBSERVATIONS_CSV.fields
    texts = F.from_csv("line", ", ".join(f"{f.name} string" for f in fields), {"escape": '"'})

    def typed(field: T.StructField) -> Column:
        text = F.col("fields")[field.name]
        if field.dataType == T.IntegerType():
            return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int")).alias(field.name)
        return F.nullif(text, F.lit("")).alias(field.name)

    return (lines.select(F.regexp_replace("line", r"\r\z", "").alias("line")).where(F.col("line").rlike(r"\S"))
            .withColumn("fields", texts).select("line", *map(typed, fields)))


def rejection_reason(required=schemas.REQUIRED_OBSERVATION_FIELDS) -> Column:
    """Name of the first NULL required field, or NULL when the row is complete."""
    return reduce(lambda acc, name: acc.when(F.col(name).isNull(), F.lit(name)),
                  required[1:],
                  F.when(F.col(required[0]).isNull(), F.lit(required[0]))).otherwise(F.lit(None))


def accepted_observations(obs: DataFrame) -> DataFrame:
    """Rows carrying every required field, with ``yy`` added. Nothing else is checked."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in schemas.REQUIRED_OBSERVATION_FIELDS])
    return obs.where(cond).select(*schemas.OBSERVATION_COLUMNS, year_of("date").alias("yy"))


def rejected_observations(obs: DataFrame) -> DataFrame:
    """Rows missing a required field, with ``reason`` naming the first missing one."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in schemas.REQUIRED_OBSERVATION_FIELDS])
    return obs.where(cond).select(*schemas.OBSERVATION_COLUMNS, rejection_reason().alias("reason"))


def ingest_observations(obs: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Validated load: accepted rows to a ``yy``-partitioned table, the rest to quarantine.

    Both writes overwrite, so rerunning the load over the same input leaves the same
    tables rather than a second copy. Accepted rows are clustered by ``yy`` with a
    rebalance, so each task writes into few year folders while adaptive execution still
    splits a large year into file-sized tasks instead of sending it to a single one.
    """
    (accepted_observations(obs)
     .hint("rebalance", "yy")
     .write.mode("overwrite").partitionBy("yy").parquet(table_path))
    rejected_observations(obs).write.mode("overwrite").parquet(quarantine_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the year-partitioned table written by :func:`ingest_observations`."""
    schema = T.StructType(schemas.OBSERVATIONS.fields + [T.StructField("yy", T.IntegerType(), True)])
    return spark.read.schema(schema).parquet(table_path).select(*schemas.OBSERVATION_COLUMNS, "yy")

"""Loading the readings feed: declared-schema read and the validated, year-partitioned load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvia.plans.tables import Tables
from pluvia.session import run_dir
from pluvia.sources import observations as src


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with the declared nine-column schema, values unchanged."""
    return Tables(spark, tables_dir).observations()


def ingest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated load into a ``yy``-partitioned table; returns the accepted rows read back.

    Rows missing a required field go to a quarantine table beside it.
    """
    out = run_dir(spark, "ingest_observations")
    src.ingest_observations(Tables(spark, tables_dir).observations(), f"{out}/observations", f"{out}/quarantine")
    return src.read_ingested(spark, f"{out}/observations")


def quarantine_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings rejected by the validated load, each with the first missing field."""
    return src.rejected_observations(Tables(spark, tables_dir).observations())

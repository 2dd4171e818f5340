"""The model store: fitted models with their scaling bounds, as one Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia import schemas


def conform_models(models: DataFrame) -> DataFrame:
    """Models in the store's column order and types."""
    return models.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.MODELS.fields])


def save_models(models: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save models, weights, intercept and all eight bounds together in one table."""
    conform_models(models).write.mode(mode).parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Load a model store written by :func:`save_models`."""
    return conform_models(spark.read.schema(schemas.MODELS).parquet(path))

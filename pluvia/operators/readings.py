"""Reading identities: repeated deliveries and the current version of each reading.

A reading is identified by ``(station, date, element, obstime)``; NULLs compare equal to
NULLs, as they do in a ``groupBy``. Both operators aggregate before they shuffle, so re-sent
copies collapse on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia import schemas

IDENTITY = ["station", "date", "element", "obstime"]
_PAYLOAD = [c for c in schemas.OBSERVATION_COLUMNS if c not in IDENTITY]


def duplicate_readings(obs: DataFrame) -> DataFrame:
    """Identities delivered more than once, with row count, distinct values and load times."""
    return (obs.groupBy(*IDENTITY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("value").alias("n_values"),
                 F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded"))
            .where(F.col("n_rows") >= 2))


def current_readings(obs: DataFrame) -> DataFrame:
    """The current version of every reading.

    Per identity, the row with the latest ``loaded_at``; among equal load times the
    greatest value (NULL lowest), then the greatest remaining flags, so the choice is
    deterministic. The maximum of a struct ordered that way picks the row in one
    aggregation instead of a window sort over all readings.
    """
    version = F.struct(F.col("loaded_at"), F.col("value"), F.col("mflag"), F.col("qflag"), F.col("sflag"))
    return (obs.groupBy(*IDENTITY)
            .agg(F.max(version).alias("v"))
            .select(*[F.col(c) if c in IDENTITY else F.col("v")[c].alias(c)
                      for c in schemas.OBSERVATION_COLUMNS]))

"""SQL questions over the datasets by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvia.plans.history import country_history
from pluvia.plans.tables import Tables, register_views
from pluvia.plans.training import feature_rows

#: Each country's wettest year, the earliest if tied, and how many stations the catalogue lists there.
WETTEST_YEARS = """
WITH wettest AS (
    SELECT country, max(struct(avg_prcp, -yy AS back)) AS best FROM history WHERE avg_prcp IS NOT NULL AND yy IS NOT NULL GROUP BY country
), listed AS (
    SELECT country, count(DISTINCT station) AS n_stations FROM countries JOIN stations ON code = left(station, 2) GROUP BY country
)
SELECT country, -best.back AS yy, best.avg_prcp AS avg_prcp, coalesce(n_stations, 0) AS n_stations
FROM wettest LEFT JOIN listed USING (country)
"""


def ask(spark: SparkSession, tables_dir: str, question: str = WETTEST_YEARS) -> DataFrame:
    """The answer to a SQL query over ``observations``, ``stations``, ``countries``, ``features`` and ``history``.

    The names stay registered as temporary views of the session. Only a query is accepted: it is
    read as a subquery, where a statement that changes something is a syntax error.
    """
    register_views(spark, tables_dir)
    t = Tables(spark, tables_dir)
    feature_rows(t.observations(), t.stations()).createOrReplaceTempView("features")
    country_history(t.observations(), t.countries()).createOrReplaceTempView("history")
    return spark.sql(f"SELECT * FROM (\n{question.strip().rstrip(';')}\n)")

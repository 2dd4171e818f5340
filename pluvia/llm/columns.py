"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.session import run_dir, table_path

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once per row however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


#: Values added up together in ``running_sums``.
SUM_CHUNK = 64


def running_sums(values: Column) -> Column:
    """For each of an array of whole numbers, the sum up to and including it.

    Sums are taken within chunks and over chunks, so that long arrays take time in proportion.
    """

    def total(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda a, b: a + b)

    def added(chunks: Column) -> Column:
        return let(F.transform(chunks, total), lambda totals: F.flatten(F.transform(chunks, lambda chunk, k: let(
            total(F.slice(totals, F.lit(1), k)), lambda before: F.transform(chunk, lambda _, i: before + total(F.slice(chunk, F.lit(1), i + 1)))))))

    def cut(values: Column) -> Column:
        last = F.greatest(F.floor((F.size(values) - 1) / SUM_CHUNK).cast("int"), F.lit(0))
        return let(F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(values, k * SUM_CHUNK + 1, F.lit(SUM_CHUNK))), added)

    return let(values, cut)


def words(text: Column) -> Column:
    """The words of a text, separated by white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    Later steps start from the files, so a lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

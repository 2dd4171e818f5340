"""Parsing the station catalogue and the country list from their text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.functions import is_decimal

# Runs of non-whitespace, with Unicode white space (tab, carriage return, no-break
# space) separating tokens as it does in the catalogue's own tooling.
TOKEN_PATTERN = r"(?U)\S+"

# A country line after trimming: a code, a run of white space, then the name as written.
COUNTRY_LINE_PATTERN = r"(?s)^\s*(\S+)\s+(.*\S)\s*$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as one ``line`` per row."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def tokens(line: Column | str = "line") -> Column:
    """The white-space separated tokens of a line, leading white space ignored."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def _catalogue_tokens(lines: DataFrame, line_col: str) -> DataFrame:
    return lines.select(tokens(line_col).alias("t"))


def _well_formed(t: Column) -> Column:
    return (F.size(t) >= 3) & is_decimal(F.get(t, 1)) & is_decimal(F.get(t, 2))


def read_stations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Catalogue rows ``(station, latitude, longitude)`` from catalogue lines.

    Only the first three tokens are used. Lines with fewer than three tokens, or whose
    second or third token is not a decimal number, are dropped; later tokens (elevation,
    state, name, flags, WMO id) are ignored. Repeated lines and ids are kept, one row
    each, since the catalogue is not de-duplicated by its publisher either.
    """
    t = F.col("t")
    return (_catalogue_tokens(lines, line_col)
            .where(_well_formed(t))
            .select(F.get(t, 0).alias("station"),
                    F.get(t, 1).cast("double").alias("latitude"),
                    F.get(t, 2).cast("double").alias("longitude")))


def catalogue_report(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row counting catalogue lines: total, blank, malformed (dropped) and kept."""
    t = F.col("t")
    blank = F.size(t) == 0
    kept = _well_formed(t)
    return _catalogue_tokens(lines, line_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(blank, 1)).alias("n_blank"),
        F.count(F.when(~blank & ~kept, 1)).alias("n_malformed"),
        F.count(F.when(kept, 1)).alias("n_kept"))


def blank_to_zero(token: Column) -> Column:
    """A missing or empty token as 0.0, a decimal token as its value, anything else NULL."""
    return (F.when(token.isNull() | (token == ""), F.lit(0.0))
            .when(is_decimal(token), token.cast("double"))
            .otherwise(F.lit(None).cast("double")))


def read_stations_zero_defaults(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lenient catalogue parse: a missing coordinate becomes 0, a non-number NULL.

    Every line with at least one token gives a row, so short lines are kept with zero
    coordinates instead of being dropped.
    """
    t = F.col("t")
    return (_catalogue_tokens(lines, line_col)
            .where(F.size(t) >= 1)
            .select(F.get(t, 0).alias("station"),
                    blank_to_zero(F.get(t, 1)).alias("latitude"),
                    blank_to_zero(F.get(t, 2)).alias("longitude")))


def read_countries(lines: DataFrame, line_col: str = "line", names: str = "full") -> DataFrame:
    """Country rows ``(code, country)`` from the country list.

    ``names="full"`` trims each line and splits it at its first run of white space: the
    code is the part before it, case kept, and the name is the rest exactly as written,
    so commas, quotes, inner spacing and non-ASCII letters survive. ``names="first_token"``
    keeps only the second token as the name, which merges countries that share a first
    word; it exists to reproduce exports made that way. Blank lines and lines without a
    name are dropped; repeated lines are kept.
    """
    line = F.col(line_col)
    if names == "full":
        code = F.regexp_extract(line, COUNTRY_LINE_PATTERN, 1)
        name = F.regexp_extract(line, COUNTRY_LINE_PATTERN, 2)
        return (lines.select(code.alias("code"), name.alias("country"))
                .where((F.col("code") != "") & (F.col("country") != "")))
    if names == "first_token":
        t = tokens(line)
        return (lines.select(t.alias("t"))
                .where(F.size("t") >= 2)
                .select(F.get("t", 0).alias("code"), F.get("t", 1).alias("country")))
    raise ValueError(f"unknown names option {names!r}")

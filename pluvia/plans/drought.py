"""Drought indicators: dry spells per station and dry years per country."""

from __future__ import annotations

import math
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvia.operators import climate
from pluvia.operators.joins import join_countries
from pluvia.plans.history import history_by_country_quality_filtered
from pluvia.plans.tables import Tables

# A country-year is a drought year when its mean falls below this share of the country's normal.
DROUGHT_RATIO = 0.8
# The precipitation index is limited to this, and needs so many positive values of a calendar month.
MAX_INDEX = 3.09
MIN_MONTHS = 10
# A run of months below normal is a drought once one of them has an index this low.
DROUGHT_INDEX = -1.0


def station_consecutive_dry_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with usable readings, days below 1 mm and the longest run of those, per station-year."""
    obs = Tables(spark, tables_dir).observations()
    return climate.consecutive_dry_days(climate.valid_daily_precipitation(obs))


def country_drought_years(spark: SparkSession, tables_dir: str, ratio: float = DROUGHT_RATIO) -> DataFrame:
    """Each country-year's mean against the country's normal, the median of its yearly means.

    Readings that failed a quality check and missing markers are left out, and a median does
    not move with the absurd values that remain. Years with a NULL mean or NULL year are left
    out; ``is_drought`` marks the years below ``ratio`` of the normal.
    """
    hist = (history_by_country_quality_filtered(spark, tables_dir)
            .where(F.col("avg_prcp").isNotNull() & F.col("yy").isNotNull()))
    with_normal = hist.withColumn("normal", F.percentile("avg_prcp", 0.5).over(Window.partitionBy("country")))
    share = F.when(F.col("normal") != 0, F.col("avg_prcp") / F.col("normal"))
    return (with_normal.withColumn("ratio", share)
            .select("country", "yy", "avg_prcp", "normal", "ratio",
                    F.coalesce(F.col("ratio") < F.lit(ratio), F.lit(False)).alias("is_drought")))


def gamma_share(shape: float, x: float) -> float:
    """Share of the gamma distribution with this shape and scale 1 that lies below ``x``."""
    if x <= 0:
        return 0.0
    if x > shape + 10 * math.sqrt(shape) + 50:
        return 1.0
    term = total = 1.0
    k = shape
    while term > total * 1e-17:
        k += 1
        term *= x / k
        total += term
    return min(1.0, total * math.exp(shape * math.log(x) - x - math.lgamma(shape + 1)))


def _index(dry: float | None, shape: float | None, x: float | None) -> float | None:
    if shape is None:
        return None
    share = dry + (1 - dry) * gamma_share(shape, x)
    if not 0 < share < 1:
        return MAX_INDEX if share >= 1 else -MAX_INDEX
    return max(-MAX_INDEX, min(MAX_INDEX, NormalDist().inv_cdf(share)))


def precipitation_index(monthly: DataFrame) -> DataFrame:
    """Standardized Precipitation Index of three months, from the columns country, yy, mm and prcp.

    The mean of a month and the two before it is placed in the gamma distribution fitted to the
    country's values of that calendar month, and given as a standard normal quantile. It is null
    where under ``MIN_MONTHS`` such values are positive, or all are equal.
    """

    @F.arrow_udf("double")
    def index(dry: pa.Array, shape: pa.Array, x: pa.Array) -> pa.Array:
        return pa.array(map(_index, dry.to_pylist(), shape.to_pylist(), x.to_pylist()), pa.float64())

    last = Window.partitionBy("country").orderBy(F.col("yy") * 12 + F.col("mm")).rangeBetween(-2, 0)
    sums = (monthly.withColumns({"prcp_3m": F.avg("prcp").over(last), "months": F.count("prcp").over(last)})
            .where("months = 3").select("country", "yy", "mm", "prcp_3m"))
    same = Window.partitionBy("country", "mm")
    positive = F.when(F.col("prcp_3m") > 0, F.col("prcp_3m"))
    fitted = sums.withColumns({
        "mean": F.avg(positive).over(same), "a": F.log(F.avg(positive).over(same)) - F.avg(F.log(positive)).over(same),
        "wet": F.count(positive).over(same), "dry": F.avg((F.col("prcp_3m") == 0).cast("int")).over(same)})
    a = F.col("a")
    shape = F.when((F.col("wet") >= MIN_MONTHS) & (a > 1e-12), (1 + F.sqrt(1 + 4 * a / 3)) / (4 * a))
    return (fitted.withColumn("shape", shape)
            .select("country", "yy", "mm", "prcp_3m", index("dry", "shape", F.col("prcp_3m") * F.col("shape") / F.col("mean")).alias("spi")))


def country_drought_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly drought monitor: the three-month index of every country, comparable between climates."""
    t = Tables(spark, tables_dir)
    usable = t.observations().where((F.col("element") == climate.PRCP) & (F.col("value") >= 0) & F.col("qflag").isNull())
    means = climate.station_month_means(usable).where(F.col("mm").between(1, 12))
    return precipitation_index(join_countries(means, t.countries()).groupBy("country", "yy", "mm").agg(F.avg("avg_prcp").alias("prcp")))


def drought_events(index: DataFrame) -> DataFrame:
    """The droughts of each country, from the columns country, yy, mm and spi.

    A drought is a longest possible run of consecutive calendar months with a negative index, of which
    at least one is ``DROUGHT_INDEX`` or lower. A missing month or a null index ends a run. ``severity``
    is the sum of the run's index values with the sign turned.
    """
    month = F.col("yy") * 12 + F.col("mm")
    dry = index.where("spi < 0").withColumn("run", month - F.row_number().over(Window.partitionBy("country").orderBy(month)))
    name = F.col("yy") * 100 + F.col("mm")
    return (dry.groupBy("country", "run")
            .agg(F.min(name).alias("first_month"), F.max(name).alias("last_month"), F.count("*").alias("n_months"),
                 (-F.sum("spi")).alias("severity"), F.min("spi").alias("lowest_spi"))
            .where(F.col("lowest_spi") <= DROUGHT_INDEX).drop("run"))


def country_drought_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drought history of every country: when each drought began and ended, and how severe it was."""
    return drought_events(country_drought_index(spark, tables_dir))

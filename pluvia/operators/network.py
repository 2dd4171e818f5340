"""Daily rainfall of a dense network, where stations can be checked and completed by their neighbours.

Readings are dealt to tasks by stretches of ten dates, so all stations of a day meet there: comparing
and filling need no further shuffle of the readings, however many neighbours a station has. A station's
values of a stretch are one row with ten places. To be compared, stations look up their neighbours' rows;
to fill missing days, neighbours get copies of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.functions import month_of, year_of
from pluvia.session import stored

#: Distance up to which stations are neighbours.
NEAR_KM = 50.0
#: A value is suspect beyond so many spreads from the centre of at least so many neighbours.
SPREADS, LEAST_SPREAD, LEAST_NEIGHBOURS = 5, 2, 3
#: Days that a year needs to count.
YEAR_DAYS = 300
#: Yearly maxima that return levels need, and the numbers of years they are given for.
MAXIMA, RETURN_YEARS = 20, (10, 50, 100)
#: Chance of a break where there is none.
BREAK_CHANCE = 0.01
REGIMES = 4
#: Days in a stretch.
STRETCH = 10
#: Readings that a task takes, and the most that it can sort in memory.
READINGS, MOST_READINGS = 100_000, 3_000_000
#: Tasks to which Spark deals rows without sorting them first.
UNSORTED = 200
#: Pairs of neighbours that a task compares at once.
PAIRS = 50_000


def _dealt(values: DataFrame, day: str, *tasks: int) -> DataFrame:
    """Rows dealt to so many tasks, or as Spark chooses, by the ``stretch`` that the number ``day`` lies in."""
    return values.withColumn("stretch", F.floor(F.col(day) / STRETCH).cast("int")).repartition(*tasks, "stretch")


def _packed(values: DataFrame, day: str) -> DataFrame:
    """One row per station and stretch with the array ``values``, null where a day has none."""
    places = [F.max(F.when(F.pmod(day, F.lit(STRETCH)) == i, F.col("value"))) for i in range(STRETCH)]
    return values.groupBy("station", "stretch").agg(F.array(*places).alias("values"))


def daily_values(readings: DataFrame) -> DataFrame:
    """The last version of each station's day (ties: the greatest value), where it is a measurement.

    The number of tasks follows that of the readings. Left to Spark, it follows their compressed size, which
    is so small that a task's readings do not fit in its memory.
    """
    count = readings.count()
    tasks = max(1, min(math.ceil(count / READINGS), UNSORTED), math.ceil(count / MOST_READINGS))
    return (_dealt(readings.where("station IS NOT NULL AND date IS NOT NULL"), "date", tasks).groupBy("station", "stretch", "date")
            .agg(F.max(F.struct("loaded_at", "value"))["value"].alias("value")).where("value >= 0"))


def _shared(values: DataFrame, near: DataFrame) -> DataFrame:
    """Each row once for its own station and once for each neighbour: ``of``, and ``own`` where it is its own."""
    both = F.concat(F.array("station"), F.coalesce("near", F.array().cast("array<string>")))
    return values.join(near, "station", "left").withColumn("of", F.explode(both)).withColumn("own", F.col("of") == F.col("station"))


def _middles(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Median of the ``n`` known values along the last axis; NaN where there are none."""
    ordered = np.sort(values, axis=-1)  # unknown ones, NaN, come last
    low, high = (np.take_along_axis(ordered, i[..., None], -1)[..., 0] for i in (np.maximum(n - 1, 0) // 2, n // 2))
    return (low + high) / 2


def compared_stretch(stretch: pa.Table) -> pa.Table:
    """Each value of a stretch with the number of its neighbours' values that day, their median root and its spread.

    There is a row per station, with its ten ``values`` and the names of the stations ``near`` it.
    """
    station, near, packed = (stretch[c].combine_chunks() for c in ("station", "near", "values"))
    values = packed.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, STRETCH)
    roots = np.vstack([np.sqrt(values), np.full(STRETCH, np.nan)])  # the last row is for neighbours without values
    other = pc.fill_null(pc.index_in(near.flatten(), value_set=station), len(station)).to_numpy()
    sizes = near.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    n, centre, spread = np.zeros(values.shape, int), np.full(values.shape, np.nan), np.full(values.shape, np.nan)
    for size in np.unique(sizes[sizes > 0]):
        alike = np.flatnonzero(sizes == size)
        for rows in np.array_split(alike, 1 + len(alike) * size // PAIRS):
            theirs = roots[other[starts[rows][:, None] + np.arange(size)]].transpose(0, 2, 1)
            n[rows] = np.count_nonzero(~np.isnan(theirs), axis=-1)
            centre[rows] = _middles(theirs, n[rows])
            spread[rows] = _middles(np.abs(theirs - centre[rows][..., None]), n[rows])
    row, place = np.nonzero(~np.isnan(values))
    date = stretch["stretch"][0].as_py() * STRETCH + place
    return pa.table({
        "station": station.take(pa.array(row)), "date": pa.array(date, pa.int32()), "value": pa.array(values[row, place].astype(np.int32)),
        "n_neighbours": pa.array(n[row, place], pa.int64()), **{k: pa.array(v[row, place], from_pandas=True) for k, v in (("centre", centre), ("spread", spread))}})


def compared_values(daily: DataFrame, near: DataFrame) -> DataFrame:
    """Daily values with the median root of their neighbours' values (``centre``), the median
    distance from it (``spread``), and whether they are ``suspect``.

    Roots are compared because heavy rain varies more. Suspect values still count as neighbours.
    """
    stretches = _packed(daily, "date").join(near, "station", "left").withColumn("near", F.coalesce("near", F.array().cast("array<string>")))
    days = stretches.groupBy("stretch").applyInArrow(compared_stretch, "station string, date int, value int, n_neighbours bigint, centre double, spread double")
    suspect = (F.col("n_neighbours") >= LEAST_NEIGHBOURS) & (F.abs(F.sqrt("value") - F.col("centre")) > SPREADS * F.greatest(F.col("spread"), F.lit(float(LEAST_SPREAD))))
    return days.withColumn("suspect", F.coalesce(suspect, F.lit(False)))


def completed_days(accepted: DataFrame, near: DataFrame) -> DataFrame:
    """Every calendar day between a station's first and last value, missing ones filled from its neighbours.

    A neighbour's value is scaled by how wet the two stations are on average.
    """
    date = F.to_date(F.try_to_timestamp(F.col("date").cast("string"), F.lit("yyyyMMdd")))
    known = accepted.select("station", "value", F.unix_date(date).alias("day")).where("day IS NOT NULL")
    stations = stored(known.groupBy("station").agg(F.avg("value").alias("level"), F.min("day").alias("first"), F.max("day").alias("last")), "network-levels")
    series = _packed(_dealt(known, "day"), "day").join(stations.select("station", "level"), "station")

    def each(value: Callable[[Column], Column]) -> Column:
        return F.array(*(value(F.get("values", F.lit(i))) for i in range(STRETCH)))

    wet = ~F.col("own") & (F.col("level") > 0)
    shares = _shared(series, near).groupBy(F.col("of").alias("station"), "stretch").agg(
        each(lambda v: F.max(F.when(F.col("own"), v))).alias("own"), each(lambda v: F.avg(F.when(wet, v / F.col("level")))).alias("share"))
    # Shares are needed, and sent on, only for days without a value.
    days = shares.select("station", "stretch", "own", F.array(*(
        F.when(F.get("own", F.lit(i)).isNull(), F.get("share", F.lit(i))) for i in range(STRETCH))).alias("share"))
    stretches = F.sequence(F.floor(F.col("first") / STRETCH).cast("int"), F.floor(F.col("last") / STRETCH).cast("int"))
    places = F.explode(F.array(*map(F.lit, range(STRETCH))))
    found = (stations.withColumn("stretch", F.explode(stretches)).join(days, ["station", "stretch"], "left").withColumn("place", places)
             .withColumn("day", F.col("stretch") * STRETCH + F.col("place")).where("day BETWEEN first AND last")
             .select("station", "level", F.date_from_unix_date("day").alias("day"), F.get("own", "place").alias("own"), F.get("share", "place").alias("share")))
    return found.select(
        "station", (F.year("day") * 10000 + F.month("day") * 100 + F.day("day")).alias("date"),
        F.coalesce(F.col("own").cast("double"), F.col("share") * F.col("level")).alias("value"), F.col("own").isNull().alias("filled"))


def covered_years(accepted: DataFrame) -> DataFrame:
    """Mean and greatest value of each station's years with enough of them."""
    return (accepted.groupBy("station", year_of("date").alias("yy"))
            .agg(F.avg("value").alias("mean"), F.max("value").alias("most"), F.count("*").alias("days")).where(F.col("days") >= YEAR_DAYS))


def levels_of_maxima(maxima: list[float], years: tuple[int, ...] = RETURN_YEARS) -> list[float]:
    """The value exceeded once in so many years, from a generalised extreme value distribution
    fitted to sorted yearly maxima by their probability-weighted moments."""
    n = len(maxima)
    b0 = sum(maxima) / n
    if maxima[0] == maxima[-1]:
        return [b0] * len(years)
    b1 = sum(x * i for i, x in enumerate(maxima)) / (n * (n - 1))
    b2 = sum(x * i * (i - 1) for i, x in enumerate(maxima)) / (n * (n - 1) * (n - 2))
    s = 2 * b1 - b0
    c = 2 / (3 + (6 * b2 - 6 * b1 + b0) / s) - math.log(2) / math.log(3)
    k = 7.859 * c + 2.9554 * c * c

    def over_k(log: float, limit: float) -> float:
        """(e^log - 1) / k, or its limit for k = 0."""
        return math.expm1(log) / k if k else limit

    scale = s / -over_k(-k * math.log(2), -math.log(2)) / math.exp(math.lgamma(1 + k))
    centre = b0 + scale * over_k(math.lgamma(1 + k), -0.5772156649015329)
    logs = [math.log(-math.log1p(-1 / t)) for t in years]
    return [centre - scale * over_k(k * y, y) for y in logs]


def return_levels(accepted: DataFrame) -> DataFrame:
    """Per station the number of yearly maxima and the daily rainfall to expect once in 10, 50 and 100 years."""

    @F.arrow_udf("array<double>")
    def levels(maxima: pa.Array) -> pa.Array:
        return pa.array(map(levels_of_maxima, maxima.to_pylist()), pa.list_(pa.float64()))

    maxima = covered_years(accepted).groupBy("station").agg(F.array_sort(F.collect_list("most")).alias("maxima"))
    fitted = maxima.where(F.size("maxima") >= MAXIMA).withColumn("levels", levels("maxima"))
    return fitted.select("station", F.size("maxima").cast("long").alias("n_years"),
                         *(F.get("levels", F.lit(i)).alias(f"level_{t}") for i, t in enumerate(RETURN_YEARS)))


def breaks_in(ratios: list[float], first: int = 0) -> list[dict]:
    """Where the level of a series changes: the place ``at`` of the first value after each break, the
    chance of such a change in an even series, and the means of the tested section before and after.

    Pettitt's test: the values' ranks are summed up along the series, and the sum that is farthest
    from what an even series gives marks the break. Both sides are then tested alike.
    """
    n = len(ratios)
    if n < 2:
        return []
    ordered = sorted(ratios)
    rank, start = {}, 0
    for i, x in enumerate(ordered):
        if i == 0 or x != ordered[i - 1]:
            start = i
        rank[x] = start + i + 2  # twice the mean rank of equal values
    sums = [total - k * (n + 1) for k, total in enumerate(accumulate(rank[x] for x in ratios), 1)][:-1]
    k = max(range(n - 1), key=lambda i: (abs(sums[i]), -i)) + 1
    chance = 2 * math.exp(-6 * sums[k - 1] ** 2 / (n**3 + n**2))
    if chance >= BREAK_CHANCE:
        return []
    found = {"at": first + k, "p_value": chance, "before": sum(ratios[:k]) / k, "after": sum(ratios[k:]) / (n - k)}
    return [*breaks_in(ratios[:k], first), found, *breaks_in(ratios[k:], first + k)]


def station_breaks(accepted: DataFrame, near: DataFrame) -> DataFrame:
    """Years in which a station's rainfall changed against that of its neighbours."""
    fields = "array<struct<at:int,p_value:double,before:double,after:double>>"

    @F.arrow_udf(fields)
    def breaks(ratios: pa.Array) -> pa.Array:
        numbers = [("p_value", pa.float64()), ("before", pa.float64()), ("after", pa.float64())]
        return pa.array(map(breaks_in, ratios.to_pylist()), pa.list_(pa.struct([("at", pa.int32()), *numbers])))

    years = _shared(covered_years(accepted), near).groupBy(F.col("of").alias("station"), "yy").agg(
        F.max(F.when(F.col("own"), F.col("mean"))).alias("mean"), F.median(F.when(~F.col("own"), F.col("mean"))).alias("others"))
    ratio = F.struct("yy", (F.col("mean") / F.col("others")).alias("ratio"))
    series = years.where("mean IS NOT NULL AND others > 0").groupBy("station").agg(F.array_sort(F.collect_list(ratio)).alias("years"))
    found = series.withColumn("break", F.explode_outer(breaks(F.col("years.ratio")))).where("break IS NOT NULL")
    return found.select("station", F.get("years.yy", F.col("break.at")).alias("yy"), "break.p_value", "break.before", "break.after")


def monthly_profiles(accepted: DataFrame) -> DataFrame:
    """Mean value of each calendar month, for stations that have all twelve."""
    months = (accepted.groupBy("station", month_of("date").alias("mm")).agg(F.avg("value").alias("mean")).where("mm BETWEEN 1 AND 12"))
    profile = F.transform(F.array_sort(F.collect_list(F.struct("mm", "mean"))), lambda m: m["mean"])
    return months.groupBy("station").agg(profile.alias("profile")).where(F.size("profile") == 12)


def _away(centre: list[float]) -> Column:
    return F.sqrt(sum((F.get("profile", F.lit(i)) - F.lit(x)) ** 2 for i, x in enumerate(centre)))


def rainfall_regimes(profiles: DataFrame, regimes: int = REGIMES) -> DataFrame:
    """Group stations by profile: the number of each one's regime and its distance to the centre.

    The first centre starts at the profile nearest to the mean of all, each further one at the
    profile farthest from those before. Stations and centres then take turns until no station
    changes. Only centres reach the Spark driver. Sums are decimal, so their order does not matter.
    """

    def mean(rows: DataFrame, *by: str) -> DataFrame:
        sums = [F.sum(F.get("profile", F.lit(i)).cast("decimal(38,18)")).cast("double") / F.count("*") for i in range(12)]
        return rows.groupBy(*by).agg(F.array(*sums).alias("centre"))

    def nearest(centres: list[list[float]]) -> Column:
        return F.array_min(F.array(*(F.struct(_away(c).alias("distance"), F.lit(i + 1).alias("regime")) for i, c in enumerate(centres))))

    middle = mean(profiles).first()["centre"]
    first = profiles.orderBy(_away(middle), "station").first() if middle[0] is not None else None
    centres = [first["profile"]] if first else []
    while 0 < len(centres) < regimes:
        far = profiles.select("profile", "station", nearest(centres)["distance"].alias("distance")).orderBy(F.desc("distance"), "station").first()
        if far["distance"] == 0:
            break
        centres.append(far["profile"])
    while centres:
        rows = profiles.withColumn("near", nearest(centres)).withColumn("regime", F.col("near.regime"))
        summary = {r["regime"]: r["centre"] for r in mean(rows, "regime").collect()}
        now = [summary.get(i + 1, c) for i, c in enumerate(centres)]
        if now == centres:
            break
        centres = now
    if not centres:
        return profiles.select("station", F.lit(0).alias("regime"), F.lit(0.0).alias("distance"))
    return profiles.select("station", nearest(centres).alias("near")).select("station", "near.regime", "near.distance")

"""Streams over the dense network's feed: stations that fall silent, and readings sent again.

Both keep what they must remember as small deltas, one per micro-batch, in the table they write. A
micro-batch replayed after a stop replaces its own delta, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvia import schemas
from pluvia.streaming.streams import _ntz, _start
from pluvia.streaming.tables import read_or_none, store_batch

#: Silence after which an alarm is due, and time in which an equal reading counts as sent again.
DAYS = 30
PRESENCE_SCHEMA = "station string, first timestamp_ntz, last timestamp_ntz, batch string"
ALARM_SCHEMA = "station string, last_loaded timestamp_ntz, alarm_at timestamp_ntz, resumed_at timestamp_ntz"
READING = ["station", "date", "value"]
KEPT_SCHEMA = "station string, date int, value int, loaded_at timestamp_ntz, batch string"


def read_network_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The dense network's readings as a file stream; ``path`` is a folder of Parquet files or a pattern."""
    reader = spark.readStream.schema(schemas.NETWORK_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _days(n: int):
    return F.expr(f"INTERVAL {n} DAYS")


# ---------------------------------------------------------------------------------------
# Silent stations

def merged_presence(spans: DataFrame) -> DataFrame:
    """Times in which each station kept reporting: spans at most ``DAYS`` apart become one."""
    earlier = Window.partitionBy("station").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("first") > F.max("last").over(earlier) + _days(DAYS)
    runs = spans.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "run", F.sum("apart").over(Window.partitionBy("station").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("station", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def presence(readings: DataFrame) -> DataFrame:
    """The times in which each station kept reporting, whatever it reported.

    Readings loaded in the same stretch of ``DAYS`` are taken together before anything is sorted,
    so a busy station is no more work than others.
    """
    stretch = F.floor(F.datediff("loaded_at", F.lit("1970-01-01")) / DAYS)
    return merged_presence(readings.groupBy("station", stretch.alias("stretch")).agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")))


def silences(spans: DataFrame) -> DataFrame:
    """One alarm per silence that was due by the latest reading of any station; closed ones tell when the station resumed."""
    clock = spans.agg(F.max("last")).first()[0]
    if clock is None:
        return spans.sparkSession.createDataFrame([], ALARM_SCHEMA)
    resumed = F.lead("first").over(Window.partitionBy("station").orderBy("first"))
    alarms = merged_presence(spans).select("station", F.col("last").alias("last_loaded"), (F.col("last") + _days(DAYS)).alias("alarm_at"), resumed.alias("resumed_at"))
    return alarms.where(F.col("resumed_at").isNotNull() | (F.col("alarm_at") <= _ntz(clock)))


def start_silence_alarms(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Watch for stations that send nothing for ``DAYS``.

    Each micro-batch moves the clock, raises the alarms that are due by then and closes those of
    stations that report again. What it raised or closed is added to ``<table>/news``. Readings may
    arrive in any order: a late one corrects the alarms of :func:`read_alarms`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store_batch(presence(batch), f"{table}/presence", batch_id)
        told = read_or_none(spark, f"{table}/news", ALARM_SCHEMA + ", batch string")
        alarms = read_alarms(spark, table)
        if told is not None:
            before = told.where(F.col("batch") != str(batch_id)).drop("batch")
            alarms = alarms.exceptAll(before.distinct())
        store_batch(alarms, f"{table}/news", batch_id)

    return _start(stream.select("station", "loaded_at").writeStream.foreachBatch(write), checkpoint, trigger)


def read_alarms(spark: SparkSession, table: str) -> DataFrame:
    """All alarms raised so far as they stand now: ``station, last_loaded, alarm_at, resumed_at``."""
    spans = read_or_none(spark, f"{table}/presence", PRESENCE_SCHEMA)
    return spark.createDataFrame([], ALARM_SCHEMA) if spans is None else silences(spans.drop("batch"))


# ---------------------------------------------------------------------------------------
# Readings sent again

def without_resent(readings: DataFrame, kept: DataFrame) -> DataFrame:
    """The readings that are no copy of one kept in the ``DAYS`` before; ``kept`` holds those kept earlier.

    Only the load times of one reading's copies meet, not the readings of a station.
    """
    last = kept.groupBy(*(F.col(c).alias(f"kept_{c}") for c in READING)).agg(F.max("loaded_at").alias("last"))
    copies = readings.groupBy(*READING).agg(F.array_sort(F.collect_set("loaded_at")).alias("times"))
    same = [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in READING]
    start = F.struct("last", F.array().cast("array<timestamp_ntz>").alias("kept"))

    def step(state, time):
        new = F.struct(time.alias("last"), F.concat(state["kept"], F.array(time)).alias("kept"))
        return F.when(state["last"].isNull() | (time > state["last"] + _days(DAYS)), new).otherwise(state)

    times = F.aggregate("times", start, step, lambda state: state["kept"])
    return copies.join(last, same, "left").select(*READING, F.explode_outer(times).alias("loaded_at")).where("loaded_at IS NOT NULL")


def start_without_resent(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the readings to ``table``, leaving out those sent again within ``DAYS``.

    The table itself is the memory: a micro-batch looks up only what was kept in the ``DAYS``
    before its first reading, a filter that reaches the files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.agg(F.min("loaded_at")).first()[0]
        if first is None:
            return
        kept = read_or_none(spark, table, KEPT_SCHEMA)
        kept = spark.createDataFrame([], KEPT_SCHEMA) if kept is None else kept
        recent = kept.where((F.col("batch") != str(batch_id)) & (F.col("loaded_at") >= _ntz(first) - _days(DAYS)))
        store_batch(without_resent(batch, recent), table, batch_id)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def read_kept(spark: SparkSession, table: str) -> DataFrame:
    kept = read_or_none(spark, table, KEPT_SCHEMA)
    return (spark.createDataFrame([], KEPT_SCHEMA) if kept is None else kept).select(*READING, "loaded_at")

"""Structured Streaming jobs over the readings feed.

Each job reads the feed as a file stream, keeps its running state in the query's
checkpoint and writes through an exactly-once sink, so stopping the query and starting
it again with the same checkpoint continues where it left off: input files already
processed are not read again and output already committed is not written twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pluvia import schemas
from pluvia.functions import year_of
from pluvia.operators import climate
from pluvia.operators.joins import join_countries
from pluvia.sources.observations import accepted_observations, parse_feed_lines, rejected_observations
from pluvia.streaming.tables import (
    null_safe_key_join,
    partition_filter,
    partition_values,
    read_or_none,
    upsert_by_key,
)

STATION_YEAR_SCHEMA = "station string, avg_prcp double, n_values bigint, yy int"
COUNTRY_YEAR_SCHEMA = "country string, avg_prcp double, yy int"


def read_observation_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The readings as a file stream with the declared schema.

    ``path`` is a folder of Parquet files or a glob; new files are picked up as they
    appear. ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(schemas.OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _start(writer, checkpoint: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_completion(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to drain their input."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


# ---------------------------------------------------------------------------------------
# Validated load

def start_stream_ingest(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Append accepted readings to a ``yy``-partitioned table and rejected ones to quarantine.

    Both go through Spark's file sink, whose commit log makes the output exactly once
    across restarts; each has its own checkpoint under ``checkpoint``.
    """
    return _start_load(accepted_observations(stream), rejected_observations(stream), table, quarantine, checkpoint, trigger)


def _start_load(accepted: DataFrame, rejected: DataFrame, table: str, quarantine: str, checkpoint: str,
                trigger: dict | None) -> list[StreamingQuery]:
    # Rows of a year meet before the write, or every task would add a file to every year.
    by_year = accepted.hint("rebalance", "yy").writeStream.format("parquet").outputMode("append").partitionBy("yy")
    others = rejected.writeStream.format("parquet").outputMode("append")
    return [_start(by_year.option("path", table), f"{checkpoint}/accepted", trigger),
            _start(others.option("path", quarantine), f"{checkpoint}/rejected", trigger)]


def read_feed_stream(spark: SparkSession, path: str, fmt: str = "text", max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of the headerless CSV feed as a file stream: text files, or Parquet with a ``line`` column."""
    reader = spark.readStream.format(fmt).schema("value string" if fmt == "text" else "line string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path).toDF("line")


def start_feed_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Append the readings of the CSV feed to a ``yy``-partitioned table and unusable lines, as written, to quarantine."""
    parsed = parse_feed_lines(lines)
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in schemas.REQUIRED_OBSERVATION_FIELDS])
    accepted = parsed.where(usable).drop("line").withColumn("yy", year_of("date"))
    return _start_load(accepted, parsed.where(~usable).select("line"), table, quarantine, checkpoint, trigger)


def read_feed_table(spark: SparkSession, table: str) -> DataFrame:
    """Readings of the streamed CSV feed."""
    schema = T.StructType(schemas.OBSERVATIONS_CSV.fields + [T.StructField("yy", T.IntegerType(), True)])
    return spark.read.schema(schema).parquet(table).select(*schema.names)


ACCEPTED_SCHEMA = T.StructType(schemas.OBSERVATIONS.fields + [T.StructField("yy", T.IntegerType(), True)])


def read_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """Accepted rows of the streamed load, read through the sink's commit log."""
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(table).select(*ACCEPTED_SCHEMA.names)


# ---------------------------------------------------------------------------------------
# Station-year and country-year means

def station_year_state(stream: DataFrame) -> DataFrame:
    """Running mean and count per station-year; Spark keeps sum and count in the state store."""
    prcp = climate.select_element(stream)
    return (prcp.groupBy("station", "yy")
            .agg(F.avg("prcp").alias("avg_prcp"), F.count("prcp").alias("n_values")))


def _station_year_writer(table: str, countries: DataFrame | None, country_table: str | None):
    def write(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        rows = updates.select("station", "avg_prcp", "n_values", "yy")
        upsert_by_key(spark, table, rows, ["station", "yy"], "yy", STATION_YEAR_SCHEMA)
        if countries is None:
            return
        # Country-years touched by this batch, recomputed from the current station-years.
        touched = (join_countries(rows.select("station", "yy"), countries)
                   .select("country", "yy").distinct())
        years = partition_values(touched, "yy")
        current = spark.read.schema(STATION_YEAR_SCHEMA).parquet(table).where(partition_filter("yy", years))
        recomputed = (null_safe_key_join(join_countries(current, countries), touched, ["country", "yy"], "left_semi")
                      .groupBy("country", "yy").agg(F.avg("avg_prcp").alias("avg_prcp"))
                      .select("country", "avg_prcp", "yy"))
        upsert_by_key(spark, country_table, recomputed, ["country", "yy"], "yy", COUNTRY_YEAR_SCHEMA)

    return write


def start_station_year_means(stream: DataFrame, table: str, checkpoint: str,
                             trigger: dict | None = None, countries: DataFrame | None = None,
                             country_table: str | None = None) -> StreamingQuery:
    """Keep a station-year means table current from the readings stream.

    Each micro-batch emits the station-years it changed (update mode) and upserts them
    into ``table`` by key, rewriting only the years touched. With ``countries`` the
    country-years those station-years belong to are recomputed into ``country_table``
    as unweighted means of the current station-year means. A replayed micro-batch
    carries the same values, so upserting it again changes nothing.
    """
    writer = (station_year_state(stream).writeStream.outputMode("update")
              .foreachBatch(_station_year_writer(table, countries, country_table)))
    return _start(writer, checkpoint, trigger)


def read_station_year_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(STATION_YEAR_SCHEMA).parquet(table).select("station", "yy", "avg_prcp", "n_values")


def read_country_year_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(COUNTRY_YEAR_SCHEMA).parquet(table).select("country", "yy", "avg_prcp")


# ---------------------------------------------------------------------------------------
# Station-year means closed at a cutoff

RUNNING_SCHEMA = ("station string, value_sum double, n_values bigint, n_counted bigint, n_late bigint, "
                  "last_loaded timestamp_ntz, yy int")
CLOSED_SCHEMA = "station string, avg_prcp double, n_late bigint, as_of timestamp_ntz, yy int"
CLOCK_SCHEMA = "clock timestamp_ntz, batch_id bigint"


def _cutoff(yy):
    """1 April of the year after ``yy``, 00:00, without time zone."""
    return F.make_timestamp_ntz(yy + 1, F.lit(4), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def _ntz(value):
    """A timestamp literal without time zone, independent of the session's zone."""
    return F.to_timestamp_ntz(F.lit(value.isoformat(sep=" ")))


def cutoff_state(stream: DataFrame) -> DataFrame:
    """Running per-station-year counts for the cutoff rule, kept in the state store.

    A reading counts when its ``loaded_at`` is before the cutoff of its year; the others
    are counted as late. ``last_loaded`` carries the arrival clock. The aggregation is
    built-in, so partial aggregates are combined before the state shuffle.
    """
    yy = year_of("date")
    counted = F.col("loaded_at") < _cutoff(yy)
    prcp = (stream.where((F.col("element") == F.lit(climate.PRCP)) & F.col("date").isNotNull())
            .select("station", yy.alias("yy"), "value", "loaded_at", counted.alias("counted")))
    return (prcp.groupBy("station", "yy")
            .agg(F.sum(F.when(F.col("counted"), F.col("value"))).cast("double").alias("value_sum"),
                 F.count(F.when(F.col("counted"), F.col("value"))).alias("n_values"),
                 F.count(F.when(F.col("counted"), F.lit(1))).alias("n_counted"),
                 F.count(F.when(~F.col("counted"), F.lit(1))).alias("n_late"),
                 F.max("loaded_at").alias("last_loaded")))


def _cutoff_writer(table: str, delay_seconds: int):
    running, closed, clock_log = f"{table}/_running", table, f"{table}/_clock"

    def write(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        rows = updates.select("station", "value_sum", "n_values", "n_counted", "n_late", "last_loaded", "yy")
        upsert_by_key(spark, running, rows, ["station", "yy"], "yy", RUNNING_SCHEMA)
        # The arrival clock: the latest load time seen, as of the batches before this one.
        log = read_or_none(spark, clock_log, CLOCK_SCHEMA)
        prev = None if log is None else log.where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0]
        now = updates.agg(F.max("last_loaded")).first()[0]
        clock = max([c for c in (prev, now) if c is not None], default=None)
        (spark.createDataFrame([(clock, batch_id)], CLOCK_SCHEMA)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(clock_log))
        if clock is None:
            return
        delay = F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
        horizon = _ntz(clock) - delay
        state = spark.read.schema(RUNNING_SCHEMA).parquet(running)
        is_closed = (_cutoff(F.col("yy")) <= horizon) & (F.col("n_counted") > 0)
        # Station-years that close with this batch, or that were closed and changed in it.
        newly = _cutoff(F.col("yy")) > (_ntz(prev) - delay) if prev is not None else F.lit(True)
        touched = null_safe_key_join(state.where(partition_filter("yy", partition_values(rows, "yy"))),
                                     rows.select("station", "yy"), ["station", "yy"], "left_semi")
        emit = (state.where(is_closed & newly).unionByName(touched.where(is_closed)).distinct()
                .select("station",
                        F.when(F.col("n_values") > 0, F.col("value_sum") / F.col("n_values")).alias("avg_prcp"),
                        "n_late", _ntz(clock).alias("as_of"), "yy"))
        upsert_by_key(spark, closed, emit, ["station", "yy"], "yy", CLOSED_SCHEMA)

    return write


def start_cutoff_means(stream: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None, delay_seconds: int = 86400) -> StreamingQuery:
    """Station-year means that close at 1 April of the following year.

    Running counts are upserted into ``<table>/_running`` each micro-batch. A station-year
    enters ``table`` once the arrival clock (latest ``loaded_at`` seen, less
    ``delay_seconds`` for readings arriving out of order) passes its cutoff; readings
    loaded after the cutoff only raise its ``n_late``; ``as_of`` is the clock when a row
    was last written. Station-years with no counted reading never appear. A replayed
    micro-batch rewrites the same rows.
    """
    writer = (cutoff_state(stream).writeStream.outputMode("update")
              .foreachBatch(_cutoff_writer(table, delay_seconds)))
    return _start(writer, checkpoint, trigger)


def read_cutoff_means(spark: SparkSession, table: str) -> DataFrame:
    """``station, yy, avg_prcp, n_late`` of closed station-years and, so far, of those still open."""
    columns = ["station", "yy", "avg_prcp", "n_late"]
    closed, running = read_or_none(spark, table, CLOSED_SCHEMA), read_or_none(spark, f"{table}/_running", RUNNING_SCHEMA)
    if closed is None or running is None:
        return spark.createDataFrame([], "station string, yy int, avg_prcp double, n_late bigint")
    mean = F.when(F.col("n_values") > 0, F.col("value_sum") / F.col("n_values"))
    still_open = (running.where(F.col("n_counted") > 0).withColumn("avg_prcp", mean)
                  .join(closed.select("station", "yy"), ["station", "yy"], "left_anti"))
    return closed.select(columns).unionByName(still_open.select(columns))

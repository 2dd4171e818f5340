"""Streaming and incremental jobs over a folder of input tables.

The streaming jobs read the readings table as a file stream and run until they have
caught up (``availableNow``); the incremental jobs replay the feed in ``loaded_at``
order, one decade of arrivals per batch, as a backfill of a fresh table would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvia.plans.tables import Tables
from pluvia.session import run_dir, table_path
from pluvia.streaming import incremental as inc
from pluvia.streaming import network, streams

# Arrival batches of the backfills: readings loaded in each decade form one batch.
BACKFILL_BOUNDARIES = ("1990-01-01", "2000-01-01", "2010-01-01", "2020-01-01")


# Input files of one micro-batch, so that a failure never repeats a whole backlog.
FILES_PER_TRIGGER = 1000


def _stream_path(tables_dir: str, name: str) -> str:
    # A pattern that matches this one name, so that a single-file table streams as a folder of files does.
    return table_path(tables_dir, name)[:-1] + "[t]"


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.read_observation_stream(spark, _stream_path(tables_dir, "observations"), FILES_PER_TRIGGER)


def stream_csv_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the headerless CSV feed, streamed into the readings table."""
    out = run_dir(spark, "stream_csv_feed")
    lines = streams.read_feed_stream(spark, _stream_path(tables_dir, "feed_lines"), "parquet", FILES_PER_TRIGGER)
    streams.run_to_completion(streams.start_feed_ingest(
        lines, f"{out}/observations", f"{out}/quarantine", f"{out}/checkpoint"))
    return streams.read_feed_table(spark, f"{out}/observations")


def stream_ingest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming validated load; returns the accepted rows committed to the table."""
    out = run_dir(spark, "stream_ingest_observations")
    streams.run_to_completion(streams.start_stream_ingest(
        _stream(spark, tables_dir), f"{out}/observations", f"{out}/quarantine", f"{out}/checkpoint"))
    return streams.read_stream_table(spark, f"{out}/observations")


def stream_station_year_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-year means kept current from the readings stream."""
    out = run_dir(spark, "stream_station_year_means")
    streams.run_to_completion([streams.start_station_year_means(
        _stream(spark, tables_dir), f"{out}/station_year", f"{out}/checkpoint")])
    return streams.read_station_year_table(spark, f"{out}/station_year")


def stream_country_year_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-year means kept current from the readings stream and the country list."""
    out = run_dir(spark, "stream_country_year_means")
    countries = Tables(spark, tables_dir).countries()
    streams.run_to_completion([streams.start_station_year_means(
        _stream(spark, tables_dir), f"{out}/station_year", f"{out}/checkpoint",
        countries=countries, country_table=f"{out}/country_year")])
    return streams.read_country_year_table(spark, f"{out}/country_year")


def stream_station_year_means_late_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-year means of readings loaded before 1 April of the following year, from the readings stream."""
    out = run_dir(spark, "stream_station_year_means_late_cutoff")
    streams.run_to_completion([streams.start_cutoff_means(
        _stream(spark, tables_dir), f"{out}/closed", f"{out}/checkpoint")])
    return streams.read_cutoff_means(spark, f"{out}/closed")


def stream_silent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms for stations of the dense network that sent nothing for 30 days, with the time they resumed."""
    out = run_dir(spark, "stream_silent_stations")
    stream = network.read_network_stream(spark, _stream_path(tables_dir, "network_readings"), FILES_PER_TRIGGER)
    streams.run_to_completion([network.start_silence_alarms(stream, f"{out}/silences", f"{out}/checkpoint")])
    return network.read_alarms(spark, f"{out}/silences")


def stream_without_resent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense network's readings without those sent again within 30 days."""
    out = run_dir(spark, "stream_without_resent_readings")
    stream = network.read_network_stream(spark, _stream_path(tables_dir, "network_readings"), FILES_PER_TRIGGER)
    streams.run_to_completion([network.start_without_resent(stream, f"{out}/readings", f"{out}/checkpoint")])
    return network.read_kept(spark, f"{out}/readings")


def refresh_station_year_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-year means maintained batch by batch over the feed in arrival order."""
    table = f"{run_dir(spark, 'refresh_station_year_means')}/station_year"
    for batch_id, batch in inc.batches_by_load_time(Tables(spark, tables_dir).observations(), BACKFILL_BOUNDARIES):
        inc.refresh_station_year_means(spark, batch, table, batch_id)
    return inc.read_station_year_means(spark, table)


def upsert_observation_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every reading, merged batch by batch over the feed in arrival order."""
    table = f"{run_dir(spark, 'upsert_observation_corrections')}/current"
    for batch_id, batch in inc.batches_by_load_time(Tables(spark, tables_dir).observations(), BACKFILL_BOUNDARIES):
        inc.upsert_observation_corrections(spark, batch, table, batch_id)
    return inc.read_current_readings(spark, table)


def refresh_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table maintained batch by batch over the feed, with the current catalogue."""
    t = Tables(spark, tables_dir)
    table = f"{run_dir(spark, 'refresh_features')}/features"
    stations = t.stations()
    for batch_id, batch in inc.batches_by_load_time(t.observations(), BACKFILL_BOUNDARIES):
        inc.refresh_features(spark, batch, stations, table, batch_id)
    return inc.read_feature_table(spark, table)

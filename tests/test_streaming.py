"""Streams stopped and restarted on growing input, and incremental tables fed in batches.

The final tables must equal one batch computation over all input, whatever the batch
boundaries, and replaying a batch or restarting a caught-up stream must change nothing.
"""

import glob

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvia import schemas
from pluvia.plans import history, training
from pluvia.plans.tables import Tables
from pluvia.streaming import incremental as inc
from pluvia.streaming import streams
from tests.frames import assert_same_rows, data_dir, rows_of_spark


@pytest.fixture(scope="module")
def odd(spark):
    d = data_dir("odd")
    return d, Tables(spark, d)


def _feed_in_parts(obs, folder, n_parts):
    """Write the readings as ``n_parts`` files, in ``loaded_at`` order, one part at a time."""
    ordered = obs.withColumn("part", F.ntile(n_parts).over(Window.orderBy("loaded_at", "station", "date")))
    for i in range(1, n_parts + 1):
        yield lambda i=i: ordered.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def _same(a, b):
    cols, got = rows_of_spark(a)
    _, want = rows_of_spark(b.select(*cols))
    assert_same_rows(got, want, cols)


def test_stream_ingest_restarts_exactly_once(spark, scratch, odd):
    _, t = odd
    src = f"{scratch}/src"
    for i, write_part in enumerate(_feed_in_parts(t.observations(), src, 3)):
        write_part()
        stream = streams.read_observation_stream(spark, f"{src}/*")
        streams.run_to_completion(streams.start_stream_ingest(
            stream, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ck"))
    # A restart with nothing new writes nothing.
    streams.run_to_completion(streams.start_stream_ingest(
        streams.read_observation_stream(spark, f"{src}/*"), f"{scratch}/table", f"{scratch}/quarantine",
        f"{scratch}/ck"))
    from pluvia.sources.observations import accepted_observations, rejected_observations
    _same(streams.read_stream_table(spark, f"{scratch}/table"), accepted_observations(t.observations()))
    assert spark.read.parquet(f"{scratch}/quarantine").count() == rejected_observations(t.observations()).count()


def test_stream_means_restart(spark, scratch, odd):
    _, t = odd
    src = f"{scratch}/src"
    for write_part in _feed_in_parts(t.observations(), src, 3):
        write_part()
        streams.run_to_completion([streams.start_station_year_means(
            streams.read_observation_stream(spark, f"{src}/*"), f"{scratch}/sy", f"{scratch}/ck",
            countries=t.countries(), country_table=f"{scratch}/cy")])
    from pluvia.operators import climate
    want = climate.station_year_mean(climate.select_element(t.observations()), with_count=True)
    _same(streams.read_station_year_table(spark, f"{scratch}/sy"), want)
    _same(streams.read_country_year_table(spark, f"{scratch}/cy"),
          history.country_history(t.observations(), t.countries()))


def test_cutoff_stream_restart(spark, scratch, odd):
    d, t = odd
    src = f"{scratch}/src"
    for write_part in _feed_in_parts(t.observations(), src, 3):
        write_part()
        streams.run_to_completion([streams.start_cutoff_means(
            streams.read_observation_stream(spark, f"{src}/*"), f"{scratch}/closed", f"{scratch}/ck")])
    from pluvia.streaming.jobs_sql import STATION_YEAR_MEAN_BEFORE_APRIL_CUTOFF
    from tests.frames import duck, rows_of_duck
    cols, got = rows_of_spark(streams.read_cutoff_means(spark, f"{scratch}/closed"))
    assert_same_rows(got, rows_of_duck(duck(d), STATION_YEAR_MEAN_BEFORE_APRIL_CUTOFF, cols), cols)


@pytest.mark.parametrize("boundaries", [("2000-01-01",), ("1985-06-01", "1999-12-31", "2011-03-01", "2023-07-15")])
def test_refresh_means_independent_of_batches(spark, scratch, odd, boundaries):
    _, t = odd
    table = f"{scratch}/means"
    batches = inc.batches_by_load_time(t.observations(), boundaries)
    for batch_id, batch in batches:
        assert inc.refresh_station_year_means(spark, batch, table, batch_id)
    # Replaying a batch is recognised and changes nothing.
    assert not inc.refresh_station_year_means(spark, batches[0][1], table, batches[0][0])
    from pluvia.operators import climate
    _same(inc.read_station_year_means(spark, table),
          climate.station_year_mean(climate.select_element(t.observations()), with_count=True))


def test_upsert_corrections_independent_of_batches(spark, scratch, odd):
    _, t = odd
    table = f"{scratch}/current"
    for batch_id, batch in inc.batches_by_load_time(t.observations(), ("1995-01-01", "2010-01-01", "2020-01-01")):
        inc.upsert_observation_corrections(spark, batch, table, batch_id)
    inc.upsert_observation_corrections(spark, t.observations().limit(0), table, "0001")
    from pluvia.operators.readings import current_readings
    _same(inc.read_current_readings(spark, table), current_readings(t.observations()))


def test_refresh_features_follows_catalogue_changes(spark, scratch, odd):
    _, t = odd
    table = f"{scratch}/features"
    stations = t.stations()
    # The first catalogue lacks a tenth of the stations and lists the rest 0.5 degrees off.
    first = (stations.where(F.abs(F.hash("station")) % 10 != 0)
             .withColumn("latitude", F.col("latitude") + F.lit(0.5)))
    batches = inc.batches_by_load_time(t.observations(), ("2000-01-01", "2012-01-01"))
    inc.refresh_features(spark, batches[0][1], first, table, batches[0][0])
    for batch_id, batch in batches[1:]:
        inc.refresh_features(spark, batch, stations, table, batch_id)
    assert not inc.refresh_features(spark, batches[-1][1], stations, table, batches[-1][0])
    _same(inc.read_feature_table(spark, table), training.feature_rows(t.observations(), stations))


def test_a_moved_station_leaves_the_files_of_other_years_alone(spark, scratch):
    # Readings and places made up for the test: station B reports in 2001 only.
    rows = [(s, y * 10000 + 101, "PRCP", 5, None, None, None, None, None) for s, y in (("A", 2000), ("A", 2001), ("B", 2001), ("A", 2002))]
    obs = spark.createDataFrame(rows, T.StructType([T.StructField(f.name, f.dataType) for f in schemas.OBSERVATIONS.fields]))

    def refresh(batch_id, batch, moved):
        stations = spark.createDataFrame([("A", 1.0, 1.0), ("B", moved, 2.0)], schemas.STATIONS)
        inc.refresh_features(spark, batch, stations, f"{scratch}/features", batch_id)
        files = glob.glob(f"{scratch}/features/rows/yy=*/*.parquet")
        return {y: {f for f in files if f"yy={y}/" in f} for y in (2000, 2001, 2002)}

    before = refresh("1", obs, 2.0)
    after = refresh("2", obs.limit(0), 3.0)
    assert [y for y in before if before[y] != after[y]] == [2001]
    assert sorted((r["station"], r["yy"], r["latitude"]) for r in inc.read_feature_table(spark, f"{scratch}/features").collect()) == [
        ("A", 2000, 1.0), ("A", 2001, 1.0), ("A", 2002, 1.0), ("B", 2001, 3.0)]


def test_features_of_delisted_stations_go(spark, scratch, odd):
    _, t = odd
    (first, batch), (second, rest) = inc.batches_by_load_time(t.observations(), ("2012-01-01",))
    inc.refresh_features(spark, batch, t.stations(), f"{scratch}/features", first)
    inc.refresh_features(spark, rest, t.stations().limit(0), f"{scratch}/features", second)
    assert inc.read_feature_table(spark, f"{scratch}/features").isEmpty()


def test_compacted_readings_take_further_batches(spark, scratch, odd):
    from pluvia.operators.readings import current_readings

    _, t = odd
    (first, batch), (second, rest) = inc.batches_by_load_time(t.observations(), ("2012-01-01",))
    inc.upsert_observation_corrections(spark, batch, f"{scratch}/a", first)
    inc.compact_current_readings(spark, f"{scratch}/a", f"{scratch}/b")
    assert not inc.upsert_observation_corrections(spark, batch, f"{scratch}/b", first)
    assert inc.upsert_observation_corrections(spark, rest, f"{scratch}/b", second)
    _same(inc.read_current_readings(spark, f"{scratch}/b"), current_readings(t.observations()))


def test_csv_feed_sets_unusable_lines_aside(spark, scratch):
    # Feed lines made up for the test, some of them broken on purpose.
    good = ['A,20200101,PRCP,5,,,S,0700\r', '"A",20200102,PRCP,M,,,S,"07,""x"""', "A,20200103,PRCP", "A,20200104, PRCP,12.5,,,S,7,more",
            'A,20200105,PRCP,99999999999,"",,,']
    bad = ["A,2020-01-01,PRCP,5,,,S,", ",20200101,PRCP,5,,,S,", "A", "station,date,element,value"]
    spark.createDataFrame([(x,) for x in good + bad + ["", "  "]], "line string").write.parquet(f"{scratch}/feed")
    for _ in range(2):
        lines = streams.read_feed_stream(spark, f"{scratch}/feed", "parquet")
        streams.run_to_completion(streams.start_feed_ingest(lines, f"{scratch}/table", f"{scratch}/aside", f"{scratch}/ck"))
    got = {tuple(r) for r in streams.read_feed_table(spark, f"{scratch}/table").collect()}
    assert got == {("A", 20200101, "PRCP", 5, None, None, "S", "0700", 2020), ("A", 20200102, "PRCP", None, None, None, "S", '07,"x"', 2020),
                   ("A", 20200103, "PRCP", None, None, None, None, None, 2020), ("A", 20200104, " PRCP", None, None, None, "S", "7", 2020),
                   ("A", 20200105, "PRCP", None, None, None, None, None, 2020)}
    assert sorted(r.line for r in spark.read.parquet(f"{scratch}/aside").collect()) == sorted(bad)

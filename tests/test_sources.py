"""Parsing and round trips of the text inputs and file outputs, odd lines included."""

import datetime as dt
import os

import pytest

from pluvia.sources import catalogue as cat
from pluvia.sources import files, models
from pluvia import schemas


def lines(spark, items):
    return spark.createDataFrame([(x,) for x in items], "line string")


# Catalogue lines with the usual defects, made up for the test (ids and names are not real stations).
ODD_STATION_LINES = [
    "",
    "    ",
    "\tAAX00000001  10.5000  20.2500  100.0    TAB LED",
    "  AAX00000002 -10.0000 -20.0000  -999.9 XX NAME\u00a0WITH NBSP",
    "AAX00000003",
    "AAX00000004  12.0000",
    "AAX00000005  ??.????  30.0000  10.0    BAD LATITUDE",
    "AAX00000006  1.5000  2.5000  3.0    SAME",
    "AAX00000006  1.5000  2.5000  3.0    SAME",
    "AAX00000006  1.5001  2.5000  3.0    MOVED",
    "AAX00000007\u00a045.0000\u00a0-7.0000 1.0 NBSP SEPARATED",
    "AAX00000008  1e1  NaN  3.0   NOT DECIMAL",
]


def test_read_stations_keeps_well_formed_lines(spark):
    got = [tuple(r) for r in cat.read_stations(lines(spark, ODD_STATION_LINES)).collect()]
    assert sorted(got) == sorted([
        ("AAX00000001", 10.5, 20.25),
        ("AAX00000002", -10.0, -20.0),
        ("AAX00000006", 1.5, 2.5),
        ("AAX00000006", 1.5, 2.5),
        ("AAX00000006", 1.5001, 2.5),
        ("AAX00000007", 45.0, -7.0),
    ])


def test_catalogue_report_counts_malformed_lines(spark):
    r = cat.catalogue_report(lines(spark, ODD_STATION_LINES)).first()
    assert (r.n_lines, r.n_blank, r.n_malformed, r.n_kept) == (12, 2, 4, 6)


def test_zero_defaults(spark):
    got = {r.station: (r.latitude, r.longitude)
           for r in cat.read_stations_zero_defaults(lines(spark, ODD_STATION_LINES)).collect()}
    assert got["AAX00000003"] == (0.0, 0.0)
    assert got["AAX00000004"] == (12.0, 0.0)
    assert got["AAX00000005"] == (None, 30.0)


# Country lines with trailing blanks, a carriage return, tabs and odd names, made up for the test.
ODD_COUNTRY_LINES = [
    "AA Alpha Land   ",
    "BB Beta, The\r",
    "\tCC  Gamma Islands",
    "DD Delta \"Old\" Harbour",
    "EE Épsilon",
    "ee Lower Case",
    "FF",
    "",
    "   ",
    "AA Alpha Land   ",
    "GG First Name",
    "GG Second Name",
]


def test_read_countries_full_names(spark):
    got = sorted(tuple(r) for r in cat.read_countries(lines(spark, ODD_COUNTRY_LINES)).collect())
    assert got == sorted([("AA", "Alpha Land"), ("AA", "Alpha Land"), ("BB", "Beta, The"), ("CC", "Gamma Islands"),
                          ("DD", 'Delta "Old" Harbour'), ("EE", "Épsilon"), ("ee", "Lower Case"),
                          ("GG", "First Name"), ("GG", "Second Name")])


def test_read_countries_first_token(spark):
    got = sorted(tuple(r) for r in cat.read_countries(lines(spark, ODD_COUNTRY_LINES), names="first_token").collect())
    assert ("BB", "Beta,") in got and ("CC", "Gamma") in got and ("FF", "First") not in got
    assert len(got) == 9


def test_station_text_round_trip(spark, scratch):
    stations = cat.read_stations(lines(spark, ODD_STATION_LINES))
    path = f"{scratch}/stations"
    files.write_station_text(stations, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(f"{path}/{parts[0]}") as fh:
        assert all(line.endswith(" \n") for line in fh)
    assert sorted(files.read_station_text(spark, path).collect()) == sorted(stations.collect())


def test_country_text_round_trip_keeps_names(spark, scratch):
    countries = cat.read_countries(lines(spark, ODD_COUNTRY_LINES + ["HH Two  Spaces Inside"]))
    path = f"{scratch}/countries"
    files.write_country_text(countries, path)
    assert sorted(files.read_country_text(spark, path).collect()) == sorted(countries.collect())


def test_quoted_csv_round_trip_is_exact(spark, scratch):
    rows = [("Beta, The", 1.0 / 3.0), ('Delta "Old" Harbour', 2.0 ** -40), ("Épsilon", 123456789.123456789),
            ("Plain", None)]
    df = spark.createDataFrame(rows, files.COUNTRY_VALUE_CSV)
    files.write_single_csv(df, f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv", files.COUNTRY_VALUE_CSV)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_write_modes(spark, scratch):
    df = spark.range(3)
    files.write_table(df, f"{scratch}/t")
    with pytest.raises(Exception):
        files.write_table(df, f"{scratch}/t")
    files.write_table(spark.range(5), f"{scratch}/t", mode="overwrite")
    assert spark.read.parquet(f"{scratch}/t").count() == 5


def test_features_legacy_layout(spark, scratch):
    legacy = spark.createDataFrame([(1.5, "S1", 2000, 10.0, "-20.25")],
                                   "avg_prcp double, station string, yy bigint, latitude double, longitude string")
    legacy.write.parquet(f"{scratch}/legacy")
    got = files.read_features(spark, f"{scratch}/legacy")
    assert got.schema.simpleString() == schemas.FEATURES.simpleString()
    assert tuple(got.first()) == (1.5, "S1", 2000, 10.0, -20.25)


def test_model_store_round_trip(spark, scratch):
    rows = [dict(model_id=7, preset="final", trained_at=dt.datetime(2025, 1, 2, 3, 4, 5), scale=3.0,
                 weights=[0.1, -0.2, 0.3], intercept=0.05, label_min=1.0, label_max=9.0, year_min=1990.0,
                 year_max=2050.0, lat_min=-1.0, lat_max=1.0, lon_min=-2.0, lon_max=2.0, iterations=None,
                 converged=None)]
    df = spark.createDataFrame(rows, schemas.MODELS)
    models.save_models(df, f"{scratch}/models")
    back = models.load_models(spark, f"{scratch}/models")
    assert back.collect() == df.collect()


def test_read_observations_from_headerless_csv(spark, scratch):
    from pluvia.sources.observations import read_observations
    from tests.conftest import FIXTURE_READINGS, fixture_readings

    path = f"{scratch}/daily.csv"
    with open(path, "w") as fh:
        fh.write(FIXTURE_READINGS + "\nBADROW,notadate,PRCP,1,,,,\n")
    got = read_observations(spark, path, fmt="csv")
    assert got.columns == schemas.OBSERVATION_COLUMNS
    rows = [tuple(r) for r in got.collect()]
    want = [r[:8] + (None,) for r in fixture_readings()] + [("BADROW", None, "PRCP", 1, None, None, None, None, None)]
    assert sorted(rows, key=str) == sorted(want, key=str)

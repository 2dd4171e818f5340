import datetime as dt
import tempfile

import pytest
from pyspark.sql import SparkSession

from pluvia import schemas


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="pluvia-tests-", dir="/tmp")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    yield s


@pytest.fixture
def scratch():
    """A new folder for one test's output."""
    return tempfile.mkdtemp(prefix="pluvia-test-", dir="/tmp")


LOADED = dt.datetime(2002, 6, 1, 12, 0, 0)

# Hand-sized readings made up for the tests: PRCP with a flagged reading, a NULL, an all-NULL
# year, a station without a country and one missing from the catalogue.
FIXTURE_READINGS = """\
USC00000001,20000101,PRCP,10,,,0,0700
USC00000001,20000102,PRCP,20,,,0,0700
USC00000001,20001231,PRCP,30,,X,0,0700
USC00000001,20000101,TMAX,250,,,0,0700
USC00000001,20010101,PRCP,2,,,0,
USC00000001,20010102,PRCP,3,,,0,
USC00000002,20000615,PRCP,100,,,0,
USC00000002,20000616,PRCP,,,,0,
UKM00000003,20000301,PRCP,0,T,,E,
UKM00000003,20000302,PRCP,6,,,E,
GAM00000004,20000801,PRCP,40,,,S,
GAM00000004,20010801,PRCP,,,,S,
ZZM00000006,20000101,PRCP,8,,,S,
FRM00000007,20000101,PRCP,6,,,E,"""

# Catalogue and country lines made up for the tests.
FIXTURE_STATIONS = [
    "USC00000001  40.0000 -100.0000  500.0 KS PLAINS ONE",
    "USC00000002  30.0000  -90.0000    5.0 LA DELTA TWO",
    "UKM00000003  50.0000    0.0000   20.0    CHANNEL THREE",
    "GAM00000004  10.0000  -20.0000   30.0    RIVER FOUR",
    "CSM00000005  10.0000 -120.0000  900.0    NO READINGS",
    "ZZM00000006 -20.0000  100.0000   10.0    NO COUNTRY",
]

FIXTURE_COUNTRIES = ["US United States", "UK United Kingdom", "GA Gambia, The", "CS Costa Rica", "FR France"]


def _int(v):
    return int(v) if v != "" else None


def _str(v):
    return v if v != "" else None


def fixture_readings():
    rows = []
    for line in FIXTURE_READINGS.splitlines():
        f = line.split(",")
        rows.append((f[0], _int(f[1]), f[2], _int(f[3]), _str(f[4]), _str(f[5]), _str(f[6]), _str(f[7]), LOADED))
    return rows


def write_tables(spark, folder, readings, station_lines, country_lines, models=None):
    spark.createDataFrame(readings, schemas.OBSERVATIONS).write.parquet(f"{folder}/observations.parquet")
    spark.createDataFrame([(x,) for x in station_lines], "line string").write.parquet(f"{folder}/station_lines.parquet")
    spark.createDataFrame([(x,) for x in country_lines], "line string").write.parquet(f"{folder}/country_lines.parquet")
    spark.createDataFrame(models or [], schemas.MODELS).write.parquet(f"{folder}/saved_models.parquet")
    return folder


# A model whose unscaled prediction is 1 + latitude / 10.
LATITUDE_MODEL = dict(model_id=1, preset="exact", trained_at=dt.datetime(2024, 1, 1), scale=1.0,
                      weights=[0.0, 1.0, 0.0], intercept=1.0, label_min=0.0, label_max=1.0,
                      year_min=1990.0, year_max=2050.0, lat_min=0.0, lat_max=10.0, lon_min=-180.0,
                      lon_max=180.0, iterations=None, converged=None)


@pytest.fixture(scope="session")
def fixture_dir(spark):
    folder = tempfile.mkdtemp(prefix="pluvia-fixture-", dir="/tmp")
    return write_tables(spark, folder, fixture_readings(), FIXTURE_STATIONS, FIXTURE_COUNTRIES, [LATITUDE_MODEL])

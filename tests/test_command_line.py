"""The command line runs each pipeline end to end on files."""

import os

from pluvia.__main__ import parser, run
from tests.conftest import FIXTURE_COUNTRIES, FIXTURE_READINGS, FIXTURE_STATIONS


def _files(folder):
    paths = {}
    for name, text in (("daily.csv", FIXTURE_READINGS), ("stations.txt", "\n".join(FIXTURE_STATIONS)),
                       ("countries.txt", "\n".join(FIXTURE_COUNTRIES))):
        paths[name] = os.path.join(folder, name)
        with open(paths[name], "w") as fh:
            fh.write(text + "\n")
    return paths


def test_pipelines_from_the_command_line(spark, scratch):
    f = _files(scratch)
    common = ["--observations", f["daily.csv"], "--observations-format", "csv"]

    def go(*argv):
        return run(parser().parse_args(list(argv)), spark)

    msg = go("history-by-country", *common, "--countries", f["countries.txt"], "--output", f"{scratch}/h")
    assert msg.startswith("6 country-years")
    go("prepare-stations", "--stations", f["stations.txt"], "--output", f"{scratch}/p")
    assert spark.read.parquet(f"{scratch}/p/stations").count() == 6
    go("build-features", *common, "--stations", f["stations.txt"], "--output", f"{scratch}/b")
    msg = go("train-and-evaluate", "--features", f"{scratch}/b/features", "--preset", "exact",
             "--output", f"{scratch}/t")
    assert "test mean squared error" in msg
    go("forecast-by-station", "--stations", f["stations.txt"], "--models", f"{scratch}/t/model", "--year", "2016",
       "--output", f"{scratch}/s")
    assert spark.read.csv(f"{scratch}/s/2016").count() == 6
    go("forecast-by-country-saved-model", "--stations", f["stations.txt"], "--countries", f["countries.txt"],
       "--models", f"{scratch}/t/model", "--year", "2020", "--output", f"{scratch}/m")
    assert spark.read.csv(f"{scratch}/m/prediction/2020").count() == 4
    msg = go("forecast-by-country", *common, "--stations", f["stations.txt"], "--countries", f["countries.txt"],
             "--year", "2020", "--output", f"{scratch}/c")
    assert msg.startswith("4 countries forecast")

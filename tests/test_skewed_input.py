"""A station holding a third of the rows and a reading sent many times, against pandas."""

import datetime as dt

import numpy as np
import pandas as pd

from pluvia import schemas
from pluvia.operators import climate, readings


def _skewed_rows():
    # Readings made up for the test: station HOT holds a third of the rows, hourly, and one
    # reading of station B is delivered 200 times with two load times.
    rng = np.random.default_rng(3)
    rows = []
    t0 = dt.datetime(2020, 1, 1)
    for i in range(1200):
        st = f"S{i % 40:02d}"
        rows.append((st, 20200101 + (i % 28), "PRCP", int(rng.integers(0, 50)), None, None, "S", None,
                     t0 + dt.timedelta(minutes=i)))
    for i in range(900):
        rows.append(("HOT", 20200101 + (i // 24) % 28, "PRCP", int(rng.integers(0, 5)), None,
                     "X" if i % 97 == 0 else None, "S", f"{i % 24:02d}00", t0 + dt.timedelta(minutes=i)))
    for k in range(200):
        rows.append(("B", 20200105, "PRCP", 7 if k < 150 else 9, None, None, "S", "0700",
                     t0 + dt.timedelta(days=1 if k < 150 else 2)))
    return rows


def test_means_and_profiles_on_skewed_input(spark):
    rows = _skewed_rows()
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS).repartition(7)
    pdf = pd.DataFrame(rows, columns=schemas.OBSERVATION_COLUMNS)
    pdf["yy"] = pdf.date // 10000

    got = {(r.station, r.yy): r.avg_prcp for r in climate.station_year_mean(climate.select_element(obs)).collect()}
    want = pdf.groupby(["station", "yy"]).value.mean().to_dict()
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)

    q = {r.station: (r.n_rows, r.n_qflag, r.n_repeated) for r in climate.quality_flag_counts(obs).collect()}
    dup = pdf.drop(columns="yy").astype(str).duplicated().groupby(pdf.station).sum()
    assert q["HOT"] == (900, int(pdf[pdf.station == "HOT"].qflag.notna().sum()), int(dup["HOT"]))
    assert q["B"] == (200, 0, 198)

    cur = {(r.station, r.date, r.obstime): r.value for r in readings.current_readings(obs).collect()}
    assert cur[("B", 20200105, "0700")] == 9
    assert len(cur) == len(pdf.drop_duplicates(["station", "date", "element", "obstime"]))

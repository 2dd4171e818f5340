"""Dry spells and drought years on built rows, against plain-Python answers."""

import datetime as dt

from pyspark.sql import functions as F

from pluvia import schemas
from pluvia.operators import climate
from pluvia.plans.history import station_year_means
from pluvia.plans.training import feature_rows

T0 = dt.datetime(2021, 1, 1)


def reading(station, date, value, obstime=None, element="PRCP", qflag=None):
    return (station, date, element, value, None, qflag, "S", obstime, T0)


def test_dry_spells(spark):
    # Readings made up for the test.
    rows = [
        # Station A: 2020-02-27..03-02 dry (below 10, or 1 mm) except 03-01 wet; 02-29 exists in 2020.
        reading("A", 20200227, 9), reading("A", 20200228, 0), reading("A", 20200229, 0),
        reading("A", 20200301, 10), reading("A", 20200302, 0),
        # A day reported twice: one hourly reading wet makes the day wet.
        reading("A", 20200310, 0, "0100"), reading("A", 20200310, 30, "0200"),
        # Missing marker, NULL value and an impossible day are not usable days.
        reading("A", 20200311, -9999), reading("A", 20200312, None), reading("A", 20200230, 0),
        reading("A", 20200313, 0), reading("A", 20200314, 0),
        # Other elements do not count.
        reading("A", 20200315, 0, element="TMAX"),
        # Nor does a reading that failed a quality check.
        reading("A", 20200315, 0, qflag="X"),
        # Station B: one dry day, then a gap, then two dry days; and a wet-only year.
        reading("B", 20190101, 0), reading("B", 20190103, 0), reading("B", 20190104, 0),
        reading("B", 20180101, 70),
    ]
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    got = {(r.station, r.yy): (r.n_days, r.n_dry_days, r.max_dry_spell)
           for r in climate.consecutive_dry_days(climate.valid_daily_precipitation(obs)).collect()}
    assert got == {
        ("A", 2020): (8, 6, 3),   # 02-27..02-29 is the longest run; 03-13..03-14 is two
        ("B", 2019): (3, 3, 2),
        ("B", 2018): (1, 0, 0),
    }


def test_drought_flags(spark, fixture_dir):
    from pluvia.plans import drought

    got = {(r.country, r.yy): (r.ratio, r.is_drought) for r in drought.country_drought_years(spark, fixture_dir).collect()}
    # United States without the flagged reading: 57.5 in 2000 and 2.5 in 2001, median 30.
    assert got[("United States", 2001)] == (2.5 / 30, True)
    assert got[("United States", 2000)] == (57.5 / 30, False)
    assert ("Gambia, The", 2001) not in got


def test_covered_means_need_enough_reading_days(spark):
    # Readings made up for the test: C reports 300 distinct days (one of them twice and one
    # NULL on an extra day), D reports 299 days.
    start = dt.date(2020, 1, 1)
    days = [int((start + dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range(301)]
    rows = [reading("C", d, 2) for d in days[:300]] + [reading("C", days[0], 4, "1200"), reading("C", days[300], None)]
    rows += [reading("D", d, 1) for d in days[:299]] + [reading("D", 20200230, 1)]
    # E's last days hold only a marker and a failed reading.
    rows += [reading("E", d, 1) for d in days[:298]] + [reading("E", days[298], -9999), reading("E", days[299], 1, qflag="X")]
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    got = {r.station: (r.n_days, r.n_values) for r in climate.station_year_mean_covered(obs, 300).collect()}
    # D's impossible day 20200230 counts as written, which lifts it to 300 distinct dates.
    assert got == {"C": (300, 301), "D": (300, 300)}
    assert {r.station for r in climate.station_year_mean_covered(obs, 301).collect()} == set()

    stations = spark.createDataFrame([(s, 1.0, 2.0) for s in "CDE"], "station string, latitude double, longitude double")
    assert {r.station for r in feature_rows(obs, stations).collect()} == {"C", "D", "E"}
    assert {r.station for r in feature_rows(obs, stations, min_days=300).collect()} == {"C", "D"}
    assert station_year_means(obs, min_days=300).count() == 2


def test_absurd_readings_and_markers_do_not_move_drought_flags(spark, scratch):
    from pluvia.plans import drought
    from tests.conftest import write_tables

    # Readings made up for the test: ten ordinary years, one dry one, and values no gauge can give.
    rows = [reading("USC00000001", y * 10000 + 101, 20) for y in range(2000, 2010)] + [reading("USC00000001", 20100101, 5)]
    rows += [reading("USC00000001", 20030102, 99_999), reading("USC00000001", 20040102, -9999), reading("USC00000001", 20100102, -9999)]
    write_tables(spark, scratch, rows, [], ["US United States"])
    got = {r.yy: (r.normal, r.is_drought) for r in drought.country_drought_years(spark, scratch).collect()}
    assert got == {y: (20.0, y == 2010) for y in range(2000, 2011)}


def test_undated_means_count_as_a_year_of_the_trend(spark, scratch):
    from pluvia.plans import history
    from tests.conftest import write_tables

    # Readings made up for the test.
    write_tables(spark, scratch, [reading("USC00000001", 20000101, 10), reading("USC00000001", 20020101, 20)], [], ["US United States"])
    undated = spark.read.parquet(f"{scratch}/observations.parquet").limit(1).withColumn("date", F.lit(None).cast("int"))
    undated.withColumn("value", F.lit(90)).write.mode("append").parquet(f"{scratch}/observations.parquet")
    assert tuple(history.country_year_trend(spark, scratch).first()) == ("United States", 3, 5.0, 2000, 2002)


def test_precipitation_index_follows_the_fitted_gamma_distribution(spark):
    import math
    from statistics import NormalDist

    from pluvia.plans import drought

    assert math.isclose(drought.gamma_share(1.0, 0.7), 1 - math.exp(-0.7), rel_tol=1e-13)
    assert math.isclose(drought.gamma_share(2.0, 30.0), 1 - 31 * math.exp(-30), rel_tol=1e-13)
    assert drought.gamma_share(3.0, 1e6) == 1.0

    # Monthly means made up for the test: country A varies, B never does, C lacks each February.
    rows = [("A", 2000 + y, m, float((y * 7 + m * 3) % 11)) for y in range(12) for m in range(1, 13)]
    rows += [("B", 2000 + y, m, 5.0) for y in range(12) for m in range(1, 13)]
    rows += [("C", 2000 + y, m, 5.0 + y) for y in range(12) for m in range(1, 13) if m != 2]
    got = drought.precipitation_index(spark.createDataFrame(rows, "country string, yy int, mm int, prcp double")).collect()
    value = {(y, m): p for c, y, m, p in rows if c == "A"}
    june = {y: sum(value[y, m] for m in (4, 5, 6)) / 3 for y in range(2000, 2012)}
    mean = sum(june.values()) / 12
    a = math.log(mean) - sum(map(math.log, june.values())) / 12
    shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
    found = {r.yy: r for r in got if r.country == "A" and r.mm == 6}
    assert set(found) == set(june)
    for y, p in june.items():
        want = NormalDist().inv_cdf(drought.gamma_share(shape, p * shape / mean))
        assert math.isclose(found[y].prcp_3m, p) and math.isclose(found[y].spi, max(-3.09, min(3.09, want)), abs_tol=1e-9)
    assert {r.spi for r in got if r.country == "B"} == {None}
    assert {r.mm for r in got if r.country == "C"} == {1, 5, 6, 7, 8, 9, 10, 11, 12}
    assert (2000, 1) not in {(r.yy, r.mm) for r in got}


def test_droughts_are_unbroken_runs_of_dry_months(spark):
    from pluvia.plans import drought

    # Index values made up for the test.
    rows = [("A", 2000, 11, -0.5), ("A", 2000, 12, -1.0), ("A", 2001, 1, -0.25),  # across the new year
            ("A", 2001, 2, 0.0), ("A", 2001, 3, -2.0), ("A", 2001, 4, None), ("A", 2001, 5, -1.5),
            ("A", 2001, 7, -1.25), ("A", 2001, 8, -0.25),  # June is missing
            ("A", 2002, 1, -0.9), ("A", 2002, 2, -0.99),  # never dry enough
            ("B", 2000, 12, -3.0), ("C", 2000, 1, 1.5)]
    got = drought.drought_events(spark.createDataFrame(rows, "country string, yy int, mm int, spi double"))
    assert [f"{n} {t}" for n, t in got.dtypes] == [
        "country string", "first_month int", "last_month int", "n_months bigint", "severity double", "lowest_spi double"]
    assert sorted(map(tuple, got.collect())) == [
        ("A", 200011, 200101, 3, 1.75, -1.0), ("A", 200103, 200103, 1, 2.0, -2.0), ("A", 200105, 200105, 1, 1.5, -1.5),
        ("A", 200107, 200108, 2, 1.5, -1.25), ("B", 200012, 200012, 1, 3.0, -3.0)]

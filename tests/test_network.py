"""Comparisons with nearby stations, against plain-Python versions and values worked out by hand."""

import datetime as dt
import math
import random
from statistics import mean, median

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pluvia.operators import network
from pluvia.operators.neighbours import nearest, stations_nearby
from pluvia.plans import network as jobs
from pluvia.plans import overview, overview_sql, questions
from tests.frames import data_dir, duck

PLACE = "station string, latitude double, longitude double"
# Stations and readings in this file are made up for the tests.


def km(a, b):
    p, q, x = math.radians(a[1]), math.radians(b[1]), math.radians(b[2] - a[2])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(x / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def places(n, seed=1):
    rng = random.Random(seed)
    corners = [(90.0, 0.0), (-90.0, 50.0), (89.8, 170.0), (89.8, -10.0), (0.0, 180.0), (0.0, -180.0), (0.1, -179.9), (60.0, 179.95), (60.0, -179.9)]
    spots = corners + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n)] + [(10 + rng.random() / 2, 20 + rng.random() / 2) for _ in range(n)]
    return [(f"S{i}", *spot) for i, spot in enumerate(spots)]


def test_stations_nearby_on_the_whole_globe(spark):
    rows = places(40)
    got = {r["station"]: r["near"] for r in stations_nearby(spark.createDataFrame(rows, PLACE), 50).collect()}
    want = {a[0]: sorted(b[0] for b in rows if a != b and km(a, b) <= 50) for a in rows}
    assert got == {s: near for s, near in want.items() if near}


@pytest.mark.parametrize("count", [60, 4, 0])
def test_nearest_sources_with_ties(spark, count):
    some = places(40, 2)
    sources = [*some[:count], *(("T" + s, a, b) for s, a, b in some[:count // 3])]
    targets = [*places(12, 3), ("X", *some[20][1:])]
    found = nearest(spark.createDataFrame(targets, PLACE), spark.createDataFrame(sources, PLACE), 5).collect()
    for t in targets:
        away = sorted((round(km(t, s), 6), s[0]) for s in sources)
        want = [s for d, s in away if d <= away[min(5, len(away)) - 1][0] or d <= 0.001]
        assert sorted(r["other_station"] for r in found if r["station"] == t[0]) == sorted(want)


def test_estimates_by_hand(spark):
    lines = [("A", 0.0, 0.0), ("B", 0.0, 3.0), ("C", 0.0, 1.0), ("C", 0.0, 1.0), ("D", 0.0, 3.0), ("E", 95.0, 0.0)]
    means = [("A", 2000, 10.0), ("A", 2001, 30.0), ("B", 2000, 60.0)]
    got = {r["station"]: (r["avg_prcp"], r["nearest_km"]) for r in jobs.rain_estimates(
        spark.createDataFrame(lines, PLACE), spark.createDataFrame(means, "station string, yy int, avg_prcp double")).collect()}
    degree = 2 * math.pi * 6371 / 360
    assert set(got) == {"C", "D"}
    assert got["C"] == (pytest.approx((20 / 1 + 60 / 4) / (1 + 1 / 4)), pytest.approx(degree)) and got["D"] == (60.0, 0.0)


def plain_breaks(x, first=0):
    n = len(x)
    if n < 2:
        return []
    rank = [(sum(b < a for b in x) + 1 + sum(b <= a for b in x)) / 2 for a in x]
    u = [2 * sum(rank[:k]) - k * (n + 1) for k in range(1, n)]
    k = [abs(v) for v in u].index(max(map(abs, u))) + 1
    p = 2 * math.exp(-6 * u[k - 1] ** 2 / (n**3 + n**2))
    return [] if p >= 0.01 else plain_breaks(x[:k], first) + [(first + k, p, mean(x[:k]), mean(x[k:]))] + plain_breaks(x[k:], first + k)


def test_breaks_match_a_plain_test():
    rng = random.Random(4)
    series = [[1.0], [1.0] * 30]
    for _ in range(200):
        steps = [rng.choice([1, 1, 1.5, 0.6]) for _ in range(4)]
        series.append([round(steps[i // 12] * rng.uniform(0.8, 1.2), 1) for i in range(rng.randint(2, 48))])
    found = 0
    for x in series:
        got, want = network.breaks_in(x), plain_breaks(x)
        assert [b["at"] for b in got] == [w[0] for w in want]
        assert [v for b in got for v in (b["p_value"], b["before"], b["after"])] == pytest.approx([v for w in want for v in w[1:]])
        found += len(got)
    assert found > 100


def test_a_moved_gauge_breaks_its_record(spark):
    rng = random.Random(5)
    days = [(y, y * 10000 + m * 100 + d) for y in range(1990, 2015) for m in range(1, 13) for d in range(1, 27)]
    weather = [rng.choice([0, 0, 20, 80, 300]) for _ in days]
    # Station A measures half as much from 2004 on; the climate of all changes in 1998.
    rows = [(s, date, round(w * (2 if y >= 1998 else 1) * (0.5 if s == "A" and y >= 2004 else 1)))
            for s in "ABCD" for (y, date), w in zip(days, weather)]
    accepted = spark.createDataFrame(rows, "station string, date int, value int")
    near = spark.createDataFrame([(s, [o for o in "ABCD" if o != s]) for s in "ABCD"], "station string, near array<string>")
    assert [(r["station"], r["yy"], r["before"], r["after"]) for r in network.station_breaks(accepted, near).collect()] == [
        ("A", 2004, pytest.approx(1), pytest.approx(0.5))]


def test_return_levels():
    equal = network.levels_of_maxima([300] * 25)
    assert equal == [300, 300, 300]
    rng = random.Random(6)
    # Maxima drawn from a Gumbel distribution come back near its own levels.
    maxima = sorted(500 - 100 * math.log(-math.log(rng.random())) for _ in range(20_000))
    want = [500 - 100 * math.log(-math.log(1 - 1 / t)) for t in (10, 50, 100)]
    assert network.levels_of_maxima(maxima) == pytest.approx(want, rel=0.03)
    for _ in range(300):
        levels = network.levels_of_maxima(sorted(rng.choice([0, 5, 80, 900, 901]) + rng.random() for _ in range(20)))
        assert levels == sorted(levels)


def plain_regimes(profiles, k):
    def away(p, c):
        return math.sqrt(sum((a - b) ** 2 for a, b in zip(p, c)))

    names = sorted(profiles)
    middle = [mean(profiles[n][i] for n in names) for i in range(12)]
    centres = [profiles[min(names, key=lambda n: (round(away(profiles[n], middle), 9), n))]]
    while len(centres) < k:
        far = max(names, key=lambda n: min(away(profiles[n], c) for c in centres))
        if min(away(profiles[far], c) for c in centres) == 0:
            break
        centres.append(profiles[far])
    placed = None
    while True:
        now = {n: min(range(len(centres)), key=lambda i: away(profiles[n], centres[i])) for n in names}
        if now == placed:
            return {n: (i + 1, pytest.approx(away(profiles[n], centres[i]), abs=1e-9)) for n, i in now.items()}
        placed = now
        for i, _ in enumerate(centres):
            if own := [profiles[n] for n in names if now[n] == i]:
                centres[i] = [mean(p[m] for p in own) for m in range(12)]


@pytest.mark.parametrize("kinds", [0, 1, 3, 40])
def test_regimes_match_plain_clustering(spark, kinds):
    rng = random.Random(7)
    shapes = [[rng.uniform(0, 100) for _ in range(12)] for _ in range(kinds)]
    profiles = {f"S{i:02d}": shapes[i % kinds] for i in range(40)} if kinds else {}
    df = spark.createDataFrame(list(profiles.items()), "station string, profile array<double>")
    got = {r["station"]: (r["regime"], r["distance"]) for r in network.rainfall_regimes(df).collect()}
    assert got == (plain_regimes(profiles, 4) if kinds else {})


def test_stations_without_neighbours_are_never_suspect(spark):
    loaded = dt.datetime(2020, 1, 2)
    rows = [("A", 20200101, 5000, loaded), ("A", None, 3, loaded), ("A", 20200102, -9999, loaded), ("A", 20200102, None, loaded)]
    readings = spark.createDataFrame(rows * 2, "station string, date int, value int, loaded_at timestamp_ntz")
    near = stations_nearby(spark.createDataFrame([("A", 0.0, 0.0)], PLACE), 50)
    assert [tuple(r) for r in network.compared_values(network.daily_values(readings), near).collect()] == [("A", 20200101, 5000, 0, None, None, False)]
    assert network.completed_days(readings.limit(0), near).count() == 0


def rows_exploded(df):
    """Runs ``df`` and counts the rows that its explode steps made."""
    def made(node):
        name = node.nodeName()
        if name.startswith("AdaptiveSparkPlan"):
            return made(node.executedPlan())
        if "QueryStage" in name:
            return made(node.plan())
        own = node.metrics().apply("numOutputRows").value() if name == "Generate" else 0
        return own + sum(made(node.children().apply(i)) for i in range(node.children().size()))

    df.collect()
    return made(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("job", [network.compared_values, network.completed_days])
def test_values_are_not_copied_one_by_one_to_each_neighbour(spark, job):
    names, loaded = [f"S{i:02d}" for i in range(12)], dt.datetime(2020, 2, 1)
    rows = [(s, 20200101 + d, 10 * d, loaded) for s in names for d in range(31)]
    daily = network.daily_values(spark.createDataFrame(rows, "station string, date int, value int, loaded_at timestamp_ntz"))
    near = spark.createDataFrame([(s, [o for o in names if o != s]) for s in names], "station string, near array<string>")
    assert rows_exploded(job(daily, near)) < len(names) * len(rows) / 2


def test_no_task_takes_most_of_the_readings(spark, monkeypatch):
    monkeypatch.setattr(network, "READINGS", 100)
    loaded = dt.datetime(2020, 2, 1)
    rows = [(s, 20200000 + 100 * m + d, d, loaded) for s in "ABCDE" for m in range(1, 13) for d in range(1, 29)]
    daily = network.daily_values(spark.createDataFrame(rows, "station string, date int, value int, loaded_at timestamp_ntz"))
    taken = [r["count"] for r in daily.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(taken) == len(rows) and max(taken) < len(rows) / 3


def test_comparing_makes_no_copies_for_neighbours(spark):
    names, loaded = [f"S{i:02d}" for i in range(12)], dt.datetime(2020, 2, 1)
    rows = [(s, 20200101 + d, 10 * d, loaded) for s in names for d in range(31)]
    daily = network.daily_values(spark.createDataFrame(rows, "station string, date int, value int, loaded_at timestamp_ntz"))
    near = spark.createDataFrame([(s, [o for o in names if o != s]) for s in names], "station string, near array<string>")
    assert rows_exploded(network.compared_values(daily, near)) <= len(rows)


@pytest.mark.parametrize("pairs", [3, 50_000])
def test_a_stretch_matches_plain_medians(monkeypatch, pairs):
    monkeypatch.setattr(network, "PAIRS", pairs)
    rng = random.Random(8)
    names = [f"S{i:02d}" for i in range(20)]
    near = {s: rng.sample([o for o in [*names, "silent"] if o != s], rng.choice([0, 1, 2, 5, 5, 12])) for s in names}
    values = {s: [rng.choice([None, 0, 3, 40, 500]) for _ in range(10)] for s in names}
    table = pa.table({"station": names, "stretch": pa.array([2020010] * 20, pa.int32()), "values": pa.array(values.values(), pa.list_(pa.int32())),
                      "near": pa.array(near.values(), pa.list_(pa.string()))})
    want = []
    for s in names:
        for day, value in enumerate(values[s]):
            roots = [math.sqrt(values[o][day]) for o in near[s] if o in values and values[o][day] is not None]
            centre = median(roots) if roots else None
            if value is not None:
                want.append((s, 20200100 + day, value, len(roots), centre, median(abs(r - centre) for r in roots) if roots else None))
    assert [tuple(r.values()) for r in network.compared_stretch(table).to_pylist()] == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_keep_their_allowed_error(spark, scale):
    found = {r["country"]: r for r in overview.country_rain_profile(spark, data_dir(scale)).collect()}
    exact = duck(data_dir(scale)).execute(overview_sql.COUNTRY_RAIN_PROFILE).fetchall()
    assert len(found) == len(exact) > 0
    for country, n, most, days, values in exact:
        r = found[country]
        assert (r["n_values"], r["max_value"]) == (n, most) and abs(r["n_days"] - days) <= 0.05 * days
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            wanted, room = math.ceil(q * n), max(1, 0.01 * n)
            assert any(abs(i - wanted) <= room for i, x in enumerate(values, 1) if x == value)
    assert median(r["n_values"] for r in found.values()) > 0


def test_questions_of_ones_own(spark, fixture_dir):
    rows = questions.ask(spark, fixture_dir, "SELECT station, count(*) AS n FROM features GROUP BY station ORDER BY n DESC, station LIMIT 1; ").collect()
    assert [tuple(r) for r in rows] == [("GAM00000004", 2)]
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        questions.ask(spark, fixture_dir, "DROP VIEW features")

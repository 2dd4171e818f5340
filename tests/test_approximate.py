"""Approximate jobs against exact brute-force answers, within their stated error."""

import math

import numpy as np

from pluvia.plans import history, quality
from tests.frames import data_dir, duck


def test_approx_distinct_stations_within_five_percent(spark):
    d = data_dir("sf0.01")
    got = {(r.country, r.yy): r.n_stations
           for r in history.approx_distinct_stations_per_country_year(spark, d).collect()}
    exact = {(r.country, r.yy): r.n_stations for r in history.country_station_counts(spark, d).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_are_values_near_their_rank(spark):
    d = data_dir("odd")
    con = duck(d)
    groups = {}
    for station, yy, value in con.execute(
            "SELECT station, CAST(floor(date / 10000) AS INTEGER), value FROM observations "
            "WHERE element = 'PRCP' AND value IS NOT NULL").fetchall():
        groups.setdefault((station, yy), []).append(value)
    got = quality.approx_daily_prcp_quantiles(spark, d).collect()
    assert {(r.station, r.yy) for r in got} == set(groups)
    for r in got:
        values = np.sort(np.array(groups[(r.station, r.yy)]))
        n = len(values)
        assert r.n_values == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = np.nonzero(values == v)[0] + 1
            assert len(positions) > 0, (r, q)
            assert np.min(np.abs(positions - target)) <= slack, (r, q, v)

"""The fits against brute-force versions, MLlib, and the split's properties."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvia.operators import features as feat, model as mdl
from pluvia.plans import training
from tests.frames import data_dir


@pytest.fixture(scope="module")
def features(spark):
    return training.build_features(spark, data_dir("sf0.01"))


def _scaled_rows(features, preset):
    p = feat.PRESETS[preset]
    rows = feat.trainable_rows(features)
    b = feat.feature_bounds(rows, p)
    split = feat.with_split(feat.scale_features(rows, b, p.scale), p.train_fraction)
    pdf = split.select("label", *mdl.FEATURES, "is_train").toPandas()
    x = pdf[list(mdl.FEATURES)].to_numpy()
    if p.intercept:
        x = np.hstack([x, np.ones((len(x), 1))])
    return x, pdf["label"].to_numpy(), pdf["is_train"].to_numpy()


def _row_by_row_descent(x, y, p):
    w = np.zeros(x.shape[1])
    if p.intercept:
        w[-1] = 1.0
    for t in range(1, p.iterations + 1):
        e = p.step / np.sqrt(t)
        grad = ((x @ w - y)[:, None] * x).mean(axis=0)
        new = w * (1 - e * p.reg_param) - e * grad
        done = t > 1 and np.linalg.norm(new - w) < p.tolerance * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            return w, t, True
    return w, p.iterations, False


@pytest.mark.parametrize("preset", ["final", "prototype"])
def test_descent_matches_row_by_row_gradient(features, preset):
    p = feat.PRESETS[preset]
    x, y, train = _scaled_rows(features, preset)
    w, t, converged = _row_by_row_descent(x[train], y[train], p)
    fit = mdl.fit_model(features, preset)
    got = np.array(list(fit.model.weights) + ([fit.model.intercept] if p.intercept else []))
    assert fit.model.iterations == t and fit.model.converged == converged
    np.testing.assert_allclose(got, w, rtol=1e-7, atol=1e-10)
    test_mse = float(((y[~train] - x[~train] @ w) ** 2).mean())
    assert fit.test_mse == pytest.approx(test_mse, rel=1e-7)


def test_exact_fit_matches_lstsq(features):
    x, y, train = _scaled_rows(features, "exact")
    w = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
    fit = mdl.fit_model(features, "exact")
    np.testing.assert_allclose(list(fit.model.weights) + [fit.model.intercept], w, rtol=1e-6, atol=1e-9)
    assert fit.test_mse == pytest.approx(float(((y[~train] - x[~train] @ w) ** 2).mean()), rel=1e-6)


@pytest.mark.parametrize("preset", ["final", "prototype"])
def test_presets_match_mllib(spark, features, preset):
    from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD

    p = feat.PRESETS[preset]
    x, y, train = _scaled_rows(features, preset)
    points = spark.sparkContext.parallelize(
        [LabeledPoint(float(v), [float(a) for a in row[:3]]) for v, row in zip(y[train], x[train])], 4)
    ref = LinearRegressionWithSGD.train(points, iterations=p.iterations, step=p.step,
                                        regType="l2" if p.reg_param else None, regParam=p.reg_param,
                                        intercept=p.intercept, convergenceTol=p.tolerance)
    fit = mdl.fit_model(features, preset)
    np.testing.assert_allclose(list(fit.model.weights), ref.weights.toArray(), rtol=1e-6, atol=1e-10)
    assert fit.model.intercept == pytest.approx(ref.intercept, rel=1e-6, abs=1e-10)


def test_split_is_stable_across_partitionings(features):
    rows = feat.trainable_rows(features)
    a = {(r.station, r.yy, r.is_train) for r in feat.with_split(rows, 0.8).collect()}
    b = {(r.station, r.yy, r.is_train) for r in feat.with_split(rows.repartition(17), 0.8).collect()}
    assert a == b
    n_train = sum(1 for r in a if r[2])
    assert 0.7 < n_train / len(a) < 0.9


def test_split_is_disjoint_and_complete(features):
    rows = feat.with_split(feat.trainable_rows(features), 0.8)
    assert rows.where(F.col("is_train").isNull()).count() == 0
    assert rows.count() == feat.trainable_rows(features).count()


def test_unscale_inverts_scale(spark, features):
    rows = feat.trainable_rows(features)
    b = feat.feature_bounds(rows)
    back = feat.scale_features(rows, b, 3.0).select(
        "avg_prcp", feat.unscale_label(F.col("label"), b, 3.0).alias("back")).collect()
    assert all(r.back == pytest.approx(r.avg_prcp, rel=1e-12, abs=1e-9) for r in back)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(1.0, "A", 2000, 5.0, 7.0), (2.0, "B", 2001, 5.0, 8.0)],
                               "avg_prcp double, station string, yy int, latitude double, longitude double")
    b = feat.feature_bounds(df)
    assert {r.lat_s for r in feat.scale_features(df, b, 3.0).collect()} == {0.0}


def test_empty_training_set_fails_clearly(spark):
    df = spark.createDataFrame([(None, "A", 2000, 5.0, 7.0)],
                               "avg_prcp double, station string, yy int, latitude double, longitude double")
    with pytest.raises(ValueError, match="no trainable"):
        mdl.fit_model(df, "final")


def test_saved_model_predicts_the_same_after_reload(spark, scratch, features):
    from pluvia.sources.models import load_models, save_models

    fit = mdl.fit_model(features, "final")
    save_models(mdl.models_frame(spark, [fit.model]), f"{scratch}/m")
    loaded = mdl.select_model(load_models(spark, f"{scratch}/m"))
    rows = feat.trainable_rows(features)
    a = [r.prediction for r in mdl.predict(rows, fit.model).orderBy("station", "yy", "latitude").collect()]
    b = [r.prediction for r in mdl.predict(rows, loaded).orderBy("station", "yy", "latitude").collect()]
    assert a == b


def test_exact_country_forecast_matches_brute_force(spark, features):
    import pandas as pd

    from pluvia.plans import forecast
    from pluvia.plans.tables import Tables

    d = data_dir("sf0.01")
    x, y, train = _scaled_rows(features, "exact")
    w = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
    rows = feat.trainable_rows(features)
    b = feat.feature_bounds(rows)
    t = Tables(spark, d)
    st = t.stations().toPandas()
    co = t.countries().toPandas()

    def s(v, lo, hi):
        return 0.0 if hi == lo else (v - lo) / (hi - lo) * 3.0

    st["p"] = [w[0] * s(2020, b.year_min, b.year_max) + w[1] * s(a, b.lat_min, b.lat_max)
               + w[2] * s(o, b.lon_min, b.lon_max) + w[3] for a, o in zip(st.latitude, st.longitude)]
    st["pred"] = st.p / 3.0 * (b.label_max - b.label_min) + b.label_min
    st["code"] = st.station.str[:2]
    want = st.merge(co, on="code").groupby("country")["pred"].mean()
    got = forecast.forecast_by_country_exact(spark, d).toPandas().set_index("country")["avg_prcp"]
    pd.testing.assert_series_equal(got.sort_index(), want.sort_index(), check_names=False, rtol=1e-6)


def test_fit_on_a_lazy_frame_with_checkpoint(spark):
    from pluvia.plans.tables import Tables
    from pluvia.session import checkpoint_dir

    checkpoint_dir(spark)
    t = Tables(spark, data_dir("sf0.001"))
    lazy = training.feature_rows(t.observations(), t.stations())
    a = mdl.fit_model(lazy, "final", checkpoint=True)
    b = mdl.fit_model(lazy, "final")
    assert a.model.weights == b.model.weights and a.test_mse == b.test_mse


def test_random_split_fit_matches_row_by_row_descent(features):
    p = feat.PRESETS["final"]
    rows = feat.trainable_rows(features)
    b = feat.feature_bounds(rows, p)
    train, test = feat.scale_features(rows, b, p.scale).randomSplit([0.8, 0.2], seed=p.seed)

    def arrays(df):
        pdf = df.select("label", *mdl.FEATURES).toPandas()
        x = np.hstack([pdf[list(mdl.FEATURES)].to_numpy(), np.ones((len(pdf), 1))])
        return x, pdf["label"].to_numpy()

    xt, yt = arrays(train)
    xs, ys = arrays(test)
    w, t, _ = _row_by_row_descent(xt, yt, p)
    fit = mdl.fit_model(features, "final", split="random")
    np.testing.assert_allclose(list(fit.model.weights) + [fit.model.intercept], w, rtol=1e-7, atol=1e-10)
    assert fit.model.iterations == t and fit.n_train == len(yt) and fit.n_test == len(ys)
    assert fit.test_mse == pytest.approx(float(((ys - xs @ w) ** 2).mean()), rel=1e-7)


def test_exact_fit_recovers_a_linear_signal_on_held_out_rows(spark):
    # Station-years made up for the test: a linear signal in year and position plus noise.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(120):
        lat, lon = float(rng.uniform(-60, 70)), float(rng.uniform(-170, 170))
        for yy in range(1995, 2010):
            mean = 50 + 0.5 * (yy - 2000) + 0.3 * lat - 0.1 * lon + float(rng.normal(0, 1))
            rows.append((mean, f"S{i:04d}", yy, lat, lon))
    df = spark.createDataFrame(rows, "avg_prcp double, station string, yy int, latitude double, longitude double")
    fit = mdl.fit_model(df, "exact")
    b = fit.model.bounds
    label_scale = 3.0 / (b.label_max - b.label_min)
    noise_mse = (1.0 * label_scale) ** 2
    assert fit.test_mse < 1.3 * noise_mse
    pdf = df.toPandas()
    baseline = float(((pdf.avg_prcp - pdf.avg_prcp.mean()) * label_scale).pow(2).mean())
    assert fit.test_mse < 0.05 * baseline


def test_forecast_interval_is_the_held_out_error(spark):
    from pluvia.plans import forecast, training
    from tests.frames import data_dir

    tables = data_dir("sf0.001")
    rows = forecast.forecast_interval_by_country(spark, tables).collect()
    mse = training.fit_linear_model_final(spark, tables).first()["test_mse"]
    bounds = training.feature_bounds(spark, tables).first()
    want = mse ** 0.5 / 3 * (bounds["label_max"] - bounds["label_min"])
    assert rows and all(abs(r["spread"] - want) < 1e-6 * want for r in rows)
    assert all(r["low"] == r["avg_prcp"] - r["spread"] and r["high"] == r["avg_prcp"] + r["spread"] for r in rows)


def test_streams_read_only_the_named_table(spark, scratch):
    from pluvia.streaming import jobs
    from tests.conftest import fixture_readings, write_tables

    write_tables(spark, scratch, fixture_readings(), [], [])
    spark.read.parquet(f"{scratch}/observations.parquet").write.parquet(f"{scratch}/observations.parquet.bak")
    assert jobs.stream_ingest_observations(spark, scratch).count() == len(fixture_readings())


def test_a_constant_feature_gets_no_weight(spark):
    # Station-years made up for the test: all of one year, rising with latitude.
    rows = [(f"S{i}", 2020, float(i), float(i * 7 % 40), 3.0 * i) for i in range(40)]
    df = spark.createDataFrame(rows, "station string, yy int, latitude double, longitude double, avg_prcp double")
    model = mdl.fit_model(df, "exact").model
    assert model.weights[0] == 0.0
    at = spark.createDataFrame([(2020, 10.0, 5.0), (2030, 10.0, 5.0)], "yy int, latitude double, longitude double")
    now, later = [r.prediction for r in mdl.predict(at, model).orderBy("yy").collect()]
    assert now == later and abs(now - 30.0) < 1e-6


def test_models_are_evaluated_as_row_by_row(spark):
    # Station-years and models made up for the test; the second model has equal year bounds.
    rows = [(2000 + i % 20, float(i % 50), float(i % 90), float(i * i % 700)) for i in range(200)]
    df = spark.createDataFrame(rows, "yy int, latitude double, longitude double, avg_prcp double")
    models = [mdl.LinearModel(preset="final", scale=100.0, weights=(0.3, -0.2, 0.7), intercept=4.0, model_id=k, trained_at=dt.datetime(2021, 1, 1),
                              bounds=mdl.Bounds(0.0, 700.0, 1990.0, last, -10.0, 60.0, 0.0, 90.0))
              for k, last in ((1, 2050.0), (2, 1990.0))]
    got = {r.model_id: (r.n_rows, r.mse) for r in mdl.evaluate_models(df, mdl.models_frame(spark, models)).collect()}
    for m in models:
        residuals = [(r.label - r.p) ** 2 for r in df.select(mdl.scaled_label(m).alias("label"), mdl.prediction_expr(m).alias("p")).collect()]
        assert got[m.model_id][0] == 200
        assert abs(got[m.model_id][1] - sum(residuals) / 200) < 1e-8
    assert mdl.evaluate_models(df.limit(0), mdl.models_frame(spark, models)).first().mse is None


def test_backtest_matches_a_fit_for_each_year(spark):
    from pluvia.plans import forecast

    # Station-years made up for the test: five stations of two countries; the first year has no
    # earlier rows and the second no unique fit.
    places = {"AA1": (1.0, 5.0), "AA2": (12.0, -7.0), "AA3": (-3.0, 40.0), "BB1": (33.0, 8.0), "BB2": (20.0, 21.0)}
    means = [(s, y, float((i * 13 + y * 7) % 31)) for i, s in enumerate(places) for y in range(2001, 2008) if (i + y) % 4]
    # In the last year only a station that the catalogue lacks reports.
    means.append(("AA9", 2008, 21.0))
    got = forecast.backtest(
        spark.createDataFrame(means, "station string, yy int, avg_prcp double"),
        spark.createDataFrame([(s, *p) for s, p in places.items()], "station string, latitude double, longitude double"),
        spark.createDataFrame([("AA", "Ay"), ("BB", "Bee")], "code string, country string")).collect()

    def observed(code, year):
        values = [v for s, y, v in means if s[:2] == code and y == year]
        return sum(values) / len(values) if values else None

    want = {}
    for year in range(2001, 2009):
        earlier = [(1.0, y, *places[s], v) for s, y, v in means if y < year and s in places]
        x = np.array(earlier).reshape(-1, 5)
        if len(x) < 4 or len({r[1] for r in earlier}) < 2:
            continue
        w = np.linalg.lstsq(x[:, :4], x[:, 4], rcond=None)[0]
        errors, naive = [], []
        for code in ("AA", "BB"):
            past = [o for y in range(2001, year) if (o := observed(code, y)) is not None]
            if observed(code, year) is not None and past:
                errors.append(abs(np.mean([w @ (1.0, year, *p) for s, p in places.items() if s[:2] == code]) - observed(code, year)))
                naive.append(abs(np.mean(past) - observed(code, year)))
        if errors:
            want[year] = (len(x), len(errors), np.median(errors), np.median(naive))
    assert 2008 in want and {r.yy for r in got} == set(want)
    for r in got:
        assert (r.n_train, r.n_countries) == want[r.yy][:2]
        assert (r.median_error, r.median_naive_error) == pytest.approx(want[r.yy][2:], abs=1e-7)

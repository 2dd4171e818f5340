"""Jobs that write files: what they write, save modes, and the plans they run."""

import contextlib
import io
import os

import pytest

from pluvia.operators import climate
from pluvia.plans import catalogue, drought, forecast, history, quality, training
from pluvia.plans.tables import Tables
from tests.frames import data_dir


def _parts(path, suffix=""):
    return [f for f in os.listdir(path) if f.startswith("part-") and f.endswith(suffix)]


def test_forecast_by_country_writes_everything_and_respects_mode(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    out = f"{scratch}/run"
    got = sorted(forecast.forecast_by_country_job(spark, t.observations(), t.station_lines(), t.countries(), 2020,
                                                  out).collect())
    assert len(got) > 0
    assert spark.read.parquet(f"{out}/features").count() > 0
    model = spark.read.parquet(f"{out}/model").first()
    assert model.preset == "final" and len(model.weights) == 3
    evaluation = spark.read.parquet(f"{out}/model_evaluation").first()
    assert evaluation.model_id == model.model_id and evaluation.n_train > evaluation.n_test > 0
    assert len(_parts(f"{out}/prediction/2020", ".csv")) == 1
    assert len(_parts(f"{out}/stations/stationtextformat")) == 1
    with pytest.raises(Exception):
        forecast.forecast_by_country_job(spark, t.observations(), t.station_lines(), t.countries(), 2020, out)
    again = forecast.forecast_by_country_job(spark, t.observations(), t.station_lines(), t.countries(), 2020, out,
                                             mode="overwrite")
    assert sorted(again.collect()) == got


def test_history_export_has_one_file_per_year(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    out = f"{scratch}/hist"
    rows = history.history_export_job(spark, t.observations(), t.countries(), out)
    years = {r.yy for r in rows.collect()}
    folders = [d for d in os.listdir(out) if d.startswith("yy=")]
    assert len(folders) == len(years)
    assert all(len(_parts(f"{out}/{d}", ".csv")) == 1 for d in folders)


def test_history_for_years_takes_any_number_of_years(spark, scratch):
    t = Tables(spark, data_dir("sf0.01"))
    years = list(range(1981, 2025)) + [1900]
    rows = history.history_export_job(spark, t.observations(), t.countries(), f"{scratch}/h", years=years)
    assert {r.yy for r in rows.collect()} == {r.yy for r in history.history_by_country(spark, data_dir("sf0.01"))
                                              .where("yy IS NOT NULL").collect()}


def test_prepare_stations_reports_malformed_lines(spark, scratch):
    t = Tables(spark, data_dir("odd"))
    r = catalogue.prepare_stations_job(spark, t.station_lines(), f"{scratch}/p")
    assert r.n_lines == r.n_blank + r.n_malformed + r.n_kept
    assert r.n_malformed > 0 and r.n_kept == spark.read.parquet(r.parquet_path).count()
    assert spark.read.parquet(f"{scratch}/p/report").first().n_malformed == r.n_malformed


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [history.station_year_mean, quality.quality_flag_counts,
                                 quality.station_year_mean_current, forecast.predict_saved_model,
                                 forecast.residuals_by_country, history.country_precip_ranking,
                                 quality.station_year_mean_covered, quality.approx_daily_prcp_quantiles,
                                 drought.station_consecutive_dry_days, drought.country_drought_years])
def test_plans_run_without_python_or_cartesian_products(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan


def test_element_filter_reaches_the_scan(spark):
    obs = Tables(spark, data_dir("sf0.01")).observations()
    plan = _plan(climate.station_year_mean(climate.select_element(obs)))
    assert "EqualTo(element,PRCP)" in plan
    assert "ReadSchema: struct<station:string,date:int,element:string,value:int>" in plan


def test_fixed_years_reach_the_scan(spark):
    obs = Tables(spark, data_dir("sf0.01")).observations()
    plan = _plan(obs.where(history.dates_in_years("date", [2000, 2001])))
    assert "GreaterThanOrEqual(date,20000000)" in plan


def test_training_reads_the_written_feature_table(spark):
    fit = training.fit_linear_model_final(spark, data_dir("sf0.001")).first()
    assert fit.iterations >= 1 and len(fit.weights) == 3


def test_multi_year_forecast_writes_one_file_per_year(spark, scratch):
    from pluvia.operators import model as mdl

    t = Tables(spark, data_dir("sf0.001"))
    m = mdl.select_model(t.saved_models())
    rows = forecast.multi_year_forecast_job(spark, t.stations(), t.countries(), m, [2026, 2025, 2026], scratch)
    assert {r.yy for r in rows.collect()} == {2025, 2026}
    assert sorted(os.listdir(f"{scratch}/prediction")) == ["2025", "2026"]
    assert all(len(_parts(f"{scratch}/prediction/{y}", ".csv")) == 1 for y in ("2025", "2026"))


def test_incremental_reads_prune_untouched_years(spark, scratch):
    from pluvia.streaming import incremental as inc
    from pluvia.streaming.tables import partition_filter

    t = Tables(spark, data_dir("sf0.001"))
    inc.refresh_station_year_means(spark, t.observations(), f"{scratch}/m", "0000")
    plan = _plan(inc.read_station_year_means(spark, f"{scratch}/m").where(partition_filter("yy", [2001, None])))
    assert "PushedFilters: [" in plan and "yy" in plan.split("PushedFilters: [")[1].split("\n")[0]

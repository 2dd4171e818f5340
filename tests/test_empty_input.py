"""Jobs on an empty feed: empty results or a clear error, never a crash on a missing table."""

import tempfile

import pytest

from pluvia.plans import catalogue, forecast, history, quality, training
from pluvia.streaming import jobs as streaming
from tests.conftest import FIXTURE_COUNTRIES, FIXTURE_STATIONS, LATITUDE_MODEL, write_tables


@pytest.fixture(scope="module")
def empty_feed(spark):
    folder = tempfile.mkdtemp(prefix="pluvia-empty-", dir="/tmp")
    return write_tables(spark, folder, [], FIXTURE_STATIONS, FIXTURE_COUNTRIES, [LATITUDE_MODEL])


@pytest.mark.parametrize("job", [
    history.station_year_mean, history.history_by_country, history.count_history_years,
    quality.quality_flag_counts, quality.duplicate_readings_report, quality.station_year_mean_current,
    training.build_features, training.feature_bounds,
    streaming.stream_ingest_observations, streaming.stream_station_year_means,
    streaming.stream_country_year_means, streaming.stream_station_year_means_late_cutoff,
    streaming.refresh_station_year_means, streaming.upsert_observation_corrections, streaming.refresh_features,
], ids=lambda f: f.__name__)
def test_empty_feed_gives_empty_or_null_results(spark, empty_feed, job):
    rows = job(spark, empty_feed).collect()
    assert len(rows) <= 1
    if rows:
        assert all(v in (None, 0, 1990.0, 2050.0) for v in rows[0])


def test_fit_on_empty_feed_fails_clearly(spark, empty_feed):
    with pytest.raises(ValueError, match="no trainable"):
        training.fit_linear_model_final(spark, empty_feed)


def test_saved_model_jobs_need_no_readings(spark, empty_feed):
    assert forecast.forecast_by_station(spark, empty_feed).count() == 6
    assert forecast.forecast_by_country_saved_model(spark, empty_feed).count() == 4
    assert catalogue.read_stations(spark, empty_feed).count() == 6

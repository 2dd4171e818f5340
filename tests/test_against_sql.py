"""Every job against DuckDB SQL that states its result, on the shipped tables."""

import pytest

from tests.frames import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from pluvia.plans import (
    catalogue,
    catalogue_sql,
    drought,
    drought_sql,
    forecast,
    forecast_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    network,
    network_sql,
    overview,
    overview_sql,
    quality,
    quality_sql,
    questions,
    questions_sql,
    training,
    training_sql,
)
from pluvia.streaming import jobs as streaming
from pluvia.streaming import jobs_sql as streaming_sql

# Solving the normal equations (LU in Spark's job, Cramer's rule in SQL) amplifies rounding
# differences of the moments by the condition number of the moment matrix, so the exact fit
# and the forecasts made with it agree to about 1e-8 rather than 1e-12.
SOLVE_TOLERANCE = 1e-7

CASES = [
    (history.station_year_mean, history_sql.STATION_YEAR_MEAN),
    (history.count_history_years, history_sql.HISTORY_YEAR_COUNT),
    (history.history_by_country, history_sql.COUNTRY_YEAR_HISTORY),
    (history.history_by_country_first_token, history_sql.COUNTRY_YEAR_HISTORY_FIRST_TOKEN),
    (history.history_for_years, history_sql.HISTORY_FOR_YEARS_2000_2004),
    (history.country_station_counts, history_sql.COUNTRY_STATION_COUNTS),
    (history.country_precip_ranking, history_sql.TOP_TEN_COUNTRIES_PER_YEAR),
    (history.country_year_trend, history_sql.COUNTRY_TREND),
    (history.country_year_element_means, history_sql.COUNTRY_YEAR_TEMPERATURES),
    (history.history_by_country_quality_filtered, history_sql.COUNTRY_YEAR_HISTORY_QUALITY_FILTERED),
    (history.world_year_means, history_sql.WORLD_YEAR_MEANS),
    (drought.station_consecutive_dry_days, drought_sql.STATION_DRY_SPELLS),
    (drought.country_drought_years, drought_sql.COUNTRY_DROUGHT_YEARS),
    (quality.element_year_means, quality_sql.ELEMENT_YEAR_MEANS),
    (quality.station_month_prcp_means, quality_sql.STATION_MONTH_MEANS),
    (quality.station_year_coverage, quality_sql.STATION_YEAR_COVERAGE),
    (quality.quality_flag_counts, quality_sql.QUALITY_FLAG_COUNTS),
    (quality.station_year_mean_quality_filtered, quality_sql.STATION_YEAR_MEAN_QUALITY_FILTERED),
    (quality.station_year_mean_covered, quality_sql.STATION_YEAR_MEAN_COVERED_300_DAYS),
    (quality.duplicate_readings_report, quality_sql.DUPLICATE_READINGS),
    (quality.station_year_mean_current, quality_sql.STATION_YEAR_MEAN_CURRENT),
    (quality.station_anomaly, quality_sql.STATION_ANOMALY),
    (quality.unmatched_stations, quality_sql.UNMATCHED_STATIONS),
    (quality.stations_never_reporting, quality_sql.STATIONS_NEVER_REPORTING),
    (ingest.read_observations, ingest_sql.ALL_READINGS),
    (ingest.ingest_observations, ingest_sql.ACCEPTED_READINGS),
    (ingest.quarantine_observations, ingest_sql.REJECTED_READINGS),
    (catalogue.read_stations, catalogue_sql.CATALOGUE_ROWS),
    (catalogue.read_countries, catalogue_sql.COUNTRY_ROWS),
    (catalogue.catalogue_with_zero_defaults, catalogue_sql.CATALOGUE_ZERO_DEFAULTS),
    (catalogue.prepare_stations, catalogue_sql.CATALOGUE_ROWS),
    (catalogue.station_text_round_trip, catalogue_sql.CATALOGUE_ROWS),
    (catalogue.country_text_round_trip, catalogue_sql.COUNTRY_ROWS),
    (catalogue.station_countries, catalogue_sql.STATION_COUNTRIES),
    (catalogue.stations_without_country, catalogue_sql.STATIONS_WITHOUT_COUNTRY),
    (catalogue.catalogue_changes, catalogue_sql.CATALOGUE_CHANGES),
    (training.build_features, training_sql.FEATURE_ROWS),
    (training.build_features_rounded, training_sql.ROUNDED_FEATURE_ROWS),
    (training.features_parquet_round_trip, training_sql.FEATURE_ROWS),
    (training.feature_bounds, training_sql.FINAL_FEATURE_BOUNDS),
    (training.min_max_scale, training_sql.FINAL_SCALED_ROWS),
    (training.train_test_split, training_sql.FINAL_SPLIT),
    (training.fit_linear_model_final, training_sql.FINAL_PRESET_FIT),
    (training.fit_linear_model_prototype, training_sql.PROTOTYPE_PRESET_FIT),
    (training.fit_least_squares_exact, training_sql.EXACT_LEAST_SQUARES_FIT, SOLVE_TOLERANCE),
    (training.train_and_evaluate, training_sql.TRAINED_FINAL_MODEL),
    (training.model_round_trip, training_sql.SAVED_MODELS),
    (forecast.forecast_by_country, forecast_sql.TRAINED_COUNTRY_FORECAST_2020),
    (forecast.forecast_by_country_exact, forecast_sql.EXACT_MODEL_COUNTRY_FORECAST_2020, SOLVE_TOLERANCE),
    (forecast.forecast_by_country_saved_model, forecast_sql.COUNTRY_FORECAST_2020),
    (forecast.forecast_by_country_legacy_mode, forecast_sql.LEGACY_MODE_COUNTRY_FORECAST_2020),
    (forecast.forecast_by_station, forecast_sql.STATION_FORECAST_2016),
    (forecast.multi_year_country_forecast, forecast_sql.MULTI_YEAR_COUNTRY_FORECAST),
    (forecast.forecast_vs_history, forecast_sql.FORECAST_2020_VS_HISTORY_2020),
    (forecast.country_csv_round_trip, forecast_sql.COUNTRY_FORECAST_2020),
    (forecast.predict_saved_model, forecast_sql.SAVED_MODEL_PREDICTIONS),
    (forecast.evaluate_saved_model, forecast_sql.SAVED_MODEL_ERRORS),
    (forecast.residuals_by_country, forecast_sql.RESIDUALS_BY_COUNTRY),
    (forecast.extrapolated_stations, forecast_sql.EXTRAPOLATED_STATIONS),
    (streaming.stream_ingest_observations, ingest_sql.ACCEPTED_READINGS),
    (streaming.stream_station_year_means, streaming_sql.STATION_YEAR_MEAN_AND_COUNT),
    (streaming.stream_country_year_means, history_sql.COUNTRY_YEAR_HISTORY),
    (streaming.stream_station_year_means_late_cutoff, streaming_sql.STATION_YEAR_MEAN_BEFORE_APRIL_CUTOFF),
    (streaming.refresh_station_year_means, streaming_sql.STATION_YEAR_MEAN_AND_COUNT),
    (streaming.upsert_observation_corrections, streaming_sql.CURRENT_READINGS),
    (streaming.refresh_features, training_sql.FEATURE_ROWS),
    (streaming.stream_silent_stations, streaming_sql.SILENT_STATIONS),
    (streaming.stream_without_resent_readings, streaming_sql.READINGS_SENT_ONCE),
    (network.suspect_daily_readings, network_sql.SUSPECT_READINGS),
    (network.complete_daily_rain, network_sql.COMPLETE_DAYS),
    (network.station_return_levels, network_sql.RETURN_LEVELS),
    (network.station_rain_estimates, network_sql.RAIN_ESTIMATES),
    (overview.reading_totals, overview_sql.READING_TOTALS),
    (overview.model_data_revisions, overview_sql.MODEL_DATA_REVISIONS),
    (questions.ask, questions_sql.WETTEST_YEARS_AND_STATIONS),
]

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request):
    d = data_dir(request.param)
    return d, duck(d)


@pytest.mark.parametrize("case", CASES, ids=[case[0].__name__ for case in CASES])
def test_job_matches_sql(spark, tables, case):
    job, sql, rel = (*case, 1e-9)[:3]
    d, con = tables
    cols, got = rows_of_spark(job(spark, d))
    assert_same_rows(got, rows_of_duck(con, sql, cols), cols, rel=rel)

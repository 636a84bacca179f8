"""Every query with reference SQL, on the small tables full of NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest

from rainfare.plans import fleet, loads, quality, reports, stats, weather
from rainfare.streaming import trips as trip_streams
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

HALF = 0.0100001  # rounded means may differ by 0.01 on an exact half

CASES = [
    (trip_streams.trip_stream_daily_stats_from_tables, "SELECT * FROM agg_trip_duration_by_weather", HALF),
    (reports.duration_by_snowfall_from_tables, reports.DURATION_BY_SNOWFALL_SQL, HALF),
    (reports.duration_rollup_category_hour_from_tables, reports.DURATION_ROLLUP_CATEGORY_HOUR_SQL, 1e-9),
    (reports.rolling_7day_duration_from_tables, reports.ROLLING_7DAY_DURATION_SQL, 1e-9),
    (reports.community_area_wet_dry_from_tables, reports.COMMUNITY_AREA_WET_DRY_SQL, HALF),
    (reports.pickup_grid_duration_from_tables, reports.PICKUP_GRID_DURATION_SQL, 1e-9),
    (reports.payment_mix_by_category_from_tables, reports.PAYMENT_MIX_BY_CATEGORY_SQL, 1e-9),
    (reports.wet_dry_hour_comparison_from_tables, reports.WET_DRY_HOUR_COMPARISON_SQL, HALF),
    (reports.top_snow_days_from_tables, reports.TOP_SNOW_DAYS_SQL, 1e-9),
    (reports.median_duration_by_category_from_tables, reports.MEDIAN_DURATION_BY_CATEGORY_SQL, 1e-9),
    (quality.quality_report_from_tables, quality.QUALITY_REPORT_SQL, 1e-9),
    (quality.trip_null_profile_from_tables, quality.TRIP_NULL_PROFILE_SQL, 1e-9),
    (quality.duplicate_trip_keys_from_tables, quality.DUPLICATE_TRIP_KEYS_SQL, 1e-9),
    (quality.invalid_trip_quarantine_from_tables, quality.INVALID_TRIP_QUARANTINE_SQL, 1e-9),
    (quality.company_name_variants_from_tables, quality.COMPANY_NAME_VARIANTS_SQL, 1e-9),
    (quality.unmapped_weather_codes_from_tables, quality.UNMAPPED_WEATHER_CODES_SQL, 1e-9),
    (quality.trips_without_weather_from_tables, quality.TRIPS_WITHOUT_WEATHER_SQL, 1e-9),
    (quality.weather_gap_ranges_from_tables, quality.WEATHER_GAP_RANGES_SQL, 1e-9),
    (quality.weather_streaks_from_tables, quality.WEATHER_STREAKS_SQL, 1e-9),
    (quality.fare_total_mismatch_from_tables, quality.FARE_TOTAL_MISMATCH_SQL, 1e-9),
    (quality.trip_time_inconsistency_from_tables, quality.TRIP_TIME_INCONSISTENCY_SQL, 1e-9),
    (fleet.taxi_daily_activity_from_tables, fleet.TAXI_DAILY_ACTIVITY_SQL, 1e-9),
    (fleet.taxi_shift_sessions_from_tables, fleet.TAXI_SHIFT_SESSIONS_SQL, 1e-9),
    (fleet.overlapping_taxi_trips_from_tables, fleet.OVERLAPPING_TAXI_TRIPS_SQL, 1e-9),
    (fleet.company_daily_share_from_tables, fleet.COMPANY_DAILY_SHARE_SQL, 1e-9),
    (fleet.longest_trips_per_day_from_tables, fleet.LONGEST_TRIPS_PER_DAY_SQL, 1e-9),
    (fleet.duration_percentiles_by_day_from_tables, fleet.DURATION_PERCENTILES_BY_DAY_SQL, 1e-9),
    (fleet.trip_duration_anomalies_from_tables, fleet.TRIP_DURATION_ANOMALIES_SQL, 1e-9),
    (fleet.heavy_hitter_taxis_from_tables, fleet.HEAVY_HITTER_TAXIS_SQL, 1e-9),
    (fleet.shift_earnings_by_category_from_tables, fleet.SHIFT_EARNINGS_BY_CATEGORY_SQL, 1e-5),
    (weather.weather_revision_effect_from_tables, weather.WEATHER_REVISION_EFFECT_SQL, 1e-6),
    (loads.trip_extract_sync_from_tables, loads.TRIP_EXTRACT_SYNC_SQL, 1e-9),
    (stats.matched_weather_effect_from_tables, stats.MATCHED_WEATHER_EFFECT_SQL, 1e-6),
    (loads.trip_load_rerun_from_tables, loads.TRIP_LOAD_RERUN_SQL, 1e-9),
    (loads.trip_load_preview_from_tables, loads.TRIP_LOAD_PREVIEW_SQL, 1e-9),
    (loads.trip_bronze_repartition_from_tables, loads.TRIP_BRONZE_REPARTITION_SQL, 1e-9),
    (weather.payload_validation_report_from_tables, weather.PAYLOAD_VALIDATION_REPORT_SQL, 1e-9),
    (weather.weather_payload_flatten_from_tables, weather.WEATHER_PAYLOAD_FLATTEN_SQL, 1e-9),
    (weather.backfill_chunks_from_tables, weather.BACKFILL_CHUNKS_SQL, 1e-9),
    (weather.weather_revision_history_from_tables, weather.WEATHER_REVISION_HISTORY_SQL, 1e-9),
    (weather.weather_changed_days_from_tables, weather.WEATHER_CHANGED_DAYS_SQL, 1e-9),
    (stats.daily_weather_correlation_from_tables, stats.DAILY_WEATHER_CORRELATION_SQL, 1e-9),
]


@pytest.fixture(scope="module")
def odd_duck(spark, odd_dir):
    return duck_for(odd_dir, spark)


@pytest.mark.parametrize("query,sql,tol", CASES, ids=[c[0].__name__.replace("_from_tables", "") for c in CASES])
def test_odd_tables_match_sql(spark, odd_dir, odd_duck, query, sql, tol):
    df = query(spark, odd_dir)
    cols = [c for c in df.columns if c != "passed"] if "quality" in query.__module__ else df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(odd_duck, sql, cols), tolerance=tol)

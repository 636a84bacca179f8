"""Report datasets against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from rainfare.plans import models, reports
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark

# (report over joined trips, reference SQL, float tolerance)
JOINED_REPORTS = [
    (reports.duration_by_precipitation, reports.DURATION_BY_PRECIPITATION_SQL, 1e-9),
    (reports.duration_by_snowfall, reports.DURATION_BY_SNOWFALL_SQL, 0.0100001),
    (reports.duration_by_wind, reports.DURATION_BY_WIND_SQL, 1e-9),
    (reports.duration_by_temperature, reports.DURATION_BY_TEMPERATURE_SQL, 1e-9),
    (reports.duration_by_category, reports.DURATION_BY_CATEGORY_SQL, 1e-9),
    (reports.duration_by_weather_code, reports.DURATION_BY_WEATHER_CODE_SQL, 1e-9),
    (reports.monthly_duration_by_category, reports.MONTHLY_DURATION_BY_CATEGORY_SQL, 1e-9),
    (reports.hourly_duration_by_category, reports.HOURLY_DURATION_BY_CATEGORY_SQL, 1e-9),
    (reports.weekday_duration_by_category, reports.WEEKDAY_DURATION_BY_CATEGORY_SQL, 1e-9),
    (reports.duration_rollup_category_hour, reports.DURATION_ROLLUP_CATEGORY_HOUR_SQL, 1e-9),
    (reports.rolling_7day_duration, reports.ROLLING_7DAY_DURATION_SQL, 1e-9),
    (reports.community_area_wet_dry, reports.COMMUNITY_AREA_WET_DRY_SQL, 0.0100001),
    (reports.od_flow_by_category, reports.OD_FLOW_BY_CATEGORY_SQL, 1e-9),
    (reports.pickup_grid_duration, reports.PICKUP_GRID_DURATION_SQL, 1e-9),
    (reports.company_duration_by_category, reports.COMPANY_DURATION_BY_CATEGORY_SQL, 1e-9),
    (reports.trip_speed_by_category, reports.TRIP_SPEED_BY_CATEGORY_SQL, 1e-6),
    (reports.tip_rate_by_category, reports.TIP_RATE_BY_CATEGORY_SQL, 1e-6),
    (reports.payment_mix_by_category, reports.PAYMENT_MIX_BY_CATEGORY_SQL, 1e-9),
    (reports.wet_dry_hour_comparison, reports.WET_DRY_HOUR_COMPARISON_SQL, 0.0100001),
    (reports.median_duration_by_category, reports.MEDIAN_DURATION_BY_CATEGORY_SQL, 1e-9),
]


@pytest.fixture(scope="module")
def joined(spark, tables_dir):
    return models.taxi_weather_joined_from_tables(spark, tables_dir).cache()


@pytest.mark.parametrize("report,sql,tol", JOINED_REPORTS, ids=[r[0].__name__ for r in JOINED_REPORTS])
def test_report_matches_sql(joined, duck, report, sql, tol):
    df = report(joined)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, sql, df.columns), tolerance=tol)


def test_daily_series_matches_sql(spark, tables_dir, duck):
    df = reports.daily_duration_series_from_tables(spark, tables_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, reports.DAILY_DURATION_SERIES_SQL, df.columns))


def test_top_snow_days_matches_sql(spark, tables_dir, duck):
    df = reports.top_snow_days_from_tables(spark, tables_dir)
    assert df.count() == 10
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, reports.TOP_SNOW_DAYS_SQL, df.columns))


def test_band_counts_sum_to_joined_rows(joined):
    n = joined.count()
    for report in (reports.duration_by_precipitation, reports.duration_by_wind, reports.od_flow_by_category):
        assert report(joined).agg({"trip_count": "sum"}).first()[0] == n
    rolled = reports.duration_rollup_category_hour(joined)
    for level in ("category_hour", "category", "total"):
        assert rolled.where(f"level = '{level}'").agg({"trip_count": "sum"}).first()[0] == n

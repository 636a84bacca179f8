"""Quality checks and profiles against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from rainfare.plans import models, quality
from rainfare.sources import tables
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (quality.quality_report_from_tables, quality.QUALITY_REPORT_SQL),
    (quality.trip_null_profile_from_tables, quality.TRIP_NULL_PROFILE_SQL),
    (quality.duplicate_trip_keys_from_tables, quality.DUPLICATE_TRIP_KEYS_SQL),
    (quality.invalid_trip_quarantine_from_tables, quality.INVALID_TRIP_QUARANTINE_SQL),
    (quality.unmapped_weather_codes_from_tables, quality.UNMAPPED_WEATHER_CODES_SQL),
    (quality.trips_without_weather_from_tables, quality.TRIPS_WITHOUT_WEATHER_SQL),
    (quality.weather_gap_ranges_from_tables, quality.WEATHER_GAP_RANGES_SQL),
    (quality.weather_streaks_from_tables, quality.WEATHER_STREAKS_SQL),
    (quality.fare_total_mismatch_from_tables, quality.FARE_TOTAL_MISMATCH_SQL),
    (quality.trip_time_inconsistency_from_tables, quality.TRIP_TIME_INCONSISTENCY_SQL),
    (quality.company_name_variants_from_tables, quality.COMPANY_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, duck, query, sql):
    df = query(spark, tables_dir)
    cols = [c for c in df.columns if c != "passed"]
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck, sql, cols))


def test_quality_report_has_13_checks_and_flags(spark, tables_dir):
    rows = quality.quality_report_from_tables(spark, tables_dir).collect()
    assert len(rows) == 13
    by = {(r.relation, r.column_name, r.check_name): r for r in rows}
    assert by[("trip_bronze", "unique_key", "not_null")].failures > 0  # keyless records are appended
    assert not by[("trip_bronze", "unique_key", "not_null")].passed
    assert by[("stg_taxi_trips", "unique_key", "unique")].passed


def test_quarantine_and_staged_keys_split_bronze_keys(spark, tables_dir):
    bronze = tables.trip_bronze(spark, tables_dir)
    q = quality.invalid_trip_quarantine(bronze).select("unique_key")
    s = models.stg_taxi_trips(bronze).select("unique_key")
    assert q.join(s, q.unique_key.eqNullSafe(s.unique_key)).count() == 0
    assert q.count() + s.count() == bronze.select("unique_key").distinct().count()


def test_company_variants_keep_inner_blanks_and_fold_outer(spark):
    # Spellings made up for the test.
    rows = [Row(company=c) for c in ["Acme Cab", " acme cab", "ACME CAB  ", "Acme  Cab", None, "Solo"]]
    df = spark.createDataFrame(rows, "company string")
    out = {r.normalized_name: r for r in quality.company_name_variants(df).collect()}
    assert set(out) == {"acme cab"}
    assert out["acme cab"].variants == [" acme cab", "ACME CAB  ", "Acme Cab"]
    assert out["acme cab"].trip_count == 3


def test_company_variants_use_full_case_folding(spark):
    # Spellings made up for the test.
    df = spark.createDataFrame([("Weiß Cab",), ("WEISS CAB",), ("\u2003weiss cab",), ("weiss cabs",)], "company string")
    assert [tuple(r) for r in quality.company_name_variants(df).collect()] == [
        ("weiss cab", ["WEISS CAB", "Weiß Cab", "\u2003weiss cab"], 3)
    ]


def test_checks_fail_on_injected_nulls_and_repeats(spark):
    df = spark.createDataFrame([(None,), ("a",), ("a",), ("b",)], "unique_key string")
    assert quality.null_failures(df, "t", ["unique_key"]).first().failures == 1
    assert quality.unique_failures(df, "t", "unique_key").first().failures == 1

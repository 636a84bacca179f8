"""Physical plans: pushdown, pruning, broadcasts and pre-shuffle limits where they matter."""

from __future__ import annotations

import re

from rainfare.operators import trips
from rainfare.plans import fleet, loads, models, reports, stats, weather
from rainfare.sources import tables


def plan_of(df) -> str:
    """The final adaptive plan (without the initial plan printed beside it)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_flagship_plan(spark, tables_dir):
    df = models.agg_trip_duration_by_weather_from_tables(spark, tables_dir)
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    weather_scan = re.search(r"ReadSchema: (struct<date:date[^>]*>)", df._jdf.queryExecution().toString())
    assert weather_scan is not None
    for unused in ("ingestion_timestamp", "data_source", "temperature_2m_max_c", "shortwave_radiation_sum_mj"):
        assert unused not in weather_scan.group(1)


def test_group_limit_runs_before_the_shuffle(spark, tables_dir):
    df = models.stg_taxi_trips_from_tables(spark, tables_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in text and "Final" in text and "WindowGroupLimit" in text


def test_load_window_is_pushed_to_the_scan(spark, tables_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    rows = loads.trips_to_append(tables.trip_source(spark, tables_dir), tables.trip_bronze(spark, tables_dir))
    text = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(trip_start_timestamp", text)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(trip_start_timestamp", text)
    # The target side reads only its key column.
    assert "ReadSchema: struct<unique_key:string>" in text


def test_heavy_hitters_read_trips_once(spark, tables_dir):
    # The total is a second use of the same counts, whose shuffle is done once.
    plan = plan_of(fleet.heavy_hitter_taxis_from_tables(spark, tables_dir))
    assert "ReusedExchange" in plan and plan.count("FileScan") <= 2


def test_top_snow_days_is_a_top_k(spark, tables_dir):
    df = reports.top_snow_days_from_tables(spark, tables_dir)
    assert "TakeOrderedAndProject" in plan_of(df)


def test_sampling_limits_rows_before_the_shuffle(spark, tables_dir):
    joined = models.taxi_weather_joined_from_tables(spark, tables_dir)
    text = stats.sampled_trips_by_category(joined, 10)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_reports_read_few_trip_columns(spark, tables_dir):
    def read(df):
        text = df._jdf.queryExecution().executedPlan().toString()
        return {c for schema in re.findall(r"ReadSchema: struct<(unique_key:[^>]*)>", text) for c in re.findall(r"(\w+):", schema)}

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    measured = {"unique_key", "trip_start_timestamp", "trip_seconds", "trip_miles", "trip_total"}
    assert read(models.agg_trip_duration_by_weather_from_tables(spark, tables_dir)) == measured
    assert read(reports.duration_by_category_from_tables(spark, tables_dir)) == measured
    assert read(models.stg_taxi_trips_from_tables(spark, tables_dir)) == set(trips.STAGED_COLUMNS)


def test_reply_bodies_are_parsed_once(spark, tables_dir):
    payloads, codes = tables.weather_payloads(spark, tables_dir), tables.weather_codes(spark, tables_dir)
    defects = weather.payload_validation_report(payloads).where("status <> 'ok'")
    for df in (defects, weather.weather_payload_flatten(payloads, codes)):
        assert df._jdf.queryExecution().executedPlan().toString().count("from_json(") == 1

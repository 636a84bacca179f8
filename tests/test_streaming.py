"""Streaming jobs: final results equal the batch jobs, across batch splits and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.plans import loads, models
from rainfare.sources import tables
from rainfare.sources.storage import TripBronzeTable, WeatherTable
from rainfare.streaming import trips as strips
from rainfare.streaming import weather as sweather
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark


def scratch() -> str:
    return tempfile.mkdtemp(prefix="rainfare-test-")


def land_in_parts(df, folder, parts, order_column=None, seed=7):
    """Write ``df`` as ``parts`` files in a landing folder, rows shuffled across files."""
    key = F.rand(seed) if order_column is None else F.col(order_column)
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark").sql.Window.orderBy(key)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def land(spark, paths, landing):
    """Move prepared part files into the landing folder one by one (as new arrivals)."""
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.replace(os.path.join(p, name), os.path.join(landing, f"{os.path.basename(p)}-{name}"))


def test_trip_stream_load_equals_batch_load(spark, tables_dir):
    df = strips.trip_stream_load_from_tables(spark, tables_dir)
    assert_same_rows(rows_of_spark(df), rows_of_spark(loads.trip_load_from_tables(spark, tables_dir)))


def test_trip_stream_load_in_batches_with_restart(spark, tables_dir):
    work = scratch()
    parts = land_in_parts(tables.trip_source(spark, tables_dir), os.path.join(work, "prep"), 4)
    landing = os.path.join(work, "landing")
    table = TripBronzeTable(spark, os.path.join(work, "bronze"), tables.table_path(tables_dir, "trip_bronze"))
    land(spark, parts[:2], landing)
    first = strips.stream_trip_load(
        spark, strips.file_stream(spark, landing, schemas.TAXI_TRIPS, max_files_per_trigger=1), table,
        os.path.join(work, "ck"))
    assert first.batches == 2
    # New files arrive, and the load key snapshot must stay the one taken at the first start.
    land(spark, parts[2:], landing)
    second = strips.stream_trip_load(
        spark, strips.file_stream(spark, landing, schemas.TAXI_TRIPS, max_files_per_trigger=1), table,
        os.path.join(work, "ck"))
    assert second.batches == 2
    expected = loads.trips_to_append(tables.trip_source(spark, tables_dir), tables.trip_bronze(spark, tables_dir))
    assert_same_rows(rows_of_spark(strips.stream_loaded_rows(table)), rows_of_spark(expected))


def test_daily_stats_stream_equals_batch_report(spark, tables_dir):
    work = scratch()
    bronze = tables.trip_bronze(spark, tables_dir)
    # Newest records first, so later files bring older records and replacements.
    parts = land_in_parts(bronze, os.path.join(work, "prep"), 3, seed=11)
    landing = os.path.join(work, "landing")
    land(spark, parts[:1], landing)
    weather = models.stg_weather_from_tables(spark, tables_dir)
    stream = strips.file_stream(spark, landing, schemas.TRIP_BRONZE, max_files_per_trigger=1)
    strips.stream_daily_stats(spark, stream, weather, os.path.join(work, "stats"))
    land(spark, parts[1:], landing)
    stream = strips.file_stream(spark, landing, schemas.TRIP_BRONZE, max_files_per_trigger=1)
    result = strips.stream_daily_stats(spark, stream, weather, os.path.join(work, "stats"))
    expected = models.agg_trip_duration_by_weather_from_tables(spark, tables_dir)
    assert_same_rows(rows_of_spark(result.latest(), expected.columns), rows_of_spark(expected), tolerance=0.0100001)


def test_daily_stats_registered_query(spark, small_dir):
    got = strips.trip_stream_daily_stats_from_tables(spark, small_dir)
    expected = models.agg_trip_duration_by_weather_from_tables(spark, small_dir)
    assert_same_rows(rows_of_spark(got, expected.columns), rows_of_spark(expected), tolerance=0.0100001)


def test_weather_stream_newest_fetch_wins_and_restart_replays(spark, tables_dir, duck):
    work = scratch()
    parts = land_in_parts(tables.weather_payloads(spark, tables_dir), os.path.join(work, "prep"), 4, seed=3)
    landing = os.path.join(work, "landing")
    table = WeatherTable(spark, os.path.join(work, "weather"))
    table.create(tables.weather_daily(spark, tables_dir))
    codes = tables.weather_codes(spark, tables_dir)
    land(spark, parts, landing)
    failed = []

    def fail_once(batch_id, rows):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped during a write, for the test")

    stream = strips.file_stream(spark, landing, schemas.WEATHER_PAYLOADS, max_files_per_trigger=1)
    with pytest.raises(Exception):
        sweather.ingest_weather_stream(spark, stream, codes, table, os.path.join(work, "ingest"), on_batch=fail_once)
    stream = strips.file_stream(spark, landing, schemas.WEATHER_PAYLOADS, max_files_per_trigger=1)
    sweather.ingest_weather_stream(spark, stream, codes, table, os.path.join(work, "ingest"))
    cols = schemas.WEATHER_COLUMNS[:12]
    assert_same_rows(rows_of_spark(table.read(), cols), rows_of_duck(duck, sweather.INGESTED_VALUES_SQL, cols))


def test_weather_ingest_registered_query(spark, tables_dir, duck):
    got = sweather.daily_weather_ingest_from_tables(spark, tables_dir)
    cols = schemas.WEATHER_COLUMNS[:12]
    assert_same_rows(rows_of_spark(got, cols), rows_of_duck(duck, sweather.INGESTED_VALUES_SQL, cols))
    assert got.where(F.col("data_source").isNull()).count() == 0


def test_daily_request_is_previous_day(spark):
    row = sweather.daily_request(spark, "2024-03-01").first()
    assert str(row.start_date) == "2024-02-29" == str(row.end_date)


def test_daily_run_lands_previous_day_and_stream_ingests_it(spark, tables_dir):
    import json

    def archive(params):
        """One day of made-up values for the requested day."""
        daily = {"time": [params["start_date"]]}
        for m in schemas.DAILY_FIELDS:
            daily[m] = [2.0 if m == "weather_code" else 7.5]
        return 200, json.dumps({"daily": daily})

    work = scratch()
    landing = os.path.join(work, "landing")
    landed = sweather.land_daily_weather(spark, "2024-03-01", landing, transport=archive)
    assert landed.first().start_date == "2024-02-29"
    table = WeatherTable(spark, os.path.join(work, "weather"))
    table.create(tables.weather_daily(spark, tables_dir))
    codes = tables.weather_codes(spark, tables_dir)
    stream = strips.file_stream(spark, landing, schemas.WEATHER_PAYLOADS, recursive=True)
    sweather.ingest_weather_stream(spark, stream, codes, table, os.path.join(work, "ingest"))
    row = table.read().where(F.col("date") == F.lit("2024-02-29").cast("date")).collect()
    expected = codes.where(F.col("weather_code") == 2).first().description
    assert len(row) == 1 and row[0].temperature_2m_max_c == 7.5 and row[0].weather_description == expected


def test_daily_stats_stream_with_non_finite_totals_and_replacements(spark, tables_dir):
    import datetime as dt

    def rec(key, start, seconds, total, miles=1.0):
        row = {c: None for c in schemas.BRONZE_COLUMNS}
        row.update(unique_key=key, trip_start_timestamp=start, trip_seconds=seconds, trip_miles=miles,
                   trip_total=total)
        return row

    day = dt.datetime(2023, 6, 10, 8)
    # Records made up for the test: a NaN total, then a later correction that replaces it.
    first = [rec("a", day, 600, float("nan")), rec("b", day, 300, 4.0), rec("c", day, 120, 2.0)]
    inf, second, third = float("inf"), day + dt.timedelta(days=1), day + dt.timedelta(days=2)
    first += [rec("d", second, 60, inf, inf), rec("e", second, 60, 1.0), rec("f", third, 60, inf), rec("g", third, 60, -inf)]
    later = [rec("g", third + dt.timedelta(hours=1), 60, 3.0), rec("a", day + dt.timedelta(hours=1), 900, 6.0), rec("c", day - dt.timedelta(hours=1), 60, 1.0)]
    work = scratch()
    landing = os.path.join(work, "landing")
    weather = models.stg_weather_from_tables(spark, tables_dir)
    spark.createDataFrame(first, schemas.TRIP_BRONZE).coalesce(1).write.parquet(os.path.join(landing, "w1"))
    stream = strips.file_stream(spark, landing, schemas.TRIP_BRONZE, recursive=True)
    mid = strips.stream_daily_stats(spark, stream, weather, os.path.join(work, "stats")).latest()
    mid_expected = models.agg_trip_duration_by_weather(models.taxi_weather_joined(
        models.stg_taxi_trips(spark.createDataFrame(first, schemas.TRIP_BRONZE)), weather))
    assert_same_rows(rows_of_spark(mid, mid_expected.columns), rows_of_spark(mid_expected), tolerance=0.0100001)
    spark.createDataFrame(later, schemas.TRIP_BRONZE).coalesce(1).write.parquet(os.path.join(landing, "w2"))
    stream = strips.file_stream(spark, landing, schemas.TRIP_BRONZE, recursive=True)
    final = strips.stream_daily_stats(spark, stream, weather, os.path.join(work, "stats")).latest()
    expected = models.agg_trip_duration_by_weather(models.taxi_weather_joined(
        models.stg_taxi_trips(spark.createDataFrame(first + later, schemas.TRIP_BRONZE)), weather))
    assert_same_rows(rows_of_spark(final, expected.columns), rows_of_spark(expected), tolerance=0.0100001)

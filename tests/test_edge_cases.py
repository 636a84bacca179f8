"""Hand-computed edge cases: the load window, newest-record rule, validation, labels, rounding."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.plans import loads, models
from rainfare.sources import tables
from rainfare.sources.storage import TripBronzeTable


def trip(key, start, seconds, miles, total):
    row = {c: None for c in schemas.BRONZE_COLUMNS}
    row.update(unique_key=key, trip_start_timestamp=start, trip_seconds=seconds, trip_miles=miles, trip_total=total)
    return row


def at(day, hour=0, minute=0):
    return dt.datetime(2023, 6, day, hour, minute)


# Trip records made up for the test: (key, start, seconds, miles, total).
SOURCE = [
    ("a", at(1), 600, 2.0, 10.0),
    ("b", at(1, 8), 300, 1.0, 5.0),
    ("b", at(1, 9), 100, 0.0, None),
    ("c", at(2, 8), 900, 3.0, 15.0),
    ("c", at(2, 9), 0, 3.0, 15.0),
    ("d", at(2, 10), None, 1.0, 5.0),
    ("e", at(2, 11), 60, None, 5.0),
    ("f", at(2, 12), 60, -1.0, 5.0),
    ("g", at(2, 23, 45), 1200, 5.0, 20.0),
    ("h", at(3, 7), 90, 0.5, 4.25),
    ("i", dt.datetime(2023, 12, 31, 23, 45), 7200, 30.0, -1.0),
    ("j", dt.datetime(2024, 1, 1), 600, 2.0, 10.0),
    ("k", dt.datetime(2023, 5, 31, 23, 45), 600, 2.0, 10.0),
    ("l", None, 600, 2.0, 10.0),
]


def weather_row(day, code, description):
    t = dt.datetime(2023, 6, 5, tzinfo=dt.timezone.utc)
    return (day, 20.0, 10.0, 15.0, 1.0, 1.0, 0.0, 10.0, 20.0, code, description, 5.0, t, "wx-archive")


def test_end_to_end_edge_rows(spark):
    source = spark.createDataFrame([trip(*r) for r in SOURCE], schemas.TAXI_TRIPS)
    table = TripBronzeTable(spark, os.path.join(tempfile.mkdtemp(prefix="rainfare-test-"), "bronze"))
    result = loads.load_trips(source, table)
    assert result.rows == 11
    weather = spark.createDataFrame(
        [
            weather_row(dt.date(2023, 6, 1), 61, "Rain: Slight"),
            weather_row(dt.date(2023, 6, 2), 4, "Unknown"),
            weather_row(dt.date(2023, 6, 3), None, "Unknown"),
            weather_row(dt.date(2023, 6, 4), 0, "Clear sky"),
        ],
        schemas.WEATHER_DAILY,
    )
    codes = spark.createDataFrame(schemas.WMO_CODES, schemas.WEATHER_CODES)
    staged = models.stg_taxi_trips(table.read())
    assert sorted(r.unique_key for r in staged.collect()) == ["a", "b", "g", "h", "i"]
    joined = models.taxi_weather_joined(staged, models.stg_weather(weather, codes))
    assert joined.count() == 5
    got = {
        r.trip_date: (r.weather_description, r.weather_category, r.trip_count, r.avg_duration_minutes,
                      r.min_duration_minutes, r.max_duration_minutes, r.avg_trip_miles, r.avg_trip_total)
        for r in models.agg_trip_duration_by_weather(joined).collect()
    }
    assert got == {
        dt.date(2023, 6, 1): ("Rain: Slight", "Rain", 2, 5.84, 1.67, 10.0, 1.0, 10.0),
        dt.date(2023, 6, 2): ("Unknown", "Other", 1, 20.0, 20.0, 20.0, 5.0, 20.0),
        dt.date(2023, 6, 3): ("Unknown", "Other", 1, 1.5, 1.5, 1.5, 0.5, 4.25),
        dt.date(2023, 12, 31): (None, None, 1, 120.0, 120.0, 120.0, 30.0, -1.0),
    }


def test_nan_miles_are_invalid_and_ties_pick_one_record(spark):
    rows = [
        trip("n", at(5), 60, float("nan"), 1.0),
        trip("t", at(6), 60, 1.0, 2.0),
        trip("t", at(6), 120, 1.0, 3.0),
    ]
    df = spark.createDataFrame(rows, schemas.TRIP_BRONZE)
    first = models.stg_taxi_trips(df).collect()
    assert [r.unique_key for r in first] == ["t"]
    again = models.stg_taxi_trips(df.orderBy(F.desc("trip_seconds"))).collect()
    assert first == again


def test_two_null_key_rows_loaded_twice(spark):
    rows = [trip(None, at(7), 60, 1.0, 1.0), trip(None, at(8), 60, 1.0, 1.0)]
    source = spark.createDataFrame(rows, schemas.TAXI_TRIPS)
    table = TripBronzeTable(spark, os.path.join(tempfile.mkdtemp(prefix="rainfare-test-"), "bronze"))
    loads.load_trips(source, table)
    loads.load_trips(source, table)
    assert table.read().count() == 4
    assert models.stg_taxi_trips(table.read()).count() == 1


def test_one_partition_holds_one_day(spark, tables_dir):
    table = TripBronzeTable(spark, os.path.join(tempfile.mkdtemp(prefix="rainfare-test-"), "bronze"))
    table.write_load(tables.trip_bronze(spark, tables_dir), "rewrite")
    day = "2023-07-04"
    one = spark.read.option("basePath", table.path).parquet(f"{table.path}/trip_start_day={day}")
    expected = tables.trip_bronze(spark, tables_dir).where(F.to_date("trip_start_timestamp") == F.lit(day))
    assert one.select(*schemas.BRONZE_COLUMNS).exceptAll(expected).count() == 0
    assert expected.exceptAll(one.select(*schemas.BRONZE_COLUMNS)).count() == 0
    assert table.read_day(day).exceptAll(expected).count() == 0


def test_typed_json_weather_rows(spark):
    folder = tempfile.mkdtemp(prefix="rainfare-test-")
    path = os.path.join(folder, "w.json")
    row = {"date": "2023-06-01", "temperature_2m_max_c": 25.5, "weather_code": 61,
           "weather_description": "Rain: Slight", "ingestion_timestamp": "2023-06-02T06:00:00Z",
           "data_source": "wx-archive"}
    with open(path, "w") as f:
        f.write(json.dumps(row) + "\n")
    got = tables.read_weather_json(spark, path).first()
    assert got.date == dt.date(2023, 6, 1) and got.weather_code == 61
    assert got.ingestion_timestamp is not None and got.rain_sum_mm is None
    with open(path, "a") as f:
        f.write(json.dumps({**row, "date": "not a date"}) + "\n")
    with pytest.raises(Exception):
        tables.read_weather_json(spark, path).collect()

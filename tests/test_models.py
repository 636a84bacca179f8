"""The four models on rows worked out by hand, and laws over the stored tables."""

from __future__ import annotations

import datetime as dt

from rainfare import schemas
from rainfare.plans import models

DAY = dt.date(2023, 7, 1)


def trips_of(spark, rows):
    """Bronze trips made up for the test: (key, start, seconds, miles, total)."""
    named = [dict(zip(("unique_key", "trip_start_timestamp", "trip_seconds", "trip_miles", "trip_total"), r)) for r in rows]
    return spark.createDataFrame([{c: r.get(c) for c in schemas.BRONZE_COLUMNS} for r in named], schemas.TRIP_BRONZE)


def weather_of(spark, rows):
    """Weather days made up for the test: (date, code, stored description)."""
    named = [dict(zip(("date", "weather_code", "weather_description"), r)) for r in rows]
    return spark.createDataFrame([{c: r.get(c) for c in schemas.WEATHER_COLUMNS} for r in named], schemas.WEATHER_DAILY)


def at(hour, day=1):
    return dt.datetime(2023, 7, day, hour)


def test_newest_record_of_each_key_is_staged_if_valid(spark):
    bronze = trips_of(
        spark,
        [
            ("moved", at(8), 60, 1.0, 5.0),
            ("moved", at(7, 2), 90, 0.0, None),
            ("spoilt", at(8), 60, 1.0, 5.0),
            ("spoilt", at(9), 0, 1.0, 5.0),
            ("tied", at(8), 70, 1.0, 5.0),
            ("tied", at(8), 61, 2.0, 6.0),
            ("far", at(8), 60, float("nan"), 5.0),
            ("back", at(8), 60, -0.1, 5.0),
            (None, at(8), 60, 1.0, 5.0),
            (None, at(23), 50, 1.0, 5.0),
            ("undated", None, 60, 1.0, 5.0),
        ],
    )
    staged = models.stg_taxi_trips(bronze)
    assert len(staged.columns) == 20
    assert {(r.unique_key, r.trip_seconds, r.trip_date) for r in staged.collect()} == {
        ("moved", 90, dt.date(2023, 7, 2)), ("tied", 61, DAY), (None, 50, DAY), ("undated", 60, None),
    }


def test_weather_labels_and_their_fallbacks(spark):
    codes = spark.createDataFrame([(61, "Rain: Slight", "Rain")], schemas.WEATHER_CODES)
    daily = weather_of(spark, [(DAY, 61, "old"), (DAY, 4, "Haze"), (DAY, None, None)])
    labels = {(r.weather_code, r.weather_description, r.weather_category) for r in models.stg_weather(daily, codes).collect()}
    assert labels == {(61, "Rain: Slight", "Rain"), (4, "Haze", "Other"), (None, "Unknown", "Other")}


def test_trips_meet_every_weather_row_of_their_day(spark):
    codes = spark.createDataFrame([(61, "Rain: Slight", "Rain")], schemas.WEATHER_CODES)
    staged = models.stg_taxi_trips(trips_of(spark, [("a", at(8), 100, 1.0, 5.0), ("b", at(8, 2), 60, 2.0, None), ("c", at(9, 2), 90, 1.0, None)]))
    weather = models.stg_weather(weather_of(spark, [(DAY, 61, None), (DAY, 4, None)]), codes)
    joined = models.taxi_weather_joined(staged, weather)
    assert len(joined.columns) == 33
    got = sorted((r.unique_key, r.duration_minutes, r.weather_code or 0) for r in joined.collect())
    assert got == [("a", 1.67, 4), ("a", 1.67, 61), ("b", 1.0, 0), ("c", 1.5, 0)]
    daily = models.agg_trip_duration_by_weather(joined)
    assert len(daily.columns) == 16
    measures = ("trip_count", "avg_duration_minutes", "min_duration_minutes", "max_duration_minutes", "avg_trip_miles", "avg_trip_total")
    rows = {(r.trip_date.day, r.weather_code): tuple(r[m] for m in measures) for r in daily.collect()}
    assert rows == {(1, 61): (1, 1.67, 1.67, 1.67, 1.0, 5.0), (1, 4): (1, 1.67, 1.67, 1.67, 1.0, 5.0), (2, None): (2, 1.25, 1.0, 1.5, 1.5, None)}


def test_daily_counts_sum_to_joined_rows(spark, tables_dir):
    joined = models.taxi_weather_joined_from_tables(spark, tables_dir)
    agg = models.agg_trip_duration_by_weather(joined)
    assert agg.agg({"trip_count": "sum"}).first()[0] == joined.count()

"""Grouped trip statistics over joined trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.columns import half_up_mean, rounded_mean

# Grouping keys of the daily statistics: the trip date and the day's weather.
DAILY_WEATHER_KEYS = [
    "trip_date",
    "weather_code",
    "weather_description",
    "weather_category",
    "temperature_2m_mean_c",
    "precipitation_sum_mm",
    "rain_sum_mm",
    "snowfall_sum_cm",
    "wind_speed_10m_max_kmh",
    "wind_gusts_10m_max_kmh",
]


def trip_count() -> Column:
    return F.count(F.lit(1)).alias("trip_count")


def avg_duration(name: str = "avg_duration_minutes") -> Column:
    return half_up_mean("duration_minutes").alias(name)


def grouped_trip_stats(joined: DataFrame, keys: list[str] = DAILY_WEATHER_KEYS) -> DataFrame:
    """Count, mean/min/max duration, mean distance and mean total per group.

    NULL keys group together and doubles group by value. The mean duration is
    the mean of the per-trip rounded minutes, rounded again; partial
    aggregation runs before the shuffle, so a hot group costs one row per map
    task on the wire.
    """
    return joined.groupBy(*keys).agg(
        trip_count(),
        avg_duration(),
        F.round(F.min("duration_minutes"), 2).alias("min_duration_minutes"),
        F.round(F.max("duration_minutes"), 2).alias("max_duration_minutes"),
        rounded_mean("trip_miles").alias("avg_trip_miles"),
        rounded_mean("trip_total").alias("avg_trip_total"),
    )


def count_and_mean(joined: DataFrame, keys: list, extra: list[Column] | None = None) -> DataFrame:
    """Trip count and rounded mean duration per group, weighted by trip."""
    return joined.groupBy(*keys).agg(trip_count(), avg_duration(), *(extra or []))

"""The four models: staged trips, staged weather, joined trips and the daily report.

    trip_bronze --newest per key, validate--> stg_taxi_trips --+
    weather_daily + weather_codes --labels--> stg_weather -----+--> taxi_weather_joined
                                                                          |
                                               agg_trip_duration_by_weather <--+

Each model is a DataFrame function; the ``*_from_tables`` functions read the
stored tables from a folder and return the model's rows. Composed, they form
one Catalyst plan with two shuffles (newest-per-key and the final grouping)
and two broadcasts (code table, daily weather).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.columns import duration_minutes
from rainfare.operators import aggregates, joins, trips, weather
from rainfare.sources import tables

STG_WEATHER_COLUMNS = [
    "date",
    "temperature_2m_max_c",
    "temperature_2m_min_c",
    "temperature_2m_mean_c",
    "precipitation_sum_mm",
    "rain_sum_mm",
    "snowfall_sum_cm",
    "wind_speed_10m_max_kmh",
    "wind_gusts_10m_max_kmh",
    "weather_code",
    "weather_description",
    "weather_category",
    "shortwave_radiation_sum_mj",
]

JOINED_COLUMNS = [
    "unique_key",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "trip_date",
    "duration_minutes",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "company",
    "pickup_community_area",
    "dropoff_community_area",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
] + STG_WEATHER_COLUMNS[1:]


def stg_taxi_trips(bronze: DataFrame, newest: Callable[[DataFrame], DataFrame] = trips.latest_per_key) -> DataFrame:
    """Newest record per key, kept only if valid, with staged columns and trip_date.

    The newest record is chosen first and validated afterwards: a key whose
    newest record is invalid disappears, and an older valid record is never
    promoted in its place. A step that uses few of the columns reads few.
    ``trips.latest_records`` as ``newest`` shuffles less if long columns are used.
    """
    return newest(bronze).transform(trips.valid_trip_filter).transform(trips.staging_projection)


def stg_weather(weather_daily: DataFrame, codes: DataFrame) -> DataFrame:
    """Bronze weather with code-table labels and fallbacks, lineage columns dropped."""
    labelled = weather.label_fallback(weather.code_lookup_join(weather_daily, codes))
    return labelled.select(*STG_WEATHER_COLUMNS)


def taxi_weather_joined(staged_trips: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Every staged trip with its duration in minutes and its day's weather."""
    with_duration = staged_trips.withColumn("duration_minutes", duration_minutes("trip_seconds"))
    joined = joins.daily_enrich_join(with_duration, staged_weather)
    return joined.select(*JOINED_COLUMNS)


def agg_trip_duration_by_weather(joined: DataFrame) -> DataFrame:
    """Daily trip statistics beside the day's weather (the flagship report)."""
    return aggregates.grouped_trip_stats(joined, aggregates.DAILY_WEATHER_KEYS)


# ---- from stored tables -------------------------------------------------------------


def stg_taxi_trips_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stg_taxi_trips(tables.trip_bronze(spark, tables_dir))


def stg_weather_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stg_weather(tables.weather_daily(spark, tables_dir), tables.weather_codes(spark, tables_dir))


def taxi_weather_joined_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxi_weather_joined(
        stg_taxi_trips_from_tables(spark, tables_dir), stg_weather_from_tables(spark, tables_dir)
    )


def agg_trip_duration_by_weather_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg_trip_duration_by_weather(taxi_weather_joined_from_tables(spark, tables_dir))

"""Declared schemas of the stored tables and the WMO weather code table."""

from __future__ import annotations

from pyspark.sql import types as T

# The trip load window: starts in [LOAD_WINDOW_START, LOAD_WINDOW_END).
LOAD_WINDOW_START = "2023-06-01 00:00:00"
LOAD_WINDOW_END = "2024-01-01 00:00:00"

# Request defaults of the weather archive: the city point and its zone.
DEFAULT_LATITUDE = 41.8781
DEFAULT_LONGITUDE = -87.6298
DEFAULT_TIMEZONE = "America/Chicago"
DEFAULT_CHUNK_DAYS = 60

# Label stored in data_source for weather rows this package writes.
WEATHER_SOURCE_LABEL = "wx-archive"

# Daily metrics requested from the archive, in request order.
DAILY_FIELDS = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "weather_code",
    "shortwave_radiation_sum",
]

# Archive metric name -> stored column name (the unit is added as a suffix).
METRIC_COLUMNS = {
    "temperature_2m_max": "temperature_2m_max_c",
    "temperature_2m_min": "temperature_2m_min_c",
    "temperature_2m_mean": "temperature_2m_mean_c",
    "precipitation_sum": "precipitation_sum_mm",
    "rain_sum": "rain_sum_mm",
    "snowfall_sum": "snowfall_sum_cm",
    "wind_speed_10m_max": "wind_speed_10m_max_kmh",
    "wind_gusts_10m_max": "wind_gusts_10m_max_kmh",
    "shortwave_radiation_sum": "shortwave_radiation_sum_mj",
}

# WMO weather codes: code, description, category (28 entries).
WMO_CODES = [
    (0, "Clear sky", "Clear"),
    (1, "Mainly clear", "Clear"),
    (2, "Partly cloudy", "Cloudy"),
    (3, "Overcast", "Cloudy"),
    (45, "Fog", "Fog"),
    (48, "Depositing rime fog", "Fog"),
    (51, "Drizzle: Light", "Drizzle"),
    (53, "Drizzle: Moderate", "Drizzle"),
    (55, "Drizzle: Dense", "Drizzle"),
    (56, "Freezing drizzle: Light", "Drizzle"),
    (57, "Freezing drizzle: Dense", "Drizzle"),
    (61, "Rain: Slight", "Rain"),
    (63, "Rain: Moderate", "Rain"),
    (65, "Rain: Heavy", "Rain"),
    (66, "Freezing rain: Light", "Rain"),
    (67, "Freezing rain: Heavy", "Rain"),
    (71, "Snow fall: Slight", "Snow"),
    (73, "Snow fall: Moderate", "Snow"),
    (75, "Snow fall: Heavy", "Snow"),
    (77, "Snow grains", "Snow"),
    (80, "Rain showers: Slight", "Rain"),
    (81, "Rain showers: Moderate", "Rain"),
    (82, "Rain showers: Violent", "Rain"),
    (85, "Snow showers: Slight", "Snow"),
    (86, "Snow showers: Heavy", "Snow"),
    (95, "Thunderstorm: Slight or moderate", "Thunderstorm"),
    (96, "Thunderstorm with slight hail", "Thunderstorm"),
    (99, "Thunderstorm with heavy hail", "Thunderstorm"),
]


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _fields(spec: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` with flat types (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


TRIP_COLUMNS_DDL = (
    "unique_key string, taxi_id string, trip_start_timestamp timestamp_ntz, "
    "trip_end_timestamp timestamp_ntz, trip_seconds bigint, trip_miles double, "
    "pickup_census_tract {tract}, dropoff_census_tract {tract}, "
    "pickup_community_area bigint, dropoff_community_area bigint, fare double, tips double, "
    "tolls double, extras double, trip_total double, payment_type string, company string, "
    "pickup_latitude double, pickup_longitude double, dropoff_latitude double, "
    "dropoff_longitude double, pickup_location string, dropoff_location string"
)

# External trip source: census tracts arrive as integers.
TAXI_TRIPS = _fields(TRIP_COLUMNS_DDL.format(tract="bigint"))
# Bronze trips: census tracts are stored as their digits.
TRIP_BRONZE = _fields(TRIP_COLUMNS_DDL.format(tract="string"))
BRONZE_COLUMNS = TRIP_BRONZE.fieldNames()

WEATHER_DAILY = _fields(
    "date date, temperature_2m_max_c double, temperature_2m_min_c double, "
    "temperature_2m_mean_c double, precipitation_sum_mm double, rain_sum_mm double, "
    "snowfall_sum_cm double, wind_speed_10m_max_kmh double, wind_gusts_10m_max_kmh double, "
    "weather_code bigint, weather_description string, shortwave_radiation_sum_mj double, "
    "ingestion_timestamp timestamp, data_source string"
)
WEATHER_COLUMNS = WEATHER_DAILY.fieldNames()
# The ten daily values compared between weather rows: nine metrics and the code.
WEATHER_VALUE_COLUMNS = [
    "temperature_2m_max_c",
    "temperature_2m_min_c",
    "temperature_2m_mean_c",
    "precipitation_sum_mm",
    "rain_sum_mm",
    "snowfall_sum_cm",
    "wind_speed_10m_max_kmh",
    "wind_gusts_10m_max_kmh",
    "weather_code",
    "shortwave_radiation_sum_mj",
]

WEATHER_CODES = _fields("weather_code bigint, description string, category string")

WEATHER_PAYLOADS = _fields(
    "payload_id bigint, latitude double, longitude double, start_date string, "
    "end_date string, daily_fields string, timezone string, fetched_at timestamp, "
    "status_code int, body string"
)

# What a weather archive kept as a table holds: one row per day, under the archive's own metric names.
WEATHER_ARCHIVE = _fields(
    "date date, " + ", ".join(f"{m} {'bigint' if m == 'weather_code' else 'double'}" for m in DAILY_FIELDS)
)

BACKFILL_REQUESTS = _fields(
    "request_id bigint, start_date date, end_date date, chunk_days int, "
    "requested_at timestamp, requested_by string"
)

TABLE_SCHEMAS = {
    "taxi_trips": TAXI_TRIPS,
    "taxi_trips_later": TAXI_TRIPS,
    "trip_bronze": TRIP_BRONZE,
    "weather_daily": WEATHER_DAILY,
    "weather_codes": WEATHER_CODES,
    "weather_payloads": WEATHER_PAYLOADS,
    "weather_archive": WEATHER_ARCHIVE,
    "backfill_requests": BACKFILL_REQUESTS,
}

"""Data-quality checks and profiles of the bronze, staged and gold tables.

Checks report failures instead of raising, so a run can publish them beside
the tables. Not-null checks of one table share one aggregate (one scan);
uniqueness checks group by the checked column with partial aggregation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainfare import schemas
from rainfare.functions.columns import duration_minutes
from rainfare.operators import aggregates, joins, trips, weather
from rainfare.plans import models
from rainfare.session import run_folder
from rainfare.sources import tables

# The 13 checks: (relation, column, check).
CHECKS = [
    ("trip_bronze", "unique_key", "not_null"),
    ("weather_daily", "date", "not_null"),
    ("weather_daily", "date", "unique"),
    ("stg_taxi_trips", "unique_key", "not_null"),
    ("stg_taxi_trips", "unique_key", "unique"),
    ("stg_taxi_trips", "trip_date", "not_null"),
    ("stg_weather", "date", "not_null"),
    ("stg_weather", "date", "unique"),
    ("taxi_weather_joined", "unique_key", "not_null"),
    ("taxi_weather_joined", "unique_key", "unique"),
    ("taxi_weather_joined", "trip_date", "not_null"),
    ("taxi_weather_joined", "duration_minutes", "not_null"),
    ("agg_trip_duration_by_weather", "trip_date", "not_null"),
]

REPORT_SCHEMA = "relation string, column_name string, check_name string, failures bigint"


def null_failures(df: DataFrame, relation: str, columns: list[str]) -> DataFrame:
    """One row per column: rows where it is NULL, from a single aggregate over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = [
        F.struct(F.lit(relation).alias("relation"), F.lit(c).alias("column_name"),
                 F.lit("not_null").alias("check_name"), F.col(c).cast("long").alias("failures"))
        for c in columns
    ]
    return counts.select(F.inline(F.array(*rows)))


def unique_failures(df: DataFrame, relation: str, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` that occur more than once."""
    candidates = joins.mark_repeated(df.select(column).where(F.col(column).isNotNull()), column, "_repeated")
    repeated = (
        candidates.where("_repeated").groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    )
    return repeated.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(relation).alias("relation"),
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("check_name"),
        F.col("failures").cast("long"),
    )


def quality_report(relations: dict[str, DataFrame]) -> DataFrame:
    """Evaluate the 13 checks over the given relations; ``passed`` when no failures."""
    parts = []
    for relation in dict.fromkeys(r for r, _, _ in CHECKS):
        df = relations[relation]
        not_null = [c for r, c, k in CHECKS if r == relation and k == "not_null"]
        if not_null:
            parts.append(null_failures(df, relation, not_null))
        for r, c, k in CHECKS:
            if r == relation and k == "unique":
                parts.append(unique_failures(df, relation, c))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def model_relations(bronze: DataFrame, weather_daily: DataFrame, codes: DataFrame) -> dict[str, DataFrame]:
    """The six checked relations, built from bronze weather and trips.

    Of the trip tables they hold only what the checks look at. Staged trips are
    written once into the shared folder, so that all checks read the same few columns.
    """
    path = f"{run_folder(bronze.sparkSession, 'checked-trips')}/stg_taxi_trips"
    checked = models.stg_taxi_trips(bronze).select("unique_key", "trip_date", "trip_seconds")
    checked.write.parquet(path)
    stg_t = bronze.sparkSession.read.schema(checked.schema).parquet(path)
    stg_w = models.stg_weather(weather_daily, codes)
    joined = joins.daily_enrich_join(stg_t.withColumn("duration_minutes", duration_minutes("trip_seconds")), stg_w)
    return {
        "trip_bronze": bronze,
        "weather_daily": weather_daily,
        "stg_taxi_trips": stg_t,
        "stg_weather": stg_w,
        "taxi_weather_joined": joined,
        "agg_trip_duration_by_weather": joined.select(*aggregates.DAILY_WEATHER_KEYS).distinct(),
    }


def trip_null_profile(bronze: DataFrame) -> DataFrame:
    """Rows, NULLs, NaNs and exact distinct non-NULL values of every bronze column.

    Counts of rows, NULLs and NaNs come from one aggregate. Distinct values
    come from one narrow pass: each row is unpivoted into (column, value as
    text) pairs, which are de-duplicated on each map task before the shuffle
    and counted per column. All NaNs are one value, and so are 0.0 and -0.0.
    """
    fields = bronze.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"x_{f.name}"))
    row = bronze.agg(*aggs)
    counts = row.select(F.inline(F.array(*[
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(f.name).alias("column_name"),
            F.col("_rows").cast("long").alias("row_count"),
            F.col(f"n_{f.name}").cast("long").alias("null_count"),
            F.col(f"x_{f.name}").cast("long").alias("nan_count"),
        )
        for i, f in enumerate(fields)
    ])))

    def as_text(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        return c.cast("string")

    pairs = bronze.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), as_text(f).alias("_v")) for i, f in enumerate(fields)]))
        .alias("_p")
    ).select("_p._i", "_p._v").where(F.col("_v").isNotNull())
    distinct = pairs.distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_count"))
    # Both sides hold one row per column of the table.
    return counts.join(distinct, "_i", "left").select(
        "column_name",
        "row_count",
        "null_count",
        "nan_count",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
    )


def duplicate_trip_keys(bronze: DataFrame) -> DataFrame:
    """Non-NULL keys with several records, and how those records differ.

    Two aggregation stages: first by (key, whole record), which spreads even
    a key with a huge number of distinct records over many reducers and
    collapses exact copies; then by key, with partial aggregation. NULL
    equals NULL and NaN equals NaN when records are compared.
    """
    keyed = bronze.where(F.col("unique_key").isNotNull())
    records = keyed.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        records.groupBy("unique_key")
        .agg(
            F.sum("_copies").alias("record_count"),
            F.count(F.lit(1)).alias("distinct_record_count"),
            F.count_distinct("trip_start_timestamp").alias("distinct_start_count"),
            F.min("trip_start_timestamp").alias("first_start"),
            F.max("trip_start_timestamp").alias("last_start"),
        )
        .where("record_count > 1")
    )


def invalid_trip_quarantine(bronze: DataFrame) -> DataFrame:
    """Keys whose newest record fails validation, with the first rule it breaks."""
    return quarantined(trips.latest_per_key(bronze))


def quarantined(newest: DataFrame) -> DataFrame:
    """The invalid records among newest-per-key records, with the first rule each breaks."""
    return newest.withColumn("reason", trips.invalid_reason()).where(F.col("reason").isNotNull()).select(
        "unique_key", "trip_start_timestamp", "trip_seconds", "trip_miles", "reason"
    )


def company_name_variants(bronze: DataFrame) -> DataFrame:
    """Company names stored in several spellings differing only in case or outer blanks."""

    @F.pandas_udf("string")
    def folded(names: pd.Series) -> pd.Series:
        return names.map(str.casefold)

    # Spark has no full case folding, so each stored spelling passes Python once.
    trimmed = F.regexp_replace("company", r"^(?U)\s+|(?U)\s+$", "")
    spellings = bronze.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy(folded(trimmed).alias("normalized_name"))
        .agg(F.array_sort(F.collect_list("company")).alias("variants"), F.sum("n").alias("trip_count"))
        .where(F.size("variants") >= 2)
    )


def unmapped_weather_codes(weather_daily: DataFrame, codes: DataFrame) -> DataFrame:
    """Stored weather codes missing from the code table (NULL included), with their days."""
    known = codes.select("weather_code")
    unmapped = weather_daily.join(known, "weather_code", "left_anti")
    return unmapped.groupBy("weather_code").agg(
        F.count(F.lit(1)).alias("day_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def trips_without_weather(staged_trips: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """Staged trips per day on days that have no weather row."""
    days = weather_daily.select(F.col("date").alias("trip_date")).distinct()
    per_day = staged_trips.groupBy("trip_date").agg(F.count(F.lit(1)).alias("trip_count"))
    return per_day.join(days, "trip_date", "left_anti")


def weather_gap_ranges(staged_trips: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """Runs of consecutive days without weather inside the staged trips' date span.

    Trips are reduced to one row per day first; the rest runs over calendar
    days, bounded by the span and not by trip volume.
    """
    per_day = staged_trips.groupBy("trip_date").agg(F.count(F.lit(1)).alias("_trips"))
    span = per_day.agg(F.min("trip_date").alias("lo"), F.max("trip_date").alias("hi")).where("lo IS NOT NULL")
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    stored = weather_daily.select(F.col("date").alias("day")).distinct()
    missing = days.join(stored, "day", "left_anti")
    island = F.unix_date("day") - F.row_number().over(Window.orderBy("day"))
    runs = missing.withColumn("_island", island).join(
        per_day.withColumnRenamed("trip_date", "day"), "day", "left"
    )
    return runs.groupBy("_island").agg(
        F.min("day").alias("gap_start"),
        F.max("day").alias("gap_end"),
        F.count(F.lit(1)).alias("day_count"),
        F.coalesce(F.sum("_trips"), F.lit(0)).cast("long").alias("trip_count"),
    ).drop("_island")


def weather_streaks(staged_weather: DataFrame) -> DataFrame:
    """Maximal runs of consecutive dates sharing a weather category."""
    pairs = staged_weather.select("date", "weather_category").distinct()
    order = Window.partitionBy("weather_category").orderBy("date")
    island = F.unix_date("date") - F.row_number().over(order)
    return (
        pairs.withColumn("_island", island)
        .groupBy("weather_category", "_island")
        .agg(
            F.min("date").alias("run_start"),
            F.max("date").alias("run_end"),
            F.count(F.lit(1)).alias("day_count"),
        )
        .drop("_island")
    )


def fare_total_mismatch(bronze: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Bronze records whose total differs from fare + tips + tolls + extras."""
    money = ["fare", "tips", "tolls", "extras", "trip_total"]
    present = F.col(money[0]).isNotNull()
    for c in money[1:]:
        present = present & F.col(c).isNotNull()
    judged = bronze.where(present)
    parts = F.col("fare") + F.col("tips") + F.col("tolls") + F.col("extras")
    off = judged.where(F.abs(F.col("trip_total") - parts) > F.lit(tolerance))
    parts_total = F.round(parts, 2)
    return off.select(
        "unique_key",
        "trip_start_timestamp",
        "trip_total",
        parts_total.alias("parts_total"),
        F.round(F.col("trip_total") - parts_total, 2).alias("difference"),
    )


def trip_time_inconsistency(staged_trips: DataFrame, tolerance_seconds: int = 900) -> DataFrame:
    """Staged trips whose end is missing, precedes the start, or disagrees with trip_seconds."""
    start, end = F.col("trip_start_timestamp"), F.col("trip_end_timestamp")
    elapsed = F.expr("timestampdiff(SECOND, trip_start_timestamp, trip_end_timestamp)")
    issue = (
        F.when(end.isNull(), "end_missing")
        .when(end < start, "end_before_start")
        .when(F.abs(elapsed - F.col("trip_seconds")) > tolerance_seconds, "duration_mismatch")
    )
    return staged_trips.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "unique_key", "trip_start_timestamp", "trip_end_timestamp", "trip_seconds", "issue"
    )


# ---- from stored tables -------------------------------------------------------------


def _relations(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return model_relations(
        tables.trip_bronze(spark, tables_dir),
        tables.weather_daily(spark, tables_dir),
        tables.weather_codes(spark, tables_dir),
    )


def quality_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_report(_relations(spark, tables_dir))


def trip_null_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_null_profile(tables.trip_bronze(spark, tables_dir))


def duplicate_trip_keys_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_trip_keys(tables.trip_bronze(spark, tables_dir))


def invalid_trip_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_trip_quarantine(tables.trip_bronze(spark, tables_dir))


def company_name_variants_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_name_variants(tables.trip_bronze(spark, tables_dir))


def unmapped_weather_codes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmapped_weather_codes(tables.weather_daily(spark, tables_dir), tables.weather_codes(spark, tables_dir))


def trips_without_weather_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_without_weather(
        models.stg_taxi_trips_from_tables(spark, tables_dir), tables.weather_daily(spark, tables_dir)
    )


def weather_gap_ranges_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_gap_ranges(
        models.stg_taxi_trips_from_tables(spark, tables_dir), tables.weather_daily(spark, tables_dir)
    )


def weather_streaks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_streaks(models.stg_weather_from_tables(spark, tables_dir))


def fare_total_mismatch_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_total_mismatch(tables.trip_bronze(spark, tables_dir))


def trip_time_inconsistency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_time_inconsistency(models.stg_taxi_trips_from_tables(spark, tables_dir))


# ---- reference SQL (DuckDB dialect) used by the tests ------------------------------

_STG = "WITH t AS (SELECT * FROM stg_taxi_trips)"

_QUALITY_FAILURES_SQL = """
WITH t AS (SELECT * FROM stg_taxi_trips), w AS (SELECT * FROM stg_weather),
j AS (SELECT * FROM taxi_weather_joined), a AS (SELECT * FROM agg_trip_duration_by_weather)
SELECT 'trip_bronze' AS relation, 'unique_key' AS column_name, 'not_null' AS check_name,
       count(*) FILTER (WHERE unique_key IS NULL) AS failures FROM trip_bronze
UNION ALL SELECT 'weather_daily', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL) FROM weather_daily
UNION ALL SELECT 'weather_daily', 'date', 'unique', count(*) FROM
  (SELECT date FROM weather_daily WHERE date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'stg_taxi_trips', 'unique_key', 'not_null', count(*) FILTER (WHERE unique_key IS NULL) FROM t
UNION ALL SELECT 'stg_taxi_trips', 'unique_key', 'unique', count(*) FROM
  (SELECT unique_key FROM t WHERE unique_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'stg_taxi_trips', 'trip_date', 'not_null', count(*) FILTER (WHERE trip_date IS NULL) FROM t
UNION ALL SELECT 'stg_weather', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL) FROM w
UNION ALL SELECT 'stg_weather', 'date', 'unique', count(*) FROM
  (SELECT date FROM w WHERE date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'taxi_weather_joined', 'unique_key', 'not_null', count(*) FILTER (WHERE unique_key IS NULL) FROM j
UNION ALL SELECT 'taxi_weather_joined', 'unique_key', 'unique', count(*) FROM
  (SELECT unique_key FROM j WHERE unique_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'taxi_weather_joined', 'trip_date', 'not_null', count(*) FILTER (WHERE trip_date IS NULL) FROM j
UNION ALL SELECT 'taxi_weather_joined', 'duration_minutes', 'not_null',
  count(*) FILTER (WHERE duration_minutes IS NULL) FROM j
UNION ALL SELECT 'agg_trip_duration_by_weather', 'trip_date', 'not_null',
  count(*) FILTER (WHERE trip_date IS NULL) FROM a
"""

QUALITY_REPORT_SQL = f"SELECT *, failures = 0 AS passed FROM ({_QUALITY_FAILURES_SQL})"


def _profile_sql() -> str:
    parts = []
    for f in schemas.TRIP_BRONZE.fields:
        c = f.name
        nan = f"count(*) FILTER (WHERE isnan({c}))" if f.dataType == T.DoubleType() else "0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
            f"{nan} AS nan_count, count(DISTINCT {c}) AS distinct_count FROM trip_bronze"
        )
    return "\nUNION ALL ".join(parts)


TRIP_NULL_PROFILE_SQL = _profile_sql()

DUPLICATE_TRIP_KEYS_SQL = """
SELECT unique_key, count(*) AS record_count,
       count(DISTINCT (taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
         pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area,
         fare, tips, tolls, extras, trip_total, payment_type, company, pickup_latitude,
         pickup_longitude, dropoff_latitude, dropoff_longitude, pickup_location, dropoff_location))
         AS distinct_record_count,
       count(DISTINCT trip_start_timestamp) AS distinct_start_count,
       min(trip_start_timestamp) AS first_start, max(trip_start_timestamp) AS last_start
FROM trip_bronze WHERE unique_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

INVALID_TRIP_QUARANTINE_SQL = f"""
SELECT unique_key, trip_start_timestamp, trip_seconds, trip_miles,
       CASE WHEN trip_seconds IS NULL THEN 'seconds_null'
            WHEN trip_seconds <= 0 THEN 'seconds_not_positive'
            WHEN trip_miles IS NULL THEN 'miles_null'
            WHEN isnan(trip_miles) THEN 'miles_nan'
            WHEN trip_miles < 0 THEN 'miles_negative' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY unique_key
        ORDER BY trip_start_timestamp DESC NULLS LAST, {", ".join(f"{c} NULLS FIRST" for c in trips.TIE_COLUMNS)}) AS rn FROM trip_bronze)
WHERE rn = 1 AND (trip_seconds IS NULL OR trip_seconds <= 0 OR trip_miles IS NULL
                  OR isnan(trip_miles) OR trip_miles < 0)
"""

UNMAPPED_WEATHER_CODES_SQL = """
SELECT w.weather_code, count(*) AS day_count, min(w.date) AS first_date, max(w.date) AS last_date
FROM weather_daily w WHERE NOT EXISTS (SELECT 1 FROM weather_codes c WHERE c.weather_code = w.weather_code)
GROUP BY 1
"""

TRIPS_WITHOUT_WEATHER_SQL = f"""{_STG}
SELECT trip_date, count(*) AS trip_count FROM t
WHERE trip_date NOT IN (SELECT date FROM weather_daily) GROUP BY 1
"""

WEATHER_GAP_RANGES_SQL = f"""{_STG},
days AS (SELECT CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS day
         FROM t),
missing AS (SELECT day FROM days WHERE day NOT IN (SELECT date FROM weather_daily)),
isl AS (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS g FROM missing),
per_day AS (SELECT trip_date, count(*) AS n FROM t GROUP BY 1)
SELECT min(day) AS gap_start, max(day) AS gap_end, count(*) AS day_count,
       coalesce(sum(n), 0) AS trip_count
FROM isl LEFT JOIN per_day ON per_day.trip_date = isl.day GROUP BY g
"""

WEATHER_STREAKS_SQL = """
WITH p AS (SELECT DISTINCT date, weather_category FROM stg_weather),
isl AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY weather_category ORDER BY date) AS INTEGER) AS g
        FROM p)
SELECT weather_category, min(date) AS run_start, max(date) AS run_end, count(*) AS day_count
FROM isl GROUP BY weather_category, g
"""

FARE_TOTAL_MISMATCH_SQL = """
SELECT unique_key, trip_start_timestamp, trip_total, round(fare + tips + tolls + extras, 2) AS parts_total,
       round(trip_total - round(fare + tips + tolls + extras, 2), 2) AS difference
FROM trip_bronze
WHERE fare IS NOT NULL AND tips IS NOT NULL AND tolls IS NOT NULL AND extras IS NOT NULL
  AND trip_total IS NOT NULL AND abs(trip_total - (fare + tips + tolls + extras)) > 0.005
"""

TRIP_TIME_INCONSISTENCY_SQL = f"""{_STG}
SELECT unique_key, trip_start_timestamp, trip_end_timestamp, trip_seconds,
       CASE WHEN trip_end_timestamp IS NULL THEN 'end_missing'
            WHEN trip_end_timestamp < trip_start_timestamp THEN 'end_before_start'
            ELSE 'duration_mismatch' END AS issue
FROM t
WHERE trip_end_timestamp IS NULL OR trip_end_timestamp < trip_start_timestamp
   OR abs(date_diff('second', trip_start_timestamp, trip_end_timestamp) - trip_seconds) > 900
"""

COMPANY_NAME_VARIANTS_SQL = """
SELECT lower(trim(company)) AS normalized_name, list_sort(list(DISTINCT company)) AS variants,
       count(*) AS trip_count
FROM trip_bronze WHERE company IS NOT NULL GROUP BY 1 HAVING count(DISTINCT company) >= 2
"""

"""Report datasets over the joined trips: duration against weather, place and time.

Every report is weighted by trip, not by day: a mean of daily means would
overweight quiet days. Trips on days without weather form NULL groups.
Means of ``duration_minutes`` are exact half-up means of the per-trip rounded
minutes (see ``functions.columns.half_up_mean``). All reports are grouped
aggregates with partial aggregation before the shuffle, so a hot group (one
category, one area) costs one row per map task on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.columns import (
    ceil_band,
    floor_band,
    half_up_mean,
    half_up_ratio,
    hundredths,
    iso_weekday,
    start_hour,
    wet_flag,
)
from rainfare.operators.aggregates import avg_duration, count_and_mean, trip_count
from rainfare.plans import models


def daily_duration_series(daily: DataFrame) -> DataFrame:
    """Daily mean duration beside precipitation and snowfall, from the daily report."""
    return daily.select(
        "trip_date", "precipitation_sum_mm", "snowfall_sum_cm", "trip_count", "avg_duration_minutes"
    )


def duration_by_precipitation(joined: DataFrame, width_mm: float = 5.0) -> DataFrame:
    """Trip count and mean duration per precipitation band; dry days are band 0."""
    band = ceil_band("precipitation_sum_mm", width_mm).alias("precip_band")
    return count_and_mean(joined, [band])


def duration_by_snowfall(joined: DataFrame, width_cm: float = 1.0) -> DataFrame:
    """Trip count, mean duration and mean distance per snowfall band; snow-free days are band 0."""
    band = ceil_band("snowfall_sum_cm", width_cm).alias("snow_band")
    return count_and_mean(joined, [band], [F.round(F.avg("trip_miles"), 2).alias("avg_trip_miles")])


def duration_by_wind(joined: DataFrame, width_kmh: float = 10.0) -> DataFrame:
    """Trip count and mean duration per band of maximum wind speed."""
    return count_and_mean(joined, [floor_band("wind_speed_10m_max_kmh", width_kmh).alias("wind_band")])


def duration_by_temperature(joined: DataFrame, width_c: float = 5.0) -> DataFrame:
    """Trip count and mean duration per band of daily mean temperature."""
    return count_and_mean(joined, [floor_band("temperature_2m_mean_c", width_c).alias("temp_band")])


def duration_by_category(joined: DataFrame) -> DataFrame:
    """Trip count and mean duration per weather category (NULL: no weather row)."""
    return count_and_mean(joined, ["weather_category"])


def duration_by_weather_code(joined: DataFrame) -> DataFrame:
    """Trip count and mean duration per WMO weather code, finer than the seven categories.

    The staged description and category come along; trips on days without
    weather form the NULL group.
    """
    return count_and_mean(joined, ["weather_code", "weather_description", "weather_category"])


def monthly_duration_by_category(joined: DataFrame) -> DataFrame:
    """Trip count and mean duration per calendar month of trip_date and weather category.

    Separates the seasonal trend from the weather effect: a category's mean
    can be compared within one month.
    """
    return count_and_mean(joined, [F.trunc("trip_date", "month").alias("trip_month"), "weather_category"])


def hourly_duration_by_category(joined: DataFrame) -> DataFrame:
    return count_and_mean(joined, ["weather_category", start_hour().alias("start_hour")])


def weekday_duration_by_category(joined: DataFrame) -> DataFrame:
    return count_and_mean(joined, ["weather_category", iso_weekday("trip_date").alias("day_of_week")])


def duration_rollup_category_hour(joined: DataFrame) -> DataFrame:
    """Trip count and mean duration per (category, hour), per category and overall.

    One rollup: Spark expands each row into the three grouping levels before
    the partial aggregation, so the data is scanned once.
    """
    rolled = joined.withColumn("start_hour", start_hour()).rollup("weather_category", "start_hour").agg(
        trip_count(), avg_duration(), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "category_hour").when(F.col("_gid") == 1, "category").otherwise("total")
    )
    return rolled.select(
        level.alias("level"), "weather_category", "start_hour", "trip_count", "avg_duration_minutes"
    )


def rolling_7day_duration(joined: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day trip count and mean duration for every day with trips.

    Trips are first reduced to one row per day. Each day's totals are then
    sent to the ``days`` days whose trailing window contains it and summed
    per target day, so no step needs all days in one task.
    """
    daily = joined.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(hundredths("duration_minutes")).alias("_h"),
        F.count("duration_minutes").alias("_nd"),
    )
    spread = daily.select(
        F.explode(F.sequence("trip_date", F.date_add("trip_date", days - 1))).alias("target"), "_n", "_h", "_nd"
    )
    windows = spread.groupBy("target").agg(F.sum("_n").alias("_n7"), F.sum("_h").alias("_h7"), F.sum("_nd").alias("_nd7"))
    present = daily.select(F.col("trip_date").alias("target"))
    return windows.join(present, "target", "left_semi").select(
        F.col("target").alias("trip_date"),
        F.col("_n7").cast("long").alias("trip_count_7d"),
        half_up_ratio(F.col("_h7"), F.col("_nd7")).alias("avg_duration_7d"),
    )


def community_area_wet_dry(joined: DataFrame) -> DataFrame:
    return count_and_mean(
        joined,
        ["pickup_community_area", wet_flag().alias("wet")],
        [F.round(F.avg("trip_miles"), 2).alias("avg_trip_miles")],
    )


def od_flow_by_category(joined: DataFrame) -> DataFrame:
    return count_and_mean(joined, ["pickup_community_area", "dropoff_community_area", "weather_category"])


def pickup_grid_duration(joined: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Trip count and mean duration per pickup grid cell on wet and dry days."""
    located = joined.where(F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull())
    scale = F.lit(float(cells_per_degree))
    return count_and_mean(
        located,
        [
            F.floor(F.col("pickup_latitude") * scale).cast("long").alias("cell_lat"),
            F.floor(F.col("pickup_longitude") * scale).cast("long").alias("cell_lon"),
            wet_flag().alias("wet"),
        ],
    )


def company_duration_by_category(joined: DataFrame) -> DataFrame:
    return count_and_mean(joined, ["company", "weather_category"])


def trip_speed_by_category(joined: DataFrame) -> DataFrame:
    """Ratio-of-sums speed in miles per hour over trips with positive miles."""
    moving = joined.where(F.col("trip_miles") > 0)
    return moving.groupBy("weather_category").agg(
        trip_count(),
        F.sum("trip_miles").alias("total_miles"),
        F.round(F.sum("trip_miles") / (F.sum("trip_seconds") / F.lit(3600.0)), 2).alias("avg_mph"),
    )


def tip_rate_by_category(joined: DataFrame) -> DataFrame:
    """Tips as a share of fare, over card-paid trips with a tip value and a positive fare."""
    card = joined.where(
        (F.col("payment_type") == "Credit Card") & F.col("tips").isNotNull() & (F.col("fare") > 0)
    )
    return card.groupBy("weather_category").agg(
        trip_count(),
        F.sum("tips").alias("total_tips"),
        F.sum("fare").alias("total_fare"),
        F.round(F.sum("tips") / F.sum("fare"), 4).alias("tip_rate"),
    )


def payment_mix_by_category(joined: DataFrame) -> DataFrame:
    """Each payment type's share of the trips of its weather category."""
    pairs = joined.groupBy("weather_category", "payment_type").agg(trip_count())
    # The window runs over the aggregated pairs: a handful of rows per category.
    per_category = Window.partitionBy("weather_category")
    return pairs.withColumn(
        "share", F.round(F.col("trip_count") / F.sum("trip_count").over(per_category), 4)
    )


def wet_dry_hour_comparison(joined: DataFrame) -> DataFrame:
    """Mean duration on wet versus dry days for each start hour, with the difference."""
    known = joined.where(F.col("precipitation_sum_mm").isNotNull()).withColumn("_wet", wet_flag())
    wet_d = F.when(F.col("_wet"), F.col("duration_minutes"))
    dry_d = F.when(~F.col("_wet"), F.col("duration_minutes"))
    return known.groupBy(start_hour().alias("start_hour")).agg(
        F.count(wet_d).alias("wet_trips"),
        F.count(dry_d).alias("dry_trips"),
        half_up_mean(wet_d).alias("wet_avg"),
        half_up_mean(dry_d).alias("dry_avg"),
        F.round(F.avg(wet_d) - F.avg(dry_d), 2).alias("difference"),
    )


def top_snow_days(staged_weather: DataFrame, staged_trips: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` snowiest weather rows with their staged trip count and mean duration.

    The ranking is a top-k (no full sort); only trips on those days are then
    aggregated, through a broadcast semi join on the few chosen dates.
    """
    ranked = (
        staged_weather.where(F.col("snowfall_sum_cm").isNotNull())
        .orderBy(F.col("snowfall_sum_cm").desc(), F.col("date").asc(), F.col("weather_code").asc_nulls_last())
        .limit(top)
        .select("date", "snowfall_sum_cm", "weather_category", "weather_code")
    )
    order = Window.orderBy(
        F.col("snowfall_sum_cm").desc(), F.col("date").asc(), F.col("weather_code").asc_nulls_last()
    )
    ranked = ranked.withColumn("snow_rank", F.row_number().over(order).cast("int"))
    days = F.broadcast(ranked.select(F.col("date").alias("trip_date")).distinct())
    stats = (
        staged_trips.join(days, "trip_date", "left_semi")
        .withColumn("duration_minutes", F.round(F.col("trip_seconds") / F.lit(60.0), 2))
        .groupBy("trip_date")
        .agg(trip_count(), avg_duration())
    )
    out = ranked.join(F.broadcast(stats), ranked["date"] == stats["trip_date"], "left")
    return out.select(
        "snow_rank",
        "date",
        "snowfall_sum_cm",
        "weather_category",
        F.coalesce(F.col("trip_count"), F.lit(0)).cast("long").alias("trip_count"),
        "avg_duration_minutes",
    )


def median_duration_by_category(joined: DataFrame) -> DataFrame:
    """Exact median duration per weather category.

    ``percentile`` keeps a count per distinct value, merged across map tasks,
    so its memory follows the number of distinct durations, not of trips.
    """
    return joined.groupBy("weather_category").agg(
        trip_count(), F.percentile("duration_minutes", 0.5).alias("median_duration_minutes")
    )


# ---- from stored tables -------------------------------------------------------------

_joined = models.taxi_weather_joined_from_tables


def daily_duration_series_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_duration_series(models.agg_trip_duration_by_weather_from_tables(spark, tables_dir))


def duration_by_precipitation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_by_precipitation(_joined(spark, tables_dir))


def duration_by_snowfall_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_by_snowfall(_joined(spark, tables_dir))


def duration_by_wind_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_by_wind(_joined(spark, tables_dir))


def duration_by_temperature_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_by_temperature(_joined(spark, tables_dir))


def duration_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_by_category(_joined(spark, tables_dir))


def duration_by_weather_code_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_by_weather_code(_joined(spark, tables_dir))


def monthly_duration_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_duration_by_category(_joined(spark, tables_dir))


def hourly_duration_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_duration_by_category(_joined(spark, tables_dir))


def weekday_duration_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_duration_by_category(_joined(spark, tables_dir))


def duration_rollup_category_hour_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_rollup_category_hour(_joined(spark, tables_dir))


def rolling_7day_duration_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_7day_duration(_joined(spark, tables_dir))


def community_area_wet_dry_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return community_area_wet_dry(_joined(spark, tables_dir))


def od_flow_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return od_flow_by_category(_joined(spark, tables_dir))


def pickup_grid_duration_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_grid_duration(_joined(spark, tables_dir))


def company_duration_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_duration_by_category(_joined(spark, tables_dir))


def trip_speed_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_speed_by_category(_joined(spark, tables_dir))


def tip_rate_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_rate_by_category(_joined(spark, tables_dir))


def payment_mix_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_mix_by_category(_joined(spark, tables_dir))


def wet_dry_hour_comparison_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wet_dry_hour_comparison(_joined(spark, tables_dir))


def top_snow_days_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_snow_days(
        models.stg_weather_from_tables(spark, tables_dir), models.stg_taxi_trips_from_tables(spark, tables_dir)
    )


def median_duration_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_duration_by_category(_joined(spark, tables_dir))


# ---- reference SQL (DuckDB dialect) over the built tables, used by the tests --------


def _over_joined(select: str) -> str:
    return f"WITH j AS (SELECT * FROM taxi_weather_joined) {select}"


def half_up_mean_sql(column: str) -> str:
    """Exact half-up mean of a 2-decimal column, from a sum of hundredths."""
    h = f"CAST(round({column} * 100) AS BIGINT)"
    return (
        f"CASE WHEN count({column}) = 0 THEN NULL ELSE sign(sum({h})) * "
        f"((2 * abs(sum({h})) + count({column})) // (2 * count({column}))) / 100.0 END"
    )


_MEAN = half_up_mean_sql("duration_minutes")
_WET = "CASE WHEN precipitation_sum_mm > 0 THEN true WHEN precipitation_sum_mm = 0 THEN false END"

DAILY_DURATION_SERIES_SQL = """
SELECT trip_date, precipitation_sum_mm, snowfall_sum_cm, trip_count, avg_duration_minutes
FROM agg_trip_duration_by_weather
"""

DURATION_BY_PRECIPITATION_SQL = _over_joined(f"""
SELECT CASE WHEN precipitation_sum_mm = 0 THEN 0
            ELSE CAST(ceil(precipitation_sum_mm / 5.0) AS BIGINT) END AS precip_band,
       count(*) AS trip_count, {_MEAN} AS avg_duration_minutes
FROM j GROUP BY 1""")

DURATION_BY_SNOWFALL_SQL = _over_joined(f"""
SELECT CASE WHEN snowfall_sum_cm = 0 THEN 0 ELSE CAST(ceil(snowfall_sum_cm / 1.0) AS BIGINT) END
         AS snow_band,
       count(*) AS trip_count, {_MEAN} AS avg_duration_minutes,
       round(avg(trip_miles), 2) AS avg_trip_miles
FROM j GROUP BY 1""")

DURATION_BY_WIND_SQL = _over_joined(f"""
SELECT CAST(floor(wind_speed_10m_max_kmh / 10.0) AS BIGINT) AS wind_band,
       count(*) AS trip_count, {_MEAN} AS avg_duration_minutes
FROM j GROUP BY 1""")

DURATION_BY_TEMPERATURE_SQL = _over_joined(f"""
SELECT CAST(floor(temperature_2m_mean_c / 5.0) AS BIGINT) AS temp_band,
       count(*) AS trip_count, {_MEAN} AS avg_duration_minutes
FROM j GROUP BY 1""")

DURATION_BY_CATEGORY_SQL = _over_joined(f"""
SELECT weather_category, count(*) AS trip_count, {_MEAN} AS avg_duration_minutes
FROM j GROUP BY 1""")

DURATION_BY_WEATHER_CODE_SQL = _over_joined(f"""
SELECT weather_code, weather_description, weather_category, count(*) AS trip_count,
       {_MEAN} AS avg_duration_minutes
FROM j GROUP BY 1, 2, 3""")

MONTHLY_DURATION_BY_CATEGORY_SQL = _over_joined(f"""
SELECT CAST(date_trunc('month', trip_date) AS DATE) AS trip_month, weather_category, count(*) AS trip_count,
       {_MEAN} AS avg_duration_minutes
FROM j GROUP BY 1, 2""")

HOURLY_DURATION_BY_CATEGORY_SQL = _over_joined(f"""
SELECT weather_category, CAST(hour(trip_start_timestamp) AS INTEGER) AS start_hour,
       count(*) AS trip_count, {_MEAN} AS avg_duration_minutes
FROM j GROUP BY 1, 2""")

WEEKDAY_DURATION_BY_CATEGORY_SQL = _over_joined(f"""
SELECT weather_category, CAST(isodow(trip_date) AS INTEGER) AS day_of_week,
       count(*) AS trip_count, {_MEAN} AS avg_duration_minutes
FROM j GROUP BY 1, 2""")

DURATION_ROLLUP_CATEGORY_HOUR_SQL = _over_joined(f"""
SELECT 'category_hour' AS level, weather_category,
       CAST(hour(trip_start_timestamp) AS INTEGER) AS start_hour,
       count(*) AS trip_count, {_MEAN} AS avg_duration_minutes
FROM j GROUP BY 2, 3
UNION ALL
SELECT 'category', weather_category, CAST(NULL AS INTEGER), count(*), {_MEAN} FROM j GROUP BY 2
UNION ALL
SELECT 'total', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), count(*), {_MEAN} FROM j""")

ROLLING_7DAY_DURATION_SQL = _over_joined("""
, d AS (SELECT trip_date, count(*) AS n,
               sum(CAST(round(duration_minutes * 100) AS BIGINT)) AS h FROM j GROUP BY 1)
SELECT a.trip_date, sum(b.n) AS trip_count_7d,
       sign(sum(b.h)) * ((2 * abs(sum(b.h)) + sum(b.n)) // (2 * sum(b.n))) / 100.0 AS avg_duration_7d
FROM d a JOIN d b ON b.trip_date BETWEEN a.trip_date - INTERVAL 6 DAY AND a.trip_date
GROUP BY 1""")

COMMUNITY_AREA_WET_DRY_SQL = _over_joined(f"""
SELECT pickup_community_area, {_WET} AS wet, count(*) AS trip_count,
       {_MEAN} AS avg_duration_minutes, round(avg(trip_miles), 2) AS avg_trip_miles
FROM j GROUP BY 1, 2""")

OD_FLOW_BY_CATEGORY_SQL = _over_joined(f"""
SELECT pickup_community_area, dropoff_community_area, weather_category,
       count(*) AS trip_count, {_MEAN} AS avg_duration_minutes
FROM j GROUP BY 1, 2, 3""")

PICKUP_GRID_DURATION_SQL = _over_joined(f"""
SELECT CAST(floor(pickup_latitude * 100) AS BIGINT) AS cell_lat,
       CAST(floor(pickup_longitude * 100) AS BIGINT) AS cell_lon, {_WET} AS wet,
       count(*) AS trip_count, {_MEAN} AS avg_duration_minutes
FROM j WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL GROUP BY 1, 2, 3""")

COMPANY_DURATION_BY_CATEGORY_SQL = _over_joined(f"""
SELECT company, weather_category, count(*) AS trip_count, {_MEAN} AS avg_duration_minutes
FROM j GROUP BY 1, 2""")

TRIP_SPEED_BY_CATEGORY_SQL = _over_joined("""
SELECT weather_category, count(*) AS trip_count, sum(trip_miles) AS total_miles,
       round(sum(trip_miles) / (sum(trip_seconds) / 3600.0), 2) AS avg_mph
FROM j WHERE trip_miles > 0 GROUP BY 1""")

TIP_RATE_BY_CATEGORY_SQL = _over_joined("""
SELECT weather_category, count(*) AS trip_count, sum(tips) AS total_tips, sum(fare) AS total_fare,
       round(sum(tips) / sum(fare), 4) AS tip_rate
FROM j WHERE payment_type = 'Credit Card' AND tips IS NOT NULL AND fare > 0 GROUP BY 1""")

PAYMENT_MIX_BY_CATEGORY_SQL = _over_joined("""
SELECT weather_category, payment_type, count(*) AS trip_count,
       round(count(*) / sum(count(*)) OVER (PARTITION BY weather_category), 4) AS share
FROM j GROUP BY 1, 2""")

WET_DRY_HOUR_COMPARISON_SQL = _over_joined(f"""
, k AS (SELECT CAST(hour(trip_start_timestamp) AS INTEGER) AS start_hour, duration_minutes,
               precipitation_sum_mm > 0 AS wet FROM j WHERE precipitation_sum_mm IS NOT NULL)
SELECT start_hour, count(*) FILTER (WHERE wet) AS wet_trips,
       count(*) FILTER (WHERE NOT wet) AS dry_trips,
       {half_up_mean_sql('CASE WHEN wet THEN duration_minutes END')} AS wet_avg,
       {half_up_mean_sql('CASE WHEN NOT wet THEN duration_minutes END')} AS dry_avg,
       round(avg(CASE WHEN wet THEN duration_minutes END)
             - avg(CASE WHEN NOT wet THEN duration_minutes END), 2) AS difference
FROM k GROUP BY 1""")

TOP_SNOW_DAYS_SQL = f"""
WITH r AS (SELECT CAST(row_number() OVER (ORDER BY snowfall_sum_cm DESC, date ASC,
                                      weather_code ASC NULLS LAST) AS INTEGER) AS snow_rank,
             date, snowfall_sum_cm, weather_category
      FROM stg_weather WHERE snowfall_sum_cm IS NOT NULL),
s AS (SELECT trip_date, count(*) AS n, {half_up_mean_sql('round(trip_seconds / 60.0, 2)')} AS m
      FROM stg_taxi_trips GROUP BY 1)
SELECT snow_rank, date, snowfall_sum_cm, weather_category, coalesce(s.n, 0) AS trip_count,
       s.m AS avg_duration_minutes
FROM r LEFT JOIN s ON s.trip_date = r.date WHERE snow_rank <= 10
"""

MEDIAN_DURATION_BY_CATEGORY_SQL = _over_joined("""
SELECT weather_category, count(*) AS trip_count,
       quantile_cont(duration_minutes, 0.5) AS median_duration_minutes
FROM j GROUP BY 1""")

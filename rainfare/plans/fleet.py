"""Per-taxi, per-company and per-day analyses of the staged trips.

One taxi may hold a large share of all trips, so nothing here sends one
taxi's trips to a single task: counts use partial aggregation, shifts are
found per (taxi, hour) and stitched over compact segments, and overlapping
trips are matched within (taxi, time bucket) cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.columns import duration_minutes
from rainfare.operators import joins, trips
from rainfare.plans import models
from rainfare.sources import tables


def epoch_seconds(column: str) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp, with no zone shift."""
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {column})")


def taxi_daily_activity(staged: DataFrame) -> DataFrame:
    """Trips, seconds and miles per taxi and day."""
    return staged.groupBy("taxi_id", "trip_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("trip_seconds").alias("total_seconds"),
        F.round(F.sum("trip_miles"), 2).alias("total_miles"),
    )


def taxi_shift_sessions(staged: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """Each taxi's shifts: first and last start, trips and seconds driven."""
    return _shifts(staged, F.lit(0.0), gap_hours).drop("end_second", "takings")


def shift_earnings_by_category(staged: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """What taxis take in per hour on shift, and the share of it spent driving, by weather.

    A shift lasts until its last trip is over and has the weather of the day it
    began. Shifts on a day with two weather rows count under each. Trips without
    a taxi are no shifts; a total that is missing or NaN adds nothing.
    """
    paid = F.when(~F.isnan("trip_total"), F.col("trip_total"))
    shifts = _shifts(staged.where(F.col("taxi_id").isNotNull()), paid).select(
        F.to_date("first_start").alias("trip_date"),
        (F.col("end_second") - epoch_seconds("first_start")).alias("seconds"),
        "total_seconds",
        "takings",
    )
    hours, takings = F.sum("seconds") / 3600, F.sum("takings")
    return joins.daily_enrich_join(shifts, staged_weather.select("date", "weather_category")).groupBy("weather_category").agg(
        F.count(F.lit(1)).alias("shift_count"),
        hours.alias("shift_hours"),
        (F.sum("total_seconds") / 3600).alias("ride_hours"),
        takings.alias("takings"),
        (takings / hours).alias("takings_per_hour"),
        (F.sum("total_seconds") / F.sum("seconds")).alias("ride_share"),
    )


def _shifts(staged: DataFrame, paid: Column, gap_hours: float = 6.0, bucket_seconds: int = 3600) -> DataFrame:
    """Split each taxi's trips into shifts at gaps of more than ``gap_hours`` between starts.

    A shift boundary depends only on the previous start. Trips are first cut
    into segments inside (taxi, time bucket) cells, where the previous start
    is local; the segments (at most a few per bucket) are then stitched per
    taxi. No task ever holds more than one bucket of one taxi's trips.
    """
    gap = int(gap_hours * 3600)
    t = staged.select(
        "taxi_id",
        "trip_start_timestamp",
        "trip_seconds",
        paid.alias("_paid"),
        epoch_seconds("trip_start_timestamp").alias("_s"),
    ).withColumn("_b", F.floor(F.col("_s") / F.lit(bucket_seconds)))
    cell = Window.partitionBy("taxi_id", "_b").orderBy("_s")
    prev = F.lag("_s").over(cell)
    t = t.withColumn("_new", (prev.isNull() | ((F.col("_s") - prev) > gap)).cast("int"))
    t = t.withColumn("_seg", F.sum("_new").over(cell.rowsBetween(Window.unboundedPreceding, 0)))
    segments = t.groupBy("taxi_id", "_b", "_seg").agg(
        F.min("_s").alias("_first"),
        F.max("_s").alias("_last"),
        F.min("trip_start_timestamp").alias("first_start"),
        F.max("trip_start_timestamp").alias("last_start"),
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("trip_seconds").alias("total_seconds"),
        F.max(F.col("_s") + F.col("trip_seconds")).alias("end_second"),
        F.sum("_paid").alias("takings"),
    )
    per_taxi = Window.partitionBy("taxi_id").orderBy("_first")
    prev_last = F.lag("_last").over(per_taxi)
    segments = segments.withColumn(
        "_new", (prev_last.isNull() | ((F.col("_first") - prev_last) > gap)).cast("long")
    ).withColumn("shift_no", F.sum("_new").over(per_taxi.rowsBetween(Window.unboundedPreceding, 0)))
    return segments.groupBy("taxi_id", "shift_no").agg(
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("trip_count").cast("long").alias("trip_count"),
        F.sum("total_seconds").cast("long").alias("total_seconds"),
        F.max("end_second").alias("end_second"),
        F.coalesce(F.sum("takings"), F.lit(0.0)).alias("takings"),
    )


#: Time buckets that a trip may be copied into; longer trips are matched by taxi alone.
MAX_BUCKETS = 48


def overlapping_taxi_trips(staged: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of trips by the same taxi whose [start, start + trip_seconds) intervals overlap.

    Each trip is copied into every time bucket its interval touches (a
    handful for normal trips) and matched against trips starting in that
    bucket. A pair is emitted once: in the bucket where the later-starting
    trip begins. A trip of more than ``MAX_BUCKETS`` buckets meets all trips of its
    taxi instead, as it overlaps most of what follows it anyway. Trips of a
    NULL taxi are not compared with each other.

    Taxi ids are long texts, so trips are matched by a 128-bit hash of them, and
    only the trips that aren't copied carry the id itself.
    """
    t = staged.where(F.col("taxi_id").isNotNull()).select(
        "taxi_id",
        F.xxhash64("taxi_id").alias("taxi"),
        F.xxhash64(F.lit(1), "taxi_id").alias("taxi2"),
        "unique_key",
        epoch_seconds("trip_start_timestamp").alias("s"),
        (epoch_seconds("trip_start_timestamp") + F.col("trip_seconds")).alias("e"),
    )
    width = F.lit(bucket_seconds)
    later = t.withColumn("bucket", F.floor(F.col("s") / width))
    is_long = F.col("e") - F.col("s") > MAX_BUCKETS * bucket_seconds
    last = F.least(F.floor((F.col("e") - 1) / width), F.floor(F.col("s") / width) + MAX_BUCKETS)
    earlier = t.drop("taxi_id").where(~is_long).withColumn("bucket", F.explode(F.sequence(F.floor(F.col("s") / width), last)))
    a = earlier.select(*[F.col(c).alias(f"a_{c}") for c in earlier.columns])
    a_long = t.where(is_long).select(*[F.col(c).alias(f"a_{c}") for c in t.columns if c != "taxi_id"])
    b = later.select(*[F.col(c).alias(f"b_{c}") for c in later.columns])
    key_before = F.col("a_unique_key").isNotNull() & (
        F.col("b_unique_key").isNull() | (F.col("a_unique_key") < F.col("b_unique_key"))
    )
    a_first = (F.col("a_s") < F.col("b_s")) | ((F.col("a_s") == F.col("b_s")) & key_before)
    same_taxi = (F.col("a_taxi") == F.col("b_taxi")) & (F.col("a_taxi2") == F.col("b_taxi2"))
    overlap = same_taxi & a_first & (F.col("b_s") < F.col("a_e"))
    pairs = a.join(b, overlap & (F.col("a_bucket") == F.col("b_bucket"))).drop("a_bucket")
    # Few taxis have such long trips; the others' trips stay out of this join.
    b_long = joins.mark_candidates(b, F.col("b_taxi"), a_long.select("a_taxi"), "_long").where("_long").drop("_long")
    pairs = pairs.unionByName(a_long.join(b_long, overlap))
    return pairs.select(
        F.col("b_taxi_id").alias("taxi_id"),
        F.when(key_before, F.col("a_unique_key")).otherwise(F.col("b_unique_key")).alias("unique_key_a"),
        F.when(key_before, F.col("b_unique_key")).otherwise(F.col("a_unique_key")).alias("unique_key_b"),
        (F.least(F.col("a_e"), F.col("b_e")) - F.col("b_s")).cast("long").alias("overlap_seconds"),
    )


def company_daily_share(staged: DataFrame) -> DataFrame:
    """Each company's share of the day's staged trips."""
    pairs = staged.groupBy("trip_date", "company").agg(F.count(F.lit(1)).alias("trip_count"))
    # The window runs over aggregated pairs: one row per company active that day.
    day = Window.partitionBy("trip_date")
    return pairs.withColumn("share", F.round(F.col("trip_count") / F.sum("trip_count").over(day), 4))


def longest_trips_per_day(staged: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` longest trips of each day by trip_seconds (ties by key, NULL key last).

    ``row_number() <= top`` keeps only ``top`` rows per day on each map task
    before the shuffle, so a busy day costs little.
    """
    order = Window.partitionBy("trip_date").orderBy(
        F.col("trip_seconds").desc(), F.col("unique_key").asc_nulls_last()
    )
    ranked = staged.withColumn("trip_rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("trip_rank") <= top).select(
        "trip_date", "trip_rank", "unique_key", "taxi_id", "trip_seconds", "trip_miles"
    )


def duration_percentiles_by_day(staged: DataFrame) -> DataFrame:
    """Exact, linearly interpolated 50th and 90th percentile of duration per day."""
    d = staged.withColumn("duration_minutes", duration_minutes("trip_seconds"))
    pct = F.percentile("duration_minutes", F.array(F.lit(0.5), F.lit(0.9)))
    return d.groupBy("trip_date").agg(F.count(F.lit(1)).alias("trip_count"), pct.alias("_p")).select(
        "trip_date",
        "trip_count",
        F.col("_p")[0].alias("p50_minutes"),
        F.col("_p")[1].alias("p90_minutes"),
    )


def trip_duration_anomalies(staged: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Trips longer than day median + ``threshold`` x median absolute deviation.

    Both medians are exact per-day aggregates. Their results (one row per
    day) are joined back without a hint: adaptive execution measures the
    materialised aggregate and broadcasts it when it is small, so the trips
    are never shuffled for these joins and nothing is computed twice.
    """
    d = staged.select("unique_key", "trip_date", duration_minutes("trip_seconds").alias("duration_minutes"))
    medians = d.groupBy("trip_date").agg(F.percentile("duration_minutes", 0.5).alias("day_median"))
    with_median = d.join(medians, "trip_date")
    deviation = F.abs(F.col("duration_minutes") - F.col("day_median"))
    mads = with_median.groupBy("trip_date").agg(F.percentile(deviation, 0.5).alias("day_mad"))
    scored = with_median.join(mads, "trip_date")
    flagged = scored.where(
        (F.col("day_mad") > 0)
        & (F.col("duration_minutes") > F.col("day_median") + F.lit(threshold) * F.col("day_mad"))
    )
    return flagged.select("unique_key", "trip_date", "duration_minutes", "day_median", "day_mad")


def heavy_hitter_taxis(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Taxis holding at least ``share`` of all staged trips, with their trip counts.

    Counts are exact: one grouped count with partial aggregation, whose
    output has one row per taxi (the fleet size). The total is the sum of
    those counts, so the trips are read once.
    """
    counts = staged.groupBy("taxi_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.crossJoin(F.broadcast(counts.agg(F.sum("_n").alias("_total"))))  # a single row
        .where(F.col("taxi_id").isNotNull() & (F.col("_n") >= F.lit(share) * F.col("_total")))
        .select("taxi_id", F.col("_n").cast("double").alias("est_trip_count"))
    )


def approx_distinct_taxis_per_day(staged: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct taxis per day, with the exact trip count."""
    return staged.groupBy("trip_date").agg(
        F.approx_count_distinct("taxi_id", relative_error).cast("double").alias("est_distinct_taxis"),
        F.count(F.lit(1)).alias("trip_count"),
    )


# ---- from stored tables -------------------------------------------------------------

_staged = models.stg_taxi_trips_from_tables


def taxi_daily_activity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxi_daily_activity(_staged(spark, tables_dir))


def shift_earnings_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shift_earnings_by_category(_staged(spark, tables_dir), models.stg_weather_from_tables(spark, tables_dir))


def taxi_shift_sessions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxi_shift_sessions(_staged(spark, tables_dir))


def overlapping_taxi_trips_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = tables.trip_bronze(spark, tables_dir)
    return overlapping_taxi_trips(models.stg_taxi_trips(bronze, newest=trips.latest_records))


def company_daily_share_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_daily_share(_staged(spark, tables_dir))


def longest_trips_per_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_trips_per_day(_staged(spark, tables_dir))


def duration_percentiles_by_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_percentiles_by_day(_staged(spark, tables_dir))


def trip_duration_anomalies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_duration_anomalies(_staged(spark, tables_dir))


def heavy_hitter_taxis_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_taxis(_staged(spark, tables_dir))


def approx_distinct_taxis_per_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_taxis_per_day(_staged(spark, tables_dir))


# ---- reference SQL (DuckDB dialect) used by the tests ------------------------------

_STG = "WITH t AS (SELECT * FROM stg_taxi_trips)"

TAXI_DAILY_ACTIVITY_SQL = f"""{_STG}
SELECT taxi_id, trip_date, count(*) AS trip_count, sum(trip_seconds) AS total_seconds,
       round(sum(trip_miles), 2) AS total_miles
FROM t GROUP BY 1, 2
"""

TAXI_SHIFT_SESSIONS_SQL = f"""{_STG},
o AS (SELECT taxi_id, trip_start_timestamp, trip_seconds,
             lag(trip_start_timestamp) OVER (PARTITION BY taxi_id ORDER BY trip_start_timestamp) AS prev
      FROM t),
f AS (SELECT *, CASE WHEN prev IS NULL OR date_diff('second', prev, trip_start_timestamp) > 21600
                     THEN 1 ELSE 0 END AS new_shift FROM o),
n AS (SELECT *, sum(new_shift) OVER (PARTITION BY taxi_id ORDER BY trip_start_timestamp
                                     ROWS UNBOUNDED PRECEDING) AS shift_no FROM f)
SELECT taxi_id, shift_no, min(trip_start_timestamp) AS first_start,
       max(trip_start_timestamp) AS last_start, count(*) AS trip_count,
       sum(trip_seconds) AS total_seconds
FROM n GROUP BY 1, 2
"""

SHIFT_EARNINGS_BY_CATEGORY_SQL = f"""{_STG},
o AS (SELECT *, lag(trip_start_timestamp) OVER (PARTITION BY taxi_id ORDER BY trip_start_timestamp) AS prev
      FROM t WHERE taxi_id IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('second', prev, trip_start_timestamp) > 21600 THEN 1 ELSE 0 END)
        OVER (PARTITION BY taxi_id ORDER BY trip_start_timestamp ROWS UNBOUNDED PRECEDING) AS shift_no FROM o),
s AS (SELECT CAST(min(trip_start_timestamp) AS DATE) AS day, sum(trip_seconds) / 3600 AS ride,
             date_diff('second', min(trip_start_timestamp),
                       max(trip_start_timestamp + to_seconds(trip_seconds))) / 3600 AS hours,
             coalesce(sum(trip_total) FILTER (WHERE NOT isnan(trip_total)), 0) AS paid
      FROM n GROUP BY taxi_id, shift_no)
SELECT weather_category, count(*) AS shift_count, sum(hours) AS shift_hours, sum(ride) AS ride_hours, sum(paid) AS takings,
       sum(paid) / sum(hours) AS takings_per_hour, sum(ride) / sum(hours) AS ride_share
FROM s LEFT JOIN stg_weather w ON w.date = s.day GROUP BY 1
"""

OVERLAPPING_TAXI_TRIPS_SQL = f"""{_STG},
i AS (SELECT taxi_id, unique_key, trip_start_timestamp AS s,
             trip_start_timestamp + to_seconds(trip_seconds) AS e FROM t WHERE taxi_id IS NOT NULL)
SELECT x.taxi_id,
       CASE WHEN y.unique_key IS NULL OR x.unique_key < y.unique_key THEN x.unique_key
            ELSE y.unique_key END AS unique_key_a,
       CASE WHEN y.unique_key IS NULL OR x.unique_key < y.unique_key THEN y.unique_key
            ELSE x.unique_key END AS unique_key_b,
       date_diff('second', greatest(x.s, y.s), least(x.e, y.e)) AS overlap_seconds
FROM i x JOIN i y ON x.taxi_id = y.taxi_id AND x.unique_key IS NOT NULL
  AND (y.unique_key IS NULL OR x.unique_key < y.unique_key)
  AND x.s < y.e AND y.s < x.e
"""

COMPANY_DAILY_SHARE_SQL = f"""{_STG}
SELECT trip_date, company, count(*) AS trip_count,
       round(count(*) / sum(count(*)) OVER (PARTITION BY trip_date), 4) AS share
FROM t GROUP BY 1, 2
"""

LONGEST_TRIPS_PER_DAY_SQL = f"""{_STG}
SELECT trip_date, CAST(trip_rank AS INTEGER) AS trip_rank, unique_key, taxi_id, trip_seconds, trip_miles
FROM (SELECT *, row_number() OVER (PARTITION BY trip_date
        ORDER BY trip_seconds DESC, unique_key ASC NULLS LAST) AS trip_rank FROM t)
WHERE trip_rank <= 5
"""

DURATION_PERCENTILES_BY_DAY_SQL = f"""{_STG}
SELECT trip_date, count(*) AS trip_count,
       quantile_cont(round(trip_seconds / 60.0, 2), 0.5) AS p50_minutes,
       quantile_cont(round(trip_seconds / 60.0, 2), 0.9) AS p90_minutes
FROM t GROUP BY 1
"""

TRIP_DURATION_ANOMALIES_SQL = f"""{_STG},
d AS (SELECT unique_key, trip_date, round(trip_seconds / 60.0, 2) AS duration_minutes FROM t),
m AS (SELECT trip_date, quantile_cont(duration_minutes, 0.5) AS day_median FROM d GROUP BY 1),
dm AS (SELECT d.*, m.day_median FROM d JOIN m USING (trip_date)),
mad AS (SELECT trip_date, quantile_cont(abs(duration_minutes - day_median), 0.5) AS day_mad
        FROM dm GROUP BY 1)
SELECT unique_key, trip_date, duration_minutes, day_median, day_mad
FROM dm JOIN mad USING (trip_date)
WHERE day_mad > 0 AND duration_minutes > day_median + 5 * day_mad
"""

HEAVY_HITTER_TAXIS_SQL = f"""{_STG}
SELECT taxi_id, CAST(count(*) AS DOUBLE) AS est_trip_count FROM t
WHERE taxi_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM t)
"""

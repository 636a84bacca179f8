"""Weather jobs: payload validation and flattening, backfill chunks and loads, revisions.

Landed replies of the weather archive are a table of payloads (request,
fetch time, status, JSON body). Every job here starts from that table:

    payloads --classify, dedupe--> validation report (quarantine the rest)
             --flatten usable--> one row per (payload, day)
             --newest per date--> batch --upsert on date--> bronze weather
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.functions.columns import ceil_band, null_safe_differs, previous_day
from rainfare.operators import weather
from rainfare.plans import models, quality
from rainfare.session import run_folder
from rainfare.sources import tables, weather_archive
from rainfare.sources.storage import WeatherTable, write_counted
from rainfare.sources.weather_archive import Archive

log = logging.getLogger(__name__)

VALUE_COLUMNS = schemas.WEATHER_VALUE_COLUMNS


def payload_validation_report(payloads: DataFrame) -> DataFrame:
    """Every distinct payload as 'ok' or by its first defect, with its day count."""
    classified = weather.classify_payloads(payloads)
    return classified.select("payload_id", "start_date", "end_date", "fetched_at", "status", "day_count")


def weather_payload_flatten(payloads: DataFrame, codes: DataFrame) -> DataFrame:
    """Usable replies -> one row per reported day, unit-named metrics, decoded code."""
    return weather.flatten_daily(weather.classify_payloads(payloads), codes)


def backfill_chunks(requests: DataFrame, default_chunk_days: int = schemas.DEFAULT_CHUNK_DAYS) -> DataFrame:
    """Split each valid request into consecutive inclusive chunks of at most chunk_days days.

    Invalid requests (a NULL or reversed range, chunk_days below 1) give no
    chunks. A request submitted twice is chunked under each of its ids.
    """
    c = F.coalesce(F.col("chunk_days"), F.lit(default_chunk_days))
    valid = requests.where(
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
        & (c >= 1)
    ).withColumn("_c", F.least(c, F.datediff("end_date", "start_date") + 1))  # a longer step changes nothing
    last = F.floor(F.datediff("end_date", "start_date") / F.col("_c"))
    exploded = valid.select(
        "request_id", "start_date", "end_date", "_c", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("_n")
    )
    chunk_start = F.date_add("start_date", (F.col("_n") * F.col("_c")).cast("int"))
    return exploded.select(
        "request_id",
        (F.col("_n") + 1).cast("long").alias("chunk_no"),
        chunk_start.alias("chunk_start"),
        F.least(F.date_add(chunk_start, (F.col("_c") - 1).cast("int")), F.col("end_date")).alias("chunk_end"),
    )


def wanted_dates(chunks: DataFrame) -> DataFrame:
    """Every date inside some chunk, once."""
    return chunks.select(F.explode(F.sequence("chunk_start", "chunk_end")).alias("date")).distinct()


def newest_values(flattened: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """The newest flattened row per date, optionally restricted to ``dates``."""
    if dates is not None:
        flattened = flattened.join(dates, "date", "left_semi")
    return weather.newest_per_date(flattened)


@dataclass
class WeatherLoadResult:
    rows_upserted: int
    quarantined: int
    load_time: dt.datetime


def quarantine_payloads(payloads: DataFrame, path: str) -> int:
    """Write unusable payloads with their defect to ``path``; returns how many."""
    return write_counted(payload_validation_report(payloads).where(F.col("status") != "ok"), path)


def backfill_weather(
    requests: DataFrame,
    payloads: DataFrame,
    codes: DataFrame,
    table: WeatherTable,
    quarantine_path: str,
    load_time: dt.datetime | None = None,
) -> WeatherLoadResult:
    """Load the weather of all valid backfill requests into the table, upserting on date.

    One job replaces the request-by-request loop: chunks -> wanted dates ->
    newest usable value per date -> one upsert. The load time is fixed once
    per run, so a rerun changes nothing but that time.
    """
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    quarantined = quarantine_payloads(payloads, quarantine_path)
    flat = weather_payload_flatten(payloads, codes)
    batch = weather.weather_rows(newest_values(flat, wanted_dates(backfill_chunks(requests))), F.lit(load_time))
    rows = table.upsert(batch)
    return WeatherLoadResult(rows, quarantined, load_time)


def require_usable(landed: DataFrame) -> None:
    """Raise if any fetched reply is missing, an error or unusable; a reply without days is fine."""
    unusable = payload_validation_report(landed).where(~F.col("status").isin("ok", "empty"))
    # One row for each kind of defect.
    failures = unusable.groupBy("status").agg(F.count(F.lit(1)).alias("n"), F.min("start_date").alias("first_day")).collect()
    if failures:
        found = ", ".join(f"{row.n} x {row.status} (from {row.first_day} on)" for row in sorted(failures))
        raise weather_archive.ArchiveError(f"weather requests failed: {found}")


def load_from_archive(
    chunks: DataFrame, codes: DataFrame, table: WeatherTable, folder: str, archive: Archive | None = None
) -> WeatherLoadResult:
    """Ask the archive for date chunks, land its replies in ``folder`` and upsert their days.

    Asks the public archive unless another is given. An error of the archive
    fails the load before the table changes, so no day stays missing unnoticed.
    """
    fetched = (archive or weather_archive.http_archive())(weather_archive.chunk_requests(chunks))
    landed = weather_archive.land_payloads(fetched, f"{folder.rstrip('/')}/fetch-{uuid.uuid4().hex[:12]}/weather_payloads")
    require_usable(landed)
    load_time = dt.datetime.now(dt.timezone.utc)
    rows = table.upsert(weather.weather_rows(newest_values(weather_payload_flatten(landed, codes)), F.lit(load_time)))
    return WeatherLoadResult(rows, 0, load_time)


def fetch_and_backfill(
    requests: DataFrame, codes: DataFrame, table: WeatherTable, folder: str, archive: Archive | None = None
) -> WeatherLoadResult:
    """Fetch the weather of all valid backfill requests, chunk by chunk, and upsert it."""
    result = load_from_archive(backfill_chunks(requests), codes, table, folder, archive)
    log.info("Backfill complete: %d day(s) upserted", result.rows_upserted)
    return result


def fetch_previous_day(
    codes: DataFrame,
    table: WeatherTable,
    folder: str,
    archive: Archive | None = None,
    run_date: dt.date | None = None,
) -> WeatherLoadResult:
    """The daily run: fetch the day before ``run_date``, today by default, and upsert it."""
    day = F.lit(run_date or dt.date.today())
    chunk = table.spark.range(1).select(
        F.lit(0).cast("long").alias("request_id"),
        F.lit(1).cast("long").alias("chunk_no"),
        previous_day(day).alias("chunk_start"),
        previous_day(day).alias("chunk_end"),
    )
    result = load_from_archive(chunk, codes, table, folder, archive)
    log.info("Daily weather run of %s: %d day(s) upserted", run_date or "today", result.rows_upserted)
    return result


def gap_fill_rows(
    staged_trips: DataFrame, weather_daily: DataFrame, flattened: DataFrame, load_time: Column
) -> DataFrame:
    """Rows for days missing inside the trip span that some usable payload covers."""
    gaps = quality.weather_gap_ranges(staged_trips, weather_daily)
    missing = gaps.select(F.explode(F.sequence("gap_start", "gap_end")).alias("date"))
    return weather.weather_rows(newest_values(flattened, missing), load_time)


def weather_revision_history(flattened: DataFrame) -> DataFrame:
    """Every revision of each day's values across fetches, with its validity period.

    A row starts a revision when it is the day's first or any of the ten
    values differs from the previous fetch (NULL equals NULL). The window is
    per date: its rows are the fetches that reported that date.
    """
    order = Window.partitionBy("date").orderBy("fetched_at", "payload_id")
    changed = None
    for c in VALUE_COLUMNS:
        d = null_safe_differs(F.col(c), F.lag(c).over(order))
        changed = d if changed is None else (changed | d)
    starts = flattened.withColumn("_start", F.lag("payload_id").over(order).isNull() | changed).where("_start")
    revisions = Window.partitionBy("date").orderBy("fetched_at", "payload_id")
    return starts.select(
        "date",
        F.row_number().over(revisions).cast("long").alias("revision_no"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(revisions).alias("valid_to"),
        "payload_id",
        *VALUE_COLUMNS,
    )


def weather_revision_effect(staged_trips: DataFrame, flattened: DataFrame, width_mm: float = 5.0) -> DataFrame:
    """Trips and their mean minutes by precipitation band, by each day's first and by its newest fetch.

    Trips on days never fetched are left out. Trips are added up by day first, so
    only one row for each day meets the weather.
    """
    fetch = F.struct("fetched_at", "payload_id")
    days = flattened.groupBy("date").agg(
        F.min_by("precipitation_sum_mm", fetch).alias("first"), F.max_by("precipitation_sum_mm", fetch).alias("newest")
    )
    per_day = staged_trips.groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_seconds").alias("seconds"))
    known = per_day.join(days, per_day["trip_date"] == days["date"])
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), ceil_band(s, width_mm).alias("precip_band")) for s in ("first", "newest")]))
    by_side = known.select("trips", "seconds", sides.alias("at")).select("trips", "seconds", "at.*")

    def total(column: str, side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col(column)))

    figures = []
    for side in ("first", "newest"):
        figures.append(F.coalesce(total("trips", side), F.lit(0)).alias(f"trips_{side}"))
        figures.append((total("seconds", side) / 60 / total("trips", side)).alias(f"minutes_{side}"))
    return by_side.groupBy("precip_band").agg(*figures)


def weather_changed_days(weather_daily: DataFrame, flattened: DataFrame) -> DataFrame:
    """Stored rows that differ from their day's newest fetch, and fetched days never stored."""
    newest = weather.newest_per_date(flattened).select(
        "date", "payload_id", *[F.col(c).alias(f"_n_{c}") for c in VALUE_COLUMNS]
    )
    stored = weather_daily.select("date", *VALUE_COLUMNS).withColumn("_stored", F.lit(True))
    joined = newest.join(stored, "date", "left")
    diff_count = sum(
        null_safe_differs(F.col(c), F.col(f"_n_{c}")).cast("int") for c in VALUE_COLUMNS
    )
    scored = joined.select(
        "date",
        F.when(F.col("_stored").isNull(), "new").otherwise("changed").alias("status"),
        F.when(F.col("_stored").isNull(), F.lit(len(VALUE_COLUMNS))).otherwise(diff_count).cast("int").alias(
            "changed_columns"
        ),
        "payload_id",
    )
    return scored.where(F.col("changed_columns") > 0)


# ---- from stored tables -------------------------------------------------------------


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_payload_flatten(
        tables.weather_payloads(spark, tables_dir), tables.weather_codes(spark, tables_dir)
    )


def payload_validation_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_validation_report(tables.weather_payloads(spark, tables_dir))


def weather_payload_flatten_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flat(spark, tables_dir)


def backfill_chunks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill_chunks(tables.backfill_requests(spark, tables_dir))


def _working_weather(spark: SparkSession, tables_dir: str, job: str) -> tuple[WeatherTable, str]:
    folder = run_folder(spark, job)
    table = WeatherTable(spark, f"{folder}/weather_daily")
    table.create(tables.weather_daily(spark, tables_dir))
    return table, folder


def weather_backfill_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all requests into a copy of weather_daily; return the table afterwards."""
    table, folder = _working_weather(spark, tables_dir, "weather-backfill")
    backfill_weather(
        tables.backfill_requests(spark, tables_dir),
        tables.weather_payloads(spark, tables_dir),
        tables.weather_codes(spark, tables_dir),
        table,
        f"{folder}/payload_quarantine",
    )
    return table.read()


def weather_gap_fill_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert newest usable values for missing trip-span days; return the inserted rows."""
    table, _ = _working_weather(spark, tables_dir, "weather-gap-fill")
    load_time = dt.datetime.now(dt.timezone.utc)
    rows = gap_fill_rows(
        models.stg_taxi_trips_from_tables(spark, tables_dir), table.read(), _flat(spark, tables_dir), F.lit(load_time)
    )
    rows = rows.checkpoint(eager=True)
    log.info("Weather gaps: %d day(s) filled", table.upsert(rows))
    return table.read().join(rows.select("date"), "date", "left_semi")


def weather_payload_fetch_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ask the stored archive for every valid backfill chunk and land the replies."""
    archive = weather_archive.table_archive(tables.weather_archive(spark, tables_dir))
    chunks = backfill_chunks(tables.backfill_requests(spark, tables_dir))
    fetched = archive(weather_archive.chunk_requests(chunks))
    return weather_archive.land_payloads(fetched, f"{run_folder(spark, 'weather-fetch')}/weather_payloads")


def weather_fetch_backfill_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch all backfill requests from the stored archive into a copy of weather_daily; return it."""
    table, folder = _working_weather(spark, tables_dir, "weather-fetch-backfill")
    fetch_and_backfill(
        tables.backfill_requests(spark, tables_dir),
        tables.weather_codes(spark, tables_dir),
        table,
        folder,
        weather_archive.table_archive(tables.weather_archive(spark, tables_dir)),
    )
    return table.read()


def daily_weather_fetch_from_tables(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2024, 1, 28),
    last: dt.date = dt.date(2024, 2, 15),
) -> DataFrame:
    """One daily run for each run date from ``first`` to ``last``, into a copy of weather_daily; return it."""
    table, folder = _working_weather(spark, tables_dir, "daily-weather-fetch")
    archive = weather_archive.table_archive(tables.weather_archive(spark, tables_dir))
    codes = tables.weather_codes(spark, tables_dir)
    for day in range((last - first).days + 1):
        fetch_previous_day(codes, table, folder, archive, first + dt.timedelta(day))
    return table.read()


def weather_revision_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_revision_history(_flat(spark, tables_dir))


def weather_revision_effect_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_revision_effect(models.stg_taxi_trips_from_tables(spark, tables_dir), _flat(spark, tables_dir))


def weather_changed_days_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_changed_days(tables.weather_daily(spark, tables_dir), _flat(spark, tables_dir))


# ---- reference SQL (DuckDB dialect) used by the tests ------------------------------

_ARRAYS = [("time", "VARCHAR")] + [(m, "DOUBLE") for m in schemas.DAILY_FIELDS]

_PARSED_SQL = (
    "WITH p AS (SELECT DISTINCT ON (payload_id) * FROM weather_payloads),\n"
    "q0 AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM p),\n"
    "q AS (SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS is_obj FROM q0),\n"
    "r AS (SELECT *, "
    + ", ".join(
        f"CASE WHEN is_obj AND json_type(jb, '$.daily.{m}') = 'ARRAY' "
        f"THEN CAST(json_extract(jb, '$.daily.{m}') AS {t}[]) END AS a_{m}"
        for m, t in _ARRAYS
    )
    + " FROM q)"
)

_STATUS_SQL = (
    "CASE WHEN status_code IS NULL OR body IS NULL THEN 'no_reply' "
    "WHEN status_code <> 200 THEN 'http_error' "
    "WHEN NOT is_obj THEN 'invalid_json' "
    "WHEN a_time IS NULL OR len(a_time) = 0 THEN 'empty' "
    "WHEN " + " OR ".join(f"a_{m} IS NULL" for m in schemas.DAILY_FIELDS) + " THEN 'missing_array' "
    "WHEN " + " OR ".join(f"len(a_{m}) < len(a_time)" for m in schemas.DAILY_FIELDS) + " THEN 'short_array' "
    "ELSE 'ok' END"
)

PAYLOAD_VALIDATION_REPORT_SQL = f"""{_PARSED_SQL},
s AS (SELECT *, {_STATUS_SQL} AS status FROM r)
SELECT payload_id, start_date, end_date, fetched_at, status,
       CASE WHEN status = 'ok' THEN len(a_time) ELSE 0 END AS day_count FROM s
"""

WEATHER_PAYLOAD_FLATTEN_SQL = f"""{_PARSED_SQL},
s AS (SELECT * FROM r WHERE {_STATUS_SQL} = 'ok'),
e AS (SELECT payload_id, fetched_at, unnest(range(1, len(a_time) + 1)) AS i, * EXCLUDE (payload_id, fetched_at)
      FROM s)
SELECT e.payload_id, e.fetched_at, CAST(a_time[i] AS DATE) AS date,
       a_temperature_2m_max[i] AS temperature_2m_max_c, a_temperature_2m_min[i] AS temperature_2m_min_c,
       a_temperature_2m_mean[i] AS temperature_2m_mean_c, a_precipitation_sum[i] AS precipitation_sum_mm,
       a_rain_sum[i] AS rain_sum_mm, a_snowfall_sum[i] AS snowfall_sum_cm,
       a_wind_speed_10m_max[i] AS wind_speed_10m_max_kmh, a_wind_gusts_10m_max[i] AS wind_gusts_10m_max_kmh,
       CAST(a_weather_code[i] AS BIGINT) AS weather_code,
       coalesce(c.description, 'Unknown') AS weather_description,
       a_shortwave_radiation_sum[i] AS shortwave_radiation_sum_mj
FROM e LEFT JOIN weather_codes c ON c.weather_code = CAST(a_weather_code[i] AS BIGINT)
"""

BACKFILL_CHUNKS_SQL = """
WITH v AS (SELECT request_id, start_date, end_date, coalesce(chunk_days, 60) AS c FROM backfill_requests
           WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
             AND coalesce(chunk_days, 60) >= 1),
n AS (SELECT *, unnest(range(0, CAST(floor(date_diff('day', start_date, end_date) / c) AS BIGINT) + 1)) AS k FROM v)
SELECT request_id, k + 1 AS chunk_no, CAST(start_date + CAST(k * c AS INTEGER) AS DATE) AS chunk_start,
       least(CAST(start_date + CAST(k * c + c - 1 AS INTEGER) AS DATE), end_date) AS chunk_end
FROM n
"""

_NEWEST_SQL = f"""f AS ({WEATHER_PAYLOAD_FLATTEN_SQL}),
nw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC,
        payload_id DESC) AS rn FROM f) WHERE rn = 1)"""

WEATHER_CHANGED_DAYS_SQL = f"""WITH {_NEWEST_SQL},
j AS (SELECT nw.date, nw.payload_id, w.date IS NOT NULL AS stored, """ + " + ".join(
    f"CAST(w.{c} IS DISTINCT FROM nw.{c} AS INTEGER)" for c in VALUE_COLUMNS
) + """ AS diff FROM nw LEFT JOIN weather_daily w ON w.date = nw.date)
SELECT date, CASE WHEN stored THEN 'changed' ELSE 'new' END AS status,
       CAST(CASE WHEN stored THEN diff ELSE 10 END AS INTEGER) AS changed_columns, payload_id
FROM j WHERE NOT stored OR diff > 0
"""

WEATHER_REVISION_HISTORY_SQL = f"""WITH f AS ({WEATHER_PAYLOAD_FLATTEN_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY fetched_at, payload_id) AS rn, """ + ", ".join(
    f"lag({c}) OVER (PARTITION BY date ORDER BY fetched_at, payload_id) AS p_{c}" for c in VALUE_COLUMNS
) + """ FROM f),
s AS (SELECT * FROM l WHERE rn = 1 OR """ + " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in VALUE_COLUMNS) + """)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY fetched_at, payload_id) AS revision_no,
       fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY date ORDER BY fetched_at, payload_id) AS valid_to,
       payload_id, """ + ", ".join(VALUE_COLUMNS) + """
FROM s
"""

_CHUNK_DATES_SQL = f"""ch AS ({BACKFILL_CHUNKS_SQL}),
wd AS (SELECT DISTINCT CAST(unnest(generate_series(chunk_start, chunk_end, INTERVAL 1 DAY)) AS DATE) AS date
       FROM ch)"""

WEATHER_BACKFILL_VALUES_SQL = f"""WITH {_NEWEST_SQL}, {_CHUNK_DATES_SQL},
b AS (SELECT nw.* FROM nw JOIN wd USING (date))
SELECT w.date, """ + ", ".join(
    f"CASE WHEN b.date IS NULL THEN w.{c} ELSE b.{c} END AS {c}"
    for c in schemas.WEATHER_COLUMNS[1:12]
) + """ FROM weather_daily w LEFT JOIN b USING (date)
UNION ALL
SELECT b.date, """ + ", ".join(f"b.{c}" for c in schemas.WEATHER_COLUMNS[1:12]) + """
FROM b WHERE b.date NOT IN (SELECT date FROM weather_daily)
"""

WEATHER_REVISION_EFFECT_SQL = f"""WITH f AS ({WEATHER_PAYLOAD_FLATTEN_SQL}),
d AS (SELECT DISTINCT date,
             first_value(precipitation_sum_mm) OVER (PARTITION BY date ORDER BY fetched_at, payload_id) AS a,
             first_value(precipitation_sum_mm) OVER (PARTITION BY date ORDER BY fetched_at DESC, payload_id DESC) AS b FROM f),
t AS (SELECT trip_seconds / 60 AS m, CASE WHEN a = 0 THEN 0 ELSE CAST(ceil(a / 5.0) AS BIGINT) END AS first_band,
             CASE WHEN b = 0 THEN 0 ELSE CAST(ceil(b / 5.0) AS BIGINT) END AS newest_band
      FROM stg_taxi_trips JOIN d ON d.date = trip_date),
u AS (SELECT first_band AS precip_band, m AS x, NULL AS y FROM t UNION ALL SELECT newest_band, NULL, m FROM t)
SELECT precip_band, count(x) AS trips_first, avg(x) AS minutes_first, count(y) AS trips_newest, avg(y) AS minutes_newest
FROM u GROUP BY 1
"""

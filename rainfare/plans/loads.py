"""Trip loads into bronze, the secure view, the code-table load and the model build.

``load_trips`` is the trip loader: the window's source records whose key the
bronze table lacks are appended as one load. The ``*_from_tables`` runners
load into a fresh bronze table under the shared folder whose seed is the
given bronze table, so the given tables are read but never changed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from rainfare import schemas
from rainfare.functions.columns import trip_date
from rainfare.operators import trips
from rainfare.operators.joins import anti_join_candidates, mark_candidates
from rainfare.plans import models, quality
from rainfare.session import run_folder
from rainfare.sources import tables
from rainfare.sources.storage import (
    LoadResult,
    TripBronzeTable,
    create_marker,
    file_names,
    new_load_id,
    write_counted,
)

SECURE_VIEW = "bronze_taxi_trips_secure"

log = logging.getLogger(__name__)


def trips_to_append(
    source: DataFrame,
    bronze: DataFrame,
    start: str = schemas.LOAD_WINDOW_START,
    end: str = schemas.LOAD_WINDOW_END,
) -> DataFrame:
    """The window's source records whose key is NULL or absent from bronze, as bronze rows."""
    in_window = trips.time_window_filter(source, start, end)
    return trips.anti_join_new_keys(in_window, bronze).transform(trips.bronze_projection)


def load_trips(
    source: DataFrame,
    table: TripBronzeTable,
    load_id: str | None = None,
    start: str = schemas.LOAD_WINDOW_START,
    end: str = schemas.LOAD_WINDOW_END,
) -> LoadResult:
    """Append the window's unseen trips to the bronze table as one load.

    Keys are compared with the whole table, excluding only an earlier
    attempt of this same load, so retrying a stopped load with its id gives
    the same result as one clean run. Returns the load id and rows appended.
    """
    load_id = load_id or new_load_id()
    rows = trips_to_append(source, table.read(exclude_load=load_id), start, end)
    result = LoadResult(load_id, table.write_load(rows, load_id))
    log.info("Trip load: %d record(s) appended", result.rows)
    return result


@dataclass
class SyncResult:
    """What a sync appended: records of new keys, of keys the table had, and without a key."""

    load_id: str
    new_keys: int
    known_keys: int
    keyless: int


def missing_records(
    source: DataFrame,
    bronze: DataFrame,
    start: str = schemas.LOAD_WINDOW_START,
    end: str = schemas.LOAD_WINDOW_END,
) -> DataFrame:
    """The window's distinct source records that no bronze row equals in all columns.

    NULL equals NULL and NaN equals NaN. Equal records have equal starts, so
    bronze days outside the window aren't read; whole records are the join key,
    so no key, not even NULL, gathers rows in one task. Records that bronze has are left out before whole records are shuffled.
    """
    wanted = trips.time_window_filter(source, start, end).transform(trips.bronze_projection)
    stored = trips.time_window_filter(bronze, start, end).select(*schemas.BRONZE_COLUMNS)
    new, similar = anti_join_candidates(wanted, stored, schemas.BRONZE_COLUMNS)
    return new.subtract(similar)


def sync_trips(
    source: DataFrame,
    table: TripBronzeTable,
    load_id: str | None = None,
    start: str = schemas.LOAD_WINDOW_START,
    end: str = schemas.LOAD_WINDOW_END,
) -> SyncResult:
    """Append every source record of the window that the table lacks, corrections of known keys included.

    Nothing is changed or removed: a corrected trip keeps its old records, and
    staging takes the newest. A second sync of the same source appends nothing.
    """
    load_id = load_id or new_load_id()
    before = table.read(exclude_load=load_id)
    table.write_load(missing_records(source, before, start, end), load_id)
    keys = table.read_load(load_id).groupBy("unique_key").agg(F.count(F.lit(1)).alias("n"))
    hashed = F.xxhash64("unique_key")
    known = mark_candidates(before.select("unique_key"), hashed, keys.select(hashed.alias("hash")), "known").where("known").distinct()
    counts = keys.join(known, "unique_key", "left").agg(
        *[
            F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
            for which in (F.col("known").isNull() & F.col("unique_key").isNotNull(), F.col("known"), F.col("unique_key").isNull())
        ]
    )
    result = SyncResult(load_id, *counts.first())
    log.info(
        "Trip sync: %d record(s) of new keys, %d of known keys, %d without a key",
        result.new_keys, result.known_keys, result.keyless,
    )
    return result


def preview_trip_load(
    source: DataFrame,
    bronze: DataFrame,
    start: str = schemas.LOAD_WINDOW_START,
    end: str = schemas.LOAD_WINDOW_END,
) -> DataFrame:
    """Per start day: what a load would append and what it would skip, by reason."""
    keys = (
        bronze.select("unique_key")
        .where(F.col("unique_key").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    flagged = source.select("unique_key", "trip_start_timestamp").join(keys, "unique_key", "left")
    in_window = trips.in_load_window(start, end)
    known = F.coalesce(F.col("_known"), F.lit(False))
    null_key = F.col("unique_key").isNull()
    return flagged.groupBy(trip_date("trip_start_timestamp").alias("start_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(in_window).alias("in_window"),
        F.count_if(in_window & ~known).alias("to_append"),
        F.count_if(in_window & known).alias("known_key"),
        F.count_if(in_window & null_key).alias("null_key"),
    )


def secure_trip_view(spark: SparkSession, bronze: DataFrame, view_name: str = SECURE_VIEW) -> DataFrame:
    """Register the allow-listed projection of bronze trips (no payment_type) as a view.

    The column list is fixed, so columns a table gains later stay hidden.
    The view is a projection: it neither grants nor denies access.
    """
    bronze.select(*trips.SECURE_COLUMNS).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def _fitting(name: str, declared: DataType) -> Column:
    """A column in its declared type; null where the value doesn't fit, like 1.5 for a whole number."""
    typed = F.col(name).try_cast(declared)
    if isinstance(declared, NumericType):
        typed = F.when(typed.cast("double") == F.col(name).try_cast("double"), typed)
    return typed.alias(name)


def load_code_table(spark: SparkSession, source: DataFrame, target_path: str) -> DataFrame:
    """Validate and store the weather code lookup; raise without writing if it is malformed.

    Every field must be present and fit its declared type, and no code may
    appear twice. The stored table is what ``stg_weather`` joins against.
    """
    declared = schemas.WEATHER_CODES
    typed = source.select(
        *[_fitting(f.name, f.dataType) for f in declared.fields],
        *[F.col(f.name).isNotNull().alias(f"_given_{f.name}") for f in declared.fields],
    )
    bad_type = None
    missing = None
    for f in declared.fields:
        b = F.col(f"_given_{f.name}") & F.col(f.name).isNull()
        m = ~F.col(f"_given_{f.name}")
        bad_type = b if bad_type is None else (bad_type | b)
        missing = m if missing is None else (missing | m)
    check = typed.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(missing).alias("missing"),
        F.count_if(bad_type).alias("bad_type"),
        F.count_distinct("weather_code").alias("codes"),
    ).first()
    if check.missing:
        raise ValueError(f"code table has {check.missing} row(s) with a NULL field")
    if check.bad_type:
        raise ValueError(f"code table has {check.bad_type} row(s) that do not fit the declared types")
    if check.codes != check.n:
        raise ValueError("code table repeats a weather code")
    typed.select(*declared.fieldNames()).write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path).select(*declared.fieldNames())


def read_code_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV code table under the declared schema, failing on malformed rows."""
    return (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .schema(schemas.WEATHER_CODES)
        .csv(path)
    )


# ---- model build -------------------------------------------------------------------

BUILT_TABLES = ["stg_taxi_trips", "stg_weather", "taxi_weather_joined", "agg_trip_duration_by_weather"]


class ChecksFailed(RuntimeError):
    """A build was not published because of its quality checks."""


@dataclass
class BuildResult:
    build_id: str
    row_counts: dict
    flagship: DataFrame
    quality: DataFrame


def current_build(spark: SparkSession, out_dir: str) -> str | None:
    """The id of the newest completed build under ``out_dir``."""
    done = file_names(spark, f"{out_dir.rstrip('/')}/_builds")
    return done[-1].removesuffix(".done") if done else None


def read_built(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table of the newest completed build."""
    build = current_build(spark, out_dir)
    if build is None:
        raise FileNotFoundError(f"no completed build under {out_dir}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/build={build}/{table}")


def build_models(
    spark: SparkSession,
    bronze: DataFrame,
    weather_daily: DataFrame,
    codes: DataFrame,
    out_dir: str,
    ties: list[str] = trips.TIE_COLUMNS,
    checks_must_pass: bool = False,
) -> BuildResult:
    """Rebuild the staged, joined and aggregated tables, then run the quality checks.

    Each table is written in full into a new build folder and the next one
    is computed from what was written, so every stage runs once. The build
    becomes current only when a marker is created after the last write; a
    failed build leaves the previous one current and readable. Keys whose
    newest record fails validation are written beside the staged trips.

    ``ties`` tells apart records of a key that share the latest start (see
    ``operators.trips.latest_per_key``). With ``checks_must_pass``, a build with
    failed checks raises ``ChecksFailed`` and never becomes current.
    """
    out_dir = out_dir.rstrip("/")
    build_id = new_load_id()
    folder = f"{out_dir}/build={build_id}"
    counts = {}
    # Newest record per key once; staged trips and the quarantine are its valid and
    # invalid parts, and use no other columns. Lost cached blocks are recomputed.
    newest = trips.latest_records(bronze, ties=ties).select(*trips.STAGED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    staged = trips.staging_projection(trips.valid_trip_filter(newest))
    counts["stg_taxi_trips"] = write_counted(staged, f"{folder}/stg_taxi_trips")
    write_counted(quality.quarantined(newest), f"{folder}/trip_quarantine")
    newest.unpersist()
    counts["stg_weather"] = write_counted(models.stg_weather(weather_daily, codes), f"{folder}/stg_weather")
    stg_t = spark.read.parquet(f"{folder}/stg_taxi_trips")
    stg_w = spark.read.parquet(f"{folder}/stg_weather")
    counts["taxi_weather_joined"] = write_counted(
        models.taxi_weather_joined(stg_t, stg_w), f"{folder}/taxi_weather_joined"
    )
    joined = spark.read.parquet(f"{folder}/taxi_weather_joined")
    counts["agg_trip_duration_by_weather"] = write_counted(
        models.agg_trip_duration_by_weather(joined), f"{folder}/agg_trip_duration_by_weather"
    )
    agg = spark.read.parquet(f"{folder}/agg_trip_duration_by_weather")
    relations = {
        "trip_bronze": bronze,
        "weather_daily": weather_daily,
        "stg_taxi_trips": stg_t,
        "stg_weather": stg_w,
        "taxi_weather_joined": joined,
        "agg_trip_duration_by_weather": agg,
    }
    write_counted(quality.quality_report(relations), f"{folder}/quality_report")
    report = spark.read.parquet(f"{folder}/quality_report")
    failed = [f"{r.relation}.{r.column_name} {r.check_name}" for r in report.where("NOT passed").collect()]  # 13 at most
    log.info("Model build: %d of %d checks passed", len(quality.CHECKS) - len(failed), len(quality.CHECKS))
    if failed and checks_must_pass:
        raise ChecksFailed(f"not published, since checks failed: {', '.join(sorted(failed))}")
    create_marker(spark, f"{out_dir}/_builds/{build_id}.done")
    return BuildResult(build_id, counts, agg, report)


# ---- from stored tables -------------------------------------------------------------


def _fresh_bronze(spark: SparkSession, tables_dir: str, job: str) -> TripBronzeTable:
    folder = run_folder(spark, job)
    return TripBronzeTable(spark, f"{folder}/trip_bronze", seed_path=tables.table_path(tables_dir, "trip_bronze"))


def trip_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load taxi_trips into (a fresh table seeded with) trip_bronze; return the appended rows."""
    table = _fresh_bronze(spark, tables_dir, "trip-load")
    result = load_trips(tables.trip_source(spark, tables_dir), table)
    return table.read_load(result.load_id)


def trip_load_rerun_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the trip load twice; return what the second run appends (keyless records only)."""
    table = _fresh_bronze(spark, tables_dir, "trip-load-rerun")
    source = tables.trip_source(spark, tables_dir)
    load_trips(source, table)
    second = load_trips(source, table)
    return table.read_load(second.load_id)


def trip_extract_sync_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load taxi_trips, then bring the table up to date with taxi_trips_later; return what that appends."""
    table = _fresh_bronze(spark, tables_dir, "trip-sync")
    source = tables.trip_source(spark, tables_dir)
    load_trips(source, table)
    result = sync_trips(source.unionByName(tables.later_trip_source(spark, tables_dir)), table)
    return table.read_load(result.load_id)


def trip_load_preview_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_trip_load(tables.trip_source(spark, tables_dir), tables.trip_bronze(spark, tables_dir))


def trip_bronze_repartition_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite trip_bronze partitioned by start day; rows per partition, read back from storage."""
    table = TripBronzeTable(spark, f"{run_folder(spark, 'trip-bronze-by-day')}/trip_bronze")
    table.write_load(tables.trip_bronze(spark, tables_dir), "rewrite")
    return table.partition_counts()


def secure_trip_view_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return secure_trip_view(spark, tables.trip_bronze(spark, tables_dir))


def code_table_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{run_folder(spark, 'code-table')}/weather_codes"
    return load_code_table(spark, spark.read.parquet(tables.table_path(tables_dir, "weather_codes")), target)


def model_build_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole build; one row per built table with the rows it holds."""
    result = build_models(
        spark,
        tables.trip_bronze(spark, tables_dir),
        tables.weather_daily(spark, tables_dir),
        tables.weather_codes(spark, tables_dir),
        f"{run_folder(spark, 'model-build')}",
    )
    rows = [(name, int(result.row_counts[name])) for name in BUILT_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# ---- reference SQL (DuckDB dialect) used by the tests ------------------------------

_BRONZE_SELECT = ", ".join(
    f"CAST(s.{c} AS VARCHAR) AS {c}" if c in ("pickup_census_tract", "dropoff_census_tract") else f"s.{c}"
    for c in schemas.BRONZE_COLUMNS
)

TRIP_LOAD_RERUN_SQL = f"""
SELECT {_BRONZE_SELECT} FROM taxi_trips s
WHERE s.trip_start_timestamp >= TIMESTAMP '2023-06-01 00:00:00'
  AND s.trip_start_timestamp < TIMESTAMP '2024-01-01 00:00:00' AND s.unique_key IS NULL
"""

TRIP_LOAD_PREVIEW_SQL = """
WITH k AS (SELECT DISTINCT unique_key FROM trip_bronze WHERE unique_key IS NOT NULL),
f AS (SELECT CAST(s.trip_start_timestamp AS DATE) AS start_day,
             s.trip_start_timestamp >= TIMESTAMP '2023-06-01 00:00:00'
               AND s.trip_start_timestamp < TIMESTAMP '2024-01-01 00:00:00' AS w,
             k.unique_key IS NOT NULL AS known, s.unique_key IS NULL AS nk
      FROM taxi_trips s LEFT JOIN k ON s.unique_key = k.unique_key)
SELECT start_day, count(*) AS records, count(*) FILTER (WHERE w) AS in_window,
       count(*) FILTER (WHERE w AND NOT known) AS to_append,
       count(*) FILTER (WHERE w AND known) AS known_key,
       count(*) FILTER (WHERE w AND nk) AS null_key
FROM f GROUP BY 1
"""

TRIP_BRONZE_REPARTITION_SQL = """
SELECT CAST(trip_start_timestamp AS DATE) AS partition_day, count(*) AS row_count FROM trip_bronze GROUP BY 1
"""

SECURE_TRIP_VIEW_SQL = "SELECT * EXCLUDE (payment_type) FROM trip_bronze"

CODE_TABLE_LOAD_SQL = "SELECT weather_code, description, category FROM weather_codes"

TRIP_EXTRACT_SYNC_SQL = f"""
WITH s AS (SELECT * FROM taxi_trips UNION ALL SELECT * FROM taxi_trips_later),
old AS (SELECT * FROM trip_bronze UNION ALL
        SELECT {_BRONZE_SELECT} FROM taxi_trips s
        WHERE s.unique_key IS NULL OR s.unique_key NOT IN (SELECT unique_key FROM trip_bronze WHERE unique_key IS NOT NULL))
SELECT {_BRONZE_SELECT} FROM s
WHERE s.trip_start_timestamp >= TIMESTAMP '2023-06-01 00:00:00'
  AND s.trip_start_timestamp < TIMESTAMP '2024-01-01 00:00:00'
EXCEPT SELECT * FROM old
"""

"""Upkeep of a project: first setup, updates, the report after a load, checked publishing, views for readers."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.functions.columns import duration_minutes, hundredths, trip_date
from rainfare.operators import trips
from rainfare.plans import loads, models, weather
from rainfare.session import run_folder
from rainfare.sources import tables, weather_archive
from rainfare.sources.storage import (
    DailyReportTable,
    TripBronzeTable,
    WeatherTable,
    create_marker,
    new_load_id,
    path_exists,
)

log = logging.getLogger(__name__)

# ---- the daily report after a load ---------------------------------------------------

#: What a staged trip contributes to the daily report.
_REPORTED = ["unique_key", "trip_date", "trip_seconds", "trip_miles", "trip_total"]


def _records_of_keys(bronze: DataFrame, keys: DataFrame) -> DataFrame:
    """All records of ``keys``, and those without a key, which are one group to staging."""
    keyed = bronze.join(keys.where(F.col(trips.KEY).isNotNull()), trips.KEY, "left_semi")
    return keyed.unionByName(bronze.where(F.col(trips.KEY).isNull()))


def changed_days(before: DataFrame, added: DataFrame) -> DataFrame:
    """``trip_date`` of the days that gain or lose a staged trip when ``added`` joins the table ``before``.

    Only the added keys are staged, without and with the added records.
    """
    old = _records_of_keys(before, added.select(trips.KEY).distinct())
    sides = [(models.stg_taxi_trips(old), -1), (models.stg_taxi_trips(old.unionByName(added)), 1)]
    signed = [staged.select(*_REPORTED, F.lit(sign).alias("sign")) for staged, sign in sides]
    moved = signed[0].unionByName(signed[1]).groupBy(*_REPORTED).agg(F.sum("sign").alias("sign")).where("sign != 0")
    return moved.select("trip_date").distinct()


def staged_trips_of_days(bronze: DataFrame, days: list) -> DataFrame:
    """The staged trips of some days, from the records of the keys that occur on them."""
    on_days = trip_date(trips.START).isin(days)
    records = _records_of_keys(bronze, bronze.where(on_days).select(trips.KEY).distinct())
    return models.stg_taxi_trips(records).where(F.col("trip_date").isin(days))


def refresh_report(
    report: DailyReportTable, before: DataFrame, added: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Bring the stored daily report up to date with records ``added`` to the bronze table ``before``.

    Replaces the changed days only and returns them with their number of trips
    and mean minutes before and after. Records need a start, as all loads ensure.
    """
    # One row per calendar day at most.
    days = [row.trip_date for row in changed_days(before, added).where("trip_date IS NOT NULL").collect()]
    after = staged_trips_of_days(before.unionByName(added), days)
    rows = models.agg_trip_duration_by_weather(models.taxi_weather_joined(after, staged_weather))
    listed = report.spark.createDataFrame([(day,) for day in days], "trip_date date")
    if days:
        report.replace_days(rows, listed)
    log.info("Daily report: %d day(s) replaced", len(days))

    def figures(staged: DataFrame, side: str) -> DataFrame:
        total = F.sum(hundredths(duration_minutes("trip_seconds")))
        n = F.count(F.lit(1))
        return staged.groupBy("trip_date").agg(n.alias(f"trips_{side}"), (total / (100 * n)).alias(f"avg_minutes_{side}"))

    both = listed.join(figures(staged_trips_of_days(before, days), "before"), "trip_date", "left")
    both = both.join(figures(after, "after"), "trip_date", "left").fillna(0, ["trips_before", "trips_after"])
    return both.select("trip_date", "trips_before", "trips_after", "avg_minutes_before", "avg_minutes_after")


def store_report(report: DailyReportTable, bronze: DataFrame, staged_weather: DataFrame) -> None:
    """Store the daily report of all days."""
    joined = models.taxi_weather_joined(models.stg_taxi_trips(bronze), staged_weather)
    rows = models.agg_trip_duration_by_weather(joined).checkpoint(eager=True)
    report.replace_days(rows, rows.select("trip_date").distinct())


def report_refresh_after_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the report of trip_bronze, load taxi_trips, refresh the report; return the changed days."""
    folder = run_folder(spark, "report-refresh")
    table = TripBronzeTable(spark, f"{folder}/trip_bronze", seed_path=tables.table_path(tables_dir, "trip_bronze"))
    staged_weather = models.stg_weather_from_tables(spark, tables_dir)
    report = DailyReportTable(spark, f"{folder}/daily_report")
    store_report(report, table.read(), staged_weather)
    result = loads.load_trips(tables.trip_source(spark, tables_dir), table)
    return refresh_report(report, table.read(exclude_load=result.load_id), table.read_load(result.load_id), staged_weather)


# ---- views for readers in other sessions ---------------------------------------------

#: Columns of joined trips that readers may see.
SHARED_JOINED_COLUMNS = [c for c in models.JOINED_COLUMNS if c != "payment_type"]


def publish_view(spark: SparkSession, name: str, table_path: str, columns: list[str]) -> None:
    """Define ``name`` in the catalog as the given columns of a stored Parquet table.

    Every session of the catalog can read the view. It looks the table up when it
    is read, so rows added later appear; columns added later don't.
    """
    listed = ", ".join(f"`{column}`" for column in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {listed} FROM parquet.`{table_path}`")


def publish_secure_views(
    spark: SparkSession,
    bronze_path: str,
    joined_path: str,
    bronze_view: str = "shared_bronze_trips",
    joined_view: str = "shared_joined_trips",
) -> None:
    """Publish the stored bronze and joined trips without ``payment_type``."""
    publish_view(spark, bronze_view, bronze_path, trips.SECURE_COLUMNS)
    publish_view(spark, joined_view, joined_path, SHARED_JOINED_COLUMNS)


def shared_secure_views_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both views and return what another session reads from the joined one."""
    joined_path = f"{run_folder(spark, 'shared-views')}/taxi_weather_joined"
    models.taxi_weather_joined_from_tables(spark, tables_dir).write.parquet(joined_path)
    publish_secure_views(spark, tables.table_path(tables_dir, "trip_bronze"), joined_path)
    reader = spark.newSession()
    log.info("Shared bronze view: %d column(s)", len(reader.table("shared_bronze_trips").columns))
    return reader.table("shared_joined_trips")


# ---- the first setup -----------------------------------------------------------------


@dataclass
class SetupResult:
    weather_days: int
    trips: int
    report: DataFrame
    quality: DataFrame


def set_up_project(
    spark: SparkSession,
    folder: str,
    source: DataFrame,
    codes: DataFrame,
    archive: weather_archive.Archive | None = None,
    weather_from: str = "2023-01-01",
    weather_to: str = "2023-12-31",
) -> SetupResult:
    """Set everything up in ``folder``: weather, trips, code table, models and checks.

    Every step leaves a marker when its result is stored. A run that was stopped
    goes on after the last finished step, and a run over a finished setup only
    returns its report. Each step can be repeated without harm, so stopping in
    the middle of one is safe too.
    """
    folder = folder.rstrip("/")
    weather_table = WeatherTable(spark, f"{folder}/weather_daily", partition="day")
    trip_table = TripBronzeTable(spark, f"{folder}/trip_bronze")

    def fetch_weather() -> None:
        request = spark.range(1).select(
            F.lit(0).cast("long").alias("request_id"),
            F.lit(weather_from).cast("date").alias("start_date"),
            F.lit(weather_to).cast("date").alias("end_date"),
            F.lit(schemas.DEFAULT_CHUNK_DAYS).alias("chunk_days"),
        )
        weather.fetch_and_backfill(request, codes, weather_table, f"{folder}/fetched", archive)

    def build() -> None:
        stored_codes = spark.read.parquet(f"{folder}/weather_codes")
        loads.build_models(spark, trip_table.read(), weather_table.read(), stored_codes, f"{folder}/models")

    steps = {
        "weather": fetch_weather,
        "trips": lambda: loads.load_trips(source, trip_table, load_id="setup"),
        "codes": lambda: loads.load_code_table(spark, codes, f"{folder}/weather_codes"),
        "models": build,
    }
    for name, step in steps.items():
        marker = f"{folder}/_steps/{name}"
        if path_exists(spark, marker):
            log.info("Setup: %s is done already", name)
            continue
        step()
        create_marker(spark, marker)
    days, loaded = weather_table.read().count(), trip_table.read().count()
    log.info("Setup complete: %d day(s) of weather, %d trip record(s)", days, loaded)
    report, checks = (loads.read_built(spark, f"{folder}/models", t) for t in ("agg_trip_duration_by_weather", "quality_report"))
    return SetupResult(days, loaded, report, checks)


def full_setup_run_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set the project up from the trip source and the stored archive; return the daily report."""
    archive = weather_archive.table_archive(tables.weather_archive(spark, tables_dir))
    source, codes = tables.trip_source(spark, tables_dir), tables.weather_codes(spark, tables_dir)
    return set_up_project(spark, run_folder(spark, "setup"), source, codes, archive).report


# ---- publishing only what passes the checks --------------------------------------------


def set_aside(bronze: DataFrame, weather_daily: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the bronze rows that would fail a check to ``folder``, each with that check; return the others.

    These are trips without a key and, of weather rows that share a date, all but
    the one loaded last. Repeated trip keys stay: staging settles them.
    """
    bronze.where(F.col("unique_key").isNull()).withColumn("failed_check", F.lit("unique_key not_null")).write.parquet(
        f"{folder}/trip_bronze"
    )
    latest = Window.partitionBy("date").orderBy(F.desc("ingestion_timestamp"), *weather_daily.drop("date", "ingestion_timestamp").columns)
    ranked = weather_daily.withColumn("_rank", F.row_number().over(latest)).checkpoint(eager=True)
    ranked.where("_rank > 1").drop("_rank").withColumn("failed_check", F.lit("date unique")).write.parquet(
        f"{folder}/weather_daily"
    )
    return bronze.where(F.col("unique_key").isNotNull()), ranked.where("_rank = 1").drop("_rank")


def publish_checked(
    bronze: DataFrame, weather_daily: DataFrame, codes: DataFrame, out_dir: str, aside_dir: str
) -> loads.BuildResult:
    """Build all tables from the rows that pass, and publish them together if all checks pass.

    Otherwise ``loads.ChecksFailed`` is raised and the earlier tables stay published.
    """
    kept_trips, kept_weather = set_aside(bronze, weather_daily, f"{aside_dir.rstrip('/')}/set-aside-{new_load_id()}")
    return loads.build_models(bronze.sparkSession, kept_trips, kept_weather, codes, out_dir, checks_must_pass=True)


def checked_report_publish_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the tables of the stored bronze data; return the published daily report."""
    folder = run_folder(spark, "checked-publish")
    publish_checked(
        tables.trip_bronze(spark, tables_dir),
        tables.weather_daily(spark, tables_dir),
        tables.weather_codes(spark, tables_dir),
        f"{folder}/models",
        folder,
    )
    return loads.read_built(spark, f"{folder}/models", "agg_trip_duration_by_weather")


# ---- bringing a running project up to date ---------------------------------------------


def update_project(
    source: DataFrame,
    trip_table: TripBronzeTable,
    weather_table: WeatherTable,
    codes: DataFrame,
    folder: str,
    archive: weather_archive.Archive | None = None,
    weather_from: str = "2023-06-01",
    weather_to: str = "2023-12-31",
) -> loads.BuildResult:
    """Take in the source's records that the table lacks, fetch the weather again, rebuild and check all tables.

    Where records of a key share the latest start, one that this run appended
    wins, so that corrections count.
    """
    spark = trip_table.spark
    request = spark.createDataFrame([(0, weather_from, weather_to)], "request_id long, start_date string, end_date string")
    request = request.select(
        "request_id", F.to_date("start_date").alias("start_date"), F.to_date("end_date").alias("end_date"),
        F.lit(schemas.DEFAULT_CHUNK_DAYS).alias("chunk_days"),
    )
    weather.fetch_and_backfill(request, codes, weather_table, folder, archive)
    synced = loads.sync_trips(source, trip_table)
    added = trip_table.read_load(synced.load_id).withColumn("_age", F.lit(0))
    bronze = trip_table.read(exclude_load=synced.load_id).withColumn("_age", F.lit(1)).unionByName(added)
    return loads.build_models(
        spark, bronze, weather_table.read(), codes, f"{folder}/models", ties=["_age", *trips.TIE_COLUMNS]
    )


def project_update_run_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load taxi_trips into trip_bronze, then update the project with the later extract; return the daily report."""
    folder = run_folder(spark, "project-update")
    trip_table = TripBronzeTable(spark, f"{folder}/trip_bronze", seed_path=tables.table_path(tables_dir, "trip_bronze"))
    source = tables.trip_source(spark, tables_dir)
    loads.load_trips(source, trip_table)
    weather_table = WeatherTable(spark, f"{folder}/weather_daily")
    weather_table.create(tables.weather_daily(spark, tables_dir))
    both = source.unionByName(tables.later_trip_source(spark, tables_dir))
    archive = weather_archive.table_archive(tables.weather_archive(spark, tables_dir))
    return update_project(both, trip_table, weather_table, tables.weather_codes(spark, tables_dir), folder, archive).flagship

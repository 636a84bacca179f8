"""Refreshing the report after a load, views for other sessions, the first setup, batch counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.plans import loads, models, upkeep
from rainfare.sources import tables, weather_archive
from rainfare.sources.storage import DailyReportTable, TripBronzeTable
from rainfare.streaming import trips as strips
from tests.conftest import assert_same_rows, rows_of_spark


def report_of(bronze, weather):
    return models.agg_trip_duration_by_weather(models.taxi_weather_joined(models.stg_taxi_trips(bronze), weather))


def days_of(bronze):
    """Staged trips of each day, and their minutes."""
    days = {}
    for r in models.stg_taxi_trips(bronze).collect():
        days.setdefault(r.trip_date, {})[r.unique_key] = (r.trip_start_timestamp, round(r.trip_seconds / 60 + 1e-9, 2), r.trip_miles, r.trip_total)
    return days


def test_refreshed_report_equals_a_full_rebuild(spark, tables_dir, tmp_path):
    weather = models.stg_weather_from_tables(spark, tables_dir)
    # Corrections move trips to other days, so that some days lose theirs.
    before = tables.trip_bronze(spark, tables_dir).where("trip_start_timestamp < '2023-07-01'")
    moved = before.where("unique_key < '2'").withColumn("trip_start_timestamp", F.col("trip_start_timestamp") + F.expr("INTERVAL 40 DAYS"))
    alone = before.limit(1).withColumns({"unique_key": F.lit("alone"), "trip_seconds": F.lit(60).cast("long"), "trip_miles": F.lit(1.0),
                                         "trip_start_timestamp": F.lit("2023-05-01 08:00").cast("timestamp_ntz")})
    before = before.unionByName(alone).checkpoint()
    moved = moved.unionByName(alone.withColumn("trip_seconds", F.lit(0).cast("long")).withColumn("trip_start_timestamp", F.lit("2023-05-02 08:00").cast("timestamp_ntz"))).checkpoint()
    report = DailyReportTable(spark, f"{tmp_path}/report")
    upkeep.store_report(report, before, weather)
    listed = {r.trip_date: tuple(r)[1:] for r in upkeep.refresh_report(report, before, moved, weather).collect()}
    assert_same_rows(rows_of_spark(report.read()), rows_of_spark(report_of(before.unionByName(moved), weather)))
    old, new = days_of(before), days_of(before.unionByName(moved))
    assert set(listed) == {day for day in old.keys() | new.keys() if old.get(day) != new.get(day)}
    for day, (n_old, n_new, mean_old, mean_new) in listed.items():
        for n, mean, side in ((n_old, mean_old, old), (n_new, mean_new, new)):
            minutes = [t[1] for t in side.get(day, {}).values()]
            assert n == len(minutes) and (mean is None if not minutes else abs(mean - sum(minutes) / n) < 1e-9)
    assert listed[dt.date(2023, 5, 1)] == (1, 0, 1.0, None)


def test_refresh_leaves_other_days_untouched(spark, tables_dir, tmp_path):
    weather = models.stg_weather_from_tables(spark, tables_dir)
    bronze = tables.trip_bronze(spark, tables_dir)
    one = bronze.where("unique_key IS NOT NULL AND trip_seconds > 0 AND trip_miles > 0").limit(1)
    one = one.withColumn("unique_key", F.lit("new trip")).checkpoint()
    report = DailyReportTable(spark, f"{tmp_path}/report")
    upkeep.store_report(report, bronze, weather)
    listed = upkeep.refresh_report(report, bronze, one, weather).collect()
    assert len(listed) == 1 and listed[0].trips_after == listed[0].trips_before + 1
    assert spark.read.parquet(f"{tmp_path}/report/rows").groupBy("refresh").count().orderBy("refresh").collect()[-1]["count"] <= 2
    assert upkeep.refresh_report(report, bronze, one.limit(0), weather).count() == 0


def test_refresh_after_load_from_tables(spark, tables_dir):
    rows = upkeep.report_refresh_after_load_from_tables(spark, tables_dir).collect()
    bronze = tables.trip_bronze(spark, tables_dir)
    loaded = bronze.unionByName(loads.trips_to_append(tables.trip_source(spark, tables_dir), bronze))
    old, new = days_of(bronze), days_of(loaded)
    assert {r.trip_date for r in rows} == {day for day in old.keys() | new.keys() if old.get(day) != new.get(day)}
    assert all((r.trips_before, r.trips_after) == (len(old.get(r.trip_date, {})), len(new.get(r.trip_date, {}))) for r in rows)


def test_other_sessions_read_the_views_and_later_rows(spark, tables_dir, tmp_path):
    joined = models.taxi_weather_joined_from_tables(spark, tables_dir)
    bronze = tables.trip_bronze(spark, tables_dir)
    joined.limit(50).write.parquet(f"{tmp_path}/joined")
    bronze.limit(50).write.parquet(f"{tmp_path}/bronze")
    upkeep.publish_secure_views(spark, f"{tmp_path}/bronze", f"{tmp_path}/joined", "test_bronze", "test_joined")
    reader = spark.newSession()
    assert reader.table("test_joined").columns == upkeep.SHARED_JOINED_COLUMNS and len(upkeep.SHARED_JOINED_COLUMNS) == 32
    assert reader.table("test_bronze").count() == reader.table("test_joined").count() == 50
    joined.limit(7).withColumn("card_number", F.lit("made up")).write.mode("append").parquet(f"{tmp_path}/joined")
    another = spark.newSession()
    assert another.table("test_joined").count() == 57
    assert another.table("test_joined").columns == upkeep.SHARED_JOINED_COLUMNS
    for view in ("test_bronze", "test_joined"):
        with pytest.raises(Exception, match="payment_type"):
            another.sql(f"SELECT payment_type FROM {view}").collect()
        spark.sql(f"DROP VIEW {view}")


def test_shared_view_holds_every_joined_trip(spark, tables_dir):
    got = upkeep.shared_secure_views_from_tables(spark, tables_dir)
    expected = models.taxi_weather_joined_from_tables(spark, tables_dir)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected, got.columns))


def test_setup_goes_on_after_a_stop_and_repeats_its_report(spark, small_dir, tmp_path, monkeypatch):
    source, codes = tables.trip_source(spark, small_dir), tables.weather_codes(spark, small_dir)
    days = tables.weather_archive(spark, small_dir)
    archive = weather_archive.table_archive(days)

    def stopped(*_, **__):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(loads, "build_models", stopped)
        with pytest.raises(RuntimeError):
            upkeep.set_up_project(spark, str(tmp_path), source, codes, archive)
    # The weather is there already, so the archive isn't asked again.
    first = upkeep.set_up_project(spark, str(tmp_path), source, codes, stopped)
    second = upkeep.set_up_project(spark, str(tmp_path), source, codes, stopped)
    assert_same_rows(rows_of_spark(first.report), rows_of_spark(second.report))
    assert first.weather_days == days.where("year(date) = 2023").count()
    window = source.where("trip_start_timestamp >= '2023-06-01' AND trip_start_timestamp < '2024-01-01'")
    assert first.trips == window.count() and first.quality.count() == 13
    assert {name for name in os.listdir(f"{tmp_path}/weather_daily") if name.startswith("day=")}
    staged = loads.read_built(spark, f"{tmp_path}/models", "stg_taxi_trips").count()
    assert first.report.agg(F.sum("trip_count")).first()[0] == staged


def test_batches_are_counted_once(spark, small_dir, tmp_path):
    counts = {r.batch_no: (r.rows_read, r.rows_appended) for r in strips.trip_load_batch_counts_from_tables(spark, small_dir).collect()}
    bronze = tables.trip_bronze(spark, small_dir)
    for number, extract in enumerate((tables.trip_source(spark, small_dir), tables.later_trip_source(spark, small_dir)), 1):
        assert counts[number] == (extract.count(), loads.trips_to_append(extract, bronze).count())
    assert set(counts) == {1, 2}
    # A batch that was stopped after its writes runs again, and is still one entry.
    tables.trip_source(spark, small_dir).write.parquet(f"{tmp_path}/landing/a")
    table = TripBronzeTable(spark, f"{tmp_path}/trips", tables.table_path(small_dir, "trip_bronze"))

    def stop(batch_id):
        raise RuntimeError("stopped for the test")

    def run(on_batch=None):
        source = strips.file_stream(spark, f"{tmp_path}/landing", schemas.TAXI_TRIPS, recursive=True)
        strips.stream_trip_load(spark, source, table, f"{tmp_path}/checkpoint", f"{tmp_path}/log", on_batch)

    with pytest.raises(Exception):
        run(stop)
    run()
    assert [tuple(r) for r in strips.batch_counts(spark, f"{tmp_path}/log").collect()] == [(1, *counts[1])]
    assert strips.stream_loaded_rows(table).count() == counts[1][1]


def test_only_checked_tables_are_published(spark, tables_dir, tmp_path):
    bronze, codes = tables.trip_bronze(spark, tables_dir), tables.weather_codes(spark, tables_dir)
    daily = tables.weather_daily(spark, tables_dir)
    out = f"{tmp_path}/models"
    first = upkeep.publish_checked(bronze, daily, codes, out, str(tmp_path))
    assert first.quality.where("NOT passed").count() == 0
    aside = next(name for name in os.listdir(tmp_path) if name.startswith("set-aside"))
    keyless = spark.read.parquet(f"{tmp_path}/{aside}/trip_bronze")
    assert keyless.count() == bronze.where("unique_key IS NULL").count() > 0
    repeated = spark.read.parquet(f"{tmp_path}/{aside}/weather_daily")
    assert repeated.count() == daily.count() - daily.select("date").distinct().count() > 0
    report = loads.read_built(spark, out, "agg_trip_duration_by_weather")
    assert report.count() == report.select("trip_date").distinct().count()
    assert report.agg(F.sum("trip_count")).first()[0] == models.stg_taxi_trips(bronze).where("unique_key IS NOT NULL").count()
    # An undated trip fails a check, so the first tables stay published.
    undated = bronze.where("unique_key IS NOT NULL AND trip_seconds > 0 AND trip_miles > 0").limit(1)
    undated = undated.withColumns({"unique_key": F.lit("undated"), "trip_start_timestamp": F.lit(None).cast("timestamp_ntz")})
    with pytest.raises(loads.ChecksFailed, match="trip_date not_null"):
        upkeep.publish_checked(bronze.unionByName(undated), daily, codes, out, str(tmp_path))
    assert loads.current_build(spark, out) == first.build_id


def test_update_lets_appended_corrections_win(spark, small_dir):
    got = upkeep.project_update_run_from_tables(spark, small_dir)
    bronze = tables.trip_bronze(spark, small_dir)
    first, later = tables.trip_source(spark, small_dir), tables.later_trip_source(spark, small_dir)
    loaded = bronze.unionByName(loads.trips_to_append(first, bronze))
    added = loads.missing_records(first.unionByName(later), loaded)
    newest = {}
    for age, rows in ((0, loaded), (1, added)):
        for r in rows.collect():
            rank = (r.trip_start_timestamp, age)
            if r.unique_key not in newest or rank > newest[r.unique_key][0]:
                newest[r.unique_key] = rank, r
    valid = [r for _, r in newest.values() if (r.trip_seconds or 0) > 0 and r.trip_miles is not None and r.trip_miles >= 0]
    weather_rows = {r.date: r.n for r in tables.weather_daily(spark, small_dir).groupBy("date").agg(F.count("date").alias("n")).collect()}
    expected = {}
    for r in valid:
        day = r.trip_start_timestamp.date()
        expected[day] = expected.get(day, 0) + weather_rows.get(day, 1)
    assert {r.trip_date: r.n for r in got.groupBy("trip_date").agg(F.sum("trip_count").alias("n")).collect()} == expected

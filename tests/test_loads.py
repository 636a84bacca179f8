"""Trip loads, preview, repartitioned bronze, secure view, code table and model build."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.plans import loads, models
from rainfare.sources import storage, tables
from rainfare.sources.storage import TripBronzeTable
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark


def scratch() -> str:
    return tempfile.mkdtemp(prefix="rainfare-test-")


CASES = [
    (loads.trip_extract_sync_from_tables, loads.TRIP_EXTRACT_SYNC_SQL),
    (loads.trip_load_rerun_from_tables, loads.TRIP_LOAD_RERUN_SQL),
    (loads.trip_load_preview_from_tables, loads.TRIP_LOAD_PREVIEW_SQL),
    (loads.trip_bronze_repartition_from_tables, loads.TRIP_BRONZE_REPARTITION_SQL),
    (loads.secure_trip_view_from_tables, loads.SECURE_TRIP_VIEW_SQL),
    (loads.code_table_load_from_tables, loads.CODE_TABLE_LOAD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, duck, query, sql):
    df = query(spark, tables_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, sql, df.columns))


def test_load_laws_and_idempotence(spark, tables_dir):
    source = tables.trip_source(spark, tables_dir)
    table = TripBronzeTable(spark, os.path.join(scratch(), "bronze"), tables.table_path(tables_dir, "trip_bronze"))
    before = table.read().count()
    first = loads.load_trips(source, table)
    preview = loads.preview_trip_load(source, tables.trip_bronze(spark, tables_dir))
    assert preview.agg(F.sum("to_append")).first()[0] == first.rows
    assert table.read().count() == before + first.rows
    # Retrying the same load id replaces its earlier attempt instead of appending again.
    again = loads.load_trips(source, table, load_id=first.load_id)
    assert again.rows == first.rows
    assert table.read().count() == before + first.rows
    second = loads.load_trips(source, table)
    third = loads.load_trips(source, table)
    nulls = source.where(F.col("unique_key").isNull() & F.col("trip_start_timestamp").between(
        dt.datetime(2023, 6, 1), dt.datetime(2023, 12, 31, 23, 59, 59))).count()
    assert second.rows == third.rows == nulls
    assert table.read_load(second.load_id).where(F.col("unique_key").isNotNull()).count() == 0


def test_stopped_load_leaves_table_unchanged(spark, tables_dir):
    source = tables.trip_source(spark, tables_dir)
    table = TripBronzeTable(spark, os.path.join(scratch(), "bronze"), tables.table_path(tables_dir, "trip_bronze"))
    before = table.read().count()
    failing = source.withColumn(
        "trip_miles",
        F.when(F.col("unique_key") == F.lit(source.where("unique_key IS NOT NULL").first().unique_key),
               F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("trip_miles")),
    )
    with pytest.raises(Exception):
        loads.load_trips(failing, table, load_id="stopped")
    assert table.read().count() == before
    done = loads.load_trips(source, table, load_id="stopped")
    assert table.read().count() == before + done.rows


def test_load_stopped_while_committing_stays_invisible(spark, tables_dir, monkeypatch):
    source = tables.trip_source(spark, tables_dir)
    table = TripBronzeTable(spark, os.path.join(scratch(), "bronze"), tables.table_path(tables_dir, "trip_bronze"))
    before = table.read().count()

    def stop(*_):
        raise KeyboardInterrupt("stopped for the test when all files were stored")

    with monkeypatch.context() as patched:
        patched.setattr(storage, "create_marker", stop)
        with pytest.raises(KeyboardInterrupt):
            loads.load_trips(source, table)
    assert any(name.startswith("trip_start_day=") for name in os.listdir(table.path))
    assert table.read().count() == before and table.partition_counts().count() == 0
    done = loads.load_trips(source, table)
    assert table.read().count() == before + done.rows


def test_sync_brings_corrections_once(spark, tables_dir):
    source = tables.trip_source(spark, tables_dir)
    both = source.unionByName(tables.later_trip_source(spark, tables_dir))
    table = TripBronzeTable(spark, os.path.join(scratch(), "bronze"), tables.table_path(tables_dir, "trip_bronze"))
    loads.load_trips(source, table)
    keys = {r.unique_key for r in table.read().select("unique_key").collect()}
    first = loads.sync_trips(both, table)
    rows = [r.unique_key for r in table.read_load(first.load_id).collect()]
    known = sum(key is not None and key in keys for key in rows)
    assert (first.known_keys, first.keyless) == (known, rows.count(None)) and known > 0
    assert first.new_keys == len(rows) - known - rows.count(None) > 0
    again = loads.sync_trips(both, table)
    assert (again.new_keys, again.known_keys, again.keyless) == (0, 0, 0)
    assert loads.missing_records(both, table.read()).count() == 0


def test_edge_rows_of_the_load_window(spark):
    # Trip records made up for the test; tracts arrive as integers.
    def trip(key, start):
        row = {c: None for c in schemas.BRONZE_COLUMNS}
        row.update(unique_key=key, trip_start_timestamp=start, pickup_census_tract=17031081500)
        return row

    src = spark.createDataFrame(
        [
            trip("a", dt.datetime(2023, 6, 1)),
            trip("k", dt.datetime(2023, 5, 31, 23, 45)),
            trip("j", dt.datetime(2024, 1, 1)),
            trip("l", None),
            trip("i", dt.datetime(2023, 12, 31, 23, 45)),
            trip("i", dt.datetime(2023, 12, 31, 23, 45)),
            trip(None, dt.datetime(2023, 7, 1)),
            trip("old", dt.datetime(2023, 7, 2)),
        ],
        schemas.TAXI_TRIPS,
    )
    bronze = spark.createDataFrame([trip("old", dt.datetime(2023, 6, 5))], schemas.TAXI_TRIPS)
    bronze = loads.trips.bronze_projection(bronze)
    out = loads.trips_to_append(src, bronze).collect()
    assert sorted((r.unique_key or "") for r in out) == ["", "a", "i", "i"]
    assert {r.pickup_census_tract for r in out} == {"17031081500"}


def test_secure_view_hides_new_and_payment_columns(spark, tables_dir):
    bronze = tables.trip_bronze(spark, tables_dir).withColumn("card_number", F.lit("x"))
    view = loads.secure_trip_view(spark, bronze, "secure_test_view")
    assert "payment_type" not in view.columns and "card_number" not in view.columns
    assert len(spark.table("secure_test_view").columns) == 22


def test_code_table_rejects_repeats_and_nulls(spark):
    good = spark.createDataFrame(schemas.WMO_CODES, schemas.WEATHER_CODES)
    target = os.path.join(scratch(), "codes")
    with pytest.raises(ValueError):
        loads.load_code_table(spark, good.unionByName(good.limit(1)), target)
    with pytest.raises(ValueError):
        loads.load_code_table(spark, good.withColumn("category", F.lit(None).cast("string")), target)
    bad_type = good.withColumn("weather_code", F.concat(F.col("weather_code").cast("string"), F.lit("x")))
    with pytest.raises(ValueError):
        loads.load_code_table(spark, bad_type, target)
    fraction = good.withColumn("weather_code", F.col("weather_code") + 0.5)
    with pytest.raises(ValueError):
        loads.load_code_table(spark, fraction, target)
    assert not os.path.exists(target)
    assert loads.load_code_table(spark, good, target).count() == 28


def test_code_csv_reader(spark):
    path = os.path.join(scratch(), "codes.csv")
    with open(path, "w") as f:
        f.write("weather_code,description,category\n0,Clear sky,Clear\n61,Rain: Slight,Rain\n")
    assert loads.read_code_csv(spark, path).count() == 2


def test_model_build_counts_and_replacement(spark, tables_dir):
    out = os.path.join(scratch(), "models")
    bronze = tables.trip_bronze(spark, tables_dir)
    wd = tables.weather_daily(spark, tables_dir)
    codes = tables.weather_codes(spark, tables_dir)
    first = loads.build_models(spark, bronze, wd, codes, out)
    second = loads.build_models(spark, bronze.limit(100), wd, codes, out)
    assert loads.current_build(spark, out) == second.build_id
    assert loads.read_built(spark, out, "stg_taxi_trips").count() == second.row_counts["stg_taxi_trips"]
    c = first.row_counts
    assert c["stg_taxi_trips"] == models.stg_taxi_trips(bronze).count()
    assert first.flagship.agg(F.sum("trip_count")).first()[0] == c["taxi_weather_joined"]
    assert first.quality.count() == 13


def test_failed_build_leaves_previous_build_current(spark, tables_dir):
    out = os.path.join(scratch(), "models")
    bronze = tables.trip_bronze(spark, tables_dir)
    wd = tables.weather_daily(spark, tables_dir)
    codes = tables.weather_codes(spark, tables_dir)
    good = loads.build_models(spark, bronze, wd, codes, out)
    broken = bronze.withColumn("trip_seconds", F.raise_error(F.lit("build stopped for the test")).cast("long"))
    with pytest.raises(Exception):
        loads.build_models(spark, broken, wd, codes, out)
    assert loads.current_build(spark, out) == good.build_id
    assert loads.read_built(spark, out, "agg_trip_duration_by_weather").count() == \
        good.row_counts["agg_trip_duration_by_weather"]

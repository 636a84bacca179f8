"""Weather payload validation, flattening, chunking, backfill, gap fill and revisions."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.plans import models, quality
from rainfare.plans import weather as wplans
from rainfare.sources import tables
from rainfare.sources.storage import WeatherTable
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (wplans.payload_validation_report_from_tables, wplans.PAYLOAD_VALIDATION_REPORT_SQL),
    (wplans.weather_payload_flatten_from_tables, wplans.WEATHER_PAYLOAD_FLATTEN_SQL),
    (wplans.backfill_chunks_from_tables, wplans.BACKFILL_CHUNKS_SQL),
    (wplans.weather_revision_history_from_tables, wplans.WEATHER_REVISION_HISTORY_SQL),
    (wplans.weather_changed_days_from_tables, wplans.WEATHER_CHANGED_DAYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, duck, query, sql):
    df = query(spark, tables_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, sql, df.columns))


def test_backfill_values_match_sql_and_rerun_converges(spark, tables_dir, duck):
    out = wplans.weather_backfill_from_tables(spark, tables_dir)
    cols = schemas.WEATHER_COLUMNS[:12]
    assert_same_rows(rows_of_spark(out, cols), rows_of_duck(duck, wplans.WEATHER_BACKFILL_VALUES_SQL, cols))
    folder = tempfile.mkdtemp(prefix="rainfare-test-")
    table = WeatherTable(spark, os.path.join(folder, "w"))
    table.create(out)
    args = (
        tables.backfill_requests(spark, tables_dir),
        tables.weather_payloads(spark, tables_dir),
        tables.weather_codes(spark, tables_dir),
        table,
        os.path.join(folder, "q"),
    )
    first = wplans.backfill_weather(*args)
    assert first.quarantined > 0
    assert_same_rows(rows_of_spark(table.read(), cols), rows_of_spark(out, cols))


def test_gap_fill_inserts_only_missing_days(spark, tables_dir):
    inserted = wplans.weather_gap_fill_from_tables(spark, tables_dir)
    stored = tables.weather_daily(spark, tables_dir)
    assert inserted.join(stored, "date", "left_semi").count() == 0
    assert inserted.select("date").distinct().count() == inserted.count()
    gaps = quality.weather_gap_ranges(models.stg_taxi_trips_from_tables(spark, tables_dir), stored)
    missing = gaps.select(F.explode(F.sequence("gap_start", "gap_end")).alias("date"))
    assert inserted.join(missing, "date", "left_anti").count() == 0


def _payload(pid, body, status=200, fetched=dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc)):
    return (pid, 41.88, -87.63, "2023-01-01", "2023-01-02", ",".join(schemas.DAILY_FIELDS), "America/Chicago",
            fetched, status, body)


def _daily(n_time, n_values, code=61.0, drop=None):
    daily = {"time": [f"2023-01-0{i + 1}" for i in range(n_time)]}
    for m in schemas.DAILY_FIELDS:
        daily[m] = [code if m == "weather_code" else 1.5] * n_values
    if drop:
        del daily[drop]
    return json.dumps({"latitude": 41.88, "daily": daily})


def test_payload_defects_on_small_rows(spark):
    # Replies made up for the test, one per defect.
    rows = [
        _payload(1, _daily(2, 2)),
        _payload(2, _daily(2, 3)),
        _payload(3, _daily(2, 1)),
        _payload(4, _daily(2, 2, drop="rain_sum")),
        _payload(5, "{}"),
        _payload(6, _daily(0, 0)),
        _payload(7, _daily(2, 2)[:40]),
        _payload(8, '{"error": true}', status=500),
        _payload(9, None, status=None),
        _payload(9, None, status=None),
    ]
    df = spark.createDataFrame(rows, schemas.WEATHER_PAYLOADS)
    status = {r.payload_id: (r.status, r.day_count) for r in wplans.payload_validation_report(df).collect()}
    assert status == {
        1: ("ok", 2), 2: ("ok", 2), 3: ("short_array", 0), 4: ("missing_array", 0), 5: ("empty", 0),
        6: ("empty", 0), 7: ("invalid_json", 0), 8: ("http_error", 0), 9: ("no_reply", 0),
    }
    codes = spark.createDataFrame(schemas.WMO_CODES, schemas.WEATHER_CODES)
    flat = wplans.weather_payload_flatten(df, codes).collect()
    assert len(flat) == 4
    assert {r.weather_code for r in flat} == {61}
    assert {r.weather_description for r in flat} == {"Rain: Slight"}


def test_chunks_cover_each_range_once(spark):
    rows = [
        (1, dt.date(2023, 1, 1), dt.date(2023, 12, 31), None),
        (2, dt.date(2023, 1, 10), dt.date(2023, 1, 1), 7),
        (3, dt.date(2023, 1, 1), dt.date(2023, 1, 1), 0),
        (4, dt.date(2023, 1, 1), dt.date(2023, 1, 20), 7),
    ]
    req = spark.createDataFrame(rows, "request_id bigint, start_date date, end_date date, chunk_days int")
    chunks = wplans.backfill_chunks(req).orderBy("request_id", "chunk_no").collect()
    first = [c for c in chunks if c.request_id == 1]
    assert len(first) == 7 and first[-1].chunk_start == dt.date(2023, 12, 27)
    assert first[-1].chunk_end == dt.date(2023, 12, 31)
    assert [(c.chunk_start.day, c.chunk_end.day) for c in chunks if c.request_id == 4] == [(1, 7), (8, 14), (15, 20)]
    assert not [c for c in chunks if c.request_id in (2, 3)]


def test_upsert_rules(spark):
    folder = tempfile.mkdtemp(prefix="rainfare-test-")
    table = WeatherTable(spark, os.path.join(folder, "w"))
    t0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)

    def row(day, value, source="old"):
        return (day, value, *([1.0] * 7), 61, "Rain", 2.0, t0, source)

    table.create(spark.createDataFrame(
        [row(dt.date(2023, 1, 1), 1.0), row(dt.date(2023, 1, 1), 2.0), row(dt.date(2023, 1, 2), 3.0)],
        schemas.WEATHER_DAILY))
    batch = spark.createDataFrame(
        [row(dt.date(2023, 1, 1), None, "new"), row(dt.date(2023, 3, 1), 9.0, "new")], schemas.WEATHER_DAILY)
    assert table.upsert(batch) == 2
    got = sorted((r.date, r.temperature_2m_max_c, r.data_source) for r in table.read().collect())
    assert got == [
        (dt.date(2023, 1, 1), None, "new"), (dt.date(2023, 1, 1), None, "new"),
        (dt.date(2023, 1, 2), 3.0, "old"), (dt.date(2023, 3, 1), 9.0, "new"),
    ]
    assert table.upsert(batch.limit(0)) == 0
    with pytest.raises(ValueError):
        table.upsert(batch.unionByName(batch))
    with pytest.raises(ValueError):
        table.upsert(batch.withColumn("date", F.lit(None).cast("date")))
    assert table.read().count() == 4

"""Fetching and landing archive replies, with a deterministic in-process transport."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.plans import weather as wplans
from rainfare.sources import tables, weather_archive
from rainfare.sources.storage import WeatherTable
from tests.conftest import assert_same_rows, rows_of_spark


def fake_archive(params):
    """Answers every request with one value per day (made up for the test)."""
    start = dt.date.fromisoformat(params["start_date"])
    end = dt.date.fromisoformat(params["end_date"])
    days = [(start + dt.timedelta(d)).isoformat() for d in range((end - start).days + 1)]
    if params["start_date"].endswith("-13"):
        return 500, '{"error": true}'
    daily = {"time": days}
    for m in schemas.DAILY_FIELDS:
        daily[m] = [3.0 if m == "weather_code" else 1.25] * len(days)
    return 200, json.dumps({"daily": daily})


def test_fetch_lands_one_reply_per_chunk(spark):
    req = spark.createDataFrame(
        [(1, dt.date(2023, 1, 1), dt.date(2023, 1, 20), 7), (2, dt.date(2023, 2, 13), dt.date(2023, 2, 14), None)],
        "request_id bigint, start_date date, end_date date, chunk_days int",
    )
    requests = weather_archive.chunk_requests(wplans.backfill_chunks(req))
    fetched = weather_archive.fetch_payloads(requests, transport=fake_archive)
    landed = weather_archive.land_payloads(fetched, os.path.join(tempfile.mkdtemp(prefix="rainfare-test-"), "p"))
    assert landed.count() == 4
    report = {r.status for r in wplans.payload_validation_report(landed).collect()}
    assert report == {"ok", "http_error"}
    codes = spark.createDataFrame(schemas.WMO_CODES, schemas.WEATHER_CODES)
    flat = wplans.weather_payload_flatten(landed, codes)
    assert flat.count() == 20
    assert {r.weather_description for r in flat.select("weather_description").distinct().collect()} == {"Overcast"}


def test_landed_replies_answer_covered_chunks(spark, tables_dir):
    codes = tables.weather_codes(spark, tables_dir)
    payloads = tables.weather_payloads(spark, tables_dir)
    newest = wplans.newest_values(wplans.weather_payload_flatten(payloads, codes))
    covered = newest.agg(F.min("date")).first()[0]
    req = spark.createDataFrame(
        [(1, covered, covered, None), (2, dt.date(1990, 1, 1), dt.date(1990, 1, 2), None)],
        "request_id bigint, start_date date, end_date date, chunk_days int",
    )
    fetched = weather_archive.fetch_payloads(
        weather_archive.chunk_requests(wplans.backfill_chunks(req)), landed=payloads, codes=codes
    ).collect()
    by = {r.request_id: r for r in fetched}
    assert by[1].answered_by == "landed" and by[1].status_code == 200
    assert by[2].answered_by == "unanswered" and by[2].status_code is None and by[2].body is None
    served = spark.createDataFrame([by[1]]).select(*schemas.WEATHER_PAYLOADS.fieldNames())
    flat = wplans.weather_payload_flatten(served, codes)
    cols = list(schemas.WEATHER_VALUE_COLUMNS)
    assert flat.count() == 1
    assert flat.select("date", *cols).join(newest.select("date", *cols), ["date", *cols], "left_anti").count() == 0


def test_landed_replies_answer_only_their_own_place_and_keep_their_time(spark):
    """Replies made up for the test."""
    day = spark.createDataFrame(
        [(1, 1, dt.date(2023, 1, 1), dt.date(2023, 1, 2))],
        "request_id bigint, chunk_no bigint, chunk_start date, chunk_end date",
    )
    codes = spark.createDataFrame(schemas.WMO_CODES, schemas.WEATHER_CODES)
    home = weather_archive.chunk_requests(day)
    landed = spark.createDataFrame(weather_archive.fetch_payloads(home, transport=fake_archive).collect())
    elsewhere = weather_archive.chunk_requests(day, latitude=0.0, longitude=0.0)
    assert weather_archive.fetch_payloads(elsewhere, landed, codes).first().answered_by == "unanswered"
    again = weather_archive.fetch_payloads(home, landed, codes).first()
    assert (again.answered_by, again.fetched_at) == ("landed", landed.first().fetched_at)


def test_backfill_fetches_lands_and_loads(spark, tmp_path):
    requests = spark.createDataFrame(
        [(1, dt.date(2023, 1, 1), dt.date(2023, 1, 12), 7), (2, dt.date(2023, 2, 13), dt.date(2023, 2, 14), None)],
        "request_id bigint, start_date date, end_date date, chunk_days int",
    )
    codes = spark.createDataFrame(schemas.WMO_CODES, schemas.WEATHER_CODES)
    table = WeatherTable(spark, f"{tmp_path}/weather")
    table.create(spark.createDataFrame([], schemas.WEATHER_DAILY))
    archive = weather_archive.http_archive(fake_archive)
    # The archive answers the second request with status 500: nothing is stored.
    with pytest.raises(weather_archive.ArchiveError, match="http_error"):
        wplans.fetch_and_backfill(requests, codes, table, str(tmp_path), archive)
    assert table.read().count() == 0
    result = wplans.fetch_and_backfill(requests.where("request_id = 1"), codes, table, str(tmp_path), archive)
    assert result.rows_upserted == table.read().count() == 12
    silent = weather_archive.http_archive(lambda params: (None, None))
    with pytest.raises(weather_archive.ArchiveError, match="no_reply"):
        wplans.fetch_previous_day(codes, table, str(tmp_path), silent, dt.date(2023, 5, 2))


def after_upsert(stored, days, dates):
    """Stored weather rows with the archive's values for ``dates``, without lineage."""
    values = {r.date: tuple(r[c] for c in ("date", *schemas.DAILY_FIELDS)) for r in days if r.date in dates}
    order = ["date", *[{v: k for k, v in schemas.METRIC_COLUMNS.items()}.get(c, c) for c in schemas.WEATHER_VALUE_COLUMNS]]
    place = [("date", *schemas.DAILY_FIELDS).index(c) for c in order]
    fetched = {date: tuple(row[i] for i in place) for date, row in values.items()}
    kept = [fetched.get(r.date) or tuple(r[c] for c in ("date", *schemas.WEATHER_VALUE_COLUMNS)) for r in stored]
    return kept + [row for date, row in fetched.items() if date not in {r.date for r in stored}]


@pytest.mark.parametrize("which", ["backfill", "daily"])
def test_fetched_days_replace_stored_ones(spark, tables_dir, which):
    stored = tables.weather_daily(spark, tables_dir).collect()
    days = tables.weather_archive(spark, tables_dir).collect()
    if which == "backfill":
        got = wplans.weather_fetch_backfill_from_tables(spark, tables_dir)
        dates = {r.date for r in wplans.wanted_dates(wplans.backfill_chunks_from_tables(spark, tables_dir)).collect()}
    else:
        got = wplans.daily_weather_fetch_from_tables(spark, tables_dir, dt.date(2024, 1, 31), dt.date(2024, 2, 2))
        dates = {dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1)}
    columns = ["date", *schemas.WEATHER_VALUE_COLUMNS]
    assert_same_rows(rows_of_spark(got, columns), after_upsert(stored, days, dates))
    labels = {r.weather_code: r.description for r in tables.weather_codes(spark, tables_dir).collect()}
    fetched = got.where(F.col("date").isin(list(dates)) & (F.col("ingestion_timestamp") > "2025-01-01")).collect()
    assert fetched and all(r.weather_description == labels.get(r.weather_code, "Unknown") for r in fetched)


def test_http_transport_reports_unreachable_archive_as_no_reply():
    # A local path that does not exist stands in for an unreachable archive; no network is used.
    call = weather_archive.http_transport(url="file:///nonexistent/archive", timeout=1.0)
    assert call({"latitude": 41.88, "start_date": "2023-01-01"}) == (None, None)

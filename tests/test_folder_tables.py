"""Tables stored as folders, loads with nothing new, and streams that follow one another."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from rainfare import schemas
from rainfare.plans import loads, weather
from rainfare.sources.storage import TripBronzeTable
from rainfare.streaming import trips as trip_streams
from rainfare.streaming import weather as weather_streams


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir, tmp_path_factory):
    """The small tables, each stored as a folder of three files."""
    root = tmp_path_factory.mktemp("folders")
    for name in ("taxi_trips", "trip_bronze", "weather_daily", "weather_codes", "weather_payloads"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def multiset(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (trip_streams.trip_stream_load_from_tables, schemas.BRONZE_COLUMNS),
        (weather_streams.daily_weather_ingest_from_tables, schemas.WEATHER_COLUMNS[:11]),
    ],
)
def test_streams_read_folder_tables_like_files(spark, small_dir, folder_tables, query, columns):
    expected = multiset(query(spark, small_dir), columns)
    assert expected
    assert multiset(query(spark, folder_tables), columns) == expected


def test_daily_stats_stream_reads_a_folder_table(spark, small_dir, folder_tables):
    columns = ["trip_date", "trip_count"]
    expected = multiset(trip_streams.trip_stream_daily_stats_from_tables(spark, small_dir), columns)
    assert multiset(trip_streams.trip_stream_daily_stats_from_tables(spark, folder_tables), columns) == expected


def test_load_with_nothing_new_reports_zero(spark, small_dir, tmp_path):
    source = spark.read.parquet(f"{small_dir}/taxi_trips.parquet").where("unique_key IS NOT NULL")
    empty = TripBronzeTable(spark, str(tmp_path / "empty"))
    assert loads.load_trips(source.limit(0), empty).rows == 0
    assert empty.read().count() == 0
    first = loads.load_trips(source, empty)
    assert first.rows > 0
    assert loads.load_trips(source, empty).rows == 0
    assert empty.read().count() == first.rows


def test_second_stream_keeps_the_rows_of_the_first(spark, folder_tables, tmp_path):
    table = TripBronzeTable(spark, str(tmp_path / "bronze"))
    source = spark.read.parquet(f"{folder_tables}/taxi_trips.parquet").where("unique_key IS NOT NULL")
    for part, rows in enumerate(source.randomSplit([0.5, 0.5], seed=1)):
        rows.write.parquet(str(tmp_path / f"landing-{part}"))
        stream = trip_streams.file_stream(spark, str(tmp_path / f"landing-{part}"), schemas.TAXI_TRIPS)
        before = set(map(str, table.read().collect()))
        trip_streams.stream_trip_load(spark, stream, table, str(tmp_path / f"checkpoint-{part}"))
        after = set(map(str, table.read().collect()))
        assert before < after


def test_one_day_is_read_from_its_partition(spark, small_dir, tmp_path):
    table = TripBronzeTable(spark, str(tmp_path / "bronze"))
    loads.load_trips(spark.read.parquet(f"{small_dir}/taxi_trips.parquet"), table)
    day = table.partition_counts().orderBy("partition_day").first()
    rows = table.read_day(str(day.partition_day))
    assert rows.count() == day.row_count
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = table.read_day(str(day.partition_day))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(trip_start_day#\d+ = ", plan)


def test_very_long_chunks_end_with_the_request(spark):
    request = [(1, dt.date(2023, 1, 1), dt.date(2023, 3, 1), 2**31 - 1)]
    requests = spark.createDataFrame(request, "request_id long, start_date date, end_date date, chunk_days int")
    chunks = weather.backfill_chunks(requests).collect()
    assert [tuple(c) for c in chunks] == [(1, 1, dt.date(2023, 1, 1), dt.date(2023, 3, 1))]


def test_code_table_may_be_of_any_size(spark, tmp_path):
    codes = spark.range(10_001).selectExpr("id AS weather_code", "'text' AS description", "'Rain' AS category")
    assert loads.load_code_table(spark, codes, str(tmp_path / "codes")).count() == 10_001

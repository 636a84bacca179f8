"""Per-taxi and per-day trip analyses against reference SQL and brute force."""

from __future__ import annotations

import datetime as dt

import pytest

from rainfare.plans import fleet, models
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (fleet.taxi_daily_activity, fleet.TAXI_DAILY_ACTIVITY_SQL, 1e-9),
    (fleet.taxi_shift_sessions, fleet.TAXI_SHIFT_SESSIONS_SQL, 1e-9),
    (fleet.overlapping_taxi_trips, fleet.OVERLAPPING_TAXI_TRIPS_SQL, 1e-9),
    (fleet.company_daily_share, fleet.COMPANY_DAILY_SHARE_SQL, 1e-9),
    (fleet.longest_trips_per_day, fleet.LONGEST_TRIPS_PER_DAY_SQL, 1e-9),
    (fleet.duration_percentiles_by_day, fleet.DURATION_PERCENTILES_BY_DAY_SQL, 1e-9),
    (fleet.trip_duration_anomalies, fleet.TRIP_DURATION_ANOMALIES_SQL, 1e-9),
    (fleet.heavy_hitter_taxis, fleet.HEAVY_HITTER_TAXIS_SQL, 1e-9),
]


@pytest.fixture(scope="module")
def staged(spark, tables_dir):
    # Left cached, the trips would show up in the plans that other tests inspect.
    trips = models.stg_taxi_trips_from_tables(spark, tables_dir).cache()
    yield trips
    trips.unpersist()


@pytest.mark.parametrize("query,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(staged, duck, query, sql, tol):
    df = query(staged)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, sql, df.columns), tolerance=tol)


def _trip(key, taxi, start, seconds):
    return (key, taxi, start, seconds)


def test_shifts_and_overlaps_on_small_rows(spark):
    t0 = dt.datetime(2023, 6, 1, 8, 0)
    h = dt.timedelta(hours=1)
    rows = [
        _trip("a", "x", t0, 3600),
        _trip("b", "x", t0 + 0.5 * h, 600),  # inside a
        _trip("c", "x", t0 + 0.5 * h, 60),  # same start as b
        _trip("d", "x", t0 + 6.5 * h, 60),  # 6 h after b and c: same shift
        _trip("e", "x", t0 + 13 * h, 60),  # 6.5 h after d: new shift
        _trip(None, "x", t0 + 13 * h, 90000),  # NULL key, spans buckets
        _trip("f", "x", t0 + 30 * h, 60),  # inside the NULL-key trip
        _trip("long", "y", t0, 10**14),  # far longer than any bucket
        _trip("later", "y", t0 + 9000 * h, 60),
        _trip("g", None, t0, 60),
        _trip("h", None, t0, 60),  # NULL taxi: not compared
    ]
    df = spark.createDataFrame(
        rows, "unique_key string, taxi_id string, trip_start_timestamp timestamp_ntz, trip_seconds bigint"
    )
    shifts = {(r.taxi_id, r.shift_no): r for r in fleet.taxi_shift_sessions(df).collect()}
    assert shifts[("x", 1)].trip_count == 4
    assert shifts[("x", 2)].trip_count == 2
    assert shifts[("x", 3)].trip_count == 1
    assert shifts[(None, 1)].trip_count == 2
    pairs = {(r.unique_key_a, r.unique_key_b): r.overlap_seconds for r in fleet.overlapping_taxi_trips(df).collect()}
    assert pairs == {
        ("a", "b"): 600,
        ("a", "c"): 60,
        ("b", "c"): 60,
        ("e", None): 60,
        ("f", None): 60,
        ("later", "long"): 60,
    }


def test_distinct_taxi_estimates_within_five_percent(staged):
    from pyspark.sql import functions as F

    exact = {
        r.trip_date: (r.n, r.trips)
        for r in staged.groupBy("trip_date")
        .agg(F.count_distinct("taxi_id").alias("n"), F.count(F.lit(1)).alias("trips"))
        .collect()
    }
    est = fleet.approx_distinct_taxis_per_day(staged).collect()
    assert len(est) == len(exact)
    for r in est:
        n, trips = exact[r.trip_date]
        assert r.trip_count == trips
        assert abs(r.est_distinct_taxis - n) <= 0.05 * n

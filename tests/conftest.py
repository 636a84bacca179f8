"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from rainfare.plans import models

TABLE_NAMES = [
    "taxi_trips",
    "trip_bronze",
    "weather_daily",
    "weather_codes",
    "weather_payloads",
    "backfill_requests",
    "weather_archive",
    "taxi_trips_later",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rainfare-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rainfare-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return sf_dir("odd")


def duck_for(folder: str, spark: SparkSession | None = None):
    """DuckDB views of the stored tables and, given a session, of the tables that the models build of them."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    if spark is not None:
        for name in ("stg_taxi_trips", "stg_weather", "taxi_weather_joined", "agg_trip_duration_by_weather"):
            con.register(name, getattr(models, f"{name}_from_tables")(spark, folder).toArrow())
    return con


@pytest.fixture(scope="session")
def duck(spark, tables_dir):
    return duck_for(tables_dir, spark)


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    cols = rel.columns
    idx = [cols.index(c) for c in columns]
    out = []
    for r in rel.fetchall():
        vals = []
        for i in idx:
            v = r[i]
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual, expected, tolerance=1e-9, digits=6):
    """Multiset equality of row tuples, floats compared within ``tolerance``."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted((tuple(_norm(v, digits) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, (float, int)) and not isinstance(ve, bool):
                assert va == ve or abs(va - ve) <= tolerance, (ra, re_)
            else:
                assert va == ve, (ra, re_)

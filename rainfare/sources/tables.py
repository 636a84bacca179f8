"""Readers for the stored tables under their declared schemas.

A table is either a single Parquet file ``<folder>/<name>.parquet`` or a
directory of Parquet files, possibly partitioned (for instance bronze trips
by start day). Readers always return the declared columns in declared order,
so partition and bookkeeping columns never leak into results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainfare import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table at ``path`` and project it onto the declared schema of ``name``."""
    declared = schemas.TABLE_SCHEMAS[name]
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a folder of tables."""
    return read_declared(spark, table_path(tables_dir, name), name)


def trip_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_trips")


def later_trip_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source's next extract: new trips, corrections and repeats."""
    return read_table(spark, tables_dir, "taxi_trips_later")


def weather_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_archive")


def trip_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_bronze")


def weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_daily")


def weather_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_codes")


def weather_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_payloads")


def backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "backfill_requests")


def read_weather_json(spark: SparkSession, path: str) -> DataFrame:
    """Weather rows stored as JSON lines, typed by the declared 14-column schema.

    ISO date and timestamp strings become ``date`` and ``timestamp`` values;
    a row that does not fit the schema fails the read instead of loading as NULLs.
    """
    return (
        spark.read.schema(schemas.WEATHER_DAILY)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
        .select(*schemas.WEATHER_COLUMNS)
    )

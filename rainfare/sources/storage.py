"""Stored layouts of the bronze tables and the writes that change them.

Bronze trips
    ``<path>/trip_start_day=<day>/load_id=<id>.<attempt>/part-*.parquet``.
    A load is visible once an empty file ``<path>/_loads/<id>.<attempt>``
    exists, which is created after its last row is stored. So a load appears
    as a whole or not at all, wherever it was stopped, and re-running it with
    the same id replaces its earlier attempt instead of appending twice.
    Reading one day is a partition filter. An optional *seed* (a table
    written by another system, such as an existing Parquet export) is read as
    part of the table, so loading into an existing table never has to copy it.

Bronze weather
    ``<path>/month=<first day>/part-*.parquet``, or ``day=<date>`` if so
    chosen. An upsert rewrites only the partitions its batch touches, after materialising the merged rows in the
    shared checkpoint folder, so a failed write can be retried from them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainfare import schemas
from rainfare.functions.columns import trip_date
from rainfare.operators.weather import upsert_by_key
from rainfare.session import shared_folder
from rainfare.sources.tables import read_declared

DAY_PARTITION = "trip_start_day"
LOAD_PARTITION = "load_id"
#: Folder of a trip table's markers; the underscore hides it from readers of the data.
FINISHED_LOADS = "_loads"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, at once or not at all."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, False).close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder; none if it doesn't exist."""
    if not path_exists(spark, folder):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` to ``path`` and return the number of rows stored there."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def new_load_id() -> str:
    """A sortable, unique id for one load run."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass
class LoadResult:
    load_id: str
    rows: int


class TripBronzeTable:
    """The bronze trip table: day-partitioned loads, plus an optional read-only seed."""

    def __init__(self, spark: SparkSession, path: str, seed_path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.seed_path = seed_path

    def load_ids(self) -> dict[str, str]:
        """Each finished load with the partition that holds its newest finished attempt."""
        return {name.rpartition(".")[0]: name for name in file_names(self.spark, f"{self.path}/{FINISHED_LOADS}")}

    def _rows(self, loads: dict[str, str] | None = None) -> DataFrame:
        """The stored rows of finished loads, all by default, with their partitions."""
        partitions = [T.StructField(DAY_PARTITION, T.DateType()), T.StructField(LOAD_PARTITION, T.StringType())]
        stored = T.StructType([*schemas.TRIP_BRONZE.fields, *partitions])
        names = list((self.load_ids() if loads is None else loads).values())
        if not names:
            # The filter lets Spark see that there are no rows, and leave out joins with them.
            return self.spark.createDataFrame([], stored).where(F.lit(False))
        # The declared schema also reads a table that has had only empty loads.
        return self.spark.read.schema(stored).parquet(self.path).where(F.col(LOAD_PARTITION).isin(names))

    def read_loads(self, prefix: str = "") -> DataFrame:
        """The rows of all finished loads whose id begins with ``prefix``, without the seed's."""
        loads = {load: name for load, name in self.load_ids().items() if load.startswith(prefix)}
        return self._rows(loads).select(*schemas.BRONZE_COLUMNS)

    def read(self, exclude_load: str | None = None) -> DataFrame:
        """All rows, in the 23 bronze columns; optionally without one load's rows."""
        loads = self._rows({load: name for load, name in self.load_ids().items() if load != exclude_load})
        loads = loads.select(*schemas.BRONZE_COLUMNS)
        if self.seed_path is None:
            return loads
        return read_declared(self.spark, self.seed_path, "trip_bronze").unionByName(loads)

    def read_load(self, load_id: str) -> DataFrame:
        """The rows one load appended; none before it has finished."""
        return self._rows({load: name for load, name in self.load_ids().items() if load == load_id}).select(
            *schemas.BRONZE_COLUMNS
        )

    def read_day(self, day: str) -> DataFrame:
        """The rows of one start-day partition (seed rows of that day included)."""
        wanted = F.lit(day).cast("date")
        rows = self._rows().where(F.col(DAY_PARTITION) == wanted).select(*schemas.BRONZE_COLUMNS)
        if self.seed_path is None:
            return rows
        seed = read_declared(self.spark, self.seed_path, "trip_bronze")
        return seed.where(trip_date("trip_start_timestamp") == wanted).unionByName(rows)

    def write_load(self, rows: DataFrame, load_id: str) -> int:
        """Write ``rows`` as load ``load_id``, all or nothing; returns the number of rows written.

        The rows are rebalanced on the day column, which lets adaptive
        execution split a very large day over several tasks and merge small
        ones, so the table gets neither one giant file nor thousands of tiny
        ones.
        """
        name = f"{load_id}.{new_load_id()}"
        staged = (
            rows.select(*schemas.BRONZE_COLUMNS)
            .withColumn(DAY_PARTITION, trip_date("trip_start_timestamp"))
            .withColumn(LOAD_PARTITION, F.lit(name))
            .hint("rebalance", DAY_PARTITION)
        )
        staged.write.mode("append").partitionBy(DAY_PARTITION, LOAD_PARTITION).parquet(self.path)
        create_marker(self.spark, f"{self.path}/{FINISHED_LOADS}/{name}")
        return self.read_load(load_id).count()

    def partition_counts(self) -> DataFrame:
        """Rows per start-day partition, counted from the stored partitions."""
        return self._rows().groupBy(F.col(DAY_PARTITION).cast("date").alias("partition_day")).agg(
            F.count(F.lit(1)).alias("row_count")
        )


class WeatherTable:
    """The bronze weather table, partitioned by the month of its dates, or by day."""

    def __init__(self, spark: SparkSession, path: str, partition: str = "month"):
        if partition not in ("month", "day"):
            raise ValueError(f"weather is partitioned by month or day, not by {partition}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition = partition

    def _partition_of_date(self) -> Column:
        return F.trunc("date", "month") if self.partition == "month" else F.col("date")

    def exists(self) -> bool:
        """Whether any partition is stored; a table written from no rows has a folder but no partitions."""
        return any(name.startswith(f"{self.partition}=") for name in file_names(self.spark, self.path))

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], schemas.WEATHER_DAILY)
        return read_declared(self.spark, self.path, "weather_daily")

    def read_partitions(self, values: list) -> DataFrame:
        """Rows of the given months or days only; the partition filter prunes all other files."""
        if not self.exists():
            return self.spark.createDataFrame([], schemas.WEATHER_DAILY)
        stored = self.spark.read.parquet(self.path).where(F.col(self.partition).isin(values))
        return stored.select(*[stored[f.name].cast(f.dataType).alias(f.name) for f in schemas.WEATHER_DAILY.fields])

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as the whole table (replacing any earlier contents)."""
        self._write(rows.select(*schemas.WEATHER_COLUMNS), dynamic=False)

    def _write(self, rows: DataFrame, dynamic: bool) -> None:
        staged = rows.withColumn(self.partition, self._partition_of_date()).hint("rebalance", self.partition)
        writer = staged.write.mode("overwrite").partitionBy(self.partition)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(self.path)

    def upsert(self, batch: DataFrame) -> int:
        """Merge ``batch`` on date; returns the number of batch rows submitted.

        The batch must not hold a NULL or repeated date; an empty batch
        writes nothing. Only the partitions the batch touches are rewritten.
        """
        batch = batch.select(*schemas.WEATHER_COLUMNS)
        # One pass: rows, NULL dates and distinct dates per touched partition (one row for each).
        touched = batch.groupBy(self._partition_of_date().alias("value")).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("date").isNull()).alias("null_dates"),
            F.count_distinct("date").alias("dates"),
        ).collect()
        n = sum(r.n for r in touched)
        if n == 0:
            return 0
        null_dates = sum(r.null_dates for r in touched)
        if null_dates:
            raise ValueError(f"weather batch has {null_dates} row(s) with a NULL date")
        if sum(r.dates for r in touched) != n:
            raise ValueError("weather batch repeats a date")
        stored = self.read_partitions([r.value for r in touched])
        merged = upsert_by_key(stored, batch, key="date").select(*schemas.WEATHER_COLUMNS)
        shared_folder(self.spark)
        merged = merged.checkpoint(eager=True)
        self._write(merged, dynamic=True)
        return int(n)


class DailyReportTable:
    """The stored daily report, of which single days can be replaced.

    A refresh adds the new rows of some days beside a list of those days, and
    counts once its marker exists. Reading takes each day from its newest
    refresh, so all other days' files stay as they are, and a day that has lost
    its last trip disappears.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def replace_days(self, rows: DataFrame, days: DataFrame) -> None:
        """Make ``rows`` the report of all ``days`` (one ``trip_date`` each); they hold no others."""
        refresh = new_load_id()
        rows.write.parquet(f"{self.path}/rows/refresh={refresh}")
        days.select("trip_date").write.parquet(f"{self.path}/days/refresh={refresh}")
        create_marker(self.spark, f"{self.path}/finished/{refresh}")

    def read(self) -> DataFrame:
        finished = F.col("refresh").isin(file_names(self.spark, f"{self.path}/finished"))
        days = self.spark.read.parquet(f"{self.path}/days").where(finished)
        newest = days.groupBy(F.col("trip_date").alias("_day")).agg(F.max("refresh").alias("_refresh"))
        rows = self.spark.read.parquet(f"{self.path}/rows").where(finished)
        current = rows["trip_date"].eqNullSafe(newest["_day"]) & (rows["refresh"] == newest["_refresh"])
        return rows.join(newest, current).drop("_day", "_refresh", "refresh")


class VersionedTable:
    """A small table rewritten once per micro-batch as ``<path>/v=<batch id>``.

    A micro-batch reads the newest complete version older than itself and
    writes its own version in full. Replaying a batch after a failure
    rewrites the same version from the same input, so results never count a
    batch twice. Versions older than the newest few are left for cleanup.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        names = [name for name in file_names(self.spark, self.path) if name.startswith("v=")]
        return sorted(int(name[2:]) for name in names if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"))

    def latest(self, before: int | None = None) -> DataFrame | None:
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/v={versions[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")

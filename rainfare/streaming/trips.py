"""Streaming trip jobs: the incremental bronze load and incrementally maintained daily stats.

Both read landed Parquet files with the file stream source and process them
in micro-batches under a checkpoint, so a restart neither repeats nor skips
input files.

Trip stream load
    Each micro-batch keeps the window's records whose key is NULL or absent
    from the bronze table *as it stood when the stream began* (a snapshot of
    its keys is written once, beside the checkpoint), and appends them as
    load ``stream-<stream id>-<batch id>``; the stream id lies beside the checkpoint too. A replayed batch overwrites its own load
    partitions, so it is never appended twice.

Daily stats
    Each micro-batch merges its records with the current newest record of
    the keys it touches (kept in a key-bucketed log of picks, see
    ``NewestPicks``), using the same newest-record rule as the batch model.
    Keys whose pick changed give a retraction of the old pick and an
    insertion of the new one; their per-day contributions are folded into a
    per-day state table: a histogram of durations in hundredths (so minimum
    and maximum survive retractions) with exact decimal sums. The result
    table is rebuilt from that state and the day's weather after every
    batch. Everything runs in the JVM; no per-key Python is involved.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainfare import schemas
from rainfare.functions.columns import duration_minutes, half_up_ratio, hundredths
from rainfare.operators import aggregates, trips
from rainfare.plans import loads, models
from rainfare.session import run_folder
from rainfare.sources import tables
from rainfare.sources.storage import TripBronzeTable, VersionedTable, is_folder, path_exists

STREAM_LOAD_PREFIX = "stream-"

log = logging.getLogger(__name__)


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Parquet files landing in ``folder`` (and, if ``recursive``, its subfolders) as a stream."""
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A stored table as a stream, be it a single file or a folder of files."""
    path = tables.table_path(tables_dir, name)
    if is_folder(spark, path):
        return file_stream(spark, path, schema)
    return file_stream(spark, tables_dir, schema, f"{name}.parquet")


# ---- trip stream load ----------------------------------------------------------------


@dataclass
class StreamRun:
    checkpoint: str
    batches: int


def start_key_snapshot(spark: SparkSession, table: TripBronzeTable, path: str) -> DataFrame:
    """Keys of the bronze table when the stream first started (written once, then reused)."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        table.read().select("unique_key").where(F.col("unique_key").isNotNull()).distinct().write.mode(
            "overwrite"
        ).parquet(path)
    return spark.read.parquet(path)


def stream_id(spark: SparkSession, path: str) -> str:
    """The id of the stream whose checkpoint this is (drawn once, then reused)."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(uuid.uuid4().hex[:12],)], "id string").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first().id


def stream_trip_load(
    spark: SparkSession,
    source: DataFrame,
    table: TripBronzeTable,
    checkpoint: str,
    batch_log: str | None = None,
    on_batch: Callable[[int], None] | None = None,
) -> StreamRun:
    """Run the trip load over every available source file, one micro-batch at a time.

    With ``batch_log``, the rows each batch read and appended are kept there (see
    ``batch_counts``). ``on_batch(batch_id)`` is called after a batch's writes and
    before the stream commits it.
    """
    keys = start_key_snapshot(spark, table, f"{checkpoint}/start_keys")
    prefix = f"{STREAM_LOAD_PREFIX}{stream_id(spark, f'{checkpoint}/stream_id')}-"
    batches = []

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows = loads.trips_to_append(batch, keys)
        written = table.write_load(rows, f"{prefix}{batch_id:010d}")
        log.info("Trip stream: batch %d appended %d record(s)", batch_id, written)
        if batch_log:
            # A batch that runs again after a stop replaces its own entry.
            counts = batch.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("rows_appended", F.lit(written).cast("long"))
            counts.write.mode("overwrite").parquet(f"{batch_log}/batch_id={batch_id}")
        batches.append(batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    query = (
        source.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return StreamRun(checkpoint, len(batches))


def batch_counts(spark: SparkSession, batch_log: str) -> DataFrame:
    """``batch_no, rows_read, rows_appended`` of every batch of a stream load, numbered from 1."""
    logged = spark.read.schema("rows_read long, rows_appended long, batch_id long").parquet(batch_log)
    return logged.select((F.col("batch_id") + 1).alias("batch_no"), "rows_read", "rows_appended")


def trip_load_batch_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream taxi_trips and then taxi_trips_later into bronze, one batch each; rows read and appended.

    The extracts land one after the other in the folder that the stream watches.
    """
    folder = run_folder(spark, "trip-load-batches")
    table = TripBronzeTable(spark, f"{folder}/trip_bronze", seed_path=tables.table_path(tables_dir, "trip_bronze"))
    for name in ("taxi_trips", "taxi_trips_later"):
        tables.read_table(spark, tables_dir, name).write.parquet(f"{folder}/landing/{name}")
        source = file_stream(spark, f"{folder}/landing", schemas.TAXI_TRIPS, recursive=True)
        stream_trip_load(spark, source, table, f"{folder}/checkpoint", f"{folder}/batch_log")
    return batch_counts(spark, f"{folder}/batch_log")


def stream_loaded_rows(table: TripBronzeTable) -> DataFrame:
    """Every row the stream appended, across its micro-batches."""
    return table.read_loads(STREAM_LOAD_PREFIX)


def trip_stream_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream taxi_trips into (a fresh table seeded with) trip_bronze; return the appended rows."""
    folder = run_folder(spark, "trip-stream-load")
    table = TripBronzeTable(spark, f"{folder}/trip_bronze", seed_path=tables.table_path(tables_dir, "trip_bronze"))
    source = table_stream(spark, tables_dir, "taxi_trips", schemas.TAXI_TRIPS)
    stream_trip_load(spark, source, table, f"{folder}/checkpoint", f"{folder}/batch_log")
    return stream_loaded_rows(table)


# ---- daily stats ---------------------------------------------------------------------

PICK_BUCKETS = 32

#: Counts of values that an exact sum can't hold.
ODD_COUNTS = ["inf_miles", "nan_totals", "high_totals", "low_totals"]


def key_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("unique_key"), F.lit(buckets)).cast("int")


class NewestPicks:
    """Each key's current newest record, as a log partitioned by key bucket and micro-batch.

    A micro-batch appends the picks that changed in it under ``batch=<id>``;
    the current pick of a key is its newest logged pick. Reads are limited
    to the buckets a micro-batch touches (partition pruning) and to earlier
    micro-batches, so replaying a batch sees exactly what its first attempt
    saw, and rewriting its own partitions makes the replay idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = PICK_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def current(self, keys: DataFrame, buckets: list[int], before_batch: int) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        log = self.spark.read.parquet(self.path).where(
            F.col("bucket").isin(buckets) & (F.col("batch") < before_batch)
        )
        k = keys.select(F.col("unique_key").alias("_k"))
        mine = log.join(k, log["unique_key"].eqNullSafe(k["_k"]), "left_semi")
        return trips.latest_per_key(mine.select(*schemas.BRONZE_COLUMNS))

    def append(self, picks: DataFrame, batch_id: int) -> None:
        (
            picks.withColumn("bucket", key_bucket(self.buckets))
            .withColumn("batch", F.lit(batch_id))
            .hint("rebalance", "bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch")
            .parquet(self.path)
        )


def pick_changes(old: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Signed records: -1 for a key's previous pick, +1 for its new pick, where they differ."""
    cols = schemas.BRONZE_COLUMNS
    records = batch.select(*cols)
    if old is None:
        return trips.latest_per_key(records).withColumn("_sign", F.lit(1))
    new = trips.latest_per_key(old.unionByName(records))
    prior = old.select(*[F.col(c).alias(f"_o_{c}") for c in cols])
    unchanged = [new[c].eqNullSafe(prior[f"_o_{c}"]) for c in cols]
    added = new.join(prior, unchanged, "left_anti")
    changed = added.select(F.col("unique_key").alias("_k"))
    removed = prior.join(changed, prior["_o_unique_key"].eqNullSafe(changed["_k"]), "left_semi").select(
        *[F.col(f"_o_{c}").alias(c) for c in cols]
    )
    return added.withColumn("_sign", F.lit(1)).unionByName(removed.withColumn("_sign", F.lit(-1)))


def day_contributions(deltas: DataFrame) -> DataFrame:
    """Signed per-(day, duration) contributions of the newest valid record of each side."""
    signed = []
    # NaN and infinite values have no exact sum; they are counted, and decide the day's mean.
    total, infinite = F.col("trip_total"), F.lit(float("inf"))
    odd_values = {
        "inf_miles": F.col("trip_miles") == infinite,
        "nan_totals": F.isnan(total),
        "high_totals": total == infinite,
        "low_totals": total == -infinite,
    }
    finite_total = F.when(~F.isnan(total) & (F.abs(total) != infinite), total)
    finite_miles = F.when(F.col("trip_miles") != infinite, F.col("trip_miles"))
    nothing = F.lit(0).cast("decimal(38,12)")
    for sign in (-1, 1):
        # Each side already holds one pick per key, so only validation and typing remain.
        side = deltas.where(F.col("_sign") == sign).drop("_sign")
        picked = trips.staging_projection(trips.valid_trip_filter(side)).withColumn(
            "duration_minutes", duration_minutes("trip_seconds")
        )
        signed.append(picked.select(
            "trip_date",
            hundredths("duration_minutes").alias("dur_h"),
            F.lit(sign).cast("long").alias("n"),
            (F.lit(sign) * F.coalesce(finite_miles.cast("decimal(38,12)"), nothing)).alias("sum_miles"),
            F.when(F.col("trip_total").isNotNull(), F.lit(sign)).otherwise(0).cast("long").alias("n_total"),
            (F.lit(sign) * F.coalesce(finite_total.cast("decimal(38,12)"), nothing)).alias("sum_total"),
            *[F.when(odd, F.lit(sign)).otherwise(0).cast("long").alias(name) for name, odd in odd_values.items()],
        ))
    return signed[0].unionByName(signed[1])


def fold_day_state(previous: DataFrame | None, contributions: DataFrame) -> DataFrame:
    """Add signed contributions to the per-(day, duration) state; drop emptied cells."""
    both = contributions if previous is None else previous.unionByName(contributions)
    return (
        both.groupBy("trip_date", "dur_h")
        .agg(
            F.sum("n").cast("long").alias("n"),
            F.sum("sum_miles").cast("decimal(38,12)").alias("sum_miles"),
            F.sum("n_total").cast("long").alias("n_total"),
            F.sum("sum_total").cast("decimal(38,12)").alias("sum_total"),
            *[F.sum(name).cast("long").alias(name) for name in ODD_COUNTS],
        )
        .where(F.col("n") != 0)
    )


def daily_stats_from_state(state: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """The daily report rows from the per-day state and the day's weather rows."""
    days = state.groupBy("trip_date").agg(
        F.sum("n").alias("trip_count"),
        F.sum(F.col("dur_h") * F.col("n")).alias("_h"),
        F.min("dur_h").alias("_min_h"),
        F.max("dur_h").alias("_max_h"),
        F.sum("sum_miles").alias("_miles"),
        F.sum("n_total").alias("_n_total"),
        F.sum("sum_total").alias("_total"),
        *[F.sum(name).alias(name) for name in ODD_COUNTS],
    )
    # Weather rows equal in every grouping key form one group whose trips count once per row.
    weather_keys = aggregates.DAILY_WEATHER_KEYS[1:]
    weather = staged_weather.groupBy("date", *weather_keys).agg(F.count(F.lit(1)).alias("_copies"))
    joined = days.join(weather, days["trip_date"] == weather["date"], "left")
    return joined.select(
        *aggregates.DAILY_WEATHER_KEYS,
        (F.col("trip_count") * F.coalesce(F.col("_copies"), F.lit(1))).cast("long").alias("trip_count"),
        half_up_ratio(F.col("_h"), F.col("trip_count")).alias("avg_duration_minutes"),
        F.round(F.col("_min_h") / F.lit(100.0), 2).alias("min_duration_minutes"),
        F.round(F.col("_max_h") / F.lit(100.0), 2).alias("max_duration_minutes"),
        F.when(F.col("inf_miles") > 0, F.lit(float("inf")))
        .otherwise(F.round((F.col("_miles") / F.col("trip_count")).cast("double"), 2))
        .alias("avg_trip_miles"),
        F.when((F.col("nan_totals") > 0) | ((F.col("high_totals") > 0) & (F.col("low_totals") > 0)), F.lit(float("nan")))
        .when(F.col("high_totals") > 0, F.lit(float("inf")))
        .when(F.col("low_totals") > 0, F.lit(float("-inf")))
        .when(F.col("_n_total") > 0, F.round((F.col("_total") / F.col("_n_total")).cast("double"), 2))
        .alias("avg_trip_total"),
    )


def stream_daily_stats(
    spark: SparkSession,
    bronze_stream: DataFrame,
    staged_weather: DataFrame,
    folder: str,
    on_batch=None,
) -> VersionedTable:
    """Maintain the daily report while bronze records stream in; returns the result table.

    ``on_batch(batch_id)`` is called after a batch's tables are written and
    before the stream commits it (for progress reporting).
    """
    state = VersionedTable(spark, f"{folder}/day_state")
    result = VersionedTable(spark, f"{folder}/daily_stats")
    picks = NewestPicks(spark, f"{folder}/newest_picks")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is written once, so the steps below never read the source twice.
        landed = f"{folder}/batches/batch={batch_id}"
        batch.select(*schemas.BRONZE_COLUMNS).write.mode("overwrite").parquet(landed)
        records = spark.read.parquet(landed)
        keys = records.select("unique_key").distinct()
        # One row per touched bucket: at most the configured bucket count.
        touched = [r[0] for r in keys.select(key_bucket(picks.buckets)).distinct().collect()]
        old = picks.current(keys, touched, batch_id)
        deltas_path = f"{folder}/deltas/batch={batch_id}"
        pick_changes(old, records).write.mode("overwrite").parquet(deltas_path)
        deltas = spark.read.parquet(deltas_path)
        picks.append(deltas.where(F.col("_sign") == 1).drop("_sign"), batch_id)
        previous = state.latest(before=batch_id)
        state.write(fold_day_state(previous, day_contributions(deltas)), batch_id)
        result.write(daily_stats_from_state(state.latest(before=batch_id + 1), staged_weather), batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    query = (
        bronze_stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return result


def trip_stream_daily_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream trip_bronze through the incremental daily report; return the final report."""
    folder = run_folder(spark, "trip-stream-daily-stats")
    stream = table_stream(spark, tables_dir, "trip_bronze", schemas.TRIP_BRONZE)
    weather = models.stg_weather_from_tables(spark, tables_dir)
    result = stream_daily_stats(spark, stream, weather, folder)
    latest = result.latest()
    if latest is None:
        return models.agg_trip_duration_by_weather(models.taxi_weather_joined(
            models.stg_taxi_trips(spark.createDataFrame([], schemas.TRIP_BRONZE)), weather))
    return latest

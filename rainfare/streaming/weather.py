"""Streaming weather ingest: landed replies upserted into bronze weather as they arrive.

Each micro-batch of newly landed payload files is validated (unusable
replies go to a quarantine table with their defect), flattened, and reduced
to the newest value per date. A per-date table of the fetch already applied
(fetch time, payload id), versioned per micro-batch, decides which dates
move forward: an older fetch arriving late never overwrites a newer one,
while a correction for any old date applies (there is no lateness limit).
The chosen rows are upserted on date; a replayed micro-batch computes the
same rows from the same applied version and writes the same values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.functions.columns import previous_day
from rainfare.operators import weather
from rainfare.plans import weather as wplans
from rainfare.session import run_folder, shared_folder
from rainfare.sources import tables
from rainfare.sources.storage import VersionedTable, WeatherTable
from rainfare.streaming.trips import table_stream


def newer_than_applied(newest: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Rows whose (fetched_at, payload_id) is newer than the fetch applied for their date."""
    if applied is None:
        return newest
    a = applied.select(
        F.col("date").alias("_a_date"), F.col("fetched_at").alias("_a_at"), F.col("payload_id").alias("_a_id")
    )
    # One row per date already applied.
    joined = newest.join(a, newest["date"] == a["_a_date"], "left")
    newer = (
        F.col("_a_date").isNull()
        | (F.col("fetched_at") > F.col("_a_at"))
        | ((F.col("fetched_at") == F.col("_a_at")) & (F.col("payload_id") > F.col("_a_id")))
    )
    return joined.where(newer).drop("_a_date", "_a_at", "_a_id")


def fold_applied(applied: DataFrame | None, chosen: DataFrame) -> DataFrame:
    """The applied-fetch table after ``chosen`` rows were written."""
    rows = chosen.select("date", "fetched_at", "payload_id")
    both = rows if applied is None else applied.unionByName(rows)
    order = Window.partitionBy("date").orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    return both.withColumn("_r", F.row_number().over(order)).where("_r = 1").drop("_r")


def ingest_weather_stream(
    spark: SparkSession,
    payload_stream: DataFrame,
    codes: DataFrame,
    table: WeatherTable,
    folder: str,
    load_time: dt.datetime | None = None,
    on_batch=None,
) -> int:
    """Process every landed payload file under the checkpoint in ``folder``; returns batches run.

    ``on_batch(batch_id, rows_upserted)`` is called after a batch's writes
    and before the stream commits it (for progress reporting).
    """
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    shared_folder(spark)
    applied = VersionedTable(spark, f"{folder}/applied_fetches")
    runs = []

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        landed = f"{folder}/batches/batch={batch_id}"
        batch.write.mode("overwrite").parquet(landed)
        payloads = spark.read.parquet(landed)
        wplans.payload_validation_report(payloads).where(F.col("status") != "ok").write.mode(
            "overwrite"
        ).parquet(f"{folder}/quarantine/batch={batch_id}")
        newest = weather.newest_per_date(wplans.weather_payload_flatten(payloads, codes))
        before = applied.latest(before=batch_id)
        chosen = newer_than_applied(newest, before).checkpoint(eager=True)
        rows = table.upsert(weather.weather_rows(chosen, F.lit(load_time)))
        applied.write(fold_applied(before, chosen), batch_id)
        spark.createDataFrame([(batch_id, rows)], "batch_id long, rows_upserted long").write.mode(
            "overwrite"
        ).parquet(f"{folder}/batch_log/batch_id={batch_id}")
        runs.append(batch_id)
        if on_batch is not None:
            on_batch(batch_id, rows)

    query = (
        payload_stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(runs)


def daily_request(spark: SparkSession, run_date: dt.date | str) -> DataFrame:
    """The daily run's request: the day before the run date, as a one-day range."""
    day = F.lit(str(run_date)).cast("date")
    return spark.range(1).select(
        F.lit(schemas.DEFAULT_LATITUDE).alias("latitude"),
        F.lit(schemas.DEFAULT_LONGITUDE).alias("longitude"),
        previous_day(day).alias("start_date"),
        previous_day(day).alias("end_date"),
        F.lit(schemas.DEFAULT_TIMEZONE).alias("timezone"),
    )


def land_daily_weather(
    spark: SparkSession,
    run_date: dt.date | str,
    landing_path: str,
    transport=None,
) -> DataFrame:
    """The daily run: fetch the day before ``run_date`` and land the reply for the ingest stream.

    Asks the public archive unless another ``transport`` is given.
    Each run lands its reply as new files under ``landing_path``; the
    streaming ingest picks them up on its next trigger. An error of the archive
    is landed too, and then fails the run.
    """
    from rainfare.sources import weather_archive

    request = daily_request(spark, run_date).select(
        F.lit(0).cast("long").alias("request_id"),
        F.lit(1).cast("long").alias("chunk_no"),
        F.col("start_date").alias("chunk_start"),
        F.col("end_date").alias("chunk_end"),
    )
    fetched = weather_archive.fetch_payloads(
        weather_archive.chunk_requests(request), transport=transport or weather_archive.http_transport()
    )
    payloads = fetched.select(*schemas.WEATHER_PAYLOADS.fieldNames())
    run_folder_name = f"{landing_path.rstrip('/')}/run_date={run_date}"
    payloads.write.mode("append").parquet(run_folder_name)
    landed = spark.read.parquet(run_folder_name)
    wplans.require_usable(landed)
    return landed


def daily_weather_ingest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream weather_payloads into a copy of weather_daily; return the table at the end."""
    folder = run_folder(spark, "daily-weather-ingest")
    table = WeatherTable(spark, f"{folder}/weather_daily")
    table.create(tables.weather_daily(spark, tables_dir))
    stream = table_stream(spark, tables_dir, "weather_payloads", schemas.WEATHER_PAYLOADS)
    ingest_weather_stream(spark, stream, tables.weather_codes(spark, tables_dir), table, folder)
    return table.read()


# ---- reference SQL (DuckDB dialect) used by the tests ------------------------------

INGESTED_VALUES_SQL = f"""WITH {wplans._NEWEST_SQL}
SELECT w.date, """ + ", ".join(
    f"CASE WHEN nw.date IS NULL THEN w.{c} ELSE nw.{c} END AS {c}" for c in schemas.WEATHER_COLUMNS[1:12]
) + """ FROM weather_daily w LEFT JOIN nw USING (date)
UNION ALL
SELECT nw.date, """ + ", ".join(f"nw.{c}" for c in schemas.WEATHER_COLUMNS[1:12]) + """
FROM nw WHERE nw.date NOT IN (SELECT date FROM weather_daily)
"""

"""Weather operators: code labels, payload validation and flattening, newest values, upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.functions.columns import decode_weather_code


# Reply body as far as the loader reads it: parallel arrays under "daily".
# Codes are read as doubles ("61.0" would null an integer array) and cast later.
BODY_SCHEMA = "daily struct<time: array<string>, " + ", ".join(
    f"{m}: array<double>" for m in schemas.DAILY_FIELDS
) + ">"

FLATTENED_COLUMNS = [
    "payload_id",
    "fetched_at",
    "date",
    "temperature_2m_max_c",
    "temperature_2m_min_c",
    "temperature_2m_mean_c",
    "precipitation_sum_mm",
    "rain_sum_mm",
    "snowfall_sum_cm",
    "wind_speed_10m_max_kmh",
    "wind_gusts_10m_max_kmh",
    "weather_code",
    "weather_description",
    "shortwave_radiation_sum_mj",
]


def code_lookup_join(weather: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach the code table's description and category, keeping unmatched days.

    The code table is usually a few dozen rows; Spark picks the join by its size.
    """
    c = codes.select(
        F.col("weather_code").alias("_code"),
        F.col("description").alias("_code_description"),
        F.col("category").alias("_code_category"),
    )
    return weather.join(c, weather["weather_code"] == c["_code"], "left").drop("_code")


def label_fallback(weather_with_codes: DataFrame) -> DataFrame:
    """Description: code table, else stored, else 'Unknown'. Category: code table, else 'Other'."""
    return weather_with_codes.withColumns(
        {
            "weather_description": F.coalesce(
                F.col("_code_description"), F.col("weather_description"), F.lit("Unknown")
            ),
            "weather_category": F.coalesce(F.col("_code_category"), F.lit("Other")),
        }
    ).drop("_code_description", "_code_category")


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload id: a stored reply may have been landed twice."""
    return payloads.dropDuplicates(["payload_id"])


def parse_body(payloads: DataFrame) -> DataFrame:
    """Add ``_daily`` (the parsed parallel arrays) and ``_is_object`` to each payload."""
    return payloads.withColumns(
        {
            "_is_object": F.json_object_keys("body").isNotNull(),
            "_daily": F.from_json("body", BODY_SCHEMA)["daily"],
        }
    )


def payload_status() -> Column:
    """The first defect of a parsed payload, or 'ok'."""
    daily = F.col("_daily")
    n = F.size(daily["time"])
    missing = None
    short = None
    for m in schemas.DAILY_FIELDS:
        arr = daily[m]
        missing = arr.isNull() if missing is None else (missing | arr.isNull())
        s = F.size(arr) < n
        short = s if short is None else (short | s)
    return (
        F.when(F.col("status_code").isNull() | F.col("body").isNull(), "no_reply")
        .when(F.col("status_code") != 200, "http_error")
        .when(~F.col("_is_object"), "invalid_json")
        .when(daily.isNull() | daily["time"].isNull() | (n == 0), "empty")
        .when(missing, "missing_array")
        .when(short, "short_array")
        .otherwise("ok")
    )


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Each distinct payload with ``status`` (its first defect or 'ok') and ``day_count``.

    Copies are dropped after parsing, so the shuffle carries no bodies unless a
    later step uses them. A filter on the status stays above that step too; below
    it, Spark would parse the body again for every condition of the status.
    """
    parsed = parse_body(payloads).withColumn("status", payload_status())
    counted = parsed.withColumn(
        "day_count",
        F.when(F.col("status") == "ok", F.size(F.col("_daily")["time"])).otherwise(0).cast("long"),
    )
    return distinct_payloads(counted)


def flatten_daily(classified: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Usable payloads -> one row per reported day.

    Element i of ``time`` is paired with element i of every metric array;
    elements past the length of ``time`` are ignored and NULL elements stay
    NULL. Metrics get their unit-suffixed names and the code is decoded with
    the code table ``codes`` if given, else with the built-in WMO table.
    """
    ok = classified.where(F.col("status") == "ok")
    exploded = ok.select(
        "payload_id",
        "fetched_at",
        "_daily",
        F.posexplode(F.col("_daily")["time"]).alias("_pos", "_time"),
    )
    idx = F.col("_pos") + 1
    values = {
        column: F.try_element_at(F.col("_daily")[metric], idx)
        for metric, column in schemas.METRIC_COLUMNS.items()
    }
    code = F.try_element_at(F.col("_daily")["weather_code"], idx).cast("long")
    flat = exploded.select(
        "payload_id",
        "fetched_at",
        F.to_date(F.col("_time")).alias("date"),
        *[values[c].alias(c) for c in FLATTENED_COLUMNS[3:11]],
        code.alias("weather_code"),
        decode_weather_code(code).alias("weather_description"),
        values["shortwave_radiation_sum_mj"].alias("shortwave_radiation_sum_mj"),
    )
    if codes is None:
        return flat
    return describe_codes(flat, codes)


def describe_codes(flat: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace weather_description by the code table's text, 'Unknown' when absent."""
    c = codes.select(F.col("weather_code").alias("_code"), F.col("description").alias("_text"))
    joined = flat.join(c, flat["weather_code"] == c["_code"], "left")
    described = F.coalesce(F.col("_text"), F.lit("Unknown")).alias("weather_description")
    return joined.select(*[described if n == "weather_description" else F.col(n) for n in FLATTENED_COLUMNS])


def newest_per_date(flattened: DataFrame) -> DataFrame:
    """For each date, the flattened row of the latest fetch (then the highest payload id)."""
    window = Window.partitionBy("date").orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    return flattened.withColumn("_rank", F.row_number().over(window)).where("_rank = 1").drop("_rank")


def lineage_stamp(rows: DataFrame, load_time: Column, source: str = schemas.WEATHER_SOURCE_LABEL) -> DataFrame:
    """Add the load time and the constant source label of the writing job."""
    return rows.withColumns(
        {"ingestion_timestamp": load_time.cast("timestamp"), "data_source": F.lit(source)}
    )


def weather_rows(newest: DataFrame, load_time: Column) -> DataFrame:
    """Flattened newest values -> rows of the bronze weather table, in table order."""
    return lineage_stamp(newest, load_time).select(*schemas.WEATHER_COLUMNS)


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str = "date") -> DataFrame:
    """Merge ``batch`` into ``target`` on ``key``: replace matched rows whole, insert the rest.

    Every target row whose key is in the batch takes the batch values (NULLs
    included); a key stored twice stays twice. Batch keys absent from the
    target are inserted once, and every other row is kept as it is.
    """
    cols = target.columns
    b = batch.select(F.col(key).alias("_bkey"), *[F.col(c).alias(f"_b_{c}") for c in cols if c != key])
    t = target.withColumn("_in_target", F.lit(True))
    merged = t.join(b, t[key] == b["_bkey"], "full_outer")
    hit = F.col("_bkey").isNotNull()
    out = []
    for c in cols:
        if c == key:
            out.append(F.coalesce(F.col("_bkey"), F.col(key)).alias(key))
        else:
            out.append(F.when(hit, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
    return merged.select(*out)

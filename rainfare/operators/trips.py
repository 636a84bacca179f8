"""Trip operators: load window, bronze projection, newest record per key, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.functions.columns import trip_date
from rainfare.operators.joins import anti_join_candidates, mark_repeated

KEY = "unique_key"
START = "trip_start_timestamp"
# What tells records of a key apart that share the latest start.
TIE_COLUMNS = ["trip_seconds", "trip_miles", "trip_total"]

# Columns of a staged trip, in order (tracts and locations dropped).
STAGED_COLUMNS = [
    "unique_key",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "pickup_community_area",
    "dropoff_community_area",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "company",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
]

# Bronze columns a reader of the secure view may see: everything but payment_type.
SECURE_COLUMNS = [c for c in schemas.BRONZE_COLUMNS if c != "payment_type"]


def in_load_window(
    start: str = schemas.LOAD_WINDOW_START, end: str = schemas.LOAD_WINDOW_END, column: str = START
):
    """Predicate for starts in ``[start, end)``; a NULL start is outside."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    c = F.col(column)
    return (c >= lo) & (c < hi)


def time_window_filter(
    df: DataFrame, start: str = schemas.LOAD_WINDOW_START, end: str = schemas.LOAD_WINDOW_END
) -> DataFrame:
    """Keep trips whose start lies in ``[start, end)``.

    Written as two comparisons on the raw column so that Parquet row groups
    and day partitions outside the window are skipped at the scan.
    """
    return df.where(in_load_window(start, end))


def bronze_projection(source: DataFrame) -> DataFrame:
    """Source trips -> the 23 bronze columns, census tracts stored as digit text."""
    out = []
    for field in schemas.TRIP_BRONZE.fields:
        out.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return source.select(*out)


def latest_per_key(trips: DataFrame, key: str = KEY, order: str = START, ties: list[str] = TIE_COLUMNS) -> DataFrame:
    """The record with the latest start for every key; all NULL keys form one group.

    ``row_number() == 1`` lets Spark keep only the first row per key on each
    map task before the shuffle, so a key with very many records (such as
    the NULL key) is reduced to one row per task instead of being shipped
    whole to one reducer.

    Of records tied on the latest start, the least by ``ties`` survives, so
    measures of trips never depend on input order; any of the records that
    agree in these columns too may survive. Ordering by few columns keeps all
    others out of the scan and the shuffle unless a later step uses them.
    """
    window = Window.partitionBy(key).orderBy(F.desc_nulls_last(order), *[F.asc_nulls_first(c) for c in ties])
    return trips.withColumn("_rank", F.row_number().over(window)).where("_rank = 1").drop("_rank")


def latest_records(trips: DataFrame, key: str = KEY, order: str = START, ties: list[str] = TIE_COLUMNS) -> DataFrame:
    """As ``latest_per_key``, for a step that uses most columns: only records of repeated keys are shuffled.

    Most keys have a single record, which needs no comparison.
    """
    marked = mark_repeated(trips, key, "_repeated")
    newest = latest_per_key(marked.where("_repeated"), key, order, ties)
    return newest.unionByName(marked.where("NOT _repeated")).drop("_repeated")


def is_valid_trip() -> F.Column:
    """A staged trip needs positive seconds and non-negative, non-NaN miles."""
    seconds = F.col("trip_seconds")
    miles = F.col("trip_miles")
    return (
        seconds.isNotNull()
        & (seconds > 0)
        & miles.isNotNull()
        & ~F.isnan(miles)
        & (miles >= 0)
    )


def invalid_reason() -> F.Column:
    """The first validation rule a trip record breaks, or NULL if it is valid."""
    seconds = F.col("trip_seconds")
    miles = F.col("trip_miles")
    return (
        F.when(seconds.isNull(), "seconds_null")
        .when(seconds <= 0, "seconds_not_positive")
        .when(miles.isNull(), "miles_null")
        .when(F.isnan(miles), "miles_nan")
        .when(miles < 0, "miles_negative")
    )


def valid_trip_filter(trips: DataFrame) -> DataFrame:
    return trips.where(is_valid_trip())


def staging_projection(trips: DataFrame) -> DataFrame:
    """The 19 staged columns with their staged types, plus trip_date."""
    casts = {"trip_seconds": "bigint", "trip_miles": "double", "fare": "double", "tips": "double",
             "tolls": "double", "extras": "double", "trip_total": "double"}
    cols = [F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in STAGED_COLUMNS]
    return trips.select(*cols, trip_date(START).alias("trip_date"))


def anti_join_new_keys(source: DataFrame, target: DataFrame, key: str = KEY) -> DataFrame:
    """Source rows whose key the target lacks.

    Plain key equality: a NULL key equals nothing, so NULL-key rows always
    pass. Repeats of a new key within the source all pass. The whole target is
    compared, with no date bound, and only its key column is read. Rows of known
    keys are left out before whole rows are shuffled.
    """
    new, similar = anti_join_candidates(source, target.select(key).where(F.col(key).isNotNull()), [key])
    return new.join(similar, on=key, how="left_anti")

"""The day-level weather enrichment of trips, and filters that spare shuffles of wide rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of a hash filter, kept as at most 2**20 words of 64 bits, so that every executor can hold them.
FILTER_SLOTS = 1 << 26


def daily_enrich_join(
    trips: DataFrame,
    weather: DataFrame,
    trip_day: str = "trip_date",
    weather_day: str = "date",
) -> DataFrame:
    """Attach every weather row of the trip's day; trips without weather keep NULLs.

    The weather side is one row per day (a repeated date multiplies its
    trips, as the model requires). Spark picks the join by its measured size.
    """
    return trips.join(weather, trips[trip_day] == weather[weather_day], "left").drop(weather[weather_day])


def mark_candidates(rows: DataFrame, hashed: Column, hashes: DataFrame, mark: str) -> DataFrame:
    """Add the boolean ``mark``, false only where ``hashed`` is not among ``hashes`` (one column of longs).

    It may be true for other rows too, more often the more hashes there are, so an
    exact step has to follow. The rows themselves are not shuffled: the hashes
    become bits of a table whose size has a fixed bound, which is broadcast.
    """

    def bit(h: Column) -> Column:
        return F.pmod(h, F.lit(64)).cast("int")

    def word(h: Column) -> Column:
        return F.shiftright(F.pmod(h, F.lit(FILTER_SLOTS)), 6)

    h = F.col(hashes.columns[0])
    words = hashes.select(word(h).alias("_word"), bit(h).alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit"))).alias("_bits")
    )
    found = rows.withColumn("_word", word(hashed)).join(F.broadcast(words), "_word", "left")
    return found.withColumn(mark, F.coalesce(F.getbit("_bits", bit(hashed)) == 1, F.lit(False))).drop("_word", "_bits")


def mark_repeated(rows: DataFrame, column: str, mark: str) -> DataFrame:
    """Add the boolean ``mark``, false only where no other row has the same value in ``column``."""
    hashed = F.xxhash64(column)
    counts = rows.select(hashed.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    return mark_candidates(rows, hashed, counts.where("_n > 1").select("_hash"), mark)


def anti_join_candidates(rows: DataFrame, others: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides of an anti join on ``columns`` without most rows that don't matter to its result.

    128-bit hashes of the columns tell which ``rows`` have no equal among
    ``others``. These are kept, with the few rows of either side that look like them.
    """
    # Hashes skip NULLs, so where these stand is hashed too.
    values = [F.col(c) for c in columns]
    values += [value.isNull() for value in values]
    first, second = F.xxhash64(*values), F.xxhash64(*reversed(values))
    hashes = [df.select(first.alias("_first"), second.alias("_second")) for df in (rows, others)]
    lacking = hashes[0].join(hashes[1], ["_first", "_second"], "left_anti").select("_first")
    kept = [mark_candidates(df, first, lacking, "_lacking").where("_lacking").drop("_lacking") for df in (rows, others)]
    return kept[0], kept[1]

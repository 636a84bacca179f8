"""Column expressions shared by the models, reports and loads.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainfare import schemas


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_date(start: str | Column = "trip_start_timestamp") -> Column:
    """Calendar date of a trip start, read from the local clock value with no zone shift."""
    return F.to_date(col(start))


def duration_minutes(seconds: str | Column = "trip_seconds") -> Column:
    """Trip duration in minutes, rounded to 2 decimals, from trip_seconds alone."""
    return F.round(col(seconds).cast("double") / F.lit(60.0), 2)


def hundredths(value: str | Column) -> Column:
    """A 2-decimal value as an exact whole number of hundredths."""
    return F.round(col(value) * F.lit(100.0)).cast("long")


def half_up_mean(value: str | Column) -> Column:
    """Mean of a 2-decimal column, rounded to 2 decimals with halves away from zero.

    The mean is taken over exact hundredths (a long sum) and rounded with
    integer arithmetic, so an exact half is always rounded outward instead of
    depending on how a binary double happens to represent it. NULL values are
    skipped; the mean of no values is NULL.
    """
    h = hundredths(value)
    total = F.sum(h)
    n = F.count(h)
    return half_up_ratio(total, n)


def half_up_ratio(total_hundredths: Column, n: Column) -> Column:
    """``total / n`` hundredths rounded half away from zero, in units (NULL when n = 0)."""
    numerator = F.lit(2) * F.abs(total_hundredths) + n
    denominator = F.lit(2) * n
    # Whole-number division of longs: subtract the remainder first so the quotient is exact.
    quotient = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")
    return F.when(n > 0, (F.signum(total_hundredths) * quotient / F.lit(100.0)).cast("double"))


def rounded_mean(value: str | Column, digits: int = 2) -> Column:
    """Mean of a double column rounded half-up to ``digits`` decimals."""
    return F.round(F.avg(col(value)), digits)


def rounded(value: Column, digits: int = 2) -> Column:
    return F.round(value, digits)


def decode_weather_code(code: str | Column = "weather_code") -> Column:
    """Description of a WMO code; any other code, or NULL, gives 'Unknown'."""
    pairs = []
    for c, description, _ in schemas.WMO_CODES:
        pairs.extend([F.lit(c).cast("long"), F.lit(description)])
    table = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(table, col(code).cast("long")), F.lit("Unknown"))


def wet_flag(precipitation: str | Column = "precipitation_sum_mm") -> Column:
    """True on a day with precipitation, false on a dry day, NULL when unknown."""
    p = col(precipitation)
    return F.when(p > 0, F.lit(True)).when(p == 0, F.lit(False))


def ceil_band(value: str | Column, width: float) -> Column:
    """Band k holds (width*(k-1), width*k]; zero is band 0 and NULL stays NULL."""
    v = col(value)
    return F.when(v == 0, F.lit(0).cast("long")).otherwise(F.ceil(v / F.lit(float(width))).cast("long"))


def floor_band(value: str | Column, width: float) -> Column:
    """Band k holds [width*k, width*(k+1)); NULL stays NULL."""
    return F.floor(col(value) / F.lit(float(width))).cast("long")


def start_hour(start: str | Column = "trip_start_timestamp") -> Column:
    """Hour (0 to 23) of the stored start clock value."""
    return F.hour(col(start)).cast("int")


def iso_weekday(day: str | Column = "trip_date") -> Column:
    """ISO day of week: 1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(col(day)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def previous_day(run_date: str | Column) -> Column:
    """The day before the run date: the daily weather load's one-day range."""
    return F.date_sub(F.to_date(col(run_date)), 1)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL and NaN equal to NaN."""
    return ~a.eqNullSafe(b)

"""Column expressions at their edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rainfare.functions import columns


def test_bands_weekdays_and_rounding(spark):
    rows = [(-0.1, 0.0, 5.0, 86399, dt.date(2024, 1, 7)), (4.9, 5.01, 0.5, 1, dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "temp double, precip double, snow double, seconds bigint, day date")
    got = df.select(
        columns.floor_band("temp", 5.0).alias("temp_band"),
        columns.ceil_band("precip", 5.0).alias("precip_band"),
        columns.ceil_band("snow", 1.0).alias("snow_band"),
        columns.duration_minutes("seconds").alias("minutes"),
        columns.iso_weekday("day").alias("weekday"),
    ).collect()
    assert [tuple(r) for r in got] == [(-1, 0, 5, 1439.98, 7), (0, 2, 1, 0.02, 1)]


def test_half_up_mean_rounds_exact_halves_outward(spark):
    # 5.835 is an exact half in hundredths; a binary double mean would round it down.
    df = spark.createDataFrame([(10.0,), (1.67,), (None,)], "d double")
    assert df.agg(columns.half_up_mean("d")).first()[0] == 5.84
    empty = spark.createDataFrame([(None,)], "d double")
    assert empty.agg(columns.half_up_mean("d")).first()[0] is None


def test_decode_weather_code_falls_back_to_unknown(spark):
    df = spark.createDataFrame([(61,), (4,), (None,)], "code bigint")
    got = [r[0] for r in df.select(columns.decode_weather_code(F.col("code"))).collect()]
    assert got == ["Rain: Slight", "Unknown", "Unknown"]

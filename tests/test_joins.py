"""Filters before wide shuffles: they lose no row that counts, and leave few others."""

from __future__ import annotations

from pyspark.sql import functions as F

from rainfare.operators import joins, trips
from rainfare.sources.storage import TripBronzeTable


def test_candidates_hold_every_match_and_little_else(spark):
    hashes = spark.range(0, 3000, 3).select(F.xxhash64("id").alias("hash"))
    marked = joins.mark_candidates(spark.range(6000), F.xxhash64("id"), hashes, "found")
    found = {row.id for row in marked.where("found").collect()}
    assert marked.count() == 6000
    assert found >= set(range(0, 3000, 3)) and len(found) < 1010


def test_anti_join_candidates_tell_nulls_and_zeros_apart(spark):
    schema = "a double, b double"
    rows = spark.createDataFrame([(1.0, None), (None, 1.0), (0.0, 2.0), (float("nan"), 3.0), (4.0, 4.0)], schema)
    others = spark.createDataFrame([(None, 1.0), (-0.0, 2.0), (float("nan"), 3.0), (5.0, 5.0)], schema)
    kept, similar = joins.anti_join_candidates(rows, others, ["a", "b"])
    assert {tuple(row) for row in kept.collect()} == {(1.0, None), (4.0, 4.0)}
    assert similar.count() == 0


def test_latest_records_compare_repeated_keys_only(spark):
    def record(key, minute, seconds):
        return (key, minute, seconds, 1.0, 2.0)

    stored = [record(f"k{i}", i % 7, 60 + i) for i in range(500)]
    stored += [record("k3", 50, 5), record("k4", 4, 1), record(None, 1, 9), record(None, 2, 8)]
    schema = "unique_key string, trip_start_timestamp int, trip_seconds int, trip_miles double, trip_total double"
    rows = spark.createDataFrame(stored, schema)
    assert sorted(map(str, trips.latest_records(rows).collect())) == sorted(map(str, trips.latest_per_key(rows).collect()))
    assert joins.mark_repeated(rows, "unique_key", "repeated").where("repeated").count() < 10


def test_first_load_compares_with_nothing(spark, tmp_path):
    empty = TripBronzeTable(spark, str(tmp_path / "trips")).read()
    rows = spark.range(3).select(F.col("id").cast("string").alias("unique_key"))
    new = rows.join(empty, "unique_key", "left_anti")
    assert new.count() == 3
    assert "Join" not in new._jdf.queryExecution().optimizedPlan().toString()

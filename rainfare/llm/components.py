"""Connected components of a graph given as links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.common import stored


def _point_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of its neighbourhood."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = around.join(smallest, "a")
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.unionByName(smallest.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of the links ``a, b`` but each component's smallest.

    ``component`` is the smallest id that can be reached. Alternates between
    pointing larger and smaller neighbours to the smallest one, until only
    stars are left; the number of passes grows with the logarithm of the graph.
    """
    tidy = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = stored(tidy.where(F.col("a") != F.col("b")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        now = stored(_point_to_smallest(_point_to_smallest(now, larger=True), larger=False), "links")

"""Mixing sources to target weights by weighted fair queueing.

Every source's documents are shuffled into a fixed order. A document's virtual
finish time is the number of its source's words up to it, divided by the
source's target; reading all sources in order of that time gives each its
weight at every point of the mixture. The mixture ends at virtual time 1, where
every source has reached its target and the total budget is spent. A source
smaller than its target is read again from its start, up to three times.

Sources are weighted 5, 2, 1, repeating, in code point order of their names,
the null source last. Targets add up to the words of all documents; no target
exceeds ``repeats`` times its source, and what a source can't supply goes to the
others by weight.

Defined results: null and empty texts have size 0 and are never taken. Rows
that repeat a ``doc_id`` are separate documents. The order depends only on the
documents, so reruns agree. Only Spark's own expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.llm.common import read, stored, text_of, word_count

WEIGHTS = (5, 2, 1)

#: Slices of each source's shuffled order; prefix sums run within a slice, so no task holds a whole source.
SLICES = 4096


def source_targets(sizes: DataFrame, repeats: int = 3) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size`` (one row per source).

    With the sources in order of ``repeats * size / weight``, the shared level
    is the first at which the remaining budget per remaining weight no longer
    exceeds that ratio; everything below it is capped.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    capped = sizes.withColumn(
        "weight", F.element_at(weights, ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * float(repeats))
    ratio = F.col("most") / F.col("weight")
    before = Window.orderBy(ratio, F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(ratio, F.col("source").asc_nulls_first()).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = capped.withColumn("level", left / F.sum("weight").over(after))
    first = F.min(F.when(F.col("level") <= ratio, F.struct(ratio.alias("ratio"), "level"))).over(everything)
    return levels.select(
        "source",
        "source_size",
        F.coalesce(F.least(F.col("most"), first["level"] * F.col("weight")), F.col("most")).alias("target"),
    )


def queue(docs: DataFrame, size: Column, repeats: int = 3) -> DataFrame:
    """Each document with the virtual times at which the mixture takes it.

    Returns ``doc`` (the whole input row), ``size``, ``source_size``, ``target``
    and ``times``, which is empty for documents that the mixture leaves out.
    A copy is taken if its middle lies before virtual time 1, which brings each
    source within half a document of its target.
    """
    shuffled = docs.select(
        F.struct("*").alias("doc"), F.col("source"), size.alias("size"), F.xxhash64("doc_id", F.lit("mix")).alias("place")
    ).withColumn("slice", F.shiftrightunsigned("place", 64 - SLICES.bit_length() + 1))
    slices = shuffled.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    starts = (
        starts.alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "s.slice", "start", "source_size", "target")
    )
    in_slice = (
        Window.partitionBy("source", "slice")
        .orderBy("place", "doc.doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = shuffled.withColumn("ahead", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
    middle = F.col("start") + F.col("ahead") + F.col("size") / 2
    epochs = F.array(*[F.lit(n) for n in range(repeats)])
    times = F.filter(
        F.transform(epochs, lambda n: (middle + n * F.col("source_size")) / F.col("target")), lambda t: t < 1
    )
    return (
        placed.alias("p")
        .join(
            starts.alias("s"),
            F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.slice") == F.col("s.slice")),
        )
        .select(
            "doc",
            "size",
            "source_size",
            "target",
            F.when((F.col("size") > 0) & (F.col("target") > 0), times)
            .otherwise(F.array().cast("array<double>"))
            .alias("times"),
        )
    )


def mixture(docs: DataFrame, repeats: int = 3) -> DataFrame:
    """The mixed documents in order of virtual time, all columns kept, repeats as further rows."""
    taken = queue(docs, word_count(text_of()), repeats).select("doc", F.explode("times").alias("time"))
    return taken.orderBy("time").select("doc.*")


def source_mixture_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's part in the mixture, in order of the time it is first taken."""
    docs = read(spark, folder, "documents").select("doc_id", "source", word_count(text_of()).alias("words"))
    queued = queue(stored(docs, "document-sizes"), F.col("words"))
    return queued.orderBy(F.get("times", F.lit(0)).asc_nulls_last(), "doc.doc_id").select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        (F.size("times") * F.col("size")).cast("long").alias("taken"),
    )

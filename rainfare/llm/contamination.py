"""Finding benchmark passages in training documents.

Words are runs of letters a-z (case folded), digits and non-ASCII characters.
The benchmark's n-grams form a hash set that is broadcast to every task; each
task slides a window over its documents' words and looks every window up.
Every n-gram has an anchor, its longest pair of neighbouring words. A document
without any anchor can't hold an n-gram, so its windows need not be formed.
Everything is built from Spark's own expressions.

Defined results: a null or empty text has no words and is clean. Items without
words match nothing, items shorter than a window match as a whole. Rows equal
in ``doc_id`` and text are one document. Other columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.common import identified, read, same_document, stored, text_of

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Windows that may be broadcast at once (some 100 bytes each); a larger benchmark is joined by a shuffle.
MAX_BROADCAST_WINDOWS = 1_000_000

#: Anchors that travel with the plan; beyond, the windows of every document are formed.
MAX_ANCHORS = 50_000


def normalised_words(text: Column) -> Column:
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(folded, SEPARATORS), "")


def _pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def _windows(words: Column, length: int, worthwhile: Column) -> Column:
    """Position, length and 96 bits of hash for each run of ``length`` words.

    Two unrelated hash functions make up the bits, so that a lookup verifies itself.
    """
    starts = F.when(
        (F.size(words) >= length) & worthwhile, F.sequence(F.lit(0), F.size(words) - length)
    ).otherwise(F.array().cast("array<int>"))

    def window(i: Column) -> Column:
        piece = F.slice(words, i + 1, length)
        return F.struct(
            i.alias("at"),
            F.lit(length).alias("n"),
            F.xxhash64(piece).alias("h"),
            F.hash(piece).alias("check"),
        )

    return F.transform(starts, window)


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows of the benchmark: length, hashes, anchor and the items that hold them."""
    words = benchmark.select(F.col("item_id"), normalised_words(text_of()).alias("words"))
    spans = F.when(F.size("words") >= window, F.lit(window)).otherwise(F.size("words"))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("n"))
    pairs = F.transform(
        F.sequence(F.lit(1), F.size("piece") - 1),
        lambda i: F.struct(
            (F.length(F.get("piece", i - 1)) + F.length(F.get("piece", i))).alias("length"),
            _pair(F.get("piece", i - 1), F.get("piece", i)).alias("pair"),
        ),
    )
    anchor = F.when(F.size("piece") > 1, F.array_max(pairs)["pair"])
    return (
        words.where(F.size("words") > 0)
        .withColumn("n", spans)
        .withColumn("at", F.explode(starts))
        .withColumn("piece", F.expr("slice(words, at + 1, n)"))
        .groupBy("n", F.xxhash64("piece").alias("h"), F.hash("piece").alias("check"))
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"), F.first(anchor).alias("anchor"))
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items found.

    Returns ``doc_id, text_hash, n_words, n_hit, items`` (sorted item ids as strings).
    """
    wanted = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    # At most ``window`` lengths exist: the full one, and those of shorter items.
    sizes = {row.n: row["count"] for row in wanted.groupBy("n").count().collect()}
    # Exploding an array of one keeps the optimizer from splitting the text anew at each use of the words.
    words = identified(docs, F.explode(F.array(normalised_words(text_of()))).alias("words"))
    anchors = [row.anchor for row in wanted.select("anchor").distinct().limit(MAX_ANCHORS + 1).collect()]
    worthwhile = F.lit(True)
    if len(anchors) <= MAX_ANCHORS and None not in anchors:
        pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), _pair)
        worthwhile = F.exists(pairs, lambda pair: pair.isin(anchors))
    words = words.withColumn("worthwhile", F.explode(F.array(worthwhile)))
    # One entry at position -1 keeps every document in the result, hit or not. It matches no
    # window, as none has length 0; its hash deals these entries evenly where the join shuffles.
    own_hash = F.xxhash64("doc_id", "text_hash")
    always_there = F.array(F.struct(F.lit(-1).alias("at"), F.lit(0).alias("n"), own_hash.alias("h"), F.lit(0).alias("check")))
    entries = F.concat(always_there, *[_windows(F.col("words"), n, F.col("worthwhile")) for n in sorted(sizes)])
    scanned = words.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), F.inline(entries))
    lookup = wanted.drop("anchor")
    if sum(sizes.values()) <= MAX_BROADCAST_WINDOWS:
        lookup = F.broadcast(lookup)
    found = scanned.join(lookup, ["n", "h", "check"], "left").where("at < 0 OR items IS NOT NULL")
    covered = F.when(F.col("at") >= 0, F.sequence(F.col("at"), F.col("at") + F.col("n") - 1))
    return found.groupBy("doc_id", "text_hash").agg(
        F.first("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list(covered)))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def is_contaminated(share: int = 20) -> Column:
    """Whether benchmark windows cover at least one word in ``share``."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, less those that benchmark passages contaminate."""
    bad = benchmark_hits(docs, benchmark).where(is_contaminated()).select("doc_id", "text_hash")
    rows = docs.select("doc_id", F.xxhash64(text_of()).alias("text_hash"), F.struct("*").alias("doc"))
    return rows.join(bad, same_document(rows, bad), "left_anti").select("doc.*")


def benchmark_contamination_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's contamination by benchmark passages."""
    hits = benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )

"""Shared steps of the corpus operations: reading, identity of documents, stored results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.session import run_folder, ship_package
from rainfare.sources.tables import table_path

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


#: Rows that a Python worker receives at once; texts may be long.
BATCH_ROWS = 256


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, and send them few texts at a time.

    The session's own limit stays if it is lower.
    """
    ship_package(spark)
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(limit)) <= BATCH_ROWS:
        spark.conf.set(limit, BATCH_ROWS)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into the shared folder and read it back.

    Cuts the lineage: several later steps can use the rows without computing
    them again, and losing an executor loses none of them.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """The text's UTF-8 bytes for Python workers, with null read as empty."""
    return text_of(column).cast("binary")


def identified(docs: DataFrame, *columns: Column) -> DataFrame:
    """``doc_id``, a hash of the text, and ``columns``.

    Documents are told apart by both, so rows that repeat a ``doc_id`` with
    another text stay separate and rows equal in both count as one document.
    """
    return docs.select("doc_id", F.xxhash64(text_of()).alias("text_hash"), *columns)


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on document identity; a null ``doc_id`` matches a null one."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_hash"] == right["text_hash"])


def drawn(df: DataFrame, wanted: int, *key: str) -> DataFrame:
    """About ``wanted`` rows, drawn by hash of ``key``; all if there are no more.

    What is collected from them has a bound that neither the number of rows nor
    that of partitions moves: rows that repeat one key can't exceed it either.
    """
    steps = 1 << 40
    share = min(1.0, wanted / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(*key), F.lit(steps)) < int(share * steps)).limit(4 * wanted)


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but white space."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def finite_vectors(column: str, limit: float) -> Column:
    """Whether a vector is there and all its components are, finite and below ``limit`` in size."""
    below = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return F.coalesce(below, F.lit(False))

"""From raw documents to a training mixture, in five stages.

Every stage takes the documents its predecessor kept and is written to the
shared folder before the next one starts, so a restart or a lost executor never
repeats an earlier stage. All stages but the last return the documents' own
columns; the last returns them in the order of the mixture, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainfare.llm.common import read, stored
from rainfare.llm.contamination import without_contaminated
from rainfare.llm.lines import without_repeated_lines
from rainfare.llm.mixture import mixture
from rainfare.llm.near_duplicates import without_near_duplicates
from rainfare.llm.quality import without_low_quality


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return without_low_quality(docs, read(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that three or more documents share from all but the last of them."""
    return without_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that hold benchmark passages."""
    return without_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by their target weights."""
    return mixture(docs)


STAGES = [
    ("quality", reject_low_quality),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

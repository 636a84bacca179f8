"""Near-duplicate documents by b-bit MinHash.

A document is its set of distinct word shingles. For each of many hash functions
the set's smallest value is computed; bands of these values bring similar
documents into common buckets. Of every value only the low bits are retained,
packed into a signature of under 100 bytes. The share of equal entries in two
signatures, corrected for chance collisions, estimates the sets' similarity;
pairs that may reach the threshold are confirmed on the full sets.

Documents with equal sets are compared as one. Buckets only tell which documents
belong to a common family, each member linked to the bucket's smallest, so a
bucket of any size costs one link a member. Families are then compared in
blocks, and a link is confirmed only where it joins two parts not yet linked.

Defined results: null and empty texts have no shingles, link with nothing and
stay. Rows that repeat a ``doc_id`` are one document and stay or go together; rows
with a null ``doc_id`` link with nothing and stay. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.blocks import in_blocks
from rainfare.llm.common import identified, prepare_workers, read, same_document, stored, text_bytes
from rainfare.llm.components import connected_components

BANDS, ROWS = 32, 6
#: Bits retained of each minimum.
BITS = 4
#: Members of a family that one task compares with each other.
BLOCK = 1000
#: How far below the threshold an estimate may lie before a pair is given up: five standard errors.
MARGIN = 5 * (0.25 / (BANDS * ROWS)) ** 0.5

_MULTIPLIERS = np.random.default_rng(42).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``width`` words, A-Z in lower case.

    A text of fewer words has one shingle, the whole sequence.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(values) - width + 1)
    mixed = np.full(n, np.uint64(min(width, len(values))))
    for i in range(min(width, len(values))):
        mixed = (mixed ^ values[i : i + n]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    smallest = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1024):
        np.minimum(smallest, (shingles[start : start + 1024, None] * _MULTIPLIERS).min(0), out=smallest)
    return smallest


def pack(values: np.ndarray) -> bytes:
    """The low ``BITS`` bits of the well-mixed upper half of each minimum."""
    low = ((values >> np.uint64(40)) & np.uint64(2**BITS - 1)).astype(np.uint8)
    return (low[0::2] | low[1::2] << 4).tobytes()


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to many, from the number of equal entries.

    Unequal minima agree in their retained bits once in ``2**BITS``.
    """
    differ = one ^ many
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    unequal = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=-1, dtype=np.int64)
    chance = 2.0**-BITS
    return (1 - unequal / (BANDS * ROWS) - chance) / (1 - chance)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets' intersection is at least ``percent`` per cent of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)


SKETCH = "doc_id bigint, text_hash bigint, n_shingles bigint, set_hash binary, signature binary, bands array<bigint>"


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit hash of the set, packed signature and band hashes of each document."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            n, sets, signatures, bands = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width, hashes)
                n.append(len(shingles))
                if not len(shingles):
                    for column in (sets, signatures, bands):
                        column.append(None)
                    continue
                smallest = minima(shingles)
                sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(pack(smallest))
                rows = smallest.reshape(BANDS, ROWS)
                keys = [xxhash.xxh3_64_intdigest(row.tobytes(), seed=band) for band, row in enumerate(rows)]
                bands.append(np.array(keys, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(n, pa.int64()),
                    pa.array(sets, pa.binary()),
                    pa.array(signatures, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_hash", "n_shingles", "set_hash", "signature", "bands"],
            )

    return identified(docs, text_bytes().alias("text")).mapInArrow(sketched, SKETCH)


def _families(distinct: DataFrame, percent: int) -> DataFrame:
    """``id, family`` for documents that may have near-duplicates."""
    entries = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    first = entries.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = first.where(F.col("first") < F.col("last")).select("bucket", "first")
    links = entries.join(first, "bucket").where(F.col("doc_id") != F.col("first")).select("doc_id", "first").distinct()

    @F.arrow_udf("double")
    def estimate(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(len(x), -1) for x in (left, right))
        return pa.array(estimated_similarity(a, b))

    signed = distinct.select("doc_id", "signature")
    right = signed.select(F.col("doc_id").alias("first"), F.col("signature").alias("other"))
    # Two members lie close to the first only as the sum of their distances allows; strangers lie far from it.
    related = links.join(signed, "doc_id").join(right, "first").where(estimate("signature", "other") >= percent / 200)
    found = connected_components(related.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    roots = found.select(F.col("component").alias("id"), "component").distinct()
    return found.unionByName(roots).select("id", F.col("component").alias("family"))


def _confirmed_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join all similar members; columns ``id, family, signature, text``."""

    def confirmed(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, block = table["id"].to_numpy(), table["block"].to_numpy()
        across = key[0].as_py()["low"] != key[0].as_py()["high"]
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(len(ids), -1)
        hashes = WordHashes()
        sets = [shingle_set(text.as_py(), width, hashes) for text in table["text"]]
        part = np.arange(len(ids))
        links = []
        for i in range(len(ids) - 1):
            near = estimated_similarity(signatures[i], signatures[i + 1 :])
            maybe = np.flatnonzero((near >= percent / 100 - MARGIN) & (part[i + 1 :] != part[i])) + i + 1
            if across:
                maybe = maybe[block[maybe] != block[i]]
            for j in maybe[np.argsort(-near[maybe - i - 1], kind="stable")]:
                if part[j] != part[i] and similar(sets[i], sets[j], percent):
                    part[part == part[j]] = part[i]
                    links.append((ids[i], ids[j]))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    dealt = in_blocks(members, ["family"], "id", BLOCK)
    return dealt.select("task", "id", "block", "signature", "text").groupBy("task").applyInArrow(
        confirmed, "a bigint, b bigint"
    )


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id`` of every document.

    Links documents whose sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent; ``component_id`` is the smallest
    ``doc_id`` that links reach.
    """
    prepare_workers(docs.sparkSession)
    sketched = stored(sketches(docs, width), "sketches")
    linkable = sketched.where(F.col("set_hash").isNotNull() & F.col("doc_id").isNotNull())
    classes = linkable.groupBy("set_hash").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    firsts = classes.select("set_hash", "first.doc_id", "first.text_hash")
    distinct = stored(
        linkable.join(firsts, ["set_hash", "doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"]),
        "distinct-sketches",
    )
    families = _families(distinct, percent)
    members = distinct.join(families, distinct["doc_id"] == families["id"]).select("id", "text_hash", "family", "signature")
    texts = identified(docs, text_bytes().alias("text")).dropDuplicates(["doc_id", "text_hash"])
    members = members.join(texts, (members["id"] == texts["doc_id"]) & (members["text_hash"] == texts["text_hash"]))
    links = _confirmed_links(members.select("id", "family", "signature", "text"), width, percent)
    same_set = linkable.join(firsts.select("set_hash", F.col("doc_id").alias("first")), "set_hash")
    same_set = same_set.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.unionByName(same_set))
    rows = sketched.join(groups, sketched["doc_id"] == groups["id"], "left")
    return rows.select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def is_kept() -> Column:
    return F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns kept, with only the smallest ``doc_id`` of each group."""
    gone = near_duplicate_groups(docs, width, percent).where(~is_kept()).select("doc_id", "text_hash")
    rows = identified(docs, F.struct("*").alias("doc"))
    return rows.join(gone, same_document(rows, gone), "left_anti").select("doc.*")


def near_duplicates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates by two-word shingles."""
    groups = near_duplicate_groups(read(spark, folder, "documents"), width=2)
    return groups.select("doc_id", "n_shingles", "component_id", is_kept().alias("kept"))

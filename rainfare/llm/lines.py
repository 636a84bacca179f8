"""Removing lines that many documents share.

Tasks hash every line and range-partition the hashes, each partition sorted by
hash and then by document. Reading a partition in that order meets a line's
first occurrence before all others, so one pass decides every line while holding
only a handful of rows. The result is a compressed bitmap per document that says
which lines stay; texts are neither shuffled nor stored for it.

A line that very many documents share may fill several partitions. Only the
first and last line of a partition can continue in another, so those few are
decided afterwards from sums over the partitions.

Lines are compared without white space at their ends and with A-Z in lower
case. Defined results: a null or empty text is one empty line. Rows equal in
``doc_id`` and text are one document; a null ``doc_id`` is smaller than any
other. Other columns are ignored, or kept as they are where documents come back.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.common import WHITE_SPACE, identified, prepare_workers, read, same_document, stored, text_bytes

OCCURRENCES = "doc_id bigint, text_hash bigint, n_lines bigint, high bigint, low bigint, lines array<int>"
DECISIONS = OCCURRENCES + ", decided boolean"


def _long_lines(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Line numbers by key, for keys of at least ``min_chars`` characters."""
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate(text.split(b"\n")):
        key = line.strip(WHITE_SPACE.encode()).lower()
        if len(key) >= min_chars and len(key.decode(errors="replace")) >= min_chars:
            found.setdefault(key, []).append(number)
    return found


def line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each document and distinct long line: 128-bit hash and line numbers."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], [], []]
            for doc_id, text_hash, text in zip(*(column.to_pylist() for column in batch.columns)):
                n_lines = text.count(b"\n") + 1
                for key, lines in _long_lines(text, min_chars).items():
                    high, low = struct.unpack("<qq", hashlib.blake2b(key, digest_size=16).digest())
                    for column, value in zip(out, (doc_id, text_hash, n_lines, high, low, lines)):
                        column.append(value)
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())]
            names = ["doc_id", "text_hash", "n_lines", "high", "low", "lines"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], names)

    texts = identified(docs, text_bytes().alias("text")).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    return texts.mapInArrow(hashed, OCCURRENCES)


def _repeats(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Decide a partition's occurrences, which come by key and then by falling ``doc_id``.

    Yields the occurrences to drop. Those of the partition's first key, and the
    first few of its last key, are yielded undecided.
    """
    key, n_docs, doc, waiting = None, 0, None, []
    leading = False
    for batch in batches:
        out = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[3:5] != key:
                leading = key is None
                key, n_docs, waiting = row[3:5], 0, []
            if n_docs == 0 or row[0] != doc:
                n_docs, doc = n_docs + 1, row[0]
            if leading:
                out.append((*row, False))
            elif n_docs > min_docs:
                out.append((*row, True))
            else:
                if n_docs == min_docs and not any(r[0] == doc for r in waiting):
                    out.extend((*r, True) for r in waiting if r[0] != waiting[0][0])
                if n_docs == min_docs:
                    out.append((*row, True))
                waiting.append(row)
        yield _decisions(out)
    if not leading:
        yield _decisions([(*row, False) for row in waiting])


def _decisions(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 5 + [pa.list_(pa.int32()), pa.bool_()]
    names = ["doc_id", "text_hash", "n_lines", "high", "low", "lines", "decided"]
    columns = list(zip(*rows)) or [()] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines stay, for the documents that lose any.

    A line of at least ``min_chars`` characters that at least ``min_docs``
    documents hold stays only in the largest ``doc_id``. Returns ``doc_id,
    text_hash, n_dropped`` and ``keep``: a zlib-compressed bitmap, one bit for
    each line, most significant bit first.
    """
    prepare_workers(docs.sparkSession)
    found = stored(line_occurrences(docs, min_chars), "line-occurrences")
    in_order = [F.col("high"), F.col("low"), F.col("doc_id").desc_nulls_last(), F.col("text_hash")]
    streamed = (
        found.repartitionByRange(*in_order)
        .sortWithinPartitions(*in_order)
        .mapInArrow(lambda batches: _repeats(batches, min_docs), DECISIONS)
    )
    seen = stored(streamed, "line-decisions")
    open_ended = seen.where(~F.col("decided"))
    rank = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    # Two keys at most for each partition.
    totals = (
        open_ended.groupBy("high", "low")
        .agg(F.count_distinct(rank).alias("n_docs"), F.max(rank).alias("last_doc"))
        .where(F.col("n_docs") >= min_docs)
    )
    late = open_ended.join(F.broadcast(totals), ["high", "low"]).where(rank < F.col("last_doc"))
    columns = ["doc_id", "text_hash", "n_lines", "lines"]
    dropped = seen.where("decided").select(*columns).unionByName(late.select(*columns))

    @F.arrow_udf("binary")
    def bitmap(n_lines: pa.Array, lines: pa.Array) -> pa.Array:
        out = []
        for n, gone in zip(n_lines.to_pylist(), lines):
            keep = np.ones(n, bool)
            keep[gone.values.to_numpy()] = False
            out.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(out, pa.binary())

    per_doc = dropped.groupBy("doc_id", "text_hash").agg(
        F.first("n_lines").alias("n_lines"),
        F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"),
    )
    return per_doc.select(
        "doc_id", "text_hash", F.size("lines").cast("long").alias("n_dropped"), bitmap("n_lines", "lines").alias("keep")
    )


def kept_lines(text: bytes, keep: bytes | None) -> bytes:
    """The text's lines whose bit is set; the whole text without a bitmap."""
    if keep is None:
        return text
    lines = text.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return b"\n".join(line for line, stays in zip(lines, bits.tolist()) if stays)


def _with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every row as ``doc`` with its bitmap, null where all lines stay."""
    rows = identified(docs, F.struct("*").alias("doc")).alias("rows")
    marks = bitmaps.hint("shuffle_hash")
    return rows.join(marks, same_document(rows, marks), "left").select("doc", "keep", "n_dropped")


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The documents less the lines that :func:`keep_bitmaps` drops.

    All columns are kept; ``n_chars``, if there is one, follows the new text.
    A document that loses all its lines stays with an empty text.
    """

    @F.arrow_udf("string")
    def apply(text: pa.Array, keep: pa.Array) -> pa.Array:
        pairs = zip(text.to_pylist(), keep.to_pylist())
        return pa.array([kept_lines(t, k).decode(errors="replace") for t, k in pairs], pa.string())

    marked = _with_bitmaps(docs, keep_bitmaps(docs, min_chars, min_docs))
    new_text = F.when(F.col("keep").isNull(), F.col("doc.text")).otherwise(F.col("new_text"))
    rest = marked.withColumn("new_text", apply(text_bytes("doc.text"), "keep"))
    columns = []
    for field in docs.schema.fields:
        column = F.col("doc").getField(field.name)
        if field.name == "text":
            column = new_text
        elif field.name == "n_chars":
            column = F.when(F.col("keep").isNull(), column).otherwise(F.length("new_text")).cast(field.dataType)
        columns.append(column.alias(field.name))
    return rest.select(*columns)


def repeated_lines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many it loses, and a digest of what stays."""
    docs = read(spark, folder, "documents").select("doc_id", "text")

    @F.arrow_udf("n_lines bigint, kept_sha256 string")
    def digest(text: pa.Array, keep: pa.Array) -> pa.Array:
        n_lines, digests = [], []
        for t, k in zip(text.to_pylist(), keep.to_pylist()):
            n_lines.append(t.count(b"\n") + 1)
            digests.append(hashlib.sha256(kept_lines(t, k)).hexdigest())
        return pa.StructArray.from_arrays([pa.array(n_lines, pa.int64()), pa.array(digests)], ["n_lines", "kept_sha256"])

    marked = _with_bitmaps(docs, keep_bitmaps(docs))
    return marked.select("doc.doc_id", "n_dropped", digest(text_bytes("doc.text"), "keep").alias("kept")).select(
        "doc_id", "kept.n_lines", F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "kept.kept_sha256"
    )

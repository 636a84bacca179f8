"""Counting tokens of whole texts, however long, as a SentencePiece model gives them.

A long text is encoded in overlapping chunks. Where two chunks overlap, both
must have a token boundary at the same place, and that place must be stable: a
space after something else. The model has no piece that holds a space after
another character, so no merge ever crosses such a place and the tokens on
either side don't depend on the other. The chunks are spliced there. An overlap
without a common stable boundary is doubled, at worst until the chunk reaches
the end of the text.

Defined results: null and empty texts have no tokens. Every row is counted on its
own, whatever its other columns hold.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.common import prepare_workers, read, text_of

CHUNK = 20_000
OVERLAP = 200
SPACE = "▁"


@lru_cache(maxsize=4)
def load_model(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The tokenizer, and whether a space can only begin a piece."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(processor.id_to_piece, range(processor.vocab_size()))
    return processor, not any(SPACE in piece.lstrip(SPACE) for piece in pieces)


def _starts(processor: sentencepiece.SentencePieceProcessor, text: str, offset: int) -> list[int]:
    """Where in the whole text each token of a chunk starts."""
    return [offset + begin for begin, _ in processor.encode(text, return_type="offset_mapping")["offsets"]]


def _stable(text: str, at: int) -> bool:
    return text[at] == " " and text[at - 1] not in (" ", SPACE)


def count_long(model: bytes, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, encoded in chunks of at least ``chunk`` characters."""
    processor, splits_at_spaces = load_model(model)
    if not splits_at_spaces:
        return len(processor.encode(text))
    total, begin, end = 0, 0, min(len(text), chunk)
    starts = _starts(processor, text[:end], 0)
    splice = 0
    while end < len(text):
        shared = overlap
        while True:
            # The next chunk begins ``shared`` characters before the end of this one.
            next_begin = max(begin, end - shared)
            next_end = min(len(text), next_begin + max(chunk, 2 * shared))
            following = _starts(processor, text[next_begin:next_end], next_begin)
            common = set(starts).intersection(following)
            places = [p for p in common if max(splice, next_begin) < p < end and _stable(text, p)]
            if places or next_begin == begin:
                break
            shared *= 2
        if not places:
            # No boundary anywhere in this chunk: take it up again, twice as long.
            end = min(len(text), begin + 2 * (end - begin))
            starts = _starts(processor, text[begin:end], begin)
            continue
        at = max(places)
        total += sum(splice <= s < at for s in starts)
        begin, end, starts, splice = next_begin, next_end, following, at
    return total + sum(s >= splice for s in starts)


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of each text, without added begin or end tokens."""

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        processor, _ = load_model(model)
        out = []
        for start in range(0, len(texts), 32):
            group = texts.slice(start, 32).to_pylist()
            short = iter(processor.encode([t for t in group if len(t) <= CHUNK], num_threads=1))
            out += [len(next(short)) if len(t) <= CHUNK else count_long(model, t) for t in group]
        return pa.array(out, pa.int64())

    return counted(text)


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` and whether a document exceeds ``limit`` tokens."""
    prepare_workers(docs.sparkSession)
    counted = docs.select(
        "doc_id",
        F.octet_length(text_of()).cast("long").alias("n_bytes"),
        token_count(text_of(), model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_from_tables(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all documents by ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``, or the given model."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    return token_counts(read(spark, folder, "documents"), model)

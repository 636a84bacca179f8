"""Removing long passages that occur earlier in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller id, or further up in the same one. Matching all such
strings would mean to shuffle every position of every text. Instead each string
is represented by an anchor: of all short grams in it, the one with the smallest
hash. Equal strings have equal anchors, so only places with a common anchor can
match, and there are few anchors: about one in forty positions.

An anchor's context is everything that its strings can cover. Where a context
occurred before as a whole, all of it goes. Contexts that share an anchor but
differ are compared string by string; this happens only at the borders of a
repeated passage.

Defined results: null and empty texts lose nothing. Rows equal in ``doc_id`` and
text are one document; a null ``doc_id`` is smaller than any other. Other columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.common import identified, prepare_workers, read, same_document, stored, text_bytes

LENGTH, GRAM = 100, 20
#: Grams in one string.
SPAN = LENGTH - GRAM + 1

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


class RangeHashes:
    """Hashes of any byte ranges of a text, each in constant time."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        powers, self.inverse = _powers(1 << max(12, len(text).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.inverse[start]
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(29))


def _sliding(values: np.ndarray, width: int, smallest: bool) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours, in linear time."""
    pick, worst = (np.minimum, np.iinfo(np.uint64).max) if smallest else (np.maximum, 0)
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, worst, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = pick.accumulate(blocks, axis=1).ravel()
    backward = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(backward[:n], forward[width - 1 : width - 1 + n])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the text's anchors, their hashes, and hashes of their contexts."""
    if len(text) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = RangeHashes(text)
    starts = np.arange(len(text) - GRAM + 1)
    grams = hashes.of(starts, starts + GRAM)
    least = _sliding(grams, SPAN, smallest=True)
    # A gram is an anchor if it is the smallest of at least one string around it.
    around = np.concatenate([np.zeros(SPAN - 1, np.uint64), least, np.zeros(SPAN - 1, np.uint64)])
    at = np.flatnonzero(_sliding(around, SPAN, smallest=False) == grams)
    low, high = np.maximum(at - SPAN + 1, 0), np.minimum(at + LENGTH, len(text))
    shape = ((at - low) * 1000 + high - at).astype(np.uint64)
    return at, grams[at], hashes.of(low, high) + shape * np.uint64(_BASE)


ANCHORS = "anchor bigint, context bigint, doc_id bigint, text_hash bigint, at bigint, size bigint"
FOUND = "anchor bigint, doc_id bigint, text_hash bigint, at bigint, low bigint, high bigint"


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [anchors(text.as_py()) for text in batch.column("text")]
        counts = [len(at) for at, _, _ in found]
        rows = np.repeat(np.arange(len(found)), counts)
        sizes = np.array([len(text.as_py()) for text in batch.column("text")], np.int64)
        at, grams, contexts = (np.concatenate(parts) for parts in zip(*found)) if found else (rows, rows, rows)
        columns = [grams.astype(np.uint64).view(np.int64), contexts.astype(np.uint64).view(np.int64)]
        columns += [batch.column(name).take(pa.array(rows)) for name in ("doc_id", "text_hash")]
        columns += [at.astype(np.int64), sizes[rows]]
        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ANCHORS.split()[::2])


def _found(batch: pa.RecordBatch, rows: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
    """Some rows of a batch, with the range of their context where it is repeated."""
    part = batch.take(pa.array(rows))
    at, size = part.column("at").to_numpy(), part.column("size").to_numpy()
    low = np.where(repeated, np.maximum(at - SPAN + 1, 0), -1)
    high = np.where(repeated, np.minimum(at + LENGTH, size), -1)
    columns = [part.column(name) for name in ("anchor", "doc_id", "text_hash", "at")]
    return pa.RecordBatch.from_arrays([*columns, pa.array(low), pa.array(high)], FOUND.split()[::2])


def _repeated_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read anchors in order of hash, context and place; yield what is repeated, and what needs comparing.

    A repeated context comes as its range. The first occurrences of different
    contexts with one anchor come without a range. So do those of an anchor that
    may go on in another task, which makes any split of the order right: the
    comparison finds out whether they repeat something.
    """
    before, alone = None, None
    # Contexts of the anchor being read; the first anchor may have had others before.
    contexts = 2
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        keys = [pc.fill_null(batch.column(name), -(2**63)).to_numpy() for name in ("anchor", "context", "doc_id", "text_hash", "at")]
        differs = []
        for place, key in enumerate(keys):
            differs.append(np.append(before is not None and key[0] != before[place], key[1:] != key[:-1]))
        new_anchor = differs[0]
        first = new_anchor | differs[1]
        first[0] |= before is None
        # Rows that repeat a document stand next to each other and are no repetition.
        repeated = ~first & (differs[2] | differs[3] | differs[4])
        before = [key[-1] for key in keys]
        run = np.cumsum(new_anchor)
        counts = np.bincount(run, weights=first)
        counts[0] += contexts
        several = first & (counts[run] > 1)
        if alone is not None and counts[0] > 1:
            yield _found(alone, np.zeros(1, int), np.zeros(1, bool))
        if run[-1] or counts[0] > 1:
            alone = None
        if run[-1] and counts[-1] == 1:
            alone = batch.slice(np.flatnonzero(new_anchor)[-1], 1)
        contexts = counts[-1]
        rows = np.flatnonzero(repeated | several)
        yield _found(batch, rows, repeated[rows])
    if alone is not None:
        yield _found(alone, np.zeros(1, int), np.zeros(1, bool))


CONTEXTS = "anchor bigint, doc_id bigint, text_hash bigint, at bigint, low bigint, piece binary"
RANGES = "doc_id bigint, text_hash bigint, low bigint, high bigint"


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The contexts around the given places of each text."""
    for batch in batches:
        rows, anchors_, places, lows, pieces = [], [], [], [], []
        for row, (text, at, anchor) in enumerate(zip(*(batch.column(n) for n in ("text", "at", "anchor")))):
            text = text.as_py()
            for place, value in zip(at.as_py(), anchor.as_py()):
                low = max(place - SPAN + 1, 0)
                rows.append(row)
                anchors_.append(value)
                places.append(place)
                lows.append(low)
                pieces.append(text[low : place + LENGTH])
        ids = [batch.column(name).take(pa.array(rows, pa.int64())) for name in ("doc_id", "text_hash")]
        numbers = [pa.array(values, pa.int64()) for values in (anchors_, places, lows)]
        yield pa.RecordBatch.from_arrays(
            [numbers[0], *ids, *numbers[1:], pa.array(pieces, pa.binary())], CONTEXTS.split()[::2]
        )


class SeenKeys:
    """A growing set of hashes in sorted runs, each at least twice as long as the next."""

    def __init__(self):
        self.runs: list[np.ndarray] = []

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for run in self.runs:
            found |= run[np.minimum(np.searchsorted(run, keys), len(run) - 1)] == keys
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add different keys that the set doesn't hold."""
        if len(keys):
            self.runs.append(np.sort(keys))
        while len(self.runs) > 1 and len(self.runs[-2]) < 2 * len(self.runs[-1]):
            last = self.runs.pop()
            self.runs[-1] = np.sort(np.concatenate([self.runs[-1], last]), kind="stable")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read contexts in order of anchor and place; yield where strings of one were in an earlier one.

    In memory are the strings' hashes for the anchor that is being read.
    """
    current, seen, previous = None, SeenKeys(), None
    for batch in batches:
        places = list(zip(*(batch.column(n).to_pylist() for n in ("anchor", "doc_id", "text_hash", "at"))))
        # Rows that repeat a document stand next to each other and are no repetition.
        new = [row for row, place in enumerate(places) if place != (places[row - 1] if row else previous)]
        previous = places[-1] if places else previous
        chosen = batch.take(pa.array(new, pa.int64()))
        anchors_, at, low = (chosen.column(name).to_numpy() for name in ("anchor", "at", "low"))
        pieces = chosen.column("piece").to_pylist()
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        counts = np.maximum(sizes - LENGTH + 1, 0)
        if not counts.sum():
            continue
        row = np.repeat(np.arange(len(pieces)), counts)
        start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        joined = start + np.repeat(np.cumsum(sizes) - sizes, counts)
        start += low[row]
        anchor = anchors_[row]
        # Equal strings count only at the same distance from the anchor.
        distance = (at[row] - start + 1).astype(np.uint64)
        key = RangeHashes(b"".join(pieces)).of(joined, joined + LENGTH) ^ (distance * np.uint64(_BASE))
        key ^= anchor.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        _, first = np.unique(key, return_index=True)
        repeated = np.ones(len(key), bool)
        repeated[first] = False
        if anchor[0] == current:
            continued = np.flatnonzero(anchor == current)
            repeated[continued] |= seen.holds(key[continued])
        if anchor[-1] != current:
            current, seen = anchor[-1], SeenKeys()
        seen.add(key[(anchor == current) & ~repeated])
        row, start = row[repeated], start[repeated]
        begins = np.ones(len(row), bool)
        begins[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
        ends = np.append(begins[1:], True) if len(row) else begins
        ids = [chosen.column(name).take(pa.array(row[begins])) for name in ("doc_id", "text_hash")]
        yield pa.RecordBatch.from_arrays(
            [*ids, pa.array(start[begins]), pa.array(start[ends] + LENGTH)], RANGES.split()[::2]
        )


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, ranges`` of the documents that repeat something earlier.

    ``ranges`` are (low, high) byte positions and may overlap.
    """
    prepare_workers(docs.sparkSession)
    texts = identified(docs, text_bytes().alias("text"))
    in_order = ["anchor", F.col("doc_id").asc_nulls_first(), "text_hash", "at"]
    places = stored(texts.mapInArrow(_anchored, ANCHORS), "anchors")
    # Ranges of the whole order split even a passage that very many documents share.
    order = ["anchor", "context", "doc_id", "text_hash", "at"]
    placed = places.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(placed.mapInArrow(_repeated_contexts, FOUND), "repeated-contexts")
    whole = found.where(F.col("low") >= 0).select("doc_id", "text_hash", "low", "high")
    wanted = found.where(F.col("low") < 0).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("at", "anchor")).alias("places")
    )
    wanted = wanted.hint("shuffle_hash")
    asked = texts.join(wanted, same_document(texts, wanted)).select(
        texts["doc_id"], texts["text_hash"], "text", F.col("places.at").alias("at"), F.col("places.anchor").alias("anchor")
    )
    contexts = asked.mapInArrow(_cut_out, CONTEXTS).repartition("anchor").sortWithinPartitions(*in_order)
    edges = contexts.mapInArrow(_compared, RANGES)
    return whole.unionByName(edges).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("low", "high")).alias("ranges")
    )


def without_ranges(text: bytes, ranges: list[dict] | None) -> tuple[bytes, int]:
    """The text less the ranges, and the number of separate runs removed."""
    kept, done, runs = [], 0, 0
    previous = -1
    for low, high in sorted((r["low"], r["high"]) for r in ranges or ()):
        if low > previous:
            runs += 1
        if low > done:
            kept.append(text[done:low])
        done = previous = max(done, high)
    return b"".join([*kept, text[done:]]), runs


def repeated_passages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, the bytes and runs it loses, and a digest of what stays."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    ranges = repeated_ranges(docs).hint("shuffle_hash")

    @F.arrow_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def digest(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, gone in zip(texts, ranges):
            text = text.as_py()
            kept, runs = without_ranges(text, gone.as_py())
            rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
        return pa.StructArray.from_arrays(columns, ["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = identified(docs, text_bytes().alias("text"))
    joined = texts.join(ranges, same_document(texts, ranges), "left")
    return joined.select(texts["doc_id"], digest("text", "ranges").alias("r")).select("doc_id", "r.*")

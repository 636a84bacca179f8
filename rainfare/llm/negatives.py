"""Hard negatives: vectors that score nearly as high as an anchor's positives but have another label.

Vectors are read as whole numbers and scored by their exact inner product with
the anchor. Every vector stores its angles to a few reference directions. By the
triangle inequality, the angles of an anchor and a vector to one direction bound
the angle between the two; times their norms, that bounds the score. Vectors lie
in tiles of similar angles, and only tiles whose bounds overlap the scores an
anchor still looks for are scored.

Anchors meet all vectors in blocks: a task holds one block of each, whatever the
number of labels or copies, and returns a few candidates for each anchor.

Defined results: rows without id or label, and vectors that are null or hold null,
non-finite or huge entries (``LIMIT`` or more), take no part. Rows that repeat an
id count once, as the least of them by label and vector. Vectors of different
length don't meet. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.llm.common import finite_vectors, prepare_workers, stored
from rainfare.llm.matrices import by_length

SCALE = 256
#: Scores of vectors below this are exact in double precision (in any case up to 128 dimensions).
LIMIT = 32768.0
REFERENCES = 8
#: Vectors and anchors in a block at most, about, and vectors in a tile.
BLOCK, ANCHORS, TILE = 8192, 2048, 64
POSITIVES, NEGATIVES = 5, 3
#: Negatives score between these hundredths of the positive's score.
LOWEST, HIGHEST = 50, 95


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of the vectors that take part, each id once."""
    typed = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite_vectors("embedding", LIMIT)
    least = F.min(F.struct("label", "embedding")).alias("row")
    return typed.where(sound).groupBy("vec_id").agg(least).select("vec_id", "row.*")


def _units(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _references(usable: DataFrame) -> dict[int, np.ndarray]:
    """A few vectors of each length as unit directions."""
    slot = F.pmod(F.xxhash64("vec_id"), REFERENCES)
    rows = usable.groupBy(F.size("embedding").alias("length"), slot).agg(F.min_by("embedding", F.xxhash64("vec_id", F.lit(1))).alias("v"))
    found: dict[int, list] = {}
    for row in rows.collect():
        found.setdefault(row.length, []).append(row.v)
    return {length: _units(np.array(v, float)) for length, v in found.items() if length}


def _described(usable: DataFrame) -> DataFrame:
    """``vec_id, label, length, cell, vector, angles``: whole numbers, angles and the nearest reference."""
    references = _references(usable)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in by_length(batch.column("embedding")):
                x = np.floor(SCALE * x)
                angles = np.arccos(np.clip(_units(x) @ references[x.shape[1]].T, -1, 1))
                rows = pa.array(at)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(rows),
                        batch.column("label").take(rows),
                        pa.array(np.full(len(at), x.shape[1]), pa.int32()),
                        pa.array(angles.argmin(1), pa.int32()),
                        pa.array([v.tobytes() for v in x.astype(np.int32)], pa.binary()),
                        pa.array([v.tobytes() for v in angles], pa.binary()),
                    ],
                    ["vec_id", "label", "length", "cell", "vector", "angles"],
                )

    schema = "vec_id bigint, label bigint, length int, cell int, vector binary, angles binary"
    return usable.withColumn("label", F.col("label").cast("bigint")).mapInArrow(described, schema)


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


class Tiles:
    """The vectors of a block in tiles of like label and angle, with each tile's bounds."""

    def __init__(self, table: pa.Table):
        angles = _matrix(table["angles"], np.float64)
        nearest = angles.sum(0).argmin()
        order = np.lexsort([angles[:, nearest], table["label"].to_numpy()])
        self.ids = table["vec_id"].to_numpy()[order]
        self.labels = table["label"].to_numpy()[order]
        self.vectors = _matrix(table["vector"], np.int32)[order].astype(float)
        self.starts = np.arange(0, len(order), TILE)
        angles, norms = angles[order], np.linalg.norm(self.vectors, axis=1)
        self.low, self.high = (f.reduceat(angles, self.starts) for f in (np.minimum, np.maximum))
        self.short, self.long = (f.reduceat(norms, self.starts) for f in (np.minimum, np.maximum))

    def bounds(self, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that each anchor (row) may have in each tile (column)."""
        own = angles[:, None, :]
        nearest = np.maximum(0, np.maximum(self.low - own, own - self.high)).max(2)
        # The angle to a vector is at most the sum of both to a direction, on either way round.
        below, above = own + self.low, own + self.high
        farthest = np.where((below <= np.pi) & (above >= np.pi), np.pi, np.maximum(np.minimum(below, 2 * np.pi - below), np.minimum(above, 2 * np.pi - above)))
        top, bottom = np.cos(nearest), np.cos(farthest.min(2))
        most = top * np.where(top > 0, self.long, self.short) * norms[:, None]
        least = bottom * np.where(bottom > 0, self.short, self.long) * norms[:, None]
        # Room for rounding; scores are whole numbers.
        room = 1 + 1e-6 * self.long * norms[:, None]
        return least - room, most + room

    def scores(self, anchors: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Scores of anchors and vectors, minus infinity in tiles that aren't wanted."""
        out = np.full((len(anchors), len(self.ids)), -np.inf)
        for tile in np.flatnonzero(wanted.any(0)):
            rows, here = np.flatnonzero(wanted[:, tile]), slice(self.starts[tile], self.starts[tile] + TILE)
            out[rows, here] = anchors[rows] @ self.vectors[here].T
        return out


def _best(scores: np.ndarray, ids: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``number`` highest finite scores of each row; smaller ids first among equals."""
    if scores.shape[1] > number:
        least = np.partition(scores, -number, axis=1)[:, -number, None]
    else:
        least = -np.inf
    rows, columns = np.nonzero((scores >= least) & (scores > -np.inf))
    order = np.lexsort([ids[columns], -scores[rows, columns], rows])
    rows, columns = rows[order], columns[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[rank < number], columns[rank < number]


def _meet(vectors: DataFrame, anchors: DataFrame, find: Callable, schema: str) -> DataFrame:
    """Call ``find(tiles, anchors table)`` for each block of vectors with each block of anchors of its length."""
    sizes = vectors.groupBy("length", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    # One row for each block of vectors of a length, and for each of its anchors' blocks.
    blocks = sizes.select("length", "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    blocks = blocks.groupBy("length").agg(F.collect_list(F.struct("cell", "block")).alias("places"))
    groups = anchors.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / ANCHORS).cast("int").alias("groups"))

    def dealt(column: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit("block")), column).cast("int")

    placed = vectors.join(F.broadcast(sizes), ["length", "cell"]).join(F.broadcast(groups), "length")
    left = placed.select(
        "vec_id", "label", "vector", "angles", "length", "cell", dealt("blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"),
    )
    right = anchors.join(F.broadcast(groups), "length").withColumn("group", dealt("groups")).drop("groups", "cell")
    right = right.join(F.broadcast(blocks), "length").withColumn("place", F.explode("places"))
    right = right.select("*", "place.*", F.lit(True).alias("is_anchor")).drop("places", "place")
    key = ["length", "cell", "block", "group"]

    def met(table: pa.Table) -> pa.Table:
        is_anchor = pc.fill_null(table["is_anchor"], False)
        vectors, anchors = table.filter(pc.invert(is_anchor)), table.filter(is_anchor)
        found = []
        if len(vectors) and len(anchors):
            tiles = Tiles(vectors)
            # A part of the anchors at a time keeps the matrix of scores below 20 MB.
            found = [find(tiles, anchors.slice(start, 256)) for start in range(0, len(anchors), 256)]
        return pa.concat_tables(found) if found else pa.Table.from_pylist([], names)

    kinds = {"bigint": pa.int64(), "int": pa.int32()}
    names = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])
    return left.unionByName(right, allowMissingColumns=True).groupBy(*key).applyInArrow(met, schema)


def _anchor_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    x = _matrix(table["vector"], np.int32).astype(float)
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), x, _matrix(table["angles"], np.float64)


def _positives(tiles: Tiles, table: pa.Table) -> pa.Table:
    """The block's best vectors with each anchor's label."""
    ids, labels, x, angles = _anchor_rows(table)
    ends = np.minimum(tiles.starts + TILE, len(tiles.ids)) - 1
    own = (tiles.labels[tiles.starts] <= labels[:, None]) & (labels[:, None] <= tiles.labels[ends])
    least, most = tiles.bounds(angles, np.linalg.norm(x, axis=1))
    # Tiles full of the anchor's label hold at least POSITIVES others, unless they are small.
    full = (tiles.labels[tiles.starts] == labels[:, None]) & (tiles.labels[ends] == labels[:, None])
    full &= ends - tiles.starts >= POSITIVES
    enough = np.where(full, least, -np.inf).max(1, keepdims=True)
    scores = tiles.scores(x, own & (most >= enough))
    scores[(tiles.labels != labels[:, None]) | (tiles.ids == ids[:, None])] = -np.inf
    rows, columns = _best(scores, tiles.ids, POSITIVES)
    return pa.table({"anchor_id": ids[rows], "other_id": tiles.ids[columns], "score": scores[rows, columns].astype(np.int64)})


def _negatives(tiles: Tiles, table: pa.Table) -> pa.Table:
    """The block's best vectors with another label in the window below each positive."""
    ids, labels, x, angles = _anchor_rows(table)
    scores_of = np.array([[*p, *[-1] * (POSITIVES - len(p))] for p in table["positives"].to_pylist()], float)
    least, most = tiles.bounds(angles, np.linalg.norm(x, axis=1))
    # Windows of positives below zero are empty.
    low, high = np.where(scores_of >= 0, LOWEST * scores_of, np.inf), HIGHEST * scores_of
    wanted = ((100 * most[:, :, None] >= low[:, None]) & (100 * least[:, :, None] <= high[:, None])).any(2)
    scores = tiles.scores(x, wanted)
    scores[tiles.labels == labels[:, None]] = -np.inf
    found = []
    for place in range(POSITIVES):
        fits = (100 * scores >= low[:, place, None]) & (100 * scores <= high[:, place, None])
        rows, columns = _best(np.where(fits, scores, -np.inf), tiles.ids, NEGATIVES)
        found.append((ids[rows], np.full(len(rows), place), tiles.ids[columns], scores[rows, columns]))
    anchor, place, other, score = map(np.concatenate, zip(*found))
    return pa.table({"anchor_id": anchor, "place": place.astype(np.int32), "other_id": other, "score": score.astype(np.int64)})


def _first(found: DataFrame, group: list[str], number: int) -> DataFrame:
    """The ``number`` highest scores of each group with their ``rank``, smaller ids first among equals."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)


def hard_negatives(vectors: DataFrame, anchors: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` tells which rows of ``vec_id, label, embedding`` are anchors. An
    anchor's positives are the ``POSITIVES`` others of its label that score highest;
    each gets the ``NEGATIVES`` highest vectors of other labels in its window.
    """
    prepare_workers(vectors.sparkSession)
    described = stored(_described(stored(usable_vectors(vectors), "usable-vectors")), "vector-angles")
    chosen = described.where(anchors)
    found = _meet(described, chosen, _positives, "anchor_id bigint, other_id bigint, score bigint")
    positives = stored(_first(found, ["anchor_id"], POSITIVES), "positives")
    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("positives")
    )
    found = _meet(described, chosen.join(scores, "vec_id"), _negatives, "anchor_id bigint, place int, other_id bigint, score bigint")
    negatives = _first(found, ["anchor_id", "place"], NEGATIVES).select(
        "anchor_id", (F.col("place") + 1).alias("of"), "rank", F.col("other_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    named = positives.select("anchor_id", F.col("rank").alias("of"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    joined = negatives.join(named, ["anchor_id", "of"])
    return joined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

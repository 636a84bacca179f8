"""Near-duplicate embeddings by a pivot-permutation index.

Some of the vectors serve as reference points, the pivots. Every vector is
described by its nearest pivots in order, and listed under each of them. Close
vectors see the pivots in nearly the same order, so candidates are those that
share several of their nearest pivots; their cosine is then verified in double
precision. Pivots are kept apart, since among many pivots in one dense group the
nearest ones would differ even between close vectors. Equal vectors are compared
as one.

An inverted list may be of any length: long ones are cut into blocks that meet
pairwise, and tasks return sums and joining links, never all pairs.

Defined results: vectors that are null, zero or hold null or non-finite
components, and those without a label, link with nothing. Vectors of different
length never link. Rows with a null id link with nothing; rows that repeat an id
are compared under the smallest id of their equals. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.blocks import in_blocks
from rainfare.llm.common import drawn, prepare_workers, read, stored
from rainfare.llm.components import connected_components

#: Pivots grow with the root of the number of vectors, within these bounds.
MIN_PIVOTS, MAX_PIVOTS = 32, 4096
#: The cosine of any two pivots is below this.
APART = 0.9
#: Nearest pivots that describe a vector, and how many of them candidates share.
NEAREST, SHARED = 10, 2
BLOCK = 1000


def _unit(vectors: list[bytes]) -> np.ndarray:
    matrix = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of the rows that can link at all."""
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
        .select("vec_id", "label", values.alias("embedding"))
        .where(sound & F.exists("embedding", lambda x: x != 0))
    )


def _apart(drawn: np.ndarray) -> np.ndarray:
    """The unit vectors that are not close to an earlier one that is kept."""
    close = np.zeros(len(drawn), bool)
    kept = []
    for i, vector in enumerate(drawn):
        if not close[i]:
            kept.append(i)
            close |= drawn @ vector >= APART
    return drawn[kept]


def choose_pivots(distinct: DataFrame) -> dict[int, np.ndarray]:
    """Unit pivots for each length of vector, drawn by hash of the id: about ``MAX_PIVOTS`` in all at most.

    Lengths with too few pivots to share are left out.
    """
    wanted = int(np.clip(distinct.count() ** 0.5, MIN_PIVOTS, MAX_PIVOTS))
    rows = sorted(drawn(distinct, wanted, "id").select(F.xxhash64("id"), "id", "embedding").collect())
    by_length: dict[int, list] = {}
    for row in rows:
        by_length.setdefault(len(row.embedding), []).append(row.embedding)
    pivots = {n: _apart(np.array(v) / np.linalg.norm(v, axis=1, keepdims=True)) for n, v in by_length.items()}
    return {n: v for n, v in pivots.items() if len(v) >= SHARED}


def _described(distinct: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Add ``vector`` (bytes) and ``pivots``, the nearest ones by falling cosine."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v, float) for v in batch.column("embedding").to_pylist()]
            order = []
            for row in rows:
                known = pivots.get(len(row))
                # Vectors of a length without pivots share one list.
                order.append([-1] * SHARED if known is None else np.argsort(-(known @ row), kind="stable")[:NEAREST])
            columns = [batch.column(name) for name in ("id", "label", "copies")]
            columns += [pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(order, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "copies", "vector", "pivots"])

    schema = "id bigint, label int, copies bigint, vector binary, pivots array<int>"
    return distinct.select("id", "label", "copies", "embedding").mapInArrow(described, schema)


def _links(described: DataFrame, threshold: float) -> DataFrame:
    """From each list, ``a, b, n``: links that join its members, and with ``b`` null the number of links of ``a``."""

    def linked(key: tuple, table: pa.Table) -> pa.Table:
        task = key[0].as_py()
        ids, copies, block = (table[name].to_numpy() for name in ("id", "copies", "block"))
        x = _unit(table["vector"].to_pylist())
        chosen = np.array([[*p, *[-2] * (NEAREST - len(p))] for p in table["pivots"].to_pylist()])
        left = np.flatnonzero(block == task["low"])
        right = np.flatnonzero(block == task["high"])
        names, index = np.unique(chosen, return_inverse=True)
        holds = np.zeros((len(ids), len(names)), np.float32)
        holds[np.arange(len(ids))[:, None], index.reshape(chosen.shape)] = 1
        holds[:, names == -2] = 0
        if task["pivot"] == -1:
            holds[:, names == -1] = SHARED
        near = holds[left] @ holds[right].T >= SHARED
        near &= x[left] @ x[right].T >= threshold
        if task["low"] == task["high"]:
            np.fill_diagonal(near, False)
        # A pair is counted in the list of its first common pivot only.
        earlier = holds[:, names < task["pivot"]]
        counted = near & (earlier[left] @ earlier[right].T == 0)
        n = np.zeros(len(ids), np.int64)
        n[left] += counted @ copies[right]
        if task["low"] != task["high"]:
            n[right] += copies[left] @ counted
        links = _spanning(near, left, right, len(ids))
        some = np.flatnonzero(n)
        a = np.concatenate([ids[some], ids[links[:, 0]]])
        b = pa.array([None] * len(some) + ids[links[:, 1]].tolist(), pa.int64())
        return pa.table({"a": a, "b": b, "n": np.concatenate([n[some], np.zeros(len(links), np.int64)])})

    listed = described.withColumn("pivot", F.explode(F.array_distinct("pivots")))
    # The vectors of one list have one length, since pivots are numbered within a length.
    listed = listed.withColumn("bytes", F.octet_length("vector"))
    dealt = in_blocks(listed, ["label", "bytes", "pivot"], "id", BLOCK)
    columns = ["task", "id", "copies", "block", "vector", "pivots"]
    return dealt.select(*columns).groupBy("task").applyInArrow(linked, "a bigint, b bigint, n bigint")


def _spanning(near: np.ndarray, left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Few pairs of positions that join everything that ``near`` joins."""
    unseen = np.ones(size, bool)
    at_left, at_right = np.full(size, -1), np.full(size, -1)
    at_left[left], at_right[right] = np.arange(len(left)), np.arange(len(right))
    links = []
    for start in range(size):
        queue = [start] if unseen[start] else []
        unseen[start] = False
        while queue:
            node = queue.pop()
            found = np.zeros(size, bool)
            if at_left[node] >= 0:
                found[right[near[at_left[node]]]] = True
            if at_right[node] >= 0:
                found[left[near[:, at_right[node]]]] = True
            new = np.flatnonzero(found & unseen)
            unseen[new] = False
            links += [(node, other) for other in new]
            queue += new.tolist()
    return np.array(links, int).reshape(-1, 2)


def vector_groups(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Rows link if their labels are equal and their cosine is at least ``threshold``.
    """
    prepare_workers(vectors.sparkSession)
    usable = _usable(vectors)
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(classes.withColumn("label", F.col("label").cast("int")), "distinct-vectors")
    found = stored(_links(_described(distinct, choose_pivots(distinct)), threshold), "vector-links")
    numbers = found.where(F.col("b").isNull()).groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where(F.col("b").isNotNull()).select("a", "b"))
    groups = groups.select("id", "component")
    known = distinct.join(numbers, "id", "left").join(groups, "id", "left")
    known = known.select(
        "label",
        "embedding",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    members = usable.join(known, ["label", "embedding"]).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    rows = vectors.select("vec_id").join(members, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def vector_duplicates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored embedding's links and group."""
    return vector_groups(read(spark, folder, "embeddings"))

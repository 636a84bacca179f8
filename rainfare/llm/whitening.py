"""Whitening of embeddings: uncorrelated components of variance one.

Components are read as whole numbers, so sums over any number of vectors are
exact. Two passes gather the means and the centred covariance, of which each task
sends one matrix; spectral divide and conquer finds the largest components, and
every task whitens its rows with them. A third pass measures how far the result's
covariance is from the identity.

Defined results: vectors that are null, or hold null, non-finite or huge entries
(``LIMIT`` or more), are left out. Vectors of different length are whitened apart.
A component without variance has no whitened value (null). Rows that repeat an id
count and are returned each time. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.common import finite_vectors, prepare_workers, read
from rainfare.llm.matrices import by_length
from rainfare.llm.spectral import EPS, largest_components

#: Entries are counted in steps of 1 / SCALE, shifted by OFFSET.
SCALE, OFFSET = 1024, 100_000
LIMIT = 1e6
#: Largest components returned.
COMPONENTS = 8


@dataclass
class Whitening:
    """What whitens the vectors of one length."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float | None = None

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each entry's distance from the mean, exact."""
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """A column for each component, NaN where it has no variance."""
        sizes = np.sqrt(np.where(self.has_variance, self.variances, np.nan))
        return self.deviations(x) / self.n @ self.directions / sizes

    @property
    def has_variance(self) -> np.ndarray:
        return self.variances > EPS * len(self.sums) * max(self.total_variance, 0)


def _whole(x: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * x).astype(np.int64) + OFFSET


def _matrix_sums(vectors: DataFrame, of_rows) -> dict[int, tuple[int, np.ndarray]]:
    """For each length, the number of vectors and the sum of ``of_rows(length, x)``, a matrix.

    A task sends one matrix for each length, row by row, and rows are added up apart.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for _, x in by_length(batch.column("embedding")):
                length = x.shape[1]
                total = totals.setdefault(length, [0, 0])
                total[0] += len(x)
                total[1] = total[1] + of_rows(length, _whole(x))
        for length, (n, matrix) in totals.items():
            rows = [{"length": length, "place": i, "n": n, "sums": row} for i, row in enumerate(matrix.tolist())]
            yield pa.RecordBatch.from_pylist(rows, fields)

    def added(table: pa.Table) -> pa.Table:
        row = {"length": table["length"][0], "place": table["place"][0], "n": sum(table["n"].to_pylist())}
        return pa.Table.from_pylist([row | {"sums": np.sum(table["sums"].to_pylist(), 0).tolist()}], fields)

    exact = of_rows is _column_sums
    fields = pa.schema(
        [("length", pa.int32()), ("place", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64() if exact else pa.float64()))]
    )
    schema = f"length int, place int, n bigint, sums array<{'bigint' if exact else 'double'}>"
    rows = vectors.select("embedding").mapInArrow(summed, schema).groupBy("length", "place").applyInArrow(added, schema)
    found: dict[int, list] = {}
    for row in sorted(rows.collect(), key=lambda row: (row.length, row.place)):
        found.setdefault(row.length, [row.n, []])[1].append(row.sums)
    return {length: (n, np.array(matrix)) for length, (n, matrix) in found.items()}


def _column_sums(length: int, x: np.ndarray) -> np.ndarray:
    return x.sum(0, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that can be whitened, entries as doubles."""
    entries = F.col("embedding").cast("array<double>")
    return vectors.select("vec_id", entries.alias("embedding")).where(finite_vectors("embedding", LIMIT))


def learn_whitening(usable: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Fit the whitening of each length to all its vectors."""
    prepare_workers(usable.sparkSession)
    means = _matrix_sums(usable, _column_sums)

    def products(length: int, x: np.ndarray) -> np.ndarray:
        n, sums = means[length]
        centred = (n * x - sums) / n
        return centred.T @ centred

    models = {}
    for length, (n, matrix) in _matrix_sums(usable, products).items():
        covariance = (matrix + matrix.T) / (2 * n)
        variances, directions = largest_components(covariance, components)
        models[length] = Whitening(n, means[length][1][0], variances, directions, float(np.trace(covariance)))

    def covariances(length: int, x: np.ndarray) -> np.ndarray:
        model = models[length]
        values = model.whitened(x)[:, model.has_variance]
        # The sums of the values take part, so that the result is centred.
        with_one = np.hstack([values, np.ones((len(x), 1))])
        return with_one.T @ with_one

    for length, (n, matrix) in _matrix_sums(usable, covariances).items():
        mean = matrix[-1, :-1] / n
        off = matrix[:-1, :-1] / n - np.outer(mean, mean) - np.eye(len(mean))
        models[length].identity_error = float(np.abs(off).max()) if off.size else None
    return models


def _exact_squares(deviations: np.ndarray) -> list[int | None]:
    """Sums of squares; null where a sum is too large for a long."""
    if (deviations.astype(float) ** 2).sum(1).max() < 2**62:
        return (deviations**2).sum(1).tolist()
    return [total if total < 2**63 else None for total in (deviations.astype(object) ** 2).sum(1)]


WHITENED = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector and component, numbered from 1 by falling variance.

    ``whitened`` is the value; ``explained`` the component's share of all variance;
    ``n`` the number of vectors fitted; ``deviation`` the sum over all entries of the
    squared distance from the mean, times ``n`` squared; ``identity_error`` the
    largest entry of the whitened covariance less the identity.
    """
    usable = usable_vectors(vectors)
    models = learn_whitening(usable, components)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in by_length(batch.column("embedding")):
                model, x = models[x.shape[1]], _whole(x)
                k = len(model.variances)
                values = model.whitened(x).ravel()
                total = model.total_variance
                explained = model.variances / total if total > 0 else np.full(k, np.nan)
                ids = batch.column("vec_id").take(pa.array(np.repeat(at, k)))
                deviations = pa.array(_exact_squares(model.deviations(x)), pa.int64())
                rows = len(values)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                        pa.array(np.full(rows, model.n)),
                        deviations.take(pa.array(np.repeat(np.arange(len(x)), k))),
                        pa.array(values, mask=np.isnan(values)),
                        pa.array(np.tile(explained, len(x)), from_pandas=True),
                        pa.array([model.identity_error] * rows, pa.float64()),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return usable.mapInArrow(whitened, WHITENED)


def whitened_vectors_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten every stored embedding."""
    return whitened_vectors(read(spark, folder, "embeddings"))

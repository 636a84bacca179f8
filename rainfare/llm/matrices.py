"""Vectors of a record batch as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the positions of its vectors and the vectors as rows of doubles.

    The vectors hold no nulls; empty ones are left out.
    """
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        flat = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
        yield at, flat.astype(float).reshape(len(at), length)

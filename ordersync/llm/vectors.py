"""Columns of vectors as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and double-precision rows, one pair for each number of components.

    Left out are rows whose id or vector is NULL, and vectors that are empty or
    hold a NULL or a value that isn't finite.
    """
    keep = pc.and_(pc.is_valid(ids), pc.is_valid(vectors))
    ids, vectors = ids.filter(keep), vectors.filter(keep)
    size = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # NULL becomes NaN
    ends = np.cumsum(size)
    keys = ids.cast(pa.int64()).to_numpy(zero_copy_only=False)
    for n in np.unique(size[size > 0]):
        rows = np.flatnonzero(size == n)
        matrix = flat[(ends[rows] - n)[:, None] + np.arange(n)] if len(rows) < len(size) else flat.reshape(-1, n)
        good = np.isfinite(matrix).all(axis=1)
        yield keys[rows][good], matrix[good]

"""Vector columns as matrices, and cell centres learned from a bounded sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows from which centres are learned, chosen by a hash of their id.
SAMPLE_ROWS = 10_000


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in double precision, and which of them are usable.

    Null and zero vectors, those of another width and those with a null or
    non-finite component are not; their rows are zero.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    usable = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False) == width
    rows = np.zeros((len(column), width))
    rows[usable] = column.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).reshape(int(usable.sum()), width)
    usable &= np.isfinite(rows).all(axis=1) & rows.any(axis=1)
    rows[~usable] = 0
    return rows, usable


def vector_widths(vectors: DataFrame, column: str) -> list[int]:
    """The numbers of components that vectors have."""
    return sorted(row[0] for row in vectors.where(F.size(column) > 0).select(F.size(column)).distinct().collect())


def sample_matrix(vectors: DataFrame, id_col: str, column: str, width: int) -> np.ndarray:
    """Usable vectors among the `SAMPLE_ROWS` rows whose ids hash lowest."""
    rows = vectors.orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_ROWS).select(column).toArrow()
    found, usable = matrix(rows[column], width)
    return found[usable]


def learn_centres(points: np.ndarray, count: int, spherical: bool = False, rounds: int = 12) -> np.ndarray:
    """K-means centres; `spherical` compares directions and keeps centres at length 1."""
    if spherical:
        points = points / np.linalg.norm(points, axis=1, keepdims=True)
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(4).permutation(len(centres))[:count]]
    for _ in range(rounds if len(centres) else 0):
        nearest = (points @ centres.T - (0 if spherical else (centres**2).sum(axis=1) / 2)).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        held = np.bincount(nearest, minlength=len(centres))[:, None]
        scale = np.linalg.norm(sums, axis=1, keepdims=True) if spherical else held
        centres = np.where((held > 0) & (scale > 1e-12), sums / np.maximum(scale, 1e-12), centres)
    return centres


def usable_vectors(column: Column, width: int) -> Column:
    """Whether a vector can be compared; see `matrix`."""

    @F.arrow_udf("boolean")
    def usable(vectors: pa.Array) -> pa.Array:
        return pa.array(matrix(vectors, width)[1])

    return usable(column)

"""Embedding normalization and cosine similarity in double precision."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Round similarities so that results do not depend on floating-point summation order.
_DECIMALS = 13


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity of two valid, non-zero vectors of the same dimension."""

    def cosine_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = np.empty(len(left))
        for indices, unit_vectors in group_by_dimension(left):
            similarities[indices] = np.einsum(
                "ij,ij->i", unit_vectors, to_unit_matrix(right.take(indices))
            )
        return pa.array(similarities.round(_DECIMALS))

    return F.arrow_udf(cosine_batch, "DOUBLE")(left, right)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between the unit-norm rows of ``left`` and ``right``."""
    return (left @ right.T).round(_DECIMALS)


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors of the same dimension into a matrix with L2-normalized rows."""
    matrix = np.array(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized matrix for each distinct dimension in ``vectors``."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, to_unit_matrix(vectors.take(indices))

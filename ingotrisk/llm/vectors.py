"""Helpers for embeddings stored as Spark columns and NumPy matrices."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from ingotrisk.llm.arrays import ArrowColumn, flatten_values


def is_valid_vector(embedding: Column) -> Column:
    """Check that a vector is non-null, non-zero and finite, so its cosine similarity is defined."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def to_scaled_matrix(embeddings: ArrowColumn) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector.

    Each row is scaled by a power of two. This leaves cosine similarities bit-for-bit unchanged
    while preventing overflow and underflow when very large or very small components are squared.
    """
    matrix = (
        flatten_values(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def to_unit_vectors(embeddings: ArrowColumn) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of L2-normalised rows."""
    matrix = to_scaled_matrix(embeddings)
    return matrix / row_norms(matrix)[:, None]

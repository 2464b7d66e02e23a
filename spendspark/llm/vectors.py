"""Represent embeddings as integer vectors, so that sums and inner products are exact.

The embedding operators take rows with an integer id and an integer ``vector``. All of them treat shorter
vectors as zero-padded.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    forall,
    isnotnull,
    lit,
    transform,
    when,
)

from spendspark.functions.columns import ColumnLike, as_column


def quantise(embedding: ColumnLike, scale: int, offset: int = 0) -> Column:
    """Map each element to ``floor(scale * x) + offset``; null if the vector or any element is null or not finite."""
    vector = as_column(embedding).cast("array<double>")
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x * scale) + offset))


def is_complete(vector: ColumnLike) -> Column:
    """Return whether the vector and all of its elements are non-null."""
    return coalesce(forall(vector, isnotnull), lit(False))


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack null-free vectors as the rows of a matrix, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), max(width, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def max_abs_entry(matrix: np.ndarray) -> int:
    """Return the largest absolute value in an integer matrix, or 0 if it is empty."""
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))

"""Embedding vector helpers for Spark columns and executor-side matrices. Arithmetic uses double precision."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    greatest,
    lit,
    size,
)

from priceloom.functions.rules import is_finite


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check whether the vector has ``dimensions`` finite, non-null values that are not all zero."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    # For an absent value, array_contains returns null instead of false if and only if the array has a null element.
    has_no_nulls = ~array_contains(vector, lit(float("inf")).cast("float"))
    return (
        (size(vector) == dimensions) & has_no_nulls & is_finite(max_abs) & (max_abs > 0)
    )


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more valid vectors to a matrix with L2-normalized rows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

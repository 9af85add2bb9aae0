"""Convert vectors between Arrow columns and NumPy matrices within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a float64 matrix and a mask of the vectors with exactly ``width`` finite values. Other rows are zero."""
    is_valid = np.array(pc.fill_null(pc.list_value_length(vectors), -1)) == width
    matrix = np.zeros((len(vectors), width))
    matrix[is_valid] = np.array(pc.list_flatten(vectors.filter(is_valid))).reshape(
        -1, width
    )
    is_valid &= np.isfinite(matrix).all(axis=1)
    matrix[~is_valid] = 0
    return matrix, is_valid


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())

"""Executor-side conversions between Arrow vector columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to the rows of a float64 matrix."""
    elements = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return elements.astype(np.float64).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray, null_mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, with nulls where ``null_mask`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    arrow_mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=arrow_mask)


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    return matrix / np.sqrt(squared_norms(matrix))[:, None]

"""Conversions between Arrow columns and NumPy arrays, and the sort key used for ranking."""

from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.defaults import RANK_DECIMALS


def flatten(list_column: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional array."""
    return pc.list_flatten(list_column).to_numpy(zero_copy_only=False)


def to_matrix(list_column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return flatten(list_column).reshape(len(list_column), width)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def serialize_arrays(named_arrays: dict[str, np.ndarray]) -> bytes:
    """Serialize named arrays to one binary value, which avoids per-element overhead in Spark."""
    buffer = BytesIO()
    np.savez(buffer, **named_arrays)
    return buffer.getvalue()


def deserialize_arrays(payload: bytes) -> dict[str, np.ndarray]:
    """Deserialize the output of ``serialize_arrays``."""
    return dict(np.load(BytesIO(payload)))


def rounded_sort_key(scores: np.ndarray) -> np.ndarray:
    """Mirror ``functions.numbers.rounded_sort_key`` so NumPy and Spark rank identically."""
    return np.rint(scores * 10.0**RANK_DECIMALS)

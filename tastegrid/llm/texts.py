"""Executor-side helpers for Arrow string batches: slicing, UTF-8 buffers and word splitting."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Texts are processed in slices of about this size to keep temporary arrays small.
SLICE_BYTES = 1 << 20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The two sets of delimiter bytes used to split words.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def text_udf(
    func: Callable[[pa.Array], pa.Array], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of texts, treating null as empty."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )

    return arrow_udf(apply_to_slices, schema)


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches sent to Python to about ``max_bytes``, unless a limit is already set.

    Spark's default is 64 MB, and a task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, max_bytes)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``slice_bytes`` each; nulls become empty."""
    texts = fill_null_texts(texts)
    yield from (
        texts[rows]
        for rows in slice_by_weight(pc.binary_length(texts).to_numpy(), slice_bytes)
    )
    # Python workers are reused across tasks and would otherwise retain their peak memory usage.
    pa.default_memory_pool().release_unused()


def fill_null_texts(texts: pa.Array) -> pa.Array:
    """Cast the texts to a plain string array and replace nulls with empty strings."""
    return pc.fill_null(texts.cast(pa.string()), "")


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, and their offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(
    data: bytes | np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from ``data`` and ``offsets``; the inverse of ``to_utf8_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts (``values``) and the words per text (``counts``)."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split the texts on ``separators``, which must include whitespace, and lowercase A-Z."""
        data, offsets = to_utf8_buffers(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        normalized = pc.ascii_trim_whitespace(
            from_utf8_buffers(data.tobytes().translate(translation_table), offsets)
        )
        non_empty = pc.binary_length(normalized).to_numpy() > 0
        word_lists = pc.ascii_split_whitespace(normalized.filter(non_empty))
        counts = np.zeros(len(texts), np.int64)
        counts[non_empty] = word_lists.value_lengths().to_numpy()
        return cls(word_lists.flatten(), counts)


def prepend_space(words: pa.Array) -> pa.Array:
    """Prefix each word with a space, so that the concatenated words form space-separated text."""
    return pc.binary_join_element_wise("", words, " ")


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices that each sum to less than ``limit``, excluding their last item."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // limit)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(weights)])
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given lengths, returning floats."""
    return np.bincount(parent_indices(lengths), values, len(lengths)).astype(np.float64)


def factorize_ids(ids: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ``ids`` in arbitrary order, and each input id's index into them.

    All ids must be less than ``n_ids``.
    """
    index_by_id = np.empty(n_ids, np.intp)
    positions = np.arange(len(ids))
    index_by_id[ids] = positions
    unique_ids = ids.compress(index_by_id.take(ids) == positions)
    index_by_id[unique_ids] = positions[: len(unique_ids)]
    return unique_ids, index_by_id.take(ids)


def index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.fill_null(pc.index_in(values, value_set), -1).to_numpy()


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

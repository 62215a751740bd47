"""Conversions between Arrow batches and flat NumPy arrays inside tasks, in slices of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters, as all operators expect."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitised `text`, to avoid name collisions with an operator's internal columns."""
    return documents.select(
        col("doc_id").cast("bigint"), sanitise_text("text").alias("text")
    )


def map_texts(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `kernel` to slices of the sanitised text column in an Arrow UDF."""

    @arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[start:stop]) for start, stop in runs(byte_view(texts)[1])]
        )

    return apply_kernel(sanitise_text(text))


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices holding about `size` bytes of `column`. Individual values are never split."""
    for batch in batches:
        for start, stop in runs(byte_view(batch[column])[1], size):
            yield batch[start:stop]


def runs(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Return (start, stop) indices for each run of values whose start offsets fall in the same `size`-wide interval."""
    starts = np.unique(offsets[:-1] // size, return_index=True)[1]
    return pairwise([*starts.tolist(), len(offsets) - 1])


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a non-null string or binary array, and the offsets delimiting its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, inverting `byte_view`. `data` may have any item size; `offsets` are in elements."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, zero-padding shorter lists."""
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list; several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)

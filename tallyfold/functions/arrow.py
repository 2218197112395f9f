"""Moves columns between Arrow batches and NumPy arrays inside a task, without a loop over rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """The column as one contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Consecutive batches, joined until they have at least so many rows."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= rows:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def to_vector(column: ArrowColumn) -> np.ndarray:
    """A column of scalars."""
    return to_contiguous_array(column).to_numpy(zero_copy_only=False)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """A non-empty column of equally long lists, one matrix row per list."""
    values = to_vector(to_contiguous_array(column).flatten())
    return values.reshape(len(column), len(values) // len(column))


def to_list_array(array: np.ndarray) -> pa.Array:
    """One Arrow value per first index, with every further axis as a level of lists."""
    values = pa.array(array.reshape(-1))
    for axis in range(array.ndim - 1, 0, -1):
        values = split_into_lists(
            values, np.full(np.prod(array.shape[:axis]), array.shape[axis])
        )
    return values


def split_into_lists(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Cut a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )

"""Conversions between Arrow batches and flat NumPy arrays inside Spark tasks.

A column of variable-length values is represented as one flat array plus the length of each row.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Text is processed in slices of about this size to bound Python worker memory.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` over all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive elements with equal ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def pack(values: np.ndarray, offsets: np.ndarray | list[int]) -> pa.Array:
    """Pack each row's raw bytes into a binary column, which Spark shuffles without decoding."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * row_bytes).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and row lengths. Null rows are empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split a text column at row boundaries into slices of about ``size`` bytes each."""
    starts = lengths_to_offsets(unpack(texts, np.uint8)[1])[:-1]
    return [slice(*bounds) for bounds in pairwise(run_offsets(starts // size).tolist())]


def slice_batches_by_text(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices containing about ``size`` bytes of ``text``."""
    for batch in batches:
        for row_slice in split_text_slices(batch["text"], size):
            yield batch[row_slice]


def sliced_udf(func: Callable[..., pa.Array], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` slice by slice. The first column must contain text.

    Each slice's result is yielded immediately, so neither Python nor the JVM buffers a full batch
    of output. The UDF is marked non-deterministic only to stop Spark re-evaluating it in filters.
    """

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in split_text_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))

    return arrow_udf(apply_to_slices, schema).asNondeterministic()


def struct_column(**fields) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that no group spans two batches.

    This allows many small groups to be processed at once. The caller must bound the group size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(run_offsets(keys)[-2])
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)

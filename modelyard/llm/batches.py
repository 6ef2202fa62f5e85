"""Executor-side helpers for processing Arrow batches and NumPy arrays."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.plans.arrays import run_starts, split_by_size


def slice_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``target_bytes`` bytes of ``column``, which must not contain nulls."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their group offsets. The input must be sorted by numeric ``keys``."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([*pending, batch])
            group_offsets = run_starts(*[rows[key].to_numpy() for key in keys])
            pending = [rows.slice(group_offsets[-1])]
            if len(group_offsets) > 1:
                yield rows.slice(0, group_offsets[-1]), group_offsets
    for rows in pending:
        yield rows, np.array([0, rows.num_rows])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary column's concatenated bytes, and the offsets of its values."""
    binary_array = column.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_byte_windows(data: bytes, dtype: str) -> np.ndarray:
    """Read a ``dtype`` value at every byte offset of ``data``, zero-padding past the end."""
    return np.ndarray(
        len(data), dtype, data + bytes(np.dtype(dtype).itemsize), strides=1
    )

"""Conversions between Arrow columns and NumPy matrices within a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BATCH_ROWS = 1024


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists or byte strings to a matrix with one row per value."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        values = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    else:
        values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), values.size // len(column))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def map_matrix(
    frame: DataFrame,
    input_col: str,
    fn: Callable[[np.ndarray], np.ndarray],
    output_col: str,
) -> DataFrame:
    """Replace a vector column by the ``array<double>`` column ``result``, converting blocks of rows at a time."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, MAX_BATCH_ROWS):
                chunk = batch.slice(start, MAX_BATCH_ROWS)
                transformed = fn(to_matrix(chunk[input_col]).astype(float, copy=False))
                yield chunk.drop_columns(input_col).append_column(
                    output_col, to_lists(transformed)
                )

    schema = (
        frame.drop(input_col)
        .withColumn(output_col, F.lit(None).cast("array<double>"))
        .schema
    )
    return frame.mapInArrow(transform_batches, schema)

"""Aggregations over a tall, row-distributed matrix.

Gradients, cluster sums and covariances are all sums of model-sized arrays over blocks of rows. Each task computes
a partial sum, a tree aggregation merges the partial sums, and only the sums are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import floor_divide
from modelyard.plans.arrow import to_matrix
from modelyard.plans.frames import cached

BLOCK_VALUES = 2**22
SLICE_VALUES = 2**17
MAX_FETCH_BYTES = 32 * 2**20
MIN_TASK_BYTES = 2 * 2**20
FAN_IN = 64

BlockSummaryFn = Callable[[np.ndarray], Sequence[np.ndarray | float]]


@dataclass(frozen=True)
class TallMatrix:
    """A distributed matrix with ``width`` values per row, stored in the single column of ``frame``.

    Each column value is one matrix row, encoded as a numeric array or as unsigned bytes. In a ``packed`` matrix,
    each value is a serialized block of rows of doubles.
    """

    frame: DataFrame
    width: int
    packed: bool = False

    @classmethod
    def of(cls, frame: DataFrame, row: Column | str, width: int) -> "TallMatrix":
        """Create a matrix whose rows are the values of a column."""
        return cls(frame.select(row).toDF("rows"), width)

    @contextmanager
    def kept(self) -> Iterator["TallMatrix"]:
        """Cache the matrix for repeated passes, packed into blocks that transfer to Python as raw bytes."""
        with cached(self.frame.mapInArrow(_pack_rows, "rows binary")) as blocks:
            n_bytes = blocks.agg(F.sum(F.octet_length("rows"))).first()[0] or 0
            yield TallMatrix(blocks, self.width, packed=True).in_at_most(
                math.ceil(n_bytes / MIN_TASK_BYTES)
            )

    def in_at_most(self, n_partitions: int) -> "TallMatrix":
        """Coalesce to at most ``n_partitions`` to reduce task startup and aggregation overhead on small partitions."""
        return replace(self, frame=self.frame.coalesce(max(n_partitions, 1)))

    def sum(self, summary: BlockSummaryFn) -> list[np.ndarray]:
        """Sum ``summary(block)`` over all row blocks. ``summary`` must return zeros for an empty block."""
        width, packed = self.width, self.packed
        shapes = [np.shape(part) for part in summary(np.empty((0, width)))]
        bounds = np.cumsum([math.prod(shape) for shape in shapes])

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            subtotal = np.zeros(bounds[-1])
            for block in _iter_blocks(batches, width, packed):
                subtotal += np.concatenate([np.ravel(part) for part in summary(block)])
            for start in range(0, len(subtotal), SLICE_VALUES):
                yield pa.record_batch(
                    {
                        "start": [start],
                        "sums": [subtotal[start : start + SLICE_VALUES].tobytes()],
                    }
                )

        flat_sums = _sum_slices(
            self.frame.mapInArrow(sum_partition, "start bigint, sums binary"),
            int(bounds[-1]),
        )
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat_sums, bounds[:-1]), shapes)
        ]

    def lowest(self, key: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
        """Return one row for each of the ``n`` smallest distinct finite keys computed by ``key(block)``."""
        width, packed = self.width, self.packed

        def take_top_n(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, rows = np.empty(0), np.empty((0, width))
            for block in _iter_blocks(batches, width, packed):
                keys, first_indices = np.unique(
                    np.concatenate([keys, key(block)]), return_index=True
                )
                keys = keys[np.isfinite(keys)][:n]
                rows = np.concatenate([rows, block])[first_indices[: len(keys)]]
            yield pa.record_batch(
                {
                    "key": keys,
                    "row": pa.array([row.tobytes() for row in rows], pa.binary()),
                }
            )

        top_n = (
            self.frame.mapInArrow(take_top_n, "key double, row binary")
            .distinct()
            .orderBy("key")
            .limit(n)
            .collect()
        )
        return np.array([np.frombuffer(record.row) for record in top_n]).reshape(
            -1, width
        )


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"rows": [to_matrix(batch["rows"]).astype(float, copy=False).tobytes()]}
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], width: int, packed: bool
) -> Iterator[np.ndarray]:
    rows_per_block = max(BLOCK_VALUES // max(width, 1), 1)
    for batch in batches:
        if packed:
            matrices = [
                np.frombuffer(value.as_py()).reshape(-1, width)
                for value in batch["rows"]
            ]
        else:
            matrices = [to_matrix(batch["rows"])]
        for matrix in matrices:
            for start in range(0, len(matrix), rows_per_block):
                yield matrix[start : start + rows_per_block].astype(float, copy=False)


def _sum_slices(slices: DataFrame, n_values: int) -> np.ndarray:
    """Sum the slices from all tasks, tree-aggregating on the executors until the result is small enough to collect."""
    total = np.zeros(n_values)
    n_partial_sums = slices.rdd.getNumPartitions()
    source_id = F.spark_partition_id()
    while n_partial_sums > 1 and n_partial_sums * total.nbytes > MAX_FETCH_BYTES:
        grouped = slices.withColumn("origin", floor_divide(source_id, FAN_IN)).groupBy(
            "origin", "start"
        )
        slices = grouped.applyInArrow(
            _merge_slices, "start bigint, sums binary, origin bigint"
        )
        n_partial_sums = math.ceil(n_partial_sums / FAN_IN)
        source_id = F.col("origin")
    for row in slices.collect():
        total[row.start : row.start + SLICE_VALUES] += np.frombuffer(row.sums)
    return total


def _merge_slices(slices: pa.Table) -> pa.Table:
    merged = sum(np.frombuffer(value.as_py()) for value in slices["sums"])
    return pa.table(
        {
            "start": slices["start"][:1],
            "sums": [merged.tobytes()],
            "origin": slices["origin"][:1],
        }
    )

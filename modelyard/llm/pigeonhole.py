"""Find all fingerprints within a small Hamming distance, without an all-pairs comparison.

If the 64 bits are split into ``max_bits + 1`` blocks, two fingerprints that differ in at most ``max_bits`` bits match
on at least one block. Fingerprints are therefore bucketed by each block, and distances are computed only within a
bucket. The same argument holds for a bucket's remaining bits, so oversized buckets are split recursively.

A *table* is a sequence of selected blocks. Table 0 has none, and the others are numbered like the nodes of a heap.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import rebatch_by_group
from modelyard.llm.components import union_components
from modelyard.plans.joins import lookup
from modelyard.plans.shared import store

MAX_BUCKET_ROWS = 2048
BUCKET_KEY = ("table", "block_bits")


def cluster_fingerprints(
    fingerprints: DataFrame, max_bits: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Cluster the distinct values of the ``fingerprint`` column, returning ``(table, root, fingerprint)``.

    A cluster, identified by its table and its smallest member ``root``, is a set of fingerprints in one bucket that are
    connected by Hamming distances of at most ``max_bits``. Every such pair shares a cluster, unmatched fingerprints
    are omitted, and no cluster has more than ``bucket_rows`` members. The pairs themselves are never emitted.
    """
    if max_bits < 0 or bucket_rows < 2**max_bits:
        raise ValueError(
            "max_bits must not be negative, and bucket_rows must be at least 2 ** max_bits"
        )
    buckets = _assign_buckets(fingerprints, max_bits, bucket_rows).repartition(
        *BUCKET_KEY
    )
    ordered = buckets.sortWithinPartitions("block_bits", "table")
    return ordered.mapInArrow(
        partial(_cluster_buckets, max_bits=max_bits),
        "table bigint, root bigint, fingerprint bigint",
    )


def table_masks(table: int, max_bits: int) -> tuple[int, list[int]]:
    """Return the bit mask of a table's bucket key, and the masks of the blocks skipped in selecting it."""
    if table == 0:
        return 0, []
    parent, block_index = divmod(table - 1, max_bits + 1)
    parent_mask, skipped_masks = table_masks(parent, max_bits)
    free_bits = [1 << bit for bit in range(64) if not parent_mask >> bit & 1]
    blocks = [sum(free_bits[i :: max_bits + 1]) for i in range(block_index + 1)]
    return parent_mask | blocks[-1], skipped_masks + blocks[:-1]


def _assign_buckets(
    fingerprints: DataFrame, max_bits: int, bucket_rows: int
) -> DataFrame:
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("table"))
    tables = [0]
    finished = []
    bucket = F.struct(*BUCKET_KEY).alias("bucket")
    while True:
        bucketed = pending.select(
            "fingerprint", F.inline(_child_tables(tables, max_bits))
        ).select(
            "fingerprint",
            "table",
            F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block_bits"),
        )
        oversized = store(
            bucketed.groupBy(*BUCKET_KEY).count().filter(F.col("count") > bucket_rows),
            "crowded_buckets",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, bucketed)
        tables = oversized.agg(F.collect_set("table")).first()[0]
        sizes = oversized.select(bucket, "count")
        with_sizes = lookup(bucketed.select("*", bucket), sizes, "bucket", counts=sizes)
        finished.append(
            with_sizes.filter(F.col("count").isNull()).select(*bucketed.columns)
        )
        pending = store(
            with_sizes.filter(F.col("count").isNotNull()).select(
                "fingerprint", "table"
            ),
            "crowded_prints",
        )


def _child_tables(tables: list[int], max_bits: int) -> Column:
    """Return the children of the row's table with their masks. Each child selects one additional block."""

    def children_sql(table: int) -> str:
        child_ids = range(table * (max_bits + 1) + 1, (table + 1) * (max_bits + 1) + 1)
        masks = [
            np.uint64(table_masks(child_id, max_bits)[0]).view(np.int64)
            for child_id in child_ids
        ]
        return ", ".join(
            f"named_struct('table', {child_id}L, 'mask', {mask}L)"
            for child_id, mask in zip(child_ids, masks)
        )

    entries = ", ".join(f"{table}L, array({children_sql(table)})" for table in tables)
    return F.expr(f"map({entries})")[F.col("table")]


def _cluster_buckets(
    batches: Iterator[pa.RecordBatch], max_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch, boundaries in rebatch_by_group(batches, BUCKET_KEY):
        tables = batch["table"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(fingerprints))
        for left, right in _find_close_pairs(
            fingerprints.view(np.uint64), tables, boundaries, max_bits
        ):
            roots = union_components(roots, left, right)
        members = np.flatnonzero(np.bincount(roots)[roots] > 1)
        cluster_min = fingerprints.copy()
        np.minimum.at(cluster_min, roots[members], fingerprints[members])
        yield pa.record_batch(
            {
                "table": tables[members],
                "root": cluster_min[roots[members]],
                "fingerprint": fingerprints[members],
            }
        )


def _find_close_pairs(
    fingerprints: np.ndarray, tables: np.ndarray, boundaries: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of same-bucket pairs within ``max_bits``. A pair is emitted only for its first matching block."""
    sizes = np.diff(boundaries)
    bucket_end = np.repeat(boundaries[1:], sizes)
    distinct_tables, table_index = np.unique(
        tables[boundaries[:-1]], return_inverse=True
    )
    skipped_masks = _skipped_block_masks(distinct_tables.tolist(), max_bits)
    table_index = np.repeat(table_index, sizes)
    buffer, n_buffered = [], 0
    for offset in range(sizes.max() - 1, 0, -1):
        matches = np.flatnonzero(
            np.bitwise_count(fingerprints[offset:] ^ fingerprints[:-offset]) <= max_bits
        )
        buffer.append(np.stack([matches, matches + offset]))
        n_buffered += len(matches)
        if n_buffered >= len(fingerprints) or offset == 1:
            left, right = np.concatenate(buffer, axis=1)
            diff_bits = fingerprints[left] ^ fingerprints[right]
            should_emit = (right < bucket_end[left]) & (
                skipped_masks[table_index[left]] & diff_bits[:, None]
            ).all(axis=1)
            yield left[should_emit], right[should_emit]
            buffer, n_buffered = [], 0


def _skipped_block_masks(tables: list[int], max_bits: int) -> np.ndarray:
    """Return each table's skipped block masks, padded with an all-ones mask on which no distinct fingerprints match."""
    skipped_masks = [table_masks(table, max_bits)[1] for table in tables]
    width = max(map(len, skipped_masks))
    return np.array(
        [blocks + [2**64 - 1] * (width - len(blocks)) for blocks in skipped_masks],
        np.uint64,
    )

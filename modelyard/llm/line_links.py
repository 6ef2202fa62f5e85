"""Verify candidate lines by edit similarity, in tiles of bounded size and without materializing all pairs."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import rebatch_by_group
from modelyard.llm.components import EDGE_SCHEMA, connected_components
from modelyard.llm.edit_distance import (
    NUM_CHAR_CLASSES,
    edit_distance_lower_bounds,
    is_similar,
    encode_char_classes,
)
from modelyard.llm.line_seeds import CHARS_AT_ONCE, allowed_edits, make_sketch_filter
from modelyard.plans.arrays import range_pairs, split_by_size
from modelyard.plans.joins import lookup
from modelyard.plans.shared import store

TILE_BYTES = 2**22
# Per-row overhead added to each line's length, which also bounds the number of lines in a tile.
ROW_BYTES = 512
NEIGHBOURS = 3
PAIRS_AT_ONCE = 2**13
MIN_BULK_PAIRS = 32
MAX_HEAD_CHARS = 2048


def similar_line_groups(
    members: DataFrame, min_similarity: float, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return the connected components ``(node, root)`` of lines that match by both sketch and edit similarity.

    ``members`` is a materialized table ``(circle, node, sketch, slack, is_head, line)``, where ``circle`` is the
    cluster ID. Every candidate pair shares a cluster, and each cluster has at least one line marked as its head.

    A cluster that fits in one tile is fully verified there. A larger one is split into chunks that are each compared
    with all of its heads, which connects a large set of near-duplicates in linear time. Lines left outside the
    cluster's largest component are then compared with every chunk, so no edge is missed.
    """
    verify = partial(_verify_candidate_edges, min_similarity=min_similarity)
    members = members.withColumn("root", F.col("node"))
    large_clusters = store(
        _count_chunks(members, tile_bytes, "n_chunks").filter(F.col("n_chunks") > 1),
        "large_circles",
    )
    if large_clusters.isEmpty():
        return connected_components(verify(members.withColumn("tile", F.col("circle"))))

    chunked = (
        lookup(members, large_clusters, "circle")
        .fillna({"n_chunks": 1})
        .withColumn("n_guest_chunks", F.lit(1))
    )
    oversized = chunked.filter(F.col("n_chunks") > 1)
    components = connected_components(
        verify(_build_comparison_tiles(chunked, oversized.filter("is_head")))
    )

    labelled = oversized.drop("root", "n_guest_chunks").join(components, "node", "left")
    labelled = store(
        labelled.withColumn("root", F.coalesce("root", "node")), "crowded_lines"
    )
    component_sizes = labelled.groupBy("circle", "root").count()
    largest = component_sizes.groupBy("circle").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    remaining = lookup(labelled, store(largest, "largest_groups"), "circle").filter(
        F.col("root") != F.col("largest")
    )
    probe_chunks = store(
        _count_chunks(remaining, tile_bytes, "n_guest_chunks"), "stray_chunks"
    )
    if probe_chunks.isEmpty():
        return components
    targets, probes = (
        lookup(side, probe_chunks, "circle", "inner")
        for side in (labelled, remaining.drop("largest"))
    )
    return connected_components(
        verify(_build_comparison_tiles(targets, probes)).unionByName(components)
    )


def _count_chunks(members: DataFrame, tile_bytes: int, alias: str) -> DataFrame:
    return members.groupBy("circle").agg(
        F.ceil(F.sum(F.octet_length("line") + ROW_BYTES) / tile_bytes).alias(alias)
    )


def _build_comparison_tiles(targets: DataFrame, probes: DataFrame) -> DataFrame:
    """Replicate rows into one tile per combination of target chunk and probe chunk within each cluster."""

    def hash_chunk(count_column: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_column))

    def all_chunks(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column).cast("bigint") - 1))

    left = targets.withColumn("chunk", hash_chunk("n_chunks")).withColumn(
        "guest_chunk", all_chunks("n_guest_chunks")
    )
    right = probes.withColumn("guest_chunk", hash_chunk("n_guest_chunks")).withColumn(
        "chunk", all_chunks("n_chunks")
    )
    return left.unionByName(right).withColumn(
        "tile", F.xxhash64("circle", "chunk", "guest_chunk")
    )


def _verify_candidate_edges(tiles: DataFrame, min_similarity: float) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in rebatch_by_group(batches, ["tile"]):
            tile_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            old_roots = rows["root"].to_numpy()
            new_roots, sketch_widths = (
                old_roots.copy(),
                pc.binary_length(rows["sketch"]).to_numpy(),
            )
            for mask in (sketch_widths == width for width in np.unique(sketch_widths)):
                new_roots[mask] = _merge_similar_lines(
                    rows.filter(mask), tile_ids[mask], min_similarity
                )
            nodes, roots = np.unique(
                np.stack([old_roots, new_roots])[:, old_roots != new_roots], axis=1
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    rows = (
        tiles.select("tile", "root", "sketch", "slack", "line")
        .repartition("tile")
        .distinct()
    )
    # Tiles with the same sketch size have lines of similar length, so their pairs can be filtered in one batch.
    rows = rows.sortWithinPartitions(
        F.length("sketch"), "tile", F.length("line"), "line"
    )
    return rows.mapInArrow(verify_partition, EDGE_SCHEMA)


def _merge_similar_lines(
    rows: pa.RecordBatch, tiles: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Merge similar lines within each tile and return each row's updated ``root``.

    Each tile's lines must be sorted by ascending length. Neighbouring rows are compared first, which connects large
    sets of near-duplicates, and pairs that are already connected are skipped. Most tiles are tiny, so the pairs of
    all tiles are prefiltered in bulk before any is compared individually.
    """
    roots = rows["root"].to_numpy().copy()
    lines = rows["line"].to_pylist()
    codes = encode_char_classes("".join(lines))
    lengths = pc.utf8_length(rows["line"]).to_numpy().astype(np.int64)
    histograms = _count_char_classes(codes, lengths)
    max_edits = allowed_edits(lengths, min_similarity)
    indices = np.arange(len(lines))
    sort_keys = tiles * (lengths.max() + 1) + lengths
    window_starts = np.searchsorted(sort_keys, sort_keys - max_edits)
    sketches_match = make_sketch_filter(rows["sketch"], rows["slack"].to_numpy())

    def verify_and_merge(pairs: np.ndarray) -> None:
        for left, right in _prune_by_lower_bound(
            pairs, codes, lengths, max_edits
        ).tolist():
            if roots[left] != roots[right] and is_similar(
                lines[left], lines[right], min_similarity
            ):
                low, high = sorted((roots[left], roots[right]))
                roots[roots == high] = low

    def process_candidates(pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> None:
        pending = np.empty((0, 2), np.int64)
        for longer, shorter in pairs:
            unconnected = np.flatnonzero(roots[longer] != roots[shorter])
            matched = unconnected[
                sketches_match(longer[unconnected], shorter[unconnected])
            ]
            longer = longer[matched]
            shorter = shorter[matched]
            mask = (
                np.minimum(histograms[longer], histograms[shorter]).sum(axis=1)
                >= lengths[longer] - max_edits[longer]
            )
            pending = np.concatenate(
                [pending, np.stack([longer[mask], shorter[mask]], axis=1)]
            )
            if len(pending) >= PAIRS_AT_ONCE:
                verify_and_merge(pending)
                pending = pending[:0]
        verify_and_merge(pending)

    for step in range(1, NEIGHBOURS + 1):
        longer = np.flatnonzero(indices - step >= window_starts)
        process_candidates([(longer, longer - step)])
    process_candidates(
        range_pairs(
            window_starts,
            np.maximum(indices - NEIGHBOURS, window_starts),
            PAIRS_AT_ONCE,
        )
    )
    return roots


def _count_char_classes(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a character class histogram per line. ``codes`` holds the concatenated classes of all lines."""
    counts = np.empty((len(lengths), NUM_CHAR_CLASSES), np.int32)
    bounds = np.cumulative_sum(lengths, include_initial=True)
    for start, end in split_by_size(lengths, CHARS_AT_ONCE):
        bins = np.repeat(np.arange(end - start) * NUM_CHAR_CLASSES, lengths[start:end])
        bins += codes[bounds[start] : bounds[end]]
        counts[start:end] = np.bincount(bins, minlength=counts[start:end].size).reshape(
            end - start, -1
        )
    return counts


def _prune_by_lower_bound(
    pairs: np.ndarray, codes: np.ndarray, lengths: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Drop the ``(longer, shorter)`` pairs whose prefixes or suffixes alone exceed the edit budget.

    Pairs are grouped by the number of characters to be read, so that short lines are not padded to long ones.
    """
    ends = np.cumsum(lengths) + MAX_HEAD_CHARS
    padded = np.pad(codes, MAX_HEAD_CHARS)
    for chars, starts in ((padded, ends - lengths), (padded[::-1], len(padded) - ends)):
        n_words = np.minimum(
            max_edits[pairs[:, 0]] * 3 // 2 // 64 + 1, MAX_HEAD_CHARS // 64
        )
        mask = np.ones(len(pairs), bool)
        for count in np.unique(n_words):
            if len(group := np.flatnonzero(n_words == count)) >= MIN_BULK_PAIRS:
                line_ids, inverse = np.unique(pairs[group], return_inverse=True)
                prefixes = sliding_window_view(chars, count * 64)[starts[line_ids]]
                mask[group] = (
                    edit_distance_lower_bounds(
                        prefixes, lengths[line_ids], *inverse.reshape(-1, 2).T
                    )
                    <= max_edits[pairs[group, 0]]
                )
        pairs = pairs[mask]
    return pairs

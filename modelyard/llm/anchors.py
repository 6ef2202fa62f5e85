"""Group fixed-length text windows by anchor (minimizer), so that identical windows are always in the same group.

A window's anchor is the fixed-length substring whose prefix has the smallest hash. It depends only on the window's
content, and adjacent windows usually share an anchor, so a text can be represented by a few runs of windows.
"""

from typing import NamedTuple

import numpy as np

from modelyard.llm.batches import sliding_byte_windows
from modelyard.plans.arrays import concat_ranges, run_starts, mix64

WINDOWS_PER_BLOCK = 2**15
MAX_RUN_WINDOWS = 1024
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    n_places: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> AnchorRuns:
    """Assign every window contained in a text ``data[offsets[i]:offsets[i + 1]]`` to exactly one run.

    ``start`` is the offset within the run's text and ``anchor`` is a hash. ``n_places`` is the number of positions at
    which the anchor was found in the run; two identical windows always have distinct anchor positions.
    """
    block_starts = range(0, len(data) - window + 1, WINDOWS_PER_BLOCK)
    block_runs = [
        _find_block_runs(data, offsets, block_start, window, anchor_bytes)
        for block_start in block_starts
    ]
    row, start, end, anchor = np.concatenate(
        [np.empty((4, 0), np.int64), *block_runs], axis=1
    )

    # Periodic text produces consecutive runs with the same anchor. Merge them, then split into bounded-length chunks.
    group_starts = run_starts(row, anchor)
    n_positions = np.diff(group_starts, append=len(row))
    start = start[group_starts]
    end = end[group_starts + n_positions - 1]
    n_chunks = -((start - end) // MAX_RUN_WINDOWS)
    group_idx = np.repeat(np.arange(len(group_starts)), n_chunks)
    start = start[group_idx] + MAX_RUN_WINDOWS * concat_ranges(n_chunks)
    n_windows = np.minimum(end[group_idx] - start, MAX_RUN_WINDOWS)
    row = row[group_starts][group_idx]
    return AnchorRuns(
        row,
        start - offsets[row],
        n_windows,
        anchor[group_starts][group_idx],
        n_positions[group_idx],
    )


def _find_block_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    block_start: int,
    window: int,
    anchor_bytes: int,
) -> np.ndarray:
    """Return the text index, start, end and anchor hash for each run of a block's windows sharing an anchor position."""
    block = data[block_start : block_start + WINDOWS_PER_BLOCK + window - 1]
    n_windows = len(block) - window + 1
    prefix_bytes = min(anchor_bytes, 8)
    prefixes = sliding_byte_windows(block.tobytes(), "<u8") & np.uint64(
        256**prefix_bytes - 1
    )
    scores = prefixes[: len(block) - anchor_bytes + 1] * GOLDEN_MULTIPLIER
    scores &= ~LOW_32_BITS_MASK
    scores |= np.arange(len(scores), dtype=np.uint64)
    min_scores = _sliding_minimum(scores, window - anchor_bytes + 1)

    is_run_start = np.concatenate([[True], min_scores[1:] != min_scores[:-1]])
    text_boundaries = (
        offsets[
            slice(
                *np.searchsorted(offsets, [block_start, block_start + len(block) + 1])
            )
        ]
        - block_start
    )
    for split_points in (text_boundaries, text_boundaries - window + 1):
        is_run_start[split_points[(split_points >= 0) & (split_points < n_windows)]] = (
            True
        )
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, starts + block_start, side="right") - 1

    segment_offsets = np.array(
        [
            *range(0, anchor_bytes - prefix_bytes, prefix_bytes),
            anchor_bytes - prefix_bytes,
        ]
    )
    segments = prefixes[
        (min_scores[starts] & LOW_32_BITS_MASK).astype(np.int64)[:, None]
        + segment_offsets
    ]
    anchor_hashes = (
        mix64(segments + segment_offsets.astype(np.uint64) * GOLDEN_MULTIPLIER)
        .sum(axis=1)
        .view(np.int64)
    )
    runs = np.stack(
        [
            rows,
            starts + block_start,
            np.append(starts[1:], n_windows) + block_start,
            anchor_hashes,
        ]
    )
    return runs[:, starts + block_start + window <= offsets[rows + 1]]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values

"""NumPy helpers for runs, ranges and hashing, used to process batches within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The multipliers and shifts of the SplitMix64 finalizer.
HASH_MIX_STEPS = ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31))


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges that exceed ``target_size`` by at most the size of their last item."""
    starts = run_starts((np.cumsum(sizes) - sizes) // target_size)
    return pairwise([*starts.tolist(), len(sizes)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including the first row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., count - 1`` for all counts."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def range_pairs(
    starts: np.ndarray, ends: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs ``(i, j)`` with ``starts[i] <= j < ends[i]``, in batches of about ``batch_size``."""
    counts = ends - starts
    for lo, hi in split_by_size(counts, batch_size):
        repeats = counts[lo:hi]
        yield np.repeat(np.arange(lo, hi), repeats), np.repeat(
            starts[lo:hi], repeats
        ) + concat_ranges(repeats)


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits, for storage or transfer."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers so that every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    for multiplier, shift in HASH_MIX_STEPS:
        mixed *= np.uint64(multiplier)
        mixed ^= mixed >> shift
    return mixed


def uniform_by_key(keys: np.ndarray, n_per_key: int, *seeds: int) -> np.ndarray:
    """Generate ``n_per_key`` uniform values in (0, 1) per 64-bit key, determined only by the key and the seeds."""
    salts = (
        np.random.default_rng(seeds).integers(2**63, size=n_per_key).astype(np.uint64)
    )
    return ((mix64(mix64(keys.view(np.uint64))[:, None] + salts) >> 12) + 0.5) / 2**52

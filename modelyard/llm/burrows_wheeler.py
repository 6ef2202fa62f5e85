"""Find repeated fixed-length windows in a bounded text shard using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common
prefix array based on the Burrows-Wheeler transform" (2013), with values capped at the window length.
"""

import numpy as np

END, SEPARATOR = 0, 1


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the bytes that start a repeated window. Windows cannot cross text boundaries."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.int16) + SEPARATOR
    symbols = np.append(np.insert(codes[data], offsets[1:], SEPARATOR), np.int16(END))
    suffix_array = build_suffix_array(symbols)
    is_full_match = build_bounded_lcp_array(symbols[suffix_array - 1], window) == window
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = is_full_match[:-1] | is_full_match[1:]
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    return is_repeated[symbols > SEPARATOR] & (remaining_bytes >= window)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique zero sentinel.

    Suffixes are first sorted by as many symbols as fit in an int64 key. Ties are then resolved by prefix doubling.
    """
    n = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + n]

    suffix_array = np.empty(n, np.int32)
    rank = np.empty(n, np.int32)
    positions = suffixes = np.arange(n, dtype=np.int32)
    while len(positions):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_starts = np.maximum.accumulate(positions * is_boundary[:-1])
        suffix_array[positions], rank[suffixes] = suffixes, group_starts
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_starts[tied].astype(np.int64) * n + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Build the LCP array from a BWT, with values capped at ``limit`` and a -1 sentinel at each end.

    Iteration ``length`` takes intervals of suffixes with a common prefix of that length and extends them backwards by
    one symbol. An interval end visited for the first time has an LCP of exactly ``length``, and only those intervals
    are extended further. Positions still unvisited after ``limit`` iterations have an LCP of at least ``limit``.
    """
    index = _BackwardSearchIndex(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.int32)
    lcp[[0, -1]] = -1
    starts = np.array([0], np.int32)
    ends = np.array([len(bwt)], np.int32)
    for length in range(limit):
        starts, ends = index.extend(starts, ends)
        unvisited = np.flatnonzero(lcp.take(ends) == limit)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp


class _BackwardSearchIndex:
    """Backward search index that maps suffix array intervals to the intervals obtained by prepending a symbol.

    The BWT is stored as a wavelet matrix, least significant bit first. Each level is one radix sort pass, so tracing
    a position through all levels gives the rank of the suffix that is one symbol longer (the LF mapping).
    """

    def __init__(self, bwt: np.ndarray) -> None:
        self.runs = np.cumsum(np.diff(bwt, prepend=bwt[:1]) != 0, dtype=np.int32)
        self.longer = np.empty(len(bwt), np.int32)
        self.longer[np.argsort(bwt, kind="stable")] = np.arange(
            len(bwt), dtype=np.int32
        )
        self.zeros_before = []
        for bit in range(int(bwt.max()).bit_length()):
            is_zero = bwt & 1 << bit == 0
            self.zeros_before.append(
                np.cumulative_sum(is_zero, dtype=np.int32, include_initial=True)
            )
            bwt = np.concatenate([bwt.compress(is_zero), bwt.compress(~is_zero)])

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each interval backwards, returning one interval per distinct preceding symbol."""
        is_single_run = self.runs.take(starts) == self.runs.take(ends - 1)
        mapped_starts = self.longer.take(starts.compress(is_single_run))
        mapped_ends = mapped_starts + (ends - starts).compress(is_single_run)
        mixed_intervals = np.stack([starts, ends]).compress(~is_single_run, axis=1)
        if mixed_intervals.size:
            for zeros_before in self.zeros_before:
                zero_ranks = zeros_before.take(mixed_intervals)
                children = np.concatenate(
                    [zero_ranks, mixed_intervals - zero_ranks + zeros_before[-1]],
                    axis=1,
                )
                mixed_intervals = children.compress(children[0] < children[1], axis=1)
        return np.concatenate([mapped_starts, mixed_intervals[0]]), np.concatenate(
            [mapped_ends, mixed_intervals[1]]
        )

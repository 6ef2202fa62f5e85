"""SimHash fingerprints: each bit is the majority vote of that bit over the hashes of a text's features."""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import xxhash

from modelyard.plans.arrays import concat_ranges

BYTE_LSB_MASK = np.uint64(0x0101010101010101)
MAX_VOTES_PER_BYTE = 255


def shingle_fingerprints(
    texts: Sequence[bytes], shingle_size: int, seed: int
) -> np.ndarray:
    """Compute each text's SimHash from the XXH64 of its space-joined, ASCII-lowercased ``shingle_size``-word shingles.

    Every occurrence of a shingle counts. A text with fewer words is one shingle, and a text without words gets zero.
    """
    hashes = [_shingle_hashes(text, shingle_size, seed) for text in texts]
    return majority_bits(
        np.concatenate(hashes), np.array([len(text_hashes) for text_hashes in hashes])
    )


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each consecutive group of ``counts`` hashes, as signed integers.

    Each addition counts eight bit positions in separate byte lanes, over chunks small enough not to overflow a byte.
    """
    fingerprints = np.zeros(len(counts), np.int64)
    non_empty = counts > 0
    if non_empty.any():
        counts = counts[non_empty]
        n_chunks = -(-counts // MAX_VOTES_PER_BYTE)
        starts = np.repeat(
            np.cumsum(counts) - counts, n_chunks
        ) + MAX_VOTES_PER_BYTE * concat_ranges(n_chunks)
        sums = [
            np.add.reduceat((hashes >> shift) & BYTE_LSB_MASK, starts)
            for shift in range(8)
        ]
        chunk_votes = np.stack(
            [lanes.view(np.uint8) for lanes in sums], axis=1
        ).reshape(-1, 64)
        votes = np.add.reduceat(
            chunk_votes.astype(np.int32), np.cumsum(n_chunks) - n_chunks, dtype=np.int32
        )
        fingerprints[non_empty] = np.packbits(
            votes > counts[:, None] // 2, axis=1, bitorder="little"
        ).view("<i8")[:, 0]
    return fingerprints


def _shingle_hashes(text: bytes, shingle_size: int, seed: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(*[words[offset:] for offset in range(min(shingle_size, len(words)))])
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), np.uint64
    )

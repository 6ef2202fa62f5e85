"""Exact checks of whether two strings are within an edit distance threshold."""

import math
from itertools import pairwise, repeat

import numpy as np

PROBE_CHARS = 12
MAX_PROBE_OFFSET = 128
EARLY_EXIT_CHECK_INTERVAL = 32
NUM_CHAR_CLASSES = 64


def is_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether the Levenshtein similarity, ``1 - distance / max_length``, is at least ``min_similarity``."""
    max_edits = math.floor(round((1 - min_similarity) * max(len(left), len(right)), 6))
    if abs(len(left) - len(right)) > max_edits:
        return False
    left, right = _strip_common_affixes(left, right)
    return (
        _edit_distance_upper_bound(left, right, max_edits) <= max_edits
        or edit_distance(left, right, max_edits) <= max_edits
    )


def edit_distance(left: str, right: str, limit: float = math.inf) -> int:
    """Compute the Levenshtein distance with Myers' bit-parallel algorithm.

    Each column of the dynamic programming (DP) matrix is stored as two bit vectors, ``vp`` and ``vn``, marking its
    positive and negative vertical deltas. Values never decrease along the diagonal that ends in the final cell, so
    the first value found above ``limit`` on that diagonal is returned early.
    """
    char_masks = _char_bitmasks(left)
    column_mask = (1 << len(left)) - 1
    vp, vn = column_mask, 0
    for offset in range(0, len(right), EARLY_EXIT_CHECK_INTERVAL):
        if (row := offset + len(left) - len(right)) > 0:
            row_mask = (1 << row) - 1
            if (
                lower_bound := offset
                + (vp & row_mask).bit_count()
                - (vn & row_mask).bit_count()
            ) > limit:
                return lower_bound
        for matches in map(
            char_masks.get,
            right[offset : offset + EARLY_EXIT_CHECK_INTERVAL],
            repeat(0),
        ):
            d0 = (((matches & vp) + vp) ^ vp) | matches | vn
            hp_shifted = (vn | (column_mask ^ (d0 | vp))) << 1 | 1
            vp = (vp & d0) << 1 | (column_mask ^ (d0 | hp_shifted))
            vn = hp_shifted & d0
        vp, vn = vp & column_mask, vn & column_mask
    return len(right) + vp.bit_count() - vn.bit_count()


def encode_char_classes(text: str) -> np.ndarray:
    """Hash each character to a small class id. Collisions can only lower the computed edit distance."""
    return _code_points(text).astype(np.uint8) & (NUM_CHAR_CLASSES - 1)


def edit_distance_lower_bounds(
    prefixes: np.ndarray, lengths: np.ndarray, longer: np.ndarray, shorter: np.ndarray
) -> np.ndarray:
    """Compute edit distance lower bounds for a batch of string pairs from their prefixes.

    ``prefixes`` has one row per string: its prefix encoded by :func:`encode_char_classes` and padded to a multiple of
    64. The DP matrix of the prefixes is filled as in :func:`edit_distance`, in blocks of 64 rows, and the bound is read
    from the diagonal that ends in the full matrix's final cell. Blocks advance as a wavefront, each one column behind
    the block above it.
    """
    rows = np.minimum(lengths[longer], prefixes.shape[1])
    columns = np.maximum(rows - (lengths[longer] - lengths[shorter]), 0)
    n_blocks = -(-int(rows.max()) // 64)
    n_columns = int(columns.max())
    blocks = np.arange(n_blocks)[:, None]
    shape = (n_blocks, len(rows))
    char_masks = np.zeros(len(prefixes) * n_blocks * NUM_CHAR_CLASSES, np.uint64)
    for bit in range(64):
        char_classes = prefixes[:, bit : n_blocks * 64 : 64].ravel()
        char_masks[
            np.arange(0, len(char_masks), NUM_CHAR_CLASSES) + char_classes
        ] |= np.uint64(1 << bit)
    column_chars = np.ascontiguousarray(prefixes[shorter, :n_columns].T)
    mask_offsets = (longer * n_blocks + blocks) * NUM_CHAR_CLASSES

    last_steps = np.where(columns > 0, columns - 1 + blocks, -1).ravel()
    finish_order = np.argsort(last_steps)
    step_offsets = (
        last_steps[finish_order].searchsorted(np.arange(n_columns + n_blocks)).tolist()
    )
    vp = np.full(shape, 2**64 - 1, np.uint64)
    vn = np.zeros(shape, np.uint64)
    hp_carry = np.ones((n_blocks + 1, len(rows)), np.uint64)
    hn_carry = np.zeros((n_blocks + 1, len(rows)), np.uint64)
    final_vp, final_vn = np.zeros((2, *shape), np.uint64)
    for step, (start, end) in enumerate(pairwise(step_offsets)):
        top = max(step + 1 - n_columns, 0)
        bottom = min(step + 1, n_blocks)
        active = slice(top, bottom)
        below = slice(top + 1, bottom + 1)
        matches = (
            char_masks.take(
                mask_offsets[active]
                + column_chars[step + 1 - bottom : step + 1 - top][::-1]
            )
            | hn_carry[active]
        )
        d0 = (((matches & vp[active]) + vp[active]) ^ vp[active]) | matches | vn[active]
        hp = vn[active] | ~(d0 | vp[active])
        hn = vp[active] & d0
        hp_shifted = (hp + hp) | hp_carry[active]
        hn_shifted = (hn + hn) | hn_carry[active]
        hp_carry[below], hn_carry[below] = hp >> 63, hn >> 63
        vp[active], vn[active] = hn_shifted | ~(d0 | hp_shifted), hp_shifted & d0
        if start < end:
            final_vp.put(finish_order[start:end], vp.take(finish_order[start:end]))
            final_vn.put(finish_order[start:end], vn.take(finish_order[start:end]))
    row_mask = np.uint64(2**64 - 1) >> np.clip(
        64 * (blocks + 1) - rows, 0, 64
    ).astype(np.uint64)
    n_vp, n_vn = (
        np.bitwise_count(bits & row_mask).sum(axis=0, dtype=np.int64)
        for bits in (final_vp, final_vn)
    )
    return np.where(columns > 0, columns, rows) + n_vp - n_vn


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _char_bitmasks(text: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in ``text``."""
    alphabet, masks = "".join(set(text)), {}
    alphabet_codes = _code_points(alphabet)
    codes = _code_points(text)
    for start in range(0, len(alphabet), NUM_CHAR_CLASSES):
        rows = np.packbits(
            alphabet_codes[start : start + NUM_CHAR_CLASSES, None] == codes,
            axis=1,
            bitorder="little",
        )
        masks.update(
            zip(
                alphabet[start:],
                (int.from_bytes(row.tobytes(), "little") for row in rows),
            )
        )
    return masks


def _edit_distance_upper_bound(left: str, right: str, max_edits: int) -> int:
    """Compute an upper bound by splitting both strings at common substrings, stopping once within ``max_edits``."""
    cost = max(len(left), len(right))
    unaligned = [(left, right)]
    while unaligned and cost > max_edits:
        left, right = unaligned.pop()
        for split in (len(left) // 2, len(left) // 4, 3 * len(left) // 4):
            probe = left[split : split + PROBE_CHARS]
            search_start = max(
                0, split - abs(len(left) - len(right)) - MAX_PROBE_OFFSET
            )
            if (
                len(probe) == PROBE_CHARS
                and (match_pos := right.find(probe, search_start)) >= 0
            ):
                parts = [
                    _strip_common_affixes(left[:split], right[:match_pos]),
                    _strip_common_affixes(left[split:], right[match_pos:]),
                ]
                cost += sum(max(map(len, part)) for part in parts) - max(
                    len(left), len(right)
                )
                unaligned += parts
                break
    return cost


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    prefix_length = _common_prefix_length(left, right)
    left = left[prefix_length:]
    right = right[prefix_length:]
    suffix_length = _common_prefix_length(left[::-1], right[::-1])
    return left[: len(left) - suffix_length], right[: len(right) - suffix_length]


def _common_prefix_length(left: str, right: str) -> int:
    """Return the common prefix length, using binary search so that characters are compared in bulk."""
    low = 0
    high = min(len(left), len(right)) if left[:1] == right[:1] else 0
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low

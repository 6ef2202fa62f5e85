"""Generate candidates for an edit similarity self-join over lines, without comparing all pairs.

A pair is searched for in the length band of its longer line; band ``b`` covers lengths in ``[2 ** b, 2 ** (b + 1))``.
It is a candidate if both lines contain the same seed (a character n-gram) at positions compatible with the edit
budget, and if their sketches (bitsets of shorter n-grams) overlap as much as expected after that many edits.

Below ``2 ** EXACT_BANDS`` characters, neither filter has false negatives. For longer lines, seeds that are guaranteed
to survive are so short that nearly all lines share one. Their seeds and sketches are instead sized for random edits
at the maximum allowed rate, so a pair near the threshold with evenly spread edits can be missed.

Near-duplicates are found in every shard in which they share a seed. Each line therefore carries its leading seeds
(``leads``), the few that fall in its first shards, and a shard skips any cluster that these prove to be fully
connected in an earlier shard.

A line has seeds in many shards, and its sketch and leading seeds take more space than its seeds in any one of them.
Adjacent shards therefore share a task, which receives each line once and clusters its shards sequentially.
"""

import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import flat_bytes
from modelyard.llm.components import union_components
from modelyard.plans.arrays import (
    concat_ranges,
    downcast_integers,
    range_pairs,
    run_starts,
    mix64,
    split_by_size,
)
from modelyard.plans.frames import core_count
from modelyard.plans.shared import Scratch

EXACT_BANDS = 5
MAX_BANDS = 64
SEEDS_PER_LINE = 64
LEADS_PER_LINE = 4
SHARD_SEEDS = 2**22
MAX_JOINED_SHARDS = 4
MIN_TASKS_PER_CORE = 2
# Shards are processed in passes, so that the seeds on disk at any time are about as large as the lines themselves.
TURN_BYTES_PER_CHAR = 1.25
MIN_TURN_BYTES = 2**28
# Serialized size of a line, excluding its sketch and leading seeds, and of each seed or leading seed.
ROW_BYTES = 16
SEED_BYTES = 6
CROWD_LINES = 32
NO_CROWD = -1
SKETCH_ZONES = 4
# Sketches must reach the average overlap left by random edits at the maximum allowed rate. The variance is higher
# for lines under 512 characters, so they only need this fraction of it.
SKETCH_MARGIN = 0.8
CHARS_AT_ONCE = 2**16
SEEDS_AT_ONCE = 2**17
PACKET_SEEDS = 2**18
PAIRS_AT_ONCE = 2**14
WORDS_AT_ONCE = 2**15
# For seeds with at least this many postings, a sliding window scan is faster than enumerating their pairs.
MIN_WINDOW = 8
# A seed is frequent if its postings fill at least this many windows, which are then compared block by block.
MIN_BLOCKS = 8
WINDOW_PAIRS_AT_ONCE = 2**16
BLOCK_PAIRS_AT_ONCE = 2**10
MULTIPLIER = 0x9E3779B97F4A7C15
SEED = np.dtype([("key", "<u4"), ("place", "<i4")])
LEAD = np.dtype([("key", "<u4"), ("place", "<i4"), ("shard", "<i4")])
PACKET_SCHEMA = "shard bigint, rows binary"
CIRCLE_SCHEMA = "circle bigint, node bigint, sketch binary, slack int, is_head boolean"


class Holders(NamedTuple):
    """Seed occurrences (postings), sorted by key, with the row index, length and edit budget of their lines.

    An offset is the number of characters before the seed's start minus the number of remaining characters. Two
    matching sketches have at least as many bits in common as the smaller of their ``needs``.
    """

    keys: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    limits: np.ndarray
    needs: np.ndarray

    def take(self, positions: np.ndarray) -> "Holders":
        return Holders(*(values.take(positions) for values in self))

    @property
    def figures(self) -> tuple[np.ndarray, ...]:
        """The fields that determine whether two postings of a seed are within the edit budget."""
        return self.lengths, self.offsets, self.limits


def find_candidate_clusters(
    lines: DataFrame,
    min_similarity: float,
    shard_seeds: int = SHARD_SEEDS,
    scratch: Scratch | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Cluster a materialized table ``(node, line)`` so that every candidate pair shares a cluster.

    Returns ``(circle, node, sketch, slack, is_head)``, where ``circle`` is the cluster ID. Each band's seeds are
    hash-partitioned into shards of about ``shard_seeds``, and clusters found by several shards are deduplicated.
    The result reads from tables in ``scratch``, or in a new directory if none is given. If the files are sorted by a
    ``length_column`` holding each line's character count, a pass skips the lines of other bands without reading them.
    """
    scratch = scratch or Scratch(lines.sparkSession)
    length = F.col(length_column) if length_column else F.length("line")
    n_lines = Counter()
    n_seeds = Counter()
    min_band, max_band = (
        F.length(F.bin(size)) - 1
        for size in (length, F.floor(F.round(length / min_similarity, 6)))
    )
    totals = sorted(
        lines.groupBy(min_band, max_band).agg(F.count("*"), F.sum(length)).collect()
    )
    for first, last, count, n_chars in totals:
        for band in range(first, last + 1):
            n_lines[band] += count
            n_seeds[band] += n_chars * _seed_sample_rate(band)
    n_shards = {band: math.ceil(total / shard_seeds) for band, total in n_seeds.items()}
    n_joined = _shards_per_task(n_lines, n_seeds, shard_seeds, core_count(lines))
    tasks = [
        (band, first_shard)
        for band, count in n_shards.items()
        for first_shard in range(0, count, n_joined[band])
    ]

    def estimate_bytes(band: int, first_shard: int) -> float:
        task_seeds = (
            n_seeds[band]
            / n_shards[band]
            * min(n_joined[band], n_shards[band] - first_shard)
        )
        row_bytes = _sketch_bits(band) // 8 + LEADS_PER_LINE * SEED_BYTES + ROW_BYTES
        return task_seeds * SEED_BYTES + min(task_seeds, n_lines[band]) * row_bytes

    def run_pass(pass_tasks: list[tuple[int, int]]) -> DataFrame:
        bands = {band: (n_shards[band], n_joined[band]) for band, _ in pass_tasks}
        lower_bound = int(2 ** min(bands, default=0) * min_similarity)
        upper_bound = 2 ** (max(bands, default=0) + 1)
        band_lines = lines.filter(
            (length >= lower_bound) & (length < upper_bound)
        ).select("node", "line")
        task_ids = [first_shard * MAX_BANDS + band for band, first_shard in pass_tasks]
        build_packets = partial(
            _seed_packets, bands=bands, wanted=task_ids, min_similarity=min_similarity
        )
        partition_id = (
            F.array_position(
                F.lit(task_ids).cast("array<bigint>"), F.col("shard")
            ).cast("int")
            - 1
        )
        seeds = band_lines.mapInArrow(build_packets, PACKET_SCHEMA).repartitionById(
            max(len(pass_tasks), 1), partition_id
        )
        return scratch.store(
            seeds.mapInArrow(
                partial(_cluster_shards, min_similarity=min_similarity), CIRCLE_SCHEMA
            )
        )

    budget = max(
        int(TURN_BYTES_PER_CHAR * sum(row[-1] for row in totals)), MIN_TURN_BYTES
    )
    return reduce(
        DataFrame.unionByName,
        map(run_pass, _batch_tasks_by_bytes(tasks, estimate_bytes, budget)),
    ).distinct()


def make_sketch_filter(
    sketches: pa.Array, slacks: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate on row pairs: neither sketch may have more unshared bits than the larger of their slacks."""
    words = _sketch_words(sketches)
    popcounts = _popcount_rows(words)

    def sketches_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = _count_common_bits(words, left, right)
        return np.maximum(
            popcounts.take(left), popcounts.take(right)
        ) - overlap <= np.maximum(slacks[left], slacks[right])

    return sketches_match


def allowed_edits(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the edit budget per length: the maximum edit distance to a similar line of equal or shorter length."""
    return np.floor(np.round((1 - min_similarity) * lengths, 6)).astype(np.int32)


def _shards_per_task(
    n_lines: Counter, n_seeds: Counter, shard_seeds: int, n_cores: int
) -> dict[int, int]:
    """Return the number of shards per task for each band. No task gets more lines than a single shard may have."""
    max_shards = min(
        max(int(n_seeds.total() / (shard_seeds * MIN_TASKS_PER_CORE * n_cores)), 1),
        MAX_JOINED_SHARDS,
    )
    return {
        band: max_shards if count <= shard_seeds else 1
        for band, count in n_lines.items()
    }


def _batch_tasks_by_bytes(
    tasks: list[tuple[int, int]],
    estimate_bytes: Callable[[int, int], float],
    budget: int,
) -> list[list[tuple]]:
    """Group tasks into passes of about ``budget`` bytes.

    Each pass recomputes the sketches of its bands, so only bands that exceed the budget are split.
    """
    passes, remaining_bytes = [[]], budget
    for _, group in groupby(tasks, key=lambda task: task[0]):
        band_tasks = list(group)
        sizes = np.array([estimate_bytes(*task) for task in band_tasks])
        for start, end in split_by_size(sizes, budget):
            if passes[-1] and sizes[start:end].sum() > remaining_bytes:
                passes, remaining_bytes = [*passes, []], budget
            passes[-1] += band_tasks[start:end]
            remaining_bytes -= sizes[start:end].sum()
    return passes


def _iter_slices(total: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, total, size))


def _sketch_words(sketches: pa.Array) -> np.ndarray:
    return flat_bytes(sketches)[0].view(np.uint64).reshape(len(sketches), -1)


def _popcount_rows(words: np.ndarray) -> np.ndarray:
    """Count the set bits in each row. Word counts are summed four at a time, as the bytes of one uint32."""
    counts = np.bitwise_count(words)
    if words.shape[1] % 4 or counts.max(initial=0) == 64:
        return counts.sum(axis=1, dtype=np.int32)
    sums = counts.view(np.uint32)
    sums *= np.uint32(0x01010101)
    sums >>= 24
    return reduce(np.add, sums.view(np.int32).T)


def _count_common_bits(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    overlap = np.empty(len(left), np.int32)
    for chunk in _iter_slices(len(left), WORDS_AT_ONCE // words.shape[1]):
        intersection = words.take(left[chunk], axis=0)
        intersection &= words.take(right[chunk], axis=0)
        overlap[chunk] = _popcount_rows(intersection)
    return overlap


def _seed_ngram_size(band: int, min_similarity: float) -> int:
    """Return the n-gram size that is guaranteed to survive the edit budget in short lines, or likely to in long ones."""
    if band < EXACT_BANDS:
        lengths = np.arange(2**band, 2 ** (band + 1))
        return max(
            1, int((lengths // (allowed_edits(lengths, min_similarity) + 1)).min())
        )
    survival_rate = max(1 / 20, (2**band) ** -0.5)
    return max(1, round(math.log(survival_rate) / math.log(min(min_similarity, 0.9))))


def _seed_sample_rate(band: int) -> float:
    return min(1, SEEDS_PER_LINE / 2**band)


def _sketch_ngram_size(band: int) -> int:
    return 2 if band < EXACT_BANDS else min(max(4, (band + 1) // 2), 6)


def _sketch_bits(band: int) -> int:
    """Return the sketch size in bits.

    Long lines use larger n-grams, which survive less often, so separating matches from chance takes more bits.
    """
    return 256 if band < 7 else 512 if band < 9 else 1024


def _hash_ngrams(chars: np.ndarray, *widths: int) -> list[np.ndarray]:
    """Hash the n-gram starting at every position, for each width. Only the high bits are well mixed.

    An n-gram is hashed by halves, and an odd-width part omits its last character, so the hash is unaffected by edits
    in those gaps.
    """

    def required_widths(width: int) -> set[int]:
        return (
            set()
            if width == 1
            else {width} | required_widths(width - 1 if width % 2 else width // 2)
        )

    hashes = {1: chars * np.uint64(MULTIPLIER)}
    for width in sorted(set().union(*map(required_widths, widths))):
        step = 1 if width % 2 else width // 2
        hashes[width] = hashes[width - step] * np.uint64(pow(MULTIPLIER, step, 2**64))
        hashes[width][:-step] += hashes[step][step:]
    return [hashes[width] for width in widths]


def _sample_ngrams(
    hashes: np.ndarray, lengths: np.ndarray, width: int, sample_rate: float
) -> tuple[np.ndarray, ...]:
    """Sample n-grams by hash, consistently across lines, and return per-line counts, positions and hashes."""
    bounds = np.cumulative_sum(lengths, include_initial=True)
    is_sampled = hashes <= np.uint64(min(int(sample_rate * 2**64), 2**64 - 1))
    is_sampled[np.maximum(bounds[1:] - np.arange(1, width)[:, None], 0)] = False
    sampled = np.flatnonzero(is_sampled)
    counts = np.diff(sampled.searchsorted(bounds))
    return counts, sampled - np.repeat(bounds[:-1], counts), mix64(hashes.take(sampled))


def _build_sketches(
    hashes: np.ndarray, lengths: np.ndarray, band: int, min_similarity: float
) -> tuple[np.ndarray, ...]:
    """Return each line's sketch and its slack: the number of bits that edits within the budget may clear.

    An n-gram is keyed by the zone of the line it falls in and by its occurrence number within that zone. Each zone is
    a matrix row, whose padding stays at the end when the rows are sorted to find repeated n-grams.
    """
    is_exact = band < EXACT_BANDS
    width = _sketch_ngram_size(band)
    n_zones = 1 if is_exact else SKETCH_ZONES
    bounds = (
        np.maximum(lengths - width + 1, 0)[:, None] * np.arange(n_zones + 1) // n_zones
    )
    sizes = np.diff(bounds).ravel()
    starts = (bounds[:, :-1] + (np.cumsum(lengths) - lengths)[:, None]).ravel()
    n_columns = max(int(sizes.max()), 1)
    high_bits = np.concatenate(
        [hashes.view("<u4")[1::2], np.zeros(n_columns, np.uint32)]
    )
    zones = sliding_window_view(high_bits, n_columns)[starts]
    pad_sizes = n_columns - sizes
    padding = np.repeat(
        np.arange(len(sizes)) * n_columns + sizes, pad_sizes
    ) + concat_ranges(pad_sizes)
    zones.put(padding, 2**32 - 1)
    zones.sort(axis=1)
    is_repeat = np.append(False, zones.ravel()[1:] == zones.ravel()[:-1])
    is_repeat[::n_columns] = is_repeat[padding] = False
    repeat_indices = np.flatnonzero(is_repeat)
    n_repeats = np.diff(
        run_starts(repeat_indices - np.arange(len(repeat_indices))),
        append=len(repeat_indices),
    )
    ngram_keys = zones.astype(np.uint64).reshape(len(lengths), -1)
    ngram_keys |= np.repeat(np.arange(n_zones, dtype=np.uint64) << 32, n_columns)
    ngram_keys.ravel()[repeat_indices] += (
        (concat_ranges(n_repeats) + 1) * n_zones
    ).view(np.uint64) << 32
    # Long lines have more hash slots than sketch bits, so only the lowest slots are kept.
    n_bits = _sketch_bits(band)
    n_slots = max(n_bits, 2 ** (band + 2))
    slots = mix64(ngram_keys).view(np.int64)
    slots &= n_slots - 1
    slots.put(padding, n_slots)
    slots += np.arange(len(lengths))[:, None] * (n_slots + 1)
    bits = np.zeros((len(lengths), n_slots + 1), bool)
    bits.ravel()[slots.ravel()] = True
    sketches = np.packbits(bits[:, :n_bits], axis=1)
    if is_exact:
        return sketches, width * allowed_edits(lengths, min_similarity)
    popcounts = _popcount_rows(sketches.view(np.uint64))
    unset_rate = 1 - popcounts / n_bits
    loss_rate = 1 - (1 if width > 4 else SKETCH_MARGIN) * min_similarity**width
    return sketches, np.ceil(
        n_bits * unset_rate * (1 - unset_rate**loss_rate)
    ).astype(np.int32)


def _select_seeds(
    ngram_hashes: np.ndarray, lengths: np.ndarray, band: int, min_similarity: float
) -> tuple[np.ndarray, ...]:
    """Return the line index, position and hash of each seed.

    Repetitive lines with too few sampled n-grams fall back to all of their distinct n-grams.
    """
    width = _seed_ngram_size(band, min_similarity)
    sample_rate = _seed_sample_rate(band)
    ends = np.cumsum(lengths)
    counts, *sampled = _sample_ngrams(ngram_hashes, lengths, width, sample_rate)
    parts = [(np.repeat(np.arange(len(lengths)), counts), *sampled)]
    if sample_rate < 1:
        for line in np.flatnonzero(counts < SEEDS_PER_LINE // 4):
            line_hashes = ngram_hashes[ends[line] - lengths[line] : ends[line]]
            hashes, positions = np.unique(
                _sample_ngrams(line_hashes, lengths[[line]], width, 1)[2],
                return_index=True,
            )
            parts.append((np.full(len(positions), line), positions, hashes))
    return tuple(map(np.concatenate, zip(*parts)))


def _build_sketches_and_seeds(
    lines: pa.Array, lengths: np.ndarray, band: int, min_similarity: float
) -> list[np.ndarray]:
    """Run :func:`_build_sketches` and :func:`_select_seeds` in chunks that fit in the CPU cache."""
    (data, offsets), parts = flat_bytes(lines), []
    for start, end in split_by_size(lengths, CHARS_AT_ONCE):
        chars = np.frombuffer(
            str(data[offsets[start] : offsets[end]], "utf-8").encode("utf-32-le"), "<u4"
        )
        sketch_hashes, seed_hashes = _hash_ngrams(
            chars, _sketch_ngram_size(band), _seed_ngram_size(band, min_similarity)
        )
        line_ids, *seeds = _select_seeds(
            seed_hashes, lengths[start:end], band, min_similarity
        )
        parts.append(
            (
                *_build_sketches(
                    sketch_hashes, lengths[start:end], band, min_similarity
                ),
                line_ids + start,
                *seeds,
            )
        )
    return [np.concatenate(arrays) for arrays in zip(*parts)]


def _seed_packets(
    batches: Iterator[pa.RecordBatch],
    bands: dict[int, tuple[int, int]],
    wanted: list[int],
    min_similarity: float,
) -> Iterator[pa.RecordBatch]:
    """Yield one serialized packet for each batch of lines and each task in ``wanted`` in which they have seeds.

    ``bands`` maps each band to its shard count and its number of shards per task.
    """
    for batch in batches:
        lengths = pc.utf8_length(batch["line"]).to_numpy().astype(np.int64)
        max_match_lengths = np.round(lengths / min_similarity, 6)
        for band, (n_shards, n_joined) in bands.items():
            in_band = np.flatnonzero(
                (lengths < 2 ** (band + 1)) & (max_match_lengths >= 2**band)
            )
            for start, end in split_by_size(
                lengths[in_band] * _seed_sample_rate(band), PACKET_SEEDS
            ):
                chunk = in_band[start:end]
                if rows := _build_band_rows(
                    batch.take(chunk),
                    lengths[chunk],
                    band,
                    n_shards,
                    min_similarity,
                    wanted,
                    n_joined,
                ):
                    starts = run_starts(rows["shard"].to_numpy())
                    packets = [
                        _serialize_rows(rows[first:last])
                        for first, last in pairwise([*starts, len(rows)])
                    ]
                    yield pa.record_batch(
                        {"shard": rows["shard"].take(starts), "rows": packets}
                    )


def _serialize_rows(rows: pa.RecordBatch) -> bytes:
    """Serialize rows from :func:`_build_band_rows` as one array per field, downcast to the smallest integer type."""

    def downcast_fields(data: np.ndarray, dtype: np.dtype) -> list[np.ndarray]:
        return [downcast_integers(data.view(dtype)[name]) for name in dtype.names]

    int_columns = [
        downcast_integers(rows[name].to_numpy()) for name in ("length", "slack")
    ]
    sketches = flat_bytes(rows["sketch"])[0]
    leads = downcast_fields(flat_bytes(rows["leads"])[0], LEAD)
    shards = [
        (
            downcast_integers(np.diff(offsets) // SEED.itemsize),
            downcast_fields(seeds, SEED),
        )
        for seeds, offsets in map(flat_bytes, _seed_columns(rows))
    ]
    return pickle.dumps(
        (rows["node"].to_numpy(), *int_columns, sketches, leads, shards)
    )


def _deserialize_rows(shard: int, packets: Iterable[bytes]) -> pa.RecordBatch:
    """Deserialize packets into one batch. Each is appended as it arrives, so the rows are never in memory twice."""
    buffers = defaultdict(bytearray)
    for nodes, lengths, slacks, sketches, leads, shards in map(pickle.loads, packets):
        arrays = [
            nodes,
            lengths.astype(np.int32),
            slacks.astype(np.int32),
            sketches,
            np.rec.fromarrays(leads, LEAD),
        ]
        for counts, seeds in shards:
            arrays += [
                counts.astype(np.int32) * SEED.itemsize,
                np.rec.fromarrays(seeds, SEED),
            ]
        for index, values in enumerate(arrays):
            buffers[index, values.dtype] += values.tobytes()
    nodes, lengths, slacks, sketches, leads, *rest = (
        np.frombuffer(data, dtype) for (_, dtype), data in buffers.items()
    )
    offsets = (np.cumulative_sum(sizes, include_initial=True) for sizes in rest[::2])
    return pa.record_batch(
        {
            "shard": np.full(len(nodes), shard),
            "node": nodes,
            "length": lengths,
            "sketch": _matrix_to_binary_array(sketches.reshape(len(nodes), -1)),
            "slack": slacks,
            "leads": _matrix_to_binary_array(leads.reshape(len(nodes), -1)),
            **_name_seed_columns(map(_to_binary_array, rest[1::2], offsets)),
        }
    )


def _name_seed_columns(columns: Iterable[pa.Array]) -> dict[str, pa.Array]:
    return {f"seeds{index or ''}": column for index, column in enumerate(columns)}


def _seed_columns(rows: pa.RecordBatch) -> list[pa.Array]:
    return [rows[name] for name in rows.column_names if name.startswith("seeds")]


def _build_band_rows(
    rows: pa.RecordBatch,
    lengths: np.ndarray,
    band: int,
    n_shards: int,
    min_similarity: float,
    wanted: list[int] | None = None,
    n_joined: int = 1,
) -> pa.RecordBatch:
    """Build one row for each line and each task in which it has seeds, optionally limited to the tasks in ``wanted``.

    A task is identified by the ID of its first shard and has one seed column for each of its ``n_joined`` shards.
    """
    sketches, slacks, line_ids, positions, hashes = _build_sketches_and_seeds(
        rows["line"], lengths, band, min_similarity
    )
    shards = ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(
        np.min_scalar_type(n_shards)
    )
    seeds = np.empty(len(shards), SEED)
    seeds["key"], seeds["place"] = hashes, positions
    leads = _select_leading_seeds(
        seeds, hashes, shards, line_ids, len(lengths), n_shards
    )
    tasks = shards // n_joined * n_joined
    order = np.argsort(tasks, kind="stable")
    is_selected = np.isin(
        shard_ids := np.arange(n_shards) * MAX_BANDS + band,
        shard_ids if wanted is None else wanted,
    )
    if not is_selected[::n_joined].all():
        order = order[is_selected.take(tasks.take(order))]
    shard_offsets, tasks, line_ids = (
        values.take(order) for values in (shards - tasks, tasks, line_ids)
    )
    starts = run_starts(tasks, line_ids)
    line_ids, shards, bounds = (
        line_ids[starts],
        tasks[starts],
        np.append(starts, len(order)),
    )
    by_shard = (np.flatnonzero(shard_offsets == offset) for offset in range(n_joined))
    columns = [
        _to_binary_array(
            seeds.take(order[idx]), idx.searchsorted(bounds) * SEED.itemsize
        )
        for idx in by_shard
    ]
    return pa.record_batch(
        {
            "shard": shards.astype(np.int64) * MAX_BANDS + band,
            "node": rows["node"].take(line_ids),
            "length": lengths[line_ids].astype(np.int32),
            "sketch": _matrix_to_binary_array(sketches.take(line_ids, axis=0)),
            "slack": slacks[line_ids],
            "leads": _matrix_to_binary_array(
                leads.view(np.uint8).take(line_ids, axis=0)
            ),
            **_name_seed_columns(columns),
        }
    )


def _select_leading_seeds(
    seeds: np.ndarray,
    hashes: np.ndarray,
    shards: np.ndarray,
    line_ids: np.ndarray,
    n_lines: int,
    n_shards: int,
) -> np.ndarray:
    """Return one row per line with its first seeds by hash, and thus by shard. Unused slots get shard ``n_shards``."""
    idx = np.flatnonzero(
        shards
        < min(math.ceil(3 * n_shards * LEADS_PER_LINE / SEEDS_PER_LINE), n_shards - 1)
    )
    line_bits = n_lines.bit_length()
    index_bits = len(seeds).bit_length()
    sort_keys = (
        line_ids[idx].view(np.uint64) << (64 - line_bits) | hashes[idx] >> line_bits
    )
    idx = np.sort(sort_keys >> index_bits << index_bits | idx.view(np.uint64)).view(
        np.int64
    ) & (2**index_bits - 1)
    slots = concat_ranges(np.bincount(line_ids[idx]))
    idx = idx[slots < LEADS_PER_LINE]
    slots = slots[slots < LEADS_PER_LINE]
    leads = np.zeros(n_lines * LEADS_PER_LINE, LEAD)
    slots = line_ids[idx] * LEADS_PER_LINE + slots
    leads["shard"] = n_shards
    for name, values in zip(LEAD.names, (seeds["key"], seeds["place"], shards)):
        leads[name][slots] = values[idx]
    return leads.reshape(n_lines, -1)


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return _to_binary_array(
        matrix, np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.asarray(data).ravel().view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _cluster_shards(
    batches: Iterator[pa.RecordBatch], min_similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate clusters of a task's shards, then release their memory to the OS before the worker idles."""
    if (first := next(batches, None)) is not None:
        packets = (
            packet.as_py()
            for batch in chain([first], batches)
            for packet in batch["rows"]
        )
        yield _build_cluster_members(
            _deserialize_rows(first["shard"][0].as_py(), packets), min_similarity
        )
        pa.default_memory_pool().release_unused()


def _build_cluster_members(
    rows: pa.RecordBatch, min_similarity: float
) -> pa.RecordBatch:
    """Return the members of the clusters that a task must emit. A cluster's ID is a hash of its band and members.

    A cluster contained in one from an earlier shard of the same task adds no candidates and is skipped.
    """
    lines = rows.select(["node", "length", "sketch", "slack", "leads"])
    nodes = rows["node"].to_numpy()
    roots_by_shard, results = [], []
    for offset, seeds in enumerate(_seed_columns(rows)):
        shard = lines.append_column(
            "shard", pc.add(rows["shard"], offset * MAX_BANDS)
        ).append_column("seeds", seeds)
        roots = _find_cluster_roots(shard, min_similarity)
        to_emit = _select_rows_to_emit(shard, roots, min_similarity)
        for prev_roots in roots_by_shard:
            to_emit = to_emit[
                np.isin(
                    roots[to_emit],
                    roots[to_emit[prev_roots[to_emit] != prev_roots[roots[to_emit]]]],
                )
            ]
        roots_by_shard.append(roots)
        cluster_ids = np.full(
            len(nodes), shard["shard"][0].as_py() % MAX_BANDS, np.uint64
        )
        heads = nodes.copy()
        np.add.at(cluster_ids, roots[to_emit], mix64(~nodes[to_emit].view(np.uint64)))
        np.minimum.at(heads, roots[to_emit], nodes[to_emit])
        members = lines.select(["node", "sketch", "slack"]).take(to_emit)
        members = members.add_column(
            0, "circle", pa.array(cluster_ids[roots[to_emit]].view(np.int64))
        )
        results.append(
            members.append_column(
                "is_head", pa.array(nodes[to_emit] == heads[roots[to_emit]])
            )
        )
    return pa.concat_batches(results)


def _select_rows_to_emit(
    shard: pa.RecordBatch, roots: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return the rows of non-singleton clusters, except clusters that an earlier shard is guaranteed to connect.

    That is guaranteed if all members share a leading seed in that shard, at positions that are pairwise within the
    edit budget: any pair whose sketches match here is then also compared there.
    """
    rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
    rows = rows[np.argsort(roots[rows], kind="stable")]
    starts = run_starts(roots[rows])
    lengths = shard["length"].to_numpy()[rows]
    max_edits = np.minimum.reduceat(allowed_edits(lengths, min_similarity), starts)
    leads = flat_bytes(shard["leads"])[0].view(LEAD).reshape(len(roots), -1)
    row_leads = leads[rows]
    is_covered = np.zeros(len(starts), bool)
    for root_lead in leads[roots[rows]].T:
        matches = (row_leads["key"] == root_lead["key"][:, None]) & (
            row_leads["shard"] == root_lead["shard"][:, None]
        )
        has_earlier_match = matches.any(axis=1) & (
            root_lead["shard"] < shard["shard"][0].as_py() // MAX_BANDS
        )
        positions = row_leads["place"][np.arange(len(rows)), matches.argmax(axis=1)]
        split_lengths = np.c_[positions, lengths - positions]
        shift = (
            np.maximum.reduceat(split_lengths, starts)
            - np.minimum.reduceat(split_lengths, starts)
        ).sum(axis=1)
        is_covered |= np.logical_and.reduceat(has_earlier_match, starts) & (
            shift <= max_edits
        )
    return rows[~np.repeat(is_covered, np.diff(starts, append=len(rows)))]


def _find_cluster_roots(shard: pa.RecordBatch, min_similarity: float) -> np.ndarray:
    """Return each row's root: the index of the first row in its cluster.

    Postings of a rare seed are compared pairwise. For a frequent seed, adjacent postings are compared first, which
    connects a large set of near-duplicates in linear time. They are then compared block by block, skipping block
    pairs that belong to the same large component.
    """
    lengths = shard["length"].to_numpy()
    slacks = shard["slack"].to_numpy()
    words = _sketch_words(shard["sketch"])
    frequent_postings = []
    popcounts = _popcount_rows(words)

    def iter_edges(
        postings: Holders, near_pairs: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        for pair in near_pairs:
            left, right = map(postings.owners.take, pair)
            overlap = _count_common_bits(words, left, right)
            candidates = np.flatnonzero(
                overlap >= np.minimum(*map(postings.needs.take, pair))
            )
            rows = np.array([left[candidates], right[candidates]])
            yield rows[
                :,
                np.maximum(*popcounts.take(rows)) - overlap[candidates]
                <= np.maximum(*slacks.take(rows)),
            ]

    def iter_initial_edges() -> Iterator[np.ndarray]:
        for postings in _iter_seed_postings(
            shard["seeds"],
            lengths,
            allowed_edits(lengths, min_similarity),
            popcounts - slacks,
        ):
            sizes = np.diff(run_starts(postings.keys), append=len(postings.keys))
            classes = np.repeat(
                np.where(sizes < MIN_BLOCKS * MIN_WINDOW, np.frexp(sizes)[1], 0).astype(
                    np.int8
                ),
                sizes,
            )
            for size_class in range(2, int(classes.max()) + 1):
                subset = postings.take(np.flatnonzero(classes == size_class))
                yield from iter_edges(subset, _iter_near_pairs(subset))
            if len(frequent_indices := np.flatnonzero(classes == 0)):
                frequent_postings.append(subset := postings.take(frequent_indices))
                left = np.flatnonzero(subset.keys[1:] == subset.keys[:-1])
                yield from iter_edges(
                    subset, [_filter_near_pairs(subset, left, left + 1)]
                )

    roots = _merge_edge_batches(np.arange(len(lengths)), iter_initial_edges())
    large_roots = np.where(
        np.bincount(roots)[roots] > CROWD_LINES, roots, NO_CROWD
    ).astype(np.int32)
    block_edges = (
        iter_edges(
            postings, _iter_block_candidates(postings, large_roots, words, slacks)
        )
        for postings in frequent_postings
    )
    return _merge_edge_batches(roots, chain.from_iterable(block_edges))


def _merge_edge_batches(
    roots: np.ndarray, edge_batches: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the roots after merging all edges. A merge scans every row, so edges are buffered up to the row count."""
    pending = [np.empty((2, 0), np.int32)]
    n_pending = 0
    for edges in edge_batches:
        if edges.size:
            pending.append(edges)
        if (n_pending := n_pending + edges.shape[1]) > len(roots):
            roots = union_components(roots, *np.hstack(pending))
            pending = pending[:1]
            n_pending = 0
    return union_components(roots, *np.hstack(pending))


def _iter_seed_postings(
    column: pa.Array,
    lengths: np.ndarray,
    max_edits: np.ndarray,
    min_overlaps: np.ndarray,
) -> Iterator[Holders]:
    """Yield all seed postings of a shard, in batches that never split a key."""
    data, bounds = flat_bytes(column)
    seeds = data.view(SEED)
    dtype = np.int16 if lengths.max() < 2**14 else np.int32
    line_stats = np.stack([lengths, max_edits, min_overlaps], axis=1, dtype=dtype)
    line_ids = np.repeat(
        np.arange(len(column), dtype=np.int32), np.diff(bounds) // SEED.itemsize
    )
    positions = seeds["place"].astype(dtype)
    packed = np.empty((len(seeds), 2), "<u4")
    packed[:, 0], packed[:, 1] = np.arange(len(seeds), dtype=np.uint32), seeds["key"]
    sort_keys = packed.view("<u8").ravel()
    sort_keys.sort()
    for start, end in pairwise(
        [
            *np.unique(sort_keys.searchsorted(sort_keys[::SEEDS_AT_ONCE] >> 32 << 32)),
            len(sort_keys),
        ]
    ):
        order = packed[start:end, 0].astype(np.intp)
        keys = packed[start:end, 1].copy()
        rows = line_ids.take(order)
        line_lengths, *thresholds = line_stats.take(rows, axis=0).T.copy()
        yield Holders(
            keys,
            rows,
            line_lengths,
            2 * positions.take(order) - line_lengths,
            *thresholds,
        )


def _within_edit_budget(lengths: tuple, offsets: tuple, max_edits: tuple) -> np.ndarray:
    """Check whether a seed's positions in two lines fit the edit budget. Each argument is a ``(left, right)`` pair."""
    return np.maximum(
        np.abs(np.subtract(*lengths)), np.abs(np.subtract(*offsets))
    ) <= np.maximum(*max_edits)


def _filter_near_pairs(
    postings: Holders, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    near = np.flatnonzero(
        _within_edit_budget(
            *[(values.take(left), values.take(right)) for values in postings.figures]
        )
    )
    return left.take(near), right.take(near)


def _iter_near_pairs(postings: Holders) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all same-seed posting pairs within the edit budget, for seeds with similarly sized posting lists."""
    starts = np.arange(1, len(postings.keys) + 1)
    ends = _group_end_indices(postings.keys)
    n_candidates = downcast_integers(ends - starts)
    steps = np.arange(int(n_candidates.max(initial=0)) + 1, dtype=n_candidates.dtype)
    if len(steps) < MIN_WINDOW:
        yield from (
            _filter_near_pairs(postings, *pairs)
            for pairs in range_pairs(starts, ends, PAIRS_AT_ONCE)
        )
        return
    padded = (
        np.append(values[1:], np.zeros(len(steps) - 1, values.dtype))
        for values in postings.figures
    )
    windows = [sliding_window_view(values, len(ends)) for values in padded]
    for chunk in _iter_slices(
        len(steps) - 1, max(WINDOW_PAIRS_AT_ONCE // len(ends), 1)
    ):
        is_near = _within_edit_budget(
            *[
                (values, shifted[chunk])
                for values, shifted in zip(postings.figures, windows)
            ]
        )
        is_near &= steps[:-1][chunk, None] < n_candidates
        flat_indices = np.flatnonzero(is_near)
        step_indices = flat_indices // len(ends)
        left = flat_indices - step_indices * len(ends)
        yield left, left + step_indices + (chunk.start + 1)


def _build_posting_blocks(postings: Holders, large_roots: np.ndarray) -> np.ndarray:
    """Arrange posting indices into blocks: columns of ``MIN_WINDOW`` with the same seed and similar length and offset.

    Members of the same large component, given by ``large_roots``, stay together. Otherwise postings follow a
    serpentine order through length buckets that are about as wide as a block is long. A seed's last block is padded
    by repeating its last posting.
    """
    starts = run_starts(postings.keys)
    sizes = np.diff(starts, append=len(large_roots))
    seed_ids = np.repeat(np.arange(len(sizes)), sizes)
    buckets = (
        np.log(postings.lengths) * np.repeat(np.sqrt(sizes / (2 * MIN_WINDOW)), sizes)
    ).astype(np.int64)
    bucket_offsets = ((buckets & 1) - 0.5) * postings.offsets / postings.lengths
    order = np.argsort(seed_ids * (buckets.max() + 1) + buckets + bucket_offsets)
    order = order[np.argsort((seed_ids << 32) + large_roots[order], kind="stable")]
    n_blocks = -(-sizes // MIN_WINDOW)
    block_starts = np.repeat(starts, n_blocks) + MIN_WINDOW * concat_ranges(n_blocks)
    last_indices = np.repeat(starts + sizes - 1, n_blocks)
    return order[
        np.minimum(block_starts + np.arange(MIN_WINDOW)[:, None], last_indices)
    ]


def _iter_near_blocks(
    blocks: Holders, large_roots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-seed block pairs, including self-pairs, that may contain postings within the edit budget.

    Block pairs that lie entirely in one large component are skipped.
    """
    block_roots = np.where(large_roots[0] == large_roots[-1], large_roots[0], NO_CROWD)
    starts = np.where(
        block_roots == NO_CROWD,
        np.arange(len(block_roots)),
        _group_end_indices(blocks.keys[0], block_roots),
    )
    ranges = [
        (values.min(axis=0), values.max(axis=0))
        for values in (blocks.offsets, blocks.lengths)
    ]
    max_edits = blocks.limits.max(axis=0)
    for left, right in range_pairs(
        starts, _group_end_indices(blocks.keys[0]), PAIRS_AT_ONCE
    ):
        for lows, highs in ranges:
            gaps = np.maximum(
                lows.take(left) - highs.take(right), lows.take(right) - highs.take(left)
            )
            near = np.flatnonzero(
                gaps <= np.maximum(max_edits.take(left), max_edits.take(right))
            )
            left, right = left.take(near), right.take(near)
        yield left, right


def _iter_block_candidates(
    postings: Holders, large_roots: np.ndarray, words: np.ndarray, slacks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate posting pairs within the edit budget for frequent seeds.

    The result includes every such pair whose sketches match, unless both lines are in the same large component.
    Blocks are compared one sketch word at a time, and only the pairs that pass are materialized. Missing bits are
    counted as uint8: an overflow underestimates the count, so it can only add false positives.
    """
    positions = _build_posting_blocks(postings, large_roots.take(postings.owners))
    blocks = postings.take(positions)
    sketches = np.empty((words.shape[1], *positions.shape), np.uint64)
    for row, line_ids in enumerate(blocks.owners):
        sketches[:, row] = words.take(line_ids, axis=0).T
    popcounts = np.bitwise_count(sketches).sum(axis=0, dtype=np.uint8)
    slacks = np.minimum(slacks.take(blocks.owners), 255).astype(np.uint8)

    def sketches_may_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        def take_pair(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return values.take(left, axis=1)[:, None], values.take(right, axis=1)

        overlap = np.zeros((MIN_WINDOW, MIN_WINDOW, len(left)), np.uint8)
        with np.errstate():
            # NumPy would first copy broadcast rows that are shorter than its buffer. The context restores the size.
            np.setbufsize(64)
            for word in sketches:
                overlap += np.bitwise_count(np.bitwise_and(*take_pair(word)))
            return np.maximum(
                *(count - overlap for count in take_pair(popcounts))
            ) <= np.maximum(*take_pair(slacks))

    for left, right in _iter_near_blocks(blocks, large_roots.take(blocks.owners)):
        is_candidate = np.empty((MIN_WINDOW, MIN_WINDOW, len(left)), bool)
        for chunk in _iter_slices(len(left), BLOCK_PAIRS_AT_ONCE):
            is_candidate[..., chunk] = sketches_may_match(left[chunk], right[chunk])
        is_candidate[np.diag_indices(MIN_WINDOW)] &= left != right
        rows, columns, pairs = np.unravel_index(
            np.flatnonzero(is_candidate), is_candidate.shape
        )
        yield _filter_near_pairs(
            postings, positions[rows, left[pairs]], positions[columns, right[pairs]]
        )


def _group_end_indices(*columns: np.ndarray) -> np.ndarray:
    bounds = np.append(run_starts(*columns), len(columns[0])).astype(np.int32)
    return np.repeat(bounds[1:], np.diff(bounds))

import random
import tracemalloc
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import line_dedup, line_links, line_seeds
from modelyard.llm.edit_distance import (
    edit_distance_lower_bounds,
    edit_distance,
    is_similar,
    encode_char_classes,
)
from modelyard.llm.line_dedup import dedup_lines, normalise
from modelyard.llm.line_links import similar_line_groups
from modelyard.llm.line_seeds import SHARD_SEEDS, find_candidate_clusters
from modelyard.plans.arrays import range_pairs
from modelyard.plans.frames import small_table
from modelyard.plans.shared import get_shared_folder
from tests.helpers import assert_scalable_plan
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    components,
    documents,
    id_order,
    generate_text,
    same_rows,
)


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def are_near_duplicates(left: str, right: str) -> bool:
    max_length = max(len(left), len(right))
    return (
        5 * abs(len(left) - len(right)) <= max_length
        and 5 * edit_distance(left, right) <= max_length
    )


def reference_dedup(rows):
    line_keys = {key for _, text in rows for key in normalise(text or "") if key}
    groups = components(
        line_keys,
        [
            pair
            for pair in combinations(line_keys, 2)
            if are_near_duplicates(*map(bytes.decode, pair))
        ],
    )
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        retained, lines = [], (text or "").split("\n")
        for line, key in zip(lines, normalise(text or "")):
            if key not in seen:
                retained.append(line)
                seen |= groups.get(key, set())
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained),
            len(lines) if text else 0,
            len(lines) - len(retained),
        )
    return [results[row] for row in rows]


@given(
    st.text("abé", max_size=70),
    st.text("abé", max_size=70),
    st.sampled_from([0, 0.5, 0.8, 1]),
)
@settings(deadline=None)
def test_edit_distance_and_similarity_match_reference(left, right, threshold):
    left = left + generate_text(1, 4) + right
    right = right[:9] + generate_text(1, 4) + right
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert is_similar(left, right, threshold) == (
        distance <= round((1 - threshold) * max(len(left), len(right)), 6)
    )


def test_edit_distance_lower_bounds_hold_and_are_exact_for_full_strings():
    texts = sorted((generate_text(i % 5, 60)[i : 7 * i] for i in range(1, 31)), key=len)
    lengths, (shorter, longer) = np.array(
        [len(text) for text in texts]
    ), np.triu_indices(len(texts), 1)
    prefixes = np.array([encode_char_classes(text.ljust(192)) for text in texts])
    encoded = [encode_char_classes(text).tobytes().decode() for text in texts]
    distances = [
        reference_edit_distance(encoded[a], encoded[b]) for a, b in zip(longer, shorter)
    ]
    assert (
        edit_distance_lower_bounds(prefixes, lengths, longer, shorter).tolist()
        == distances
    )
    assert (
        edit_distance_lower_bounds(prefixes[:, :64], lengths, longer, shorter)
        <= distances
    ).all()


def test_keeps_dissimilar_lines_with_common_substring(spark):
    rows = [
        (i, f"{generate_text(i, 4 + i % 20)} {generate_text(500, 25)}")
        for i in range(120)
    ]
    assert same_rows(
        dedup_lines(documents(spark, rows)).collect(), reference_dedup(rows)
    )


def test_dedup_lines_matches_brute_force(spark):
    boilerplate = generate_text(1, 120)
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (i, f"{generate_text(100 + i, 20)}\n{boilerplate} no. {i}\nBack to top")
            for i in range(10, 50)
        ],
        (1, "First line\r\n\n---\nFIRST,  line!\n---\n"),
        (2, "first line"),
    ]
    result_df = dedup_lines(samples.with_clashing_columns(documents(spark, rows)))
    actual = result_df.collect()
    assert same_rows(
        [(row.doc_id, row.text, row.n_lines, row.n_removed_lines) for row in actual],
        reference_dedup(rows),
    )
    assert samples.has_clashing_columns(actual)
    assert_scalable_plan(result_df)

    texts = {row.doc_id: row.text for row in actual}
    assert (texts[1], texts[2], texts[901]) == ("First line\r\n\n---\n---\n", "", None)
    assert (
        boilerplate in texts[10]
        and sum(boilerplate in texts[i] for i in range(10, 50)) < 4
    )


@pytest.mark.parametrize("bounds", [{}, {"shard_seeds": SHARD_SEEDS // 2**12}])
def test_removes_near_duplicates_by_edit_similarity_across_line_lengths(spark, bounds):
    # The lines and their corrupted variants are synthetic.
    rng = random.Random(3)
    lines = ["la " * 700, "la " * 300 + generate_text(7, 9) + " la" * 380]
    for length in (5, 9, 16, 27, 31, 45, 63, 100, 127, 250, 500, 1100, 2500):
        first, second, third, fourth = (
            generate_text(rng.random(), 600).replace(" ", "q")[:length]
            for _ in range(4)
        )
        typo_positions = set(rng.sample(range(length), max(1, length // 10)))
        lines += [
            first,
            "".join(
                "7" if i in typo_positions else char for i, char in enumerate(first)
            ),
        ]
        lines += [second, "8" * (length // 4) + second]
        lines += [third, third[: length // 2] + third[length // 2 + length // 5 :]]
        lines += [fourth, "9" * (length // 5 + 1) + fourth[length // 5 + 1 :]]
    rows = list(enumerate(lines))
    actual = dedup_lines(documents(spark, rows), **bounds).collect()
    assert same_rows(actual, reference_dedup(rows))
    assert sum(row.n_removed_lines for row in actual) >= 40


def test_finds_all_matches_in_clusters_spanning_multiple_tiles(spark):
    rng = random.Random(2)
    lines = [
        (rng.choice([0, 1, 7, 63, 511]), f"{generate_text(rng.randrange(4), 8)} {i}")
        for i in range(90)
    ]
    lines += [(0, generate_text(i, 8)) for i in range(10, 20)]
    representatives = {fingerprint: node for node, (fingerprint, _) in enumerate(lines)}
    rows = [
        (0, node, bits.to_bytes(8), 3, representatives[bits] == node, line)
        for node, (bits, line) in enumerate(lines)
    ]
    schema = "circle bigint, node bigint, sketch binary, slack int, is_head boolean, line string"

    nodes = range(len(lines))
    candidate_pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if (lines[a][0] ^ lines[b][0]).bit_count() <= 3
    ]
    groups = components(
        nodes,
        [
            (a, b)
            for a, b in candidate_pairs
            if are_near_duplicates(lines[a][1], lines[b][1])
        ],
    )
    actual = similar_line_groups(
        small_table(spark, rows, schema), 0.8, tile_bytes=6000
    ).collect()
    assert same_rows(
        actual,
        [(node, min(group)) for node, group in groups.items() if node != min(group)],
    )


def test_candidate_clusters_are_independent_of_partitioning(spark):
    texts = [
        "a",
        "ab",
        generate_text(1, 500),
        "abcde",
        generate_text(1, 490),
        "abcdé",
        generate_text(2, 20),
        "abc",
        generate_text(2, 19),
    ]
    lines_df = small_table(spark, list(enumerate(texts)), "node bigint, line string")
    coalesced, repartitioned = (
        find_candidate_clusters(df, 0.8).collect()
        for df in (lines_df.coalesce(1), lines_df.repartition(9))
    )
    assert same_rows(coalesced, repartitioned)
    assert {row.node for row in coalesced} == {2, 3, 4, 5, 6, 8}


def test_clustering_large_shard_has_bounded_peak_memory():
    # Synthetic lines of random letters, each followed by a near-duplicate with a different suffix.
    letters = np.random.default_rng(0).integers(97, 123, (10_000, 120), dtype=np.uint8)
    lines = [row.tobytes().decode() + suffix for row in letters for suffix in "12"]
    batch = pa.record_batch({"node": range(len(lines)), "line": lines})
    shard = line_seeds._build_band_rows(batch, np.full(len(lines), 121), 6, 1, 0.8)
    tracemalloc.start()
    roots = line_seeds._find_cluster_roots(shard, 0.8)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert roots.tolist() == [node - node % 2 for node in range(len(lines))]
    assert peak_bytes < 4 * shard["seeds"].nbytes


def split_into_shards(lines, band, n_shards):
    batch = pa.record_batch({"node": range(len(lines)), "line": lines})
    rows = line_seeds._build_band_rows(
        batch, np.array([len(line) for line in lines]), band, n_shards, 0.8
    )
    return [
        rows.filter(rows["shard"].to_numpy() == shard_id)
        for shard_id in np.unique(rows["shard"])
    ]


def test_sharding_emits_few_redundant_cluster_members():
    lines = [
        generate_text(i, 100)[:300] + suffix for i in range(100) for suffix in "12"
    ]
    members = pa.concat_batches(
        [
            line_seeds._build_cluster_members(shard, 0.8)
            for shard in split_into_shards(lines, 8, 20)
        ]
    )
    assert set(members["node"].to_pylist()) == set(range(len(lines)))
    assert len(members) < 1.2 * len(lines)


def test_every_shard_cluster_is_subset_of_an_emitted_cluster():
    # Synthetic lines: substrings of the same texts, some offset too far to be similar.
    rng = random.Random(4)
    lines = [
        generate_text(i // 3, 150)[rng.randrange(70) :][: rng.randrange(280, 330)]
        for i in range(600)
    ]
    found, emitted = [], []
    for shard in split_into_shards(lines, 8, 12):
        members = line_seeds._build_cluster_members(shard, 0.8)
        for clusters, rows, labels in (
            (found, shard, line_seeds._find_cluster_roots(shard, 0.8)),
            (emitted, members, members[0]),
        ):
            clusters += [
                set(rows["node"].to_numpy()[np.asarray(labels) == label])
                for label in np.unique(labels)
            ]
    assert len(emitted) > 50
    assert all(
        any(cluster <= other for other in emitted)
        for cluster in found
        if len(cluster) > 1
    )


def test_shard_serialization_round_trips_and_reduces_size():
    for shard in split_into_shards(
        [generate_text(i, 100)[: 260 + i] for i in range(200)], 8, 3
    ):
        payload = line_seeds._serialize_rows(shard[5:])
        assert (
            line_seeds._deserialize_rows(shard["shard"][0].as_py(), [payload])
            == shard[5:]
        )
        assert len(payload) < 0.8 * shard[5:].nbytes


def test_dedup_lines_cleans_up_intermediate_tables(spark):
    rows = [(i, generate_text(i // 2, 900) + f" {i}") for i in range(200)]
    folder = Path(urlparse(get_shared_folder(spark)).path)
    existing_files = set(folder.rglob("*.parquet"))
    result_df = dedup_lines(documents(spark, rows))
    n_bytes = sum(
        path.stat().st_size for path in set(folder.rglob("*.parquet")) - existing_files
    )
    assert n_bytes < sum(len(text) for _, text in rows) / 20
    assert sorted(
        row.doc_id for row in result_df.filter("n_removed_lines = 1").collect()
    ) == list(range(1, 200, 2))


def test_clusters_lines_sharing_frequent_seed_without_enumerating_all_pairs(
    monkeypatch,
):
    # Synthetic lines: all contain the same phrase, and each has two near-duplicates.
    lines = [
        f"{generate_text(i // 3, 60)[: 130 + i % 40]} {generate_text(900, 4)} {generate_text(-1 - i // 3, 60)[:140]}"
        for i in range(900)
    ]
    (shard,), pair_counts = split_into_shards(lines, 8, 1), []

    def spy_range_pairs(starts, ends, budget):
        pair_counts.append((ends - starts).sum())
        return range_pairs(starts, ends, budget)

    monkeypatch.setattr(line_seeds, "range_pairs", spy_range_pairs)
    windowed_roots = line_seeds._find_cluster_roots(shard, 0.8)
    n_pairs_with_windows = sum(pair_counts)
    monkeypatch.setattr(line_seeds, "MIN_WINDOW", 2**30)
    assert (
        windowed_roots.tolist() == line_seeds._find_cluster_roots(shard, 0.8).tolist()
    )
    assert 1 < len(set(windowed_roots)) < len(lines) / 2
    assert n_pairs_with_windows < sum(pair_counts) / 4


def test_prunes_dissimilar_pairs_across_many_small_tiles(monkeypatch):
    # Synthetic lines: each tile contains a line, its reverse and a near-duplicate with a different suffix.
    texts = [generate_text(i, 80)[: 130 + i // 2] for i in range(150)]
    lines = [line for text in texts for line in (text, text[::-1], text[:-1] + "7")]
    comparisons = []
    constant_columns = {"sketch": [bytes(8)] * len(lines), "slack": [0] * len(lines)}
    batch = pa.record_batch(
        {"root": range(len(lines)), "line": lines, **constant_columns}
    )
    monkeypatch.setattr(
        line_links,
        "is_similar",
        lambda *args: comparisons.append(args) or is_similar(*args),
    )
    roots = line_links._merge_similar_lines(batch, np.arange(len(lines)) // 3, 0.8)
    assert roots.tolist() == [
        start + offset for start in range(0, len(lines), 3) for offset in (0, 1, 0)
    ]
    assert len(comparisons) < 1.2 * len(texts)


def test_sketches_are_shuffled_once_for_shards_in_same_task(spark, monkeypatch):
    lines = [generate_text(i // 2, 100)[:300] + str(i) for i in range(400)]
    lines_df = small_table(
        spark, enumerate(lines), "node bigint, line string"
    ).coalesce(1)
    shuffle_sizes = []
    original_seed_packets = line_seeds._seed_packets

    def collect_clusters():
        bytes_sent = spark.sparkContext.accumulator(0)

        def spy_seed_packets(batches, **kwargs):
            for packets in original_seed_packets(batches, **kwargs):
                bytes_sent.add(packets.nbytes)
                yield packets

        monkeypatch.setattr(line_seeds, "_seed_packets", spy_seed_packets)
        clusters = find_candidate_clusters(lines_df, 0.8, shard_seeds=800).collect()
        shuffle_sizes.append(bytes_sent.value)
        return clusters

    grouped_result = collect_clusters()
    monkeypatch.setattr(line_seeds, "MAX_JOINED_SHARDS", 1)
    assert same_rows(grouped_result, collect_clusters()) and len(grouped_result) == len(
        lines
    )
    assert shuffle_sizes[0] < 0.5 * shuffle_sizes[1]


def test_task_deduplicates_clusters_across_shards_without_losing_candidates():
    # Synthetic lines: substrings of the same texts, some offset too far to be similar.
    rng = random.Random(5)
    lines = [
        generate_text(i // 30, 150)[rng.randrange(90) :][: rng.randrange(280, 330)]
        for i in range(600)
    ]
    batch = pa.record_batch({"node": range(len(lines)), "line": lines})
    task_rows = line_seeds._build_band_rows(
        batch, np.array([len(line) for line in lines]), 8, 4, 0.8, n_joined=4
    )

    def find_clusters(rows):
        members = line_seeds._build_cluster_members(rows, 0.8)
        labels = members["circle"].to_numpy()
        nodes = members["node"].to_numpy()
        return [set(nodes[labels == label]) for label in np.unique(labels)]

    task_clusters = find_clusters(task_rows)
    shard_clusters = [
        cluster
        for shard in split_into_shards(lines, 8, 4)
        for cluster in find_clusters(shard)
    ]
    assert all(
        any(cluster <= other for other in task_clusters) for cluster in shard_clusters
    )
    assert all(cluster in shard_clusters for cluster in task_clusters)
    assert sum(map(len, task_clusters)) < 0.5 * sum(map(len, shard_clusters))


def test_band_that_fits_in_one_pass_is_sketched_once(spark, monkeypatch):
    # Synthetic lines: near-duplicate pairs in three length bands.
    lines = [
        generate_text(i // 2, 200)[: 150 * 2 ** (i // 2 % 3)] + str(i % 2)
        for i in range(300)
    ]
    lines_df = small_table(
        spark, enumerate(lines), "node bigint, line string"
    ).coalesce(1)
    original_seed_packets = line_seeds._seed_packets
    n_passes = spark.sparkContext.accumulator(0)
    n_bands = spark.sparkContext.accumulator(0)

    def spy_seed_packets(batches, **kwargs):
        n_passes.add(1)
        n_bands.add(len(kwargs["bands"]))
        return original_seed_packets(batches, **kwargs)

    monkeypatch.setattr(line_seeds, "_seed_packets", spy_seed_packets)
    monkeypatch.setattr(line_seeds, "MIN_TURN_BYTES", 130_000)
    clusters = find_candidate_clusters(lines_df, 0.8, shard_seeds=2000).collect()
    assert {row.node for row in clusters} == set(range(len(lines)))
    assert n_passes.value > 1 and n_bands.value == 3


def generate_lines_with_phrase(n_texts, n_copies, min_length, seed):
    """Generate random-letter lines in one length band with a common phrase at a random offset, plus truncated copies."""
    rng, lines = random.Random(seed), []
    for _ in range(n_texts):
        letters = rng.choices(
            "abcdefghijklmnopqrstuvwxyzé",
            k=rng.randrange(min_length, 2 * min_length - 24),
        )
        letters.insert(rng.randrange(len(letters)), "all rights are reserved")
        lines += [
            "".join(letters)[rng.randrange(min_length // 5) if i else 0 :]
            for i in range(n_copies)
        ]
    return lines


def test_lines_sharing_frequent_seed_are_pruned_by_length(monkeypatch):
    # Synthetic lines of random letters with the same ten digits in the middle.
    rng = random.Random(6)
    halves = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=21 + i % 2 * 37))
        for i in range(2000)
    ]
    original_bitwise_count = np.bitwise_count
    n_words = []
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda words: n_words.append(words.size) or original_bitwise_count(words),
    )

    def measure_cost(line_halves):
        (shard,) = split_into_shards(
            [f"{half}0123456789{half[::-1]}" for half in line_halves], 6, 1
        )
        n_words.clear()
        line_seeds._find_cluster_roots(shard, 0.8)
        return sum(n_words)

    assert measure_cost(halves) < 1.2 * (
        measure_cost(halves[::2]) + measure_cost(halves[1::2])
    )


@pytest.mark.parametrize("band", [6, 7, 9])
def test_clusters_match_brute_force_comparison_per_seed(band):
    group_specs = [(300, 1), (80, 2), (6, 12), (3, 70)]
    lines = [
        line
        for seed, counts in enumerate(group_specs)
        for line in generate_lines_with_phrase(*counts, 2**band, seed)
    ]
    random.Random(band).shuffle(lines)
    for shard in split_into_shards(lines, band, 24):
        lengths, tolerances = shard["length"].to_pylist(), shard["slack"].to_pylist()
        sketches, inverted_index = [
            int.from_bytes(sketch) for sketch in shard["sketch"].to_pylist()
        ], {}
        for row, seeds in enumerate(shard["seeds"].to_pylist()):
            for key, offset in np.frombuffer(seeds, line_seeds.SEED).tolist():
                inverted_index.setdefault(key, []).append(
                    (row, offset, lengths[row] - offset)
                )
        edges = {
            (a, b)
            for postings in inverted_index.values()
            for (a, offset_a, suffix_len_a), (
                b,
                offset_b,
                suffix_len_b,
            ) in combinations(postings, 2)
            if 5 * (abs(offset_a - offset_b) + abs(suffix_len_a - suffix_len_b))
            <= max(lengths[a], lengths[b])
            if (sketches[a] & ~sketches[b]).bit_count()
            <= max(tolerances[a], tolerances[b])
            if (sketches[b] & ~sketches[a]).bit_count()
            <= max(tolerances[a], tolerances[b])
        }
        groups = components(range(len(shard)), edges)
        assert line_seeds._find_cluster_roots(shard, 0.8).tolist() == [
            min(groups[row]) for row in range(len(shard))
        ]


@given(
    st.lists(
        st.text("aZ \t\n\r\v\f.-\0\x1c\x85\xa0éÉΣςİ\u212a中") | st.text(), min_size=1
    )
)
@settings(deadline=None)
def test_batch_normalisation_matches_per_text_normalisation(texts):
    lines = line_dedup._normalise_batch([text.encode() for text in texts])
    assert lines.to_pylist() == [
        line.decode() for text in texts for line in normalise(text)
    ]

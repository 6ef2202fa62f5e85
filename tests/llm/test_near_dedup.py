import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from modelyard.llm.components import connected_components
from modelyard.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from modelyard.llm.pigeonhole import cluster_fingerprints
from modelyard.llm.queries import near_duplicates
from modelyard.llm.simhash import majority_bits
from modelyard.plans.frames import small_table
from modelyard.session import overridden
from tests.helpers import assert_scalable_plan, read_rows
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    components,
    documents,
    id_order,
    generate_text,
    same_rows,
    words,
)


def reference_simhash(text) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + 3])
        for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= 3
    ]


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = components(fingerprints, find_near_duplicate_pairs(set(fingerprints)))
    for (doc_id, _), fp in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in groups[fp]
        ]
        yield doc_id, fp, min(member_ids, key=id_order), len(member_ids)


def test_near_duplicates_matches_all_pairs_reference(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    expected = [
        (doc_id, f"{fp:016x}", min_id, size, doc_id == min_id)
        for doc_id, fp, min_id, size in reference_duplicate_groups(rows)
    ]
    result = near_duplicates(spark, small)
    assert same_rows(result.collect(), expected)
    assert_scalable_plan(result)


def test_dedup_handles_edge_cases_and_many_near_duplicates(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (i, f"{generate_text(1, 300)} {generate_text(i % 30, 4)}")
            for i in range(60)
        ],
    ]
    docs = samples.with_clashing_columns(documents(spark, rows))
    expected = list(reference_duplicate_groups(rows))
    actual = near_duplicate_groups(docs).collect()
    assert same_rows(
        [
            (row.doc_id, row.fingerprint % 2**64, row.component_id, row.group_size)
            for row in actual
        ],
        expected,
    )

    deduplicated = drop_near_duplicates(docs).collect()
    fingerprints = {row[1] for row in expected}
    groups = components(fingerprints, find_near_duplicate_pairs(fingerprints))
    representatives = {(min_id, min(groups[fp])) for _, fp, min_id, _ in expected}
    assert same_rows(
        [
            (row.doc_id, min(groups[reference_simhash(row.text)]))
            for row in deduplicated
        ],
        representatives,
    )
    assert samples.has_clashing_columns(deduplicated)


def test_oversized_buckets_are_split_without_losing_pairs(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(3)]
    variants = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for centre in centres
        for n in [1, 2, 3] * 40
    }
    fingerprints = [value - 2**63 for value in variants]
    df = small_table(spark, [(value,) for value in fingerprints], "fingerprint bigint")
    clusters = {}
    for row in cluster_fingerprints(df, 3, bucket_rows=40).collect():
        clusters.setdefault((row.table, row.root), set()).add(row.fingerprint)

    assert max(table for table, _ in clusters) > 4
    assert max(map(len, clusters.values())) <= 40
    assert all(
        any({left, right} <= cluster for cluster in clusters.values())
        for left, right in find_near_duplicate_pairs(fingerprints)
    )
    groups = components(fingerprints, find_near_duplicate_pairs(fingerprints))
    assert all(cluster <= groups[root] for (_, root), cluster in clusters.items())


def test_connected_components_of_chains_and_stars_across_partitions(spark):
    chain = random.Random(5).sample(range(1000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *[(9999, leaf) for leaf in range(2000, 2300)],
        (5000, 5000),
        (5001, 5002),
    ]
    groups = components({node for edge in edges for node in edge}, edges)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = connected_components(
            small_table(spark, edges, "node bigint, root bigint")
        ).collect()
    assert same_rows(
        actual,
        [(node, min(group)) for node, group in groups.items() if node != min(group)],
    )


@pytest.mark.parametrize(
    "n_set, n_all, wanted",
    [(1, 2, 0), (2, 3, -1), (300, 600, 0), (301, 600, -1), (0, 0, 0)],
)
def test_majority_bits_resolves_ties_to_zero(n_set, n_all, wanted):
    hashes = np.array([2**64 - 1] * n_set + [0] * (n_all - n_set), np.uint64)
    assert majority_bits(hashes, np.array([0, n_all])).tolist() == [0, wanted]

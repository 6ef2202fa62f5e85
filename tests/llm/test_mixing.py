import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from modelyard.llm.mixing import golden_ratio_stride, plan_mix
from modelyard.llm.queries import source_mix
from modelyard.plans.frames import small_table
from modelyard.session import overridden
from tests.helpers import assert_scalable_plan, read_rows
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    physical_plan,
    generate_text,
    same_rows,
    words,
)

SCHEMA = "doc_id bigint, text string, source string"


def reference_token_targets(rows) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        tokens_per_weight = (sizes.total() - sum(capped.values())) / uncapped_weight
        targets = {
            source: tokens_per_weight * weight for source, weight in weights.items()
        } | capped
        newly_capped = {
            source: 3 * sizes[source]
            for source in sizes
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return sizes, targets
        capped |= newly_capped


def assert_meets_targets(actual, rows):
    sizes, targets = reference_token_targets(rows)
    assert same_rows(
        [(row.doc_id, row["size"]) for row in actual],
        [(row[0], len(words(row[1]))) for row in rows],
    )
    sampled_tokens = Counter()
    for row in actual:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert 0 <= row.taken <= 3 * row["size"]
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_source_mix_meets_token_targets_and_is_deterministic(spark, small):
    result_df = source_mix(spark, small)
    actual = result_df.collect()
    assert_meets_targets(
        actual,
        [
            (row["doc_id"], row["text"], row["source"])
            for row in read_rows(small, "documents")
        ],
    )
    assert not re.search("Python|Arrow", physical_plan(result_df))
    assert_scalable_plan(result_df)
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert same_rows(source_mix(spark, small).collect(), actual)


def test_mix_meets_capped_targets_and_interleaves_evenly_with_edge_cases(spark):
    sources = ["hot"] * 6 + ["Zed", "é", "", None]
    rows = [(i, f" {generate_text(i, 200)}\n", sources[i % 10]) for i in range(200)]
    rows += [(*row, "odd") for row in EDGE_CASE_ROWS] + [
        (300, "three small words", "😀"),
        (301, None, "￿"),
    ]
    docs_df = samples.with_clashing_columns(small_table(spark, rows, SCHEMA))
    mix = plan_mix(docs_df, (5, 2, 1), block_words=50)
    assert_meets_targets(mix.taken().collect(), rows)

    words_by_slot = defaultdict(int)
    source_by_slot = {}
    for span in mix.spans.orderBy("slot", "offset").collect():
        assert (
            span.offset == words_by_slot[span.slot]
            and span.first_word + span.n_words <= span["size"]
        )
        assert source_by_slot.setdefault(span.slot, span.source) == span.source
        words_by_slot[span.slot] += span.n_words
    assert list(words_by_slot) == list(range(len(words_by_slot)))
    for source in set(source_by_slot.values()):
        source_mask = np.array(
            [source_by_slot[slot] == source for slot in words_by_slot]
        )
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 4
        assert set(np.array(list(words_by_slot.values()))[source_mask][:-1]) <= {50}

    mixed_rows = mix.texts(docs_df).collect()
    assert samples.has_clashing_columns(mixed_rows)
    for source, target in reference_token_targets(rows)[1].items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert abs(sum(len(words(row.text)) for row in source_rows) - target) <= 0.5
        assert sum(row[:3] not in rows for row in source_rows) <= 1


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = small_table(
        spark,
        [
            (1, generate_text(1, 40), "a"),
            (2, generate_text(2, 40), None),
            (3, generate_text(3, 40), "c"),
        ],
        SCHEMA,
    )
    sampled_df = plan_mix(docs_df, {"a": 3, None: 1}).taken()
    assert same_rows(
        sampled_df.select("doc_id", "taken").collect(), [(1, 90), (2, 30), (3, 0)]
    )


@pytest.mark.parametrize("n_points", [1, 2, 6, 30030, 65536])
def test_golden_ratio_stride_generates_permutation(n_points):
    assert (
        len(
            set(
                (
                    np.arange(n_points) * golden_ratio_stride(n_points) % n_points
                ).tolist()
            )
        )
        == n_points
    )

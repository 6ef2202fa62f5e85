import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelyard.llm.packing import assemble_sequences, pack_pieces
from modelyard.llm.packing_plan import best_fit_decreasing, plan_sequences
from modelyard.llm.queries import TOKENIZER_FILE, packed_sequences
from modelyard.llm.tokenizing import tokenize_pieces
from modelyard.plans.frames import small_table
from tests.helpers import assert_scalable_plan, read_rows
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_ROWS, documents, same_rows


def get_tokenizer_path(filename=TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_chunks(rows, capacity, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def n_sequences(patterns) -> int:
    return sum(pattern.n_sequences for pattern in patterns)


def get_sequence_lengths(rows, capacity) -> dict:
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return lengths


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 3) | st.integers(1, 10**12)))
@settings(deadline=None)
def test_plan_assigns_each_chunk_once_within_capacity(counts):
    assigned = Counter()
    for runs, sequence_count in plan_sequences(counts, 40):
        assert (
            sequence_count > 0
            and 0 < sum(length * chunk_count for length, chunk_count in runs) <= 40
        )
        for length, chunk_count in runs:
            assigned[length] += chunk_count * sequence_count
    assert assigned == Counter(counts)


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(deadline=None)
def test_best_fit_on_counts_matches_per_chunk_reference(lengths):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or 30) - length)
    assert n_sequences(best_fit_decreasing(Counter(lengths), 30)) == len(
        free_capacities
    )


def test_exact_fills_beat_best_fit_on_its_classic_worst_case():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        n_sequences(plan_sequences(counts, 100)),
        n_sequences(best_fit_decreasing(counts, 100)),
    ) == (9, 11)


def test_packed_sequences_covers_all_tokens_with_minimal_padding(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    result = packed_sequences(spark, small)
    actual = result.collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 2048)
    ]
    assert same_rows([row[:5] for row in actual], expected)
    lengths = get_sequence_lengths(actual, 2048)
    assert len(lengths) <= 1.005 * sum(lengths.values()) / 2048 + 1
    assert_scalable_plan(result)


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_packing_round_trips_edge_case_rows(spark, name, by_word):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "It's é ́ ΟΔΟΣ a<|endoftext|>b 12\x1c3 x\x85y"),
        (2, "a " * 63),
        (3, "a " * 64),
    ]
    rows.append(
        (
            4,
            "a word that is the divider: \x01 . Marks: a.b,c e.g., so...'s end.<|endoftext|>, z",
        )
    )
    docs = samples.with_clashing_columns(documents(spark, rows))
    packed = pack_pieces(
        tokenize_pieces(docs, get_tokenizer_path(name), 64, by_word=by_word), 64
    )
    sequences = {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(packed).collect()
    }
    actual = packed.collect()
    assert get_sequence_lengths(actual, 64) == {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    }
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in actual
    ]
    assert same_rows(unpacked, reference_chunks(rows, 64, name))


def test_packing_leaves_invalid_lengths_unassigned_and_preserves_columns(spark):
    chunks = small_table(
        spark, [(length,) for length in (5, 5, 5, None, 0, 11)], "length int"
    )
    actual = pack_pieces(samples.with_clashing_columns(chunks), 10).collect()
    assert Counter(row.length for row in actual if row.sequence_id is None) == Counter(
        [None, 0, 11]
    )
    assert sorted(
        get_sequence_lengths([row for row in actual if row.length == 5], 10).values()
    ) == [5, 10]
    assert samples.has_clashing_columns(actual)

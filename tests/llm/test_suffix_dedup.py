import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm.anchors import find_anchor_runs
from modelyard.llm.burrows_wheeler import (
    build_bounded_lcp_array,
    find_repeated_windows,
    build_suffix_array,
)
from modelyard.llm.queries import repeated_passages
from modelyard.llm.suffix_dedup import remove_repeated_passages
from tests.helpers import assert_scalable_plan, read_rows
from tests.llm import samples
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    same_rows,
)

TEXTS = st.lists(
    st.text("ab\x00é", max_size=40).map(str.encode), min_size=1, max_size=6
)


def sliding_windows(text: bytes, length: int) -> list[bytes]:
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def reference_substring_dedup(rows, length):
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        window for content in contents for window in sliding_windows(content, length)
    )
    for (doc_id, _), content in zip(rows, contents):
        removal_mask = bytearray(len(content))
        for start, window in enumerate(sliding_windows(content, length)):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )


def found(rows):
    return [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in rows
    ]


def concat_with_offsets(texts):
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


@given(st.lists(st.integers(1, 5), max_size=80), st.integers(1, 12))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, limit):
    text = [*symbols, *symbols[:20], 0]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.array(text, np.int16)).tolist() == suffix_array
    lcp = [
        min(len(commonprefix([tuple(text[a:]), tuple(text[b:])])), limit)
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    bwt = np.array([text[start - 1] for start in suffix_array], np.int16)
    assert build_bounded_lcp_array(bwt, limit).tolist() == [-1, *lcp, -1]


@given(TEXTS, st.integers(1, 9))
@settings(deadline=None)
def test_repeated_windows_do_not_cross_document_boundaries(texts, length):
    counts = Counter(
        window for text in texts for window in sliding_windows(text, length)
    )
    expected = [
        counts[text[start : start + length]] > 1
        for text in texts
        for start in range(len(text))
    ]
    assert (
        find_repeated_windows(*concat_with_offsets(texts), length).tolist() == expected
    )


@given(TEXTS, st.integers(1, 14), st.integers(0, 6))
@settings(deadline=None)
def test_every_window_is_in_one_run_and_equal_windows_share_their_anchor(
    texts, anchor_bytes, extra_bytes
):
    texts, length = [*texts, b"b" + texts[0]], anchor_bytes + extra_bytes
    covered, anchors = [], {}
    for row, start, n_windows, anchor, _ in zip(
        *find_anchor_runs(*concat_with_offsets(texts), length, anchor_bytes)
    ):
        for offset in range(start, start + n_windows):
            covered.append((row, offset))
            assert (
                anchors.setdefault(texts[row][offset : offset + length], anchor)
                == anchor
            )
    assert covered == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


def test_repeated_passages_matches_brute_force_reference(spark, tiny):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny, "documents")]
    expected = []
    for doc_id, spans, kept_bytes in reference_substring_dedup(rows, 200):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    result = repeated_passages(spark, tiny)
    assert same_rows(result.collect(), expected)
    assert_scalable_plan(result)


def test_dedup_handles_edge_cases_overlaps_thresholds_and_split_utf8_characters(spark):
    ascii_text = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        *EDGE_CASE_ROWS,
        (1, "x" * 200),
        (2, "y" * 201),
        (3, f"start {'ab ' * 2000} end"),
        (4, f"<{ascii_text[:199]}> [{ascii_text[300:500]}]"),
        (5, f"({ascii_text[:199]}) ({ascii_text[300:500]})"),
        (6, f"1{ascii_text[600:850]}é"),
        (7, f"2{ascii_text[600:850]}è"),
        (8, LONG_TEXT[32_000:34_000] + LONG_TEXT[-300:]),
    ]
    actual = remove_repeated_passages(
        samples.with_clashing_columns(documents(spark, rows))
    ).collect()
    assert same_rows(found(actual), reference_substring_dedup(rows, 200))
    assert samples.has_clashing_columns(actual)
    texts = {row.doc_id: row.text for row in actual}
    assert (texts[1], texts[2], texts[6], texts[901], texts[906]) == (
        "x" * 200,
        "",
        "1�",
        None,
        "",
    )


def test_anchors_are_extended_when_their_text_exceeds_shard_size(spark):
    shared_texts = [generate_text(1, 4), generate_text(2, 12)]
    rows = [
        (i, f"{generate_text(i, 9)} {shared_texts[i % 2]} {generate_text(-i % 70, 9)}")
        for i in range(3, 200)
    ]
    actual = remove_repeated_passages(
        documents(spark, rows), min_bytes=40, shard_bytes=300
    ).collect()
    assert same_rows(found(actual), reference_substring_dedup(rows, 40))

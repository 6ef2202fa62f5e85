import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from modelyard.llm import quality_classifier as classifier
from modelyard.llm.additive_model import fit_additive_model
from modelyard.llm.quality_rules import QualityRule, apply_quality_rules
from modelyard.llm.queries import quality_scores, quality_verdicts
from tests.helpers import read_rows
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    generate_text,
    same_rows,
    words,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_rules_match_reference_and_keep_clean_text_without_udfs_or_shuffle(
    spark, small
):
    result = quality_verdicts(spark, small)
    assert not re.search("Python|Arrow|Exchange", physical_plan(result))
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for document in read_rows(small, "documents"):
        row = rows_by_id[document["doc_id"]]
        assert tuple(row[name] for name in BASE_COUNTS) == reference_counts(
            document["text"]
        )
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_rows(small, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled_rows
                if quality and not row.base_failed
            ]
        )
        > 0.99
    )
    assert np.mean([row.kept for quality, row in labelled_rows if not quality]) < 0.05


def test_each_rule_triggers_and_edge_case_counts_match_reference(spark):
    # Synthetic low-quality texts, keyed by the rule each one violates.
    failing_texts = {
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{generate_text(1, 30)} {generate_text(1, 30)}",
        "odd_word_length": generate_text(2, 80).replace("a", "a" * 40),
        "many_symbols": generate_text(3, 80).replace(" ", "# "),
        "few_stop_words": generate_text(4, 80).replace(" ", "x "),
        "shouting": generate_text(5, 80).upper(),
        "few_letters": " ".join(
            f"{word} {i}" for i, word in enumerate(words(generate_text(6, 60)))
        ),
        "repeated_lines": generate_text(7, 200) + "\nmore" * 9,
        "long_repeated_lines": f"{generate_text(8, 40)}\n{generate_text(8, 40)}",
        "mostly_bullets": "\n".join(f"- {generate_text(i, 9)}" for i in range(9)),
        "many_ellipses": "\n".join(f"{generate_text(i, 9)}... " for i in range(9)),
    }
    rows = [
        *enumerate(failing_texts.values()),
        (50, generate_text(1, 50)),
        (51, "a a a a"),
        (52, "a\r\na\n \n \na"),
        *EDGE_CASE_ROWS,
    ]
    actual = apply_quality_rules(
        samples.with_clashing_columns(documents(spark, rows))
    ).collect()
    actual_counts = [
        (row.doc_id, *[row[name] for name in BASE_COUNTS]) for row in actual
    ]
    assert same_rows(
        actual_counts, [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )
    failures = {row.doc_id: row.failed_rules for row in actual}
    assert all(name in failures[doc_id] for doc_id, name in enumerate(failing_texts))
    assert (failures[50], failures[905], failures[901], failures[902]) == (
        [],
        [],
        ["too_short"],
        ["too_short"],
    )
    assert samples.has_clashing_columns(actual)


def test_custom_rules_override_defaults(spark):
    docs = documents(spark, [(1, "one two"), (2, "one two three")]).withColumn(
        "kept", F.lit("old")
    )
    assert [
        row.kept
        for row in apply_quality_rules(
            docs, [QualityRule("long", "n_words", high=2)]
        ).collect()
    ] == [True, False]
    with pytest.raises(ValueError, match="colour"):
        apply_quality_rules(docs, [QualityRule("dull", "colour", low=1)])


def test_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, small, tmp_path
):
    rows_by_id = {row.doc_id: row for row in quality_scores(spark, small).collect()}
    assert len(rows_by_id) == len(read_rows(small, "documents"))
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    labels = read_rows(small, "labels")
    held_out = [label for label in labels if is_held_out(label["doc_id"])]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        > 0.95
    )

    flipped_labels = [
        label | {"quality": label["quality"] ^ is_held_out(label["doc_id"])}
        for label in labels
    ]
    schema = pq.read_schema(f"{small}/labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    table_paths = {
        "documents": f"{small}/documents.parquet",
        "labels": str(tmp_path / "labels.parquet"),
    }
    assert same_rows(quality_scores(spark, table_paths).collect(), rows_by_id.values())


def test_additive_model_learns_xor_only_with_pairwise_term():
    features = np.random.default_rng(1).normal(size=(6000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)
    for n_pairs, min_accuracy, max_accuracy in ((0, 0.4, 0.6), (1, 0.95, 1)):
        model = fit_additive_model(features[:4000], labels[:4000], n_pairs=n_pairs)
        assert (
            min_accuracy
            < np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])
            <= max_accuracy
        )
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)]


@pytest.mark.parametrize("label", ["null", "1", "if(doc_id > 903, 1, 0)"])
def test_saved_model_scores_edge_cases_for_any_label_distribution(
    spark, tmp_path, label
):
    features_df = classifier.with_features(
        samples.with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    model = classifier.fit_quality_model(
        features_df.withColumn("label", F.expr(label).cast("int")), max_rows=10
    )
    classifier.save_quality_model(spark, model, str(tmp_path / "model"))
    actual = classifier.score_quality(
        features_df, classifier.load_quality_model(spark, str(tmp_path / "model"))
    ).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) and samples.has_clashing_columns(actual)
    assert [row.score for row in actual] == pytest.approx(
        model.probabilities(np.array([row.features for row in actual]))
    )
    scores = {row.doc_id: row.score for row in actual}
    assert scores[901] == scores[902]
    assert label != "null" or set(scores.values()) == {0.5}

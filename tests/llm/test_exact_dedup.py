import hashlib
import re

import pytest
from pyspark.errors import StreamingQueryException

from modelyard.llm.exact_dedup import dedup_new_files, read_deduplicated_documents
from modelyard.llm.queries import exact_duplicates
from modelyard.llm.queries_sql import EXACT_DUPLICATES
from modelyard.streaming.sinks import BatchLog
from tests.helpers import assert_same_table, sql
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    id_order,
    same_rows,
    write_documents,
)


def normalise_text(text) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def reference_groups(rows):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        normalised = normalise_text(text)
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if normalise_text(other_text) == normalised
        ]
        digest = hashlib.sha256(normalised.encode()).hexdigest()
        yield doc_id, min(matching_ids, key=id_order), len(
            matching_ids
        ), normalised not in seen, digest
        seen.add(normalised)


def test_exact_duplicates_matches_reference_sql(spark, small):
    assert_same_table(
        exact_duplicates(spark, small).toArrow(), sql(small, EXACT_DUPLICATES)
    )


def test_streaming_dedup_recovers_state_and_handles_hash_collisions(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "out")
    first_batch = [
        *EDGE_CASE_ROWS,
        (50, "a b"),
        (51, " a b"),
        *[(i, f"text {i % 20}") for i in range(60, 90)],
    ]
    second_batch = [
        (1, "a \t\nb"),
        (2, "a\tb"),
        (3, "A b"),
        (4, LONG_TEXT),
        (5, f"{LONG_TEXT}."),
        (6, "text 3"),
        (99, ""),
    ]
    write_documents(input_dir / "first.parquet", first_batch)
    # One hex digit allows only 16 distinct digests, so most matches are hash collisions.
    dedup_new_files(spark, str(input_dir), output_dir, digest_chars=1)

    write_documents(input_dir / "later.parquet", second_batch)
    original_append = BatchLog.append

    def append_then_fail(log, df, batch_id):
        original_append(log, df, batch_id)
        raise RuntimeError("stopped before the batch was recorded")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(BatchLog, "append", append_then_fail)
        dedup_new_files(spark, str(input_dir), output_dir, digest_chars=1)

    expected = list(reference_groups(first_batch + second_batch))
    assert same_rows(
        dedup_new_files(spark, str(input_dir), output_dir, digest_chars=1)
        .drop("locator")
        .collect(),
        expected,
    )
    deduplicated = read_deduplicated_documents(
        spark, str(input_dir), output_dir
    ).collect()
    assert same_rows(
        [(row.doc_id,) for row in deduplicated], [row[:1] for row in expected if row[3]]
    )
    assert (1, "a \t\nb") in deduplicated

    state_df = spark.read.format("statestore").load(f"{output_dir}/progress")
    assert state_df.count() <= 16 and "text" not in state_df.schema.simpleString()
    assert "RocksDB" in (tmp_path / "out" / "progress" / "offsets" / "1").read_text()

"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import slice_batches_by_bytes
from modelyard.llm.components import connected_components
from modelyard.llm.pigeonhole import MAX_BUCKET_ROWS, cluster_fingerprints
from modelyard.llm.rows import (
    KEY,
    KEY_SCHEMA,
    key_columns,
    select_docs_by_key,
    text_or_empty,
)
from modelyard.llm.simhash import shingle_fingerprints
from modelyard.plans.joins import salted_join
from modelyard.plans.shared import store

MAX_BATCH_BYTES = 2**19


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    seed: int = 42,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint, component_id, group_size, kept)`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits. ``component_id`` is the smallest
    id in the connected component, and ``kept`` marks the document with that id. The texts are read once and never
    shuffled, and fingerprints are deduplicated before the search, so exact duplicates cost only one row each.

    Null texts and texts without words have fingerprint zero and are linked as usual; long texts are not truncated.
    Null ids sort last. If different texts share an id, the one with the smaller hash is kept, and duplicate rows get
    identical results. Empty input produces no rows, and other columns are ignored.
    """
    doc_fingerprints = store(fingerprints(docs, shingle_words, seed), "fingerprints")
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *KEY)
    exact_groups = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("count")
    )
    exact_groups = store(exact_groups, "fingerprint_classes")

    clusters = cluster_fingerprints(exact_groups, max_bits, bucket_rows)
    edges = clusters.filter(F.col("fingerprint") != F.col("root")).withColumnRenamed(
        "fingerprint", "node"
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_root = exact_groups.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = with_root.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("count").alias("group_size")
    )
    duplicate_groups = salted_join(
        with_root.select("fingerprint", "root"),
        groups.filter(F.col("group_size") > 1),
        "root",
        "inner",
        counts=roots.groupBy("root").count(),
    )

    canonical_key = F.coalesce("keeper", sort_key)
    return salted_join(
        doc_fingerprints, duplicate_groups, "fingerprint", counts=exact_groups
    ).select(
        *KEY,
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_key == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`near_duplicate_groups`, even if it is duplicated.

    Ties between rows with the same id and text are broken deterministically.
    """
    return select_docs_by_key(
        docs, near_duplicate_groups(docs, shingle_words, max_bits).filter("kept")
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint)`` for each row, with the fingerprint as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "content", MAX_BATCH_BYTES):
            simhashes = shingle_fingerprints(
                batch["content"].to_pylist(), shingle_words, seed
            )
            yield batch.select(KEY).append_column("fingerprint", pa.array(simhashes))

    contents = docs.select(
        *key_columns(), text_or_empty().cast("binary").alias("content")
    )
    return contents.mapInArrow(fingerprint_batches, f"{KEY_SCHEMA}, fingerprint bigint")

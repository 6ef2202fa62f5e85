"""Remove exact and near-duplicate lines across the corpus."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import let
from modelyard.llm.batches import slice_batches_by_bytes
from modelyard.llm.line_links import TILE_BYTES, similar_line_groups
from modelyard.llm.line_seeds import SHARD_SEEDS, find_candidate_clusters
from modelyard.llm.rows import (
    KEY,
    KEY_SCHEMA,
    join_results,
    key_columns,
    text_or_empty,
    with_struct_fields,
)
from modelyard.plans.arrays import concat_ranges
from modelyard.plans.frames import union_with_key
from modelyard.plans.joins import lookup
from modelyard.plans.shared import Scratch, store

PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
BYTE_NORMALISATION_TABLE = (
    bytes.maketrans(b"\t\v\f\r", b"    ").lower().translate(PUNCTUATION_TO_SPACE)
)
ASCII_BYTES = bytes(range(128))
SPACE, NEWLINE = b" \n"
# Matches any character that normalisation keeps: anything but ASCII punctuation and ASCII whitespace.
CONTENT_CHAR_PATTERN = r"[^\p{Punct}\s]"
BYTES_PER_BATCH = 2**22


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    tile_bytes: int = TILE_BYTES,
    shard_seeds: int = SHARD_SEEDS,
) -> DataFrame:
    """Remove duplicate lines from each document's ``text`` and add ``n_lines`` and ``n_removed_lines`` columns.

    Lines are split on ``\\n`` and compared after :func:`normalise`. Two lines match if their edit similarity is at
    least ``min_similarity``; see :mod:`modelyard.llm.line_seeds` for how pairs are found and which can be missed.
    Each connected component of matches keeps only its first occurrence by id and line number, with its original
    text.

    Lines with only whitespace and punctuation are always kept. Null and empty texts are unchanged and have zero
    lines; long texts and lines are compared in full. Null ids sort last, and different texts with the same id are
    ordered by hash. Duplicate rows count as one document and get identical results. Empty input yields no rows, and
    other columns pass through unchanged.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.store(_distinct_lines(docs), "zstd")
        clusters = scratch.store(
            find_candidate_clusters(
                lines, min_similarity, shard_seeds, scratch, "length"
            )
        )
        candidates = lookup(
            lines.drop("length"),
            scratch.store(clusters.select("node").distinct()),
            "node",
            "left_semi",
        )
        members = scratch.store(candidates.join(clusters.hint("shuffle_merge"), "node"))
        groups = similar_line_groups(members.drop("first"), min_similarity, tile_bytes)
        retained_lines = store(
            _select_retained_lines(lines, members, groups), "staying_lines"
        )
    joined, result_col = join_results(docs, retained_lines)
    return with_struct_fields(
        joined, _filter_text_lines(F.coalesce(F.col(result_col)["staying"], F.array()))
    ).drop(result_col)


def normalise(text: str) -> list[bytes]:
    """Return trimmed, lowercase UTF-8 lines, collapsing each run of ASCII punctuation and whitespace to one space."""
    return [
        b" ".join(line.split())
        for line in text.lower().encode().translate(PUNCTUATION_TO_SPACE).split(b"\n")
    ]


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct normalised ``line`` with a ``node`` id, its ``first`` occurrence and its ``length``.

    Spark uses a sort aggregate here. A leading numeric key saves string comparisons and leaves lines sorted by length.
    """
    texts = docs.select(
        *key_columns(), F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    )
    occurrences = texts.mapInArrow(
        _emit_line_occurrences, f"{KEY_SCHEMA}, line_no int, length bigint, line string"
    )
    position = F.struct(F.col("doc_id").isNull().alias("unnamed"), *KEY, "line_no")
    sort_key = F.shiftleft("length", 32) + F.shiftrightunsigned(F.xxhash64("line"), 32)
    distinct = occurrences.groupBy(sort_key.alias("rank"), "line").agg(
        F.min(position).alias("first")
    )
    length = F.shiftright("rank", 32).alias("length")
    return distinct.select(
        F.monotonically_increasing_id().alias("node"), "first", length, "line"
    )


def _select_retained_lines(
    lines: DataFrame, members: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return a ``staying`` array per document with the line numbers that are the first occurrence in their group."""
    candidates = members.select("node", "first").join(groups, "node", "left")
    canonical = candidates.groupBy(F.coalesce("root", "node")).agg(
        F.min("first").alias("first")
    )
    dfs_by_role = {"firsts": lines, "rivals": members, "winners": canonical}
    positions = union_with_key(
        "role", {role: df.select("first.*") for role, df in dfs_by_role.items()}
    )
    line_no_aggs = [
        F.collect_list(F.when(F.col("role") == role, F.col("line_no"))).alias(role)
        for role in dfs_by_role
    ]
    retained_line_nos = F.concat(F.array_except("firsts", "rivals"), "winners").alias(
        "staying"
    )
    return (
        positions.repartition(*KEY)
        .groupBy(*KEY)
        .agg(*line_no_aggs)
        .select(*KEY, retained_line_nos)
    )


def _emit_line_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, "text", BYTES_PER_BATCH):
        texts = batch["text"].to_pylist()
        lines = _normalise_batch(texts)
        line_counts = np.array([text.count(b"\n") + 1 for text in texts])
        lengths = pc.utf8_length(lines).to_numpy()
        if (non_empty := lengths > 0).any():
            yield (
                batch.select(KEY)
                .take(np.repeat(np.arange(len(line_counts)), line_counts)[non_empty])
                .append_column(
                    "line_no",
                    pa.array(concat_ranges(line_counts)[non_empty], pa.int32()),
                )
                .append_column("length", pa.array(lengths[non_empty], pa.int64()))
                .append_column("line", lines.filter(non_empty))
            )


def _normalise_batch(texts: list[bytes]) -> pa.Array:
    """Vectorised :func:`normalise` for UTF-8 texts. Return one flat array, with no per-word or per-line objects."""

    def normalise_chars(text: bytes) -> bytes:
        non_ascii = "" if text.isascii() else text.translate(None, ASCII_BYTES).decode()
        return (
            text if non_ascii == non_ascii.lower() else text.decode().lower().encode()
        ).translate(BYTE_NORMALISATION_TABLE)

    data = np.frombuffer(b"\n".join([b"", *map(normalise_chars, texts), b""]), np.uint8)
    data = data[1:][
        (data[1:] != SPACE) | ((data[:-1] != SPACE) & (data[:-1] != NEWLINE))
    ]
    keep_mask = data != NEWLINE
    line_ends = np.flatnonzero(~keep_mask)
    has_trailing_space = data[line_ends - 1] == SPACE
    keep_mask[line_ends[has_trailing_space] - 1] = False
    offsets = np.append(0, line_ends + 1 - np.cumsum(has_trailing_space + 1)).astype(
        np.int32
    )
    return pa.StringArray.from_buffers(
        len(line_ends), pa.py_buffer(offsets), pa.py_buffer(data[keep_mask])
    )


def _filter_text_lines(retained_line_nos: Column) -> Column:
    """Return a struct of the text, filtered to retained, blank and punctuation-only lines, and its line counts."""

    def filter_lines(lines: Column) -> Column:
        def build_result(output_line_nos: Column) -> Column:
            text = F.array_join(
                F.transform(output_line_nos, lambda line_no: lines[line_no]), "\n"
            )
            return F.struct(
                F.when(F.col("text").isNotNull(), text).alias("text"),
                F.when(text_or_empty() == "", 0)
                .otherwise(F.size(lines))
                .cast("bigint")
                .alias("n_lines"),
                (F.size(lines) - F.size(output_line_nos))
                .cast("bigint")
                .alias("n_removed_lines"),
            )

        other_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), retained_line_nos
        )
        blank_line_nos = F.filter(
            other_line_nos, lambda line_no: ~lines[line_no].rlike(CONTENT_CHAR_PATTERN)
        )
        return let(
            F.sort_array(F.concat(retained_line_nos, blank_line_nos)), build_result
        )

    return let(F.split(text_or_empty(), "\n"), filter_lines)

"""Exact substring deduplication: remove every passage of a minimum length that occurs more than once in the corpus.

A suffix array over the whole corpus would not fit on one machine. However, two windows of the minimum length can only
match if they share an anchor (see :mod:`modelyard.llm.anchors`), so the corpus is indexed in independent shards:

1. Count the anchors. Windows whose anchor occurs once are unique and are filtered out.
2. Extract the text covered by the remaining runs of windows as segments, and merge duplicates, keeping a count.
3. Shard the segments by anchor. An anchor with too much text for one shard is replaced by longer anchors.
4. Find the repeated windows in each shard using its Burrows-Wheeler transform.

Hashes are only used for sharding; windows are always compared by their bytes. A shard emits its *unique* windows,
because each has one known position, whereas a repeated window may have any number.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import let
from modelyard.llm.anchors import find_anchor_runs
from modelyard.llm.batches import flat_bytes, slice_batches_by_bytes, rebatch_by_group
from modelyard.llm.burrows_wheeler import find_repeated_windows
from modelyard.llm.rows import KEY, KEY_SCHEMA, join_results, key_columns, text_or_empty
from modelyard.plans.arrays import split_by_size
from modelyard.plans.joins import lookup, salted_join
from modelyard.plans.shared import store

SHARD_BYTES = 2**19
MAX_BATCH_BYTES = 2**21
MAX_SEGMENT_BATCH_BYTES = 2**17
INITIAL_ANCHOR_FRACTION = 0.3
# Each lengthening of the anchor reduces its possible positions within a window by this factor.
NARROWING_FACTOR = 4
SEGMENT_SCHEMA = (
    f"{KEY_SCHEMA}, copies bigint, start bigint, anchor bigint, content binary"
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from each row of ``docs`` all bytes covered by a repeated substring of ``min_bytes`` bytes.

    A substring is repeated if it also starts anywhere else in the input, even in the same document or overlapping
    itself, and all its occurrences are removed. Substrings never span documents. ``removed`` lists the maximal removed
    spans as ``(start, end)`` byte offsets into the UTF-8 text, ``kept_bytes`` holds the remaining bytes, and ``text``
    decodes them, with a replacement character wherever a multi-byte character was split.

    A null text has no bytes and stays null; texts shorter than ``min_bytes`` are unchanged, and long ones are not
    truncated. Ids may be null or duplicated. Duplicate rows count as separate occurrences, so their shared passages
    are removed from all of them. Empty input returns no rows, and other columns are passed through.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    anchor_bytes = max(round(INITIAL_ANCHOR_FRACTION * min_bytes), 1)
    texts = docs.select("doc_id", "text")
    candidates = store(
        _candidate_runs(texts, min_bytes, anchor_bytes), "candidate_runs"
    )
    segments = _shard_segments(
        _extract_segments(texts, candidates, min_bytes),
        min_bytes,
        anchor_bytes,
        shard_bytes,
    )
    find_unique_runs = partial(_unique_runs, window=min_bytes, shard_bytes=shard_bytes)
    unique_runs = segments.mapInArrow(
        find_unique_runs, f"{KEY_SCHEMA}, start bigint, end bigint"
    )

    joined, result_col = join_results(
        docs, store(_removed_spans(candidates, unique_runs, min_bytes), "removed_spans")
    )
    removed = F.coalesce(F.col(result_col)["removed"], F.array())
    deduped = joined.withColumns(
        {"removed": removed, "kept_bytes": _remove_byte_spans(removed)}
    ).drop(result_col)
    text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return deduped.withColumn("text", F.when(F.col("text").isNotNull(), text))


def _candidate_runs(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor occurs more than once in the corpus."""

    def find_runs(
        batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "content", MAX_BATCH_BYTES):
            runs = find_anchor_runs(*flat_bytes(batch["content"]), window, anchor_bytes)
            yield pa.record_batch(
                {
                    name: (
                        batch[name].take(runs.row)
                        if name in KEY
                        else getattr(runs, name)
                    )
                    for name in columns
                }
            )

    def compute_runs(*columns: str) -> DataFrame:
        contents = texts.select(
            *key_columns(), text_or_empty().cast("binary").alias("content")
        )
        schema = ", ".join(f"{name} bigint" for name in columns)
        return contents.mapInArrow(partial(find_runs, columns=columns), schema)

    # Computing the runs twice is cheaper than materializing them.
    counts = (
        compute_runs("anchor", "n_places")
        .groupBy("anchor")
        .agg(F.sum("n_places").alias("count"))
    )
    recurring = store(counts.filter(F.col("count") > 1), "recurring_anchors")
    runs = compute_runs(*KEY, "start", "n_windows", "anchor")
    candidates = salted_join(
        runs, recurring.select("anchor"), "anchor", "left_semi", counts=recurring
    )
    return candidates.groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "n_windows", "anchor")).alias("runs")
    )


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    joined, result_col = join_results(texts, candidates, "inner")

    def slice_runs(content: Column) -> Column:
        def to_segment(run: Column) -> Column:
            covered = F.substring(
                content, run["start"] + 1, run["n_windows"] + window - 1
            )
            return F.struct(
                run["start"].alias("start"),
                run["anchor"].alias("anchor"),
                covered.alias("content"),
            )

        return F.transform(F.col(result_col)["runs"], to_segment)

    doc_key = [F.col(result_col)[key].alias(key) for key in KEY]
    return joined.select(
        *doc_key,
        F.lit(1).alias("copies"),
        F.inline(let(text_or_empty().cast("binary"), slice_runs)),
    )


def _shard_segments(
    segments: DataFrame, window: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Deduplicate segments, then partition and sort them by anchor, with at most ``shard_bytes`` per anchor.

    Skewed anchors are lengthened. This stops once an anchor is a full window, as its segments then hold only that window.
    """
    finished = []
    while True:
        # A segment's location only matters if it occurs once.
        location_aggs = [F.min(name).alias(name) for name in (*KEY, "start")]
        merged = segments.groupBy("anchor", "content").agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
        distinct = store(merged, "segments")
        sizes = distinct.groupBy("anchor").agg(
            F.sum(F.length("content")).alias("count")
        )
        skewed_anchors = store(
            sizes.filter(F.col("count") > shard_bytes), "crowded_anchors"
        )
        if anchor_bytes == window or skewed_anchors.isEmpty():
            shards = reduce(DataFrame.unionByName, finished, distinct)
            return shards.repartition("anchor").sortWithinPartitions("anchor")
        flagged = lookup(distinct, skewed_anchors, "anchor", counts=skewed_anchors)
        finished.append(flagged.filter(F.col("count").isNull()).drop("count"))
        anchor_bytes = window - (window - anchor_bytes) // NARROWING_FACTOR
        resplit = partial(_resplit_segments, window=window, anchor_bytes=anchor_bytes)
        segments = flagged.filter(F.col("count").isNotNull()).mapInArrow(
            resplit, SEGMENT_SCHEMA
        )


def _resplit_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, "content", MAX_SEGMENT_BATCH_BYTES):
        runs = find_anchor_runs(*flat_bytes(batch["content"]), window, anchor_bytes)
        contents, ends = (
            batch["content"].to_pylist(),
            runs.start + runs.n_windows + window - 1,
        )
        parts = [
            contents[row][start:end]
            for row, start, end in zip(runs.row, runs.start, ends)
        ]
        yield (
            batch.select([*KEY, "copies"])
            .take(runs.row)
            .append_column(
                "start", pa.array(batch["start"].to_numpy()[runs.row] + runs.start)
            )
            .append_column("anchor", pa.array(runs.anchor))
            .append_column("content", pa.array(parts, batch["content"].type))
        )


def _unique_runs(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``[start, end)`` ranges of document offsets at which unique windows start."""
    for batch, boundaries in rebatch_by_group(batches, ["anchor"]):
        group_bytes = np.diff(flat_bytes(batch["content"])[1][boundaries])
        for first, last in split_by_size(group_bytes, shard_bytes):
            shard = batch.slice(boundaries[first], boundaries[last] - boundaries[first])
            data, offsets = flat_bytes(shard["content"])
            n_candidates = np.where(
                shard["copies"].to_numpy() == 1, np.diff(offsets) - window + 1, 0
            )
            is_candidate = np.arange(len(data)) < np.repeat(
                offsets[:-1] + n_candidates, np.diff(offsets)
            )
            positions = np.flatnonzero(
                is_candidate & ~find_repeated_windows(data, offsets, window)
            )

            segment_indices = np.searchsorted(offsets, positions, side="right") - 1
            run_starts = np.flatnonzero(
                np.diff(positions + segment_indices, prepend=-2) != 1
            )
            segment_indices = segment_indices[run_starts]
            doc_offsets = (
                shard["start"].to_numpy()[segment_indices]
                + positions[run_starts]
                - offsets[segment_indices]
            )
            yield (
                shard.select(KEY)
                .take(segment_indices)
                .append_column("start", pa.array(doc_offsets))
                .append_column(
                    "end",
                    pa.array(doc_offsets + np.diff(run_starts, append=len(positions))),
                )
            )


def _removed_spans(
    candidates: DataFrame, unique_runs: DataFrame, window: int
) -> DataFrame:
    """Return each document's maximal byte spans covered by non-unique candidate windows."""
    key = F.struct(*KEY).alias("key")
    unique_by_doc = unique_runs.groupBy(key).agg(
        F.collect_list(F.struct("start", "end")).alias("holes")
    )
    joined = candidates.select(key, "runs").join(unique_by_doc, "key", "left")

    def merge_offsets(run_offsets: Column, hole_offsets_col: str) -> Column:
        return F.sort_array(
            F.concat(run_offsets, F.coalesce(F.col(hole_offsets_col), F.array()))
        )

    def to_byte_span(start: Column, stop: Column) -> Column:
        return F.when(
            start < stop,
            F.struct(start.alias("start"), (stop + window - 1).alias("end")),
        )

    def merge_spans(spans: Column) -> Column:
        def is_gap(before: Column, after: Column) -> Column:
            return F.coalesce(before["end"] < after["start"], F.lit(True))

        first_spans = F.filter(spans, lambda span, i: is_gap(F.get(spans, i - 1), span))
        last_spans = F.filter(spans, lambda span, i: is_gap(span, F.get(spans, i + 1)))
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    # Repeated windows start where a candidate run starts or a unique run (``holes``) ends,
    # and stop where a candidate run ends or a unique run starts.
    starts = merge_offsets(F.col("runs.start"), "holes.end")
    stops = merge_offsets(
        F.transform("runs", lambda run: run["start"] + run["n_windows"]), "holes.start"
    )
    removed = let(F.array_compact(F.zip_with(starts, stops, to_byte_span)), merge_spans)
    return joined.select("key.*", removed.alias("removed"))


def _remove_byte_spans(spans: Column) -> Column:
    def concat_remaining(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
        ends = F.array_append(spans["start"], F.length(content).cast("bigint"))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "").cast("binary")

    return let(text_or_empty().cast("binary"), concat_remaining)

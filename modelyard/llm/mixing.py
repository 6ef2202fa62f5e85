"""Mix sources to target weights, interleaved so that any contiguous range approximates the target proportions.

Each source's documents are shuffled, concatenated, repeated if needed, and split into fixed-size blocks until its
target is reached. The blocks of all sources, in source order, partition the unit interval by cumulative weight.
Slot ``i`` of the mix is assigned the source at the point ``i / golden ratio`` modulo 1, and the n-th slot of a source
gets its n-th block. The points are rounded to a lattice with one point per block, so each source gets exactly one slot
per block. Only DataFrame functions are used.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import floor_divide
from modelyard.llm.prefix_sums import with_prefix_sum
from modelyard.llm.rows import (
    KEY,
    SPACE,
    WORD,
    join_results,
    key_columns,
    text_or_empty,
    deduplicate_docs,
)
from modelyard.plans.joins import lookup
from modelyard.plans.shared import store

POINTS_PER_STRATUM = 256
STRIDE_SEARCH_RADIUS = 100

Weights = Sequence[float] | Mapping[str | None, float]


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Sizes and positions are measured in words.

    ``sources`` has ``(source, source_size, weight, target)``. ``documents`` has each input row's key, ``source``,
    ``size``, and ``start`` within its shuffled source, plus that source's statistics. ``spans`` is the mix itself:
    ``n_words`` words from ``first_word`` of a document, in a given ``epoch``, at ``offset`` within ``slot``.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words each contributes to the mix across all epochs."""
        join_key = F.struct("source", "start", "size").alias("place")
        totals = self.spans.groupBy(join_key).agg(F.sum("n_words").alias("taken"))
        return (
            self.documents.select("*", join_key)
            .join(totals, "place", "left")
            .drop("place")
            .fillna({"taken": 0})
        )

    def texts(self, docs: DataFrame, whole_docs: bool = False) -> DataFrame:
        """Return the rows of the planned ``docs`` with all their columns, once per occurrence in the mix.

        If a source reaches its target mid-document, that copy is truncated after its last sampled word. With
        ``whole_docs``, the source instead ends at the nearest document boundary, the later one on a tie, and so may
        miss its target or exceed its epoch cap by up to half of that document.
        """
        size, taken = F.col("size"), F.col("taken")
        epochs = (
            self.taken()
            .filter(taken > 0)
            .withColumn("before", F.explode(F.sequence(F.lit(0), taken - 1, size)))
        )
        remaining = taken - F.col("before")
        copies = epochs.filter(2 * remaining >= size) if whole_docs else epochs
        copies = copies.select(
            *KEY,
            "source",
            F.when(remaining < size, remaining.cast("int")).alias("n_words"),
        )
        # Check the narrow table for duplicates first, since deduplicating the texts costs an extra shuffle.
        duplicates = (
            self.documents.filter(size > 0)
            .groupBy(*KEY, "source")
            .count()
            .filter(F.col("count") > 1)
        )
        joined, temp_col = join_results(
            docs if duplicates.isEmpty() else deduplicate_docs(docs, "source"),
            copies,
            "inner",
        )
        copy = F.col(temp_col)
        matched = joined.filter(
            F.col("source").cast("string").eqNullSafe(copy["source"])
        )
        if whole_docs:
            return matched.drop(temp_col)
        words = F.split("text", rf"(?<!{SPACE}|^)(?={SPACE})")
        truncated = F.array_join(F.slice(words, 1, copy["n_words"]), "")
        return matched.withColumn(
            "text", F.when(copy["n_words"].isNull(), F.col("text")).otherwise(truncated)
        ).drop(temp_col)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_epochs: float = 3,
    total_share: float = 1,
    block_words: int = 2048,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the word count of ``docs``, which has ``doc_id``, ``text`` and ``source``.

    ``weights`` either maps sources to weights, defaulting to 0, or is a list that is cycled over the sources in code
    point order. Each target is capped at ``max_epochs`` times its source's size; the excess is redistributed to the
    other sources by weight. Each source contributes its target, rounded to a whole word.

    Null is treated as a separate source and sorts last. Null texts and texts without words have size 0 and are never
    sampled; a long text spans as many blocks as it needs. Ids may be null, and duplicate rows count as separate
    documents. The shuffle order is a hash of ``seed`` and the row, so it is deterministic. Empty input produces an
    empty mix, and other columns are ignored.
    """
    if block_words < 1:
        raise ValueError("block_words must be positive")
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")
    doc_sizes = store(
        docs.select(*key_columns(), F.col("source").cast("string"), size.alias("size")),
        "document_sizes",
    )
    sources = store(
        _with_block_ranges(
            _allocate_targets(doc_sizes, weights, max_epochs, total_share), block_words
        ),
        "source_targets",
    )

    shuffled = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), *KEY))
    with_offsets = with_prefix_sum(shuffled, "source", "draw", F.col("size"), "start")
    source_key = F.struct("source").alias("own_source")
    source_stats = sources.select(source_key, "source_size", "target", "quota", "count")
    documents = lookup(
        with_offsets.select("*", source_key),
        source_stats.drop("count"),
        "own_source",
        counts=source_stats,
    )
    documents = store(documents.drop("own_source", "draw"), "shuffled_documents")

    spans = (
        _block_spans(documents, block_words)
        .join(_schedule_blocks(sources), "block")
        .drop("block")
    )
    return MixPlan(
        sources.select("source", "source_size", "weight", "target"),
        documents.drop("quota"),
        spans,
    )


def golden_ratio_stride(n_points: int) -> int:
    """Return a stride near ``n_points / golden ratio`` that is coprime to ``n_points``, so it visits every point.

    The candidate with the smallest sum of continued fraction terms is chosen, as it spreads the points most evenly.
    """

    def continued_fraction_sum(stride: int) -> float:
        total, dividend, divisor = 0, n_points, stride
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total if dividend == 1 else math.inf

    ideal_stride = (math.isqrt(5 * n_points**2) - n_points) // 2
    candidates = range(
        max(ideal_stride - STRIDE_SEARCH_RADIUS, 1), ideal_stride + STRIDE_SEARCH_RADIUS
    )
    return min(
        candidates,
        key=lambda stride: (continued_fraction_sum(stride), abs(stride - ideal_stride)),
    )


def _allocate_targets(
    doc_sizes: DataFrame, weights: Weights, max_epochs: float, total_share: float
) -> DataFrame:
    """Allocate the word budget by weight, capped per source. The global windows only see one row per source."""
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("count")
    )
    numbered = sources.withColumn(
        "number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    weighted = numbered.withColumns(
        {
            "weight": _source_weight(weights),
            "ceiling": F.col("source_size") * float(max_epochs),
        }
    )

    # Water-filling: with the first sources to saturate capped, the rest share a common level of words per unit weight.
    # Assuming too few or too many saturated sources can only lower that level, so the true level is the maximum.
    by_saturation = Window.orderBy(
        F.try_divide("ceiling", "weight").asc_nulls_last(), "number"
    )
    all_sources = by_saturation.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = F.sum("ceiling").over(by_saturation) - F.col("ceiling")
    uncapped_weight = (
        F.sum("weight").over(all_sources)
        - F.sum("weight").over(by_saturation)
        + F.col("weight")
    )
    level = F.try_divide(
        F.sum("source_size").over(all_sources) * float(total_share) - capped_words,
        uncapped_weight,
    )
    with_level = weighted.withColumn(
        "level", F.when(F.col("weight") > 0, level).otherwise(0.0)
    )
    return with_level.withColumn(
        "target", F.least("ceiling", F.max("level").over(all_sources) * F.col("weight"))
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    weight_array = F.lit([float(value) for value in values])
    if not isinstance(weights, Mapping):
        return weight_array[F.col("number") % len(values)]
    matches = F.array(*[F.col("source").eqNullSafe(source) for source in weights])
    return F.coalesce(
        F.get(weight_array, F.array_position(matches, True).cast("int") - 1), F.lit(0.0)
    )


def _with_block_ranges(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's integer word ``quota`` and its range of lattice points, one per block."""
    quota = F.least(F.round("target").cast("bigint"), F.floor("ceiling"))
    with_quota = sources.withColumns(
        {"quota": quota, "n_blocks": floor_divide(quota + block_words - 1, block_words)}
    )
    end = F.sum("n_blocks").over(Window.orderBy("number"))
    return with_quota.withColumns(
        {"first_point": end - F.col("n_blocks"), "end_point": end}
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Return ``(slot, block)``, where ``block`` holds the slot's source and its rank among that source's slots."""
    n_slots = sources.agg(F.max("end_point")).first()[0] or 0
    point = (
        F.col("id").cast("decimal(19, 0)")
        * golden_ratio_stride(n_slots)
        % max(n_slots, 1)
    ).cast("bigint")
    slots = sources.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"), point.alias("point")
    )

    # Turn the range join into an equi-join on strata, which are equally sized however skewed the sources are.
    first = F.col("first_point")
    last = F.col("end_point") - 1
    strata = F.sequence(
        floor_divide(first, POINTS_PER_STRATUM), floor_divide(last, POINTS_PER_STRATUM)
    )
    ranges = sources.filter(F.col("n_blocks") > 0).withColumn(
        "stratum", F.explode(strata)
    )
    in_stratum = floor_divide(F.col("point"), POINTS_PER_STRATUM) == F.col("stratum")
    assigned = slots.join(
        ranges, in_stratum & F.col("point").between(first, last)
    ).select("slot", "source")
    ranked = with_prefix_sum(
        assigned, "source", "slot", F.lit(1), "number", n_slots.bit_length()
    )
    return ranked.select("slot", F.struct("source", "number").alias("block"))


def _block_spans(documents: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries, returning one span per document, epoch and block."""
    start = F.col("start")
    quota = F.col("quota")
    source_size = F.col("source_size")
    sampled = documents.filter((F.col("size") > 0) & (start < quota))
    epochs = sampled.withColumn(
        "epoch",
        F.explode(F.sequence(F.lit(0), floor_divide(quota - start - 1, source_size))),
    )
    doc_start = F.col("epoch") * source_size + start
    doc_end = F.least(doc_start + F.col("size"), quota)
    block_numbers = F.sequence(
        floor_divide(doc_start, block_words), floor_divide(doc_end - 1, block_words)
    )
    block_start = F.col("number") * block_words
    span_start = F.greatest(doc_start, block_start)
    return epochs.withColumn("number", F.explode(block_numbers)).select(
        F.struct("source", "number").alias("block"),
        *KEY,
        "source",
        "start",
        "size",
        "epoch",
        (span_start - doc_start).alias("first_word"),
        (F.least(doc_end, block_start + block_words) - span_start).alias("n_words"),
        (span_start - block_start).alias("offset"),
    )

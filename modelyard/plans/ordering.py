"""Ordered operations over a whole table or a very large group that avoid a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import constant_array, floor_divide
from modelyard.plans.frames import core_count
from modelyard.plans.joins import lookup
from modelyard.plans.shared import materialize

# monotonically_increasing_id() stores the partition ID in the upper bits and the row offset in the lower 33 bits.
PARTITION_ID_SHIFT = 33


def row_index(
    frame: DataFrame, order_by: Sequence[Column | str], name: str = "row_idx"
) -> DataFrame:
    """Add a consecutive 0-based row index in the given order.

    Rows are range-partitioned, sorted and materialized; only partition sizes are collected to compute the offsets.
    """
    sorted_rows = frame.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(sorted_rows.withColumn(name, F.monotonically_increasing_id()))
    partition = F.shiftright(name, PARTITION_ID_SHIFT).cast("int")
    sizes = dict(indexed.groupBy(partition).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return indexed.withColumn(
        name,
        constant_array(offsets, "bigint")[partition]
        + F.col(name) % 2**PARTITION_ID_SHIFT,
    )


def top_n_rows(frame: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in order, prepending a 1-based ``position``. Each task emits at most ``n`` rows."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return frame.orderBy(*order_by).limit(n).select(position, "*")


def running_totals(
    frame: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add a per-group inclusive running total ``<name>_so_far`` and total ``<name>_in_all`` for each of ``sum_cols``.

    Groups of any size are range-partitioned. Each partition computes a local running total, offset by the totals
    of the preceding partitions. ``order_by`` should be unique within a group, so aggregate ties first.
    """
    ranges = materialize(
        frame.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group_by, "_range"]

    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_sums = ranges.groupBy(*range_keys).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets = range_sums.select(
        F.struct(*range_keys).alias("_piece"),
        *[
            F.sum(name).over(preceding_window).alias(f"_{name}_before")
            for name in sum_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_in_all") for name in sum_cols],
    )

    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = ranges.repartitionById(
        max(ranges.rdd.getNumPartitions(), core_count(ranges)), "_range"
    ).select(
        *frame.columns,
        F.struct(*range_keys).alias("_piece"),
        *[F.sum(name).over(local_window).alias(f"_{name}_within") for name in sum_cols],
    )
    return local_sums.join(offsets, "_piece", "left").select(
        *frame.columns,
        *[
            (F.zeroifnull(f"_{name}_before") + F.col(f"_{name}_within")).alias(
                f"{name}_so_far"
            )
            for name in sum_cols
        ],
        *[f"{name}_in_all" for name in sum_cols],
    )


def rank_in_group(group_by: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    """Return the 1-based row number within each group. A group is sorted in one task, so use it on aggregated data."""
    return F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))


def top_per_group(
    frame: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based rank.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark keeps only ``n`` rows per group in
    each task before the shuffle, so skewed groups add no extra cost.
    """
    return frame.withColumn(name, rank_in_group(group_by, order_by)).filter(
        F.col(name) <= n
    )


def sorted_chunks(frame: DataFrame, key: str, value: str, chunk_size: int) -> DataFrame:
    """Return each key's values in ascending order, including duplicates, as ``(key, chunk, entries, length)``.

    Each list is split into chunks of ``chunk_size`` entries, and ``length`` is the full list's length. Offsets for
    multi-chunk keys come from :func:`running_totals`, so no task aggregates more than one chunk per group.
    """
    lengths = frame.groupBy(key).agg(F.count("*").alias("length"))
    with_length = lookup(
        frame.select(key, value),
        materialize(lengths.filter(F.col("length") > chunk_size)),
        key,
    )
    single_chunk = (
        with_length.filter(F.col("length").isNull())
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(value)).alias("entries"),
            F.count("*").alias("length"),
        )
        .select(key, F.lit(0).alias("chunk"), "entries", "length")
    )

    runs = (
        with_length.filter(F.col("length").isNotNull())
        .groupBy(key, value)
        .agg(F.count("*").alias("copies"))
    )
    end = F.col("copies_so_far")
    start = end - F.col("copies")
    chunk_start = F.col("chunk") * chunk_size
    copies_in_chunk = (
        F.least(end, chunk_start + chunk_size) - F.greatest(start, chunk_start)
    ).cast("int")
    multi_chunk = (
        running_totals(runs, [key], [value], ["copies"])
        .withColumn(
            "chunk",
            F.explode(
                F.sequence(
                    floor_divide(start, chunk_size), floor_divide(end - 1, chunk_size)
                )
            ),
        )
        .groupBy(key, "chunk", F.col("copies_in_all").alias("length"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct(value, copies_in_chunk.alias("copies")))
            ).alias("runs")
        )
        .select(
            key,
            F.col("chunk").cast("int"),
            F.flatten(
                F.transform(
                    "runs", lambda run: F.array_repeat(run[value], run["copies"])
                )
            ).alias("entries"),
            "length",
        )
    )
    return single_chunk.unionByName(multi_chunk)

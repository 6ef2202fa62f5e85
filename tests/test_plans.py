from collections import Counter, defaultdict
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.plans import matrix
from modelyard.plans.frames import (
    collect_bounded,
    small_table,
    repartition_scan,
    with_columns_evaluated_once,
    with_totals,
)
from modelyard.plans.joins import lookup, measured_bytes, salted_join
from modelyard.plans.ordering import (
    row_index,
    running_totals,
    sorted_chunks,
    top_per_group,
)
from modelyard.plans.shared import materialize, get_shared_folder
from tests.helpers import executed_plan


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows share one key and some keys are null."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 50 != 1, F.col("id") % 997)
    return spark.range(0, 8000, 1, 16).select(key.alias("key"))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialized_rows_are_stable_across_actions(spark):
    materialized_df = materialize(
        spark.range(100).select(F.expr("reflect('java.lang.System', 'nanoTime')"))
    )
    assert materialized_df.collect() == materialized_df.collect()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    dimension_df = spark.range(0, 900, 3).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert Counter(salted_join(skewed, dimension_df, "key", how).collect()) == Counter(
        skewed.join(dimension_df, "key", how).collect()
    )


def test_lookup_mitigates_skew_without_broadcast(
    spark, skewed, many_partitions, without_broadcasts
):
    dimension_df = spark.range(1000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert "SortMergeJoin" not in executed_plan(lookup(skewed, dimension_df, "key"))
    with without_broadcasts():
        partition_counts = (
            lookup(skewed, dimension_df, "key")
            .groupBy(F.spark_partition_id())
            .agg(F.count("value"))
            .collect()
        )
    assert max(n_rows for _, n_rows in partition_counts) < 1700


def test_measured_bytes_scales_with_data_size(spark):
    df = spark.range(10).select(
        F.repeat(F.lit("é"), 500).alias("a"), F.array_repeat("id", 100).alias("b")
    )
    assert 18_000 <= measured_bytes(df) <= 20_000
    assert measured_bytes(df.limit(0)) == 0


def test_row_index_is_consecutive_across_partitions(spark, many_partitions):
    shuffled_df = spark.range(0, 3000, 3).repartition(5)
    assert sorted(row_index(shuffled_df, [F.desc("id")]).collect()) == [
        (n * 3, 999 - n) for n in range(1000)
    ]
    assert row_index(shuffled_df.limit(0), ["id"]).count() == 0


def test_running_totals_handles_groups_spanning_partitions(spark, many_partitions):
    rows = [((None, "a", "b", "b", "b")[n % 5], n, n % 7) for n in range(1000)]
    actual = running_totals(
        small_table(spark, rows, "g string, at int, v int"), ["g"], ["at"], ["v"]
    ).collect()
    expected = []
    for group in (None, "a", "b"):
        group_rows = [row for row in rows if row[0] == group]
        cumulative_sums = list(accumulate(value for _, _, value in group_rows))
        expected += [
            (*row, running_total, cumulative_sums[-1])
            for row, running_total in zip(group_rows, cumulative_sums)
        ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_sorted_chunks_splits_duplicate_values_across_chunks(spark, many_partitions):
    rows = (
        [(1, 5)] * 25
        + [(1, n) for n in range(18)]
        + [(2, n % 3) for n in range(10)]
        + [(3, 1)] * 20
        + [(4, 9)]
    )
    values_by_key = defaultdict(list)
    for key, value in sorted(rows):
        values_by_key[key].append(value)
    expected = [
        (key, start // 10, values[start : start + 10], len(values))
        for key, values in values_by_key.items()
        for start in range(0, len(values), 10)
    ]
    assert (
        sorted(
            sorted_chunks(
                small_table(spark, rows, "k int, v int"), "k", "v", 10
            ).collect()
        )
        == expected
    )


def test_top_per_group_limits_before_the_shuffle(skewed):
    plan = executed_plan(
        top_per_group(skewed.withColumn("v", F.rand(1)), ["key"], ["v"], 3)
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_with_totals_avoids_join(spark):
    numbers_df = spark.range(4)
    result = with_totals(
        numbers_df,
        numbers_df.agg(F.sum("id").alias("total"), F.max("id").alias("most")),
    )
    assert result.collect() == [(n, 6, 3) for n in range(4)]
    assert "Join" not in executed_plan(result)


def test_columns_evaluated_once_are_not_inlined_into_filters(spark):
    hashed_df = with_columns_evaluated_once(
        spark.range(10), digest=F.md5(F.col("id").cast("string"))
    )
    assert executed_plan(hashed_df.filter(F.col("digest") > "5")).count("md5") == 1


def test_repartition_scan_only_shuffles_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_scan(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in executed_plan(
        repartition_scan(spark.range(0, 100, 1, parallelism + 1))
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")


@pytest.mark.parametrize("fetch_bytes", [matrix.MAX_FETCH_BYTES, 1])
def test_matrix_sums_match_numpy_with_and_without_tree_aggregation(
    spark, monkeypatch, fetch_bytes
):
    limits = {
        "MAX_FETCH_BYTES": fetch_bytes,
        "MIN_TASK_BYTES": 1,
        "FAN_IN": 3,
        "SLICE_VALUES": 7,
        "BLOCK_VALUES": 20,
    }
    for name, value in limits.items():
        monkeypatch.setattr(matrix, name, value)
    rows = np.random.default_rng(0).normal(size=(200, 5))
    df = small_table(
        spark, [(row,) for row in rows.tolist()], "v array<double>"
    ).repartition(7)
    with matrix.TallMatrix.of(df, "v", 5).kept() as cached_matrix:
        gram_matrix, n_rows = cached_matrix.sum(
            lambda block: (block.T @ block, len(block))
        )
    np.testing.assert_allclose(gram_matrix, rows.T @ rows)
    assert n_rows == 200


def test_cached_matrix_recovers_from_cache_eviction(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("array(double(id), 1D) AS v")
    with matrix.TallMatrix.of(df, "v", 2).kept() as cached_matrix:
        spark.catalog.clearCache()
        assert cached_matrix.sum(lambda block: [block.sum(axis=0)])[0].tolist() == [
            4950,
            100,
        ]

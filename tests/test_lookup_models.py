"""Test lookup-table operators against hand-computed results."""

from pyspark.sql import functions as F

from modelyard.operators.bayes import predict_category_bayes
from modelyard.operators.encoding import active_flag_names
from modelyard.plans.frames import small_table


def test_prior_dominates_rare_category_with_high_smoothing(spark):
    # For "rare" with smoothing a, class 0 scores (6 + a) * a / (6 + 2a) and class 1 scores (2 + a) * (1 + a) / (2 + 2a).
    rows = [("common", 0)] * 6 + [("common", 1), ("rare", 1)]
    predictions_df = predict_category_bayes(
        small_table(spark, rows, "category string, label int"), "category", [1.0, 10.0]
    )
    assert {
        (row.smoothing, row.category): row.prediction
        for row in predictions_df.collect()
    } == {
        (1, "common"): 0,
        (1, "rare"): 1,
        (10, "common"): 0,
        (10, "rare"): 0,
    }


def test_active_flag_names_are_ordered_by_position(spark):
    names_df = small_table(
        spark,
        [(2, "c"), (0, "a"), (None, ""), (5, "f")],
        "position bigint, name string",
    )
    flags_df = small_table(
        spark,
        [([1, 1, 1],), ([0, 0, 2, 1, None, 1, 1],), ([],), (None,)],
        "flags array<int>",
    )
    assert [
        row[0]
        for row in flags_df.select(
            active_flag_names(F.col("flags"), names_df)
        ).collect()
    ] == [["a", "c"], ["f"], [], []]

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.jobs import pages
from modelyard.operators import statistics
from modelyard.operators.encoding import OneHot, binary_bag_of_words, dictionary
from modelyard.operators.scaling import Standardizer
from modelyard.plans.frames import small_table


def make_single_column_df(spark, values, data_type="int"):
    return small_table(spark, [(value,) for value in values], f"v {data_type}")


@pytest.mark.parametrize(
    "values", [[1, 2, 3, 4], [5], [1, 1, 1, 9], [1, 1, 9, 9], [3, 1, 2, 2, 8]]
)
@pytest.mark.parametrize("max_values", [0, 100])
def test_describe_with_single_task_and_distributed_median(spark, values, max_values):
    expected = (
        len(values),
        1,
        min(values),
        max(values),
        np.mean(values),
        np.std(values),
        np.median(values),
    )
    assert statistics.describe(
        make_single_column_df(spark, [*values, None]), "v", max_values
    ) == pytest.approx(expected)


def test_impute_median_fills_all_nulls(spark):
    imputed_df = statistics.impute_median(
        make_single_column_df(spark, [1, 2, 3, 4, None, None]), "v", "filled"
    )
    assert sorted(row.filled for row in imputed_df.collect()) == [1, 2, 2.5, 2.5, 3, 4]


@pytest.mark.parametrize(
    "values, data_type",
    [
        ([7, 7], "int"),
        ([-(2**31), 5, 2**31 - 1], "int"),
        (list(range(31)), "int"),
        ([0.1, 0.33, 2.7], "double"),
    ],
)
def test_histogram_matches_numpy(spark, values, data_type):
    bins = sorted(
        statistics.histogram(
            statistics.value_counts(
                make_single_column_df(spark, values, data_type), "v"
            ),
            10,
        ).collect()
    )
    density, edges = np.histogram(values, 10, density=True)
    np.testing.assert_allclose([row.density for row in bins], density)
    np.testing.assert_allclose(
        [row.lower_edge for row in bins] + [bins[-1].upper_edge], edges
    )


def test_standardizer_zeroes_constant_columns(spark):
    df = make_single_column_df(
        spark, [[2.0, 0.0, 0.1], [1.0, 1.0, 0.1], [0.0, 3.0, 0.1]], "array<double>"
    )
    scaler = Standardizer.from_table(
        Standardizer.fit(df, F.col("v"), 3).to_table(spark)
    )
    assert df.select(scaler.apply(F.col("v"))).first()[0] == pytest.approx(
        [1, -0.872872, 0], abs=1e-6
    )


def test_unseen_and_null_categories_encode_as_zeros(spark):
    encoder = OneHot.from_table(
        OneHot.fit(
            make_single_column_df(spark, ["b", "a", None], "string"), ["v"]
        ).to_table(spark)
    )
    encoded = (
        make_single_column_df(spark, ["a", "b", "c", None], "string")
        .select(encoder.index("v"), encoder.vector())
        .collect()
    )
    assert encoded == [(0, [1, 0]), (1, [0, 1]), (None, [0, 0]), (None, [0, 0])]


def test_bag_of_words_ignores_unknown_terms(spark):
    vocabulary_df = dictionary(
        make_single_column_df(spark, ["b", "a", "b"], "string").toDF("term"), "term"
    )
    titles_df = small_table(spark, [(1, "b new b")], "id int, title string")
    assert binary_bag_of_words(
        titles_df, "id", F.split("title", " "), vocabulary_df
    ).collect() == [(1, "b", 1)]


def test_approx_medians_are_within_rank_tolerance(spark, small):
    parsed_df = pages.parse_pages(
        spark.read.parquet(f"{small}/page_records.parquet"), missing=np.nan
    )
    features = np.array([row.features for row in parsed_df.collect() if row.features])
    medians = pages.approx_feature_medians(spark, small).collect()
    assert len(medians) == 22
    for row in medians:
        values = features[:, row.feature_idx]
        assert (row.n_values, row.n_missing) == (
            (~np.isnan(values)).sum(),
            np.isnan(values).sum(),
        )
        assert row.approx_median in values
        assert (
            max((values < row.approx_median).sum(), (values > row.approx_median).sum())
            <= 0.501 * row.n_values + 1
        )

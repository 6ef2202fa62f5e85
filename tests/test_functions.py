import math
import re
from collections import Counter

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from modelyard.functions import draws, parsing, strings, temporal, tokens, vectors
from modelyard.functions.columns import constant_array
from modelyard.plans.frames import small_table


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to a list of inputs and collects the results."""

    def evaluate(function, inputs, data_type="string"):
        df = small_table(spark, [(value,) for value in inputs], f"value {data_type}")
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return evaluate


def test_integer_parsing_is_strict(apply):
    texts = ["-007", "2147483647", "2147483648", "+1", " 1", "1\n", "1.0", "", None]
    assert (
        apply(lambda text: parsing.whole_number(text, "int"), texts)
        == [-7, 2147483647] + [None] * 7
    )


def test_decimal_parsing_rejects_malformed_and_non_finite_values(apply):
    texts = ["+1.", "-.5", "8.7E-05", "1e999", "NaN", "1d", "0x1p3", ".", "1 "]
    assert apply(parsing.decimal_number, texts) == [1.0, -0.5, 8.7e-05] + [None] * 6


def test_trailing_year(apply):
    dates = ["01-Jan-1995", "1990", "01-Jan-1900", "1994-03-07", "995", "", None]
    assert apply(strings.trailing_year, dates) == [1995, 1990] + [None] * 5


def test_clean_title_truncates_at_first_parenthesized_word(apply):
    titles = [
        "Up (1995)",
        "Up (a b) (1995)",
        "X (V) (1990)",
        " none ",
        "\U0001f3ac\t(1)",
        "(1)",
        None,
    ]
    assert apply(strings.clean_title, titles) == [
        "Up",
        "Up (a b)",
        "X",
        " none ",
        "\U0001f3ac",
        "",
        None,
    ]


def test_time_of_day_buckets(apply):
    expected = (
        ["night"] * 7
        + ["morning"] * 5
        + ["lunch"] * 2
        + ["afternoon"] * 4
        + ["evening"] * 5
        + ["night", None]
    )
    assert apply(temporal.time_of_day, [*range(24), None], "int") == expected


def test_hour_of_day_ignores_session_time_zone(spark, apply):
    winter_ts, summer_ts = 852076800, 867715200
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert apply(temporal.hour_of_day, [winter_ts, -1, None], "bigint") == [
            0,
            23,
            None,
        ]
        assert apply(
            lambda ts: temporal.hour_of_day(ts, "Europe/Paris"),
            [winter_ts, summer_ts],
            "bigint",
        ) == [1, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_md5_uniform_matches_known_value(apply):
    assert apply(lambda key: draws.md5_uniform(123, key), [42], "bigint") == [
        3534862273 / 2**32
    ]


@pytest.mark.parametrize("mean", [0.0, 0.3, 4.0])
def test_poisson_samples_match_expected_distribution(spark, mean):
    n = 100_000
    observed = dict(
        spark.range(n)
        .groupBy(draws.poisson_inverse_cdf(draws.fast_uniform(1, "id"), mean))
        .count()
        .collect()
    )
    for count in range(10):
        expected = n * math.exp(-mean) * mean**count / math.factorial(count)
        assert abs(observed.get(count, 0) - expected) <= 5 * math.sqrt(expected) + 1


def test_unit_vector_handles_zero_and_extreme_values(apply):
    actual = apply(
        vectors.unit_vector,
        [[3.0, -4.0], [0.0, 0.0], [3e200, 4e200], [3e-200, 4e-200]],
        "array<double>",
    )
    assert actual == [
        pytest.approx(expected)
        for expected in ([0.6, -0.8], [0, 0], [0.6, 0.8], [0.6, 0.8])
    ]


def test_cosine_is_null_for_a_zero_vector(apply):
    actual = apply(
        lambda v: vectors.cosine(v, constant_array([1, 1])),
        [[2.0, 2.0], [0.0, 0.0]],
        "array<double>",
    )
    assert actual == [pytest.approx(1), None]


def test_max_diff_ignoring_sign(apply):
    inputs = [[1.0, 2.0, 3.0], [3.0, 2.0, 1.0], [-1.0, 2.0, -3.0], [1.0, 2.0]]
    diffs = apply(
        lambda v: vectors.max_diff_ignoring_sign(v, constant_array([1, 2, 3])),
        inputs,
        "array<double>",
    )
    assert diffs == [0, 2, 0, math.inf]


def test_sparse_vector(apply):
    actual = apply(
        lambda indices: vectors.sparse_vector(
            5, indices, indices.cast("array<double>")
        ),
        [[1, 4], []],
        "array<int>",
    )
    assert actual == [SparseVector(5, {1: 1.0, 4: 4.0}), SparseVector(5, {})]


TEXTS = [
    ".a b.",
    "",
    "...",
    "Cat cat DOG the x 4u a_b __ cafés \u212aelvin ab1 1ab",
    " a  b\tc  ",
]


def test_words_match_regex_reference(apply):
    expected = [
        [word.lower() for word in re.findall(r"\w+", text, re.ASCII)] for text in TEXTS
    ]
    assert apply(tokens.words, [*TEXTS, None]) == [*expected, []]
    assert [
        dict(row)
        for row in apply(
            lambda text: tokens.term_frequencies(tokens.words(text)), TEXTS
        )
    ] == [Counter(words) for words in expected]


def test_content_words(apply):
    assert apply(tokens.content_words, TEXTS)[3] == [
        "cat",
        "cat",
        "dog",
        "a_b",
        "__",
        "caf",
        "elvin",
    ]


def test_space_split_drops_only_trailing_empty_tokens(apply):
    assert apply(tokens.space_pieces, [" A  b\tc  ", "  ", "", None]) == [
        ["", "A", "", "b\tc"],
        [],
        [],
        [],
    ]

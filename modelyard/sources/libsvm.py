"""Parse labelled sparse vectors in LIBSVM text format, such as ``1 3:40 17:255``.

Spark's built-in LIBSVM source fails on the first malformed line; this parser quarantines such lines instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import is_finite
from modelyard.functions.parsing import DECIMAL_PATTERN, matches
from modelyard.functions.vectors import all_finite
from modelyard.plans.frames import with_columns_evaluated_once

LINE_REGEX = rf"{DECIMAL_PATTERN}(?: ++[0-9]++:{DECIMAL_PATTERN})*+"


def parse_examples(lines: DataFrame) -> DataFrame:
    """Parse ``(example_id, line)`` into ``(example_id, label, indices, entries, bad_line)``.

    Blank lines and comments are skipped. Indices become 0-based. A valid line has finite values and strictly
    increasing indices of at least 1. Malformed lines are kept only as raw text in ``bad_line``.
    """
    text = F.trim("line")
    parsed_df = with_columns_evaluated_once(
        lines.filter((text != "") & ~text.startswith("#")),
        well_formed=matches(text, LINE_REGEX),
        label=F.substring_index(text, " ", 1).try_cast("double"),
        positions=F.regexp_extract_all(text, F.lit(" ([0-9]++):"), 1).try_cast(
            "array<int>"
        ),
        entries=F.regexp_extract_all(text, F.lit(":([^ ]++)"), 1).try_cast(
            "array<double>"
        ),
    )
    # An index that overflows int becomes null, which sorts before the leading 0 and so also fails this check.
    padded_indices = F.array_prepend("positions", 0)
    is_increasing = padded_indices == F.sort_array(F.array_distinct(padded_indices))
    checks = (
        F.col("well_formed")
        & is_finite(F.col("label"))
        & all_finite(F.col("entries"))
        & is_increasing
    )
    is_valid = F.col("valid")
    return with_columns_evaluated_once(
        parsed_df, valid=F.coalesce(checks, F.lit(False))
    ).select(
        "example_id",
        F.when(is_valid, F.col("label")).alias("label"),
        F.when(is_valid, F.transform("positions", lambda position: position - 1)).alias(
            "indices"
        ),
        F.when(is_valid, F.col("entries")).alias("entries"),
        F.when(~is_valid, F.col("line")).alias("bad_line"),
    )


def vector_width(examples: DataFrame) -> DataFrame:
    """Return one row with ``n_features``, the smallest vector size that fits every example."""
    return examples.agg(
        F.coalesce(F.max(F.array_max("indices")) + 1, F.lit(0)).alias("n_features")
    )

"""Descriptive statistics. Most are computed from value counts, so only one row per distinct value is shuffled."""

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from modelyard.functions.columns import floor_divide
from modelyard.plans.frames import with_totals
from modelyard.plans.ordering import running_totals
from modelyard.plans.shared import materialize

MAX_VALUES_IN_ONE_TASK = 100_000


def value_counts(df: DataFrame, column: Column | str) -> DataFrame:
    """Return the row count for each distinct non-null value as ``(value, n)``."""
    values = df.select(column).toDF("value")
    return (
        values.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count("*").alias("n"))
    )


def value_proportions(counts: DataFrame) -> DataFrame:
    """Add each value's relative frequency to the value counts, returning ``(value, n, share)``."""
    return counts.withColumn("share", F.col("n") / counts.agg(F.sum("n")).scalar())


class SummaryStats(NamedTuple):
    """Summary statistics for a numeric column, with population ``stddev`` and a midpoint-interpolated ``median``."""

    n_values: int
    n_missing: int
    minimum: float | None
    maximum: float | None
    mean: float | None
    stddev: float | None
    median: float | None


def describe(
    df: DataFrame, column: str, max_values_per_task: int = MAX_VALUES_IN_ONE_TASK
) -> SummaryStats:
    """Compute exact summary statistics with a single scan of the input.

    Spark's exact percentile collects all distinct values in one task, so it is used for the median only at low
    cardinality. Otherwise the median is computed from distributed cumulative counts.
    """
    all_counts = materialize(
        df.select(column).toDF("value").groupBy("value").agg(F.count("*").alias("n"))
    )
    is_not_null = F.col("value").isNotNull()
    value = F.col("value").cast("double")
    n = F.col("n")
    n_distinct, n_values, n_missing, minimum, maximum, total = all_counts.agg(
        F.count("value"),
        F.zeroifnull(F.sum(F.when(is_not_null, n))),
        F.zeroifnull(F.sum(F.when(~is_not_null, n))),
        F.min("value"),
        F.max("value"),
        F.sum(value * n),
    ).first()
    if not n_values:
        return SummaryStats(0, n_missing, None, None, None, None, None)

    counts = all_counts.filter(is_not_null)
    median = F.percentile("value", 0.5, n)
    if n_distinct > max_values_per_task:
        counts = running_totals(counts, [], ["value"], ["n"])
        contains_median = F.lit(n_values).between(
            2 * (F.col("n_so_far") - n), 2 * F.col("n_so_far")
        )
        median = F.avg(F.when(contains_median, value))
    mean = total / n_values
    stddev = F.sqrt(F.sum((value - mean) ** 2 * n) / n_values)
    return SummaryStats(
        n_values, n_missing, minimum, maximum, mean, *counts.agg(stddev, median).first()
    )


def impute_median(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add ``output_col``, a copy of ``column`` with nulls imputed by the median, plus ``mean`` and ``median``."""
    stats = describe(df, column)
    mean, median = (F.lit(stat).cast("double") for stat in (stats.mean, stats.median))
    return df.withColumns(
        {
            "mean": mean,
            "median": median,
            output_col: F.coalesce(F.col(column).cast("double"), median),
        }
    )


def histogram(counts: DataFrame, n_bins: int) -> DataFrame:
    """Build equal-width bins ``(bin, lower_edge, upper_edge, n, density)`` from value counts, including empty bins.

    The bins span the value range, or a unit interval around a single value, and the last includes its upper edge.
    Integers are binned with integer arithmetic, so rounding never assigns an edge value to the previous bin.
    """
    bounds = counts.agg(
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        F.sum("n").alias("n_values"),
    )
    minimum, maximum = F.col("least"), F.col("most")
    if isinstance(counts.schema["value"].dataType, IntegralType):
        decimal_min = minimum.cast("decimal(20, 0)")
        raw_idx = floor_divide(
            (F.col("value") - decimal_min) * n_bins, maximum - decimal_min
        )
    else:
        raw_idx = F.floor((F.col("value") - minimum) / (maximum - minimum) * n_bins)
    bin_idx = (
        F.when(minimum == maximum, n_bins // 2)
        .otherwise(F.least(raw_idx, F.lit(n_bins - 1)))
        .cast("int")
    )

    binned_counts = with_totals(counts, bounds).select(
        *bounds.columns, bin_idx.alias("bin"), "n"
    )
    all_bins = bounds.filter(minimum.isNotNull()).select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"),
        F.lit(0).alias("n"),
    )
    padding = F.when(minimum == maximum, 0.5).otherwise(0.0)
    start = minimum - padding
    bin_width = (maximum + padding - start) / n_bins
    return (
        binned_counts.unionByName(all_bins)
        .groupBy(*bounds.columns, "bin")
        .agg(F.sum("n").alias("n"))
        .select(
            "bin",
            (start + F.col("bin") * bin_width).alias("lower_edge"),
            (start + (F.col("bin") + 1) * bin_width).alias("upper_edge"),
            "n",
            (F.col("n") / F.col("n_values") / bin_width).alias("density"),
        )
    )


def vector_summary(df: DataFrame, vector_col: str) -> DataFrame:
    """Return the row count, mean, min, max, sample variance and non-zero count for each feature of an array column."""
    metrics = ("mean", "min", "max", "variance", "numNonZeros")
    # Group by vector length so that an empty DataFrame yields no rows; an ungrouped summary would fail.
    summary = df.groupBy(F.size(vector_col)).agg(
        Summarizer.metrics("count", *metrics)
        .summary(array_to_vector(F.col(vector_col)))
        .alias("summary")
    )
    feature_stats = F.arrays_zip(
        *[vector_to_array(F.col("summary")[metric]).alias(metric) for metric in metrics]
    )
    return summary.select(
        "summary.count", F.posexplode(feature_stats).alias("feature_idx", "at")
    ).select(
        "feature_idx",
        F.col("count").alias("n_rows"),
        F.col("at.mean").alias("mean_value"),
        F.col("at.min").alias("min_value"),
        F.col("at.max").alias("max_value"),
        F.when(F.col("at.min") == F.col("at.max"), 0.0)
        .otherwise(F.col("at.variance"))
        .alias("variance"),
        F.col("at.numNonZeros").cast("bigint").alias("n_nonzero"),
    )


def mean_vector(vector_col: str) -> Column:
    """Return an aggregate expression for the element-wise mean of an array column."""
    return vector_to_array(Summarizer.mean(array_to_vector(F.col(vector_col))))

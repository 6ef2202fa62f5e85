"""Viewer demographics: occupation and age profiling, and feature encoding for models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.encoding import OneHot
from modelyard.operators.statistics import histogram, value_counts
from modelyard.plans.frames import with_totals
from modelyard.plans.ordering import row_index
from modelyard.sources.sinks import write_tables
from modelyard.sources.tables import TablePaths, bad_input_lines, read_table


def viewer_profile(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return the viewer count and dictionary index for each occupation, with table-wide distinct counts."""
    viewers = read_table(spark, tables, "viewers")
    counts = viewers.groupBy("occupation").agg(F.count("*").alias("n_viewers"))
    occupations = row_index(counts, [F.asc_nulls_last("occupation")]).select(
        "occupation",
        F.when(F.col("occupation").isNotNull(), F.col("row_idx"))
        .cast("int")
        .alias("occupation_idx"),
        "n_viewers",
    )
    totals = viewers.agg(
        F.count("*").alias("total_viewers"),
        F.count_distinct("gender").alias("n_genders"),
        F.count_distinct("occupation").alias("n_occupations"),
        F.count_distinct("zip").alias("n_zips"),
    )
    return with_totals(occupations, totals)


def viewer_age_histogram(
    spark: SparkSession, tables: TablePaths, n_bins: int = 20
) -> DataFrame:
    """Compute a density histogram of all reported ages, including implausible values."""
    age_counts = value_counts(read_table(spark, tables, "viewers"), "age")
    return histogram(age_counts, n_bins).withColumnRenamed("n", "n_viewers")


def occupation_one_hot(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Encode each viewer's occupation as an index and a one-hot vector; a null occupation gives an all-zero vector."""
    viewers = read_table(spark, tables, "viewers")
    return _encode_occupations(viewers, OneHot.fit(viewers, ["occupation"]))


def run(spark: SparkSession, tables: TablePaths, output: str) -> None:
    """Write the viewer profile, age histogram, occupation dictionary and encoded occupations."""
    viewers = read_table(spark, tables, "viewers")
    encoder = OneHot.fit(viewers, ["occupation"])
    write_tables(
        output,
        profile=viewer_profile(spark, tables),
        age_histogram=viewer_age_histogram(spark, tables),
        occupation_dictionary=encoder.to_table(spark),
        occupation_vectors=_encode_occupations(viewers, encoder),
        **bad_input_lines(spark, tables),
    )


def _encode_occupations(viewers: DataFrame, encoder: OneHot) -> DataFrame:
    index = encoder.index("occupation")
    return viewers.select(
        "user_id", index.alias("occupation_idx"), encoder.vector().alias("one_hot")
    )

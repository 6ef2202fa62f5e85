"""Exploratory analysis of the ratings table. Duplicate rows and repeated viewer-movie pairs are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.temporal import hour_of_day, time_of_day
from modelyard.jobs.movies import with_titles
from modelyard.operators.statistics import (
    describe,
    histogram,
    value_counts,
    value_proportions,
)
from modelyard.plans.frames import small_table
from modelyard.plans.ordering import sorted_chunks, top_per_group
from modelyard.sources.sinks import write_tables
from modelyard.sources.tables import TablePaths, bad_input_lines, read_table

EXAMPLE_VIEWER = 789


def read_non_null_ratings(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Read the ratings table, excluding rows with a null rating."""
    return read_table(spark, tables, "ratings").filter(F.col("rating").isNotNull())


def rating_profile(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return one row of summary statistics for the ratings table.

    Includes counts, range, mean, exact median, standard deviation and ratings per viewer and per movie.
    """
    summary = small_table(
        spark,
        [describe(read_table(spark, tables, "ratings"), "rating")],
        "n_ratings bigint, n_skipped bigint, min_rating int, max_rating int, "
        "mean_rating double, stddev_rating double, median_rating double",
    )
    ratings = read_non_null_ratings(spark, tables)
    n_viewers, n_movies = (
        ratings.agg(F.count_distinct(key)).scalar() for key in ("user_id", "movie_id")
    )
    return summary.withColumns({"n_viewers": n_viewers, "n_movies": n_movies}).select(
        "n_ratings",
        "n_skipped",
        "n_viewers",
        "n_movies",
        "min_rating",
        "max_rating",
        "mean_rating",
        "median_rating",
        "stddev_rating",
        F.try_divide("n_ratings", "n_viewers").alias("ratings_per_viewer"),
        F.try_divide("n_ratings", "n_movies").alias("ratings_per_movie"),
    )


def rating_value_shares(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return the count and proportion of each rating value."""
    return value_proportions(
        value_counts(read_non_null_ratings(spark, tables), "rating")
    ).toDF("rating", "n_ratings", "share")


def viewer_activity_histogram(
    spark: SparkSession, tables: TablePaths, n_bins: int = 200
) -> DataFrame:
    """Compute a density histogram of the number of ratings per viewer."""
    rating_counts = read_non_null_ratings(spark, tables).groupBy("user_id").count()
    return histogram(value_counts(rating_counts, "count"), n_bins).withColumnRenamed(
        "n", "n_viewers"
    )


def rating_time_of_day(
    spark: SparkSession, tables: TablePaths, zone: str = "UTC"
) -> DataFrame:
    """Add the hour and a time-of-day label to each row of the ratings table."""
    ratings = read_table(spark, tables, "ratings").withColumn(
        "hour_of_day", hour_of_day(F.col("rated_at"), zone)
    )
    return ratings.withColumn("time_of_day", time_of_day(F.col("hour_of_day")))


def viewer_histories(
    spark: SparkSession, tables: TablePaths, chunk_size: int = 10_000
) -> DataFrame:
    """Return the sorted movie ids each viewer rated, chunked to bound row size even for shared accounts."""
    chunks = sorted_chunks(
        read_non_null_ratings(spark, tables), "user_id", "movie_id", chunk_size
    )
    return chunks.toDF("user_id", "chunk", "movie_ids", "n_ratings")


def viewer_rating_lookup(
    spark: SparkSession, tables: TablePaths, user_id: int = EXAMPLE_VIEWER
) -> DataFrame:
    """Return all rating rows for one viewer, with titles. The filter is pushed down to the Parquet scan."""
    viewer_ratings = read_table(spark, tables, "ratings").filter(
        F.col("user_id") == user_id
    )
    return with_titles(viewer_ratings, tables).select(
        "movie_id", "title", "rating", "rated_at"
    )


def viewer_top_rated(spark: SparkSession, tables: TablePaths, k: int = 10) -> DataFrame:
    """Return each viewer's ``k`` highest ratings with titles, breaking ties by ascending movie id."""
    top_ratings = top_per_group(
        read_non_null_ratings(spark, tables),
        ["user_id"],
        [F.desc("rating"), "movie_id"],
        k,
    )
    return with_titles(top_ratings, tables).select(
        "user_id", "rank", "movie_id", "rating", "title"
    )


def run(spark: SparkSession, tables: TablePaths, output: str) -> None:
    """Profile the ratings table, derive time features and write the results."""
    write_tables(
        output,
        profile=rating_profile(spark, tables),
        value_shares=rating_value_shares(spark, tables),
        activity_histogram=viewer_activity_histogram(spark, tables),
        time_features=rating_time_of_day(spark, tables),
        **bad_input_lines(spark, tables),
    )

"""Streaming aggregations over the rating log.

Each job upserts into ``<output>/table`` and checkpoints to ``<output>/progress``. When restarted with the
same ``output``, it resumes with the unprocessed files. There is no watermark, because ratings must be counted
no matter how late they arrive. The state holds one small row per key and is pre-aggregated before the shuffle.
With ``compact``, a run ends by taking a snapshot of the table, so later reads avoid scanning its full history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.temporal import day_start, hour_of_day, time_of_day
from modelyard.plans.shared import new_scratch_path
from modelyard.sources.tables import TablePaths
from modelyard.streaming.inbox import replay
from modelyard.streaming.sinks import KeyedTable, run_available_now


def update_viewer_totals(
    ratings: DataFrame, output: str, compact: bool = False
) -> DataFrame:
    """Update each viewer's rating count, min, max and mean from a stream, and return the table."""
    totals = (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    return _upsert(totals, ["user_id"], output, compact)


def update_period_counts(
    ratings: DataFrame, output: str, compact: bool = False
) -> DataFrame:
    """Update the rating count and mean per UTC day and time-of-day bucket from a stream, and return the table."""
    rated_at = F.col("rated_at")
    counts = (
        ratings.filter(F.col("rating").isNotNull() & rated_at.isNotNull())
        .groupBy(
            day_start(rated_at).alias("day_start"),
            time_of_day(hour_of_day(rated_at)).alias("time_of_day"),
        )
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )
    return _upsert(counts, ["day_start", "time_of_day"], output, compact)


def stream_viewer_rating_totals(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Replay the stored rating log as a stream and return the viewer totals."""
    return update_viewer_totals(
        replay(spark, tables, "ratings"), new_scratch_path(spark, "viewer_totals")
    )


def stream_time_of_day_counts(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Replay the stored rating log as a stream and return the period counts."""
    return update_period_counts(
        replay(spark, tables, "ratings"), new_scratch_path(spark, "period_counts")
    )


def _upsert(
    aggregated_df: DataFrame, keys: list[str], output: str, compact: bool
) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in aggregated_df.dtypes
    )
    sink = KeyedTable(f"{output}/table", schema, keys)
    run_available_now(
        aggregated_df.sparkSession, sink.writer(aggregated_df), f"{output}/progress"
    )
    if compact:
        sink.compact(aggregated_df.sparkSession)
    return sink.read(aggregated_df.sparkSession)

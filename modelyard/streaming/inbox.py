"""Read tables as streams of incoming Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession

from modelyard.plans.shared import new_scratch_path
from modelyard.sources.schemas import SCHEMAS
from modelyard.sources.sinks import write_and_reopen
from modelyard.sources.tables import TablePaths, raw_path, read_table, table_path


def read_inbox(
    spark: SparkSession, name: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that land in ``folder``, with the declared schema of the named table."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(folder)


def replay(
    spark: SparkSession, tables: TablePaths, name: str, n_batches: int = 3
) -> DataFrame:
    """Stream a stored table in about ``n_batches`` micro-batches, to backfill a streaming job from history.

    A table with enough Parquet files is streamed in place; any other is first repartitioned to a scratch folder.
    """
    df = read_table(spark, tables, name)
    folder = table_path(tables, name)
    if raw_path(tables, name) or len(df.inputFiles()) < n_batches:
        folder = new_scratch_path(spark, name)
        df = write_and_reopen(
            df.repartition(n_batches * max(df.rdd.getNumPartitions(), 1)), folder
        )
    return read_inbox(spark, name, folder, math.ceil(len(df.inputFiles()) / n_batches))

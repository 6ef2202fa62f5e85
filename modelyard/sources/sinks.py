"""Writers for result tables. They never overwrite: writing to an existing path raises an error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_tables(folder: str, **tables: DataFrame) -> None:
    """Write each DataFrame as Parquet to ``<folder>/<name>``."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")


def write_and_reopen(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_quarantine(parsed_df: DataFrame, path: str) -> DataFrame:
    """Write parsed lines in one pass, partitioned by outcome, and read all of them back.

    Rows with a ``bad_line`` go to ``<path>/outcome=rejected`` and the others to ``<path>/outcome=accepted``.
    """
    outcome = F.when(F.col("bad_line").isNull(), "accepted").otherwise("rejected")
    parsed_df.withColumn("outcome", outcome).write.parquet(path, partitionBy="outcome")
    return (
        parsed_df.sparkSession.read.schema(parsed_df.schema)
        .parquet(path)
        .drop("outcome")
    )

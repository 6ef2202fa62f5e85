"""Read and write matrices as folders of headerless CSV files, for exchange with plotting and numerical tools.

Each line starts with its row index, because part files are unordered. Doubles are written with enough precision
to round-trip exactly.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.vectors import is_complete
from modelyard.plans.frames import collect_bounded, small_table

ROW_SCHEMA = "id bigint, vector array<double>"
MAX_ARRAY_VALUES = 2**23


def write_matrix(df: DataFrame, path: str) -> None:
    """Write ``(id, vector)`` rows to a new folder."""
    df.select(F.concat_ws(",", "id", F.col("vector").cast("array<string>"))).write.text(
        path
    )


def read_matrix(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read ``(id, vector)`` rows, failing on any line that is not an index followed by ``width`` numbers."""
    value_cols = [f"entry_{position}" for position in range(width)]
    schema = ", ".join(["id bigint", *(f"{name} double" for name in value_cols)])
    csv_df = spark.read.csv(path, schema=schema, mode="FAILFAST")
    return csv_df.select(
        "id", F.array(*value_cols).cast("array<double>").alias("vector")
    )


def export_matrix(df: DataFrame, path: str, width: int) -> DataFrame:
    """Write a matrix, read it back to validate its shape, and return the reloaded DataFrame."""
    write_matrix(df, path)
    reloaded_df = read_matrix(df.sparkSession, path, width)
    n_written = df.count()
    n_read = reloaded_df.filter(is_complete(F.col("vector"), width)).count()
    if width and n_read != n_written:
        raise OSError(
            f"wrote {n_written} rows of {width} values to {path} but read {n_read} back"
        )
    return reloaded_df


def export_array(spark: SparkSession, matrix: np.ndarray, path: str) -> None:
    """Export a small NumPy matrix from the driver with :func:`export_matrix`."""
    export_matrix(
        small_table(spark, enumerate(matrix.tolist()), ROW_SCHEMA),
        path,
        matrix.shape[1],
    )


def read_array(spark: SparkSession, path: str) -> np.ndarray:
    """Collect a small matrix to the driver, inferring its width from the first line."""
    width = spark.read.text(path).first().value.count(",")
    rows = collect_bounded(
        read_matrix(spark, path, width),
        MAX_ARRAY_VALUES // max(width, 1),
        "matrix rows",
    )
    return np.array([row.vector for row in sorted(rows)])

"""Common DataFrame helpers: parallelism, global aggregates, and moving small data to and from the driver."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 8


def core_count(frame: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently, taken from its default parallelism."""
    return frame.sparkSession.sparkContext.defaultParallelism


def repartition_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan across all cores before expensive per-row work.

    A scan with more partitions than cores is returned unchanged, so only small inputs are shuffled. Without
    ``keys``, rows are partitioned by their position in the scan, which is deterministic across task retries.
    """
    if scan.isStreaming or scan.rdd.getNumPartitions() > core_count(scan):
        return scan
    return scan.repartition(
        core_count(scan), *(keys or [F.monotonically_increasing_id()])
    )


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter on it during predicate pushdown.
    It does not do this for generator output, so the columns are produced by a single-row generator.
    """
    other_cols = [name for name in frame.columns if name not in columns]
    return frame.select(
        *other_cols,
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )


def with_totals(frame: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row, using a scalar subquery instead of a join."""
    return frame.withColumn("_totals", totals.select(F.struct("*")).scalar()).select(
        *frame.columns, "_totals.*"
    )


def union_with_key(key_col: str, frames: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union the DataFrames by name, prepending a ``key_col`` column that holds each one's key."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(key).alias(key_col), "*") for key, df in frames.items()),
    )


def fill_missing_combinations(report: DataFrame, **param_grid: Iterable) -> DataFrame:
    """Return the report with a row per parameter combination. Missing ones get zero counts and null metrics."""
    keys = small_table(
        report.sparkSession,
        product(*param_grid.values()),
        report.select(*param_grid).schema.toDDL(),
    )
    count_cols = [
        name for name, data_type in report.dtypes if data_type in ("int", "bigint")
    ]
    return keys.join(report, list(param_grid), "left").fillna(0, count_cols)


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``max_rows`` rows."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"found more than {max_rows} {description}")
    return rows


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of model parameters or settings that Spark can read without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently, so that one can use idle cores while another waits on a stage."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

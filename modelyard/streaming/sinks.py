"""Idempotent streaming sinks that provide exactly-once output across failures and restarts."""

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from modelyard.plans.frames import small_table
from modelyard.plans.ordering import top_per_group
from modelyard.plans.shared import list_folder, path_exists, rename_path
from modelyard.session import overridden

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table that commits each batch exactly once, as a partition any Parquet reader can read.

    A batch is written to a hidden staging folder and then renamed, so the commit is atomic. Committed batches are
    skipped when retried after a failure. Like a streaming checkpoint, this requires a file system with atomic
    renames.
    """

    path: str
    schema: str

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one batch unless it is already committed."""
        spark = batch_df.sparkSession
        partition_path = f"{self.path}/batch={batch_id}"
        if not path_exists(spark, partition_path):
            staging_path = f"{self.path}/_attempt-{uuid.uuid4().hex}"
            batch_df.write.parquet(staging_path)
            rename_path(spark, staging_path, partition_path)

    def writer(
        self, stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        """Return a writer that applies ``transform`` to each micro-batch and appends the result."""
        return stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.append(transform(batch_df), batch_id)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        return (
            spark.read.schema(f"{self.schema}, batch bigint")
            .parquet(self.path)
            .drop("batch")
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table, upserted by key and partitioned by batch. Reads return the latest row per key.

    Each batch writes only its changed rows, and nothing is rewritten or deleted. When a batch is retried after a
    failure, only the keys missing from its partition are appended. :meth:`compact` keeps reads cheap.
    """

    path: str
    schema: str
    keys: Sequence[str]

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert one batch, which must contain at most one row per key."""
        spark = updates.sparkSession
        partition_path = f"{self.path}/batch={batch_id}"
        if path_exists(spark, partition_path):
            existing_df = spark.read.schema(self.schema).parquet(partition_path)
            updates = updates.join(
                existing_df,
                [updates[key].eqNullSafe(existing_df[key]) for key in self.keys],
                "left_anti",
            )
        updates.write.parquet(partition_path, mode="append")

    def writer(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataStreamWriter:
        """Return a writer that upserts each micro-batch of changed rows, applying ``transform`` first if given."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.upsert(transform(batch_df) if transform else batch_df, batch_id)

        return stream.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current row for each key, merging the latest snapshot with subsequent batches."""
        return self._as_of(spark, math.inf)

    def compact(self, spark: SparkSession) -> None:
        """Snapshot all batches except the latest, which may be incomplete. Safe to run while the stream is active.

        Readers no longer scan the compacted partitions, so these can be archived.
        """
        completed_ids = _list_batch_ids(spark, self.path)[:-1]
        if completed_ids:
            BatchLog(self._snapshots, self.schema).append(
                self._as_of(spark, completed_ids[-1]), completed_ids[-1]
            )

    @property
    def _snapshots(self) -> str:
        return f"{self.path}/_snapshots"

    def _as_of(self, spark: SparkSession, max_batch_id: float) -> DataFrame:
        snapshot_ids = [
            batch_id
            for batch_id in _list_batch_ids(spark, self._snapshots)
            if batch_id <= max_batch_id
        ][-1:]
        snapshot_id = max(snapshot_ids, default=-1)
        delta_ids = [
            batch_id
            for batch_id in _list_batch_ids(spark, self.path)
            if snapshot_id < batch_id <= max_batch_id
        ]
        schema = f"{self.schema}, batch bigint"
        versions = small_table(spark, [], schema)
        for folder, batch_ids in (
            (self._snapshots, snapshot_ids),
            (self.path, delta_ids),
        ):
            if batch_ids:
                partition_paths = [
                    f"{folder}/batch={batch_id}" for batch_id in batch_ids
                ]
                versions = versions.union(
                    spark.read.schema(schema)
                    .option("basePath", folder)
                    .parquet(*partition_paths)
                )
        return top_per_group(versions, self.keys, [F.desc("batch")], 1, "_age").drop(
            "batch", "_age"
        )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Process all available data, resuming from ``checkpoint_path``, then stop.

    Adaptive query execution cannot coalesce streaming state partitions, so the query uses one shuffle partition
    per core unless the session sets the number explicitly.
    """
    n_partitions = spark.conf.get(PARTITIONS_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with overridden(spark, {PARTITIONS_SETTING: n_partitions}):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def _list_batch_ids(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name.removeprefix("batch="))
        for name in list_folder(spark, folder)
        if name.startswith("batch=")
    )

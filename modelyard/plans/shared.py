"""Intermediate results, written to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlparse

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.session import overridden

FOLDER_SETTING = "spark.checkpoint.dir"
STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset, in which case it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlparse(configured_dir).path.strip("./") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="modelyard-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and a path within it, so that a task can open it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``OSError`` if the target exists or the rename fails."""
    src, dst = (spark._jvm.org.apache.hadoop.fs.Path(path) for path in (source, target))
    if path_exists(spark, target) or not src.getFileSystem(
        spark._jsc.hadoopConfiguration()
    ).rename(src, dst):
        raise OSError(f"cannot rename {source} to {target}")


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame and truncate its lineage, so that all downstream reads see the same rows."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write compressed Parquet so that downstream reads benefit from column pruning.

    Upstream shuffle files are no longer needed after the write, so they are cleaned up immediately. The write
    uses small Arrow batches, because idle Python workers retain the memory allocated for their largest batch.
    """
    return _write_and_read(frame, new_scratch_path(frame.sparkSession, prefix))


class Scratch:
    """A scratch directory for temporary tables. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._tables: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def store(self, frame: DataFrame, compression: str | None = None) -> DataFrame:
        """Like :func:`store`, but the table is deleted by :meth:`release`."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        self._tables.append(path)
        return _write_and_read(frame, path, compression)

    def scan(self, schema: StructType) -> DataFrame:
        """Read all tables stored so far, which must share ``schema``. One scan is cheaper to plan than a union."""
        return self._spark.read.schema(schema).parquet(*self._tables)

    def drain(self, schema: StructType, n_batches: int) -> Iterator[DataFrame]:
        """Like :meth:`scan`, but yield up to ``n_batches`` batches, deleting each when the next is requested."""
        paths, self._tables = self._tables, []
        for batch_paths in filter(
            None, (paths[offset::n_batches] for offset in range(n_batches))
        ):
            yield self._spark.read.schema(schema).parquet(*batch_paths)
            for path in batch_paths:
                self._remove(path)

    def release(self) -> None:
        """Delete all tables written by this instance. They must not be read afterwards."""
        self._tables = []
        self._remove(self._folder)

    def _remove(self, path: str) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_and_read(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    spark = frame.sparkSession
    with overridden(spark, STORE_SETTINGS):
        frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)

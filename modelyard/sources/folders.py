"""Read folders recursively, with one row per file.

Spark's built-in listing skips empty files and names that begin with ``_`` or ``.``, and collects the rest on the
driver. Here executor tasks list and open the files, on any file system that PyArrow supports. Only Hadoop's
``.crc`` checksum files are skipped.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.plans.arrays import split_by_size
from modelyard.plans.frames import small_table
from modelyard.plans.shared import resolve_file_system, materialize

ENTRY_SCHEMA = "path string, length bigint, is_folder boolean"
# Subfolders down to this depth are repartitioned across tasks before each is listed recursively.
DISTRIBUTED_LISTING_DEPTH = 2
MAX_BATCH_BYTES = 2**24
BYTES_PER_TASK = 2**27
OPEN_COST_BYTES = 2**14


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List ``(path, length)`` for the files under a folder or glob, without opening them."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob)
    if not matches:
        raise FileNotFoundError(f"nothing matches {pattern}")
    roots = [
        (match.getPath().toString(), match.getLen(), match.isDirectory())
        for match in matches
    ]
    entries = small_table(spark, roots, ENTRY_SCHEMA)
    for depth in range(DISTRIBUTED_LISTING_DEPTH + 1):
        repartitioned_df = entries.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries = repartitioned_df.mapInArrow(
            partial(_expand_folders, recursive=depth == DISTRIBUTED_LISTING_DEPTH),
            ENTRY_SCHEMA,
        )
    is_checksum = F.col("path").rlike(r"/\.[^/]+\.crc$")
    return materialize(
        entries.filter(~F.col("is_folder") & ~is_checksum).drop("is_folder")
    )


def read_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the files under a folder or glob as ``(path, length, content)`` rows."""
    files = list_files(spark, pattern)
    n_bytes = files.agg(F.sum(F.col("length") + OPEN_COST_BYTES)).first()[0] or 0
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // BYTES_PER_TASK) + 1
    return files.repartition(n_tasks, "path").mapInArrow(
        _read_file_batches, "path string, length bigint, content binary"
    )


def read_text_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read whole files as ``(path, text)`` rows. Invalid UTF-8 bytes become replacement characters."""
    return read_files(spark, pattern).select(
        "path", F.make_valid_utf8(F.col("content").cast("string")).alias("text")
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row with the folder's entries, passing file rows through."""
    for batch in batches:
        yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False))
        for folder in batch["path"].filter(batch["is_folder"]).to_pylist():
            fs, fs_path = resolve_file_system(folder)
            entries = fs.get_file_info(FileSelector(fs_path, recursive=recursive))
            paths = [folder + entry.path.removeprefix(fs_path) for entry in entries]
            is_folder = [entry.type == FileType.Directory for entry in entries]
            yield pa.record_batch(
                [paths, [entry.size for entry in entries], is_folder],
                schema=batch.schema,
            )


def _read_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in split_by_size(batch["length"].to_numpy(), MAX_BATCH_BYTES):
            files = batch.slice(start, end - start)
            yield files.append_column(
                "content",
                pa.array(map(_read_bytes, files["path"].to_pylist()), pa.binary()),
            )


def _read_bytes(path: str) -> bytes:
    fs, fs_path = resolve_file_system(path)
    with fs.open_input_file(fs_path) as file:
        return file.readall()

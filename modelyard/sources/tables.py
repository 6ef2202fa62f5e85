"""Resolve and read a job's input tables.

Jobs take ``tables``, which is either a folder containing ``<name>.parquet`` for each table, or a mapping from
table names to paths. A mapped path that does not end in ``.parquet`` is read as raw files, if the
table has a raw format.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.plans.ordering import row_index
from modelyard.sources import delimited
from modelyard.sources.folders import read_files, read_text_files
from modelyard.sources.schemas import RENTAL_CODES, RENTAL_MEASURES, SCHEMAS

TablePaths = str | Mapping[str, str]

LAYOUTS = {
    "viewers": delimited.VIEWER_LINES,
    "movies": delimited.MOVIE_LINES,
    "genres": delimited.GENRE_LINES,
    "ratings": delimited.RATING_LINES,
    "page_records": delimited.PAGE_LINES,
    "hourly_rentals": delimited.RENTAL_LINES,
}


def table_path(tables: TablePaths, name: str) -> str:
    """Return the path of the named table."""
    if not isinstance(tables, Mapping):
        return f"{tables}/{name}.parquet"
    if name not in tables:
        raise ValueError(f"this job needs a path for the table {name!r}")
    return tables[name]


def has_explicit_path(tables: TablePaths, name: str) -> bool:
    """Return whether the table has an explicit path, which is how optional inputs are passed."""
    return isinstance(tables, Mapping) and name in tables


def raw_path(tables: TablePaths, name: str) -> str | None:
    """Return the table's explicit path if it points to raw files, otherwise ``None``."""
    return (
        tables[name]
        if has_explicit_path(tables, name)
        and not tables[name].rstrip("/").endswith(".parquet")
        else None
    )


def read_table(spark: SparkSession, tables: TablePaths, name: str) -> DataFrame:
    """Read the named table with its declared schema, dropping malformed raw lines (see :func:`bad_input_lines`)."""
    if path := raw_path(tables, name):
        if name in LAYOUTS:
            return table_rows(_parse_files(spark, path, name), name)
        if name == "sparse_examples":
            return _read_numbered_lines(spark, path)
        if name == "face_files":
            return read_files(spark, path).select("path", "content")
        if name == "posts":
            return read_text_files(spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables, name))


def table_rows(parsed_df: DataFrame, name: str) -> DataFrame:
    """Return the valid parsed rows in the named table's declared schema."""
    valid_df = delimited.accepted_rows(parsed_df)
    return _expand_rental_fields(valid_df) if name == "hourly_rentals" else valid_df


def bad_input_lines(spark: SparkSession, tables: TablePaths) -> dict[str, DataFrame]:
    """Return the rejected lines of every table supplied as delimited files, keyed by ``<name>_bad_lines``."""
    return {
        f"{name}_bad_lines": delimited.rejected_lines(_parse_files(spark, path, name))
        for name in LAYOUTS
        if (path := raw_path(tables, name))
    }


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(example_id, line)`` rows, numbered from 1 across files in path order, regardless of input splits."""
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    indexed_df = row_index(
        spark.read.text(path).select(sort_key.alias("place"), "value"), ["place"]
    )
    return indexed_df.select(F.col("row_idx") + 1, "value").toDF("example_id", "line")


def _parse_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    return delimited.parse_lines(delimited.read_lines(spark, path), LAYOUTS[name])


def _expand_rental_fields(df: DataFrame) -> DataFrame:
    code_cols = [
        F.col("codes")[position].alias(name)
        for position, name in enumerate(RENTAL_CODES)
    ]
    measure_cols = [
        F.col("measures")[position].alias(name)
        for position, name in enumerate(RENTAL_MEASURES)
    ]
    return df.select(
        *df.drop("codes", "measures", "cnt").columns, *code_cols, *measure_cols, "cnt"
    )

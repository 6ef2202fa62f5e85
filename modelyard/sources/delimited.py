"""Parse headerless delimited files against a declared layout.

Spark's CSV reader trims and unquotes fields, does not support a variable field count and reports malformed lines
only for the columns that a query reads. Lines are therefore read as text and split with column expressions.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.parsing import (
    decimal_number,
    empty_to_null,
    unquote,
    whole_number,
)
from modelyard.plans.frames import with_columns_evaluated_once

PARSERS = {
    "text": empty_to_null,
    "int": lambda text: whole_number(text, "int"),
    "bigint": whole_number,
    "quoted bigint": lambda text: whole_number(unquote(text)),
    "double": decimal_number,
    "flag": lambda text: F.when(text == "1", 1).when(text == "0", 0),
}


@dataclass(frozen=True)
class Field:
    """A column read from one 0-based position, or an array column read from a slice of positions.

    Negative positions count from the end of the line. An empty value becomes null, or is invalid if ``required``.
    """

    name: str
    position: int | slice
    kind: str
    required: bool = False

    def text(self, parts: Column) -> Column:
        """Extract this field's raw text from a split line."""
        if isinstance(self.position, int):
            return F.get(
                parts,
                self.position if self.position >= 0 else F.size(parts) + self.position,
            )
        start = self.position.start
        stop = self.position.stop or 0
        length = (
            F.lit(stop - start)
            if stop > 0
            else F.greatest(F.size(parts) + stop - start, F.lit(0))
        )
        return F.slice(parts, start + 1, length)

    def parse(self, text: Column) -> Column:
        """Parse raw text into the field's type, returning null for unparseable values."""
        parser = PARSERS[self.kind]
        return (
            parser(text)
            if isinstance(self.position, int)
            else F.transform(text, lambda element: parser(element))
        )

    def accepts(self, text: Column, value: Column) -> Column:
        """Check that every null in ``value`` comes from an empty string in an optional field."""
        if isinstance(self.position, int):
            return (
                value.isNotNull() if self.required else value.isNotNull() | (text == "")
            )
        return F.size(F.array_compact(value)) == F.size(
            text if self.required else F.array_remove(text, "")
        )


@dataclass(frozen=True)
class Layout:
    """A delimited record layout. Lines need at least ``n_fields`` fields, or exactly that many if ``exact``."""

    delimiter: str
    n_fields: int
    fields: tuple[Field, ...]
    exact: bool = False


RATING_LINES = Layout(
    delimiter="\t",
    n_fields=4,
    fields=(
        Field("user_id", 0, "bigint", required=True),
        Field("movie_id", 1, "bigint", required=True),
        Field("rating", 2, "int"),
        Field("rated_at", 3, "bigint"),
    ),
)
VIEWER_LINES = Layout(
    delimiter="|",
    n_fields=5,
    fields=(
        Field("user_id", 0, "bigint", required=True),
        Field("age", 1, "int"),
        Field("gender", 2, "text"),
        Field("occupation", 3, "text"),
        Field("zip", 4, "text"),
    ),
)
MOVIE_LINES = Layout(
    delimiter="|",
    n_fields=5,
    fields=(
        Field("movie_id", 0, "bigint", required=True),
        Field("title", 1, "text"),
        Field("release_date", 2, "text"),
        Field("genre_flags", slice(5, None), "flag", required=True),
    ),
)
GENRE_LINES = Layout(
    delimiter="|",
    n_fields=2,
    fields=(
        Field("genre", 0, "text", required=True),
        Field("genre_idx", 1, "bigint", required=True),
    ),
)
PAGE_LINES = Layout(
    delimiter="\t",
    n_fields=5,
    fields=(
        Field("page_id", 1, "quoted bigint", required=True),
        Field("category", 3, "text"),
        Field("features", slice(4, -1), "text"),
        Field("label", -1, "text"),
    ),
)
RENTAL_LINES = Layout(
    delimiter=",",
    n_fields=17,
    fields=(
        Field("record_id", 0, "bigint", required=True),
        Field("codes", slice(2, 10), "int"),
        Field("measures", slice(10, 14), "double"),
        Field("cnt", 16, "int"),
    ),
    exact=True,
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as ``(file_name, line)`` rows."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def parse_lines(
    lines: DataFrame, layout: Layout, source_col: str = "file_name"
) -> DataFrame:
    """Parse each non-empty line into a row with ``source_col``, the layout's fields and ``bad_line``.

    Valid lines have a null ``bad_line``. Rejected lines have null fields and their raw text in ``bad_line``.
    """
    split_df = lines.filter(F.col("line") != "").select(
        source_col, "line", F.split("line", re.escape(layout.delimiter)).alias("parts")
    )
    parts = F.col("parts")
    parsed_df = with_columns_evaluated_once(
        split_df,
        **{field.name: field.parse(field.text(parts)) for field in layout.fields},
    )

    field_count_check = (
        F.size(parts) == layout.n_fields
        if layout.exact
        else F.size(parts) >= layout.n_fields
    )
    field_checks = [
        field.accepts(field.text(parts), F.col(field.name)) for field in layout.fields
    ]
    return parsed_df.withColumn(
        "accepted", reduce(and_, field_checks, field_count_check)
    ).select(
        source_col,
        *[
            F.when(F.col("accepted"), F.col(field.name)).alias(field.name)
            for field in layout.fields
        ],
        F.when(~F.col("accepted"), F.col("line")).alias("bad_line"),
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed columns of the lines that passed validation."""
    return parsed_df.filter(F.col("bad_line").isNull()).drop("file_name", "bad_line")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``(file_name, bad_line)`` for the lines that failed validation."""
    return parsed_df.filter(F.col("bad_line").isNotNull()).select(
        "file_name", "bad_line"
    )

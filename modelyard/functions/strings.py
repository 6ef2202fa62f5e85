"""Extract fields from titles, dates and file paths."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.parsing import matches

# Sentinel value that catalogues use for an unknown year.
UNKNOWN_YEAR = "1900"
# A single word in parentheses, usually the year at the end of a title.
PARENTHESIZED_WORD_PATTERN = r"\(\w+\)"


def trailing_year(date: Column) -> Column:
    """Parse the last four characters as a year; return null if they are not four digits or are :data:`UNKNOWN_YEAR`."""
    year = F.substring(date, -4, 4)
    return F.when(
        matches(year, "[0-9]{4}") & (year != UNKNOWN_YEAR), year.try_cast("int")
    )


def clean_title(title: Column) -> Column:
    """Return the trimmed text before the first parenthesized word, or the unchanged title if there is none."""
    parts = F.split(title, PARENTHESIZED_WORD_PATTERN, 2)
    return F.when(
        F.size(parts) == 2, F.btrim(parts[0], F.lit(string.whitespace))
    ).otherwise(title)


def path_segment(path: Column, from_end: int) -> Column:
    """Return the nth segment from the end (1 = file name, 2 = its directory); empty if the path is too short."""
    return F.split_part(path, F.lit("/"), F.lit(-from_end))


def local_path(path: Column) -> Column:
    """Strip a leading ``file:`` scheme from the path."""
    return F.regexp_replace(path, r"\Afile:", "")

"""Tokenisers that split text into string arrays, and predicates for filtering a vocabulary."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.columns import map_runs

# English words that are too common to distinguish topics.
STOP_WORDS = (
    "a an and are as at be but by for from have if in is it my not of on or that the they this to was with"
).split()
MIN_TERM_LENGTH = 2


def space_pieces(text: Column) -> Column:
    """Split on single spaces without normalising the tokens, dropping trailing empty strings."""
    trimmed = F.rtrim(text)
    return F.when(trimmed != "", F.split(trimmed, " ")).otherwise(F.array())


def words(text: Column) -> Column:
    """Extract each run of ASCII letters, digits and underscores as a lowercase token."""
    return _extract_lowercase_matches(text, r"\w+")


def content_words(text: Column) -> Column:
    """Return :func:`words` minus stop words, single characters and tokens with digits, keeping order and duplicates."""
    candidates = _extract_lowercase_matches(
        text, rf"(?<!\w)[A-Za-z_]{{{MIN_TERM_LENGTH},}}+(?![0-9])"
    )
    return F.filter(candidates, lambda term: ~is_stop_word(term))


def term_frequencies(tokens: Column) -> Column:
    """Return one ``(term, tf)`` struct per distinct token. Counting within the row avoids shuffling all tokens."""

    def count_term(terms: Column, start: Column, end: Column) -> Column:
        return F.struct(
            terms[start].alias("term"), (end - start).cast("bigint").alias("tf")
        )

    return map_runs(F.sort_array(tokens), lambda term: term, count_term)


def has_digit(term: Column) -> Column:
    """Return whether the term contains an ASCII digit."""
    return term.rlike("[0-9]")


def is_stop_word(term: Column) -> Column:
    """Return whether the term is in :data:`STOP_WORDS`. Expects lowercase input."""
    return term.isin(STOP_WORDS)


def is_short(term: Column) -> Column:
    """Return whether the term is shorter than :data:`MIN_TERM_LENGTH` and therefore uninformative."""
    return F.length(term) < MIN_TERM_LENGTH


def _extract_lowercase_matches(text: Column, pattern: str) -> Column:
    # Match first, because lowercasing maps some non-ASCII letters, such as the Kelvin sign, to ASCII.
    matches = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
    return F.transform(matches, lambda term: F.lower(term))

"""Term statistics and TF-IDF.

Document DataFrames have a unique ``path`` and a ``text`` column. Sparse vectors use long format, with one row per
document and term. Fitted corpus statistics also stay in DataFrames, since vocabulary size is unbounded.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import let
from modelyard.functions.tokens import content_words, term_frequencies
from modelyard.plans.joins import lookup
from modelyard.plans.shared import materialize


def term_counts(documents: DataFrame, tokens: Column) -> DataFrame:
    """Return ``(term, n_occurrences)`` over the whole corpus."""
    return (
        documents.select(F.explode(tokens).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_occurrences"))
    )


def is_rare(n_occurrences: Column) -> Column:
    """Return whether a term occurred exactly once in training. Out-of-vocabulary terms are not rare."""
    return n_occurrences.eqNullSafe(1)


def find_rare_terms(documents: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of the content words that occur exactly once in the corpus."""
    counts = term_counts(documents, content_words(F.col("text")))
    return materialize(counts.filter(is_rare(F.col("n_occurrences"))).select("term"))


def clean_tokens(documents: DataFrame, rare_terms: DataFrame) -> DataFrame:
    """Return each document's non-rare content words as ``(path, tokens)``, preserving order and duplicates.

    Only the few rare-term positions are aggregated per document; the tokens between them are extracted by slicing.
    """
    words = content_words(F.col("text"))
    occurrences = documents.select(
        "path", F.posexplode(words).alias("position", "term")
    )
    rare = lookup(occurrences, rare_terms, "term", "left_semi")
    rare_positions = rare.groupBy("path").agg(
        F.sort_array(F.collect_list(F.col("position") + 1)).alias("gaps")
    )

    def drop_rare_tokens(tokens: Column) -> Column:
        positions = F.coalesce("gaps", F.array())
        lefts = F.array_prepend(positions, 0)
        rights = F.array_append(positions, F.size(tokens) + 1)
        return F.flatten(
            F.zip_with(
                lefts,
                rights,
                lambda left, right: F.slice(tokens, left + 1, right - left - 1),
            )
        )

    return documents.join(rare_positions, "path", "left").select(
        "path", let(words, drop_rare_tokens).alias("tokens")
    )


def inverse_document_frequency(doc_freq: Column, n_documents: int) -> Column:
    """Compute ``ln((N + 1) / (doc_freq + 1))``, treating a null ``doc_freq`` (an out-of-vocabulary term) as 0."""
    return F.ln(F.lit(n_documents + 1) / (F.coalesce(doc_freq, F.lit(0)) + 1))


@dataclass(frozen=True)
class Vocabulary:
    """Term statistics ``(term, n_occurrences, df)`` for the content words of ``n_documents`` training documents."""

    terms: DataFrame
    n_documents: int

    @classmethod
    def fit(cls, documents: DataFrame) -> "Vocabulary":
        """Compute each term's occurrence count and document frequency in one pass."""
        frequencies = documents.select(
            F.inline(term_frequencies(content_words(F.col("text"))))
        )
        terms = frequencies.groupBy("term").agg(
            F.sum("tf").alias("n_occurrences"), F.count("*").alias("df")
        )
        return cls(materialize(terms), documents.count())

    def tfidf(self, documents: DataFrame) -> DataFrame:
        """Return one row per document and distinct non-rare term, replacing ``text`` with ``term, tf, df, tfidf``."""
        frequencies = documents.select(
            "*", F.inline(term_frequencies(content_words(F.col("text"))))
        ).drop("text")
        non_rare_terms = lookup(frequencies, self.terms, "term").filter(
            ~is_rare(F.col("n_occurrences"))
        )
        return non_rare_terms.select(
            *frequencies.columns,
            F.coalesce("df", F.lit(0)).alias("df"),
            (
                F.col("tf") * inverse_document_frequency(F.col("df"), self.n_documents)
            ).alias("tfidf"),
        )

    def weigh_terms(self, words: DataFrame) -> DataFrame:
        """Add ``df`` and the IDF ``weight`` for each row's ``term``. Rare terms are treated as out-of-vocabulary."""
        matched_terms = lookup(
            self.terms, words.select("term").distinct(), "term", "left_semi"
        )
        non_rare_terms = materialize(
            matched_terms.filter(~is_rare(F.col("n_occurrences")))
        )
        return lookup(words, non_rare_terms, "term").select(
            *words.columns,
            F.coalesce("df", F.lit(0)).alias("df"),
            inverse_document_frequency(F.col("df"), self.n_documents).alias("weight"),
        )

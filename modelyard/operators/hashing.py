"""TF-IDF over a fixed number of hash buckets. Frequencies of colliding terms are summed."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import map_runs
from modelyard.functions.tokens import content_words, term_frequencies
from modelyard.functions.vectors import sparse_vector
from modelyard.operators.vocabulary import inverse_document_frequency, is_rare
from modelyard.plans.frames import core_count, small_table
from modelyard.plans.joins import Dimension, lookup, lookup_all, measured_bytes
from modelyard.plans.shared import materialize
from modelyard.sources.sinks import write_tables

N_BUCKETS = 2**18
# Exploding to one row per term, each with its path, makes the data tens of times larger than the input text.
TEXT_BYTES_PER_TASK = 2**22


def hash_bucket(term: Column, n_buckets: int) -> Column:
    """Return the term's index in a hashed feature vector."""
    return F.pmod(F.hash(term), F.lit(n_buckets)).alias("bucket")


def bucket_statistics(
    documents: DataFrame, group_cols: Sequence[str], n_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rare terms and partial sums ``(group_cols..., bucket, df, tf)`` over the other content words.

    Rare terms are known only after the whole corpus has been read, but one scan is still enough. Each document is
    reduced to one bag of words per hash bucket. Identical bags are pre-aggregated before the shuffle, and rare
    terms are filtered out of the aggregated bags afterwards.
    """

    def build_bag(hashed_terms: Column, start: Column, end: Column) -> Column:
        return F.concat_ws(" ", F.slice(hashed_terms, start + 1, end - start)["term"])

    words = content_words(F.col("text"))
    hashed_terms = F.transform(
        words, lambda term: F.struct(hash_bucket(term, n_buckets), term.alias("term"))
    )
    bags = map_runs(
        F.sort_array(hashed_terms), lambda entry: entry["bucket"], build_bag
    )
    bag_terms = materialize(
        documents.select(*group_cols, F.explode(bags).alias("bag"))
        .groupBy(*group_cols, "bag")
        .agg(F.count("*").alias("df"))
        .select("*", F.inline(term_frequencies(F.split("bag", " "))))
        .withColumn("tf", F.col("tf") * F.col("df"))
    )
    term_totals = bag_terms.groupBy("term").agg(F.sum("tf").alias("tf"))
    rare_terms = materialize(term_totals.filter(is_rare(F.col("tf"))).select("term"))
    frequent_terms = lookup(bag_terms, rare_terms, "term", "left_anti")
    by_bag = frequent_terms.groupBy(
        *group_cols, hash_bucket(F.col("term"), n_buckets), "bag", "df"
    )
    return rare_terms, by_bag.agg(F.sum("tf").alias("tf")).drop("bag")


@dataclass(frozen=True)
class HashedTfIdf:
    """A fitted TF-IDF model: rare terms, and ``(bucket, df, idf)`` for each bucket seen in the training documents."""

    rare_terms: DataFrame
    buckets: DataFrame
    n_documents: int
    n_buckets: int

    @classmethod
    def fit(cls, documents: DataFrame, n_buckets: int = N_BUCKETS) -> "HashedTfIdf":
        """Fit the model with a single scan of the document text."""
        rare_terms, bucket_stats = bucket_statistics(documents, [], n_buckets)
        n_documents = documents.count()
        doc_freq = F.sum("df")
        buckets = bucket_stats.groupBy("bucket").agg(
            doc_freq.alias("df"),
            inverse_document_frequency(doc_freq, n_documents).alias("idf"),
        )
        return cls(rare_terms, materialize(buckets), n_documents, n_buckets)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "HashedTfIdf":
        """Load a model written by :meth:`save`."""
        rare_terms = spark.read.parquet(f"{folder}/rare_terms")
        buckets = spark.read.parquet(f"{folder}/buckets")
        return cls(rare_terms, buckets, *spark.read.parquet(f"{folder}/sizes").first())

    def save(self, folder: str) -> None:
        """Write the model as Parquet tables."""
        spark = self.buckets.sparkSession
        sizes = small_table(
            spark,
            [(self.n_documents, self.n_buckets)],
            "n_documents bigint, n_buckets int",
        )
        write_tables(
            folder, rare_terms=self.rare_terms, buckets=self.buckets, sizes=sizes
        )

    def entries(self, documents: DataFrame) -> DataFrame:
        """Return ``(path, term, term_count, bucket, bucket_tf, bucket_tfidf)`` per document and non-rare term.

        Documents are repartitioned based on their measured size to limit the number of terms each task sorts.
        """
        texts = documents.select("path", "text")
        n_partitions = max(
            math.ceil(measured_bytes(texts) / TEXT_BYTES_PER_TASK), core_count(texts)
        )
        terms = texts.repartition(n_partitions, "path").select(
            "path", F.inline(term_frequencies(content_words(F.col("text"))))
        )
        joined_terms = lookup_all(
            terms.select("*", hash_bucket(F.col("term"), self.n_buckets)),
            Dimension(self.rare_terms, "term", "left_anti"),
            Dimension(self.buckets.select("bucket", "df"), "bucket"),
        )
        # Spark eliminates this shuffle unless a join has changed the partitioning.
        joined_terms = joined_terms.repartition(n_partitions, "path")
        return joined_terms.withColumn(
            "bucket_tf", F.sum("tf").over(Window.partitionBy("bucket", "path"))
        ).select(
            "path",
            "term",
            F.col("tf").alias("term_count"),
            "bucket",
            "bucket_tf",
            (
                F.col("bucket_tf")
                * inverse_document_frequency(F.col("df"), self.n_documents)
            ).alias("bucket_tfidf"),
        )

    def vectors(self, documents: DataFrame) -> DataFrame:
        """Return ``(path, features)`` with one sparse ``pyspark.ml`` vector per document, including empty ones."""
        entry = F.struct("bucket", "bucket_tfidf")
        entries_df = (
            self.entries(documents)
            .groupBy("path")
            .agg(F.sort_array(F.collect_set(entry)).alias("entries"))
        )
        entries = F.coalesce("entries", F.array())
        features = sparse_vector(
            self.n_buckets, entries["bucket"], entries["bucket_tfidf"]
        )
        return (
            documents.select("path")
            .join(entries_df, "path", "left")
            .select("path", features.alias("features"))
        )

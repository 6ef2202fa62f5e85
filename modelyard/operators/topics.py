"""A multinomial naive Bayes topic classifier over hashed terms, fitted and applied with joins and aggregations.

With smoothing ``a``, a bucket's log likelihood given a topic is ``ln(a / total) + ln(1 + weighted_tf / a)``. The
first term is constant across buckets and the second is 0 where the topic's weighted term frequency is 0, so only
buckets seen in training are stored even though smoothing applies to all of them.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import constant_array
from modelyard.functions.tokens import content_words, term_frequencies, space_pieces
from modelyard.operators.hashing import N_BUCKETS, hash_bucket, bucket_statistics
from modelyard.operators.vocabulary import inverse_document_frequency
from modelyard.plans.frames import collect_bounded, small_table
from modelyard.plans.joins import Dimension, lookup_all
from modelyard.plans.shared import materialize
from modelyard.sources.sinks import write_tables

MAX_TOPICS = 2048
TOPIC_SCHEMA = "topic string, log_prior double, log_floor double"
SETTINGS_SCHEMA = "cleaned boolean, n_buckets int, unseen_weight double"


@dataclass(frozen=True)
class TopicModel:
    """A fitted naive Bayes topic classifier.

    ``topics`` holds :data:`TOPIC_SCHEMA` rows sorted by name. ``buckets`` is ``(bucket, weight, gains)``, where
    ``gains`` holds each topic's log likelihood increment for a single occurrence. A model without ``rare_terms``
    uses unweighted counts of space-delimited tokens from the raw text.
    """

    topics: list[Row]
    buckets: DataFrame
    rare_terms: DataFrame | None
    n_buckets: int
    unseen_weight: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        cleaned: bool = True,
        smoothing: float = 0.1,
        n_buckets: int = N_BUCKETS,
    ) -> "TopicModel":
        """Fit the model on ``(path, topic, text)`` rows, using TF-IDF of cleaned tokens or raw token counts."""
        doc_counts = dict(
            collect_bounded(documents.groupBy("topic").count(), MAX_TOPICS, "topics")
        )
        names = sorted(doc_counts)
        n_documents = sum(doc_counts.values())
        if cleaned:
            rare_terms, bucket_stats = bucket_statistics(
                documents, ["topic"], n_buckets
            )
            weight = inverse_document_frequency(F.sum("df"), n_documents)
            unseen_weight = math.log(n_documents + 1)
        else:
            tokens = documents.select(
                "topic", F.explode(space_pieces(F.col("text"))).alias("term")
            )
            bucket_stats = tokens.select(
                "topic", hash_bucket(F.col("term"), n_buckets), F.lit(1).alias("tf")
            )
            rare_terms = None
            weight = F.lit(1.0)
            unseen_weight = 1.0

        buckets = materialize(
            bucket_stats.withColumn(
                "topic_idx",
                F.array_position(constant_array(names, "string"), F.col("topic")) - 1,
            )
            .groupBy("bucket")
            .agg(
                weight.alias("weight"),
                _aggregate_per_topic(
                    "sum(if(topic_idx = {}, tf, 0))", len(names)
                ).alias("tfs"),
            )
            .select(
                "bucket",
                "weight",
                F.transform("tfs", lambda tf: F.col("weight") * tf).alias("masses"),
            )
            .withColumn(
                "gains",
                F.transform(
                    "masses",
                    lambda weighted_tf: F.col("weight")
                    * F.log1p(weighted_tf / smoothing),
                ),
            )
        )
        topic_totals = dict(
            buckets.select(F.posexplode("masses")).groupBy("pos").sum("col").collect()
        )
        topics = [
            Row(
                topic=name,
                log_prior=math.log(
                    (doc_counts[name] + smoothing)
                    / (n_documents + len(names) * smoothing)
                ),
                log_floor=math.log(
                    smoothing
                    / (topic_totals.get(topic_idx, 0.0) + n_buckets * smoothing)
                ),
            )
            for topic_idx, name in enumerate(names)
        ]
        return cls(topics, buckets.drop("masses"), rare_terms, n_buckets, unseen_weight)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TopicModel":
        """Load a model written by :meth:`save`."""
        settings = (
            spark.read.schema(SETTINGS_SCHEMA).parquet(f"{folder}/settings").first()
        )
        topics = collect_bounded(
            spark.read.schema(TOPIC_SCHEMA).parquet(f"{folder}/topics"),
            MAX_TOPICS,
            "topics",
        )
        rare_terms = (
            spark.read.parquet(f"{folder}/rare_terms") if settings.cleaned else None
        )
        buckets = spark.read.parquet(f"{folder}/buckets")
        return cls(
            sorted(topics),
            buckets,
            rare_terms,
            settings.n_buckets,
            settings.unseen_weight,
        )

    def save(self, folder: str) -> None:
        """Write the model as Parquet tables."""
        spark = self.buckets.sparkSession
        cleaned = self.rare_terms is not None
        write_tables(
            folder,
            settings=small_table(
                spark, [(cleaned, self.n_buckets, self.unseen_weight)], SETTINGS_SCHEMA
            ),
            topics=small_table(spark, self.topics, TOPIC_SCHEMA),
            buckets=self.buckets,
            **({"rare_terms": self.rare_terms} if cleaned else {}),
        )

    def label(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``predicted_topic``, the most likely topic. Ties go to the first topic by name."""
        terms = self._weighed_terms(documents)
        passthrough_cols = documents.drop("text").columns
        doc_totals = terms.groupBy(*passthrough_cols).agg(
            _aggregate_per_topic(
                "sum(tf * coalesce(get(gains, {}), 0))", len(self.topics)
            ).alias("gains"),
            F.sum(F.col("tf") * F.coalesce("weight", F.lit(self.unseen_weight))).alias(
                "mass"
            ),
        )

        def build_sort_key(topic: Column, gain: Column) -> Column:
            return F.struct(
                -(topic.log_prior + topic.log_floor * F.col("mass") + gain),
                topic.topic.alias("topic"),
            )

        topics = constant_array(
            [topic.asDict() for topic in self.topics], f"struct<{TOPIC_SCHEMA}>"
        )
        predicted_topic = F.array_min(F.zip_with(topics, "gains", build_sort_key))[
            "topic"
        ]
        return doc_totals.select(
            *passthrough_cols, predicted_topic.alias("predicted_topic")
        )

    @cached_property
    def _tables(self) -> list[Dimension]:
        """Term lookup tables. Cached so that a streaming query measures their size once, not per micro-batch."""
        rare_dims = (
            []
            if self.rare_terms is None
            else [Dimension(self.rare_terms.withColumn("_rare", F.lit(True)), "term")]
        )
        return [*rare_dims, Dimension(self.buckets, "bucket")]

    def _weighed_terms(self, documents: DataFrame) -> DataFrame:
        """Explode ``text`` into per-term ``tf, weight, gains``. Documents with no valid terms keep a row with tf 0."""
        tokenizer = space_pieces if self.rare_terms is None else content_words
        terms = documents.select(
            "*", F.inline_outer(term_frequencies(tokenizer(F.col("text"))))
        ).drop("text")
        joined_terms = lookup_all(
            terms.select("*", hash_bucket(F.col("term"), self.n_buckets)), *self._tables
        )
        is_valid_term = F.col("term").isNotNull()
        if self.rare_terms is not None:
            is_valid_term &= F.col("_rare").isNull()
        return joined_terms.withColumn(
            "tf", F.when(is_valid_term, F.col("tf")).otherwise(0)
        ).drop("term", "_rare")


def _aggregate_per_topic(sql_template: str, n_topics: int) -> Column:
    """Build an array of SQL aggregates by formatting ``sql_template`` with each topic index."""
    return F.expr(
        f"array({', '.join(sql_template.format(idx) for idx in range(n_topics))})"
    ).cast("array<double>")

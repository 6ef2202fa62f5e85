"""Skip-gram word embeddings trained with Spark's Word2Vec.

All frequent terms are included. Word2Vec holds the full model on the driver and in every task, so a model larger
than ``spark.modelyard.wordModelBytes`` raises an error. Increase that setting along with driver and executor memory.
"""

import math

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.draws import fast_uniform
from modelyard.operators.vocabulary import term_counts
from modelyard.plans.frames import core_count
from modelyard.plans.shared import materialize

MODEL_BYTES_SETTING = "spark.modelyard.wordModelBytes"
DEFAULT_MODEL_BYTES = 2**30
# Each term stores two float32 values per dimension: one in its word vector and one in its context vector.
BYTES_PER_VALUE = 8
# Tasks train independently and their vectors are averaged, which only works if each task has enough tokens.
MIN_TOKENS_PER_TASK = 50_000


def learn_word_vectors(
    documents: DataFrame,
    tokens: Column,
    vector_size: int = 100,
    window: int = 5,
    min_count: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Train for one epoch and return ``(term, n_occurrences, vector)`` for terms seen at least ``min_count`` times.

    Documents are randomly shuffled first so that a task's input is not ordered by topic.
    """
    shuffled = documents.repartition(
        core_count(documents), "path"
    ).sortWithinPartitions(fast_uniform(seed, "path"))
    sentences = materialize(shuffled.select(tokens.alias("tokens")))
    vocab = materialize(
        term_counts(sentences, F.col("tokens")).filter(
            F.col("n_occurrences") >= min_count
        )
    )
    n_terms, n_tokens = vocab.agg(F.count("*"), F.sum("n_occurrences")).first()
    if not n_terms:
        return vocab.withColumn("vector", F.array().cast("array<double>"))
    n_bytes = n_terms * vector_size * BYTES_PER_VALUE
    if n_bytes > int(
        documents.sparkSession.conf.get(MODEL_BYTES_SETTING, str(DEFAULT_MODEL_BYTES))
    ):
        raise ValueError(
            f"a model of {n_terms} terms needs {n_bytes} bytes, more than {MODEL_BYTES_SETTING} allows"
        )

    word2vec = Word2Vec(
        inputCol="tokens",
        vectorSize=vector_size,
        windowSize=window,
        minCount=min_count,
        maxIter=1,
        numPartitions=min(
            math.ceil(n_tokens / MIN_TOKENS_PER_TASK), core_count(documents)
        ),
        seed=seed,
    )
    vectors = word2vec.fit(sentences).getVectors()
    return vocab.join(
        vectors.select("word", vector_to_array(F.col("vector"))).toDF("term", "vector"),
        "term",
    )

"""Models trained on the training posts: a topic classifier and word vectors."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.tokens import content_words
from modelyard.jobs.posts import read_posts
from modelyard.operators.metrics import classification_report
from modelyard.operators.neighbours import matches_for_few
from modelyard.operators.topics import TopicModel
from modelyard.operators.word_vectors import learn_word_vectors
from modelyard.plans.frames import run_concurrently, small_table, union_with_key
from modelyard.plans.shared import materialize
from modelyard.sources.sinks import write_and_reopen, write_tables
from modelyard.sources.tables import TablePaths, has_explicit_path, read_table

EXAMPLE_WORDS = ("hockey", "legislation")
N_SYNONYMS = 20


def topic_classifier(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Fit naive Bayes on hashed TF-IDF features and return the true and predicted topic of each test post."""
    model = TopicModel.fit(read_posts(spark, tables, "train"))
    return model.label(read_posts(spark, tables, "test").drop("post_set"))


def text_cleaning_comparison(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compare the classifier with text cleaning and IDF (``clean``) and without them (``raw``).

    Reports per-topic F1, accuracy and weighted F1 on the test set.
    """
    train = read_posts(spark, tables, "train")
    test = read_posts(spark, tables, "test")

    def fit_and_evaluate(cleaned: bool) -> DataFrame:
        model = TopicModel.fit(train, cleaned)
        return _build_classification_report(model, model.label(test))

    clean_report, raw_report = run_concurrently(
        spark,
        partial(fit_and_evaluate, cleaned=True),
        partial(fit_and_evaluate, cleaned=False),
    )
    return union_with_key("variant", {"clean": clean_report, "raw": raw_report})


def word_vectors(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Train skip-gram vectors for content words that occur at least five times in the training set."""
    return learn_word_vectors(
        read_posts(spark, tables, "train"), content_words(F.col("text"))
    )


def word_synonyms(
    spark: SparkSession,
    tables: TablePaths,
    words: Sequence[str] = EXAMPLE_WORDS,
    k: int = N_SYNONYMS,
) -> DataFrame:
    """Return the ``k`` nearest terms by cosine similarity for each query word that has a vector.

    Training is skipped if ``tables`` provides a path to saved ``word_vectors``.
    """
    if has_explicit_path(tables, "word_vectors"):
        return find_nearest_terms(read_table(spark, tables, "word_vectors"), words, k)
    return find_nearest_terms(materialize(word_vectors(spark, tables)), words, k)


def find_nearest_terms(
    vectors: DataFrame, words: Sequence[str], k: int = N_SYNONYMS
) -> DataFrame:
    """Return each word's nearest neighbours in a stored vector table as ``(word, rank, term, cosine)``."""
    term_vectors = vectors.select(F.col("term").alias("id"), "vector")
    return matches_for_few(term_vectors, words, term_vectors, k, by_cosine=True).toDF(
        "word", "rank", "term", "cosine"
    )


def run(spark: SparkSession, tables: TablePaths, output: str) -> None:
    """Fit and save the topic model, then write test predictions, test metrics, word vectors and synonyms."""
    model = TopicModel.fit(read_posts(spark, tables, "train"))
    model.save(f"{output}/topic_model")
    labels = write_and_reopen(
        model.label(read_posts(spark, tables, "test")), f"{output}/test_labels"
    )
    vectors = write_and_reopen(word_vectors(spark, tables), f"{output}/word_vectors")
    write_tables(
        output,
        test_report=_build_classification_report(model, labels),
        synonyms=find_nearest_terms(vectors, EXAMPLE_WORDS),
    )


def _build_classification_report(model: TopicModel, labels: DataFrame) -> DataFrame:
    known_topics = small_table(
        labels.sparkSession, [(row.topic,) for row in model.topics], "topic string"
    )
    return classification_report(labels, "topic", "predicted_topic", known_topics)

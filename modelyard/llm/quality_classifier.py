"""Score document quality with an additive model over text statistics."""

import math
import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.draws import fast_uniform
from modelyard.llm.additive_model import AdditiveModel, fit_additive_model
from modelyard.llm.quality_rules import SYMBOLS
from modelyard.llm.rows import text_or_empty
from modelyard.llm.stop_words import STOP_WORDS
from modelyard.plans.arrow import to_lists
from modelyard.plans.frames import small_table

MAX_TRAINING_ROWS = 50_000
BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "symbol_share": SYMBOLS.encode(),
    "pause_share": b".,;:",
    "exclamation_share": b"!?",
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "mean_word_bytes",
    "stop_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)
BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
STOP_WORD_BYTES = frozenset(word.encode() for word in STOP_WORDS)
SENTENCE_ENDS = (b".", b"?", b"!", b'"')
MODEL_SCHEMA = "features array<string>, edges array<double>, log_odds array<double>"


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column holding the :data:`FEATURES`, computed solely from each row's full ``text``."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_lists(
            np.array([text_features(text.as_py()) for text in texts]).reshape(
                -1, len(FEATURES)
            )
        )

    return docs.withColumn("features", extract_features(text_or_empty().cast("binary")))


def fit_quality_model(
    examples: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 42
) -> AdditiveModel:
    """Fit a model on ``(doc_id, features, label)`` rows, collecting a sample of at most ``max_rows`` to the driver.

    Sampling is based on a hash of each row, so the model does not depend on partitioning. Rows whose label is neither
    0 nor 1 are dropped, and duplicate rows count once. With no training rows, the model scores every text 0.5.
    """
    labeled = (
        examples.filter(F.col("label").isin(0, 1))
        .select("doc_id", "features", "label")
        .distinct()
    )
    fraction = (max_rows + 5 * math.sqrt(max_rows)) / max(labeled.count(), 1)
    candidates = labeled.withColumn(
        "draw", fast_uniform(seed, "doc_id", "features")
    ).filter(F.col("draw") < fraction)
    sample = candidates.orderBy("draw", "features", "label").limit(max_rows).toArrow()
    return fit_additive_model(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["label"].to_numpy().astype(float),
    )


def score_quality(
    features_df: DataFrame, model: AdditiveModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a binary ``predicted`` label to the output of :func:`with_features`.

    A score equal to the threshold predicts 1. Null texts are scored as empty, long texts are not truncated, and
    identical texts get the same score. No shuffle is needed, empty input produces no rows, and other columns are
    passed through, including nulls.
    """

    @F.arrow_udf("double")
    def predict_probability(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    scored = features_df.withColumn("score", predict_probability("features"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def save_quality_model(spark: SparkSession, model: AdditiveModel, path: str) -> None:
    """Write the model to Parquet, one row per lookup table. The intercept is stored with an empty feature list."""
    rows = [([], None, [model.intercept])]
    for term, table in model.tables.items():
        edges = model.edges[term[0]].tolist() if len(term) == 1 else None
        rows.append(
            ([FEATURES[feature] for feature in term], edges, table.ravel().tolist())
        )
    small_table(spark, rows, MODEL_SCHEMA).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> AdditiveModel:
    """Load a model written by :func:`save_quality_model`."""
    rows = {
        tuple(map(FEATURES.index, row.features)): row
        for row in spark.read.parquet(path).collect()
    }
    edges = [
        np.array(rows[(feature,)].edges if (feature,) in rows else [])
        for feature in range(len(FEATURES))
    ]
    model = AdditiveModel(edges, rows.pop(()).log_odds[0], {})
    model.tables.update(
        {
            term: np.reshape(rows[term].log_odds, model.shape(term))
            for term in sorted(rows)
        }
    )
    return model


def text_features(text: bytes) -> list[float]:
    """Compute the :data:`FEATURES` of one UTF-8 text. Ratios with a zero denominator are 0."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = text.lower().split()
    counts = Counter(words)
    n_words = max(len(words), 1)
    lines = [stripped for line in text.split(b"\n") if (stripped := line.strip())]
    n_lines = max(len(lines), 1)
    return [
        *(byte_freqs @ BYTE_CLASS_MATRIX).tolist(),
        float(nonzero_freqs @ np.log2(1 / nonzero_freqs)),
        math.log1p(len(words)),
        sum(map(len, words)) / n_words,
        sum(counts.get(word, 0) for word in STOP_WORD_BYTES) / n_words,
        len(counts) / n_words,
        max(counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(words) / n_lines,
        len(set(lines)) / n_lines,
        sum(line.endswith(SENTENCE_ENDS) for line in lines) / n_lines,
    ]


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))

"""Multinomial naive Bayes for short dense vectors or a single categorical feature, fitted in one aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import constant_array
from modelyard.functions.vectors import dot
from modelyard.plans.frames import (
    collect_bounded,
    small_table,
    with_columns_evaluated_once,
    with_totals,
)
from modelyard.plans.shared import materialize

MAX_PARAMETERS = 1_000_000


@dataclass(frozen=True)
class NaiveBayes:
    """Log priors and per-feature log likelihoods for each class seen in training, in ascending label order."""

    labels: Sequence[int]
    n_rows: np.ndarray
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Column, n_features: int, smoothing: float = 1.0
    ) -> "NaiveBayes":
        """Learn from non-negative features and a ``label``. Priors and likelihoods are both smoothed."""
        sums = (
            df.select("label", F.posexplode(features).alias("position", "amount"))
            .groupBy("label", "position")
            .agg(
                F.count("*").alias("n_rows"),
                F.sum("amount").alias("amount"),
                F.min("amount").alias("least"),
            )
        )
        rows = sorted(
            collect_bounded(sums, MAX_PARAMETERS, "pairs of class and feature")
        )
        if any(row.least < 0 for row in rows):
            raise ValueError("naive Bayes needs non-negative features")
        n_rows = np.array([row.n_rows for row in rows[::n_features]], dtype=np.int64)
        feature_sums = np.array([row.amount for row in rows]).reshape(-1, n_features)
        labels = [row.label for row in rows[::n_features]]
        return cls(
            labels,
            n_rows,
            _log_proportions(n_rows + smoothing),
            _log_proportions(feature_sums + smoothing),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "NaiveBayes":
        """Rebuild a model from the output of :meth:`to_table`."""
        rows = sorted(
            collect_bounded(table, MAX_PARAMETERS, "pairs of class and feature")
        )
        class_rows = [row for row in rows if row.feature_idx == 0]
        return cls(
            [row.label for row in class_rows],
            np.array([row.n_rows for row in class_rows]),
            np.array([row.log_prior for row in class_rows]),
            np.array(
                [
                    [row.log_likelihood for row in rows if row.label == class_row.label]
                    for class_row in class_rows
                ]
            ),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as ``(label, feature_idx, n_rows, log_prior, log_likelihood)`` rows."""
        rows = [
            (
                self.labels[class_idx],
                feature_idx,
                self.n_rows[class_idx],
                self.log_priors[class_idx],
                likelihood,
            )
            for (class_idx, feature_idx), likelihood in np.ndenumerate(
                self.log_likelihoods
            )
        ]
        schema = "label int, feature_idx int, n_rows bigint, log_prior double, log_likelihood double"
        return small_table(spark, rows, schema)

    def classify(self, df: DataFrame, features: Column) -> DataFrame:
        """Add a ``prediction`` column with the most probable class, breaking ties by the lowest label."""
        classes = constant_array(
            [
                {"label": label, "prior": prior, "likelihoods": likelihoods.tolist()}
                for label, prior, likelihoods in zip(
                    self.labels, self.log_priors, self.log_likelihoods
                )
            ],
            "struct<label: int, prior: double, likelihoods: array<double>>",
        )
        neg_log_probs = F.transform(
            classes,
            lambda params: F.struct(
                -params.prior - dot(params.likelihoods, F.col("_features")),
                params.label.alias("label"),
            ),
        )
        scored = with_columns_evaluated_once(df, _features=features).withColumn(
            "prediction", F.array_min(neg_log_probs)["label"]
        )
        return scored.drop("_features")


def predict_category_bayes(
    df: DataFrame, category_col: str, smoothing_values: Sequence[float]
) -> DataFrame:
    """Fit and apply binary naive Bayes on a single one-hot categorical feature, once per smoothing value.

    All rows in a category get the same prediction, so the result is aggregated:
    ``(smoothing, category, prediction, label, n)``. Ties predict 0.
    """
    counts = materialize(
        df.groupBy(category_col).agg(
            *[
                F.count_if(F.col("label") == label).alias(f"n_{label}")
                for label in (0, 1)
            ]
        )
    )
    totals = counts.agg(
        F.count("*").alias("n_categories"),
        F.sum("n_0").alias("all_0"),
        F.sum("n_1").alias("all_1"),
    )
    smoothing = F.col("smoothing")

    def score_class(label: int) -> Column:
        n_label = F.col(f"all_{label}")
        n_in_category = F.col(f"n_{label}")
        joint = (
            (n_label + smoothing)
            * (n_in_category + smoothing)
            / (n_label + F.col("n_categories") * smoothing)
        )
        return F.when(n_label > 0, joint).otherwise(0.0)

    return (
        with_totals(counts, totals)
        .withColumn("smoothing", F.explode(constant_array(smoothing_values)))
        .select(
            "smoothing",
            category_col,
            (score_class(1) > score_class(0)).cast("int").alias("prediction"),
            F.posexplode(F.array("n_0", "n_1")).alias("label", "n"),
        )
    )


def _log_proportions(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=-1, keepdims=True))

"""Linear models trained by full-batch gradient descent with a learning rate of ``step / sqrt(t)``.

``pyspark.ml`` solves to convergence and has no step size, so it cannot show how a learning rate schedule behaves.
Here all models in a hyperparameter sweep are trained together, with one data pass per iteration for the whole grid.
Least squares needs only one pass in total, because its gradient can be derived from the data's second moments.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import constant_array
from modelyard.functions.vectors import dot
from modelyard.plans.arrow import to_lists, to_matrix
from modelyard.plans.frames import (
    collect_bounded,
    small_table,
    with_columns_evaluated_once,
)
from modelyard.plans.matrix import TallMatrix

MAX_WIDTH = 1_000_000
MAX_WIDTH_FOR_MOMENTS = 1024

# The derivative of each loss with respect to the margin, for 0/1 labels or a numeric target.
LOSS_SLOPES = {
    "logistic": lambda margin, label: 0.5 * np.tanh(0.5 * margin) + 0.5 - label,
    "hinge": lambda margin, label: np.where(
        (2 * label - 1) * margin < 1, 1 - 2 * label, 0.0
    ),
    "squared": lambda margin, label: margin - label,
}

GradientFn = Callable[[np.ndarray, Sequence[str]], np.ndarray]


@dataclass(frozen=True)
class DescentConfig:
    """Training hyperparameters for one model.

    Weights are initialized to 0. If enabled, the ``intercept`` is initialized to 1 and regularized like any weight.
    Features before ``first_feature`` are excluded. A positive ``tolerance`` stops training early once the norm of
    the update falls below ``tolerance * max(norm(weights), 1)``.
    """

    loss: str
    iterations: int = 10
    step: float = 1.0
    l2: float = 0.0
    l1: float = 0.0
    intercept: bool = False
    first_feature: int = 0
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        if self.loss not in LOSS_SLOPES:
            raise ValueError(
                f"the loss must be one of {sorted(LOSS_SLOPES)}, not {self.loss!r}"
            )

    def advance(
        self, weights: np.ndarray, gradient: np.ndarray, iteration: int
    ) -> np.ndarray:
        """Return the weights after one gradient descent step. The intercept is the last entry."""
        learning_rate = self.step / np.sqrt(iteration)
        new_weights = weights - learning_rate * (gradient + self.l2 * weights)
        new_weights -= np.clip(
            new_weights, -learning_rate * self.l1, learning_rate * self.l1
        )
        new_weights[: self.first_feature] = 0
        if not self.intercept:
            new_weights[-1] = 0
        return new_weights


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. The margin is the dot product of the features and weights, plus the intercept."""

    weights: np.ndarray
    intercept: float = 0.0

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        """Load a model from the output of :meth:`to_table`."""
        weights = dict(
            collect_bounded(table.select("feature_idx", "weight"), MAX_WIDTH, "weights")
        )
        intercept = weights.pop(None, 0.0)
        return cls(
            np.array([weights[feature_idx] for feature_idx in sorted(weights)]),
            intercept,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature_idx, weight)`` rows. A non-zero intercept is stored with a null index."""
        rows = list(enumerate(self.weights)) + (
            [(None, self.intercept)] if self.intercept else []
        )
        return small_table(spark, rows, "feature_idx int, weight double")

    def score(self, frame: DataFrame, features: Column) -> DataFrame:
        """Add a ``margin`` column, which is null when ``features`` is null."""
        return with_columns_evaluated_once(
            frame, margin=dot(features, constant_array(self.weights)) + self.intercept
        )


def fit_linear_models(
    frame: DataFrame,
    features: Column,
    label: Column,
    width: int,
    settings: Sequence[DescentConfig],
) -> list[LinearModel]:
    """Train one model per config in ``settings`` on the same data."""
    examples = TallMatrix.of(
        frame, F.concat(features, F.array(label.cast("double"))), width + 1
    )
    if width <= MAX_WIDTH_FOR_MOMENTS and all(
        config.loss == "squared" for config in settings
    ):
        return _run_gradient_descent(_gradients_from_moments(examples), width, settings)
    with examples.kept() as cached_examples:
        return _run_gradient_descent(
            _gradients_from_rows(cached_examples), width, settings
        )


def score_all(
    frame: DataFrame, features: Column, models: Sequence[LinearModel]
) -> DataFrame:
    """Score every row with every model, returning one row per pair with ``model_idx`` and ``margin`` added."""
    weights = np.array([model.weights for model in models])
    intercepts = np.array([model.intercept for model in models])

    @F.arrow_udf("array<double>")
    def compute_margins(batch: pa.Array) -> pa.Array:
        # Unlike a BLAS product, einsum's rounding is independent of row position, so identical rows tie exactly.
        return to_lists(np.einsum("ij,kj->ik", to_matrix(batch), weights) + intercepts)

    # A non-outer explode would make Catalyst add a size filter that evaluates the UDF a second time.
    return frame.withColumn("_margins", compute_margins(features)).select(
        *frame.columns, F.posexplode_outer("_margins").alias("model_idx", "margin")
    )


def predicted_class(margin: Column) -> Column:
    """Return 1 for a positive margin, otherwise 0."""
    return (margin > 0).cast("int")


def probability(margin: Column) -> Column:
    """Return the probability of class 1 under a logistic model."""
    return 1 / (1 + F.exp(-margin))


def _run_gradient_descent(
    gradient_fn: GradientFn, width: int, settings: Sequence[DescentConfig]
) -> list[LinearModel]:
    weights = np.zeros((len(settings), width + 1))
    weights[:, -1] = [config.intercept for config in settings]
    last_iteration = np.array([config.iterations for config in settings])
    iteration = 1
    while (active := np.flatnonzero(last_iteration >= iteration)).size:
        for model_idx, gradient in zip(
            active, gradient_fn(weights[active], [settings[idx].loss for idx in active])
        ):
            new_weights = settings[model_idx].advance(
                weights[model_idx], gradient, iteration
            )
            convergence_threshold = settings[model_idx].tolerance * max(
                np.linalg.norm(new_weights), 1
            )
            if (
                iteration > 1
                and np.linalg.norm(new_weights - weights[model_idx])
                < convergence_threshold
            ):
                last_iteration[model_idx] = iteration
            weights[model_idx] = new_weights
        iteration += 1
    return [LinearModel(row[:-1], float(row[-1])) for row in weights]


def _gradients_from_rows(examples: TallMatrix) -> GradientFn:
    def compute_gradients(weights: np.ndarray, losses: Sequence[str]) -> np.ndarray:
        def compute_partial_gradients(block: np.ndarray) -> tuple:
            features, labels = block[:, :-1], block[:, -1]
            margins = weights[:, :-1] @ features.T + weights[:, -1:]
            derivatives = np.array(
                [
                    LOSS_SLOPES[loss](margin, labels)
                    for loss, margin in zip(losses, margins)
                ]
            )
            return np.column_stack(
                [derivatives @ features, derivatives.sum(axis=1)]
            ), len(block)

        gradient_sums, n_rows = examples.sum(compute_partial_gradients)
        return gradient_sums / max(n_rows, 1)

    return compute_gradients


def _gradients_from_moments(examples: TallMatrix) -> GradientFn:
    def compute_partial_moments(block: np.ndarray) -> tuple:
        features = np.column_stack([block[:, :-1], np.ones(len(block))])
        return features.T @ features, block[:, -1] @ features, len(block)

    gram_matrix, label_products, n_rows = examples.sum(compute_partial_moments)
    return lambda weights, _: (weights @ gram_matrix - label_products) / max(n_rows, 1)

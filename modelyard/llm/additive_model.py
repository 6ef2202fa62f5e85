"""A generalised additive classifier with pairwise interactions, trained by cyclic boosting of shallow trees.

The model is a sum of lookup tables, one per feature and one per selected feature pair, as described by Lou, Caruana,
Gehrke and Hooker, "Accurate intelligible models with pairwise interactions" (2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Pairwise interaction tables merge this many adjacent bins of each feature.
PAIR_COARSENING_FACTOR = 4
TREE_DEPTH = 2
LEAF_L2_PENALTY = 2.0
VALIDATION_STRIDE = 8
EARLY_STOPPING_PATIENCE = 5
MIN_IMPROVEMENT = 1e-5

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Per-feature bin edges and a lookup table of log-odds contributions for each feature or feature pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a feature matrix."""
        return _sigmoid(self.log_odds(self.bins(features)))

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with shape ``(n_features, n_samples)``."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """Return each sample's log-odds: the intercept plus the contribution of every term."""
        total = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            total += table.take(self.cells(term, bins))
        return total

    def shape(self, term: Term) -> tuple[int, ...]:
        """Return the shape of a term's lookup table."""
        return tuple(
            len(self.edges[feature]) // _coarsening_factor(term) + 1 for feature in term
        )

    def cells(self, term: Term, bins: np.ndarray) -> np.ndarray:
        """Return each sample's index into a term's flattened lookup table."""
        return np.ravel_multi_index(
            bins[list(term)] // _coarsening_factor(term), self.shape(term)
        )


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    n_bins: int = 64,
    n_pairs: int = 8,
    max_cycles: int = 100,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit a main effect for each feature, then the ``n_pairs`` pairwise interactions that best explain the residuals.

    Every eighth row is held out for early stopping, so the input should be shuffled. With no training rows, the
    model predicts a probability of 0.5.
    """
    quantiles = np.linspace(0, 1, n_bins + 1)[1:-1]
    edges = [
        np.unique(np.quantile(values, quantiles)) if len(values) else np.empty(0)
        for values in features.T
    ]
    model = AdditiveModel(
        edges, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), {}
    )
    if len(labels):
        bins = model.bins(features)
        _boost_terms(
            model,
            [(feature,) for feature in range(len(edges))],
            bins,
            labels,
            max_cycles,
            learning_rate,
        )
        _boost_terms(
            model,
            _rank_feature_pairs(model, bins, labels)[:n_pairs],
            bins,
            labels,
            max_cycles,
            learning_rate,
        )
    return model


def _boost_terms(
    model: AdditiveModel,
    terms: list[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    max_cycles: int,
    learning_rate: float,
) -> None:
    """Add the terms' lookup tables to the model in place, boosting each with one shallow tree per cycle."""
    log_odds = model.log_odds(bins)
    cells = {term: model.cells(term, bins) for term in terms}
    model.tables.update({term: np.zeros(model.shape(term)) for term in terms})
    validation_mask = (
        np.arange(len(labels)) % VALIDATION_STRIDE == VALIDATION_STRIDE - 1
    )
    eval_mask = validation_mask if validation_mask.any() else ~validation_mask
    losses = []
    for _ in range(max_cycles):
        for term in terms:
            histograms = _gradient_histograms(
                cells[term],
                model.shape(term),
                _sigmoid(log_odds),
                labels,
                ~validation_mask,
            )
            update = learning_rate * _fit_tree(*histograms, TREE_DEPTH)
            model.tables[term] += update
            log_odds += update.take(cells[term])
        losses.append(
            np.mean(
                np.logaddexp(0, log_odds[eval_mask])
                - labels[eval_mask] * log_odds[eval_mask]
            )
        )
        if (
            len(losses) > EARLY_STOPPING_PATIENCE
            and losses[-1] > losses[-1 - EARLY_STOPPING_PATIENCE] - MIN_IMPROVEMENT
        ):
            return


def _rank_feature_pairs(
    model: AdditiveModel, bins: np.ndarray, labels: np.ndarray
) -> list[Term]:
    """Rank all feature pairs by the loss reduction of their best four-quadrant split, highest first."""
    probabilities = _sigmoid(model.log_odds(bins))

    def score_interaction(pair: Term) -> float:
        return _quadrant_gains(
            *_gradient_histograms(
                model.cells(pair, bins), model.shape(pair), probabilities, labels, 1.0
            )
        ).max()

    return sorted(
        combinations(range(len(model.edges)), 2), key=score_interaction, reverse=True
    )


def _gradient_histograms(
    cells: np.ndarray,
    shape: tuple[int, ...],
    probabilities: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | float,
) -> list[np.ndarray]:
    """Sum the residuals (negative gradients) and Hessians of the logistic loss for each table cell."""
    derivatives = (labels - probabilities, probabilities * (1 - probabilities))
    return [
        np.bincount(cells, values * weights, np.prod(shape)).reshape(shape)
        for values in derivatives
    ]


def _fit_tree(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a regression tree to the histograms and return each cell's leaf value in an array of the same shape."""
    if depth == 0 or residuals.size == 1:
        return np.full(
            residuals.shape, residuals.sum() / (hessians.sum() + LEAF_L2_PENALTY)
        )
    axis, split_idx = _find_best_split(residuals, hessians, depth)
    children = zip(
        np.split(residuals, [split_idx], axis), np.split(hessians, [split_idx], axis)
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children], axis)


def _find_best_split(
    residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[int, int]:
    if depth > 1 and residuals.ndim == 2 and len(residuals) > 1:
        # A single split has no gain on a pure interaction, so choose the first split jointly with a second.
        return (
            0,
            int(_quadrant_gains(residuals, hessians)[:-1].max(axis=1).argmax()) + 1,
        )
    candidates = []
    for axis, size in enumerate(residuals.shape):
        cum_residual, cum_hessian = (
            hist.swapaxes(0, axis).reshape(size, -1).sum(1).cumsum()
            for hist in (residuals, hessians)
        )
        gains = (
            _gain(cum_residual, cum_hessian)
            + _gain(cum_residual[-1] - cum_residual, cum_hessian[-1] - cum_hessian)
        )[:-1]
        if len(gains):
            candidates.append((gains.max(), axis, int(gains.argmax()) + 1))
    return max(candidates)[1:]


def _quadrant_gains(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    def sum_quadrants(hist: np.ndarray) -> list[np.ndarray]:
        top_left = hist.cumsum(0).cumsum(1)
        top, left = top_left[:, -1:], top_left[-1:]
        return [
            top_left,
            top - top_left,
            left - top_left,
            top_left[-1, -1] - top - left + top_left,
        ]

    return sum(map(_gain, sum_quadrants(residuals), sum_quadrants(hessians)))


def _gain(error: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return error**2 / (curvature + LEAF_L2_PENALTY)


def _coarsening_factor(term: Term) -> int:
    return PAIR_COARSENING_FACTOR if len(term) > 1 else 1


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2

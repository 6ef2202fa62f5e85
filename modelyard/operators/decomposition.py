"""PCA and SVD of a tall matrix with mean-centred columns.

There are two independent algorithms. :func:`principal_components` aggregates the full scatter matrix in one pass
and suits up to a few thousand columns. :func:`truncated_svd` never materializes that matrix: it makes a few passes
that each multiply the rows by a thin block of vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from modelyard.plans.arrow import map_matrix
from modelyard.plans.matrix import TallMatrix

MAX_SCATTER_WIDTH = 10_000
# Singular values at or below this fraction of the largest are treated as rounding error.
RANK_TOLERANCE = 1e-6
MIN_ROWS_PER_TASK = 1000
# Oversampling makes each pass slightly more expensive but greatly reduces the number of passes.
N_OVERSAMPLES = 30
RESIDUAL_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Components:
    """Column means, unit component vectors (as matrix columns) and their singular values, in descending order.

    The sign of each vector is chosen so that its largest-magnitude entry is positive.
    """

    mean: np.ndarray
    directions: np.ndarray
    singular_values: np.ndarray

    def leading(self, k: int) -> "Components":
        """Return the top ``k`` components."""
        return Components(self.mean, self.directions[:, :k], self.singular_values[:k])

    def same_directions(self, other: "Components", tolerance: float) -> bool:
        """Check whether the component vectors match within ``tolerance``, ignoring the sign of each."""
        if self.directions.shape != other.directions.shape:
            return False
        signs = np.sign((self.directions * other.directions).sum(axis=0))
        return np.allclose(
            self.directions, other.directions * signs, rtol=0, atol=tolerance
        )

    def project(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Replace ``input_col`` with its centred projection onto the components."""
        return map_matrix(
            df, input_col, lambda rows: (rows - self.mean) @ self.directions, output_col
        )

    def left_vectors(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Replace ``input_col`` with the corresponding row of the left singular vectors."""
        projection = self.directions / self.singular_values
        return map_matrix(
            df, input_col, lambda rows: (rows - self.mean) @ projection, output_col
        )


def column_means(matrix: TallMatrix) -> tuple[np.ndarray, int]:
    """Return the column means and the row count."""
    sums, n_rows = matrix.sum(lambda block: (block.sum(axis=0), len(block)))
    return sums / max(n_rows, 1), int(n_rows)


def principal_components(matrix: TallMatrix, k: int) -> Components:
    """Compute up to ``k`` principal components by eigendecomposition of the scatter matrix."""
    mean, scatter = _compute_scatter_matrix(matrix)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    return _build_components(mean, eigenvectors[:, ::-1][:, :k], eigenvalues[::-1][:k])


def singular_values(matrix: TallMatrix, k: int) -> np.ndarray:
    """Return up to ``k`` of the largest singular values without computing the singular vectors."""
    _, scatter = _compute_scatter_matrix(matrix)
    return _significant_singular_values(np.linalg.eigvalsh(scatter)[::-1][:k])


def truncated_svd(matrix: TallMatrix, k: int, seed: int = 42) -> Components:
    """Compute up to ``k`` leading right singular vectors by block Krylov iteration, to within rounding error."""
    mean, n_rows = column_means(matrix)
    matrix = matrix.in_at_most(math.ceil(n_rows / MIN_ROWS_PER_TASK))

    def multiply_by_scatter(vectors: np.ndarray) -> np.ndarray:
        def compute_partial_product(block: np.ndarray) -> list[np.ndarray]:
            centred = block - mean
            return [centred.T @ (centred @ vectors)]

        return matrix.sum(compute_partial_product)[0]

    basis = scatter_products = np.empty((matrix.width, 0))
    candidates = np.random.default_rng(seed).standard_normal(
        (matrix.width, k + N_OVERSAMPLES)
    )
    while (block := _orthonormalize_against(basis, candidates)).size:
        candidates = multiply_by_scatter(block)
        basis = np.hstack([basis, block])
        scatter_products = np.hstack([scatter_products, candidates])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ scatter_products)
        eigenvalues = eigenvalues[::-1][:k]
        eigenvectors = eigenvectors[:, ::-1][:, :k]
        residuals = np.linalg.norm(
            scatter_products @ eigenvectors - basis @ eigenvectors * eigenvalues, axis=0
        )
        if residuals.max() <= RESIDUAL_TOLERANCE * eigenvalues[0]:
            break
    return _build_components(mean, basis @ eigenvectors, eigenvalues)


def _compute_scatter_matrix(matrix: TallMatrix) -> tuple[np.ndarray, np.ndarray]:
    """Return the column means and the lower triangle of the scatter matrix (summed outer products of centred rows)."""
    width = matrix.width
    if width > MAX_SCATTER_WIDTH:
        raise ValueError(
            f"a scatter matrix of width {width} is too large; use truncated_svd"
        )
    mean, n_rows = column_means(matrix)

    def compute_partial_scatter(block: np.ndarray) -> list[np.ndarray]:
        centred = block - mean
        return [(centred.T @ centred)[np.tri(width, dtype=bool)]]

    scatter = np.zeros((width, width))
    (scatter[np.tri(width, dtype=bool)],) = matrix.in_at_most(
        math.ceil(n_rows / width)
    ).sum(compute_partial_scatter)
    return mean, scatter


def _orthonormalize_against(basis: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Orthonormalize ``candidates`` against an orthonormal ``basis``, dropping linearly dependent vectors."""
    vectors, sigma, _ = np.linalg.svd(
        candidates - basis @ (basis.T @ candidates), full_matrices=False
    )
    vectors = vectors[:, sigma > RESIDUAL_TOLERANCE * np.linalg.norm(candidates)]
    vectors = vectors[:, : len(basis) - basis.shape[1]]
    return np.linalg.qr(vectors - basis @ (basis.T @ vectors))[0]


def _significant_singular_values(eigenvalues: np.ndarray) -> np.ndarray:
    sigma = np.sqrt(np.maximum(eigenvalues, 0))
    return sigma[sigma > RANK_TOLERANCE * sigma[0]]


def _build_components(
    mean: np.ndarray, eigenvectors: np.ndarray, eigenvalues: np.ndarray
) -> Components:
    sigma = _significant_singular_values(eigenvalues)
    eigenvectors = eigenvectors[:, : len(sigma)]
    magnitudes = np.abs(eigenvectors)
    max_abs_idx = np.isclose(
        magnitudes, magnitudes.max(axis=0), rtol=1e-9, atol=0
    ).argmax(axis=0)
    return Components(
        mean,
        eigenvectors * np.sign(eigenvectors[max_abs_idx, np.arange(len(sigma))]),
        sigma,
    )

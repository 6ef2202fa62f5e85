import numpy as np
import pytest

from modelyard.jobs import embeddings
from tests.helpers import read_rows, sql


def squared_distances(vectors, centroids):
    return np.square(vectors[:, None] - centroids).sum(axis=2)


def assert_nearly_converged(members):
    vectors = np.array(members.factors.tolist())
    assignments = members.cluster.to_numpy()
    assert sorted(set(assignments)) == [0, 1, 2, 3, 4]
    distances = squared_distances(
        vectors,
        np.array([vectors[assignments == cluster].mean(0) for cluster in range(5)]),
    )
    inertia = distances[np.arange(len(vectors)), assignments].sum()
    assert inertia * (1 - 1e-9) <= members.distance.sum() <= 1.05 * inertia
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.9


def test_vector_kmeans_sizes_and_costs_match_reported_centroids(spark, small):
    vectors = np.array([row["embedding"] for row in read_rows(small, "embeddings")])
    rows = sorted(embeddings.vector_kmeans(spark, small).collect())
    distances = squared_distances(vectors, np.array([row.centre for row in rows]))
    assignments = distances.argmin(axis=1)
    assert [row.n_members for row in rows] == np.bincount(assignments).tolist() and len(
        rows
    ) == 5
    np.testing.assert_allclose(
        [row.cost for row in rows], np.bincount(assignments, distances.min(axis=1))
    )
    inertia = sum(
        vectors[assignments == row.cluster].var(axis=0).sum() * row.n_members
        for row in rows
    )
    assert sum(row.cost for row in rows) <= min(
        1.02 * inertia, vectors.var(axis=0).sum() * len(vectors)
    )

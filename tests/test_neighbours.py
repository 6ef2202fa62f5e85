import numpy as np
import pytest

from modelyard.jobs import embeddings
from modelyard.plans.frames import small_table
from tests.helpers import read_rows


def make_vectors_df(spark, matrix):
    return small_table(
        spark, enumerate(matrix.tolist()), "id bigint, vector array<double>"
    )


def validate_and_compute_recall(neighbours, vectors, k=10):
    """Validate the neighbour lists and return recall@k against the exact cosine nearest neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    neighbours = (
        neighbours.toDF("id", "rank", "match_id", "score")
        .toArrow()
        .to_pandas()
        .sort_values(["id", "rank"])
    )
    np.testing.assert_allclose(
        neighbours.score, similarities[neighbours.id, neighbours.match_id]
    )
    assert (
        neighbours["rank"] == neighbours.groupby("id").cumcount() + 1
    ).all() and neighbours["rank"].max() <= k
    assert (
        not neighbours.duplicated(["id", "match_id"]).any()
        and not (neighbours.groupby("id").score.diff() > 0).any()
    )
    return (
        neighbours.score >= np.sort(similarities, axis=1)[neighbours.id, -k] - 1e-9
    ).sum() / (k * len(unit_vectors))


def test_approx_neighbours_recall_on_sample_embeddings(spark, medium):
    vectors = np.array([row["embedding"] for row in read_rows(medium, "embeddings")])
    assert (
        validate_and_compute_recall(
            embeddings.approx_factor_neighbours(spark, medium), vectors
        )
        >= 0.9
    )

import hashlib
import re
import time

import numpy as np
import pandas as pd
import pytest

from modelyard.jobs import recommend
from tests.helpers import read_rows


@pytest.fixture(scope="module")
def tastes(spark, small):
    return recommend.learn_tastes(spark, small)


@pytest.fixture
def fitted_once(monkeypatch, tastes):
    monkeypatch.setattr(recommend, "learn_tastes", lambda *_: tastes)


@pytest.fixture(scope="module")
def log(small):
    return pd.read_parquet(f"{small}/ratings.parquet").dropna(subset="rating")


def factors_to_pandas(factors_df):
    rows = sorted(factors_df.select("id", "vector").collect())
    return pd.DataFrame([row.vector for row in rows], index=[row.id for row in rows])


def assert_users_are_optimal(ratings, user_factors, item_factors, reg_param):
    for user_id, user_ratings in ratings.groupby("user"):
        vectors = item_factors.loc[user_ratings.item].to_numpy()
        ridge = reg_param * len(user_ratings) * np.eye(item_factors.shape[1])
        expected = np.linalg.solve(
            vectors.T @ vectors + ridge, vectors.T @ user_ratings.rating
        )
        assert np.linalg.norm(
            user_factors.loc[user_id] - expected
        ) < 1e-3 * np.linalg.norm(expected)


def test_factors_preserve_long_ids_and_solve_final_als_user_update(
    spark, small, tastes, fitted_once, log
):
    counts = {
        (row.side, row.id): row.n_ratings
        for row in recommend.rating_factors(spark, small).collect()
    }
    ids_by_side = {"viewer": log.user_id, "movie": log.movie_id}
    assert counts == {
        (side, key): n
        for side, ids in ids_by_side.items()
        for key, n in ids.value_counts().items()
    }
    assert log.user_id.max() > 2**32
    ratings = log.rename(columns={"user_id": "user", "movie_id": "item"})
    assert_users_are_optimal(
        ratings, factors_to_pandas(tastes.users), factors_to_pandas(tastes.items), 0.01
    )


def test_predictions_preserve_duplicates_and_fit_ratings(
    spark, small, fitted_once, log
):
    result = recommend.rating_predictions(spark, small).toArrow().to_pandas()
    keys = ["user_id", "movie_id", "rating"]
    assert sorted(result[keys].itertuples(index=False)) == sorted(
        log[keys].itertuples(index=False)
    )
    np.testing.assert_allclose(
        result.squared_error, (result.prediction - result.rating) ** 2
    )
    assert np.sqrt(result.squared_error.mean()) < log.rating.std() / 2


def test_recommendations_are_top_scoring_movies(spark, small, tastes, fitted_once, log):
    scores = factors_to_pandas(tastes.users) @ factors_to_pandas(tastes.items).T
    result = (
        recommend.movie_recommender(spark, small)
        .toArrow()
        .to_pandas()
        .sort_values(["user_id", "rank"])
    )
    top_indices = np.argsort(-scores.to_numpy(), axis=1, kind="stable")[:, :10]
    assert (
        result.movie_id.tolist()
        == scores.columns.to_numpy()[top_indices].ravel().tolist()
    )
    titles = {movie["movie_id"]: movie["title"] for movie in read_rows(small, "movies")}
    assert result.title.tolist() == [
        titles.get(movie_id) for movie_id in result.movie_id
    ]

    mean_ratings = log.groupby(["user_id", "movie_id"], as_index=False).rating.mean()
    rated = result.merge(mean_ratings)
    assert np.sqrt(np.mean((rated.score - rated.rating) ** 2)) < log.rating.std() / 2
    assert (
        result.groupby("user_id").score.max()
        >= mean_ratings.groupby("user_id").rating.max() - 0.5
    ).mean() >= 0.9

    single_user_rows = sorted(recommend.recommend_for_user(spark, small).collect())
    assert [row.movie_id for row in single_user_rows] == result[
        result.user_id == 789
    ].movie_id.tolist()


def test_similar_movies_have_highest_cosine_similarity_and_share_genres(
    spark, small, tastes, fitted_once
):
    item_factors = factors_to_pandas(tastes.items)
    unit_vectors = item_factors.to_numpy() / np.linalg.norm(
        item_factors, axis=1, keepdims=True
    )
    top_indices = np.argsort(
        2 * np.eye(len(unit_vectors)) - unit_vectors @ unit_vectors.T, axis=1
    )[:, :10]
    rows = sorted(recommend.similar_movies(spark, small).collect())
    assert [row.similar_ids for row in rows] == item_factors.index.to_numpy()[
        top_indices
    ].tolist()

    movies_by_id = {movie["movie_id"]: movie for movie in read_rows(small, "movies")}
    assert all(
        row.similar_titles
        == [movies_by_id.get(key, {}).get("title") for key in row.similar_ids]
        for row in rows
    )
    genres = [
        set(np.flatnonzero(movies_by_id.get(key, {}).get("genre_flags") or []))
        for key in item_factors.index
    ]
    shares_genre = np.array(
        [[bool(left & right) for right in genres] for left in genres]
    )
    assert (
        np.take_along_axis(shares_genre, top_indices, axis=1).mean()
        >= 1.5 * shares_genre.mean()
    )

    single_movie_rows = sorted(recommend.similar_items(spark, small).collect())
    assert [[row.movie_id for row in single_movie_rows]] == [
        row.similar_ids for row in rows if row.movie_id == 567
    ]


def test_feed_pairs_are_scored_with_saved_model(spark, small, tastes, fitted_once):
    lines = [
        row["line"] or ""
        for row in read_rows(small, "feed_lines")
        if row["feed"] == "ratings"
    ]
    matches = [re.match(r"(-?[0-9]+)\t(-?[0-9]+)(?:\t|$)", line) for line in lines]
    pairs = {(int(match[1]), int(match[2])) for match in matches if match}
    rows = recommend.stored_recommender_answers(spark, small).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        pair for pair in pairs if max(map(abs, pair)) < 2**63
    )

    user_factors = factors_to_pandas(tastes.users)
    item_factors = factors_to_pandas(tastes.items)
    item_matrix = item_factors.to_numpy()
    item_ids = item_factors.index.to_numpy()
    for row in rows:
        recommended_ids = similar_ids = None
        if row.user_id in user_factors.index:
            recommended_ids = item_ids[
                np.argsort(
                    -item_matrix @ user_factors.loc[row.user_id].to_numpy(),
                    kind="stable",
                )[:10]
            ].tolist()
        if row.movie_id in item_factors.index:
            similarities = (
                item_matrix
                @ item_factors.loc[row.movie_id].to_numpy()
                / np.linalg.norm(item_matrix, axis=1)
            )
            similar_ids = [
                key
                for key in item_ids[np.argsort(-similarities, kind="stable")[:11]]
                if key != row.movie_id
            ]
        assert (row.recommended_ids, row.similar_ids) == (recommended_ids, similar_ids)
        assert row.prediction == (
            recommended_ids
            and similar_ids
            and pytest.approx(np.dot(row.viewer_factors, row.movie_factors))
        )


def test_sweep_excludes_holdout_pairs_from_training(spark, tiny):
    ratings = pd.read_parquet(f"{tiny}/ratings.parquet").dropna(subset="rating")
    digests = [
        hashlib.md5(f"42:{user}:{movie}".encode())
        for user, movie in zip(ratings.user_id, ratings.movie_id)
    ]
    is_test = np.array(
        [int(digest.hexdigest()[:8], 16) / 2**32 < 0.2 for digest in digests]
    )
    train, test = ratings[~is_test], ratings[is_test]
    scored = test[test.user_id.isin(train.user_id) & test.movie_id.isin(train.movie_id)]
    low_reg, high_reg = sorted(
        recommend.recommender_sweep(spark, tiny, ranks=[10], rounds=3).collect()
    )
    for row in (low_reg, high_reg):
        assert (row.n_train, row.n_test, row.n_scored) == (
            len(train),
            len(test),
            len(scored),
        )
        assert row.baseline_rmse == pytest.approx(
            np.sqrt(np.mean((scored.rating - train.rating.mean()) ** 2))
        )
    assert (
        low_reg.train_rmse
        < high_reg.train_rmse
        < high_reg.test_rmse
        < low_reg.test_rmse
    )


def test_sweep_fits_models_sequentially(spark, tiny, tastes, monkeypatch):
    events = []

    def fake_fit(*_):
        events.append("start")
        time.sleep(0.2)
        events.append("end")
        return tastes

    monkeypatch.setattr(recommend, "fit_factors", fake_fit)
    recommend.recommender_sweep(spark, tiny, ranks=[50])
    assert events == ["start", "end"] * 2

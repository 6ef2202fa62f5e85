from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa

from modelyard.jobs import recommend
from modelyard.plans.shared import get_shared_folder


def get_file_sizes(spark):
    """Return the sizes of the session's materialized table files and shuffle files, keyed by path."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    paths = [*Path(urlparse(get_shared_folder(spark)).path).rglob("part-*")]
    paths += [
        path for folder in local_dirs for path in Path(folder).rglob("shuffle_*.data")
    ]
    sizes = {}
    for path in paths:
        try:
            sizes[path] = path.stat().st_size
        except FileNotFoundError:
            continue
    return sizes


def count_bytes_added(spark, sizes_before):
    return sum(
        size for path, size in get_file_sizes(spark).items() if path not in sizes_before
    )


def make_random_ratings_df(spark):
    return spark.range(40_000).selectExpr(
        "id % 2000 AS user", "pmod(hash(id), 1000) AS item", "id % 7 / 2 AS rating"
    )


def make_rating_rows(n_users, n_movies):
    rng = np.random.default_rng(0)
    return [
        (i % n_users, i % n_movies, rating, i)
        for i, rating in enumerate(rng.integers(1, 6, 12_000).tolist())
    ]


def test_similar_items_leaves_no_user_factors_on_disk(spark, tables):
    sizes_before = get_file_sizes(spark)
    result = recommend.similar_items(
        spark, tables(ratings=make_rating_rows(3001, 97)), movie_id=5, rounds=1
    )
    assert count_bytes_added(spark, sizes_before) < 3001 * 50 * 8 / 6
    assert result.count() == 10


def test_similar_movies_leaves_no_user_factors_on_disk(spark, tables):
    sizes_before = get_file_sizes(spark)
    result = recommend.similar_movies(
        spark, tables(ratings=make_rating_rows(3001, 97)), rounds=1
    )
    assert count_bytes_added(spark, sizes_before) < 3001 * 50 * 8 / 6
    assert result.count() == 97


def test_recommend_for_user_leaves_no_factors_on_disk(spark, tables):
    sizes_before = get_file_sizes(spark)
    result = recommend.recommend_for_user(
        spark, tables(ratings=make_rating_rows(3001, 97)), rounds=1
    )
    assert count_bytes_added(spark, sizes_before) < 3001 * 50 * 8 / 6
    assert sorted(row.rank for row in result.collect()) == list(range(1, 11))

"""Train, serve and evaluate a matrix factorization movie recommender on the ratings table.

If ``tables`` provides ``viewer_factors`` and ``movie_factors``, as written by :func:`run`, the queries use that
saved model and skip training.
"""

from collections.abc import Callable, Collection, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.draws import md5_uniform
from modelyard.functions.parsing import whole_number
from modelyard.functions.vectors import dot
from modelyard.jobs.feeds import read_feed
from modelyard.jobs.movies import with_titles
from modelyard.jobs.ratings import EXAMPLE_VIEWER, read_non_null_ratings
from modelyard.operators.factorization import SIDES, Factors, fit_factors
from modelyard.operators.metrics import regression_metrics
from modelyard.operators.neighbours import (
    best_matches,
    cosine_neighbours,
    matches_for_few,
)
from modelyard.operators.ranking import factor_precision, hit_precision, mean_precision
from modelyard.plans.frames import small_table, repartition_scan, with_totals
from modelyard.plans.joins import Dimension, lookup, lookup_all
from modelyard.plans.ordering import row_index
from modelyard.plans.shared import Scratch, materialize, new_scratch_path
from modelyard.sources.sinks import write_tables
from modelyard.sources.tables import (
    TablePaths,
    bad_input_lines,
    has_explicit_path,
    read_table,
)

EXAMPLE_MOVIE = 567
CUTOFFS = (10, 2000)
RANK = 50
ROUNDS = 10
PENALTY = 0.01
TEST_SHARE = 0.2
HOLDOUT_SEED = 42
SWEEP = (
    "rank int, penalty double, n_train bigint, n_test bigint, n_scored bigint, "
    "train_rmse double, test_rmse double, baseline_rmse double"
)


def learn_tastes(
    spark: SparkSession,
    tables: TablePaths,
    penalty: float = PENALTY,
    rank: int = RANK,
    rounds: int = ROUNDS,
    keep: Collection[str] = SIDES,
    stored: Callable[[DataFrame], DataFrame] = materialize,
) -> Factors:
    """Fit viewer and movie latent factors on all ratings, or load saved factors if ``tables`` provides them.

    After fitting, only the factor tables listed in ``keep`` remain on disk, persisted by the ``stored`` callback.
    """
    if has_explicit_path(tables, "viewer_factors"):
        return Factors(
            read_table(spark, tables, "viewer_factors"),
            read_table(spark, tables, "movie_factors"),
        )
    return fit_factors(
        _to_rating_triples(read_non_null_ratings(spark, tables)),
        rank,
        rounds,
        penalty,
        keep=keep,
        stored=stored,
    )


def movie_recommender(
    spark: SparkSession,
    tables: TablePaths,
    k: int = 10,
    rank: int = RANK,
    rounds: int = ROUNDS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Recommend the top ``k`` movies for each viewer, with titles. Already rated movies are not excluded."""
    model = learn_tastes(spark, tables, penalty, rank, rounds)
    return _join_movie_titles(best_matches(model.users, model.items, k), tables)


def recommend_for_user(
    spark: SparkSession,
    tables: TablePaths,
    user_id: int = EXAMPLE_VIEWER,
    k: int = 10,
    rank: int = RANK,
    rounds: int = ROUNDS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Recommend the top ``k`` movies for one viewer using a single scan of the movie factors."""
    with Scratch(spark) as scratch:
        model = learn_tastes(spark, tables, penalty, rank, rounds, SIDES, scratch.store)
        return _join_movie_titles(
            matches_for_few(model.users, [user_id], model.items, k, by_cosine=False),
            tables,
        )


def rating_factors(
    spark: SparkSession,
    tables: TablePaths,
    rank: int = RANK,
    rounds: int = ROUNDS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Return the latent factor vector and rating count for each viewer and movie."""
    model = learn_tastes(spark, tables, penalty, rank, rounds)
    viewers = model.users.select(F.lit("viewer"), "*")
    movies = model.items.select(F.lit("movie"), "*")
    return viewers.union(movies).toDF("side", "id", "n_ratings", "factors")


def rating_predictions(
    spark: SparkSession,
    tables: TablePaths,
    rank: int = RANK,
    rounds: int = ROUNDS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Return each rating with its predicted value and squared error."""
    predictions = _predict_ratings(
        learn_tastes(spark, tables, penalty, rank, rounds),
        read_non_null_ratings(spark, tables),
    )
    return predictions.withColumn(
        "squared_error", (F.col("prediction") - F.col("rating")) ** 2
    )


def similar_movies(
    spark: SparkSession,
    tables: TablePaths,
    k: int = 10,
    rank: int = RANK,
    rounds: int = ROUNDS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Return each rated movie's ``k`` nearest neighbours as arrays, ranked by cosine similarity of their factors."""
    movies = learn_tastes(spark, tables, penalty, rank, rounds, ["item"]).items
    matches = with_titles(
        materialize(cosine_neighbours(movies, k)).withColumnRenamed(
            "match_id", "movie_id"
        ),
        tables,
    )
    match_lists = matches.groupBy("id").agg(
        F.collect_list(F.struct("rank", "movie_id", "title", "score")).alias("similar")
    )
    similar = F.coalesce(F.sort_array("similar"), F.array())
    return with_titles(
        movies.join(match_lists, "id", "left").withColumnRenamed("id", "movie_id"),
        tables,
    ).select(
        "movie_id",
        "title",
        F.col("vector").alias("factors"),
        similar["movie_id"].alias("similar_ids"),
        similar["title"].alias("similar_titles"),
        similar["score"].alias("cosines"),
    )


def similar_items(
    spark: SparkSession,
    tables: TablePaths,
    movie_id: int = EXAMPLE_MOVIE,
    k: int = 10,
    rank: int = RANK,
    rounds: int = ROUNDS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Return one movie's ``k`` nearest neighbours, ranked by cosine similarity of their factors."""
    movies = learn_tastes(spark, tables, penalty, rank, rounds, ["item"]).items
    matches = _join_movie_titles(
        matches_for_few(movies, [movie_id], movies, k, by_cosine=True), tables
    )
    return matches.toDF("query_id", "rank", "movie_id", "title", "cosine")


def recommender_quality(
    spark: SparkSession,
    tables: TablePaths,
    rank: int = RANK,
    rounds: int = ROUNDS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Return one row of in-sample metrics: MSE, RMSE and mean average precision."""
    return _evaluate_recommender(
        learn_tastes(spark, tables, penalty, rank, rounds),
        read_non_null_ratings(spark, tables),
    )


def recommender_viewer_precision(
    spark: SparkSession,
    tables: TablePaths,
    rank: int = RANK,
    rounds: int = ROUNDS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Return each viewer's average precision and the predicted ranks of their rated movies among all movies."""
    model = learn_tastes(spark, tables, penalty, rank, rounds)
    return _compute_viewer_precision(
        model, read_non_null_ratings(spark, tables), list_hits=True
    ).withColumnRenamed("id", "user_id")


def recommender_sweep(
    spark: SparkSession,
    tables: TablePaths,
    ranks: Sequence[int] = (10, 50),
    penalties: Sequence[float] = (0.01, 0.1),
    rounds: int = ROUNDS,
) -> DataFrame:
    """Run a grid search over rank and penalty, reporting training, holdout and mean-rating baseline RMSE.

    The holdout contains all ratings for 20% of the viewer-movie pairs. Only pairs whose viewer and movie both
    appear in training can be scored. Trials run sequentially so only one fit has intermediate tables on disk.
    """
    is_test = md5_uniform(HOLDOUT_SEED, "user", "item") < TEST_SHARE
    rating = F.col("rating")
    ratings = materialize(
        repartition_scan(
            _to_rating_triples(read_non_null_ratings(spark, tables))
        ).withColumn("is_test", is_test)
    )
    train = ratings.filter("NOT is_test")
    mean_rating = F.lit(train.agg(F.avg(rating)).first()[0]).cast("double")

    def run_trial(rank: int, penalty: float) -> tuple:
        in_test = F.col("is_test")
        prediction = F.col("prediction")
        is_scored = in_test & prediction.isNotNull()
        rmse_inputs = [
            (~in_test, prediction),
            (is_scored, prediction),
            (is_scored, mean_rating),
        ]
        rmse_exprs = [
            F.sqrt(F.avg(F.when(condition, (estimate - rating) ** 2)))
            for condition, estimate in rmse_inputs
        ]
        predictions = fit_factors(train, rank, rounds, penalty).predict(
            ratings, "user", "item"
        )
        return (
            rank,
            penalty,
            *predictions.agg(
                *map(F.count_if, (~in_test, in_test, is_scored)), *rmse_exprs
            ).first(),
        )

    return small_table(
        spark, [run_trial(*params) for params in product(ranks, penalties)], SWEEP
    )


def stored_recommender_answers(
    spark: SparkSession,
    tables: TablePaths,
    output: str | None = None,
    rank: int = RANK,
    rounds: int = ROUNDS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit and save the recommender, then reload it to score the viewer-movie pairs in the raw ratings feed."""
    model_path = output or new_scratch_path(spark, "recommender")
    with Scratch(spark) as scratch:
        learn_tastes(spark, tables, penalty, rank, rounds, SIDES, scratch.store).save(
            model_path
        )
    id_cols = [
        whole_number(F.get(F.split("line", "\t"), position)) for position in range(2)
    ]
    pairs = (
        read_feed(spark, tables, "ratings")
        .select(*id_cols)
        .toDF("user_id", "movie_id")
        .dropna()
    )
    return serve_recommendations(Factors.load(spark, model_path), pairs)


def serve_recommendations(model: Factors, pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return the predicted rating, recommendations and similar movies for each distinct ``(user_id, movie_id)``.

    The top-k search runs only for the requested ids. Columns that depend on the factors of an unknown id are null.
    """
    pairs = materialize(pairs.select("user_id", "movie_id").distinct())

    def filter_to_requested(factors: DataFrame, key: str) -> DataFrame:
        return materialize(
            lookup(factors, pairs.select(key).distinct().toDF("id"), "id", "left_semi")
        )

    def build_dimension(
        factors: DataFrame, matches: DataFrame, *col_names: str
    ) -> Dimension:
        match_lists = matches.groupBy("id").agg(
            F.sort_array(F.collect_list(F.struct("rank", "match_id"))).alias("best")
        )
        joined = factors.join(match_lists, "id", "left").select(
            "id", F.coalesce("best.match_id", F.array()), "vector"
        )
        return Dimension(materialize(joined.toDF(*col_names)), col_names[0])

    viewers = filter_to_requested(model.users, "user_id")
    movies = filter_to_requested(model.items, "movie_id")
    enriched_pairs = lookup_all(
        pairs,
        build_dimension(
            viewers,
            best_matches(viewers, model.items, k),
            "user_id",
            "recommended_ids",
            "viewer_factors",
        ),
        build_dimension(
            movies,
            cosine_neighbours(model.items, k, of=movies),
            "movie_id",
            "similar_ids",
            "movie_factors",
        ),
    )
    factor_cols = [F.col("viewer_factors"), F.col("movie_factors")]
    return enriched_pairs.select(
        *pairs.columns,
        dot(*factor_cols).alias("prediction"),
        "recommended_ids",
        "similar_ids",
        *factor_cols,
    )


def viewer_average_precision(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute per-viewer average precision for the popularity baseline, which ranks movies by viewer count."""
    interactions = materialize(
        read_non_null_ratings(spark, tables).select("user_id", "movie_id").distinct()
    )
    popularity_ranks = row_index(
        interactions.groupBy("movie_id").count(), [F.desc("count"), "movie_id"]
    )
    hits = lookup(
        interactions,
        popularity_ranks.select("movie_id", (F.col("row_idx") + 1).alias("rank")),
        "movie_id",
        "inner",
    )
    return hit_precision(
        hits.withColumnRenamed("user_id", "id"), CUTOFFS
    ).withColumnRenamed("id", "user_id")


def run(
    spark: SparkSession,
    tables: TablePaths,
    output: str,
    rank: int = RANK,
    rounds: int = ROUNDS,
    penalty: float = PENALTY,
) -> None:
    """Fit the model once, then write recommendations, both factor tables and the quality report."""
    model = learn_tastes(spark, tables, penalty, rank, rounds)
    null_rating_count = read_table(spark, tables, "ratings").agg(
        F.count_if(F.col("rating").isNull()).alias("n_unrated")
    )
    model.save(output)
    write_tables(
        output,
        recommendations=_join_movie_titles(
            best_matches(model.users, model.items, CUTOFFS[0]), tables
        ),
        quality=with_totals(
            _evaluate_recommender(model, read_non_null_ratings(spark, tables)),
            null_rating_count,
        ),
        **bad_input_lines(spark, tables),
    )


def _to_rating_triples(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id", "movie_id", "rating").toDF(
        "user", "item", "rating"
    )


def _join_movie_titles(matches: DataFrame, tables: TablePaths) -> DataFrame:
    recommendations = materialize(matches).toDF("user_id", "rank", "movie_id", "score")
    return with_titles(recommendations, tables).select(
        "user_id", "rank", "movie_id", "title", "score"
    )


def _predict_ratings(
    model: Factors, ratings: DataFrame, *subtotals: Column
) -> DataFrame:
    pairs = repartition_scan(ratings.select("user_id", "movie_id", "rating"))
    return model.predict(pairs, "user_id", "movie_id", subtotals=subtotals)


def _compute_viewer_precision(
    model: Factors, ratings: DataFrame, list_hits: bool = False
) -> DataFrame:
    viewers = model.users.select("id", "vector", F.col("id").alias("truth_key"))
    ground_truth = ratings.select(
        F.col("user_id").alias("truth_key"), F.col("movie_id").alias("item_id")
    )
    return factor_precision(
        viewers, model.items, ground_truth, CUTOFFS, list_hits=list_hits
    )


def _evaluate_recommender(model: Factors, ratings: DataFrame) -> DataFrame:
    prediction = F.col("prediction")
    n_scored = F.count("prediction").alias("n_scored")
    partial_metrics = _predict_ratings(
        model, ratings, n_scored, *regression_metrics(F.col("rating"), prediction)
    )
    mse = F.try_divide(F.sum(F.col("mse") * F.col("n_scored")), F.sum("n_scored"))
    error_metrics = partial_metrics.agg(
        F.sum("n_rows").alias("n_ratings"), mse.alias("mse"), F.sqrt(mse).alias("rmse")
    )
    return with_totals(
        error_metrics, mean_precision(_compute_viewer_precision(model, ratings))
    )

"""Scoring, similarity search, clustering and export for pretrained embeddings.

The ``embeddings`` table stores viewer and item vectors in one id space: even ids are viewers, odd ids are items.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.vectors import is_complete
from modelyard.jobs.recommend import CUTOFFS
from modelyard.operators.kmeans import fit_kmeans
from modelyard.operators.neighbours import (
    approximate_cosine_neighbours,
    best_matches,
    cosine_neighbours,
)
from modelyard.operators.ranking import factor_precision, mean_precision
from modelyard.operators.statistics import mean_vector
from modelyard.plans.frames import repartition_scan, with_totals
from modelyard.plans.shared import materialize, new_scratch_path
from modelyard.sources.matrix_csv import export_matrix
from modelyard.sources.sinks import write_tables
from modelyard.sources.tables import TablePaths, has_explicit_path, read_table

WIDTH = 64


def read_vectors(
    spark: SparkSession, tables: TablePaths, width: int = WIDTH
) -> DataFrame:
    """Read ``(id, vector, label)`` for embeddings with exactly ``width`` elements, all non-null and finite."""
    embeddings = read_table(spark, tables, "embeddings").toDF("id", "vector", "label")
    return embeddings.filter(is_complete(F.col("vector"), width))


def factor_top_items(
    spark: SparkSession, tables: TablePaths, k: int = 10, width: int = WIDTH
) -> DataFrame:
    """Return the top ``k`` items by dot product for each viewer.

    Uses the recommender's ``viewer_factors`` and ``movie_factors`` outputs if ``tables`` specifies them.
    """
    if has_explicit_path(tables, "viewer_factors"):
        viewers = read_table(spark, tables, "viewer_factors")
        items = read_table(spark, tables, "movie_factors")
    else:
        viewers, items = _split_viewers_and_items(read_vectors(spark, tables, width))
    return best_matches(repartition_scan(viewers, "id"), items, k).toDF(
        "user_id", "rank", "item_id", "score"
    )


def factor_neighbours(
    spark: SparkSession, tables: TablePaths, k: int = 10, width: int = WIDTH
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each vector by cosine similarity."""
    return cosine_neighbours(read_vectors(spark, tables, width), k).toDF(
        "vec_id", "rank", "neighbour_id", "cosine"
    )


def approx_factor_neighbours(
    spark: SparkSession,
    tables: TablePaths,
    k: int = 10,
    recall: float = 0.93,
    width: int = WIDTH,
) -> DataFrame:
    """Find approximate cosine nearest neighbours at roughly the target ``recall``, without comparing all pairs."""
    neighbours = approximate_cosine_neighbours(
        repartition_scan(read_vectors(spark, tables, width), "id"), k, recall
    )
    return neighbours.toDF("vec_id", "rank", "neighbour_id", "cosine")


def factor_ranking_map(
    spark: SparkSession, tables: TablePaths, width: int = WIDTH
) -> DataFrame:
    """Compute mean average precision, ranking all items per viewer and treating same-label items as relevant."""
    viewers, items = _split_viewers_and_items(
        read_vectors(spark, tables, width).withColumnRenamed("label", "truth_key")
    )
    ground_truth = items.select("truth_key", F.col("id").alias("item_id"))
    metrics = mean_precision(factor_precision(viewers, items, ground_truth, CUTOFFS))
    n_items = items.agg(F.count("*")).scalar()
    return metrics.select(
        "n_viewers", n_items.alias("n_items"), *metrics.drop("n_viewers").columns
    )


def vector_kmeans(
    spark: SparkSession, tables: TablePaths, k: int = 5, width: int = WIDTH
) -> DataFrame:
    """Return each cluster's centroid, size and cost from the best of three k-means initialisations."""
    vectors = repartition_scan(read_vectors(spark, tables, width), "id")
    (model,) = fit_kmeans(vectors, [k])
    by_cluster = model.assign(vectors).groupBy("cluster")
    cluster_stats = by_cluster.agg(
        F.count("*").alias("n_members"), F.sum("distance").alias("cost")
    )
    return model.to_table(spark).join(cluster_stats, "cluster")


def nearest_centres(
    spark: SparkSession, tables: TablePaths, width: int = WIDTH
) -> DataFrame:
    """Return each vector's nearest centroid, the squared distance to it, and the sum of those distances.

    Centroids come from the ``centres`` table if ``tables`` specifies it, and default to the mean vector per label.
    """
    vectors = read_vectors(spark, tables, width)
    if has_explicit_path(tables, "centres"):
        centroids = read_table(spark, tables, "centres")
    else:
        centroids = materialize(
            vectors.filter(F.col("label").isNotNull())
            .groupBy("label")
            .agg(mean_vector("vector"))
        )
    assignments = materialize(
        best_matches(vectors, centroids.toDF("id", "vector"), 1, "closeness")
    ).select(
        F.col("id").alias("vec_id"),
        F.col("match_id").cast("int").alias("cluster"),
        F.abs("score").alias("distance"),
    )
    return with_totals(
        assignments, assignments.agg(F.sum("distance").alias("total_cost"))
    )


def matrix_csv_exchange(
    spark: SparkSession,
    tables: TablePaths,
    output: str | None = None,
    width: int = WIDTH,
) -> DataFrame:
    """Export the vectors as a CSV matrix, read it back and return one row per element."""
    vectors = repartition_scan(read_vectors(spark, tables, width), "id")
    reloaded = export_matrix(
        vectors, output or new_scratch_path(spark, "matrix"), width
    )
    return reloaded.select(
        F.col("id").alias("vec_id"), F.posexplode("vector").alias("col_idx", "entry")
    )


def run(
    spark: SparkSession, tables: TablePaths, output: str, width: int = WIDTH
) -> None:
    """Write the neighbours, the clusters and a CSV export of the vectors."""
    neighbours = factor_neighbours(spark, tables, width=width)
    clusters = vector_kmeans(spark, tables, width=width)
    write_tables(output, neighbours=neighbours, clusters=clusters)
    matrix_csv_exchange(spark, tables, f"{output}/matrix_csv", width)


def _split_viewers_and_items(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_viewer = F.col("id") % 2 == 0
    return vectors.filter(is_viewer), vectors.filter(~is_viewer)

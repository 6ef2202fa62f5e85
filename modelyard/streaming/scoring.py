"""Streaming inference on pages and posts with saved models.

Each job appends to ``<output>/table`` and checkpoints to ``<output>/progress``. When restarted with the
same ``output``, it resumes with the unprocessed files. The model is not retrained.
"""

from pyspark.sql import DataFrame, SparkSession

from modelyard.jobs.page_models import PageScorer
from modelyard.jobs.pages import parse_pages, read_pages
from modelyard.jobs.posts import read_posts
from modelyard.operators.topics import TopicModel
from modelyard.plans.frames import repartition_scan
from modelyard.plans.shared import materialize, new_scratch_path
from modelyard.sources.tables import TablePaths
from modelyard.streaming.inbox import replay
from modelyard.streaming.sinks import BatchLog, run_available_now


def score_arriving_pages(
    records: DataFrame, model_folder: str, output: str
) -> DataFrame:
    """Append a prediction for each page in a stream, null if it cannot be scored, and return the table."""
    spark = records.sparkSession
    scored_df = PageScorer.load(spark, model_folder).score(parse_pages(records))
    predictions = scored_df.select("page_id", "probability", "prediction")
    run_available_now(
        spark,
        predictions.writeStream.format("parquet").option("path", f"{output}/table"),
        f"{output}/progress",
    )
    return spark.read.schema(predictions.schema).parquet(f"{output}/table")


def label_arriving_posts(posts: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Append the predicted topic for each post in a stream, and return the table.

    Labelling joins and aggregates within a post, so it runs per micro-batch and needs no streaming state.
    """
    spark = posts.sparkSession
    model = TopicModel.load(spark, model_folder)
    sink = BatchLog(f"{output}/table", "path string, predicted_topic string")
    run_available_now(
        spark,
        sink.writer(
            posts, lambda batch_df: model.label(repartition_scan(batch_df, "path"))
        ),
        f"{output}/progress",
    )
    return sink.read(spark)


def stream_page_scoring(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Fit and save a logistic regression model on scaled features, then score all stored pages as a stream."""
    folder = new_scratch_path(spark, "page_scoring")
    PageScorer.fit(materialize(read_pages(spark, tables)), with_category=False).save(
        spark, f"{folder}/model"
    )
    return score_arriving_pages(
        replay(spark, tables, "page_records"), f"{folder}/model", folder
    )


def stream_topic_labels(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Fit and save the topic model, then label all stored posts as a stream."""
    folder = new_scratch_path(spark, "topic_labels")
    TopicModel.fit(read_posts(spark, tables, "train")).save(f"{folder}/model")
    return label_arriving_posts(
        replay(spark, tables, "posts"), f"{folder}/model", folder
    )

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.sql import functions as F

from modelyard.operators.metrics import (
    binary_metrics,
    classification_report,
    auc_metrics,
    regression_metrics,
)
from modelyard.plans.frames import small_table


def predictions(spark, rows):
    return small_table(spark, rows, "label double, prediction double")


def test_regression_metrics_match_spark_evaluator(spark):
    df = predictions(spark, np.random.default_rng(0).random((50, 2)).tolist())
    metrics = df.agg(*regression_metrics(F.col("label"), F.col("prediction"))).first()
    for name in ("mse", "rmse", "mae"):
        assert metrics[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(df)
        )


def test_rmsle_is_null_when_any_prediction_is_invalid(spark):
    metrics = (
        predictions(spark, [(1, 2), (1, -1)])
        .agg(*regression_metrics(F.col("label"), F.col("prediction")))
        .first()
    )
    assert (metrics.rmsle, metrics.n_invalid) == (None, 1)


def test_binary_metrics_match_known_confusion_matrix(spark):
    df = predictions(spark, [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4)
    assert binary_metrics(df, []).first() == pytest.approx(
        (10, 3, 1, 2, 4, 0.7, 0.7, 0.7)
    )


def test_auc_is_null_for_single_class(spark):
    df = predictions(spark, [(1, 1), (1, 0)])
    assert binary_metrics(df, []).select("roc_auc", "pr_auc").first() == (None, None)
    assert auc_metrics(df, [], "prediction").first() == (2, None, None, None)


def test_auc_metrics_match_unbinned_spark_evaluator(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=400)
    df = predictions(
        spark, zip(labels.tolist(), (10 + labels + rng.normal(size=400)).round(1))
    )
    metrics = auc_metrics(df, [], "prediction").first()
    for name, spark_metric in {
        "roc_auc": "areaUnderROC",
        "pr_auc": "areaUnderPR",
    }.items():
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="prediction", metricName=spark_metric, numBins=0
        )
        assert metrics[name] == pytest.approx(evaluator.evaluate(df))


def test_auc_treats_signed_zeros_as_one_threshold(spark):
    assert auc_metrics(
        predictions(spark, [(1, 0.0), (0, -0.0)]), [], "prediction"
    ).first()[:2] == (1, 0.5)


def test_classification_report_matches_spark_evaluator(spark):
    df = predictions(
        spark, np.random.default_rng(2).integers([3, 4], size=(100, 2)).tolist()
    )
    report = {
        row.label: row
        for row in classification_report(
            df, "label", "prediction", spark.range(9, 10)
        ).collect()
    }
    assert sorted(report) == [0, 1, 2, 3, 9] and report[9].f1 == 0
    for name, spark_metric in {"accuracy": "accuracy", "weighted_f1": "f1"}.items():
        assert report[0][name] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=spark_metric).evaluate(df)
        )

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes as SparkNaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.classification import LogisticRegressionWithSGD, SVMWithSGD
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD
from pyspark.sql import functions as F

from modelyard.jobs import page_models, page_models_sql
from modelyard.operators import descent
from modelyard.operators.bayes import NaiveBayes
from modelyard.operators.descent import DescentConfig, LinearModel, fit_linear_models
from modelyard.plans.frames import small_table
from tests.helpers import assert_same_table, sql

FEATURES = np.random.default_rng(0).normal(size=(120, 4))
LABELS = (FEATURES @ [2, -1, 0, 0.5] > 0.3).astype(int)


def examples(spark, features=FEATURES, labels=LABELS):
    return small_table(
        spark,
        zip(np.asarray(features, float).tolist(), labels),
        "x array<double>, label int",
    )


def fit(spark, configs):
    return fit_linear_models(examples(spark), F.col("x"), F.col("label"), 4, configs)


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_mixed_loss_grid_matches_mllib_trainers(spark):
    points = spark.sparkContext.parallelize(
        [LabeledPoint(label, row) for label, row in zip(LABELS, FEATURES)], 2
    )
    trainers = {
        "logistic": LogisticRegressionWithSGD,
        "hinge": SVMWithSGD,
        "squared": LinearRegressionWithSGD,
    }
    grid = [
        DescentConfig("logistic", 5),
        DescentConfig("logistic", 30, l2=0.5, tolerance=0.01),
        DescentConfig("hinge", 4, l2=0.01),
        DescentConfig("squared", 6, 0.1, l1=0.1),
        DescentConfig("squared", 3, 0.1, l2=1.0, intercept=True),
    ]
    for model, config in zip(fit(spark, grid), grid):
        expected = trainers[config.loss].train(
            points,
            config.iterations,
            config.step,
            regType="l1" if config.l1 else "l2",
            regParam=config.l1 or config.l2,
            intercept=config.intercept,
            convergenceTol=config.tolerance,
        )
        np.testing.assert_allclose(
            model.weights, expected.weights.toArray(), atol=1e-12
        )
        assert model.intercept == pytest.approx(expected.intercept, abs=1e-12)


def test_least_squares_from_moments_matches_row_scans(spark, monkeypatch):
    grid = [
        DescentConfig("squared", 4, 0.3, l1=0.05),
        DescentConfig("squared", 3, 0.1, l2=2.0, intercept=True),
    ]
    moment_models = fit(spark, grid)
    monkeypatch.setattr(descent, "MAX_WIDTH_FOR_MOMENTS", 0)
    for actual, expected in zip(moment_models, fit(spark, grid)):
        np.testing.assert_allclose(
            [*actual.weights, actual.intercept],
            [*expected.weights, expected.intercept],
            atol=1e-12,
        )


def test_model_table_round_trip_preserves_scores(spark):
    model = LinearModel.from_table(
        LinearModel(np.array([1.0, 0.0, -2.0, 0.5]), 3.0).to_table(spark)
    )
    margins = [row.margin for row in model.score(examples(spark), F.col("x")).collect()]
    np.testing.assert_allclose(margins, FEATURES @ [1, 0, -2, 0.5] + 3)


def test_rejects_unknown_loss():
    with pytest.raises(ValueError, match="huber"):
        DescentConfig("huber")


def test_naive_bayes_matches_spark_ml(spark):
    df = examples(spark, np.abs(FEATURES))
    model = NaiveBayes.from_table(
        NaiveBayes.fit(df, F.col("x"), 4, smoothing=0.5).to_table(spark)
    )
    features_df = df.withColumn("features", array_to_vector(F.col("x")))
    spark_model = SparkNaiveBayes(smoothing=0.5).fit(features_df)
    np.testing.assert_allclose(model.log_priors, spark_model.pi.toArray())
    np.testing.assert_allclose(model.log_likelihoods, spark_model.theta.toArray())
    expected = spark_model.transform(features_df).select("prediction").collect()
    assert model.classify(df, F.col("x")).select("prediction").collect() == expected


def test_naive_bayes_resolves_ties_to_lowest_class_and_rejects_negative_features(spark):
    df = examples(spark, [[1, 2], [1, 2]], [1, 0])
    assert {
        row.prediction
        for row in NaiveBayes.fit(df, F.col("x"), 2).classify(df, F.col("x")).collect()
    } == {0}
    with pytest.raises(ValueError, match="non-negative"):
        NaiveBayes.fit(examples(spark), F.col("x"), 4)


@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_classifier_comparison(spark, request, folder):
    folder = request.getfixturevalue(folder)
    result = (
        page_models.page_classifier_comparison(spark, folder)
        .withColumnRenamed("model", "name")
        .toArrow()
    )
    is_tree = np.array(result["name"]) == "tree"
    assert_same_table(
        result.filter(~is_tree), sql(folder, page_models_sql.COMPARISON_WITHOUT_TREE)
    )
    (tree_row,) = result.filter(is_tree).to_pylist()
    assert tree_row["tp"] + tree_row["tn"] > max(
        tree_row["tp"] + tree_row["fn"], tree_row["fp"] + tree_row["tn"]
    )

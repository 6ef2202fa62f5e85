"""Decision tree, random forest and gradient-boosted binary classifiers on sparse data, evaluated on a 30% holdout."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import constant_array
from modelyard.functions.vectors import sparse_vector
from modelyard.operators.sampling import part, random_split
from modelyard.operators.trees import DEFAULT_BINS, SEED, node_table, binary_label
from modelyard.plans.frames import (
    collect_bounded,
    run_concurrently,
    fill_missing_combinations,
    small_table,
    repartition_scan,
    union_with_key,
    with_columns_evaluated_once,
)
from modelyard.plans.shared import materialize
from modelyard.sources.libsvm import parse_examples
from modelyard.sources.sinks import write_tables
from modelyard.sources.tables import TablePaths, read_table

HOLDOUT = {"train": 0.7, "test": 0.3}
ANY_WIDTH = 2**31 - 1
FEATURES_SETTING = "spark.modelyard.maxTreeFeatures"
DEFAULT_MAX_FEATURES = 1_000_000
DENSE_VALUES_PER_TASK = 2**23
MAX_IMBALANCE = 2
# An estimator's per-row memory overhead, expressed as an equivalent number of feature values.
ROW_VALUES = 32

LEARNERS = {
    "tree": partial(DecisionTreeClassifier, impurity="gini", maxDepth=5),
    "forest": partial(
        RandomForestClassifier,
        impurity="gini",
        numTrees=3,
        maxDepth=4,
        featureSubsetStrategy="sqrt",
    ),
    "boosted": partial(GBTClassifier, maxIter=3, maxDepth=3, stepSize=0.1),
}
PREDICTION_SCHEMA = (
    "example_id bigint, label int, is_test boolean, score double, prediction int"
)
COMPARISON_SCHEMA = (
    "model string, n_examples bigint, n_train bigint, n_test bigint, n_wrong bigint, test_error double, "
    "n_trees int, n_nodes int"
)
DESCRIPTION_SCHEMA = (
    "model string, tree int, tree_weight double, node_id int, depth int, feature_idx int, threshold double, "
    "n_rows bigint, leaf_value double"
)


def build_labelled_examples(parsed: DataFrame) -> DataFrame:
    """Return ``(example_id, label, indices, sparse, split)`` for the parsed rows whose label is 0 or 1."""
    examples = parsed.filter(F.col("label").isin(0, 1))
    examples = with_columns_evaluated_once(
        examples, sparse=sparse_vector(ANY_WIDTH, F.col("indices"), F.col("entries"))
    )
    examples = examples.select(
        "example_id", binary_label(F.col("label").cast("int")), "indices", "sparse"
    )
    return random_split(examples, "example_id", HOLDOUT, SEED)


@dataclass(frozen=True)
class Trial:
    """Models fitted on the training split of ``examples``, keyed by name; none are fitted if that split is empty.

    The estimators store a dense row per example, so ``slicer`` first drops features absent from the training set.
    """

    examples: DataFrame
    slicer: VectorSlicer
    models: dict[str, Model]

    @classmethod
    def fit(cls, parsed: DataFrame, *names: str) -> "Trial":
        """Split the parsed rows into train and test sets and fit the named :data:`LEARNERS` concurrently."""
        examples = materialize(build_labelled_examples(parsed))
        train = part(examples, "train")
        max_features = int(
            parsed.sparkSession.conf.get(FEATURES_SETTING, str(DEFAULT_MAX_FEATURES))
        )
        index_rows = collect_bounded(
            train.select(F.explode_outer("indices")).distinct(),
            max_features,
            "features",
        )
        feature_indices = sorted(index for (index,) in index_rows if index is not None)
        slicer = VectorSlicer(
            inputCol="sparse", outputCol="features", indices=feature_indices or [0]
        )
        if not index_rows:
            return cls(examples, slicer, {})
        sliced_train = slicer.transform(
            _repartition_by_dense_size(train, len(feature_indices))
        )
        fit_tasks = [
            partial(LEARNERS[name](maxBins=DEFAULT_BINS, seed=SEED).fit, sliced_train)
            for name in names
        ]
        return cls(
            examples,
            slicer,
            dict(zip(names, run_concurrently(parsed.sparkSession, *fit_tasks))),
        )

    def scorer(self, name: str) -> PipelineModel:
        """Wrap the named model in a persistable pipeline that scores the output of :func:`build_labelled_examples`."""
        return PipelineModel([self.slicer, self.models[name]])

    def predictions(self, name: str) -> DataFrame:
        """Return :data:`PREDICTION_SCHEMA` rows for all examples; ``score`` is the raw prediction for class 1."""
        if not self.models:
            return small_table(self.examples.sparkSession, [], PREDICTION_SCHEMA)
        return (
            self.scorer(name)
            .transform(self.examples)
            .select(
                "example_id",
                F.col("label").alias("label", metadata={}),
                (F.col("split") == "test").alias("is_test"),
                vector_to_array(F.col("rawPrediction"))[1].alias("score"),
                F.col("prediction").cast("int"),
            )
        )

    def comparison(self) -> DataFrame:
        """Return each model's size and test error as :data:`COMPARISON_SCHEMA` rows."""
        if not self.models:
            return fill_missing_combinations(
                small_table(self.examples.sparkSession, [], COMPARISON_SCHEMA),
                model=LEARNERS,
            )
        return union_with_key(
            "model", {name: self._figures(name) for name in self.models}
        )

    def descriptions(self) -> DataFrame:
        """Return one :data:`DESCRIPTION_SCHEMA` row per tree node, using the original 0-based feature indices."""
        spark = self.examples.sparkSession
        if not self.models:
            return small_table(spark, [], DESCRIPTION_SCHEMA)
        node_tables = run_concurrently(
            spark,
            *[partial(node_table, spark, model) for model in self.models.values()],
        )
        return union_with_key("model", dict(zip(self.models, node_tables))).select(
            "model",
            "tree",
            "tree_weight",
            "node_id",
            "depth",
            constant_array(self.slicer.getIndices(), "int")[F.col("feature_idx")].alias(
                "feature_idx"
            ),
            "threshold",
            "n_rows",
            F.when(F.col("leaf").isNotNull(), F.col("value")).alias("leaf_value"),
        )

    def _figures(self, name: str) -> DataFrame:
        trees = getattr(self.models[name], "trees", [self.models[name]])
        is_test = F.col("is_test")
        n_misclassified = F.count_if(is_test & (F.col("prediction") != F.col("label")))
        return self.predictions(name).agg(
            F.count("*").alias("n_examples"),
            F.count_if(~is_test).alias("n_train"),
            F.count_if(is_test).alias("n_test"),
            n_misclassified.alias("n_wrong"),
            F.try_divide(n_misclassified, F.count_if(is_test)).alias("test_error"),
            F.lit(len(trees)).alias("n_trees"),
            F.lit(sum(tree.numNodes for tree in trees)).alias("n_nodes"),
        )


def tree_ensemble_comparison(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compare the test error and size of a decision tree, a random forest and boosted trees on the same split."""
    return Trial.fit(_read_parsed_examples(spark, tables), *LEARNERS).comparison()


def forest_predictions(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Predict the class of each example with a three-tree random forest."""
    return (
        Trial.fit(_read_parsed_examples(spark, tables), "forest")
        .predictions("forest")
        .drop("score")
    )


def boosted_predictions(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Score each example with the weighted sum of three boosted trees and predict its class from the sign."""
    return Trial.fit(_read_parsed_examples(spark, tables), "boosted").predictions(
        "boosted"
    )


def ensemble_descriptions(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return the trees, tree weights, splits and leaf values of the random forest and the boosted model."""
    return Trial.fit(
        _read_parsed_examples(spark, tables), "forest", "boosted"
    ).descriptions()


def run(spark: SparkSession, tables: TablePaths, output: str) -> None:
    """Quarantine malformed lines and fit, compare, describe and save all three models."""
    parsed = materialize(_read_parsed_examples(spark, tables))
    trial = Trial.fit(parsed, *LEARNERS)
    is_malformed = F.col("bad_line").isNotNull()
    write_tables(
        output,
        comparison=trial.comparison(),
        trees=trial.descriptions(),
        broken_lines=parsed.filter(is_malformed).select("example_id", "bad_line"),
        counts=parsed.agg(
            F.count_if(F.col("label").isin(0, 1)).alias("n_examples"),
            F.count_if(~F.col("label").isin(0, 1)).alias("n_other_labels"),
            F.count_if(is_malformed).alias("n_broken"),
        ),
    )
    for name in trial.models:
        trial.scorer(name).save(f"{output}/models/{name}")


def _repartition_by_dense_size(train: DataFrame, n_features: int) -> DataFrame:
    """Repartition the examples based on their dense size, which the input file size does not reflect.

    A high partition count does not rule out skew: a file with few row groups puts all its rows into a few splits.
    """
    partition_sizes = (
        train.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    n_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    rows_per_task = DENSE_VALUES_PER_TASK / (n_features + ROW_VALUES)
    n_tasks = math.ceil(n_rows / rows_per_task)
    if (
        n_tasks <= train.rdd.getNumPartitions()
        and max_partition_rows <= MAX_IMBALANCE * rows_per_task
    ):
        return train
    return materialize(
        train.drop("indices")
        .repartition(n_tasks, "example_id")
        .sortWithinPartitions("example_id")
    )


def _read_parsed_examples(spark: SparkSession, tables: TablePaths) -> DataFrame:
    return parse_examples(
        repartition_scan(read_table(spark, tables, "sparse_examples"), "example_id")
    )

"""Train decision trees with ``pyspark.ml`` and export trees and ensembles as node tables.

Truncating a greedy tree at a given depth yields the same tree as training to that depth, so a depth sweep
only needs to fit the deepest tree.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import constant_array
from modelyard.functions.vectors import total
from modelyard.plans.joins import lookup
from modelyard.plans.shared import materialize, new_scratch_path, get_shared_folder

DEFAULT_DEPTH = 5
DEFAULT_BINS = 32
SEED = 42

# The subset of Spark's saved node schema needed to build the node table.
SAVED_NODE_SCHEMA = (
    "id int, prediction double, impurityStats array<double>, rawCount bigint, "
    "leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>>"
)
NODE_SCHEMA = (
    "tree int, tree_weight double, node_id int, depth int, leaf int, feature_idx int, threshold double, "
    "n_rows bigint, class_counts array<double>, value double"
)


def binary_label(label: Column) -> Column:
    """Alias a 0/1 column as ``label``, with metadata that lets estimators skip scanning for the class count."""
    return label.alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )


def fit_tree_classifier(
    examples: DataFrame,
    impurity: str,
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
) -> DecisionTreeClassificationModel:
    """Fit a tree that predicts ``label`` from the ``features`` vector, using ``entropy`` or ``gini`` impurity."""
    return DecisionTreeClassifier(
        impurity=impurity, **_tree_params(examples, max_depth, max_bins)
    ).fit(examples)


def fit_tree_regressor(
    examples: DataFrame, max_depth: int = DEFAULT_DEPTH, max_bins: int = DEFAULT_BINS
) -> DecisionTreeRegressionModel:
    """Fit a tree for a numeric ``label`` using variance impurity. Its ``transform`` also adds a ``leaf`` column."""
    return DecisionTreeRegressor(
        leafCol="leaf", **_tree_params(examples, max_depth, max_bins)
    ).fit(examples)


def node_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return one :data:`NODE_SCHEMA` row per node of a decision tree, random forest or gradient-boosted model.

    The root is node 1. Node n routes rows whose feature is at most ``threshold`` to node 2n and the rest to
    2n + 1. ``leaf`` is the leaf index used in the model's leaf column, and ``value`` is the node's
    prediction. ``class_counts`` is meaningful for classification trees only.
    """
    path = new_scratch_path(spark, "tree")
    model.save(path)
    if hasattr(model, "treeWeights"):
        weights = model.treeWeights
        nodes = spark.read.schema(
            f"treeID int, nodeData struct<{SAVED_NODE_SCHEMA}>"
        ).parquet(f"{path}/data")
        nodes = nodes.select(F.col("treeID").alias("tree"), "nodeData.*")
    else:
        weights = [1.0]
        nodes = (
            spark.read.schema(SAVED_NODE_SCHEMA)
            .parquet(f"{path}/data")
            .withColumn("tree", F.lit(0))
        )

    numbered_schema = f"{nodes.schema.toDDL()}, node_id int, leaves_before int"
    numbered_nodes = nodes.groupBy("tree").applyInArrow(_number_nodes, numbered_schema)
    is_internal = F.col("leftChild") >= 0
    return numbered_nodes.select(
        "tree",
        constant_array(weights)[F.col("tree")].alias("tree_weight"),
        "node_id",
        (F.length(F.bin("node_id")) - 1).alias("depth"),
        F.when(~is_internal, F.col("leaves_before")).alias("leaf"),
        F.when(is_internal, F.col("split.featureIndex")).alias("feature_idx"),
        F.when(is_internal, F.col("split.leftCategoriesOrThreshold")[0]).alias(
            "threshold"
        ),
        F.col("rawCount").alias("n_rows"),
        F.col("impurityStats").alias("class_counts"),
        F.col("prediction").alias("value"),
    )


def node_entropy() -> Column:
    """Compute a classification node's entropy in bits. Spark saves no impurity for nodes it could not split."""
    n_rows = F.col("n_rows")
    nonzero_counts = F.array_remove("class_counts", 0.0)
    return total(
        F.transform(
            nonzero_counts, lambda count: count / n_rows * F.log2(n_rows / count)
        )
    )


def leaves_at_depths(nodes: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Return the leaf nodes of the tree truncated at each ``max_depth``."""
    depth = F.col("depth")
    max_depth = F.col("max_depth")
    return nodes.withColumn(
        "max_depth", F.explode(constant_array(depths, "int"))
    ).filter((depth == max_depth) | ((depth < max_depth) & F.col("leaf").isNotNull()))


def predict_at_depths(
    examples: DataFrame, model: DecisionTreeRegressionModel, depths: Sequence[int]
) -> DataFrame:
    """Return one row per example and ``max_depth``, with the ``prediction`` of the tree truncated at that depth."""
    nodes = node_table(examples.sparkSession, model)
    leaf_ancestors = (
        nodes.filter(F.col("leaf").isNotNull())
        .withColumn("max_depth", F.explode(constant_array(depths, "int")))
        .select(
            "leaf",
            "max_depth",
            F.expr("shiftright(node_id, greatest(depth - max_depth, 0))").alias(
                "node_id"
            ),
        )
    )
    leaf_predictions = (
        leaf_ancestors.join(
            nodes.select("node_id", F.col("value").alias("prediction")), "node_id"
        )
        .groupBy("leaf")
        .agg(F.collect_list(F.struct("max_depth", "prediction")).alias("cuts"))
    )
    with_leaf = model.transform(examples).select(
        *examples.columns, F.col("leaf").cast("int")
    )
    return lookup(with_leaf, materialize(leaf_predictions), "leaf", "inner").select(
        *examples.columns, F.inline("cuts")
    )


def _tree_params(examples: DataFrame, max_depth: int, max_bins: int) -> dict:
    """Return estimator params and set the checkpoint directory, where deep trees checkpoint their node ID cache."""
    get_shared_folder(examples.sparkSession)
    return {
        "maxDepth": max_depth,
        "maxBins": max_bins,
        "cacheNodeIds": max_depth > 2 * DEFAULT_DEPTH,
        "seed": SEED,
    }


def _number_nodes(tree: pa.Table) -> pa.Table:
    """Assign heap-style IDs to one tree's nodes, level by level. Spark's own IDs are 0-based and in pre-order."""
    tree = tree.sort_by("id")
    left = tree["leftChild"].to_numpy()
    right = tree["rightChild"].to_numpy()
    is_leaf = left < 0
    node_ids = np.ones(len(tree), np.int32)
    level = np.array([0])
    while len(parents := level[~is_leaf[level]]):
        level = np.concatenate([left[parents], right[parents]])
        node_ids[level] = np.concatenate(
            [2 * node_ids[parents], 2 * node_ids[parents] + 1]
        )
    leaves_before = (is_leaf.cumsum() - is_leaf).astype(np.int32)
    return tree.append_column("node_id", pa.array(node_ids)).append_column(
        "leaves_before", pa.array(leaves_before)
    )

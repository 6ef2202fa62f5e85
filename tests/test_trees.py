import math
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from modelyard.jobs import (
    ensembles,
    feeds_sql,
    page_models,
    pages_sql,
    rental_models,
    rental_models_sql,
    rentals_sql,
)
from modelyard.jobs.rentals import TREE_FIELDS, read_usable_hours
from modelyard.operators.trees import fit_tree_regressor, predict_at_depths
from modelyard.plans.frames import small_table
from modelyard.sources.libsvm import parse_examples
from tests.helpers import sql


def entropy(labels):
    probabilities = np.bincount(labels) / len(labels)
    return -sum(p * math.log2(p) for p in probabilities if p)


def min_split_impurity(features, targets, impurity):
    """Return the minimum row-weighted impurity over all single-feature threshold splits."""
    return min(
        left.mean() * impurity(targets[left])
        + (1 - left.mean()) * impurity(targets[~left])
        for values in features.T
        for left in (values <= threshold for threshold in np.unique(values)[:-1])
    )


def reference_tree_predictions(features, targets, is_train, depth, n_bins):
    """Fit a NumPy regression tree (variance reduction, quantile bins) on the training rows and predict all rows."""
    edges = [
        np.unique(np.quantile(col, np.arange(1, n_bins) / n_bins, method="lower"))
        for col in features[is_train].T
    ]
    split_masks = np.hstack(
        [values[:, None] <= thresholds for values, thresholds in zip(features.T, edges)]
    )
    predictions = np.empty(len(targets))
    nodes = [(np.arange(len(targets)), depth)]
    while nodes:
        rows, remaining_depth = nodes.pop()
        left, values = split_masks[rows[is_train[rows]]], targets[rows[is_train[rows]]]
        predictions[rows] = values.mean()
        size_products = left.sum(axis=0) * (~left).sum(axis=0)
        gains = (
            ((values - values.mean()) @ left) ** 2
            * (size_products > 0)
            / np.maximum(size_products, 1)
        )
        if remaining_depth and gains.max() > 1e-9:
            nodes += [
                (rows[split_masks[rows, gains.argmax()] == side], remaining_depth - 1)
                for side in (True, False)
            ]
    return predictions


def test_truncated_tree_matches_tree_trained_to_same_depth(spark):
    rng = np.random.default_rng(0)
    rows = [
        (n, x.tolist(), float(np.sin(6 * x[0]) + x[1]))
        for n, x in enumerate(rng.random((300, 2)))
    ]
    df = small_table(spark, rows, "id int, x array<double>, label double")
    df = df.withColumn("features", array_to_vector(F.col("x")))
    truncated = predict_at_depths(df, fit_tree_regressor(df, 11), [1, 4, 11]).collect()
    for depth in (1, 4, 11):
        expected = dict(
            fit_tree_regressor(df, depth)
            .transform(df)
            .select("id", "prediction")
            .collect()
        )
        assert {
            row.id: row.prediction for row in truncated if row.max_depth == depth
        } == pytest.approx(expected)


def test_page_tree_node_stats_match_training_data(spark, small):
    page_features = sql(small, pages_sql.PAGE_FEATURES)
    features = np.array(page_features["features"].to_pylist())
    labels = np.array(page_features["label"])
    node_masks = {1: np.ones(len(labels), bool)}
    leaf_entropy = 0.0
    nodes = sorted(page_models.page_tree_nodes(spark, small).collect())
    for node in nodes:
        mask = node_masks.pop(node.node_id)
        assert (node.n_rows, node.n_positive) == (mask.sum(), labels[mask].sum())
        assert node.depth == int(math.log2(node.node_id)) <= 5
        assert node.prediction == (2 * node.n_positive > node.n_rows)
        assert node.entropy == pytest.approx(entropy(labels[mask]))
        if node.feature_idx is None:
            leaf_entropy += node.entropy * mask.mean()
        else:
            left = features[:, node.feature_idx] <= node.threshold
            node_masks |= {
                2 * node.node_id: mask & left,
                2 * node.node_id + 1: mask & ~left,
            }
    assert not node_masks
    best_entropy = min_split_impurity(features, labels, entropy)
    split_entropy = sum(child.entropy * child.n_rows for child in nodes[1:3]) / len(
        labels
    )
    assert leaf_entropy < best_entropy and nodes[0].entropy - split_entropy >= 0.7 * (
        nodes[0].entropy - best_entropy
    )


@pytest.mark.parametrize("labels", [[0], [1, 1, 1, 0]])
def test_unsplittable_node_reports_correct_entropy(spark, tables, labels):
    data_dir = tables(
        page_records=[
            (n, "news", ["1"] * 22, str(label)) for n, label in enumerate(labels)
        ]
    )
    (root,) = page_models.page_tree_nodes(spark, data_dir).collect()
    assert root.entropy == pytest.approx(entropy(labels))


def test_page_tree_training_accuracy_improves_with_depth(spark, small):
    labels = np.array(sql(small, pages_sql.PAGE_FEATURES)["label"])
    rows = sorted(page_models.tree_classifier_sweep(spark, small).collect())
    assert len(rows) == 14
    for row in rows:
        assert (row.tp + row.fn, row.n_rows) == (
            labels.sum(),
            len(labels),
        ) and row.depth <= row.max_depth
    for sweep in (rows[:7], rows[7:]):
        correct = [row.tp + row.tn for row in sweep]
        assert (
            correct == sorted(correct)
            and np.bincount(labels).max() <= correct[0] < correct[-1]
        )


def test_rental_trees_predict_leaf_means(spark, small):
    hours = sql(
        small,
        f"SELECT * FROM ({rentals_sql.RENTAL_FEATURES}) WHERE label > 0 ORDER BY record_id",
    )
    features = np.array(hours["tree_features"].to_pylist())
    result = (
        rental_models.rental_tree_predictions(spark, small)
        .toArrow()
        .to_pandas()
        .sort_values("record_id")
    )
    comparison = {
        (row.model, row.target): row
        for row in rental_models.rental_demand_models(spark, small).collect()
    }
    for target, transform in {"raw": np.asarray, "log": np.log}.items():
        target_pdf = result[result.target == target]
        actual = transform(target_pdf.cnt.to_numpy())
        predicted = transform(target_pdf.prediction.to_numpy())
        assert (
            target_pdf.record_id.tolist() == hours["record_id"].to_pylist()
            and target_pdf.leaf.nunique() <= 32
        )
        for leaf in target_pdf.leaf.unique():
            leaf_mask = target_pdf.leaf.to_numpy() == leaf
            np.testing.assert_allclose(predicted[leaf_mask], actual[leaf_mask].mean())
            in_bounds = (features >= features[leaf_mask].min(0)) & (
                features <= features[leaf_mask].max(0)
            )
            assert (in_bounds.all(axis=1) == leaf_mask).all()
        assert np.mean((actual - predicted) ** 2) < min_split_impurity(
            features, actual, np.var
        )
        assert comparison["tree", target].mae == pytest.approx(
            (target_pdf.cnt - target_pdf.prediction).abs().mean()
        )
    linear = sql(small, rental_models_sql.RENTAL_LOG_LINEAR_PREDICTIONS)
    assert comparison["linear", "log"].rmsle == pytest.approx(
        linear["rmsle"][0].as_py()
    )


def test_rental_tree_nodes_split_on_reported_fields(spark, small):
    hours = (
        pd.read_parquet(
            f"{small}/hourly_rentals.parquet", columns=[*TREE_FIELDS, "cnt"]
        )
        .dropna()
        .query("cnt > 0")
    )
    root, left, *_ = sorted(rental_models.rental_tree_nodes(spark, small).collect())
    left_pdf = hours[hours[root.field] <= root.threshold]
    assert (root.n_rows, left.n_rows, left.mean_cnt) == (
        len(hours),
        len(left_pdf),
        pytest.approx(left_pdf.cnt.mean()),
    )


def test_rental_feed_is_scored_by_saved_models(spark, small, tmp_path):
    rows = rental_models.rental_feed_predictions(
        spark, small, str(tmp_path / "models")
    ).collect()
    accepted = [
        row
        for row in sql(small, feeds_sql.LOAD_RENTAL_FILES).to_pylist()
        if row["bad_line"] is None
    ]
    assert len({row.line_id for row in rows}) == len(rows) == len(accepted)
    weights = {
        row[:2]: row.weight
        for row in rental_models.rental_linear_weights(spark, small).collect()
    }
    expected = defaultdict(list)
    for record in accepted:
        prediction = None
        if None not in record["codes"] + record["measures"]:
            prediction = sum(
                weights.get(feature_key, 0)
                for feature_key in zip(TREE_FIELDS, record["codes"])
            )
            prediction += sum(
                weights[name, None] * value
                for name, value in zip(TREE_FIELDS[8:], record["measures"])
            )
        expected[record["record_id"]].append(pytest.approx(prediction))
    assert all(row.linear_prediction in expected[row.record_id] for row in rows)
    assert all(
        (row.linear_prediction is None) == (row.tree_prediction is None) for row in rows
    )
    actual, predicted = np.array(
        [(row.cnt, row.tree_prediction) for row in rows if None not in tuple(row)]
    ).T
    assert np.mean((actual - predicted) ** 2) < actual.var()


def test_ensembles_outperform_random_baseline_on_holdout(spark, small):
    labels = np.array(sql(small, feeds_sql.LOAD_SPARSE_EXAMPLES)["label"])
    rows = {
        row.model: row
        for row in ensembles.tree_ensemble_comparison(spark, small).collect()
    }
    for name, (n_trees, max_nodes) in {
        "tree": (1, 63),
        "forest": (3, 93),
        "boosted": (3, 45),
    }.items():
        row = rows[name]
        assert row.n_train + row.n_test == row.n_examples == len(labels)
        assert row.n_test == pytest.approx(
            0.3 * len(labels), abs=5 * math.sqrt(0.21 * len(labels))
        )
        assert row.n_trees == n_trees and row.n_nodes <= max_nodes
        assert row.test_error == row.n_wrong / row.n_test < 0.2
    misclassified_df = ensembles.forest_predictions(spark, small).where(
        "is_test AND label <> prediction"
    )
    assert misclassified_df.count() == rows["forest"].n_wrong


def test_ensemble_descriptions_reproduce_predictions(spark, small):
    nodes = {
        (row.model, row.tree, row.node_id): row
        for row in ensembles.ensemble_descriptions(spark, small).collect()
    }

    def find_leaves(model, vector):
        for tree in range(3):
            node = nodes[model, tree, 1]
            while node.leaf_value is None:
                node = nodes[
                    model,
                    tree,
                    2 * node.node_id
                    + (vector.get(node.feature_idx, 0) > node.threshold),
                ]
            yield node

    boosted = {
        row.example_id: row
        for row in ensembles.boosted_predictions(spark, small).collect()
    }
    forest = {
        row.example_id: row.prediction
        for row in ensembles.forest_predictions(spark, small).collect()
    }
    n_unanimous = 0
    for example in sql(small, feeds_sql.LOAD_SPARSE_EXAMPLES).to_pylist():
        vector, predicted = (
            dict(zip(example["indices"], example["entries"])),
            boosted[example["example_id"]],
        )
        score = sum(
            leaf.tree_weight * leaf.leaf_value
            for leaf in find_leaves("boosted", vector)
        )
        assert (predicted.score, predicted.prediction) == (
            pytest.approx(score),
            score > 0,
        )
        votes = {leaf.leaf_value for leaf in find_leaves("forest", vector)}
        assert forest[example["example_id"]] in votes
        n_unanimous += len(votes) == 1
    assert n_unanimous > len(forest) / 2


def test_ensembles_handle_max_int_feature_index(spark, tables):
    lines = [(n, "1 2147483647:5" if n % 2 else "0") for n in range(60)]
    rows = ensembles.tree_ensemble_comparison(
        spark, tables(sparse_examples=lines)
    ).collect()
    assert [row.n_wrong for row in rows] == [0, 0, 0]


def test_high_dimensional_training_data_has_bounded_partition_size(spark, monkeypatch):
    def get_partition_sizes(df):
        return [
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        ]

    monkeypatch.setitem(
        ensembles.LEARNERS,
        "boosted",
        lambda **_: SimpleNamespace(fit=get_partition_sizes),
    )
    lines_df = spark.range(16_000).selectExpr(
        "id AS example_id", "concat(id % 2, ' ', id + 1, ':1') AS line"
    )
    trial = ensembles.Trial.fit(parse_examples(lines_df), "boosted")
    sizes = trial.models["boosted"]
    assert sum(sizes) == trial.examples.where("split = 'train'").count()
    assert max(sizes) * len(trial.slicer.getIndices()) < 10_000_000


def test_skewed_training_data_is_repartitioned(spark):
    train_df = (
        spark.range(0, 32_000, 1, 16)
        .where("hash(id div 2000) = hash(0L)")
        .toDF("example_id")
    )
    repartitioned_df = ensembles._repartition_by_dense_size(
        train_df, ensembles.DENSE_VALUES_PER_TASK // 250
    )
    sizes = [
        row["count"]
        for row in repartitioned_df.select(F.spark_partition_id())
        .groupBy(1)
        .count()
        .collect()
    ]
    assert sum(sizes) == 2000 and max(sizes) < 300

"""Linear and decision tree regression models for raw and log-transformed rental demand.

Hyperparameter sweeps are evaluated by RMSLE on a 20% holdout; all other models are evaluated on their training data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import constant_array
from modelyard.jobs.feeds import read_feed
from modelyard.jobs.rentals import (
    HOLDOUT,
    HOLDOUT_SEED,
    TREE_FIELDS,
    RentalEncoder,
    has_features,
    read_usable_hours,
    quarantine_unusable_hours,
)
from modelyard.operators.descent import (
    DescentConfig,
    LinearModel,
    fit_linear_models,
    score_all,
)
from modelyard.operators.metrics import regression_metrics
from modelyard.operators.sampling import part, random_split, split_sizes
from modelyard.operators.trees import (
    DEFAULT_BINS,
    DEFAULT_DEPTH,
    NODE_SCHEMA,
    fit_tree_regressor,
    node_table,
    predict_at_depths,
)
from modelyard.plans.frames import (
    run_concurrently,
    fill_missing_combinations,
    small_table,
    repartition_scan,
    union_with_key,
    with_totals,
)
from modelyard.plans.shared import materialize, new_scratch_path
from modelyard.sources.delimited import RENTAL_LINES, parse_lines
from modelyard.sources.sinks import write_tables
from modelyard.sources.tables import TablePaths, table_rows

LEAST_SQUARES = DescentConfig("squared", step=0.1)
TARGETS = ("raw", "log")
COMPARISON_SCHEMA = (
    "model string, target string, n_rows bigint, mse double, mae double, rmsle double"
)

ITERATION_COUNTS = (1, 5, 10, 20, 50, 100)
STEPS = (0.01, 0.025, 0.05, 0.1, 1.0)
L2_PENALTIES = (0.0, 0.01, 0.1, 1.0, 5.0, 10.0, 20.0)
L1_PENALTIES = (0.0, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
TREE_DEPTHS = (1, 2, 3, 4, 5, 10, 20)
BIN_COUNTS = (2, 4, 8, 16, 32, 64, 100)


@dataclass(frozen=True)
class LinearDemand:
    """A least-squares model of ``raw`` or ``log`` demand."""

    target: str
    encoder: RentalEncoder
    model: LinearModel

    @classmethod
    def fit(
        cls,
        hours: DataFrame,
        target: str,
        encoder: RentalEncoder,
        descent: DescentConfig = LEAST_SQUARES,
    ) -> "LinearDemand":
        """Fit the model by gradient descent, with weights initialized to zero."""
        return cls(target, encoder, *_fit_linear(hours, encoder, target, [descent]))

    @classmethod
    def load(cls, spark: SparkSession, folder: str, target: str) -> "LinearDemand":
        """Load a model saved by :func:`run`."""
        model = LinearModel.from_table(spark.read.parquet(f"{folder}/linear/{target}"))
        return cls(target, RentalEncoder.load(spark, folder), model)

    def predict(self, hours: DataFrame) -> DataFrame:
        """Return ``(record_id, cnt, prediction)``, with predictions on the scale of ``cnt``."""
        scored = self.model.score(hours, self.encoder.vector())
        return scored.select(
            "record_id",
            "cnt",
            _inverse_transform_target(F.col("margin"), self.target).alias("prediction"),
        )

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return ``(field, code_value, weight)``; ``code_value`` is null for numeric features."""
        rows = [
            (*position, weight)
            for position, weight in zip(self.encoder.positions, self.model.weights)
        ]
        return small_table(spark, rows, "field string, code_value int, weight double")


@dataclass(frozen=True)
class TreeDemand:
    """A regression tree for ``raw`` or ``log`` demand."""

    target: str
    model: DecisionTreeRegressionModel

    @classmethod
    def fit(
        cls,
        hours: DataFrame,
        target: str,
        max_depth: int = DEFAULT_DEPTH,
        max_bins: int = DEFAULT_BINS,
    ) -> "TreeDemand":
        """Fit a regression tree using variance reduction as the split criterion."""
        return cls(
            target,
            fit_tree_regressor(_prepare_tree_input(hours, target), max_depth, max_bins),
        )

    @classmethod
    def load(cls, folder: str, target: str) -> "TreeDemand":
        """Load a model saved by :func:`run`."""
        return cls(target, DecisionTreeRegressionModel.load(f"{folder}/trees/{target}"))

    def predict(self, hours: DataFrame) -> DataFrame:
        """Return ``(record_id, cnt, leaf, prediction)``, with predictions on the scale of ``cnt``."""
        prediction = _inverse_transform_target(F.col("prediction"), self.target)
        scored = self.model.transform(_prepare_tree_input(hours, self.target))
        return scored.select(
            "record_id",
            "cnt",
            F.col("leaf").cast("int"),
            prediction.alias("prediction"),
        )


def rental_demand_models(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compare the MSE, MAE and RMSLE of linear and tree models, each fitted to raw and log demand."""
    hours = materialize(read_usable_hours(spark, tables, min_count=1))
    if hours.isEmpty():
        return fill_missing_combinations(
            small_table(spark, [], COMPARISON_SCHEMA),
            model=("linear", "tree"),
            target=TARGETS,
        )
    return _compare_models(hours, *_fit_all_models(hours, RentalEncoder.fit(hours)))


def rental_linear_weights(
    spark: SparkSession,
    tables: TablePaths,
    rounds: int = 10,
    step: float = 0.1,
    penalty: float = 0.0,
) -> DataFrame:
    """Return the feature weights of the raw-demand linear model, or no rows if there are no usable records."""
    hours = read_usable_hours(spark, tables)
    encoder = RentalEncoder.fit(hours)
    descent = replace(LEAST_SQUARES, iterations=rounds, step=step, l2=penalty)
    return (
        LinearDemand.fit(hours, "raw", encoder, descent)
        .weights(spark)
        .filter(F.lit(encoder.codes.width > 0))
    )


def rental_linear_errors(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute training error metrics for the model used in :func:`rental_linear_weights`."""
    hours = read_usable_hours(spark, tables)
    return (
        LinearDemand.fit(hours, "raw", RentalEncoder.fit(hours))
        .predict(hours)
        .agg(*_error_metrics())
    )


def rental_log_linear_predictions(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Score each hour that has rentals with the log-demand linear model, and append its overall error metrics."""
    hours = read_usable_hours(spark, tables, min_count=1)
    predictions = materialize(
        LinearDemand.fit(hours, "log", RentalEncoder.fit(hours)).predict(hours)
    )
    return with_totals(
        predictions, predictions.agg(*_error_metrics()).select("mse", "mae", "rmsle")
    )


def rental_tree_predictions(
    spark: SparkSession,
    tables: TablePaths,
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Return the leaf index and prediction from the raw- and log-demand trees for each hour that has rentals."""
    hours = materialize(read_usable_hours(spark, tables, min_count=1))
    if hours.isEmpty():
        return small_table(
            spark,
            [],
            "target string, record_id bigint, cnt int, leaf int, prediction double",
        )
    trees = run_concurrently(
        spark,
        *[
            partial(TreeDemand.fit, hours, target, max_depth, max_bins)
            for target in TARGETS
        ],
    )
    return union_with_key(
        "target", {tree.target: tree.predict(hours) for tree in trees}
    )


def rental_tree_nodes(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return the split and leaf nodes of the raw-demand tree, with feature names and each node's mean ``cnt``."""
    hours = materialize(read_usable_hours(spark, tables, min_count=1))
    if hours.isEmpty():
        nodes = small_table(spark, [], NODE_SCHEMA)
    else:
        nodes = node_table(spark, TreeDemand.fit(hours, "raw").model)
    feature_name = constant_array(TREE_FIELDS, "string")[F.col("feature_idx")].alias(
        "field"
    )
    return nodes.select(
        "node_id",
        "depth",
        feature_name,
        "threshold",
        "n_rows",
        F.col("value").alias("mean_cnt"),
    )


def rental_feed_predictions(
    spark: SparkSession,
    tables: TablePaths,
    output: str | None = None,
    rounds: int = 10,
    step: float = 0.1,
    penalty: float = 0.0,
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Fit and save both raw-demand models, then score every accepted line of the rental feed."""
    folder = output or new_scratch_path(spark, "demand_models")
    hours = materialize(read_usable_hours(spark, tables))
    encoder = RentalEncoder.fit(hours)
    encoder.save(spark, folder)
    if not hours.isEmpty():
        descent = replace(LEAST_SQUARES, iterations=rounds, step=step, l2=penalty)
        linear, tree = run_concurrently(
            spark,
            partial(LinearDemand.fit, hours, "raw", encoder, descent),
            partial(TreeDemand.fit, hours, "raw", max_depth, max_bins),
        )
        _save_models(spark, folder, [linear], [tree])
    parsed_lines = parse_lines(
        repartition_scan(read_feed(spark, tables, "hourly_rentals"), "line_id"),
        RENTAL_LINES,
        "line_id",
    )
    return predict_demand(table_rows(parsed_lines, "hourly_rentals"), folder).drop(
        *TREE_FIELDS
    )


def predict_demand(records: DataFrame, model_folder: str) -> DataFrame:
    """Add ``linear_prediction`` and ``tree_prediction`` using the saved raw-demand models, without refitting.

    Both are null for records with a missing feature, and for all records if the training set was empty.
    """
    spark = records.sparkSession
    output_cols = ("linear_prediction", "tree_prediction")
    if not RentalEncoder.load(spark, model_folder).codes.width:
        return records.withColumns(
            dict.fromkeys(output_cols, F.lit(None).cast("double"))
        )
    linear = LinearDemand.load(spark, model_folder, "raw")
    tree = TreeDemand.load(model_folder, "raw")
    filled_features = {
        name: F.when(has_features(), F.col(name)).otherwise(0) for name in TREE_FIELDS
    }
    flagged = records.select(
        F.struct("*").alias("record"), has_features().alias("known"), *TREE_FIELDS
    )
    scored = linear.model.score(
        flagged.withColumns(filled_features), linear.encoder.vector()
    )
    scored = tree.model.transform(
        scored.withColumn("features", array_to_vector(F.array(*TREE_FIELDS)))
    )
    predictions = [
        F.when(F.col("known"), F.col(source_col))
        for source_col in ("margin", "prediction")
    ]
    return scored.select(
        "record.*",
        *[value.alias(name) for value, name in zip(predictions, output_cols)],
    )


def linear_schedule_sweep(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute holdout RMSLE by iteration count at the smallest step size, and by step size at ten iterations."""
    iteration_grid = [
        replace(LEAST_SQUARES, iterations=count, step=min(STEPS))
        for count in ITERATION_COUNTS
    ]
    results = _linear_sweep(
        spark,
        tables,
        iteration_grid + [replace(LEAST_SQUARES, step=step) for step in STEPS],
    )
    sweep = F.when(F.col("model_idx") < len(iteration_grid), "rounds").otherwise("step")
    return results.select(sweep.alias("sweep"), "rounds", "step", "n_invalid", "rmsle")


def linear_l2_sweep(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute holdout RMSLE for each L2 penalty, plus a model with an intercept and a penalty of 1."""
    grid = [replace(LEAST_SQUARES, l2=penalty) for penalty in L2_PENALTIES]
    results = _linear_sweep(
        spark, tables, [*grid, replace(LEAST_SQUARES, l2=1.0, intercept=True)]
    )
    return results.select("l2", "intercept", "n_invalid", "rmsle")


def linear_l1_sweep(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute holdout RMSLE and the number of exactly zero weights for each L1 penalty."""
    results = _linear_sweep(
        spark, tables, [replace(LEAST_SQUARES, l1=penalty) for penalty in L1_PENALTIES]
    )
    return results.select("l1", "n_zero", "n_invalid", "rmsle")


def rental_tree_sweep(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute the demand tree's holdout RMSLE by depth and by bin count. One fitted tree is reused for all depths."""
    hours = materialize(
        random_split(
            read_usable_hours(spark, tables), "record_id", HOLDOUT, HOLDOUT_SEED
        )
    )
    train = _prepare_tree_input(part(hours, "train"), "raw")
    test = _prepare_tree_input(part(hours, "test"), "raw")
    grid = [("depth", depth, DEFAULT_BINS) for depth in TREE_DEPTHS] + [
        ("bins", DEFAULT_DEPTH, n) for n in BIN_COUNTS
    ]
    settings = small_table(spark, grid, "sweep string, max_depth int, max_bins int")
    settings = with_totals(settings, split_sizes(hours, ["train", "test"]))
    if train.isEmpty():
        return settings.withColumn("rmsle", F.lit(None).cast("double"))

    def fit_and_predict(n_bins: int) -> DataFrame:
        if n_bins == DEFAULT_BINS:
            scored = predict_at_depths(
                test, fit_tree_regressor(train, max(TREE_DEPTHS)), TREE_DEPTHS
            )
        else:
            tree = fit_tree_regressor(train, DEFAULT_DEPTH, n_bins)
            scored = tree.transform(test).withColumn("max_depth", F.lit(DEFAULT_DEPTH))
        return scored.select("max_depth", "cnt", "prediction")

    scored = run_concurrently(
        spark, *[partial(fit_and_predict, n_bins) for n_bins in BIN_COUNTS]
    )
    metrics = (
        union_with_key("max_bins", dict(zip(BIN_COUNTS, scored)))
        .groupBy("max_depth", "max_bins")
        .agg(*_error_metrics())
    )
    return settings.join(metrics, ["max_depth", "max_bins"], "left").select(
        *settings.columns, "rmsle"
    )


def run(spark: SparkSession, tables: TablePaths, output: str) -> None:
    """Quarantine records with no rentals or missing features, then fit, compare and save all four demand models."""
    quarantine_unusable_hours(spark, tables, 1, output)
    hours = materialize(read_usable_hours(spark, tables, min_count=1))
    encoder = RentalEncoder.fit(hours)
    encoder.save(spark, output)
    linear, trees = _fit_all_models(hours, encoder)
    tree_sizes = [
        (tree.target, tree.model.depth, tree.model.numNodes) for tree in trees
    ]
    write_tables(
        output,
        comparison=_compare_models(hours, linear, trees),
        linear_weights=union_with_key(
            "target", {model.target: model.weights(spark) for model in linear}
        ),
        tree_sizes=small_table(
            spark, tree_sizes, "target string, depth int, n_nodes int"
        ),
    )
    _save_models(spark, output, linear, trees)


def _save_models(
    spark: SparkSession,
    folder: str,
    linear: list[LinearDemand],
    trees: list[TreeDemand],
) -> None:
    write_tables(
        f"{folder}/linear",
        **{fitted.target: fitted.model.to_table(spark) for fitted in linear},
    )
    for tree in trees:
        tree.model.save(f"{folder}/trees/{tree.target}")


def _target_label(target: str) -> Column:
    return F.ln("cnt") if target == "log" else F.col("cnt")


def _inverse_transform_target(prediction: Column, target: str) -> Column:
    return F.exp(prediction) if target == "log" else prediction


def _error_metrics() -> list[Column]:
    return regression_metrics(F.col("cnt"), F.col("prediction"))


def _prepare_tree_input(hours: DataFrame, target: str) -> DataFrame:
    features = array_to_vector(F.array(*TREE_FIELDS))
    return hours.select(
        "record_id",
        "cnt",
        _target_label(target).alias("label"),
        features.alias("features"),
    )


def _fit_linear(
    hours: DataFrame, encoder: RentalEncoder, target: str, grid: Sequence[DescentConfig]
) -> list[LinearModel]:
    return fit_linear_models(
        hours, encoder.vector(), _target_label(target), len(encoder.positions), grid
    )


def _fit_all_models(
    hours: DataFrame, encoder: RentalEncoder
) -> tuple[list[LinearDemand], list[TreeDemand]]:
    models = run_concurrently(
        hours.sparkSession,
        *[partial(LinearDemand.fit, hours, target, encoder) for target in TARGETS],
        *[partial(TreeDemand.fit, hours, target) for target in TARGETS],
    )
    return models[: len(TARGETS)], models[len(TARGETS) :]


def _compare_models(
    hours: DataFrame, linear: list[LinearDemand], trees: list[TreeDemand]
) -> DataFrame:
    def union_predictions(models: list) -> DataFrame:
        return union_with_key(
            "target",
            {
                model.target: model.predict(hours).select("cnt", "prediction")
                for model in models
            },
        )

    scored = union_with_key(
        "model", {"linear": union_predictions(linear), "tree": union_predictions(trees)}
    )
    return (
        scored.groupBy("model", "target")
        .agg(*_error_metrics())
        .drop("rmse", "n_invalid")
    )


def _linear_sweep(
    spark: SparkSession, tables: TablePaths, grid: Sequence[DescentConfig]
) -> DataFrame:
    """Return one row per config with its hyperparameters, ``n_zero`` and holdout metrics, even if training diverged."""
    hours = random_split(
        read_usable_hours(spark, tables), "record_id", HOLDOUT, HOLDOUT_SEED
    )
    encoder = RentalEncoder.fit(hours)
    models = _fit_linear(part(hours, "train"), encoder, "raw", grid)
    scored = score_all(part(hours, "test"), encoder.vector(), models).withColumnRenamed(
        "margin", "prediction"
    )
    settings = small_table(
        spark,
        [
            (
                model_idx,
                config.iterations,
                config.step,
                config.l2,
                config.l1,
                config.intercept,
                int((model.weights == 0).sum()),
            )
            for model_idx, (config, model) in enumerate(zip(grid, models))
        ],
        "model_idx int, rounds int, step double, l2 double, l1 double, intercept boolean, n_zero int",
    )
    return settings.join(
        scored.groupBy("model_idx").agg(*_error_metrics()), "model_idx", "left"
    ).fillna({"n_invalid": 0})

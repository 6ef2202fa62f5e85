"""Train, compare and tune four classifiers that label pages as evergreen or ephemeral.

Models are evaluated on their training data unless a holdout set is specified.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import constant_array
from modelyard.functions.vectors import clip_negative
from modelyard.jobs.pages import (
    HOLDOUT,
    HOLDOUT_SEED,
    N_FEATURES,
    PageEncoder,
    read_pages,
    quarantine_unusable_pages,
)
from modelyard.operators.bayes import NaiveBayes, predict_category_bayes
from modelyard.operators.descent import (
    DescentConfig,
    LinearModel,
    fit_linear_models,
    predicted_class,
    probability,
    score_all,
)
from modelyard.operators.metrics import (
    BINARY_METRICS_SCHEMA,
    binary_metrics,
    auc_metrics,
)
from modelyard.operators.sampling import part, random_split, split_sizes
from modelyard.operators.trees import (
    NODE_SCHEMA,
    fit_tree_classifier,
    leaves_at_depths,
    node_entropy,
    node_table,
    binary_label,
)
from modelyard.plans.frames import (
    run_concurrently,
    fill_missing_combinations,
    small_table,
    union_with_key,
    with_totals,
)
from modelyard.plans.shared import materialize
from modelyard.sources.sinks import write_tables
from modelyard.sources.tables import TablePaths

LOGISTIC = DescentConfig("logistic")
SVM = DescentConfig("hinge", l2=0.01)

ITERATION_COUNTS = (1, 5, 10, 50)
MAGNITUDES = (0.001, 0.01, 0.1, 1.0, 10.0)
HOLDOUT_PENALTIES = (0.0, 0.001, 0.0025, 0.005, 0.01)
TREE_DEPTHS = (1, 2, 3, 4, 5, 10, 20)
IMPURITIES = ("entropy", "gini")
CLASSIFIERS = ("logistic", "svm", "naive_bayes", "tree")


@dataclass(frozen=True)
class PageScorer:
    """A logistic regression model and the feature encoder used to train it."""

    encoder: PageEncoder
    model: LinearModel

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        with_category: bool = True,
        descent: DescentConfig = LOGISTIC,
    ) -> "PageScorer":
        """Fit the encoder and the model on usable pages."""
        encoder = PageEncoder.fit(pages, with_category)
        return cls(encoder, *_fit_encoded(pages, encoder, [descent]))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PageScorer":
        """Load a scorer written by :meth:`save`."""
        return cls(
            PageEncoder.load(spark, folder),
            LinearModel.from_table(spark.read.parquet(f"{folder}/weights")),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the category dictionary, scaling parameters and model weights as Parquet tables."""
        self.encoder.save(spark, folder)
        write_tables(folder, weights=self.model.to_table(spark))

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``, both null for unscorable pages. Supports streaming DataFrames."""
        margin = F.col("margin")
        prediction_columns = {
            "probability": probability(margin),
            "prediction": predicted_class(margin),
        }
        return (
            self.model.score(pages, self.encoder.vector())
            .withColumns(prediction_columns)
            .drop("margin")
        )


@dataclass(frozen=True)
class PageClassifiers:
    """Four classifiers trained on the same unscaled features."""

    logistic: LinearModel
    svm: LinearModel
    naive_bayes: NaiveBayes
    tree: DecisionTreeClassificationModel

    @classmethod
    def fit(cls, pages: DataFrame) -> "PageClassifiers":
        """Fit all four classifiers concurrently. The two linear models share each pass over the data."""
        features = F.col("features")
        linear_models, naive_bayes, tree = run_concurrently(
            pages.sparkSession,
            lambda: fit_linear_models(
                pages, features, F.col("label"), N_FEATURES, [LOGISTIC, SVM]
            ),
            lambda: NaiveBayes.fit(pages, clip_negative(features), N_FEATURES),
            lambda: fit_tree_classifier(_prepare_tree_input(pages), "entropy"),
        )
        return cls(*linear_models, naive_bayes, tree)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PageClassifiers":
        """Load classifiers written by :meth:`save`."""
        return cls(
            LinearModel.from_table(spark.read.parquet(f"{folder}/logistic")),
            LinearModel.from_table(spark.read.parquet(f"{folder}/svm")),
            NaiveBayes.from_table(spark.read.parquet(f"{folder}/naive_bayes")),
            DecisionTreeClassificationModel.load(f"{folder}/tree"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write each model to a subdirectory named after it."""
        models = {
            "logistic": self.logistic,
            "svm": self.svm,
            "naive_bayes": self.naive_bayes,
        }
        write_tables(
            folder, **{name: model.to_table(spark) for name, model in models.items()}
        )
        self.tree.save(f"{folder}/tree")

    def classify(self, pages: DataFrame) -> DataFrame:
        """Return ``(page_id, label, model, prediction)`` for every page and model in a single scan."""
        features = F.col("features")
        predictions = self.naive_bayes.classify(pages, clip_negative(features))
        predictions = predictions.withColumnRenamed("prediction", "naive_bayes")
        for name, model in {"logistic": self.logistic, "svm": self.svm}.items():
            predictions = model.score(predictions, features).withColumn(
                name, predicted_class(F.col("margin"))
            )
        predictions = self.tree.transform(_prepare_tree_input(predictions)).withColumn(
            "tree", F.col("prediction").cast("int")
        )
        return predictions.select(
            "page_id", "label", _unpivot_predictions(*CLASSIFIERS)
        )


def page_classifier_comparison(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return confusion matrix counts, accuracy and ROC/PR AUC for the four classifiers on unscaled features."""
    pages = materialize(read_pages(spark, tables))
    if pages.isEmpty():
        return fill_missing_combinations(
            small_table(spark, [], f"model string, {BINARY_METRICS_SCHEMA}"),
            model=CLASSIFIERS,
        )
    return binary_metrics(PageClassifiers.fit(pages).classify(pages), ["model"])


def page_svm_weights(
    spark: SparkSession,
    tables: TablePaths,
    rounds: int = 10,
    step: float = 1.0,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit a linear SVM on unscaled features and return its weights. The result is empty if no pages are usable."""
    pages = materialize(read_pages(spark, tables))
    descent = replace(SVM, iterations=rounds, step=step, l2=penalty)
    (model,) = fit_linear_models(
        pages, F.col("features"), F.col("label"), N_FEATURES, [descent]
    )
    return model.to_table(spark).filter(F.lit(not pages.isEmpty()))


def page_logistic_predictions(
    spark: SparkSession,
    tables: TablePaths,
    rounds: int = 10,
    step: float = 1.0,
    penalty: float = 0.0,
) -> DataFrame:
    """Predict each usable page's evergreen probability by logistic regression on standardized category and features."""
    pages = materialize(read_pages(spark, tables))
    scorer = PageScorer.fit(
        pages, descent=replace(LOGISTIC, iterations=rounds, step=step, l2=penalty)
    )
    return scorer.score(pages).select("page_id", "label", "probability", "prediction")


def page_naive_bayes_model(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return multinomial naive Bayes priors and likelihoods, with negative feature values clipped to 0."""
    return NaiveBayes.fit(
        read_pages(spark, tables), clip_negative(F.col("features")), N_FEATURES
    ).to_table(spark)


def page_tree_nodes(
    spark: SparkSession, tables: TablePaths, max_depth: int = 5
) -> DataFrame:
    """Fit a decision tree with entropy impurity and return its split and leaf nodes with their page counts."""
    return _fit_tree_nodes(
        materialize(read_pages(spark, tables)), "entropy", max_depth
    ).select(
        "node_id",
        "depth",
        "feature_idx",
        "threshold",
        "n_rows",
        F.col("class_counts")[1].cast("bigint").alias("n_positive"),
        F.col("value").cast("int").alias("prediction"),
        node_entropy().alias("entropy"),
    )


def page_feature_set_comparison(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compare logistic regression on scaled features, with and without category, to category-only naive Bayes."""
    pages = materialize(read_pages(spark, tables))
    encoder = PageEncoder.fit(pages)
    variants = {
        "scaled": replace(LOGISTIC, first_feature=encoder.categories.width),
        "scaled_category": LOGISTIC,
    }
    logistic = score_all(
        pages, encoder.vector(), _fit_encoded(pages, encoder, list(variants.values()))
    ).select(
        constant_array(variants, "string")[F.col("model_idx")].alias("variant"),
        predicted_class(F.col("margin")).alias("prediction"),
        "label",
        F.lit(1).alias("n"),
    )
    bayes = predict_category_bayes(pages, "category", [1.0]).withColumn(
        "variant", F.lit("category_bayes")
    )
    predictions = logistic.union(bayes.select(logistic.columns))
    metrics = binary_metrics(predictions, ["variant"], "n").drop("tp", "fp", "fn", "tn")
    return fill_missing_combinations(metrics, variant=[*variants, "category_bayes"])


def logistic_sweep(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute logistic regression ROC AUC, varying iterations, step size and L2 penalty one at a time.

    ``label_auc`` is computed from the 0/1 predictions and ``score_auc`` from the raw margins.
    """
    grid = [
        *(
            ("rounds", replace(LOGISTIC, iterations=count))
            for count in ITERATION_COUNTS
        ),
        *(("step", replace(LOGISTIC, step=step)) for step in MAGNITUDES),
        *(("l2", replace(LOGISTIC, l2=penalty)) for penalty in MAGNITUDES),
    ]
    pages = materialize(read_pages(spark, tables))
    auc_scores = _evaluate_logistic_auc(pages, pages, [config for _, config in grid])
    rows = [
        (model_idx, sweep, config.iterations, config.step, config.l2)
        for model_idx, (sweep, config) in enumerate(grid)
    ]
    settings = small_table(
        spark, rows, "model_idx int, sweep string, rounds int, step double, l2 double"
    )
    return settings.join(auc_scores, "model_idx", "left").drop("model_idx")


def logistic_holdout_sweep(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute test ROC AUC per L2 penalty on a 60/40 split. Encoding and scaling are fitted on training data only."""
    pages = materialize(
        random_split(read_pages(spark, tables), "page_id", HOLDOUT, HOLDOUT_SEED)
    )
    grid = [replace(LOGISTIC, l2=penalty) for penalty in HOLDOUT_PENALTIES]
    auc_scores = _evaluate_logistic_auc(part(pages, "train"), part(pages, "test"), grid)
    settings = small_table(
        spark, enumerate(HOLDOUT_PENALTIES), "model_idx int, l2 double"
    )
    return (
        with_totals(settings, split_sizes(pages, HOLDOUT))
        .join(auc_scores, "model_idx", "left")
        .drop("model_idx")
    )


def tree_classifier_sweep(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute training metrics for entropy and Gini trees at each depth from the deepest trees' node class counts."""
    pages = materialize(read_pages(spark, tables))
    trees = run_concurrently(
        spark,
        *[
            partial(_fit_tree_nodes, pages, impurity, max(TREE_DEPTHS))
            for impurity in IMPURITIES
        ],
    )
    leaves = leaves_at_depths(
        union_with_key("impurity", dict(zip(IMPURITIES, trees))), TREE_DEPTHS
    ).select(
        "impurity",
        "max_depth",
        "depth",
        F.col("value").alias("prediction"),
        F.posexplode("class_counts").alias("label", "n"),
    )
    group_keys = ["impurity", "max_depth"]
    actual_depths = leaves.groupBy(*group_keys).agg(F.max("depth").alias("depth"))
    metrics = binary_metrics(
        leaves.withColumn("n", F.col("n").cast("bigint")), group_keys, "n"
    )
    report = metrics.join(actual_depths, group_keys).select(
        *group_keys, "n_rows", "depth", "tp", "fp", "fn", "tn", "roc_auc"
    )
    return fill_missing_combinations(report, impurity=IMPURITIES, max_depth=TREE_DEPTHS)


def naive_bayes_sweep(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute accuracy and ROC AUC of category-only naive Bayes for each smoothing value."""
    predictions = predict_category_bayes(
        read_pages(spark, tables), "category", MAGNITUDES
    )
    metrics = binary_metrics(predictions, ["smoothing"], "n").select(
        "smoothing", "n_rows", "accuracy", "roc_auc"
    )
    return fill_missing_combinations(metrics, smoothing=MAGNITUDES)


def run(spark: SparkSession, tables: TablePaths, output: str) -> None:
    """Quarantine unusable records, then fit, compare and save the four classifiers and the scaled logistic model."""
    pages = materialize(read_pages(spark, tables))
    quarantine_unusable_pages(spark, tables, pages, output)
    classifiers = PageClassifiers.fit(pages)
    scorer = PageScorer.fit(pages)
    classifiers.save(spark, f"{output}/classifiers")
    scorer.save(spark, f"{output}/scorer")
    write_tables(
        output,
        comparison=binary_metrics(classifiers.classify(pages), ["model"]),
        predictions=scorer.score(pages).select(
            "page_id", "label", "probability", "prediction"
        ),
    )


def _unpivot_predictions(*names: str) -> Column:
    return F.explode(
        F.map_from_arrays(constant_array(names, "string"), F.array(*names))
    ).alias("model", "prediction")


def _prepare_tree_input(pages: DataFrame) -> DataFrame:
    passthrough_columns = pages.drop("label", "features").columns
    return pages.select(
        *passthrough_columns,
        binary_label(F.col("label")),
        array_to_vector(F.col("features")).alias("features"),
    )


def _fit_tree_nodes(pages: DataFrame, impurity: str, max_depth: int) -> DataFrame:
    if pages.isEmpty():
        return small_table(pages.sparkSession, [], NODE_SCHEMA)
    return node_table(
        pages.sparkSession,
        fit_tree_classifier(_prepare_tree_input(pages), impurity, max_depth),
    )


def _fit_encoded(
    pages: DataFrame, encoder: PageEncoder, settings: Sequence[DescentConfig]
) -> list[LinearModel]:
    return fit_linear_models(
        pages, encoder.vector(), F.col("label"), encoder.width, settings
    )


def _evaluate_logistic_auc(
    train: DataFrame, test: DataFrame, settings: Sequence[DescentConfig]
) -> DataFrame:
    encoder = PageEncoder.fit(train)
    scored = score_all(test, encoder.vector(), _fit_encoded(train, encoder, settings))
    auc_scores = auc_metrics(scored, ["model_idx"], "margin")
    return auc_scores.select(
        "model_idx",
        F.col("cutoff_auc").alias("label_auc"),
        F.col("roc_auc").alias("score_auc"),
    )

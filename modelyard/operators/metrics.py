"""Model evaluation metrics. Metrics are computed per group, so one pass can evaluate many models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.plans.frames import with_totals
from modelyard.plans.ordering import running_totals
from modelyard.plans.shared import materialize

BINARY_METRICS_SCHEMA = "n_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, roc_auc double, pr_auc double"


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions for ``n_rows, mse, rmse, mae, n_invalid, rmsle``.

    The log error is undefined for a prediction of -1 or less. Such a prediction counts as invalid and makes
    ``rmsle`` null, because skipping these rows would understate the error of a model that has diverged.
    """
    mse = F.avg((predicted - actual) ** 2)
    n_invalid = F.count_if(predicted <= -1)
    return [
        F.count("*").alias("n_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(predicted - actual)).alias("mae"),
        n_invalid.alias("n_invalid"),
        F.when(
            n_invalid == 0, F.sqrt(F.avg((F.log1p(predicted) - F.log1p(actual)) ** 2))
        ).alias("rmsle"),
    ]


def binary_metrics(
    predictions: DataFrame, group_cols: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Evaluate a 0/1 ``prediction`` against a 0/1 ``label``; ``weight_col`` holds counts for pre-aggregated rows.

    Returns the group columns and :data:`BINARY_METRICS_SCHEMA`. The AUCs are computed from curves through the
    single operating point, and are null unless both classes are present.
    """
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    weight = F.col(weight_col) if weight_col else F.lit(1)
    confusion_counts = predictions.groupBy(*group_cols).agg(
        *[
            F.sum(
                F.when(
                    (F.col("label") == label) & (F.col("prediction") == pred), weight
                ).otherwise(0)
            ).alias(name)
            for name, (label, pred) in outcomes.items()
        ]
    )
    tp, fp, fn, tn = map(F.col, outcomes)
    n_rows = tp + fp + fn + tn
    has_both_classes = (tp + fn > 0) & (fp + tn > 0)
    recall = tp / (tp + fn)
    prevalence = (tp + fn) / n_rows
    precision = F.coalesce(F.try_divide(tp, tp + fp), prevalence)
    return confusion_counts.select(
        *group_cols,
        n_rows.alias("n_rows"),
        *outcomes,
        F.try_divide(tp + tn, n_rows).alias("accuracy"),
        F.when(has_both_classes, (recall + tn / (fp + tn)) / 2).alias("roc_auc"),
        F.when(
            has_both_classes,
            recall * precision + (1 - recall) * (precision + prevalence) / 2,
        ).alias("pr_auc"),
    )


def auc_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str, cutoff: float = 0.0
) -> DataFrame:
    """Compute exact ROC and PR AUC against a 0/1 ``label``, using each distinct score as a threshold.

    Returns ``n_thresholds, roc_auc, pr_auc`` and ``cutoff_auc``, the ROC AUC of the prediction ``score > cutoff``.
    The PR curve starts at the precision of its first point. AUCs are null unless both classes are present.
    """
    thresholds = scored_df.groupBy(*group_cols, score_col).agg(
        F.count_if(F.col("label") == 1).alias("hits"),
        F.count_if(F.col("label") == 0).alias("misses"),
    )
    curve_points = running_totals(
        thresholds, group_cols, [F.desc(score_col)], ["hits", "misses"]
    )

    positives, negatives, tp, fp = map(
        F.col, ("hits", "misses", "hits_so_far", "misses_so_far")
    )
    precision = tp / (tp + fp)
    previous_precision = F.coalesce(
        F.try_divide(tp - positives, tp + fp - positives - negatives), precision
    )
    recall_delta = F.try_divide(positives, "hits_in_all")
    fpr_delta = F.try_divide(negatives, "misses_in_all")
    segment_areas = {
        "roc_auc": fpr_delta * F.try_divide(tp - positives / 2, "hits_in_all"),
        "pr_auc": recall_delta * (precision + previous_precision) / 2,
        "cutoff_auc": F.when(F.col(score_col) > cutoff, recall_delta).otherwise(
            fpr_delta
        )
        / 2,
    }
    has_both_classes = (F.sum(positives) > 0) & (F.sum(negatives) > 0)
    return curve_points.groupBy(*group_cols).agg(
        F.count("*").alias("n_thresholds"),
        *[
            F.when(has_both_classes, F.sum(area)).alias(name)
            for name, area in segment_areas.items()
        ],
    )


def classification_report(
    predictions: DataFrame, label_col: str, prediction_col: str, classes: DataFrame
) -> DataFrame:
    """Return per-class ``n_true, n_predicted, n_correct, f1`` with overall ``accuracy, weighted_f1`` on every row.

    The single-column DataFrame ``classes`` lists classes to report even if they are absent from ``predictions``.
    """
    confusion = materialize(predictions.groupBy(label_col, prediction_col).count())
    n, zero = F.col("count"), F.lit(0)
    partial_counts = (
        confusion.select(
            label_col,
            n,
            zero,
            F.when(F.col(label_col) == F.col(prediction_col), n).otherwise(0),
        )
        .union(
            confusion.filter(F.col(prediction_col).isNotNull()).select(
                prediction_col, zero, n, zero
            )
        )
        .union(classes.select("*", zero, zero, zero))
        .toDF(label_col, "n_true", "n_predicted", "n_correct")
    )
    f1 = F.try_divide(2 * F.col("n_correct"), F.col("n_true") + F.col("n_predicted"))
    class_metrics = (
        partial_counts.groupBy(label_col)
        .agg(*[F.sum(name).alias(name) for name in partial_counts.columns[1:]])
        .withColumn("f1", F.coalesce(f1, F.lit(0.0)))
    )
    overall_metrics = class_metrics.agg(
        F.try_divide(F.sum("n_correct"), F.sum("n_true")).alias("accuracy"),
        F.try_divide(F.sum(F.col("f1") * F.col("n_true")), F.sum("n_true")).alias(
            "weighted_f1"
        ),
    )
    return with_totals(class_metrics, overall_metrics)

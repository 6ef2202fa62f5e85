"""Column-wise scaling of feature vectors."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import constant_array
from modelyard.operators.statistics import vector_summary
from modelyard.plans.frames import collect_bounded, small_table

MAX_WIDTH = 1_000_000


@dataclass(frozen=True)
class Standardizer:
    """Scales each feature to zero mean and unit sample standard deviation. Constant features become 0."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, vector: Column, width: int) -> "Standardizer":
        """Compute statistics for all features in one pass. If ``df`` is empty, all are treated as constant."""
        means = np.zeros(width)
        variances = np.zeros(width)
        for row in collect_bounded(
            vector_summary(df.select(vector.alias("vector")), "vector"),
            width,
            "positions",
        ):
            means[row.feature_idx], variances[row.feature_idx] = (
                row.mean_value,
                row.variance,
            )
        return cls(means, np.sqrt(variances))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Standardizer":
        """Load a standardizer from the output of :meth:`to_table`."""
        rows = sorted(
            collect_bounded(
                table.select("position", "mean", "deviation"), MAX_WIDTH, "positions"
            )
        )
        return cls(
            np.array([row.mean for row in rows]),
            np.array([row.deviation for row in rows]),
        )

    def apply(self, vector: Column) -> Column:
        """Return the standardized vector."""
        means = constant_array(self.means)
        scales = constant_array(
            1 / np.where(self.deviations > 0, self.deviations, np.inf)
        )
        # Constant features can produce -0.0; adding 0.0 normalizes it to 0.0.
        return F.transform(vector, lambda x, idx: (x - means[idx]) * scales[idx] + 0.0)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one ``(position, mean, deviation)`` row per feature."""
        rows = zip(range(len(self.means)), self.means, self.deviations)
        return small_table(spark, rows, "position int, mean double, deviation double")

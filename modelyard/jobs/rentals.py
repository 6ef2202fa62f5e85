"""Feature preparation for regression on the hourly bicycle rental count, ``cnt``."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import is_finite
from modelyard.operators.encoding import OneHot
from modelyard.operators.sampling import check_split, complement, part, random_split
from modelyard.operators.statistics import histogram, value_counts
from modelyard.plans.frames import small_table, repartition_scan, union_with_key
from modelyard.plans.ordering import row_index
from modelyard.plans.shared import materialize
from modelyard.sources.schemas import RENTAL_CODES, RENTAL_MEASURES
from modelyard.sources.sinks import write_and_reopen, write_tables
from modelyard.sources.tables import TablePaths, bad_input_lines, read_table

HOLDOUT = {"test": 0.2, "train": 0.8}
HOLDOUT_SEED = 42
# Tree models treat the categorical codes as numeric features.
TREE_FIELDS = (*RENTAL_CODES, *RENTAL_MEASURES)


def has_features() -> Column:
    """Check that a record can be scored: all categorical features are non-null and all numeric features are finite."""
    conditions = [F.col(code).isNotNull() for code in RENTAL_CODES] + [
        is_finite(F.col(name)) for name in RENTAL_MEASURES
    ]
    return reduce(and_, conditions)


def is_usable(min_count: int) -> Column:
    """Check that a record has all its features and at least ``min_count`` rentals."""
    return (F.col("cnt") >= min_count) & has_features()


def read_usable_hours(
    spark: SparkSession, tables: TablePaths, min_count: int = 0
) -> DataFrame:
    """Read the usable hourly records. Log-demand models require a ``min_count`` of 1."""
    return repartition_scan(
        read_table(spark, tables, "hourly_rentals").filter(is_usable(min_count)),
        "record_id",
    )


def quarantine_unusable_hours(
    spark: SparkSession, tables: TablePaths, min_count: int, output: str
) -> None:
    """Write the unusable records, any bad input lines, and the usable and unusable record counts."""
    rentals = read_table(spark, tables, "hourly_rentals")
    usable = is_usable(min_count).eqNullSafe(True)
    write_tables(
        output,
        unusable=rentals.filter(~usable),
        counts=rentals.agg(
            F.count_if(usable).alias("n_usable"),
            F.count_if(~usable).alias("n_unusable"),
        ),
        **bad_input_lines(spark, tables),
    )


@dataclass(frozen=True)
class RentalEncoder:
    """Feature encoder for linear models: one-hot encoded categorical features followed by the numeric features."""

    codes: OneHot

    @classmethod
    def fit(cls, hours: DataFrame) -> "RentalEncoder":
        """Collect the distinct values of all eight categorical columns in one pass."""
        return cls(OneHot.fit(hours, RENTAL_CODES))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RentalEncoder":
        """Load an encoder written by :meth:`save`."""
        return cls(OneHot.from_table(spark.read.parquet(f"{folder}/dictionaries")))

    @property
    def positions(self) -> list[tuple[str, int | None]]:
        """The ``(field, category)`` pair for each vector index; the category is ``None`` for numeric features."""
        return self.codes.positions + [(measure, None) for measure in RENTAL_MEASURES]

    def vector(self) -> Column:
        """Return the encoded feature vector as an array column."""
        return F.concat(self.codes.vector(), F.array(*RENTAL_MEASURES))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the category dictionaries with block offsets, and the categorical, numeric and total vector widths."""
        widths = [(self.codes.width, len(RENTAL_MEASURES), len(self.positions))]
        write_tables(
            folder,
            dictionaries=self.codes.to_table(spark),
            widths=small_table(
                spark, widths, "categorical int, numeric int, total int"
            ),
        )


def rental_features(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return the label and the linear and tree feature vectors for each usable record."""
    hours = read_usable_hours(spark, tables)
    return _build_examples(hours, RentalEncoder.fit(hours))


def rental_code_dictionaries(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Map each value of each categorical column to its index in the linear feature vector."""
    return RentalEncoder.fit(read_usable_hours(spark, tables)).codes.to_table(spark)


def rental_target_histograms(
    spark: SparkSession, tables: TablePaths, n_bins: int = 40
) -> DataFrame:
    """Compute density histograms of raw, log and square-root demand to compare their skewness."""
    counts = materialize(
        value_counts(read_table(spark, tables, "hourly_rentals"), "cnt")
    )
    value = F.col("value")
    targets = {
        "raw": counts,
        "log": counts.filter(value > 0).withColumn("value", F.ln(value)),
        "sqrt": counts.filter(value >= 0).withColumn("value", F.sqrt(value)),
    }
    histograms = {name: histogram(target, n_bins) for name, target in targets.items()}
    return union_with_key("target", histograms).withColumnRenamed("n", "n_rows")


def rental_holdout_split(
    spark: SparkSession, tables: TablePaths, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Index records consecutively by ``record_id`` and assign them to a reproducible 80/20 train/test split."""
    ids = read_table(spark, tables, "hourly_rentals").select("record_id")
    return random_split(row_index(ids, ["record_id"]), "record_id", HOLDOUT, seed)


def run(
    spark: SparkSession,
    tables: TablePaths,
    output: str,
    test_keys: DataFrame | None = None,
) -> None:
    """Write features, dictionaries and a validated train/test split. ``test_keys`` overrides the seeded test sample."""
    quarantine_unusable_hours(spark, tables, 0, output)
    hours = read_usable_hours(spark, tables)
    encoder = RentalEncoder.fit(hours)
    encoder.save(spark, output)
    write_tables(
        output,
        features=_build_examples(hours, encoder),
        target_histograms=rental_target_histograms(spark, tables),
    )

    rentals = read_table(spark, tables, "hourly_rentals")
    if test_keys is None:
        split = random_split(rentals, "record_id", HOLDOUT, HOLDOUT_SEED)
        train = part(split, "train").drop("split")
        test = part(split, "test").drop("split")
    else:
        train = complement(rentals, test_keys, "record_id")
        test = rentals.join(test_keys, "record_id", "left_semi")
    check_split(
        rentals,
        write_and_reopen(train, f"{output}/train"),
        write_and_reopen(test, f"{output}/test"),
    )


def _build_examples(hours: DataFrame, encoder: RentalEncoder) -> DataFrame:
    return hours.select(
        "record_id",
        F.col("cnt").cast("double").alias("label"),
        encoder.vector().alias("linear_features"),
        F.array(*TREE_FIELDS).alias("tree_features"),
    )

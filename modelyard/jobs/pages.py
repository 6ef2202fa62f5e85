"""Convert crawled page records into labelled feature vectors.

A page is scorable if it has 22 features, each a finite number or the missing-value marker ``?``. It is usable for
training if it is also labelled 0 (ephemeral) or 1 (evergreen).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import constant_array
from modelyard.functions.draws import md5_uniform
from modelyard.functions.parsing import DECIMAL_PATTERN, matches, unquote
from modelyard.functions.vectors import clip_negative, norm, unit_vector
from modelyard.operators.encoding import OneHot
from modelyard.operators.metrics import auc_metrics
from modelyard.operators.sampling import (
    check_split,
    complement,
    part,
    random_split,
    split_name,
)
from modelyard.operators.scaling import Standardizer
from modelyard.operators.statistics import vector_summary
from modelyard.plans.frames import repartition_scan, with_columns_evaluated_once
from modelyard.plans.shared import materialize
from modelyard.sources.sinks import write_and_reopen, write_tables
from modelyard.sources.tables import TablePaths, bad_input_lines, read_table

N_FEATURES = 22
MISSING_MARK = "?"
HOLDOUT = {"train": 0.6, "test": 0.4}
HOLDOUT_SEED = 123
MEDIAN_ACCURACY = 10_000


def parse_pages(records: DataFrame, missing: float = 0.0) -> DataFrame:
    """Unquote and cast all records. ``features`` is null for unscorable pages; ``label`` is null unless 0 or 1."""

    def parse_feature(text: Column) -> Column:
        is_number = matches(text, f" *+{DECIMAL_PATTERN} *+")
        return F.when(text == MISSING_MARK, missing).when(
            is_number, text.try_cast("double")
        )

    parsed = with_columns_evaluated_once(
        records, features=F.transform(F.transform("features", unquote), parse_feature)
    )
    # arrays_overlap returns null instead of false when the array contains a null.
    features_valid = ~F.arrays_overlap(
        "features", constant_array([math.inf, -math.inf])
    )
    label = unquote(F.col("label"))
    return parsed.select(
        "page_id",
        F.coalesce(unquote(F.col("category")), F.lit(MISSING_MARK)).alias("category"),
        F.when(label == "1", 1).when(label == "0", 0).alias("label"),
        F.when(
            (F.size("features") == N_FEATURES) & features_valid, F.col("features")
        ).alias("features"),
    )


def read_pages(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Read usable pages as ``(page_id, category, label, features)``, filling missing feature values with 0."""
    return parse_pages(
        repartition_scan(read_table(spark, tables, "page_records"), "page_id")
    ).dropna()


def quarantine_unusable_pages(
    spark: SparkSession, tables: TablePaths, pages: DataFrame, output: str
) -> None:
    """Write the raw records that are not in the usable ``pages``, along with usable and unusable row counts."""
    records = read_table(spark, tables, "page_records")
    unusable = write_and_reopen(
        complement(records, pages, "page_id"), f"{output}/unusable"
    )
    counts = pages.agg(F.count("*").alias("n_usable")).withColumn(
        "n_unusable", unusable.agg(F.count("*")).scalar()
    )
    write_tables(output, counts=counts, **bad_input_lines(spark, tables))


@dataclass(frozen=True)
class PageEncoder:
    """Feature encoder that prepends optional one-hot category columns and standardizes every column."""

    categories: OneHot
    scaler: Standardizer

    @classmethod
    def fit(cls, pages: DataFrame, with_category: bool = True) -> "PageEncoder":
        """Fit the category dictionary, means and standard deviations on the given pages."""
        categories = (
            OneHot.fit(pages, ["category"]) if with_category else OneHot({}, "string")
        )
        unscaled = F.concat(categories.vector(), "features")
        return cls(
            categories, Standardizer.fit(pages, unscaled, categories.width + N_FEATURES)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PageEncoder":
        """Load an encoder written by :meth:`save`."""
        categories = spark.read.parquet(f"{folder}/categories")
        scaling = spark.read.parquet(f"{folder}/scaling")
        return cls(OneHot.from_table(categories), Standardizer.from_table(scaling))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the category dictionary and scaling parameters as Parquet tables."""
        write_tables(
            folder,
            categories=self.categories.to_table(spark),
            scaling=self.scaler.to_table(spark),
        )

    @property
    def width(self) -> int:
        """The length of the encoded feature vector."""
        return self.categories.width + N_FEATURES

    def vector(self) -> Column:
        """Return the encoded feature vector, or null if the page is not scorable."""
        return self.scaler.apply(F.concat(self.categories.vector(), "features"))


def page_features(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return usable pages with their features, plus a copy with negative values clipped to 0 for naive Bayes."""
    return read_pages(spark, tables).withColumn(
        "clipped", clip_negative(F.col("features"))
    )


def unusable_pages(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return the records excluded from training, with flags for invalid labels and invalid features."""
    pages = parse_pages(
        repartition_scan(read_table(spark, tables, "page_records"), "page_id")
    )
    bad_label = F.col("label").isNull()
    bad_features = F.col("features").isNull()
    error_flags = {"bad_label": bad_label, "bad_features": bad_features}
    return (
        pages.filter(bad_label | bad_features)
        .withColumns(error_flags)
        .select("page_id", *error_flags)
    )


def page_feature_summary(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute the mean, min, max, sample variance and non-zero count of each feature."""
    return vector_summary(read_pages(spark, tables), "features")


def page_features_standardized(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Encode each usable page as a standardized vector of one-hot category columns and features."""
    pages = materialize(read_pages(spark, tables))
    return pages.select(
        "page_id", "label", PageEncoder.fit(pages).vector().alias("scaled")
    )


def page_features_unit_norm(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return each usable page's L2-normalized feature vector and its original norm."""
    pages = read_pages(spark, tables)
    features = F.col("features")
    return pages.select(
        "page_id", norm(features).alias("norm"), unit_vector(features).alias("unit")
    )


def approx_feature_medians(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute each feature's approximate median for imputation, using non-missing values from all scorable pages."""
    pages = parse_pages(
        repartition_scan(read_table(spark, tables, "page_records"), "page_id"),
        missing=math.nan,
    )
    non_missing_value = F.when(~F.isnan("value"), F.col("value"))
    return (
        pages.select(F.posexplode("features").alias("feature_idx", "value"))
        .groupBy("feature_idx")
        .agg(
            F.count(non_missing_value).alias("n_values"),
            F.count_if(F.isnan("value")).alias("n_missing"),
            F.percentile_approx(non_missing_value, 0.5, MEDIAN_ACCURACY).alias(
                "approx_median"
            ),
        )
    )


def score_curve_areas(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Compute exact ROC and precision-recall AUC for each feature, using its value as the evergreen score."""
    scores = read_pages(spark, tables).select(
        "label", F.posexplode("features").alias("feature_idx", "score")
    )
    return auc_metrics(scores, ["feature_idx"], "score").drop("cutoff_auc")


def page_random_split(
    spark: SparkSession, tables: TablePaths, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Return each record's hash-based random value and its assignment in a deterministic 60/40 train/test split."""
    random_values = read_table(spark, tables, "page_records").select(
        "page_id", md5_uniform(seed, "page_id").alias("draw")
    )
    return random_values.withColumn("split", split_name(F.col("draw"), HOLDOUT))


def run(spark: SparkSession, tables: TablePaths, output: str) -> None:
    """Clean the records, quarantine unusable ones, and write statistics, the encoder and the train/test splits."""
    pages = write_and_reopen(page_features(spark, tables), f"{output}/features")
    quarantine_unusable_pages(spark, tables, pages, output)
    encoder = PageEncoder.fit(pages)
    encoder.save(spark, f"{output}/encoder")
    write_tables(
        output,
        summary=vector_summary(pages, "features"),
        standardized=pages.select("page_id", "label", encoder.vector().alias("scaled")),
    )
    records = read_table(spark, tables, "page_records")
    split_records = random_split(records, "page_id", HOLDOUT, HOLDOUT_SEED)
    check_split(
        records,
        *[
            write_and_reopen(part(split_records, split), f"{output}/{split}")
            for split in HOLDOUT
        ],
    )

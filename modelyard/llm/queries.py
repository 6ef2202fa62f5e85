"""Corpus queries that run the operators with production settings on ``documents``, ``labels`` and ``pages``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.exact_dedup import dedup_new_files
from modelyard.llm.html_extraction import (
    extract_main_text,
    label_pages_from_markup,
    fit_token_weights,
)
from modelyard.llm.line_dedup import dedup_lines
from modelyard.llm.mixing import plan_mix
from modelyard.llm.near_dedup import near_duplicate_groups
from modelyard.llm.packing import pack_pieces
from modelyard.llm.quality_classifier import (
    MAX_TRAINING_ROWS,
    fit_quality_model,
    score_quality,
    with_features,
)
from modelyard.llm.quality_rules import BASE_RULES, apply_quality_rules
from modelyard.llm.suffix_dedup import remove_repeated_passages
from modelyard.llm.tokenizing import tokenize_pieces
from modelyard.plans.frames import repartition_scan
from modelyard.plans.shared import new_scratch_path, store
from modelyard.sources.tables import TablePaths, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string, html string",
}
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
N_FOLDS = 5


def read_corpus_table(spark: SparkSession, tables: TablePaths, name: str) -> DataFrame:
    """Read the named Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables, name))


def near_duplicates(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the smallest id in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 3.
    """
    groups = near_duplicate_groups(_read_texts(spark, tables))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "group_size", "kept")


def quality_scores(
    spark: SparkSession, tables: TablePaths, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train a quality classifier and score every document. One of five folds, assigned by id checksum, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0
    features = store(
        with_features(_read_texts(spark, tables)).drop("text"), "quality_features"
    )
    labels = (
        read_corpus_table(spark, tables, "labels")
        .filter(~held_out)
        .withColumnRenamed("quality", "label")
    )
    model = fit_quality_model(
        features.join(labels.distinct(), "doc_id"), max_training_rows
    )
    return score_quality(features, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document counts and a hash of the remaining bytes."""
    deduped = remove_repeated_passages(_read_texts(spark, tables))
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(_read_texts(spark, tables))


def exact_duplicates(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Ingest ``documents`` as a stream and return each document's exact-duplicate group."""
    return dedup_new_files(
        spark, table_path(tables, "documents"), new_scratch_path(spark, "exact_dedup")
    ).drop("locator")


def packed_sequences(
    spark: SparkSession, tables: TablePaths, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of every piece."""
    return packing_manifest(_read_texts(spark, tables), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with token ids replaced by a checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, by_word=True)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return each document's main text statistics, its failed quality rules, and whether it is kept."""
    evaluated = apply_quality_rules(read_corpus_table(spark, tables, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, base_failed, "kept", "failed_rules")


def page_texts(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Extract each page's main text, using token weights fitted on pages whose markup identifies the article."""
    pages = repartition_scan(read_corpus_table(spark, tables, "pages"))
    extracted = extract_main_text(
        pages, fit_token_weights(label_pages_from_markup(pages))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return how many words each document contributes to a mix whose source weights cycle through 5, 2 and 1."""
    mix = plan_mix(read_corpus_table(spark, tables, "documents"), SOURCE_WEIGHTS)
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def _read_texts(spark: SparkSession, tables: TablePaths) -> DataFrame:
    return repartition_scan(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    )

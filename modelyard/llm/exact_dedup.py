"""Streaming exact deduplication of documents, with state that persists across micro-batches and restarts.

State is stored in RocksDB and never expires. It maps each digest to the id and locator (file and row index) of the
first document seen with that digest, and contains no text. When a digest recurs, both texts are fetched by locator
and compared byte by byte, so hash collisions cannot affect the result.
"""

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.rows import SPACE, text_or_empty
from modelyard.plans.joins import salted_join
from modelyard.plans.shared import store
from modelyard.session import overridden
from modelyard.streaming.sinks import BatchLog, run_available_now

DOCUMENT_SCHEMA = "doc_id bigint, text string"
DIGEST_CHARS = 64
LEDGER_SCHEMA = (
    "doc_id bigint, locator struct<file: string, row: bigint>, text_sha256 string, "
    "digest string, first_id bigint, variant string"
)
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Matches any whitespace run that is not already a single space.
IRREGULAR_WHITESPACE_PATTERN = rf"{SPACE}(?:{SPACE}+|(?<! ))"


def dedup_new_files(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    batch_bytes: int = 2**36,
    digest_chars: int = DIGEST_CHARS,
) -> DataFrame:
    """Incrementally ingest new Parquet files from ``inbox`` and return :func:`read_duplicate_groups`.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Every input
    row gets one row in ``<output_dir>/ledger``, and state is checkpointed to ``<output_dir>/progress``, so an
    interrupted run resumes with exactly-once semantics. Files are read in micro-batches of about ``batch_bytes`` and
    must stay in place because the state references them. State is keyed by the first ``digest_chars`` hex digits of
    the SHA-256; a shorter prefix reduces state size without changing the result.

    Null text is treated as empty, and long texts are compared in full. Duplicate rows are recorded separately. Empty
    input yields no rows, and only the ``doc_id`` and ``text`` columns are read.
    """
    reader = spark.readStream.schema(DOCUMENT_SCHEMA).option(
        "maxBytesPerTrigger", batch_bytes
    )
    incoming = (
        reader.parquet(_path_to_glob(inbox))
        .select(
            "doc_id",
            _row_locator().alias("locator"),
            F.sha2(_normalised_text(), 256).alias("text_sha256"),
        )
        .withColumn("digest", F.left("text_sha256", F.lit(digest_chars)))
    )
    # Partial aggregation handles skew: even a digest shared by a third of all rows shuffles only one row per task.
    earliest = F.min(F.struct("batch_time", "doc_id", "locator")).alias("holder")
    first_seen = (
        incoming.withColumn("batch_time", F.current_timestamp())
        .groupBy("digest")
        .agg(earliest)
    )
    changes = incoming.unionByName(first_seen, allowMissingColumns=True)

    missing_config = {
        name: value
        for name, value in STATE_STORE_CONFIG.items()
        if spark.conf.get(name, None) is None
    }
    with overridden(spark, missing_config):
        writer = (
            _open_ledger(output_dir)
            .writer(changes, partial(_build_ledger_rows, inbox=inbox))
            .outputMode("update")
        )
        run_available_now(spark, writer, f"{output_dir}/progress")
    return read_duplicate_groups(spark, output_dir)


def read_duplicate_groups(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256, locator)`` for every document ingested so far.

    Each duplicate group keeps exactly one row: the one with the smallest id, regardless of arrival order. Null ids
    sort last, and ties are broken by file and row index.
    """
    ledger = (
        _open_ledger(output_dir)
        .read(spark)
        .withColumn("group", F.struct("digest", "variant"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "locator")
    groups = ledger.groupBy("group").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("count")
    )
    duplicate_groups = store(groups.filter(F.col("count") > 1), "copied_texts")
    canonical = F.coalesce("keeper", sort_key)
    return salted_join(
        ledger, duplicate_groups, "group", counts=duplicate_groups
    ).select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
        (canonical["locator"] == F.col("locator")).alias("kept"),
        "text_sha256",
        "locator",
    )


def read_deduplicated_documents(
    spark: SparkSession, inbox: str, output_dir: str
) -> DataFrame:
    """Return the id and original text of every document that :func:`read_duplicate_groups` marks as kept."""
    retained_locators = (
        read_duplicate_groups(spark, output_dir).filter("kept").select("locator")
    )
    documents = (
        spark.read.schema(DOCUMENT_SCHEMA)
        .parquet(inbox)
        .select("*", _row_locator().alias("locator"))
    )
    return documents.join(retained_locators, "locator", "left_semi").drop("locator")


def _build_ledger_rows(batch: DataFrame, inbox: str) -> DataFrame:
    """Build a micro-batch's ledger rows. Text that differs from the first seen for its digest goes in ``variant``."""
    changes = store(batch, "arrivals")
    first_seen = changes.filter(F.col("holder").isNotNull()).select("digest", "holder")
    incoming = store(
        salted_join(
            changes.filter(F.col("holder").isNull()).drop("holder"),
            first_seen,
            "digest",
        ),
        "matches",
    )
    candidates = incoming.select(
        "locator", F.col("holder.locator").alias("held_at")
    ).filter("locator != held_at")
    ledger = incoming.join(_find_text_variants(candidates, inbox), "locator", "left")
    first_id = F.col("holder.doc_id").alias("first_id")
    return ledger.select(
        "doc_id", "locator", "text_sha256", "digest", first_id, "variant"
    )


def _find_text_variants(candidates: DataFrame, inbox: str) -> DataFrame:
    """Return ``(locator, variant)`` for candidates that are hash collisions, reading only the referenced files."""
    locators = candidates.select(
        F.explode(F.array("locator", "held_at")).alias("locator")
    ).distinct()
    files = locators.agg(F.collect_set("locator.file")).first()[0]
    documents = candidates.sparkSession.read.schema(DOCUMENT_SCHEMA).parquet(inbox)
    rows = documents.filter(F.col("_metadata.file_path").isin(files)).select(
        _row_locator().alias("locator"), "text"
    )
    texts = store(
        rows.join(locators, "locator", "left_semi").select(
            "locator", _normalised_text().alias("text")
        ),
        "hit_texts",
    )

    originals = texts.select(
        F.col("locator").alias("held_at"), F.col("text").alias("original")
    )
    text_pairs = salted_join(
        candidates.join(texts, "locator"),
        originals,
        "held_at",
        counts=candidates.groupBy("held_at").count(),
    )
    missing_error = F.raise_error(
        F.concat(
            F.lit("cannot compare with an earlier document in "), F.col("held_at.file")
        )
    )
    collisions = text_pairs.filter(
        F.col("text") != F.coalesce("original", missing_error)
    )
    return collisions.select("locator", F.col("text").alias("variant"))


def _open_ledger(output_dir: str) -> BatchLog:
    return BatchLog(f"{output_dir}/ledger", LEDGER_SCHEMA)


def _normalised_text() -> Column:
    return F.regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " ")


def _row_locator() -> Column:
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def _path_to_glob(path: str) -> str:
    """Return a glob matching only this path, since the streaming file source accepts a single file only as a glob."""
    return re.sub(r"\.parquet$", ".{parquet}", path)

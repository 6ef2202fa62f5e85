"""Document join keys, so that narrow results can be computed separately from the texts and joined back."""

import re
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Including the text hash in the key keeps documents identifiable when ids are null or duplicated.
KEY = ("doc_id", "text_hash")
KEY_SCHEMA = "doc_id bigint, text_hash bigint"
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
UNHASHABLE_TYPE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def key_columns() -> list[Column]:
    """Return the :data:`KEY` column expressions for a DataFrame of documents."""
    return [value.alias(name) for name, value in zip(KEY, _key_values())]


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work_{suffix}") not in existing
    )


def join_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``results`` to ``docs`` on :data:`KEY` as one struct column. Return the DataFrame and that column's name."""
    result_col = temp_column_name(docs)
    doc_id, text_hash = _key_values()
    condition = doc_id.eqNullSafe(F.col(result_col)["doc_id"]) & (
        text_hash == F.col(result_col)["text_hash"]
    )
    return (
        docs.join(results.select(F.struct("*").alias(result_col)), condition, how),
        result_col,
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add or replace one column per field of an expensive struct expression, evaluating it once per row.

    The struct is emitted by a single-row generator because Catalyst would inline a projection into every filter on it.
    """
    temp_col = temp_column_name(df)
    with_struct = df.withColumn(temp_col, F.explode(F.array(struct_expr)))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def deduplicate_docs(docs: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by id, text and ``extra_keys``. Each task drops its local duplicates before the shuffle."""
    return _deduplicate_by_keys(docs, *_key_values(), *extra_keys)


def select_docs_by_key(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per :data:`KEY` in ``wanted``. The deduplication and the join share one shuffle."""
    # Key types must match even in nullability, or the join would add a cast and shuffle the texts again.
    doc_key, wanted_key = (
        F.struct(*key).cast(f"struct<{KEY_SCHEMA}>") for key in (key_columns(), KEY)
    )
    key_col = temp_column_name(docs)
    deduped = _deduplicate_by_keys(docs.withColumn(key_col, doc_key), key_col)
    return deduped.join(
        wanted.select(wanted_key.alias(key_col)).distinct(), key_col
    ).drop(key_col)


def _deduplicate_by_keys(docs: DataFrame, *keys: Column | str) -> DataFrame:
    """Keep one row per key, breaking ties by a hash of the other columns so that task retries are deterministic."""
    hash_cols = [
        name
        for name, data_type in docs.dtypes
        if name != "text" and not UNHASHABLE_TYPE.search(data_type)
    ]
    window = Window.partitionBy(*keys).orderBy(
        F.xxhash64(*[f"`{name.replace('`', '``')}`" for name in hash_cols])
    )
    rank_col = temp_column_name(docs)
    return (
        docs.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def _key_values() -> tuple[Column, Column]:
    return F.col("doc_id").cast("bigint"), F.xxhash64(text_or_empty())

"""Joins between a large fact table with skewed keys and a dimension table with one row per key."""

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from modelyard.plans.shared import materialize

BROADCAST_SETTING = "spark.modelyard.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
PORTIONS_PER_PARTITION = 8
WORD_BYTES = 8


@dataclass(frozen=True)
class Dimension:
    """A lookup table with its join key and join type. Its size is measured once and reused across joins."""

    rows: DataFrame
    key: str
    how: str = "left"

    @cached_property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return fits_broadcast(self.rows)


def lookup_all(facts: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Join several dimensions like chained :func:`lookup` calls, but compute ``facts`` only once.

    If any dimension needs a shuffle, ``facts`` is materialized and used to detect hot keys for all joins.
    Shuffle joins run first to avoid shuffling the columns of the broadcast dimensions.
    """
    if not all(dimension.is_small for dimension in dimensions):
        facts = materialize(facts)
    joined = facts
    for dimension in sorted(dimensions, key=lambda dimension: dimension.is_small):
        rows = dimension.rows
        key = dimension.key
        how = dimension.how
        if dimension.is_small:
            joined = joined.join(F.broadcast(rows), key, how)
        else:
            joined = salted_join(joined, rows, key, how, facts.groupBy(key).count())
    return joined


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one or a few rows per key, as an inner, left, semi or anti join.

    If the dimension's measured size is within ``spark.modelyard.broadcastBytes``, it is broadcast to avoid
    shuffling ``facts``; otherwise :func:`salted_join` is used. Materialize an expensive dimension beforehand.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    return salted_join(facts, dimension, key, how, counts)


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the DataFrame's measured size is within ``spark.modelyard.broadcastBytes``."""
    return measured_bytes(frame) <= broadcast_bound(frame.sparkSession)


def broadcast_bound(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join with salting, limiting each salted key to a small fraction of an average fact partition.

    A hot key above that limit is split across several salts, and its dimension row is replicated for each. There can
    be only a few hot keys per shuffle partition, which bounds the broadcast list. The salt is a hash of the row's
    values and input partition ID, so it spreads duplicate rows too and is deterministic across task retries.

    ``counts`` optionally provides precomputed ``(key, count)`` rows for ``facts`` and only affects salting. Without
    it, ``facts`` is read twice (once for the keys only), so materialize it first if it is expensive to compute.
    """
    n_buckets = PORTIONS_PER_PARTITION * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if counts is None:
        counts = facts.groupBy(key).count()
    bucket_size = counts.agg(F.sum("count") / n_buckets).scalar()
    salts = counts.select(
        key,
        F.ceil(F.col("count") / F.greatest(bucket_size, F.lit(1)))
        .cast("int")
        .alias("_salts"),
    )
    hot_keys = materialize(
        salts.filter(F.col("_salts") > 1).withColumnRenamed(key, "_hot_key")
    )

    def with_salt_count(frame: DataFrame) -> DataFrame:
        joined = frame.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined.drop("_hot_key").fillna({"_salts": 1})

    hashable_cols = [
        name for name, data_type in facts.dtypes if "map<" not in data_type
    ]
    salt = F.when(
        F.col("_salts") > 1,
        F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), "_salts"),
    ).otherwise(0)
    salted_facts = with_salt_count(facts).withColumn("_salt", salt)
    salted_dim = with_salt_count(dimension).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        salted_facts.drop("_salts")
        .join(salted_dim.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def measured_bytes(frame: DataFrame) -> int:
    """Return the DataFrame's uncompressed size in bytes, computed from the data rather than plan statistics."""
    row_bytes = reduce(
        add, (_value_bytes(frame[field.name], field.dataType) for field in frame.schema)
    )
    return frame.agg(F.sum(row_bytes)).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(value).cast("bigint") * WORD_BYTES
    elif isinstance(data_type, (ArrayType, MapType, StructType)):
        payload_bytes = F.octet_length(F.to_json(value)).cast("bigint") * WORD_BYTES
    else:
        payload_bytes = F.lit(0)
    return F.coalesce(payload_bytes, F.lit(0)).cast("bigint") + 2 * WORD_BYTES

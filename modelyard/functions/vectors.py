"""Arithmetic on ``array<double>`` columns."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.columns import is_finite, let


def total(vector: Column) -> Column:
    """Sum the elements of the vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def elementwise_product(left: Column, right: Column) -> Column:
    """Multiply two vectors element-wise."""
    return F.zip_with(left, right, lambda a, b: a * b)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product."""
    return total(elementwise_product(left, right))


def norm(vector: Column) -> Column:
    """Compute the L2 norm, avoiding overflow and underflow from squaring the elements."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))


def unit_vector(vector: Column) -> Column:
    """Normalise the vector to unit length. A zero vector is returned unchanged."""
    return let(
        norm(vector),
        lambda length: F.when(length == 0, vector).otherwise(
            F.transform(vector, lambda x: x / length)
        ),
    )


def cosine(left: Column, right: Column) -> Column:
    """Compute the cosine similarity, or null if either vector is zero."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))


def elementwise_abs(vector: Column) -> Column:
    """Return the absolute value of each element."""
    return F.transform(vector, lambda x: F.abs(x))


def max_diff_ignoring_sign(left: Column, right: Column) -> Column:
    """Return the maximum element-wise difference between absolute values, or infinity if the sizes differ."""
    diffs = F.zip_with(left, right, lambda a, b: F.abs(F.abs(a) - F.abs(b)))
    return F.when(
        F.size(left) == F.size(right), F.coalesce(F.array_max(diffs), F.lit(0.0))
    ).otherwise(float("inf"))


def clip_negative(vector: Column) -> Column:
    """Clip negative elements to 0."""
    return F.transform(vector, lambda x: F.greatest(F.lit(0.0), x))


def all_finite(vector: Column) -> Column:
    """Return whether the vector has no NaN or infinite values. Null elements are ignored."""
    return F.coalesce(
        is_finite(F.array_min(vector)) & is_finite(F.array_max(vector)), F.lit(True)
    )


def is_complete(vector: Column, size: int) -> Column:
    """Return whether the vector has exactly ``size`` elements, all non-null and finite."""
    nulls_first = F.sort_array(vector)
    return (
        (F.size(vector) == size)
        & F.get(nulls_first, 0).isNotNull()
        & all_finite(vector)
    )


def is_zero(vector: Column) -> Column:
    """Return whether every element is 0."""
    return (F.array_min(vector) == 0) & (F.array_max(vector) == 0)


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a ``pyspark.ml`` sparse vector from ascending 0-based indices and their values.

    Spark cannot cast a struct to ``VectorUDT``, but ``from_json`` can build one without leaving the JVM.
    """
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(fields.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]

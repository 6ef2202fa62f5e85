"""Building blocks for the other column expressions."""

import json
import sys
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it, even inside array lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_runs(
    array: Column, key: Callable[[Column], Column], agg_fn: Callable[..., Column]
) -> Column:
    """Apply ``agg_fn(array, start, end)`` to each run of consecutive elements with the same non-null key."""

    def aggregate_runs(elements: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~key(F.get(elements, index - 1)).eqNullSafe(
                key(F.get(elements, index))
            )

        def aggregate_slices(offsets: Column) -> Column:
            return F.transform(
                F.slice(offsets, 2, F.size(offsets)),
                lambda end, i: agg_fn(elements, offsets[i], end),
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(elements)), is_boundary),
            aggregate_slices,
        )

    return let(array, aggregate_runs)


def constant_array(
    values: Sequence | np.ndarray, element_type: str = "double"
) -> Column:
    """Build an array literal without the per-element JVM calls that ``lit`` makes."""
    value_list = values.tolist() if isinstance(values, np.ndarray) else list(values)
    return F.from_json(F.lit(json.dumps(value_list)), f"array<{element_type}>")


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities, and null for null input. Spark orders NaN above every number."""
    return F.abs(number) <= sys.float_info.max


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Exact integer division of a non-negative whole number, without a detour through doubles."""
    return F.call_function("div", dividend, F.lit(divisor))

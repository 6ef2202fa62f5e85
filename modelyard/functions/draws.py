"""Deterministic random draws that depend only on a seed and the row key.

Spark's seeded samplers depend on row partitioning and ordering. These hash-based draws produce the same sample
across file layout changes, task retries and executor loss.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_HASH_VALUES = 2**32


def md5_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) from the MD5 of ``seed:key``, reproducible outside Spark."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), *keys))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / NUM_HASH_VALUES


def fast_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1). Much faster than :func:`md5_uniform` and accepts keys of any type."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 32) / NUM_HASH_VALUES


def poisson_inverse_cdf(draw: Column, mean: float) -> Column:
    """Convert a uniform draw to a Poisson count using inverse transform sampling."""
    if not 0 <= mean <= 100:
        raise ValueError(f"the mean must lie between 0 and 100, not {mean}")
    count = 0
    cdf = pmf = math.exp(-mean)
    cases = F.when(draw < cdf, 0)
    while cdf < 1 - 1 / NUM_HASH_VALUES:
        count += 1
        pmf *= mean / count
        cdf += pmf
        cases = cases.when(draw < cdf, count)
    return cases.otherwise(count + 1)

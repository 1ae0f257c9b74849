"""Deterministic random sampling based on row keys.

``rand`` depends on partitioning and row order, so a task retried on another executor can produce
different values. These functions hash a key instead, which makes the results reproducible.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

_MANTISSA_BITS = 53
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))


def uniform_draw(seed: int | str, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1), independent across keys and seeds."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _MANTISSA_BITS)
    return bits * 2.0**-_MANTISSA_BITS


def poisson_count(uniform: Column) -> Column:
    """Convert a uniform draw to a Poisson count with mean 1 using the inverse CDF."""
    count = when(uniform < _POISSON_CDF[0], 0)
    for k, bound in enumerate(_POISSON_CDF[1:], start=1):
        count = count.when(uniform < bound, k)
    return count.otherwise(len(_POISSON_CDF))

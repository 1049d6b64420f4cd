"""Deterministic random values derived from a seed, a row number and a column name.

``rand`` depends on partitioning, so a task retry or a different cluster could produce other rows.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    floor,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class RandomStreams:
    """Independent random samples for each value of ``row``, with a separate stream per ``name``."""

    row: Column
    seed: int

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample a double uniformly from ``[low, high)``."""
        bits = xxhash64(lit(self.seed), self.row, lit(name))
        fraction = shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )
        return low + fraction * (high - low)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return low + floor(self.uniform(name) * (high - low + 1))

    def normal(self, name: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(1 - self.uniform(f"{name}.radius")))
        return mean + stddev * radius * cos(self.uniform(f"{name}.angle", 0, math.tau))

    def poisson(self, name: str, mean: float) -> Column:
        """Sample from a Poisson distribution with a small mean using inverse transform sampling."""
        outcomes = range(math.ceil(mean + 12 * math.sqrt(mean)))
        cdf = accumulate(
            math.exp(-mean) * mean**n / math.factorial(n) for n in outcomes
        )
        sample = self.uniform(name)
        return reduce(add, [(sample >= threshold).cast("long") for threshold in cdf])

"""Vector column checks that avoid higher-order functions so they remain eligible for codegen."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, coalesce, lit


def all_finite(vector: Column | str) -> Column:
    """Check whether the vector is non-empty and has no null, NaN or infinite elements."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    no_nan_or_null = ~array_contains(vector, lit(math.nan).cast("float"))
    bounded = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return coalesce(no_nan_or_null & bounded, lit(False))


def all_zero(vector: Column | str) -> Column:
    """Check whether every element is zero. A zero vector has no direction to compare."""
    return (array_max(vector) == 0) & (array_min(vector) == 0)

"""Exact sums and means of fixed-point values.

Sums of doubles depend on the order in which partitions finish, and rounding can amplify that error
to whole cents. Rounded values are therefore summed as integer multiples of their smallest unit.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, nullifzero, rint, when


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


@dataclass(frozen=True)
class FixedPoint:
    """A fixed-point column that stores the value ``units / 10**scale`` as the integer ``units``."""

    units: Column
    scale: int

    @classmethod
    def of(cls, value: Column, scale: int) -> "FixedPoint":
        """Convert a double with at most ``scale`` decimal places to its exact fixed-point value."""
        return cls(rint(value * 10**scale).cast("long"), scale)

    def total(self) -> Column:
        """Aggregate: the sum in units, wide enough for any number of rows."""
        return F.sum(self.units.cast("decimal(38,0)"))

    def rounded_sum(self, places: int) -> Column:
        """Compute the exact sum, rounded half away from zero."""
        return F.round(self.total() / 10**self.scale, places).cast("double")

    def rounded_mean(self, places: int) -> Column:
        """Compute the exact mean, rounded half away from zero, or null if there are no values."""
        # Decimal division applies its own rounding, so add the half-unit offset and subtract the
        # remainder first to make the division exact.
        total = self.total()
        half = nullifzero(count(self.units)) * 10 ** (self.scale - places)
        numerator = total * 2 + when(total < 0, -half).otherwise(half)
        return ((numerator - numerator % (half * 2)) / (half * 2 * 10**places)).cast(
            "double"
        )

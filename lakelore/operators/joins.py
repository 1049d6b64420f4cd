"""Lookup table joins that stay parallel when join keys are skewed."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from lakelore.execution import materialize_with_broadcast_check

# Size of the key bitmap in 64-bit words, independent of the number of keys.
_BITMAP_WORDS = 2**17


def prefilter_by_key_hash(
    df: DataFrame, key_hash: Column, other_df: DataFrame, other_hash: Column
) -> DataFrame:
    """Drop most rows of ``df`` that have no matching key in ``other_df``, without shuffling ``df``.

    The 64-bit key hashes of ``other_df`` set bits in a broadcast bitmap of bounded size. There are
    no false negatives, but false positives are possible, so an exact join must follow.
    """

    def word_index(hashed: Column) -> Column:
        return pmod(shiftright(hashed, 6), lit(_BITMAP_WORDS))

    def bit_mask(hashed: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(hashed, 64).cast("int")
        )

    by_word = other_df.groupBy(word_index(other_hash).alias("_word"))
    bitmap = by_word.agg(bit_or(bit_mask(other_hash)).alias("_bits"))
    is_set = [
        word_index(key_hash) == col("_word"),
        col("_bits").bitwiseAND(bit_mask(key_hash)) != 0,
    ]
    return df.join(broadcast(bitmap), is_set, "semi")


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one row per key, flagged if small enough to broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize ``df`` to shared storage and check whether it can be broadcast."""
        return cls(*materialize_with_broadcast_check(df))

    def where(self, condition: Column | str) -> Self:
        """Return a copy filtered by ``condition``."""
        return replace(self, table=self.table.where(condition))

    def renamed(self, old: str, new: str) -> Self:
        """Return a copy with column ``old`` renamed to ``new``."""
        return replace(self, table=self.table.withColumnRenamed(old, new))

    def join(
        self,
        df: DataFrame,
        on: Mapping[str, Column],
        how: str = "left",
        salt: Column | None = None,
    ) -> DataFrame:
        """Add the table's non-key columns to ``df``, or filter ``df`` with a semi or anti join.

        ``on`` maps each key column of the table to an expression over ``df``; the join is null-safe.
        A table too large to broadcast is shuffled. For skewed keys, pass a ``salt`` that varies
        within a key. Each lookup row is then replicated only for the salts that occur with its key,
        at the cost of a second scan of the keys in ``df``.
        """
        suffix = uuid.uuid4().hex[:8]
        join_keys = {f"{name}_{suffix}": value for name, value in on.items()}
        table = self.table.withColumnsRenamed(dict(zip(on, join_keys)))
        if self.is_small:
            table = broadcast(table)
        elif salt is not None:
            num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            key_condition = [
                col(name).eqNullSafe(col(key)) for name, key in zip(on, join_keys)
            ]
            join_keys[f"salt_{suffix}"] = pmod(xxhash64(salt), lit(num_salts))
            salted_keys = df.select(
                *[value.alias(key) for key, value in join_keys.items()]
            ).distinct()
            table = salted_keys.join(self.table, key_condition).drop(*on)
        join_condition = [
            value.eqNullSafe(col(key)) for key, value in join_keys.items()
        ]
        return df.join(table, join_condition, how).drop(*join_keys)

"""Per-group ranking and running totals that stay parallel when group sizes are skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from lakelore.execution import prepare_lookup_table, materialize

RANGE_ROWS = 25_000
MAX_RANGES = 50_000

_DRAWS_PER_RANGE = 8


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the group limit in each task before the shuffle, so large groups don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order, 1, "_first").drop("_first")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def prune_top_n_candidates(
    df: DataFrame, keys: Sequence[str], value: str, n: int
) -> DataFrame:
    """Drop rows that cannot be in their group's top ``n`` by ``value``.

    Each group is split into buckets, and the ``n``-th largest bucket maximum is a lower bound for
    the top ``n`` values. This costs a narrow scan with a hash aggregate, and saves a subsequent
    :func:`top_n_per_group` from sorting nearly all rows.
    """
    bucket = pmod(monotonically_increasing_id(), lit(4 * n))
    lower_bounds = (
        df.withColumn("_lot", bucket)
        .groupBy(*keys, "_lot")
        .agg(F.max(value).alias("_best"))
        .groupBy(*keys)
        .agg(get(sort_array(collect_list("_best"), asc=False), n - 1).alias("_floor"))
    )
    is_candidate = isnull("_floor") | (col(value) >= col("_floor"))
    return (
        null_safe_join(df, prepare_lookup_table(lower_bounds), keys)
        .where(is_candidate)
        .drop("_floor")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column],
    range_rows: int | None = None,
) -> DataFrame:
    """Add running sums per group, row by row in ascending ``order`` with nulls first.

    A plain window would sort a whole group in one task. Instead, the table is range-partitioned by
    the sort order into ranges of about ``range_rows`` rows. Running sums are computed within each
    range, then offset by the group's totals from preceding ranges. The input is read several times
    and shuffled once, so pass a table scan or a materialized DataFrame.
    """

    def add_running_sums(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return input_df.withColumns(
            {name: F.sum(expr).over(window) for name, expr in totals.items()}
        )

    row_count = df.count()
    range_rows = range_rows or RANGE_ROWS
    if row_count <= range_rows:
        return add_running_sums(df, *keys)

    bucketed = with_range_bucket(
        df, [*map(col, keys), *order], max(range_rows, row_count / MAX_RANGES)
    )
    range_keys = ["_range", *keys]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(*range_keys)
        .agg(*[F.sum(expr).alias(name) for name, expr in totals.items()])
        .select(
            *range_keys,
            count("*").over(preceding).alias("_earlier"),
            struct(*[F.sum(name).over(preceding).alias(name) for name in totals]).alias(
                "_carry"
            ),
        )
        .where(col("_earlier") > 0)
    )
    # Only a range's first group can start in an earlier range, so at most one row per range is
    # broadcast.
    joined = null_safe_join(
        add_running_sums(bucketed, *range_keys), broadcast(offsets), range_keys, "left"
    )
    offset = col("_carry")
    adjusted_totals = {
        name: coalesce(offset[name] + col(name), name, offset[name]) for name in totals
    }
    return joined.withColumns(adjusted_totals).select(*df.columns, *totals)


def with_range_bucket(
    df: DataFrame, sort_key: Sequence[Column], range_rows: float
) -> DataFrame:
    """Add ``_range``, a bucket ID that increases with the sort key about every ``range_rows`` rows.

    Range boundaries are sampled once and embedded in the plan, so they are consistent across scans
    and task retries. ``repartitionByRange`` would resample them on each execution.
    """
    key = struct(*[column.alias(f"key_{i}") for i, column in enumerate(sort_key)])
    sample = df.select(key.alias("key")).sample(
        min(_DRAWS_PER_RANGE / range_rows, 1.0), seed=0
    )
    sample = sample.withColumn("tie", rand(1))
    sorted_sample = sort_array(collect_list(struct("key", "tie")))
    next_boundaries = F.slice("starts", 2, size("starts"))
    boundaries, has_duplicates = (
        sample.agg(sorted_sample.alias("drawn"))
        .select(
            F.filter("drawn", lambda _, i: (i + 1) % _DRAWS_PER_RANGE == 0).alias(
                "starts"
            )
        )
        .select(
            transform("starts", lambda boundary: to_json(boundary)),
            array_contains(
                zip_with("starts", next_boundaries, lambda a, b: a.key == b.key), True
            ),
        )
        .first()
    )

    # A duplicate boundary key has too many rows for one range. Spread them with a random
    # tiebreaker, materialized so that it is evaluated only once.
    if has_duplicates:
        df = materialize(df.withColumn("_tie", rand(2)))
    else:
        df = df.withColumn("_tie", lit(0.0))

    # Binary search with one projection per level, so that it runs as generated code.
    search_key = struct(key.alias("key"), col("_tie").alias("tie"))
    df = df.withColumns({"_place": search_key, "_range": lit(0)})
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = f"[{','.join(boundaries[2**level - 1 :: 2 ** (level + 1)])}]"
        pivot = get(from_json(lit(pivots), ArrayType(sample.schema)), "_range")
        next_bit = when(pivot <= col("_place"), 1).otherwise(0)
        df = df.withColumn("_range", col("_range") * 2 + next_bit)
    return df.drop("_place", "_tie")

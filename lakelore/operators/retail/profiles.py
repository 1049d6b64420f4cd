"""Summary statistics and chart data for numeric columns, excluding nulls, NaN and infinities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    transform,
    when,
    zeroifnull,
)

from lakelore.functions.numbers import finite_or_null
from lakelore.functions.text import format_two_decimals

BINS = 20
_STAT_FUNCTIONS = {"mean": avg, "stddev": stddev_samp, "min": F.min, "max": F.max}


def _column_statistics(column: str) -> Column:
    value = finite_or_null(col(column))
    return struct(
        lit(column).alias("column_name"),
        count(value).alias("value_count"),
        *[agg_func(value).alias(name) for name, agg_func in _STAT_FUNCTIONS.items()],
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one typed row per column with its count, mean, sample stddev, min and max."""
    return df.agg(array(*map(_column_statistics, columns)).alias("rows")).select(
        inline("rows")
    )


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``total_records`` and ``data_summary``, a line of stats per column."""

    def format_stats_line(row: Column) -> Column:
        formatted_stats = [format_two_decimals(row[name]) for name in _STAT_FUNCTIONS]
        return concat_ws(
            " ", row["column_name"], row["value_count"].cast("string"), *formatted_stats
        )

    return df.agg(
        count("*").alias("total_records"),
        array(*map(_column_statistics, columns)).alias("rows"),
    ).select(
        "total_records",
        array_join(transform("rows", format_stats_line), "\n").alias("data_summary"),
    )


def _min_max(column: str) -> Column:
    return struct(F.min(column).alias("low"), F.max(column).alias("high"))


def _bin_number(value_col: str, bounds_col: str, bins: int) -> Column:
    low = col(bounds_col)["low"]
    high = col(bounds_col)["high"]
    raw_bin = floor(bins * (col(value_col) - low) / (high - low)) + 1
    return when(low == high, 1).otherwise(least(raw_bin, lit(bins))).cast("int")


def histogram(df: DataFrame, columns: Sequence[str], bins: int = BINS) -> DataFrame:
    """Count each column's values in equal-width bins, including empty bins.

    The maximum falls in the last bin. All values of a constant column fall in the first bin.
    """
    value_structs = [
        struct(
            lit(column).alias("column_name"), finite_or_null(col(column)).alias("value")
        )
        for column in columns
    ]
    values = df.select(inline(array(*value_structs))).dropna()
    bounds = values.groupBy("column_name").agg(_min_max("value").alias("extent"))
    # Both broadcasts stay small at any input size: one row per column and one row per bin.
    counts = (
        values.join(broadcast(bounds), "column_name")
        .groupBy("column_name", _bin_number("value", "extent", bins).alias("bin"))
        .count()
    )
    low = col("extent.low")
    value_range = col("extent.high") - col("extent.low")
    return (
        bounds.withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .join(broadcast(counts), ["column_name", "bin"], "left")
        .select(
            "column_name",
            "bin",
            (low + (col("bin") - 1) * value_range / bins).alias("lower_edge"),
            (low + col("bin") * value_range / bins).alias("upper_edge"),
            zeroifnull("count").alias("count"),
        )
    )


def density_grid(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]], bins: int = BINS
) -> DataFrame:
    """Compute a 2D histogram of each column pair for scatter plots, omitting empty bins."""
    point_structs = [
        struct(
            lit(x).alias("x_column"),
            lit(y).alias("y_column"),
            finite_or_null(col(x)).alias("x"),
            finite_or_null(col(y)).alias("y"),
        )
        for x, y in column_pairs
    ]
    pair_key = ["x_column", "y_column"]
    points = df.select(inline(array(*point_structs))).dropna()
    bounds = points.groupBy(*pair_key).agg(
        _min_max("x").alias("xs"), _min_max("y").alias("ys")
    )
    # The bounds are safe to broadcast: one row per column pair.
    return (
        points.join(broadcast(bounds), pair_key)
        .groupBy(
            *pair_key,
            _bin_number("x", "xs", bins).alias("x_bin"),
            _bin_number("y", "ys", bins).alias("y_bin"),
        )
        .count()
    )

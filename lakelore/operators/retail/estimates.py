"""Approximate distinct counts and quantiles using mergeable sketches of fixed size per group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def quantile_estimates(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one named aggregate expression per quantile, all computed from the same sketch."""
    estimates = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]


def approx_amount_quantiles(enriched: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 purchase amounts for each state."""
    return enriched.groupBy("state").agg(
        count("total_amount").alias("amounts"),
        *quantile_estimates("total_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    )


def approx_unique_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customer counts per city, per state and overall.

    Sketches are built once per city, then merged for the state and overall levels.
    """
    customer_id = col("customer_id")
    # Hash the IDs first because the sketch would ignore an empty string.
    sketch = hll_sketch_agg(
        when(customer_id.isNotNull(), xxhash64(customer_id)), SKETCH_BITS
    )
    city_sketches = transactions.groupBy("state", "city").agg(
        count("*").alias("transactions"), sketch.alias("customers")
    )
    rollup_df = city_sketches.rollup("state", "city").agg(
        when(grouping("state") == 1, "all")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
        .alias("level"),
        F.sum("transactions").alias("transactions"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("unique_customers"),
    )
    # A rollup over empty input has no grand total row, so add a row of zeros in that case.
    zero_total_df = (
        transactions.limit(1)
        .agg(count("*").alias("transactions"))
        .where(col("transactions") == 0)
        .withColumns({"level": lit("all"), "unique_customers": col("transactions")})
    )
    return rollup_df.unionByName(zero_total_df, allowMissingColumns=True).select(
        "level", "state", "city", "transactions", "unique_customers"
    )

"""Per-state rankings and running totals that avoid sorting an entire state in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from lakelore.execution import prepare_lookup_table, materialize, run_concurrently
from lakelore.operators.ordering import (
    prune_top_n_candidates,
    null_safe_join,
    with_running_totals,
    top_n_per_group,
)
from lakelore.operators.retail.transactions import (
    HIGH_VALUE_THRESHOLD,
    exact_amount,
    filter_high_value,
)


def rank_largest(purchases: DataFrame, n: int = 3, rank: str = "rank") -> DataFrame:
    """Rank the ``n`` largest purchases in each state, breaking ties by ID."""
    tiebreakers = ("transaction_id", "customer_id", "customer_satisfaction")
    order_by = [desc("total_amount"), *map(asc_nulls_last, tiebreakers)]
    return top_n_per_group(purchases, ["state"], order_by, n, rank)


def largest_purchases(enriched: DataFrame, n: int = 3, rank: str = "rank") -> DataFrame:
    """Apply :func:`rank_largest` to a large table, pruning to top-N candidates before sorting."""
    return rank_largest(
        prune_top_n_candidates(enriched, ["state"], "total_amount", n), n, rank
    )


def top_customers_per_state(enriched: DataFrame, n: int = 3) -> DataFrame:
    """Return the customers with each state's largest single purchases. Customers may repeat."""
    rank = "customer_rank_in_state"
    return (
        largest_purchases(enriched, n, rank)
        .select("state", "customer_id", "total_amount", rank, "customer_satisfaction")
        .orderBy(asc_nulls_last("state"), rank)
    )


def top_spenders_per_state(enriched: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` customers in each state by total spending, rounded to cents."""
    spending = (
        enriched.where(col("customer_id").isNotNull() & col("total_amount").isNotNull())
        .groupBy("state", "customer_id")
        .agg(
            count("*").alias("transactions"),
            exact_amount().rounded_sum(2).alias("revenue"),
        )
    )
    ranked = top_n_per_group(spending, ["state"], [desc("revenue"), "customer_id"], n)
    return ranked.select("state", "rank", "customer_id", "transactions", "revenue")


def cumulative_revenue(enriched: DataFrame) -> DataFrame:
    """Compute each state's running revenue total in date order, with one row per purchase."""
    order_by = ["date", "transaction_id", "customer_id", "total_amount"]
    return with_running_totals(
        enriched.select("state", *order_by),
        ["state"],
        [*map(col, order_by)],
        {"position": lit(1), "cumulative_revenue": col("total_amount")},
    ).select("state", "position", *order_by, "cumulative_revenue")


def _state_averages(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("state").agg(
        exact_amount().rounded_mean(2).alias("state_avg_amount")
    )


def ranked_purchases(
    enriched: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD, limit: int = 15
) -> DataFrame:
    """Return the first ``limit`` rows of the per-state ranking of high-value purchases.

    The limit can be applied before ranking because any row that outranks a selected row is also
    selected. The averages still cover every high-value purchase in the state.
    """
    purchases = filter_high_value(enriched, threshold)
    order_by = [
        asc_nulls_last("state"),
        desc("total_amount"),
        asc_nulls_last("product"),
    ]
    rank = F.rank().over(Window.partitionBy("state").orderBy(desc("total_amount")))
    top_rows = (
        purchases.select("state", "product", "total_amount")
        .orderBy(*order_by)
        .limit(limit)
        .withColumn("rank_in_state", rank.cast("long"))
    )
    return (
        null_safe_join(top_rows, _state_averages(purchases), ["state"])
        .orderBy(*order_by)
        .limit(limit)
    )


def ranked_purchases_all(
    enriched: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return every high-value purchase with its rank within its state and the state average.

    Ties share a rank. Only the distinct amounts in each state are sorted. Their ranks are then
    joined back to the purchases, where adaptive query execution handles skew from common amounts.
    """
    purchases = filter_high_value(enriched, threshold)
    join_key = ["state", "total_amount"]
    amount_counts, averages = run_concurrently(
        enriched.sparkSession,
        lambda: materialize(purchases.groupBy(*join_key).agg(count("*").alias("tied"))),
        lambda: prepare_lookup_table(_state_averages(purchases)),
    )
    tie_count = col("tied")
    running_counts = with_running_totals(
        amount_counts, ["state"], [-col("total_amount")], {"at_least": tie_count}
    )
    ranks = running_counts.select(
        *join_key, (col("at_least") - tie_count + 1).alias("rank_in_state")
    )
    purchase_rows = purchases.select(
        "state", "product", "transaction_id", "total_amount"
    )
    return null_safe_join(
        null_safe_join(purchase_rows, ranks, join_key), averages, ["state"]
    )

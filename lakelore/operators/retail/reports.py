"""Grouped sales reports over enriched transactions.

Rows are not deduplicated. Grouping keys match exactly and null forms its own group. Sums and means
ignore nulls. Every report uses partial aggregation, so skewed keys add no extra cost.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    first,
    grouping,
    lit,
    make_date,
    monthname,
    months_between,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from lakelore.functions.numbers import finite_or_null
from lakelore.operators.retail.transactions import (
    format_customer_id,
    exact_amount,
    exact_satisfaction,
)

Report = Callable[[DataFrame], DataFrame]


def row_count(name: str = "transactions") -> Column:
    """Aggregate: the number of rows."""
    return count("*").alias(name)


def revenue(name: str = "revenue") -> Column:
    """Return an aggregate expression for the unrounded sum of ``total_amount``."""
    return F.sum("total_amount").alias(name)


def satisfaction(name: str = "satisfaction") -> Column:
    """Return an aggregate expression for the unrounded mean of ``customer_satisfaction``."""
    return avg("customer_satisfaction").alias(name)


def record_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``total_records``."""
    return df.agg(row_count("total_records"))


def customer_segments(enriched: DataFrame) -> DataFrame:
    """Aggregate revenue and satisfaction by age group and premium status, highest revenue first."""
    return (
        enriched.groupBy("age_group", "is_premium")
        .agg(
            row_count("transaction_count"),
            avg("total_amount").alias("avg_transaction"),
            revenue("total_revenue"),
            satisfaction("avg_satisfaction"),
        )
        .orderBy(desc("total_revenue"))
    )


def product_performance(enriched: DataFrame) -> DataFrame:
    """Aggregate sales metrics by product and category, highest revenue first."""
    return (
        enriched.groupBy("product", "category")
        .agg(
            row_count("sales_count"),
            revenue(),
            satisfaction(),
            F.sum("quantity").alias("units_sold"),
            avg("discount").alias("avg_discount"),
        )
        .withColumn("revenue_per_unit", try_divide("revenue", "units_sold"))
        .orderBy(desc("revenue"))
    )


def geographic_revenue(enriched: DataFrame) -> DataFrame:
    """Aggregate revenue and exact customer counts by state and city, highest revenue first."""
    return (
        enriched.groupBy("state", "city")
        .agg(
            row_count(),
            revenue(),
            count_distinct("customer_id").alias("unique_customers"),
            satisfaction("avg_satisfaction"),
        )
        .withColumn("revenue_per_customer", try_divide("revenue", "unique_customers"))
        .orderBy(desc("revenue"))
    )


def time_trends(enriched: DataFrame) -> DataFrame:
    """Aggregate revenue and satisfaction by month, in chronological order with null dates first."""
    return (
        enriched.groupBy("year", "quarter", "month")
        .agg(
            row_count(),
            revenue(),
            avg("total_amount").alias("avg_transaction_value"),
            satisfaction(),
        )
        .orderBy("year", "month")
    )


def channel_performance(enriched: DataFrame) -> DataFrame:
    """Aggregate sales metrics by channel and payment method, highest revenue first."""
    return (
        enriched.groupBy("channel", "payment_method")
        .agg(
            row_count(),
            revenue(),
            satisfaction(),
            avg("discount").alias("avg_discount"),
        )
        .orderBy(desc("revenue"))
    )


def daily_revenue(enriched: DataFrame) -> DataFrame:
    """Aggregate revenue and satisfaction by date and channel. Supports streaming DataFrames."""
    return enriched.groupBy("date", "channel").agg(
        row_count(), revenue(), satisfaction()
    )


def top_states(enriched: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top states by revenue, rounded to cents."""
    amount = exact_amount()
    return (
        enriched.groupBy("state")
        .agg(
            row_count(),
            amount.rounded_sum(2).alias("total_revenue"),
            amount.rounded_mean(2).alias("avg_transaction"),
        )
        .orderBy(desc("total_revenue"), asc_nulls_last("state"))
        .limit(limit)
    )


def top_products(enriched: DataFrame, limit: int = 8) -> DataFrame:
    """Return the top product and category pairs by revenue, rounded to cents."""
    return (
        enriched.groupBy("product", "category")
        .agg(
            row_count("sales_count"),
            exact_amount().rounded_sum(2).alias("revenue"),
            exact_satisfaction().rounded_mean(1).alias("avg_satisfaction"),
        )
        .orderBy(desc("revenue"), asc_nulls_last("product"), asc_nulls_last("category"))
        .limit(limit)
    )


def recent_months(enriched: DataFrame, limit: int = 6) -> DataFrame:
    """Return revenue and satisfaction for the latest months, newest first with null dates last."""
    return (
        enriched.groupBy("year", "month")
        .agg(
            monthname(make_date("year", "month", lit(1))).alias("month_name"),
            row_count(),
            exact_amount().rounded_sum(2).alias("revenue"),
            exact_satisfaction().rounded_mean(1).alias("satisfaction"),
        )
        .orderBy(desc("year"), desc("month"))
        .limit(limit)
    )


def state_summary(enriched: DataFrame) -> DataFrame:
    """Compute each state's totals and its most frequent product and channel in a single scan."""
    state = col("state")
    product = col("product")
    channel = col("channel")
    grouped = enriched.groupingSets(
        [[state, product], [state, channel]], state, product, channel
    )
    subtotals = grouped.agg(
        (grouping(product) == 1).alias("per_channel"),
        row_count(),
        revenue(),
        F.sum("customer_satisfaction").alias("score_total"),
        count("customer_satisfaction").alias("scores"),
    )

    def sum_measure(measure: str) -> Column:
        return F.sum(when(col("per_channel"), col(measure)))

    def most_frequent(dimension: Column) -> Column:
        sort_key = struct(-col("transactions"), dimension.alias("label"))
        return F.min(when(dimension.isNotNull(), sort_key))["label"]

    return subtotals.groupBy("state").agg(
        sum_measure("transactions").alias("transactions"),
        sum_measure("revenue").alias("revenue"),
        try_divide(sum_measure("score_total"), sum_measure("scores")).alias(
            "avg_satisfaction"
        ),
        most_frequent(product).alias("top_product"),
        most_frequent(channel).alias("top_channel"),
    )


def customer_value_profile(profiles: DataFrame, enriched: DataFrame) -> DataFrame:
    """Join customer profiles to their spending, pre-aggregated so that the join is one-to-one."""
    spending = enriched.groupBy(col("customer_id").alias("code")).agg(
        row_count(),
        revenue(),
        satisfaction("avg_satisfaction"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    keyed_profiles = profiles.withColumn("code", format_customer_id(col("customer_id")))
    return keyed_profiles.join(spending, "code", "left").select(
        "customer_id",
        "age",
        finite_or_null(col("income")).alias("income"),
        zeroifnull("transactions").alias("transactions"),
        "revenue",
        "avg_satisfaction",
        "first_date",
        "last_date",
    )


def cohort_retention(enriched: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase.

    Purchases are pre-aggregated, so each customer has at most one row per month.
    """
    customer_months = (
        enriched.dropna(subset=["date", "customer_id"])
        .groupBy("customer_id", trunc("date", "month").alias("month"))
        .agg(count("*").alias("transactions"), F.sum("total_amount").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    months_since = months_between("month", "cohort").cast("int").alias("months_since")
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort").orderBy("months_since")
    )
    return (
        customer_months.groupBy("cohort", months_since)
        .agg(
            count("*").alias("active_customers"),
            *[F.sum(name).alias(name) for name in ("transactions", "revenue")],
        )
        .select(
            "cohort",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "transactions",
            "revenue",
        )
    )

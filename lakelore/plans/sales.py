"""Reports and rankings over the retail transactions."""

from pyspark.sql import DataFrame, SparkSession

from lakelore.operators.retail import estimates, rankings, reports, transactions
from lakelore.sources.tables import read_table


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions and add amount, profit margin and calendar columns."""
    return transactions.enrich(read_table(spark, data_dir, "retail_transactions"))


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions."""
    return reports.record_count(read_table(spark, data_dir, "retail_transactions"))


def high_value_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with an amount greater than 1,000."""
    return transactions.high_value_transactions(enrich_transactions(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and satisfaction by age group and premium status."""
    return reports.customer_segments(enrich_transactions(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units sold, discount and satisfaction by product and category."""
    return reports.product_performance(enrich_transactions(spark, data_dir))


def geographic_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, distinct customers and satisfaction by city."""
    return reports.geographic_revenue(enrich_transactions(spark, data_dir))


def time_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and satisfaction by month."""
    return reports.time_trends(enrich_transactions(spark, data_dir))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales metrics by channel and payment method."""
    return reports.channel_performance(enrich_transactions(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by revenue, rounded to cents."""
    return reports.top_states(enrich_transactions(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight products by revenue, rounded to cents."""
    return reports.top_products(enrich_transactions(spark, data_dir))


def recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and satisfaction for the six most recent months with sales."""
    return reports.recent_months(enrich_transactions(spark, data_dir))


def top_customers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who made the three largest individual purchases in each state."""
    return rankings.top_customers_per_state(enrich_transactions(spark, data_dir))


def top_spenders_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers by total spend in each state."""
    return rankings.top_spenders_per_state(enrich_transactions(spark, data_dir))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's running revenue total after every purchase."""
    return rankings.cumulative_revenue(enrich_transactions(spark, data_dir))


def ranked_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank high-value purchases within each state, and return the first 15 rows overall."""
    return rankings.ranked_purchases(enrich_transactions(spark, data_dir))


def ranked_purchases_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all high-value purchases within each state, and include the state average."""
    return rankings.ranked_purchases_all(enrich_transactions(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts by city, by state and overall using sketches."""
    return estimates.approx_unique_customers(
        read_table(spark, data_dir, "retail_transactions")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile purchase amounts by state."""
    return estimates.approx_amount_quantiles(enrich_transactions(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts by first purchase month."""
    return reports.cohort_retention(enrich_transactions(spark, data_dir))

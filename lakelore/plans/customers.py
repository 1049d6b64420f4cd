"""Customer data profiling and synthetic data generation for testing jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakelore.operators.retail import profiles, reports, synthetic
from lakelore.plans.sales import enrich_transactions
from lakelore.sources.tables import read_table

MEASURES = ("age", "income", "purchases", "satisfaction_score")
HISTOGRAMS = ("age", "satisfaction_score")
GRIDS = (("income", "purchases"), ("age", "income"))
SYNTHETIC_AS_OF = datetime(2024, 9, 30, 12)


def describe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for age, income, purchases and satisfaction."""
    return profiles.describe_columns(
        read_table(spark, data_dir, "customer_profiles"), MEASURES
    )


def customer_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bin histograms of age and satisfaction for plotting."""
    customers = read_table(spark, data_dir, "customer_profiles")
    return profiles.histogram(customers, HISTOGRAMS).withColumnRenamed(
        "count", "customers"
    )


def customer_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of income vs. purchases and age vs. income for plotting."""
    customers = read_table(spark, data_dir, "customer_profiles")
    return profiles.density_grid(customers, GRIDS).withColumnRenamed(
        "count", "customers"
    )


def customer_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's profile with total spend and first and last purchase dates."""
    customers = read_table(spark, data_dir, "customer_profiles")
    return reports.customer_value_profile(
        customers, enrich_transactions(spark, data_dir)
    )


def generate_customers(
    spark: SparkSession, data_dir: str, *, seed: int = synthetic.SEED
) -> DataFrame:
    """Generate a synthetic customer table with the same row count as the source table."""
    row_count = read_table(spark, data_dir, "customer_profiles").count()
    return synthetic.generate_customers(spark, row_count, seed)


def generate_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SYNTHETIC_AS_OF,
    seed: int = synthetic.SEED,
) -> DataFrame:
    """Generate synthetic transactions with the source table's row count and categorical values."""
    transactions = read_table(spark, data_dir, "retail_transactions")
    return synthetic.generate_transactions(
        transactions, as_of, transactions.count(), seed
    )

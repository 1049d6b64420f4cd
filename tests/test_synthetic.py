"""Tests that synthetic tables match their distributions and are independent of partitioning."""

import math
from datetime import datetime
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lakelore.functions.draws import RandomStreams
from lakelore.operators.retail import synthetic
from lakelore.operators.retail.transactions import format_customer_id
from lakelore.plans import customers
from lakelore.sources.tables import read_table
from tests.support import assert_same_rows, to_tuples


def assert_matches_distribution(values, cdf):
    unique_values, counts = np.unique(np.asarray(values), return_counts=True)
    deviations = np.abs(
        counts.cumsum() / len(values) - [cdf(value) for value in unique_values]
    )
    assert deviations.max() < 2 / math.sqrt(len(values))


def test_customers_match_expected_distributions(spark):
    table = synthetic.generate_customers(spark, 50_000).toArrow().to_pandas()
    assert list(table.customer_id) == list(range(1, 50_001))
    assert (table.age.min(), table.age.max()) == (18, 79)
    assert_matches_distribution(table.age, lambda age: (age - 17) / 62)
    assert_matches_distribution(table.income, NormalDist(50_000, 15_000).cdf)
    assert_matches_distribution(
        table.purchases,
        lambda k: sum(math.exp(-5) * 5**n / math.factorial(n) for n in range(k + 1)),
    )
    assert_matches_distribution(table.satisfaction_score, lambda score: (score - 1) / 9)
    assert np.abs(table.corr().to_numpy() - np.eye(5)).max() < 4 / math.sqrt(len(table))


def test_transactions_match_expected_distributions(spark, sample):
    table = customers.generate_transactions(spark, sample.path).toArrow().to_pandas()
    source = sample.query("FROM retail_transactions").to_pandas()
    assert list(table.columns) == list(source.columns)
    assert sorted(table.customer_id) == [f"CUST_{n:06d}" for n in range(len(source))]
    assert_matches_distribution(
        table.transaction_id.str[4:].astype(int), lambda n: (n - 99_999) / 900_000
    )
    assert_matches_distribution(table.price, lambda price: (price - 29.99) / 2970)
    assert_matches_distribution(
        table.discount, lambda discount: min((discount + 0.005) / 0.3, 1)
    )
    assert_matches_distribution(table.quantity, lambda quantity: quantity / 5)
    assert_matches_distribution(
        table.customer_satisfaction, lambda score: min((score - 0.95) / 4, 1)
    )
    assert_matches_distribution(table.is_premium, lambda premium: 1 if premium else 0.5)
    assert (table.price == table.price.round(2)).all()
    ages = [
        customers.SYNTHETIC_AS_OF - datetime.fromisoformat(timestamp)
        for timestamp in table.timestamp
    ]
    assert {age.seconds for age in ages} == {0}
    assert_matches_distribution(
        [age.days for age in ages], lambda days: (days + 1) / 366
    )
    for column in synthetic.LABEL_COLUMNS:
        ranks = {
            label: n
            for n, label in enumerate(sorted(source[column].dropna().unique()), 1)
        }
        assert_matches_distribution(
            [ranks[label] / len(ranks) for label in table[column]], float
        )


def test_row_counts_match_source_tables(spark, tables):
    assert customers.generate_customers(spark, tables.path).count() == len(
        tables.rows("customer_profiles")
    )
    expected = len(tables.query("FROM retail_transactions"))
    assert (
        len(customers.generate_transactions(spark, tables.path).toArrow()) == expected
    )


def test_all_null_label_column_stays_null(spark, handmade):
    source_df = read_table(spark, handmade.path, "retail_transactions")
    source_df = source_df.withColumn("city", lit(None).cast("string"))
    generated_df = synthetic.generate_transactions(source_df, datetime(2024, 1, 1), 5)
    assert to_tuples(generated_df.select("city")) == [(None,)] * 5


@pytest.mark.parametrize(("seed", "same"), [(42, True), (43, False)])
def test_random_values_depend_on_seed_not_partitioning(spark, seed, same):
    def generate_values(num_partitions, seed):
        df = spark.range(100, numPartitions=num_partitions)
        return to_tuples(df.select(RandomStreams(col("id"), seed).normal("x", 0, 1)))

    assert (generate_values(1, 42) == generate_values(7, seed)) == same


def test_long_customer_ids_are_not_truncated(spark):
    customer_ids = spark.range(999_999, 1_000_001).select(format_customer_id(col("id")))
    assert_same_rows(customer_ids, [("CUST_999999",), ("CUST_1000000",)])

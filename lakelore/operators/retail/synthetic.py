"""Synthetic data generators. Output is deterministic for a given size and seed on any cluster."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_sub, lit, rint
from pyspark.sql.types import StructType

from lakelore.execution import broadcast_if_small, cache_or_materialize
from lakelore.functions.draws import RandomStreams
from lakelore.operators.learning.features import index_categories
from lakelore.operators.retail.transactions import format_customer_id
from lakelore.sources.tables import TRANSACTION_SCHEMA

SEED = 42
LABEL_COLUMNS = (
    "product",
    "category",
    "city",
    "state",
    "payment_method",
    "age_group",
    "channel",
)


def generate_customers(
    spark: SparkSession, num_rows: int = 1000, seed: int = SEED
) -> DataFrame:
    """Generate customers with IDs 1 to ``num_rows`` and independently sampled attributes."""
    rng = RandomStreams(col("id"), seed)
    return spark.range(1, num_rows + 1).select(
        col("id").alias("customer_id"),
        rng.integer("age", 18, 79).alias("age"),
        rng.normal("income", 50_000, 15_000).alias("income"),
        rng.poisson("purchases", 5).alias("purchases"),
        rng.uniform("satisfaction_score", 1, 10).alias("satisfaction_score"),
    )


def generate_transactions(
    reference_df: DataFrame, as_of: datetime, num_rows: int = 50_000, seed: int = SEED
) -> DataFrame:
    """Generate transactions for the year ending at ``as_of``, each with a unique customer.

    All columns are sampled independently and uniformly. Categorical values are sampled from the
    distinct values of the matching column in ``reference_df``.
    """
    rng = RandomStreams(col("id"), seed)
    transaction_date = date_sub(
        lit(as_of.date()), rng.integer("timestamp", 0, 365).cast("int")
    )
    transaction_no = rng.integer("transaction_id", 100_000, 999_999)
    transactions = reference_df.sparkSession.range(num_rows).withColumns(
        {
            "customer_id": format_customer_id(col("id")),
            "transaction_id": concat(lit("TXN_"), transaction_no.cast("string")),
            "price": rint(rng.uniform("price", 29.99, 2999.99) * 100) / 100,
            "quantity": rng.integer("quantity", 1, 5).cast("int"),
            "discount": rint(rng.uniform("discount", 0, 0.3) * 100) / 100,
            "timestamp": concat(
                transaction_date.cast("string"), lit(f"T{as_of.time().isoformat()}")
            ),
            "customer_satisfaction": rint(rng.uniform("satisfaction", 1, 5) * 10) / 10,
            "is_premium": rng.uniform("is_premium") < 0.5,
        }
    )

    labels = cache_or_materialize(index_categories(reference_df, LABEL_COLUMNS))
    cardinalities = dict(labels.groupBy("column_name").count().collect())
    labels = broadcast_if_small(labels)
    for column in LABEL_COLUMNS:
        label_lookup = labels.where(col("column_name") == column).select(
            col("label_index").cast("long").alias("choice"), col("label").alias(column)
        )
        label_index = rng.integer(column, 0, cardinalities.get(column, 1) - 1)
        transactions = transactions.withColumn("choice", label_index).join(
            label_lookup, "choice", "left"
        )
    return transactions.select(StructType.fromDDL(TRANSACTION_SCHEMA).names)

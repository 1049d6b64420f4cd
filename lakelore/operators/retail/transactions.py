"""Derived columns for enriching raw transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, month, quarter, when, year

from lakelore.functions.numbers import FixedPoint
from lakelore.functions.text import zero_pad
from lakelore.functions.times import parse_date_prefix

# Profit margins by customer tier, and the amount above which a purchase is considered high-value.
PREMIUM_MARGIN = 0.4
STANDARD_MARGIN = 0.25
HIGH_VALUE_THRESHOLD = 1000.0


def format_customer_id(numeric_id: Column) -> Column:
    """Format a numeric ID as the ``customer_id`` used in transactions, e.g. ``CUST_000042``."""
    return concat(lit("CUST_"), zero_pad(numeric_id, 6))


def exact_amount() -> FixedPoint:
    """Return ``total_amount`` in fixed point, to round to cents without floating-point error."""
    price_cents = FixedPoint.of(col("price"), 2).units
    percent_paid = 100 - FixedPoint.of(col("discount"), 2).units
    return FixedPoint(
        price_cents.cast("decimal(19,0)") * (col("quantity") * percent_paid), 4
    )


def exact_satisfaction() -> FixedPoint:
    """Return ``customer_satisfaction`` in fixed point with one decimal place, for rounded means."""
    return FixedPoint.of(col("customer_satisfaction"), 1)


def with_total_amount(transactions: DataFrame) -> DataFrame:
    """Add the unrounded ``total_amount`` after discount, which is null if any input is null."""
    total_amount = col("price") * col("quantity") * (1 - col("discount"))
    return transactions.withColumn("total_amount", total_amount)


def with_profit_margin(transactions: DataFrame) -> DataFrame:
    """Add ``profit_margin``, defaulting to the standard margin when ``is_premium`` is null."""
    margin = when(col("is_premium"), PREMIUM_MARGIN).otherwise(STANDARD_MARGIN)
    return transactions.withColumn("profit_margin", margin)


def with_calendar(transactions: DataFrame) -> DataFrame:
    """Add date, year, month and quarter; all are null if the timestamp has no valid date prefix."""
    return transactions.withColumn(
        "date", parse_date_prefix(col("timestamp"))
    ).withColumns(
        {"year": year("date"), "month": month("date"), "quarter": quarter("date")}
    )


def enrich(transactions: DataFrame) -> DataFrame:
    """Add all six derived columns. Invalid values never drop a row or fail the job."""
    return with_calendar(with_profit_margin(with_total_amount(transactions)))


def filter_high_value(
    enriched: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Filter to purchases whose ``total_amount`` is strictly greater than ``threshold``."""
    return enriched.where(col("total_amount") > threshold)


def high_value_transactions(
    enriched: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the state, product and amount of purchases strictly above ``threshold``."""
    return filter_high_value(enriched, threshold).select(
        "state", "product", "total_amount"
    )

"""Daily revenue forecasting with exponential smoothing and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from lakelore.execution import cache_or_materialize

DAYS_PER_WEEK = 7


def forecast_revenue(
    enriched: DataFrame,
    start: date,
    horizon_days: int = 28,
    level_half_life_weeks: float = 8,
    seasonal_half_life_weeks: float = 52,
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` revenue from ``start`` for states with prior sales.

    The forecast is the state's exponentially smoothed weekly revenue times the weekday's share of
    weekly revenue. Shares are pooled across all states because estimates for small states are too
    noisy. ``baseline`` is a seasonal naive forecast that repeats the last week before ``start``.
    """
    revenue = col("revenue")
    weeks_ago = floor((datediff(lit(start), "date") - 1) / DAYS_PER_WEEK)
    daily = cache_or_materialize(
        enriched.where(col("state").isNotNull())
        .groupBy("state", "date")
        .agg(zeroifnull(F.sum("total_amount")).alias("revenue"))
    )
    history = daily.where(col("date") < start).withColumn("weekday", weekday("date"))

    # Weeks without sales count as zeros, back to the state's first sale.
    decay = 0.5 ** (1 / level_half_life_weeks)
    total_weight = (1 - F.pow(decay, F.max(weeks_ago) + 1)) / (1 - decay)
    last_week = when(weeks_ago == 0, struct("weekday", revenue))
    levels = history.groupBy("state").agg(
        (F.sum(revenue * F.pow(decay, weeks_ago)) / total_weight).alias("level"),
        map_from_entries(collect_list(last_week)).alias("last_week"),
    )
    weighted_revenue = greatest(revenue, lit(0)) * F.pow(
        0.5, weeks_ago / seasonal_half_life_weeks
    )
    seasonality = history.groupBy("weekday").agg(
        F.sum(weighted_revenue).alias("weight")
    )
    weekday_share = try_divide("weight", seasonality.agg(F.sum("weight")).scalar())

    horizon = sequence(lit(start), lit(start + timedelta(horizon_days - 1)))
    return (
        levels.withColumn("date", explode(horizon))
        .withColumn("weekday", weekday("date"))
        .join(seasonality, "weekday", "left")
        .join(daily, ["state", "date"], "left")
        .select(
            "state",
            "date",
            zeroifnull(revenue).alias("actual"),
            F.round(greatest(col("level") * weekday_share, lit(0)), 2).alias(
                "forecast"
            ),
            zeroifnull(try_element_at("last_week", "weekday")).alias("baseline"),
        )
    )

"""DuckDB reference queries for customer profiling."""

from lakelore.plans.sales_sql import ENRICHED_TRANSACTIONS


def _bin_sql(column: str, partition_by: str) -> str:
    low, high = (
        f"{agg}({column}) OVER (PARTITION BY {partition_by})" for agg in ("min", "max")
    )
    return f"""(CASE WHEN {low} = {high} THEN 1
        ELSE least(20, 1 + floor(20 * ({column} - {low}) / ({high} - {low}))) END)::INT"""


_UNPIVOTED_VALUES = """
    SELECT column_name, CASE WHEN isfinite(raw) THEN raw END AS value
    FROM (
        SELECT unnest(['age', 'income', 'purchases', 'satisfaction_score']) AS column_name,
            unnest([age, income, purchases, satisfaction_score]) AS raw
        FROM customer_profiles)"""

CUSTOMER_STATISTICS = f"""
    SELECT column_name, count(value) AS value_count, avg(value) AS mean,
        stddev_samp(value) AS stddev, min(value) AS min, max(value) AS max
    FROM (SELECT unnest(['age', 'income', 'purchases', 'satisfaction_score']) AS column_name)
    LEFT JOIN ({_UNPIVOTED_VALUES}) USING (column_name)
    GROUP BY column_name"""

CUSTOMER_HISTOGRAMS = f"""
    WITH binned AS (
        SELECT *, {_bin_sql("value", "column_name")} AS bin FROM ({_UNPIVOTED_VALUES})
        WHERE column_name IN ('age', 'satisfaction_score') AND value IS NOT NULL),
    bins AS (
        SELECT column_name, min(value) AS low, max(value) AS high, unnest(range(1, 21))::INT AS bin
        FROM binned GROUP BY column_name)
    SELECT column_name, bin, low + (bin - 1) * (high - low) / 20 AS lower_edge,
        low + bin * (high - low) / 20 AS upper_edge, count(value) AS customers
    FROM bins LEFT JOIN binned USING (column_name, bin)
    GROUP BY ALL"""

CUSTOMER_DENSITY_GRID = f"""
    SELECT x_column, y_column, x_bin, y_bin, count(*) AS customers
    FROM (
        SELECT *, {_bin_sql("x", "x_column")} AS x_bin, {_bin_sql("y", "x_column")} AS y_bin
        FROM (
            SELECT 'income' AS x_column, 'purchases' AS y_column, income AS x, purchases AS y
            FROM customer_profiles
            UNION ALL SELECT 'age', 'income', age, income FROM customer_profiles)
        WHERE isfinite(x) AND isfinite(y))
    GROUP BY ALL"""

CUSTOMER_VALUE_PROFILE = f"""
    SELECT profile.customer_id, age, CASE WHEN isfinite(income) THEN income END AS income,
        count(sale.customer_id) AS transactions, sum(total_amount) AS revenue,
        avg(customer_satisfaction) AS avg_satisfaction, min(date) AS first_date,
        max(date) AS last_date
    FROM customer_profiles AS profile
    LEFT JOIN ({ENRICHED_TRANSACTIONS}) AS sale
        ON sale.customer_id = printf('CUST_%06d', profile.customer_id)
    GROUP BY ALL"""

"""DuckDB SQL for the sales reports and rankings."""


def enrichment_sql(source: str) -> str:
    """Build a query that adds the amount, margin and date columns to ``source``."""
    return rf"""
    SELECT *, year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter
    FROM (
        SELECT *,
            price * quantity * (1 - discount) AS total_amount,
            (CASE WHEN is_premium THEN 0.4 ELSE 0.25 END)::DOUBLE AS profit_margin,
            CASE WHEN regexp_matches("timestamp", '^\d{{4}}-\d\d-\d\d') AND "timestamp" >= '0001'
                THEN try_cast(left("timestamp", 10) AS DATE) END AS date
        FROM {source})"""


def _rounded_mean_sql(value: str, scale: int) -> str:
    total = f"(sum({value}) * 10000)::HUGEINT"
    divisor = f"nullif(count({value}), 0) * {10 ** (4 - scale)}"
    return f"sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor})) / {10**scale}"


ENRICHED_TRANSACTIONS = enrichment_sql("retail_transactions")

_SALES = f"({ENRICHED_TRANSACTIONS})"
_AMOUNT = (
    "price::DECIMAL(18, 2) * quantity::DECIMAL(19, 0) * (1 - discount::DECIMAL(6, 2))"
)
_ROUNDED_REVENUE = f"round(sum({_AMOUNT}), 2)::DOUBLE"
_ROUNDED_SATISFACTION = _rounded_mean_sql("customer_satisfaction::DECIMAL(9, 1)", 1)

RECORD_COUNT = "SELECT count(*) AS total_records FROM retail_transactions"

HIGH_VALUE_TRANSACTIONS = f"""
    SELECT state, product, total_amount FROM {_SALES} WHERE total_amount > 1000"""

CUSTOMER_SEGMENTS = f"""
    SELECT age_group, is_premium, count(*) AS transaction_count,
        avg(total_amount) AS avg_transaction, sum(total_amount) AS total_revenue,
        avg(customer_satisfaction) AS avg_satisfaction
    FROM {_SALES} GROUP BY ALL"""

PRODUCT_PERFORMANCE = f"""
    SELECT product, category, count(*) AS sales_count, sum(total_amount) AS revenue,
        avg(customer_satisfaction) AS satisfaction, sum(quantity)::BIGINT AS units_sold,
        avg(discount) AS avg_discount,
        sum(total_amount) / nullif(sum(quantity), 0) AS revenue_per_unit
    FROM {_SALES} GROUP BY ALL"""

GEOGRAPHIC_REVENUE = f"""
    SELECT state, city, count(*) AS transactions, sum(total_amount) AS revenue,
        count(DISTINCT customer_id) AS unique_customers,
        avg(customer_satisfaction) AS avg_satisfaction,
        sum(total_amount) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer
    FROM {_SALES} GROUP BY ALL"""

TIME_TRENDS = f"""
    SELECT year, quarter, month, count(*) AS transactions, sum(total_amount) AS revenue,
        avg(total_amount) AS avg_transaction_value, avg(customer_satisfaction) AS satisfaction
    FROM {_SALES} GROUP BY ALL"""

CHANNEL_PERFORMANCE = f"""
    SELECT channel, payment_method, count(*) AS transactions, sum(total_amount) AS revenue,
        avg(customer_satisfaction) AS satisfaction, avg(discount) AS avg_discount
    FROM {_SALES} GROUP BY ALL"""

TOP_STATES = f"""
    SELECT state, count(*) AS transactions, {_ROUNDED_REVENUE} AS total_revenue,
        {_rounded_mean_sql(_AMOUNT, 2)} AS avg_transaction
    FROM {_SALES} GROUP BY state
    ORDER BY total_revenue DESC NULLS LAST, state NULLS LAST LIMIT 10"""

TOP_PRODUCTS = f"""
    SELECT product, category, count(*) AS sales_count, {_ROUNDED_REVENUE} AS revenue,
        {_ROUNDED_SATISFACTION} AS avg_satisfaction
    FROM {_SALES} GROUP BY product, category
    ORDER BY revenue DESC NULLS LAST, product NULLS LAST, category NULLS LAST LIMIT 8"""

RECENT_MONTHS = f"""
    SELECT year, month, strftime(min(date), '%b') AS month_name, count(*) AS transactions,
        {_ROUNDED_REVENUE} AS revenue, {_ROUNDED_SATISFACTION} AS satisfaction
    FROM {_SALES} GROUP BY year, month
    ORDER BY year DESC NULLS LAST, month DESC LIMIT 6"""

TOP_CUSTOMERS_PER_STATE = f"""
    SELECT state, customer_id, total_amount,
        (row_number() OVER (PARTITION BY state ORDER BY total_amount DESC NULLS LAST,
            transaction_id NULLS LAST, customer_id NULLS LAST, customer_satisfaction NULLS LAST
        ))::INT AS customer_rank_in_state,
        customer_satisfaction
    FROM {_SALES} QUALIFY customer_rank_in_state <= 3"""

TOP_SPENDERS_PER_STATE = f"""
    SELECT state,
        (row_number() OVER (PARTITION BY state ORDER BY revenue DESC, customer_id))::INT AS rank,
        customer_id, transactions, revenue
    FROM (
        SELECT state, customer_id, count(*) AS transactions, {_ROUNDED_REVENUE} AS revenue
        FROM {_SALES} WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL
        GROUP BY state, customer_id)
    QUALIFY rank <= 3"""

CUMULATIVE_REVENUE = f"""
    SELECT state, row_number() OVER so_far AS position, date, transaction_id, customer_id,
        total_amount, sum(total_amount) OVER so_far AS cumulative_revenue
    FROM {_SALES}
    WINDOW so_far AS (
        PARTITION BY state
        ORDER BY date NULLS FIRST, transaction_id NULLS FIRST, customer_id NULLS FIRST,
            total_amount NULLS FIRST
        ROWS UNBOUNDED PRECEDING)"""

RANKED_PURCHASES_ALL = f"""
    WITH kept AS (SELECT * FROM {_SALES} WHERE total_amount > 1000),
    means AS (SELECT state, {_rounded_mean_sql(_AMOUNT, 2)} AS mean FROM kept GROUP BY state)
    SELECT kept.state, product, transaction_id, total_amount,
        rank() OVER (PARTITION BY kept.state ORDER BY total_amount DESC) AS rank_in_state,
        mean AS state_avg_amount
    FROM kept JOIN means ON kept.state IS NOT DISTINCT FROM means.state"""

RANKED_PURCHASES = f"""
    SELECT * EXCLUDE transaction_id FROM ({RANKED_PURCHASES_ALL})
    ORDER BY state NULLS LAST, rank_in_state, product NULLS LAST LIMIT 15"""

COHORT_RETENTION = f"""
    WITH dated AS (
        SELECT customer_id, total_amount, date,
            date_trunc('month', min(date) OVER (PARTITION BY customer_id))::DATE AS cohort
        FROM ({ENRICHED_TRANSACTIONS}) WHERE date IS NOT NULL AND customer_id IS NOT NULL),
    sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort)
    SELECT cohort, date_diff('month', cohort, date)::INT AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers,
        count(DISTINCT customer_id) / cohort_size AS retention,
        count(*) AS transactions, sum(total_amount) AS revenue
    FROM dated JOIN sizes USING (cohort) GROUP BY 1, 2, 3"""

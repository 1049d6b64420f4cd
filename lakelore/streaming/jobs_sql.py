"""DuckDB reference queries for the expected streaming output once all input is processed."""

from lakelore.plans.chats_sql import MESSAGES, RECENT_MESSAGES
from lakelore.plans.sales_sql import ENRICHED_TRANSACTIONS
from lakelore.plans.traces_sql import SPANS

DAILY_REVENUE = f"""
    SELECT date, channel, count(*) AS transactions, sum(total_amount) AS revenue,
        avg(customer_satisfaction) AS satisfaction
    FROM ({ENRICHED_TRANSACTIONS}) GROUP BY ALL"""

TOP_PURCHASES = f"""
    SELECT state,
        (row_number() OVER (PARTITION BY state ORDER BY total_amount DESC NULLS LAST,
            transaction_id NULLS LAST, customer_id NULLS LAST))::INT AS rank,
        transaction_id, customer_id, total_amount
    FROM ({ENRICHED_TRANSACTIONS}) QUALIFY rank <= 3"""

SESSION_DIGESTS = f"""
    SELECT session_id, messages, max(turn) AS last_turn, arg_max(role, turn) AS last_role,
        string_agg(role || ': ' || preview, chr(10) ORDER BY turn) AS recent
    FROM ({RECENT_MESSAGES})
    JOIN (SELECT session_id, count(*) AS messages FROM ({MESSAGES}) GROUP BY ALL) USING (session_id)
    GROUP BY ALL"""

HOURLY_SPAN_METRICS = f"""
    SELECT date_trunc('hour', start_time) AS hour_start, project_name, span_kind, count(*) AS spans,
        count(*) FILTER (status_code = 'ERROR') AS errors, avg(duration) AS mean_ms,
        max(duration) AS max_ms
    FROM ({SPANS}) GROUP BY ALL"""

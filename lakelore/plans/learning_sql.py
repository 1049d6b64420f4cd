"""DuckDB reference queries for label encodings and feature vectors."""

from lakelore.plans.lake_sql import COMPLETE_TRANSACTIONS, ENRICHED_FEED

LABEL_ENCODINGS = """
    SELECT column_name, label, count(*) AS frequency,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1)::DOUBLE
            AS label_index
    FROM (
        SELECT unnest(['category', 'payment_method', 'channel', 'age_group']) AS column_name,
            unnest([category, payment_method, channel, age_group]) AS label
        FROM retail_transactions)
    WHERE label IS NOT NULL
    GROUP BY column_name, label"""


def _encode_features_sql(source_query: str) -> str:
    def index_sql(column: str) -> str:
        return f"(SELECT label_index FROM fit WHERE column_name = '{column}' AND label = {column})"

    return f"""
    WITH fit AS ({LABEL_ENCODINGS})
    SELECT *, [price, quantity, discount, customer_satisfaction,
        category_idx, payment_idx, channel_idx, age_group_idx] AS features
    FROM (
        SELECT *, {index_sql("category")} AS category_idx, {index_sql("payment_method")} AS payment_idx,
            {index_sql("channel")} AS channel_idx, {index_sql("age_group")} AS age_group_idx
        FROM ({source_query}))"""


TRANSACTION_FEATURES = f"""
    SELECT transaction_id, customer_id, "timestamp", category_idx, payment_idx, channel_idx,
        age_group_idx, features
    FROM ({_encode_features_sql(COMPLETE_TRANSACTIONS)})"""

FEED_FEATURES = f"""
    SELECT line_id,
        CASE WHEN price + quantity + discount + customer_satisfaction IS NULL
                OR category || payment_method || channel || age_group IS NULL THEN 'missing_value'
            WHEN list_count(features) < 8 THEN 'unseen_label'
            ELSE 'ok' END AS status,
        CASE WHEN list_count(features) = 8 THEN features END AS features
    FROM ({_encode_features_sql(ENRICHED_FEED)})"""

"""DuckDB reference queries for the expected output of the lake jobs."""

from lakelore.plans.sales_sql import ENRICHED_TRANSACTIONS, enrichment_sql
from lakelore.sources.tables import ENRICHED_SCHEMA, TRANSACTION_SCHEMA


def _columns(schema: str) -> list[list[str]]:
    return [column.split() for column in schema.split(",")]


def _json_field_sql(name: str, data_type: str) -> str:
    return f"try_cast(json_extract_string(object, '{name}') AS {data_type})"


def _type_check_sql(name: str, data_type: str) -> str:
    json_type = f"coalesce(json_type(object, '{name}'), 'NULL')"
    value = _json_field_sql(name, data_type)
    type_checks = {
        "string": f"{json_type} = 'VARCHAR'",
        "boolean": f"{json_type} = 'BOOLEAN'",
        "int": f"{json_type} IN ('BIGINT', 'UBIGINT') AND {value} IS NOT NULL",
        "double": f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite({value})",
    }
    return f"({json_type} = 'NULL' OR {type_checks[data_type]})"


def json_object_sql(json_expr: str) -> str:
    """Build SQL that returns ``json_expr`` if it is exactly one JSON object, and NULL otherwise.

    NaN and trailing commas are rejected explicitly because DuckDB's parser accepts them.
    """
    strings_masked = rf"""regexp_replace({json_expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""CASE WHEN json_valid({json_expr}) AND regexp_matches({json_expr}, '^\s*\{{')
        AND NOT regexp_matches({strings_masked}, '(?i)nan|inf|,\s*[\]}}]') THEN {json_expr} END"""


_FIELDS = _columns(TRANSACTION_SCHEMA)
_SALES = f"({ENRICHED_TRANSACTIONS})"
_PARSED_COLUMNS = [
    f"CASE WHEN status = 'ok' THEN {_json_field_sql(*field)} END AS {field[0]}"
    for field in _FIELDS
]

COMPLETE_TRANSACTIONS = f"""
    SELECT * FROM {_SALES}
    WHERE price + quantity + discount + customer_satisfaction IS NOT NULL
        AND category || payment_method || channel || age_group IS NOT NULL"""

RAW_TRANSACTIONS = "SELECT * FROM retail_transactions"

LAYOUT_TOTALS = f"""
    SELECT unnest(['parquet', 'partitioned', 'json']) AS layout, count(*) AS records,
        count(*) - count(date) AS undated_records, sum(total_amount) AS revenue, true AS matches
    FROM {_SALES}"""

MONTH_PARTITIONS = f"""
    SELECT year, month, count(*) AS records, min(date) AS first_date, max(date) AS last_date,
        sum(total_amount) AS revenue
    FROM {_SALES} GROUP BY ALL"""

FEED_LINES = rf"""
    SELECT line_id, status, {", ".join(_PARSED_COLUMNS)}
    FROM (
        SELECT line_id, {json_object_sql("json_line")} AS object,
            CASE WHEN regexp_full_match(coalesce(json_line, ''), '[ \t\r\n]*') THEN 'blank'
                WHEN object IS NULL THEN 'malformed'
                WHEN {" AND ".join(_type_check_sql(*field) for field in _FIELDS)} THEN 'ok'
                ELSE 'bad_type' END AS status
        FROM transaction_feed)"""

ENRICHED_FEED = enrichment_sql(
    f"(SELECT * EXCLUDE status FROM ({FEED_LINES}) WHERE status = 'ok')"
)

FEED_FILES = f"""
    SELECT file_name, count(*) AS lines, count(*) FILTER (status = 'ok') AS ok,
        count(*) FILTER (status = 'blank') AS blank,
        count(*) FILTER (status = 'malformed') AS malformed,
        count(*) FILTER (status = 'bad_type') AS bad_type,
        count(*) FILTER (status = 'ok' AND date IS NULL) AS undated,
        count(*) FILTER (date < date_trunc('month', received_at)) AS late
    FROM ({enrichment_sql(f"({FEED_LINES})")}) JOIN transaction_feed USING (line_id)
    GROUP BY file_name"""

FEED_FIELDS = f"""
    WITH objects AS (SELECT line_id, {json_object_sql("json_line")} AS object FROM transaction_feed),
    fields AS (
        SELECT field.key AS field_name,
            CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
                    CASE WHEN field.type <> 'DOUBLE' AND try_cast(field.value AS BIGINT) IS NOT NULL
                        THEN 'bigint' ELSE 'double' END
                WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type = 'OBJECT' THEN 'struct'
                WHEN field.type <> 'NULL' THEN lower(field.type) END AS kind
        FROM objects, json_each(object) AS field
        QUALIFY row_number() OVER (PARTITION BY line_id, field.key ORDER BY field.id) = 1)
    SELECT field_name,
        CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(*) AS lines_present, count(*) - count(kind) AS null_values
    FROM fields GROUP BY field_name"""

REFRESHED_MONTHS = f"""
    SELECT year, month, count(*) - count(line_id) AS records_before,
        count(line_id) AS records_added, count(*) AS records_after, sum(total_amount) AS revenue
    FROM ({_SALES} UNION ALL BY NAME ({ENRICHED_FEED}))
    GROUP BY ALL"""

COLUMN_COMPLETENESS = f"WITH sales AS {_SALES} " + " UNION ALL ".join(
    f"""SELECT {position} AS position, '{name}' AS column_name, '{data_type}' AS column_type,
        count("{name}") AS filled, count(*) AS total_records FROM sales"""
    for position, (name, data_type) in enumerate(_columns(ENRICHED_SCHEMA), start=1)
)

_MEASURES = """
    count(*) AS transactions, sum(total_amount) AS revenue,
    avg(customer_satisfaction) AS satisfaction"""

REPORT_OVERVIEW = f"""
    WITH sales AS {_SALES}
    SELECT 'customer_segments' AS report, age_group AS key_1, is_premium::VARCHAR AS key_2,
        {_MEASURES} FROM sales GROUP BY ALL
    UNION ALL SELECT 'product_performance', product, category, {_MEASURES} FROM sales GROUP BY ALL
    UNION ALL SELECT 'geographic_revenue', state, city, {_MEASURES} FROM sales GROUP BY ALL
    UNION ALL SELECT 'time_trends', year::VARCHAR, month::VARCHAR, {_MEASURES}
        FROM sales GROUP BY ALL
    UNION ALL SELECT 'channel_performance', channel, payment_method, {_MEASURES}
        FROM sales GROUP BY ALL
    UNION ALL SELECT 'transaction_features', NULL, NULL, {_MEASURES}
        FROM ({COMPLETE_TRANSACTIONS})"""

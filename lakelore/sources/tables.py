"""Input table schemas and a reader that validates against them."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TRANSACTION_SCHEMA = """
    customer_id string, transaction_id string, product string, category string, price double,
    quantity int, discount double, city string, state string, timestamp string,
    customer_satisfaction double, payment_method string, is_premium boolean, age_group string,
    channel string"""

ENRICHED_SCHEMA = f"""{TRANSACTION_SCHEMA},
    total_amount double, profit_margin double, date date, year int, month int, quarter int"""

# Feed rows keep their line_id so that redelivered lines can be deduplicated.
FEED_LAKE_SCHEMA = f"line_id bigint, {ENRICHED_SCHEMA}"

SCHEMAS = {
    "retail_transactions": TRANSACTION_SCHEMA,
    "transaction_feed": """
        line_id bigint, file_name string, received_at timestamp_ntz, json_line string""",
    "customer_profiles": """
        customer_id bigint, age bigint, income double, purchases bigint,
        satisfaction_score double""",
    "kb_documents": """
        doc_id bigint, collection_name string, page_content string, metadata map<string,string>""",
    "kb_revisions": """
        revision_id bigint, doc_id bigint, collection_name string, page_content string,
        metadata map<string,string>, revised_at timestamp_ntz""",
    "vector_collections": """
        collection_name string, embedding_model string, dimension int, metric string""",
    "point_upserts": """
        write_id bigint, collection_name string, point_id bigint, vector array<float>,
        payload struct<text:string>, sent_at timestamp_ntz""",
    "search_requests": """
        search_id bigint, collection_name string, query_vector array<float>, top_k int,
        requested_at timestamp_ntz""",
    "kb_questions": """
        question_id bigint, collection_name string, session_id bigint, question string,
        category string, use_conversational boolean, asked_at timestamp_ntz""",
    "chat_messages": """
        session_id bigint, turn int, role string, content string, sent_at timestamp_ntz""",
    "prompt_requests": """
        request_id bigint, chain_name string, template string, input_values map<string,string>,
        model_name string,
        model_options struct<temperature:double, num_predict:int, num_ctx:int, top_p:double,
                             top_k:int, repeat_penalty:double>,
        requested_at timestamp_ntz""",
    "trace_spans": """
        span_id string, trace_id string, parent_id string, project_name string, span_name string,
        span_kind string, start_time timestamp_ntz, end_time timestamp_ntz, status_code string,
        attributes map<string,string>""",
    "documents": "doc_id bigint, text string, source string",
    "benchmark": "item_id bigint, text string",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def _type_family(dtype: str) -> str:
    """Normalize numeric widths in a type string, since they often differ between writers."""
    return re.sub(
        r"\bfloat\b", "double", re.sub(r"\b(tiny|small|big)int\b", "int", dtype)
    )


def validate_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Return ``df`` with the declared column order and types, or raise :class:`SchemaMismatchError`.

    Reading with an explicit schema would silently fill a missing column with nulls.
    """
    schema = StructType.fromDDL(schema_ddl)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual.get(name, 'missing')}"
        for name, dtype in expected.items()
        if _type_family(actual.get(name, "")) != _type_family(dtype)
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df if df.dtypes == list(expected.items()) else df.to(schema)


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return validate_schema(
        spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name]
    )

"""Check every job that can be expressed in SQL against its reference query."""

import pytest

from lakelore.plans import (
    chats,
    chats_sql,
    customers,
    customers_sql,
    documents,
    documents_sql,
    lake,
    lake_sql,
    learning,
    learning_sql,
    prompts,
    prompts_sql,
    sales,
    sales_sql,
    traces,
    traces_sql,
    vectors,
    vectors_sql,
)
from lakelore.streaming import jobs as streams
from lakelore.streaming import jobs_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    sales.enrich_transactions: sales_sql.ENRICHED_TRANSACTIONS,
    sales.record_count: sales_sql.RECORD_COUNT,
    sales.high_value_transactions: sales_sql.HIGH_VALUE_TRANSACTIONS,
    sales.customer_segments: sales_sql.CUSTOMER_SEGMENTS,
    sales.product_performance: sales_sql.PRODUCT_PERFORMANCE,
    sales.geographic_revenue: sales_sql.GEOGRAPHIC_REVENUE,
    sales.time_trends: sales_sql.TIME_TRENDS,
    sales.channel_performance: sales_sql.CHANNEL_PERFORMANCE,
    sales.customer_cohort_retention: sales_sql.COHORT_RETENTION,
    sales.top_states: sales_sql.TOP_STATES,
    sales.top_products: sales_sql.TOP_PRODUCTS,
    sales.recent_months: sales_sql.RECENT_MONTHS,
    sales.top_customers_per_state: sales_sql.TOP_CUSTOMERS_PER_STATE,
    sales.top_spenders_per_state: sales_sql.TOP_SPENDERS_PER_STATE,
    sales.cumulative_revenue: sales_sql.CUMULATIVE_REVENUE,
    sales.ranked_purchases: sales_sql.RANKED_PURCHASES,
    sales.ranked_purchases_all: sales_sql.RANKED_PURCHASES_ALL,
    customers.describe_customers: customers_sql.CUSTOMER_STATISTICS,
    customers.customer_histograms: customers_sql.CUSTOMER_HISTOGRAMS,
    customers.customer_density_grid: customers_sql.CUSTOMER_DENSITY_GRID,
    customers.customer_value_profile: customers_sql.CUSTOMER_VALUE_PROFILE,
    lake.transaction_lake_load: lake_sql.LAYOUT_TOTALS,
    lake.partitioned_lake_scan: lake_sql.MONTH_PARTITIONS,
    lake.processed_zone_copy: lake_sql.RAW_TRANSACTIONS,
    lake.json_feed_load: lake_sql.FEED_LINES,
    lake.feed_file_report: lake_sql.FEED_FILES,
    lake.json_schema_discovery: lake_sql.FEED_FIELDS,
    lake.late_partition_refresh: lake_sql.REFRESHED_MONTHS,
    lake.external_table_publish: lake_sql.COLUMN_COMPLETENESS,
    lake.retail_analytics_run: lake_sql.REPORT_OVERVIEW,
    learning.transaction_features: learning_sql.TRANSACTION_FEATURES,
    learning.index_categories: learning_sql.LABEL_ENCODINGS,
    learning.features_for_new_rows: learning_sql.FEED_FEATURES,
    documents.document_stats: documents_sql.DOCUMENT_STATS,
    documents.document_outline: documents_sql.DOCUMENT_OUTLINE,
    documents.document_metadata: documents_sql.DOCUMENT_METADATA,
    documents.embed_text: documents_sql.QUESTION_EMBEDDINGS,
    vectors.vector_upsert: vectors_sql.STORED_POINTS,
    vectors.collection_status: vectors_sql.COLLECTION_STATUS,
    vectors.collection_reembed: vectors_sql.REEMBEDDED_POINTS,
    vectors.similarity_search: vectors_sql.SEARCH_HITS,
    vectors.build_context: vectors_sql.SEARCH_CONTEXTS,
    chats.conversation_history: chats_sql.CONVERSATION_HISTORY,
    chats.recent_messages: chats_sql.RECENT_MESSAGES,
    prompts.render_prompts: prompts_sql.RENDERED_PROMPTS,
    prompts.prompt_chain_run: prompts_sql.COMPLETIONS,
    prompts.served_model_generation: prompts_sql.DRY_RUN_COMPLETIONS,
    prompts.generate_sql: prompts_sql.SQL_DRAFTS,
    traces.model_reply_extract: traces_sql.MODEL_REPLIES,
    traces.span_latency_report: traces_sql.SPAN_LATENCIES,
    traces.token_usage_report: traces_sql.TOKEN_USAGE,
    traces.trace_bottlenecks: traces_sql.BOTTLENECKS,
    traces.trace_summary: traces_sql.TRACE_SUMMARY,
    traces.trace_span_tree: traces_sql.SPAN_TREE,
    streams.stream_feed_to_lake: lake_sql.ENRICHED_FEED,
    streams.stream_daily_revenue: jobs_sql.DAILY_REVENUE,
    streams.stream_top_purchases: jobs_sql.TOP_PURCHASES,
    streams.stream_point_upserts: vectors_sql.STORED_POINTS,
    streams.stream_chat_memory: jobs_sql.SESSION_DIGESTS,
    streams.stream_span_monitor: jobs_sql.HOURLY_SPAN_METRICS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables.path), tables, REFERENCE_SQL[job])


@pytest.mark.parametrize(
    "job",
    [
        sales.top_customers_per_state,
        learning.transaction_features,
        vectors.similarity_search,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql_without_broadcast_joins(
    spark, handmade, no_broadcasts, job
):
    assert_matches_sql(job(spark, handmade.path), handmade, REFERENCE_SQL[job])

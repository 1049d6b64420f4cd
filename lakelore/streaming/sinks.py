"""Stream writers that incrementally update output tables.

After a restart, Spark may replay the last micro-batch with the same batch ID. Every writer here is
idempotent: each batch is either written to its own directory or deduplicated on merge.
"""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from lakelore.execution import cached, run_concurrently
from lakelore.operators.generation import memory
from lakelore.operators.generation.answering import (
    ANSWER_SCHEMA,
    Answerer,
    clean_questions,
)
from lakelore.operators.retail import feed, rankings, reports
from lakelore.operators.retail.transactions import (
    enrich,
    with_calendar,
    with_total_amount,
)
from lakelore.operators.retrieval.indexing import Indexer
from lakelore.operators.tracing import traces
from lakelore.sources import lake
from lakelore.sources.layers import LayeredTable, upsert_by_key
from lakelore.sources.tables import SCHEMAS
from lakelore.sources.vector_store import VectorStore


def _layered_table_writer(
    stream_df: DataFrame,
    table: LayeredTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    cache: bool = False,
) -> DataStreamWriter:
    """Commit each micro-batch's new or updated rows, using the batch ID as the layer number.

    Set ``cache`` if the stream is stateful and ``transform`` reads a batch more than once.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_layer():
            # A replayed batch must still be evaluated for Spark to commit its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with cached(batch_df) if cache else nullcontext(batch_df) as df:
            table.append(transform(df) if transform else df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)


def write_feed_to_lake(
    lines: DataFrame, lake_path: str, quarantine: LayeredTable
) -> DataStreamWriter:
    """Enrich and write valid lines to ``year=/month=/batch=`` partitions; quarantine the rest."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            enriched_df = enrich(feed.get_valid_records(parsed_df)).withColumn(
                "batch", lit(batch_id)
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: lake.overwrite_partitions(
                    enriched_df, lake_path, [*lake.MONTH_FOLDERS, "batch"]
                ),
                lambda: quarantine.append(feed.get_rejected_lines(parsed_df), batch_id),
            )

    return feed.parse_feed(lines).writeStream.foreachBatch(write_batch)


def daily_revenue_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the output table for :func:`write_daily_revenue`."""
    schema = "date date, channel string, transactions bigint, revenue double, satisfaction double"
    return LayeredTable(spark, path, schema, upsert_by_key("date", "channel"))


def write_daily_revenue(
    transactions: DataFrame, report: LayeredTable
) -> DataStreamWriter:
    """Aggregate revenue by day and channel in the state store and upsert the updated totals."""
    enriched_df = with_calendar(with_total_amount(transactions))
    return _layered_table_writer(reports.daily_revenue(enriched_df), report)


def top_purchases_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the output table for :func:`write_top_purchases`."""
    schema = """
        state string, rank int, transaction_id string, customer_id string, total_amount double,
        customer_satisfaction double"""
    return LayeredTable(spark, path, schema, rankings.rank_largest)


def write_top_purchases(
    transactions: DataFrame, leaderboard: LayeredTable
) -> DataStreamWriter:
    """Merge each micro-batch's three largest purchases per state into the leaderboard."""
    return _layered_table_writer(
        with_total_amount(transactions), leaderboard, rankings.largest_purchases
    )


def write_points(writes: DataFrame, store: VectorStore) -> DataStreamWriter:
    """Upsert each micro-batch of vector writes, quarantining the invalid ones."""
    return writes.writeStream.foreachBatch(
        lambda batch_df, _: store.upsert_points(batch_df)
    )


def write_index_updates(revisions: DataFrame, indexer: Indexer) -> DataStreamWriter:
    """Apply each micro-batch of document revisions, ignoring any older than the stored version."""
    return revisions.writeStream.foreachBatch(
        lambda batch_df, _: indexer.apply_revisions(batch_df)
    )


def answers_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the output table for :func:`write_answers`."""
    schema = f"{SCHEMAS['kb_questions']}, {ANSWER_SCHEMA}"
    return LayeredTable(spark, path, schema, upsert_by_key("question_id"))


def write_answers(
    questions: DataFrame, answerer: Answerer, answers: LayeredTable
) -> DataStreamWriter:
    """Answer each micro-batch of questions using a prebuilt index and append the answers."""
    writer = clean_questions(questions).writeStream
    return writer.foreachBatch(
        lambda batch_df, _: answerer.answer_missing(batch_df, answers)
    )


def chat_memory_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the session digest table for :func:`write_chat_memory`."""
    return LayeredTable(spark, path, memory.DIGEST_SCHEMA, memory.merge_digests)


def write_chat_memory(messages: DataFrame, digests: LayeredTable) -> DataStreamWriter:
    """Deduplicate messages across micro-batches and merge them into their session digests.

    Deduplication state is keyed by session and turn, so a long session is distributed across
    partitions and does not cause skew.
    """
    deduplicated_df = messages.dropDuplicates(memory.MESSAGE_KEY)
    return _layered_table_writer(deduplicated_df, digests, memory.digests, cache=True)


def span_metrics_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the output table for :func:`write_span_metrics`."""
    schema = """
        hour_start timestamp_ntz, project_name string, span_kind string, spans bigint,
        errors bigint, mean_ms double, max_ms double"""
    return LayeredTable(
        spark, path, schema, upsert_by_key("hour_start", "project_name", "span_kind")
    )


def write_span_metrics(spans: DataFrame, metrics: LayeredTable) -> DataStreamWriter:
    """Aggregate deduplicated spans by hour in the state store and upsert the updated metrics."""
    return _layered_table_writer(traces.hourly_metrics(spans), metrics)

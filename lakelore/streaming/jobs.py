"""Streaming jobs that process all available data in a source table and return the stored output.

Each job stores its ``checkpoint`` next to its output, so rerunning with the same ``output_dir``
resumes it. Use a separate ``output_dir`` for each job.
"""

from pyspark.sql import DataFrame, SparkSession

from lakelore.models import STAND_IN_EMBEDDER, STAND_IN_MODEL, Embedder, LanguageModel
from lakelore.operators.calls import RateLimit
from lakelore.operators.generation import memory
from lakelore.operators.retail import feed
from lakelore.operators.tracing.traces import SPAN_KEY
from lakelore.plans.steps import (
    index_corpus,
    build_indexed_answerer,
    resolve_output_dir,
    read_stored_chunks,
)
from lakelore.sources.lake import read_partitioned
from lakelore.sources.tables import FEED_LAKE_SCHEMA, read_table
from lakelore.sources.vector_store import VectorStore
from lakelore.streaming import sinks
from lakelore.streaming.arrivals import BATCHES, run_available_now, replay_table

_MEASURED = ("price", "quantity", "discount", "customer_satisfaction")


def stream_feed_to_lake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest each valid JSON feed line exactly once into the monthly partitions of ``lake``."""
    job_dir = resolve_output_dir(spark, output_dir)
    lines = replay_table(
        spark, data_dir, "transaction_feed", f"{job_dir}/arrivals", batches
    )
    quarantine = feed.quarantine_table(spark, f"{job_dir}/rejected")
    run_available_now(
        spark,
        sinks.write_feed_to_lake(lines, f"{job_dir}/lake", quarantine),
        f"{job_dir}/checkpoint",
    )
    return read_partitioned(spark, f"{job_dir}/lake", FEED_LAKE_SCHEMA)


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain daily revenue per channel in ``report``. Late purchases update their event date."""
    job_dir = resolve_output_dir(spark, output_dir)
    columns = ["timestamp", "channel", *_MEASURED]
    purchases = replay_table(
        spark, data_dir, "retail_transactions", f"{job_dir}/arrivals", batches, columns
    )
    report = sinks.daily_revenue_table(spark, f"{job_dir}/report")
    run_available_now(
        spark, sinks.write_daily_revenue(purchases, report), f"{job_dir}/checkpoint"
    )
    return report.read()


def stream_top_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain a leaderboard of the three largest purchases per state in ``board``."""
    job_dir = resolve_output_dir(spark, output_dir)
    columns = ["state", "transaction_id", "customer_id", *_MEASURED]
    purchases = replay_table(
        spark, data_dir, "retail_transactions", f"{job_dir}/arrivals", batches, columns
    )
    leaderboard = sinks.top_purchases_table(spark, f"{job_dir}/board")
    run_available_now(
        spark,
        sinks.write_top_purchases(purchases, leaderboard),
        f"{job_dir}/checkpoint",
    )
    return leaderboard.read().drop("customer_satisfaction")


def stream_point_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert points into the vector ``store``, keeping the latest valid write for each."""
    job_dir = resolve_output_dir(spark, output_dir)
    store = VectorStore(spark, f"{job_dir}/store")
    store.ensure_collections(read_table(spark, data_dir, "vector_collections"))
    writes = replay_table(
        spark, data_dir, "point_upserts", f"{job_dir}/arrivals", batches
    )
    run_available_now(spark, sinks.write_points(writes, store), f"{job_dir}/checkpoint")
    return store.points.read()


def stream_document_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    batches: int = BATCHES,
) -> DataFrame:
    """Index the latest revision of each document in ``store``, regardless of arrival order."""
    job_dir = resolve_output_dir(spark, output_dir)
    indexer = index_corpus(spark, data_dir, job_dir, embedder)
    revisions = replay_table(
        spark, data_dir, "kb_revisions", f"{job_dir}/arrivals", batches
    )
    run_available_now(
        spark, sinks.write_index_updates(revisions, indexer), f"{job_dir}/checkpoint"
    )
    return read_stored_chunks(indexer.store, "revision_id")


def stream_question_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    model: LanguageModel = STAND_IN_MODEL,
    pacing: RateLimit | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Index the documents once, then append an answer to ``answers`` for each incoming question.

    Questions that failed in an earlier run or were answered by another model are reprocessed first.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    answerer = build_indexed_answerer(spark, data_dir, job_dir, embedder, model, pacing)
    questions = replay_table(
        spark, data_dir, "kb_questions", f"{job_dir}/arrivals", batches
    )
    answers = sinks.answers_table(spark, f"{job_dir}/answers")
    answerer.answer_missing(answers.read().select(questions.columns), answers)
    run_available_now(
        spark,
        sinks.write_answers(questions, answerer, answers),
        f"{job_dir}/checkpoint",
    )
    return answers.read().select("question_id", "asked_at", "sources", "answer")


def stream_chat_memory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each chat session's message count and last six messages in ``digests``."""
    job_dir = resolve_output_dir(spark, output_dir)
    messages = replay_table(
        spark, data_dir, "chat_messages", f"{job_dir}/arrivals", batches
    )
    digests = sinks.chat_memory_table(spark, f"{job_dir}/digests")
    run_available_now(
        spark, sinks.write_chat_memory(messages, digests), f"{job_dir}/checkpoint"
    )
    return memory.format_digests(digests.read())


def stream_span_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain hourly call, error and latency ``metrics`` per project and span kind."""
    job_dir = resolve_output_dir(spark, output_dir)
    columns = [
        *SPAN_KEY,
        "project_name",
        "span_kind",
        "start_time",
        "end_time",
        "status_code",
    ]
    spans = replay_table(
        spark, data_dir, "trace_spans", f"{job_dir}/arrivals", batches, columns
    )
    metrics = sinks.span_metrics_table(spark, f"{job_dir}/metrics")
    run_available_now(
        spark, sinks.write_span_metrics(spans, metrics), f"{job_dir}/checkpoint"
    )
    return metrics.read()

"""Jobs that trace model and vector store calls and report on the traces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from lakelore.execution import run_concurrently
from lakelore.models import STAND_IN_EMBEDDER, STAND_IN_MODEL, Embedder, LanguageModel
from lakelore.operators.calls import embed_text
from lakelore.operators.retrieval.points import validate_writes
from lakelore.operators.tracing import spans, traces, trees
from lakelore.operators.tracing.traces import attribute
from lakelore.plans.steps import complete_requests, load_store, resolve_output_dir
from lakelore.sources.lake import write_parquet
from lakelore.sources.tables import read_table


def model_call_spans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    model: LanguageModel = STAND_IN_MODEL,
    project: str = spans.PROJECT,
) -> DataFrame:
    """Complete the prompts, embed the questions and upsert the points, recording a span per call.

    Results are written to ``completions``, ``embeddings`` and ``store``. The ``spans`` output uses
    the ``trace_spans`` schema, so the trace reports can read it.
    """
    out = resolve_output_dir(spark, output_dir)

    def trace_completions() -> DataFrame:
        return spans.chain_spans(complete_requests(spark, data_dir, out, model))

    def trace_embeddings() -> DataFrame:
        questions = read_table(spark, data_dir, "kb_questions").select(
            "question_id", "question"
        )
        embeddings = write_parquet(
            embed_text(questions, "question", embedder), f"{out}/embeddings"
        )
        return spans.to_spans(
            embeddings, "embed", col("question_id"), spans.embedding_span(embedder)
        )

    def trace_upserts() -> DataFrame:
        start_time = spans.utc_now()
        collections = load_store(spark, data_dir, out).collections.read()
        call = spans.build_call_record(
            start_time, spans.utc_now(), when(isnotnull("reason"), "rejected")
        )
        validated = validate_writes(
            read_table(spark, data_dir, "point_upserts"), collections
        )
        writes = validated.select(
            "write_id", "collection_name", "dimension", "reason"
        ).distinct()
        return spans.to_spans(
            writes, "store", col("write_id"), spans.store_span("store", call)
        )

    trace_log = spans.TraceLog(spark, f"{out}/spans", project)
    trace_log.record(
        *run_concurrently(spark, trace_completions, trace_embeddings, trace_upserts)
    )
    target_cols = map(
        attribute, ("llm.model", "embedding.model", "vector_store.collection")
    )
    return (
        trace_log.table.read()
        .where(col("project_name") == project)
        .select(
            attribute("job.name").alias("job"),
            attribute("job.item").try_cast("long").alias("item_id"),
            "span_name",
            attribute("parent.name").alias("parent_name"),
            coalesce(*target_cols).alias("target"),
            (col("status_code") == "OK").alias("success"),
            attribute("error").alias("error"),
            "span_id",
            "parent_id",
        )
        .where(col("job").isin("generate", "embed", "store"))
    )


def model_reply_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each traced model response, or an error for a failed call or malformed reply."""
    return traces.extract_model_replies(read_table(spark, data_dir, "trace_spans"))


def span_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report span counts, error counts and exact latency percentiles per project and operation."""
    return traces.latency_report(read_table(spark, data_dir, "trace_spans"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per model using sketches."""
    return traces.approx_latency_percentiles(read_table(spark, data_dir, "trace_spans"))


def token_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily call counts and token usage per project and model."""
    return traces.token_usage(read_table(spark, data_dir, "trace_spans"))


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trace with its span count, duration, error count and completeness."""
    return traces.trace_summary(read_table(spark, data_dir, "trace_spans"))


def trace_span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each span's position in its trace's call tree."""
    return trees.build_span_tree(read_table(spark, data_dir, "trace_spans"))


def trace_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operation's self time (excluding child spans) and the errors it originates."""
    return traces.bottlenecks(read_table(spark, data_dir, "trace_spans"))

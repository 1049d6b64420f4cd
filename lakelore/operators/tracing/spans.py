"""Record model and vector store calls as spans, in the schema used by the trace reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    md5,
    nullif,
    nvl2,
    regexp_extract,
    size,
    struct,
    to_json,
    try_element_at,
    when,
)

from lakelore.functions.text import word_count
from lakelore.models import Embedder, LanguageModel
from lakelore.models.served import BAD_REPLY, STATUS_ERROR
from lakelore.sources.layers import LayeredTable, upsert_by_key
from lakelore.sources.tables import SCHEMAS

PROJECT = "lakelore"


@dataclass(frozen=True)
class Span:
    """A span to record for each result row. ``call`` is null where the call wasn't made.

    Spans that share a name within a trace each need a distinct ``number`` and can't be parents.
    """

    name: str
    kind: str
    call: Column
    parent: str | None = None
    attributes: Mapping[str, Column] = field(default_factory=dict)
    number: Column | None = None

    def named(self, name: str, extra_attributes: Mapping[str, Column]) -> "Span":
        """Return a copy of this span with a new name and additional attributes."""
        return replace(
            self, name=name, attributes={**self.attributes, **extra_attributes}
        )


def utc_now() -> Column:
    """Return the current UTC time as a literal, for timing steps that run as whole Spark jobs."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def build_call_record(
    start: Column, end: Column, error: Column | None = None
) -> Column:
    """Build the call struct for a call that wasn't timed inside a task."""
    error_field = lit(error).cast("string").alias("error")
    return struct(error_field, start.alias("start_time"), end.alias("end_time"))


def to_spans(results: DataFrame, job: str, item_id: Column, *spans: Span) -> DataFrame:
    """Expand a job's results into span rows, with one trace per ``item_id``."""

    def to_struct(span: Span) -> Column:
        attributes = {
            "job.name": lit(job),
            "job.item": item_id,
            "parent.name": lit(span.parent),
            "error": span.call["error"],
            **span.attributes,
        }
        values = array(*[value.cast("string") for value in attributes.values()])
        return struct(
            concat_ws("/", lit(job), item_id).alias("trace"),
            lit(span.name).alias("span_name"),
            concat_ws("/", lit(span.name), lit(span.number)).alias("span_key"),
            lit(span.parent).cast("string").alias("parent_name"),
            lit(span.kind).alias("span_kind"),
            span.call.alias("call"),
            map_from_arrays(lit(list(attributes)), values).alias("attributes"),
        )

    return results.select(inline(array(*map(to_struct, spans)))).where(
        isnotnull("call")
    )


class TraceLog:
    """A table of spans. IDs are derived from project, job and item, so a retry upserts its span."""

    def __init__(self, spark: SparkSession, path: str, project: str = PROJECT):
        self.project = project
        self.table = LayeredTable(
            spark, path, SCHEMAS["trace_spans"], upsert_by_key("trace_id", "span_id")
        )

    def of_job(self, job: str) -> DataFrame:
        """Return the stored spans for a job in this log's project."""
        matches_job = try_element_at("attributes", lit("job.name")) == job
        return self.table.read().where(
            (col("project_name") == self.project) & matches_job
        )

    def record(self, *spans: DataFrame) -> None:
        """Append the results of :func:`to_spans` under this log's project."""

        def build_id(name: Column) -> Column:
            return md5(concat(lit(f"{self.project}/"), "trace", lit("/"), name))

        self.table.append(
            reduce(DataFrame.union, spans).withColumns(
                {
                    "trace_id": build_id(lit("")),
                    "span_id": build_id(col("span_key")),
                    "parent_id": build_id(col("parent_name")),
                    "project_name": lit(self.project),
                    "start_time": col("call.start_time"),
                    "end_time": col("call.end_time"),
                    "status_code": nvl2("call.error", lit("ERROR"), lit("OK")),
                }
            )
        )


def generation_span(
    model_name: Column,
    response_col: str,
    parent: str | None = None,
    prompt_tokens: Column | None = None,
    call: Column | None = None,
) -> Span:
    """Build the span for a row's ``generation_call``, with the attributes of a served model call.

    Models don't report token counts, so word counts are used instead.
    """
    call = col("generation_call") if call is None else call
    error = call["error"]
    error_status = nullif(regexp_extract(error, rf"^{STATUS_ERROR}(\d+)$", 1), lit(""))
    attributes = {
        "llm.model": model_name,
        "llm.prompt_tokens": lit(prompt_tokens),
        "llm.completion_tokens": when(error.isNull(), word_count(response_col)),
        "http.status": when(error.isNull() | (error == BAD_REPLY), "200").otherwise(
            error_status
        ),
        "http.body": when(
            error.isNull(), to_json(struct(col(response_col).alias("response")))
        ),
    }
    return Span("llm", "LLM", call, parent, attributes)


def embedding_span(embedder: Embedder, parent: str | None = None) -> Span:
    """Build the span for a row's ``embedding_call``."""
    call = col("embedding_call")
    attributes = {
        "embedding.model": lit(embedder.name),
        "embedding.dimension": lit(embedder.dimension),
        "embedding.success": call["error"].isNull(),
    }
    return Span("embedding", "EMBEDDING", call, parent, attributes)


def store_span(name: str, call: Column, **extra_attributes: Column) -> Span:
    """Build the span for a vector store call on a row's collection."""
    attributes = {
        "collection": col("collection_name"),
        "dimension": col("dimension"),
        "success": call["error"].isNull(),
        **extra_attributes,
    }
    prefixed_attributes = {
        f"vector_store.{key}": value for key, value in attributes.items()
    }
    return Span(name, "STORE", call, attributes=prefixed_attributes)


def chunk_spans(chunks: DataFrame, embedder: Embedder) -> DataFrame:
    """Build an ``embedding`` span for each chunk that was sent to the model."""
    span = embedding_span(embedder)
    span = span.named(span.name, {"vector_store.collection": col("collection_name")})
    return to_spans(
        chunks, "index", concat_ws(":", "doc_id", "chunk_no", "revision_id"), span
    )


def chain_spans(completions: DataFrame) -> DataFrame:
    """Build a ``chain`` span per prompt request, with an ``llm`` child if the model was called."""
    model_name, now = col("model_name"), utc_now()
    call = coalesce("generation_call", build_call_record(now, now, col("error")))
    attributes = {"llm.model": model_name, "chain.name": col("chain_name")}
    chain_span = Span("chain", "CHAIN", call, attributes=attributes)
    llm_span = generation_span(
        model_name, "response", chain_span.name, col("prompt_tokens")
    )
    return to_spans(completions, "generate", col("request_id"), chain_span, llm_span)


def answer_spans(
    answers: DataFrame, embedder: Embedder, model: LanguageModel
) -> DataFrame:
    """Build an ``answer`` span per question, with embedding, retrieval and generation child spans.

    Retrieval is a shuffle shared by all questions, so its span is the time between the two calls.
    If the answers have a ``rewrite_call``, which rewrote their ``question``, its span comes first.
    """
    start_time = col("embedding_call.start_time")
    rewrite_spans = []
    if "rewrite_call" in answers.columns:
        call = col("rewrite_call")
        rewrite_span = generation_span(lit(model.name), "question", "answer", call=call)
        start_time = coalesce(call["start_time"], start_time)
        rewrite_spans = [rewrite_span.named("rewrite", {})]
    embed_end = col("embedding_call.end_time")
    retrieval_end = coalesce("generation_call.start_time", embed_end)
    end_time = coalesce("generation_call.end_time", embed_end)
    root_call = build_call_record(start_time, end_time, col("error"))
    retrieval_attributes = {
        "vector_store.collection": col("collection_name"),
        "retrieval.hits": size("hits"),
    }
    return to_spans(
        answers,
        "answer",
        col("question_id"),
        Span("answer", "CHAIN", root_call),
        *rewrite_spans,
        embedding_span(embedder, "answer"),
        Span(
            "retrieval",
            "RETRIEVER",
            build_call_record(embed_end, retrieval_end),
            "answer",
            retrieval_attributes,
        ),
        generation_span(lit(model.name), "answer", "answer", col("prompt_tokens")),
    )


def exchange_spans(
    exchanges: DataFrame, embedder: Embedder, model: LanguageModel
) -> DataFrame:
    """Build a ``chat`` span per exchange, with ``rewrite``, ``retrieve`` and ``answer`` children.

    ``embed`` is a child of ``retrieve``. Only questions with chat history are rewritten, and the
    ``rewrite`` span has zero duration if no model was called for it.
    """
    history_count = col("memory_size") - nvl2("answer", lit(2), lit(0))
    embed_start = col("embedding_call.start_time")
    embed_end = col("embedding_call.end_time")
    retrieval_end = coalesce("generation_call.start_time", embed_end)
    start_time = coalesce("rewrite_call.start_time", embed_start)
    root_call = build_call_record(
        start_time, coalesce("generation_call.end_time", embed_end), col("error")
    )
    zero_duration_call = build_call_record(start_time, start_time)
    rewrite_call = when(history_count > 0, coalesce("rewrite_call", zero_duration_call))
    retrieval_call = build_call_record(
        embed_start, retrieval_end, col("embedding_call.error")
    )
    model_name = lit(model.name)
    question_col = "standalone_question"
    question_tokens = word_count(question_col)

    def to_chat_span(span: Span, name: str, output: Column) -> Span:
        session_attributes = {
            "chat.session": col("session_id"),
            "chat.history_count": history_count,
        }
        return span.named(name, {**session_attributes, "output": output})

    embed_span = embedding_span(embedder, "retrieve").named(
        "embed", {"llm.prompt_tokens": question_tokens}
    )
    rewrite_span = generation_span(
        model_name, question_col, "chat", question_tokens, rewrite_call
    )
    answer_span = generation_span(model_name, "answer", "chat", col("prompt_tokens"))
    return to_spans(
        exchanges,
        "chat",
        col("question_id"),
        to_chat_span(Span("chat", "CHAIN", root_call), "chat", col("answer")),
        to_chat_span(rewrite_span, "rewrite", col(question_col)),
        to_chat_span(
            Span("retrieve", "RETRIEVER", retrieval_call, "chat"),
            "retrieve",
            col("sources"),
        ),
        to_chat_span(embed_span, "embed", lit(None)),
        to_chat_span(answer_span, "answer", col("answer")),
    )

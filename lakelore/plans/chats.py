"""Chat memory and conversational question answering.

With ``rewrite``, the language model rewrites each follow-up as a standalone question. Otherwise the
session history is prepended to the question, which avoids an extra model call.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from lakelore.execution import materialize
from lakelore.models import STAND_IN_EMBEDDER, STAND_IN_MODEL, Embedder, LanguageModel
from lakelore.operators.calls import RateLimit
from lakelore.operators.generation import conversations, memory, replay
from lakelore.operators.generation.answering import ANSWER_OPTIONS, ANSWER_TEMPLATE
from lakelore.operators.generation.conversations import EXCHANGE_SCHEMA
from lakelore.operators.tracing import spans
from lakelore.operators.tracing.traces import attribute
from lakelore.plans.steps import build_indexed_answerer, resolve_output_dir
from lakelore.sources.lake import write_parquet
from lakelore.sources.layers import LayeredTable, upsert_by_key
from lakelore.sources.tables import read_table

# Default sampling options for chats with a real model.
CHAT_OPTIONS = {
    "temperature": 0.1,
    "num_predict": 8096,
    "num_ctx": 4096,
    "top_p": 0.9,
    "top_k": 40,
    "repeat_penalty": 1.1,
}


def conversation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat message with its preceding session history."""
    return memory.conversation_history(read_table(spark, data_dir, "chat_messages"))


def recent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return truncated previews of the last six messages in each chat session."""
    return memory.recent_messages(read_table(spark, data_dir, "chat_messages"))


def conversation_answer_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    model: LanguageModel = STAND_IN_MODEL,
    rewrite: bool = False,
    template: str = ANSWER_TEMPLATE,
    options: Mapping[str, float] = ANSWER_OPTIONS,
    pacing: RateLimit | None = None,
) -> DataFrame:
    """Answer the first pending question in each session and append the exchange to its history.

    Exchanges are upserted into ``exchanges``, so a rerun with the same model and settings skips
    completed ones. Writes the updated history of all sessions to ``memory`` and call traces to
    ``spans``.
    """
    out = resolve_output_dir(spark, output_dir)
    messages = read_table(spark, data_dir, "chat_messages")
    questions = conversations.first_question_per_session(
        read_table(spark, data_dir, "kb_questions")
    )
    exchanges = LayeredTable(
        spark, f"{out}/exchanges", EXCHANGE_SCHEMA, upsert_by_key("question_id")
    )

    settings = {"template": template, "options": options, "payload": ["text"]}
    answerer = build_indexed_answerer(
        spark, data_dir, out, embedder, model, pacing, **settings
    )
    completed_exchanges = exchanges.read().where(isnotnull("answer") & answerer.is_own)
    unanswered = conversations.with_history(
        questions.join(completed_exchanges, "question_id", "anti"),
        messages.unionByName(conversations.exchanges_to_messages(completed_exchanges)),
    )
    exchanges.append(
        conversations.answer_conversations(materialize(unanswered), answerer, rewrite)
    )

    stored_exchanges = exchanges.read()
    write_parquet(
        conversations.merge_chat_history(messages, stored_exchanges), f"{out}/memory"
    )
    spans.TraceLog(spark, f"{out}/spans").record(
        spans.exchange_spans(stored_exchanges, embedder, model)
    )
    return stored_exchanges.join(questions, "question_id", "semi").select(
        "session_id",
        "question_id",
        "standalone_question",
        "sources",
        "answer",
        when(isnotnull("answer"), col("last_turn")).alias("answer_turn"),
        "memory_size",
    )


def question_set_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    model: LanguageModel = STAND_IN_MODEL,
    rewrite: bool = False,
    template: str = ANSWER_TEMPLATE,
    options: Mapping[str, float] = ANSWER_OPTIONS,
    pacing: RateLimit | None = None,
    project: str = spans.PROJECT,
) -> DataFrame:
    """Answer every question, using session history where requested, and return source previews.

    Writes the answered questions to ``question_set`` and call traces to ``spans``.
    """
    out = resolve_output_dir(spark, output_dir)
    settings = {"template": template, "options": options, "payload": ["text"]}
    answered_questions = conversations.answer_question_set(
        read_table(spark, data_dir, "kb_questions"),
        read_table(spark, data_dir, "chat_messages"),
        build_indexed_answerer(
            spark, data_dir, out, embedder, model, pacing, **settings
        ),
        rewrite,
    )
    answers = write_parquet(answered_questions, f"{out}/question_set")
    traces = spans.answer_spans(answers, embedder, model)
    spans.TraceLog(spark, f"{out}/spans", project).record(traces)
    return conversations.source_previews(answers)


def chat_session_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    model: LanguageModel = STAND_IN_MODEL,
    rewrite: bool = False,
    template: str = ANSWER_TEMPLATE,
    options: Mapping[str, float] = ANSWER_OPTIONS,
    pacing: RateLimit | None = None,
    project: str = spans.PROJECT,
) -> DataFrame:
    """Replay each session's inputs in order, handling the ``quit`` and ``memory`` commands.

    Exchanges are committed to ``replay`` as they complete. A failed exchange stops its session, and
    a rerun resumes from there. Writes the updated history to ``memory`` and traces to ``spans``.
    """
    out = resolve_output_dir(spark, output_dir)
    messages = read_table(spark, data_dir, "chat_messages")
    exchanges = LayeredTable(spark, f"{out}/replay", replay.REPLAY_SCHEMA)
    settings = {"template": template, "options": options, "payload": ["text"]}
    answerer = build_indexed_answerer(
        spark, data_dir, out, embedder, model, pacing, **settings
    )
    user_inputs = read_table(spark, data_dir, "kb_questions")
    replay_results = replay.replay_sessions(
        user_inputs, messages, answerer, exchanges, rewrite
    )
    stored_exchanges = exchanges.read().where(answerer.is_own)
    write_parquet(
        conversations.merge_chat_history(messages, stored_exchanges), f"{out}/memory"
    )
    traces = spans.exchange_spans(
        replay.latest_attempts(stored_exchanges), embedder, model
    )
    spans.TraceLog(spark, f"{out}/spans", project).record(traces)
    return replay_results


def traced_chat_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    model: LanguageModel = STAND_IN_MODEL,
    template: str = ANSWER_TEMPLATE,
    options: Mapping[str, float] | None = None,
    pacing: RateLimit | None = None,
    project: str = spans.PROJECT,
) -> DataFrame:
    """Replay all chat sessions and return the spans of every exchange with each step's output.

    A real ``model`` rewrites follow-up questions and defaults to the standard rate limit and
    ``CHAT_OPTIONS``.
    """
    out = resolve_output_dir(spark, output_dir)
    is_real_model = model is not STAND_IN_MODEL
    chat_session_replay(
        spark,
        data_dir,
        out,
        embedder=embedder,
        model=model,
        rewrite=is_real_model,
        template=template,
        options=options or (CHAT_OPTIONS if is_real_model else ANSWER_OPTIONS),
        pacing=pacing or (RateLimit() if is_real_model else None),
        project=project,
    )
    chat_spans = spans.TraceLog(spark, f"{out}/spans", project).of_job("chat")
    return chat_spans.select(
        attribute("job.item").cast("long").alias("question_id"),
        "span_name",
        attribute("chat.session").cast("long").alias("session_id"),
        "span_kind",
        attribute("chat.history_count").cast("long").alias("history_count"),
        attribute("output").alias("output"),
        attribute("llm.prompt_tokens").cast("long").alias("prompt_tokens"),
        "trace_id",
        "span_id",
        "parent_id",
    )

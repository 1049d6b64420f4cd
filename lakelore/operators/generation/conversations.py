"""Conversational question answering using chat session history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    posexplode_outer,
    stack,
    when,
    zeroifnull,
)

from lakelore.execution import materialize
from lakelore.functions.templates import render_prompt
from lakelore.functions.text import preview, strip
from lakelore.operators.calls import CALL_TYPE
from lakelore.operators.generation.answering import Answerer, clean_questions
from lakelore.operators.generation.memory import build_transcripts
from lakelore.operators.ordering import first_per_group

REWRITE_TEMPLATE = (
    "Conversation so far:\n{history}\n\nNext question: {question}\n\n"
    "Restate the next question so that it can be understood without the conversation."
)
SOURCE_PREVIEW_WIDTH = 250

# An exchange consists of a question, its answer and the resulting session state.
EXCHANGE_SCHEMA = f"""
    session_id bigint, question_id bigint, asked_at timestamp_ntz, question string,
    standalone_question string, sources string, answer string, error string,
    history string, memory_size bigint, last_turn bigint, prompt_tokens int, setting_id string,
    rewrite_call {CALL_TYPE}, embedding_call {CALL_TYPE}, generation_call {CALL_TYPE}"""


def with_history(df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Join session state to each question, aggregating only the sessions referenced in ``df``."""
    sessions_df = df.select("session_id").distinct()
    state_df = build_transcripts(messages_df.join(sessions_df, "session_id", "semi"))
    return df.join(state_df, "session_id", "left").fillna(
        {"memory_size": 0, "last_turn": -1}
    )


def _with_standalone_question(
    asked: DataFrame, answerer: Answerer, rewrite: bool
) -> DataFrame:
    """Add a ``standalone_question`` that can be understood without the ``history``.

    By default, the history is prepended to the question. With ``rewrite``, the language model
    rewrites the question, falling back to the default for first questions and failed calls.
    """
    standalone = concat_ws("\n", "history", "question")
    if not rewrite:
        null_call = lit(None).cast(CALL_TYPE)
        return asked.withColumns(
            {"standalone_question": standalone, "rewrite_call": null_call}
        )
    prompt = render_prompt(
        REWRITE_TEMPLATE, history=col("history"), question=col("question")
    )
    rewritten = coalesce("response", standalone).alias("standalone_question")
    call = col("generation_call").alias("rewrite_call")
    return materialize(
        answerer.complete(asked, prompt).select(*asked.columns, rewritten, call)
    )


def answer_conversations(
    asked: DataFrame, answerer: Answerer, rewrite: bool = False
) -> DataFrame:
    """Answer one question per session and return the exchanges.

    ``asked`` must include the session state. A failed answer leaves that state unchanged.
    """
    is_answered = col("answer").isNotNull()
    new_message_count = when(is_answered, 2).otherwise(0)
    updated_history = concat_ws("\n", "history", "question", "answer")
    standalone_df = _with_standalone_question(asked, answerer, rewrite)
    return answerer.answer_questions(
        standalone_df, strip("standalone_question")
    ).withColumns(
        {
            "history": when(is_answered, updated_history).otherwise(col("history")),
            "memory_size": col("memory_size") + new_message_count,
            "last_turn": col("last_turn") + new_message_count,
        }
    )


def first_question_per_session(df: DataFrame) -> DataFrame:
    """Return the first non-blank question in each chat session."""
    chat_df = clean_questions(df).where(col("session_id").isNotNull())
    return first_per_group(chat_df, ["session_id"], ["question_id"])


def exchanges_to_messages(exchanges_df: DataFrame) -> DataFrame:
    """Unpivot each answered exchange into a user message and an assistant message."""
    turn = col("last_turn").cast("int")
    sent_at = col("asked_at")
    stacked_messages = stack(
        lit(2),
        *(turn - 1, lit("user"), col("question"), sent_at),
        *(turn, lit("assistant"), col("answer"), sent_at),
    ).alias("turn", "role", "content", "sent_at")
    return exchanges_df.where(col("answer").isNotNull()).select(
        "session_id", stacked_messages
    )


def merge_chat_history(messages_df: DataFrame, exchanges_df: DataFrame) -> DataFrame:
    """Union stored messages with those from the exchanges and drop duplicate rows."""
    return messages_df.unionByName(exchanges_to_messages(exchanges_df)).distinct()


def answer_question_set(
    questions_df: DataFrame,
    messages_df: DataFrame,
    answerer: Answerer,
    rewrite: bool = False,
) -> DataFrame:
    """Answer each non-blank question, using stored history where requested, as shown in ``mode``.

    Questions are answered independently and do not affect each other's history.
    """
    session_id = when(col("use_conversational"), col("session_id"))
    cleaned_df = clean_questions(questions_df).withColumn("session_id", session_id)
    simple_df = cleaned_df.where(col("session_id").isNull()).withColumn(
        "mode", lit("simple")
    )
    chat_df = with_history(cleaned_df.where(col("session_id").isNotNull()), messages_df)
    chat_df = chat_df.withColumn("mode", lit("conversational"))
    combined_df = chat_df.unionByName(simple_df, allowMissingColumns=True)
    standalone_df = _with_standalone_question(combined_df, answerer, rewrite).select(
        "question_id",
        "collection_name",
        "category",
        "mode",
        "rewrite_call",
        strip("standalone_question").alias("question"),
    )
    return answerer.answer_questions(materialize(standalone_df))


def source_previews(answers_df: DataFrame) -> DataFrame:
    """Explode answers to one row per source, or one row with ``source_no`` 0 if there are none."""
    return answers_df.select(
        "*", posexplode_outer("hits").alias("place", "hit")
    ).select(
        "question_id",
        zeroifnull(col("place") + 1).alias("source_no"),
        "category",
        "mode",
        "answer",
        "hit.doc_id",
        "hit.chunk_no",
        preview("hit.text", SOURCE_PREVIEW_WIDTH).alias("preview"),
    )

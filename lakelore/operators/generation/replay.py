"""Replay chat sessions in order, so that each answer uses the preceding exchanges as history.

Each session is sequential, but sessions are independent and run in parallel: step *n* is one
distributed search for every session's *n*-th question. The index is prepared once for all steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    least,
    lower,
    when,
    zeroifnull,
)

from lakelore.execution import (
    prepare_lookup_table,
    materialize,
    run_concurrently,
    staged,
)
from lakelore.functions.text import or_empty, strip
from lakelore.operators.generation.answering import Answerer
from lakelore.operators.generation.conversations import (
    EXCHANGE_SCHEMA,
    answer_conversations,
    with_history,
)
from lakelore.operators.ordering import first_per_group, with_running_totals
from lakelore.sources.layers import LayeredTable

# Chat control commands, which are not treated as questions.
QUIT = "quit"
SHOW_MEMORY = "memory"

REPLAY_SCHEMA = f"{EXCHANGE_SCHEMA}, step bigint"

_STATE = ("history", "memory_size", "last_turn")


def annotate_session_steps(df: DataFrame) -> DataFrame:
    """Add each chat line's ``action`` and ``step``, the session's running question count."""
    df = df.withColumn("question", strip("question"))
    command = lower("question")
    quit_df = (
        df.where(command == QUIT)
        .groupBy("session_id")
        .agg(F.min("question_id").alias("end"))
    )
    action = (
        when(col("question_id") > col("end"), "ignored")
        .when(or_empty("question") == "", "blank")
        .when(command.isin(QUIT, SHOW_MEMORY), command)
        .otherwise("answered")
    )
    joined_df = df.join(prepare_lookup_table(quit_df), "session_id", "left")
    actions_df = joined_df.withColumn("action", action).drop("end")
    is_question = (col("action") == "answered").cast("int")
    return with_running_totals(
        actions_df, ["session_id"], [col("question_id")], {"step": is_question}
    )


def replay_sessions(
    lines_df: DataFrame,
    messages_df: DataFrame,
    answerer: Answerer,
    table: LayeredTable,
    rewrite: bool = False,
) -> DataFrame:
    """Replay all chat sessions and return each line's action, answer and memory size.

    Only questions with no answer in ``table`` are processed, and each step commits its exchanges
    there. A failed exchange halts its session. Rerunning therefore resumes after an interruption or
    outage and picks up newly added lines. Exchanges from other models or settings are ignored.
    """
    lines_df = lines_df.where(isnotnull("session_id"))
    annotated_df, initial_df = run_concurrently(
        lines_df.sparkSession,
        lambda: materialize(annotate_session_steps(lines_df)),
        lambda: materialize(
            with_history(lines_df.select("session_id").distinct(), messages_df)
        ),
    )

    def read_answers() -> DataFrame:
        return table.read().where(isnotnull("answer") & answerer.is_own)

    is_question = col("action") == "answered"
    pending_df = annotated_df.where(is_question).join(
        read_answers(), "question_id", "anti"
    )
    first_step, last_step = pending_df.agg(F.min("step"), F.max("step")).first()
    if first_step:
        # Partition by step so that each iteration scans only its own rows.
        with (
            staged(pending_df, partition_by=["step"]) as staged_df,
            answerer.in_steps(staged_df, "step") as prepared,
        ):
            for step in range(first_step, last_step + 1):
                prev_df = (
                    initial_df
                    if step == 1
                    else read_answers().where(col("step") == step - 1)
                )
                state_df = prev_df.select("session_id", *_STATE)
                step_df = staged_df.where(col("step") == step)
                questions_df = step_df.join(state_df, "session_id")
                table.append(
                    answer_conversations(
                        questions_df, prepared.expecting(step_df), rewrite
                    )
                )

    progress_df = (
        read_answers().groupBy("session_id").agg(F.max("step").alias("played"))
    )
    new_message_count = 2 * least("step", zeroifnull("played"))
    return (
        annotated_df.join(
            initial_df.join(progress_df, "session_id", "left"), "session_id"
        )
        .join(
            read_answers().select("question_id", "sources", "answer"),
            "question_id",
            "left",
        )
        .withColumn("memory_size", col("memory_size") + new_message_count)
        .select(
            "question_id", "session_id", "action", "sources", "answer", "memory_size"
        )
    )


def latest_attempts(exchanges_df: DataFrame) -> DataFrame:
    """Return each question's successful exchange, falling back to its latest failed attempt."""
    order_by = [isnull("answer"), desc("embedding_call.start_time")]
    return first_per_group(exchanges_df, ["question_id"], order_by)

"""Refresh stored answers after document revisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, isnull, struct, when

from lakelore.execution import prepare_lookup_table
from lakelore.operators.generation.answering import (
    ANSWER_SCHEMA,
    QUESTION_COLUMNS,
    Answerer,
    format_context,
)
from lakelore.operators.ordering import first_per_group
from lakelore.sources.layers import LayeredTable, upsert_by_key

_ANSWER_COLUMNS = (
    "answer",
    "generation_call",
    "prompt_tokens",
    "setting_id",
    "replaced",
)
_RETRIEVAL_COLUMNS = ("hits", "sources", "embedding_call")


def answer_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the table of current answers by question; ``replaced`` holds any previous answer."""
    schema = f"""
        question_id bigint, collection_name string, question string, {ANSWER_SCHEMA},
        replaced struct<sources:string, answer:string>"""
    return LayeredTable(spark, path, schema, upsert_by_key("question_id"))


def retry_failed_generations(answers: LayeredTable, answerer: Answerer) -> None:
    """Retry questions where only the LLM call failed, reusing their stored hits."""
    unanswered = answers.read().where(isnull("answer") & isnull("embedding_call.error"))
    answers.append_in_shares(
        unanswered.drop("answer"), ["question_id"], answerer.with_answer
    )


def _find_affected_collections(answers: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return collections that received a revised document or have an answer citing one."""
    citations = answers.select(
        "collection_name", explode("hits.doc_id").alias("doc_id")
    )
    citing_collections = (
        citations.distinct().join(revisions, "doc_id", "semi").select("collection_name")
    )
    return citing_collections.union(revisions.select("collection_name")).distinct()


def refresh_answers(
    answers: DataFrame, revisions: DataFrame, answerer: Answerer
) -> DataFrame:
    """Return updated rows for answers whose hits differ in the revised index used by ``answerer``.

    The model is called only when the context text has changed. If the same text now comes from
    different chunks, the sources are updated and the answer is kept. A failed generation keeps the
    new hits and ``replaced`` for :func:`retry_failed_generations`. If embedding fails, the question
    keeps its answer and the error is recorded until a later refresh succeeds.
    """
    affected_collections = prepare_lookup_table(
        _find_affected_collections(answers, revisions)
    )
    old_values = struct(*_RETRIEVAL_COLUMNS, *_ANSWER_COLUMNS, "error").alias("old")
    answered = answers.where(isnotnull("answer"))
    candidates = answered.join(affected_collections, "collection_name", "semi")
    # Join the old hits after the search to keep their text out of its shuffles.
    join_key = struct(*QUESTION_COLUMNS).alias("asked")
    previous_answers = first_per_group(
        candidates.select(join_key, old_values), ["asked"], ["old.answer"]
    )

    def update_when(condition: Column, columns: Sequence[str]) -> dict[str, Column]:
        return {
            name: when(condition, col(name)).otherwise(col("old")[name])
            for name in columns
        }

    is_embedded = isnull("embedding_call.error")
    is_stale = col("is_stale")
    sources_changed = col("sources") != col("old.sources")
    changed = (
        answerer.with_hits(candidates.select(*QUESTION_COLUMNS))
        .withColumn("asked", join_key)
        .join(previous_answers, "asked")
        .drop("asked")
        .withColumn(
            "is_stale", is_embedded & (format_context() != format_context("old.hits"))
        )
        .where(is_stale | sources_changed | ~is_embedded | isnotnull("old.error"))
        .withColumn("replaced", struct("old.sources", "old.answer"))
    )
    refreshed = answerer.with_answer(changed, when(is_stale, col("question")))
    return refreshed.withColumns(
        update_when(is_stale, _ANSWER_COLUMNS)
        | update_when(is_embedded, _RETRIEVAL_COLUMNS)
    )

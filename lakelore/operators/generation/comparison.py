"""Compare answers to the same questions across settings, using a single retrieval pass."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    inline,
    isnotnull,
    length,
    lit,
    struct,
)

from lakelore.execution import staged
from lakelore.operators.generation.answering import (
    ANSWER_OPTIONS,
    ANSWER_TEMPLATE,
    QUESTION_COLUMNS,
    Answerer,
    format_sources,
)
from lakelore.operators.retrieval.search import TOP_K
from lakelore.sources.layers import LayeredTable, upsert_by_key

# Prompt that instructs the model to answer only from the retrieved context.
GROUNDED_TEMPLATE = (
    "Use the following pieces of context to answer the question at the end. \n"
    "If you don't know the answer based on the context, just say that you don't know, "
    "don't try to make up an answer.\n\n"
    "Context:\n{context}\n\nQuestion: {question}\n\n"
    "Answer: Let me help you based on the information provided. "
)


@dataclass(frozen=True)
class AnswerSetting:
    """An answer configuration: prompt template, number of hits, sampling options and model name."""

    template: str = ANSWER_TEMPLATE
    k: int = TOP_K
    options: Mapping[str, float] = field(default_factory=dict)
    model_name: str | None = None


DEFAULT_SETTINGS = {
    "plain": AnswerSetting(k=3),
    "grounded": AnswerSetting(GROUNDED_TEMPLATE, options=ANSWER_OPTIONS),
}


def comparison_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the table that stores the latest answer per question and setting."""
    schema = """
        question_id bigint, collection_name string, question string, setting string,
        setting_id string, template string, options string, sources string, prompt_length int,
        answer string, error string"""
    return LayeredTable(spark, path, schema, upsert_by_key("question_id", "setting"))


def compare_settings(
    questions_df: DataFrame,
    answerer: Answerer,
    settings: Mapping[str, AnswerSetting],
    table: LayeredTable,
) -> None:
    """Upsert answers for question and setting pairs whose stored answer is missing or stale.

    Retrieval runs once per question, using the largest ``k`` of any setting. Settings then run
    sequentially, so the answerer's rate limit applies across all of them.
    """
    variants = {
        name: replace(answerer, **vars(setting)) for name, setting in settings.items()
    }
    setting_structs = [
        struct(lit(name).alias("setting"), lit(variant.setting_id).alias("setting_id"))
        for name, variant in variants.items()
    ]
    pairs_df = questions_df.select(*QUESTION_COLUMNS, inline(array(*setting_structs)))
    pending_df = pairs_df.join(
        table.read().where(isnotnull("answer")), pairs_df.columns, "anti"
    )
    pending_settings = collect_set("setting").cast("array<string>")
    queries_df = pending_df.groupBy(*QUESTION_COLUMNS).agg(
        pending_settings.alias("due")
    )
    retriever = replace(answerer, k=max(setting.k for setting in settings.values()))

    with staged(retriever.with_hits(queries_df)) as retrieved_df:
        for name, variant in variants.items():
            metadata_cols = {
                "setting": lit(name),
                "template": lit(variant.template),
                "options": lit(json.dumps(dict(variant.options))),
                "sources": format_sources(),
                "prompt_length": length(variant.prompt(col("question"))),
            }
            df = retrieved_df.where(array_contains("due", name))
            df = df.withColumn("hits", F.slice("hits", 1, variant.k)).withColumns(
                metadata_cols
            )
            table.append_in_shares(df, ["question_id"], variant.with_answer)

"""Prompt chains: render a template for each row and send it to a language model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)

from lakelore.functions.templates import render_prompt, render_template
from lakelore.functions.text import format_two_decimals, word_count
from lakelore.models import LanguageModel
from lakelore.models.interfaces import get_backend_name
from lakelore.operators.calls import RateLimit, generate_text
from lakelore.operators.retail.profiles import summarize_columns
from lakelore.operators.retail.reports import state_summary

SQL_CHAIN = "sql_draft"

TABLE_TEMPLATE = (
    "Each line below describes one column of a table with {records} rows: its name, count, mean, "
    "standard deviation, minimum and maximum.\n\n{data_summary}\n\n"
    "Give three business insights that these figures support."
)
STATE_TEMPLATE = (
    "State {state} had {transactions} transactions, revenue of {revenue} and a mean satisfaction "
    "of {satisfaction}. Its most frequent product is {product} and its busiest channel is "
    "{channel}.\n\nGive three insights for the manager of this state."
)


def with_default_options(requests_df: DataFrame, **defaults: float) -> DataFrame:
    """Fill null ``model_options`` fields with the given defaults."""
    option_cols = [
        coalesce(col("model_options")[name], lit(defaults.get(name))).alias(name)
        for name in requests_df.schema["model_options"].dataType.names
    ]
    return requests_df.withColumn("model_options", struct(*option_cols))


def render_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id`` and add the rendered ``prompt``, or an ``error`` on failure."""
    error = when(isnull("template"), "no_template").when(
        isnull("prompt"), "missing_value"
    )
    return (
        requests_df.dropDuplicates(["request_id"])
        .withColumn("prompt", render_template(col("template"), col("input_values")))
        .withColumn("error", error)
    )


def run_chains(
    requests_df: DataFrame, model: LanguageModel, pacing: RateLimit | None = None
) -> DataFrame:
    """Render each request and send it with its own model name and options.

    Exactly one of ``response`` and ``error`` is set. Requests that fail to render are not sent.
    """
    rendered_df = render_requests(requests_df).fillna({"model_name": model.name})
    responses_df = generate_text(
        rendered_df, "prompt", model, col("model_name"), col("model_options"), pacing
    )
    return responses_df.withColumns(
        {
            "error": coalesce("error", "generation_call.error"),
            "prompt_tokens": word_count("prompt"),
            "backend": lit(get_backend_name(model)),
        }
    )


def generate_sql(
    requests_df: DataFrame, model: LanguageModel, pacing: RateLimit | None = None
) -> DataFrame:
    """Run the SQL generation requests and add their ``table_name`` and ``requirement``.

    ``response`` holds the generated SQL, which is never executed.
    """
    drafts_df = run_chains(
        requests_df.where(col("chain_name") == SQL_CHAIN), model, pacing
    )
    return drafts_df.withColumns(
        {
            "table_name": try_element_at("input_values", lit("table")),
            "requirement": try_element_at("input_values", lit("requirement")),
        }
    )


def table_insights(
    df: DataFrame, columns: Sequence[str], model: LanguageModel
) -> DataFrame:
    """Return one row with the table's statistics as text, the prompt and the model's response."""
    prompt = render_prompt(
        TABLE_TEMPLATE, records=col("total_records"), data_summary=col("data_summary")
    )
    return generate_text(
        summarize_columns(df, columns).withColumn("prompt", prompt), "prompt", model
    )


def state_insights(enriched_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each state's sales summary, the prompt built from it and the model's response."""
    unknown = lit("unknown")
    prompt = render_prompt(
        STATE_TEMPLATE,
        state=coalesce("state", unknown),
        transactions=col("transactions"),
        revenue=format_two_decimals("revenue"),
        satisfaction=format_two_decimals("avg_satisfaction"),
        product=coalesce("top_product", unknown),
        channel=coalesce("top_channel", unknown),
    )
    return generate_text(
        state_summary(enriched_df).withColumn("prompt", prompt), "prompt", model
    )

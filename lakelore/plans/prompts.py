"""Jobs that render prompts and run batch inference with a language model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakelore.execution import run_concurrently
from lakelore.models import STAND_IN_MODEL, LanguageModel, ServedModel
from lakelore.operators.calls import RateLimit
from lakelore.operators.generation import prompts
from lakelore.operators.tracing import spans
from lakelore.plans.customers import (
    MEASURES,
    customer_density_grid,
    customer_histograms,
)
from lakelore.plans.sales import enrich_transactions
from lakelore.plans.steps import complete_requests, resolve_output_dir, prompt_requests
from lakelore.sources.lake import write_parquet
from lakelore.sources.tables import read_table

_RESULT = ("request_id", "chain_name", "model_name", "response", "error")


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each request's template with its input values, returning a prompt or an error."""
    requests = read_table(spark, data_dir, "prompt_requests")
    return prompts.render_requests(requests).select("request_id", "prompt", "error")


def prompt_chain_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: LanguageModel = STAND_IN_MODEL,
    commits: int | None = None,
    project: str = spans.PROJECT,
) -> DataFrame:
    """Write a response or an error for every request to ``completions``, and log ``spans``.

    A rerun sends only the requests without a stored result. Increasing ``commits`` reduces the work
    lost if the job is interrupted.
    """
    output_root = resolve_output_dir(spark, output_dir)
    completions = complete_requests(
        spark, data_dir, output_root, model, commits=commits
    )
    spans.TraceLog(spark, f"{output_root}/spans", project).record(
        spans.chain_spans(completions)
    )
    return completions.select(*_RESULT)


def served_model_generation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    url: str | None = None,
    model: LanguageModel | None = None,
    model_name: str = "default",
    timeout_seconds: float = 120.0,
    pacing: RateLimit | None = None,
    commits: int | None = None,
    retry_failed: bool = False,
    project: str = spans.PROJECT,
) -> DataFrame:
    """Send each request and its options to ``model`` or the ``url`` endpoint, with rate limiting.

    A rejected or timed-out call fails only its own row in ``completions``; rerun with
    ``retry_failed`` to retry it. If neither ``model`` nor ``url`` is set, this is a dry run: the
    stub model processes the same batches, unthrottled by default. ``backend`` records which backend
    served each request, and requests served by a different backend are sent again. Calls are traced
    in ``spans``.
    """
    if url:
        model = ServedModel(url=url, name=model_name, timeout_seconds=timeout_seconds)
    pacing = pacing or (
        RateLimit() if model else RateLimit(tasks=None, pause_seconds=0)
    )
    model = model or STAND_IN_MODEL
    output_root = resolve_output_dir(spark, output_dir)
    completions = complete_requests(
        spark, data_dir, output_root, model, pacing, commits, retry_failed
    )
    spans.TraceLog(spark, f"{output_root}/spans", project).record(
        spans.chain_spans(completions)
    )
    return completions.select(*_RESULT, "backend")


def generate_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: LanguageModel = STAND_IN_MODEL,
    pacing: RateLimit | None = None,
    project: str = spans.PROJECT,
) -> DataFrame:
    """Generate a SQL statement for each text-to-SQL request, without executing it.

    Writes the results to ``drafts`` and traces the calls in ``spans``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    completions = prompts.generate_sql(prompt_requests(spark, data_dir), model, pacing)
    drafts = write_parquet(completions, f"{output_root}/drafts")
    spans.TraceLog(spark, f"{output_root}/spans", project).record(
        spans.chain_spans(drafts)
    )
    sql_text = col("response").alias("sql_text")
    return drafts.select(
        "request_id", "table_name", "requirement", "prompt", sql_text, "error"
    )


def customer_insights_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: LanguageModel = STAND_IN_MODEL,
    project: str = spans.PROJECT,
) -> DataFrame:
    """Prompt the model for business insights from the customer table's summary statistics.

    Writes the ``insights``, the call's ``spans``, ``histograms`` and ``density_grids``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    profiles = read_table(spark, data_dir, "customer_profiles")

    def generate_insights() -> DataFrame:
        saved_insights = write_parquet(
            prompts.table_insights(profiles, MEASURES, model), f"{output_root}/insights"
        )
        span = spans.generation_span(lit(model.name), "response")
        trace_log = spans.TraceLog(spark, f"{output_root}/spans", project)
        trace_log.record(
            spans.to_spans(saved_insights, "insights", lit("customer_profiles"), span)
        )
        return saved_insights

    insights, *_ = run_concurrently(
        spark,
        generate_insights,
        lambda: write_parquet(
            customer_histograms(spark, data_dir), f"{output_root}/histograms"
        ),
        lambda: write_parquet(
            customer_density_grid(spark, data_dir), f"{output_root}/density_grids"
        ),
    )
    return insights.drop("generation_call")


def state_insights(
    spark: SparkSession, data_dir: str, *, model: LanguageModel = STAND_IN_MODEL
) -> DataFrame:
    """Return a sales summary and model-generated insights for each state."""
    insights = prompts.state_insights(enrich_transactions(spark, data_dir), model)
    return insights.drop("generation_call")

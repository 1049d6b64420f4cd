"""Reports over exported trace spans. Duplicate deliveries of a span are counted once.

Spans are projected to the columns a report needs before deduplication, so attribute maps and
response bodies are not shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nvl2,
    posexplode,
    stack,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from lakelore.execution import prepare_lookup_table, materialize
from lakelore.functions import strict_json
from lakelore.functions.times import truncate_to_hour, milliseconds_between
from lakelore.models.served import BAD_REPLY, CONNECTION_ERROR, STATUS_ERROR
from lakelore.operators.ordering import null_safe_join, with_running_totals
from lakelore.operators.retail.estimates import quantile_estimates

SPAN_KEY = ["trace_id", "span_id"]


def attribute(name: str) -> Column:
    """Return the named span attribute, or null if it is missing."""
    return try_element_at("attributes", lit(name))


def deduplicate_spans(spans: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the span key and the given columns, and drop duplicate rows."""
    return spans.select(*SPAN_KEY, *columns).distinct()


def _duration() -> Column:
    return milliseconds_between(col("start_time"), col("end_time")).alias("duration")


def _is_error() -> Column:
    return col("status_code").eqNullSafe("ERROR").alias("failed")


def _day() -> Column:
    return col("start_time").cast("date").alias("day")


def _is_generation() -> Column:
    return col("span_kind") == "LLM"


def extract_model_replies(spans: DataFrame) -> DataFrame:
    """Parse ``response`` from each LLM call's HTTP body, or set ``error`` if there is none."""
    status = attribute("http.status")
    body = attribute("http.body")
    field = strict_json.get_probed_field(
        strict_json.probe_fields(body, ["response"]), "response"
    )
    text = strict_json.decode(body, "response string")["response"]
    calls = deduplicate_spans(
        spans.where(_is_generation()),
        attribute("llm.model").alias("model_name"),
        when((status == "200") & strict_json.is_string(field), text).alias("response"),
        status.alias("status"),
    )
    error = (
        when(col("status").isNull(), CONNECTION_ERROR)
        .when(col("status") != "200", concat(lit(STATUS_ERROR), "status"))
        .when(col("response").isNull(), BAD_REPLY)
    )
    return calls.withColumn("error", error).drop("status")


def latency_report(spans: DataFrame) -> DataFrame:
    """Compute call counts, error counts and exact latency percentiles per project and operation.

    Spark's ``percentile`` would buffer all of an operation's durations in one task. Instead, count
    each distinct duration and take the first one whose cumulative count reaches the target rank.
    """
    operation_key = ["project_name", "span_kind", "span_name"]
    duration = col("duration")
    count = col("count")
    duration_counts = materialize(
        deduplicate_spans(spans, *operation_key, _duration(), _is_error())
        .groupBy(*operation_key, duration)
        .agg(F.count("*").alias("count"), count_if("failed").alias("errors"))
    )
    totals = duration_counts.groupBy(*operation_key).agg(
        F.sum(count).alias("spans"),
        F.sum("errors").alias("errors"),
        F.sum(nvl2(duration, count, lit(0))).alias("timed_spans"),
        F.sum(duration * count).alias("total_ms"),
    )
    cumulative_counts = with_running_totals(
        duration_counts.drop("errors"),
        operation_key,
        [duration],
        {"reached": when(duration.isNotNull(), count)},
    )

    def percentile(percent: int) -> Column:
        reaches_rank = col("reached") * 100 >= col("timed_spans") * percent
        return F.min(when(reaches_rank, duration)).alias(f"p{percent}_ms")

    return (
        null_safe_join(cumulative_counts, prepare_lookup_table(totals), operation_key)
        .groupBy(*operation_key, "spans", "errors", "timed_spans")
        .agg(
            try_divide(F.max("total_ms"), "timed_spans").alias("mean_ms"),
            percentile(50),
            percentile(95),
            F.max(duration).alias("max_ms"),
        )
    )


def approx_latency_percentiles(spans: DataFrame) -> DataFrame:
    """Compute approximate daily latency percentiles for each LLM and embedding model."""
    model = when(_is_generation(), attribute("llm.model")).otherwise(
        attribute("embedding.model")
    )
    calls = spans.where(
        col("span_kind").isin("LLM", "EMBEDDING") & _duration().isNotNull()
    )
    return (
        deduplicate_spans(
            calls, _day(), "span_kind", model.alias("model_name"), _duration()
        )
        .groupBy("day", "span_kind", "model_name")
        .agg(
            F.count("*").alias("calls"),
            *quantile_estimates(
                "duration", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
        )
    )


def token_usage(spans: DataFrame) -> DataFrame:
    """Aggregate daily LLM calls and token usage per project and model.

    A call is ``unmetered`` unless both of its token counts consist of one to nine digits.
    """

    def parse_token_count(token_type: str) -> Column:
        text = attribute(f"llm.{token_type}_tokens")
        return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("long")).alias(
            token_type
        )

    calls = deduplicate_spans(
        spans.where(_is_generation()),
        "project_name",
        attribute("llm.model").alias("model_name"),
        _day(),
        _is_error(),
        parse_token_count("prompt"),
        parse_token_count("completion"),
    )
    return calls.groupBy("project_name", "model_name", "day").agg(
        F.count("*").alias("calls"),
        count_if("failed").alias("failed_calls"),
        F.sum(zeroifnull("prompt")).alias("prompt_tokens"),
        F.sum(zeroifnull("completion")).alias("completion_tokens"),
        count_if(isnull("prompt") | isnull("completion")).alias("unmetered_calls"),
    )


def hourly_metrics(spans: DataFrame) -> DataFrame:
    """Aggregate hourly span counts, errors and latency per project and kind. Supports streaming."""
    hour = truncate_to_hour(col("start_time")).alias("hour_start")
    return (
        spans.select(
            *SPAN_KEY, hour, "project_name", "span_kind", _duration(), _is_error()
        )
        .dropDuplicates(SPAN_KEY)
        .groupBy("hour_start", "project_name", "span_kind")
        .agg(
            F.count("*").alias("spans"),
            count_if("failed").alias("errors"),
            avg("duration").alias("mean_ms"),
            F.max("duration").alias("max_ms"),
        )
    )


def trace_summary(spans: DataFrame) -> DataFrame:
    """Summarize each trace's span count, elapsed time, LLM calls, errors and completeness.

    Orphans are detected by counting each span under both its own ID and its parent's ID. This
    avoids a skewed self-join, which would send all children of a span to a single task.
    """
    unique_spans = deduplicate_spans(
        spans,
        "parent_id",
        _is_generation().alias("is_generation"),
        _is_error(),
        "start_time",
        "end_time",
    )
    is_own_id = col("role") == 0
    is_root = isnull("parent_id")
    valid_end = when(col("end_time") >= col("start_time"), col("end_time"))
    count_conditions = {
        "spans": is_own_id,
        "llm_calls": is_own_id & col("is_generation"),
        "errors": is_own_id & col("failed"),
        "roots": is_root,
        "unended": isnull("end_time"),
    }
    stats_by_id = (
        unique_spans.select(
            "*", posexplode(array("span_id", "parent_id")).alias("role", "id")
        )
        .where(col("id").isNotNull())
        .groupBy("trace_id", "id")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            count_if(~is_own_id).alias("children"),
            F.min("start_time").alias("started_at"),
            F.max(valid_end).alias("ended_at"),
        )
    )
    # Aggregate root names separately: a string aggregate would force Spark to sort all spans.
    roots = (
        spans.where(is_root)
        .groupBy("trace_id")
        .agg(F.max("span_name").alias("root_name"))
    )
    has_single_root = col("roots") == 1
    return (
        stats_by_id.groupBy("trace_id")
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            F.sum(when(col("spans") == 0, col("children")).otherwise(0)).alias(
                "orphans"
            ),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
        .join(roots, "trace_id", "left")
        .select(
            "trace_id",
            when(has_single_root, col("root_name")).alias("root_name"),
            "spans",
            "llm_calls",
            "errors",
            "orphans",
            "started_at",
            milliseconds_between(col("started_at"), col("ended_at")).alias(
                "elapsed_ms"
            ),
            (has_single_root & (col("orphans") == 0) & (col("unended") == 0)).alias(
                "complete"
            ),
        )
    )


def bottlenecks(spans: DataFrame) -> DataFrame:
    """Report self time and originating versus inherited errors per operation.

    Self time is a span's duration minus the time covered by its children. A sweep line merges the
    child intervals, and the covered time is the sum of the merged intervals' ends minus the sum of
    their starts. An error is inherited if a child span also failed.
    """
    op_key = ["project_name", "span_kind", "span_name"]
    span_key = list(SPAN_KEY)
    unique_spans = materialize(
        deduplicate_spans(
            spans, "parent_id", *op_key, "start_time", "end_time", _is_error()
        )
    )
    children = unique_spans.where(col("parent_id") != col("span_id")).select(
        "trace_id",
        col("parent_id").alias("span_id"),
        struct("start_time", "end_time", "failed").alias("child"),
    )
    start = greatest("start_time", "child.start_time")
    end = least("end_time", "child.end_time")
    has_valid_times = _duration().isNotNull() & (
        col("child.end_time") >= col("child.start_time")
    )
    offsets_ms = [
        milliseconds_between(col("start_time"), bound) for bound in (start, end)
    ]
    bounds = stack(lit(2), offsets_ms[0], lit(1), offsets_ms[1], lit(-1)).alias(
        "at", "change"
    )
    events = (
        unique_spans.join(children, span_key)
        .where(has_valid_times & (start < end))
        .select(*span_key, bounds)
    )

    delta = col("change")
    active_count = col("running")
    running_counts = with_running_totals(
        materialize(events), span_key, [col("at"), -delta], {"running": delta}
    )
    merged_bounds = running_counts.where((active_count == 0) | (active_count == delta))
    exact_offset = col("at").cast("decimal(24,3)")
    covered_time = merged_bounds.groupBy(*span_key).agg(
        F.sum(-delta * exact_offset).cast("double").alias("covered")
    )
    child_error_flags = (
        children.where("child.failed")
        .select(*span_key, lit(True).alias("blamed"))
        .distinct()
    )
    project_ms = F.sum("own_ms").over(Window.partitionBy("project_name"))
    return (
        unique_spans.join(covered_time, span_key, "left")
        .join(child_error_flags, span_key, "left")
        .groupBy(*op_key)
        .agg(
            zeroifnull(F.sum(_duration())).alias("total_ms"),
            zeroifnull(F.sum(_duration() - zeroifnull("covered"))).alias("own_ms"),
            count_if(col("failed") & isnull("blamed")).alias("error_origins"),
            count_if(col("failed") & isnotnull("blamed")).alias("inherited_errors"),
        )
        .withColumn("own_share", try_divide("own_ms", project_ms))
        .select(
            *op_key,
            "total_ms",
            "own_ms",
            "own_share",
            "error_origins",
            "inherited_errors",
        )
    )

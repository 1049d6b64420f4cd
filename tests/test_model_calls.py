"""Tests for calls to user-supplied and served models, including persistence and tracing."""

import io
import json
import urllib.error
from datetime import timedelta
from statistics import fmean, stdev

import pytest

from lakelore.models import ModelError, ServedEmbedder, ServedModel
from lakelore.operators import calls
from lakelore.operators.tracing import trees
from lakelore.operators.tracing.spans import TraceLog
from lakelore.operators.tracing.traces import trace_summary
from lakelore.plans import (
    customers,
    prompts,
    prompts_sql,
    sales_sql,
    traces,
    traces_sql,
    vectors_sql,
)
from lakelore.sources.tables import read_table
from tests import brute_force
from tests.fakes import SpyEmbedder, SpyModel
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    to_tuples,
    write_tables,
)


def test_embedding_is_batched_and_isolates_failures_per_row(spark, tmp_path):
    embedder = SpyEmbedder(tmp_path, poison="bad")
    texts = ["a", "b", "c", None, "d", "bad", "e", "f"]
    df = create_dataframe(spark, "text string", zip(texts)).coalesce(1)
    result = calls.embed_text(df, "text", embedder, batch_size=3)
    errors = {None: "no_text", "bad": "RuntimeError: poisoned"}
    expected = [
        (None, errors[text]) if text in errors else (brute_force.embed(text), None)
        for text in texts
    ]
    assert to_tuples(result.select("vector", "embedding_call.error")) == expected
    expected_batches = [
        ["a", "b", "c"],
        ["d", "bad", "e"],
        ["d"],
        ["bad"],
        ["e"],
        ["f"],
    ]
    assert sorted(embedder.log.calls()) == sorted(expected_batches)


def test_invalid_vectors_are_reported_as_errors(spark):
    class FaultyEmbedder:
        name, dimension = "sloppy", 2

        def embed(self, texts):
            return [[float(token) for token in text.split()] for text in texts]

    df = create_dataframe(spark, "text string", zip(["1 2", "1", "1 nan"])).coalesce(1)
    result = calls.embed_text(df, "text", FaultyEmbedder()).select(
        "vector", "embedding_call.error"
    )
    assert to_tuples(result) == [
        ([1.0, 2.0], None),
        (None, "wrong_dimension"),
        (None, "bad_values"),
    ]


def test_each_request_is_sent_once_with_its_own_model_and_options(spark, tmp_path, out):
    options = {"temperature": 0.2, "top_k": 40}
    first_request = {
        "request_id": 1,
        "template": "one",
        "model_name": "tiny",
        "model_options": options,
    }
    new_requests = [
        {"request_id": 2, "template": "bad"},
        {"request_id": 3, "template": "{missing}"},
    ]
    model = SpyModel(tmp_path, poison="bad")
    for day, requests in enumerate(
        [[first_request, first_request], [first_request, *new_requests]]
    ):
        tables = write_tables(tmp_path / f"day{day}", prompt_requests=requests)
        result = prompts.prompt_chain_run(
            spark, tables.path, out, model=model, commits=2
        )

    assert_same_rows(
        result.select("request_id", "response", "error"),
        [
            (1, brute_force.digest("one"), None),
            (2, None, "RuntimeError: poisoned"),
            (3, None, "missing_value"),
        ],
    )
    assert sorted(model.log.calls(), key=str) == [
        {"prompt": "bad", "model": "default", "options": {"num_ctx": 4096}},
        {"prompt": "one", "model": "tiny", "options": options | {"num_ctx": 4096}},
    ]
    summary_df = trace_summary(TraceLog(spark, f"{out}/spans").table.read())
    assert_same_rows(
        summary_df.select("spans", "errors", "complete"),
        [(2, 0, True), (2, 2, True), (1, 1, True)],
    )


def test_failed_calls_are_retried_only_when_enabled(spark, tmp_path, out):
    requests = [
        {"request_id": 1, "template": "fine"},
        {"request_id": 2, "template": "flaky"},
    ]
    data_dir = write_tables(tmp_path, prompt_requests=requests).path
    prompts.prompt_chain_run(
        spark, data_dir, out, model=SpyModel(tmp_path, poison="flaky")
    )
    for retry, error in [(False, "RuntimeError: poisoned"), (True, None)]:
        result = prompts.served_model_generation(
            spark, data_dir, out, retry_failed=retry
        )
        assert_same_rows(result.select("request_id", "error"), [(1, None), (2, error)])


def echo(request, timeout):
    """Fake HTTP opener that echoes the request body, URL and timeout in its response."""
    payload = json.loads(request.data) | {"timeout": timeout, "url": request.full_url}
    return io.StringIO(
        json.dumps({"response": json.dumps(payload), "embeddings": [payload]})
    )


def test_served_models_receive_prompt_options_and_timeout():
    # Dummy URL; no network requests are made.
    endpoint = {"url": "http://models.invalid/run", "timeout": 3}
    settings = {
        "url": endpoint["url"],
        "name": "big",
        "timeout_seconds": 3,
        "opener": echo,
    }
    payload = json.loads(ServedModel(**settings).complete("hi", "tiny", {"top_p": 0.9}))
    assert payload == endpoint | {
        "model": "tiny",
        "prompt": "hi",
        "stream": False,
        "options": {"top_p": 0.9},
    }
    assert ServedEmbedder(**settings, dimension=1).embed(["hi"]) == [
        endpoint | {"model": "big", "input": ["hi"]}
    ]


@pytest.mark.parametrize(
    ("outcome", "error"),
    [
        (urllib.error.HTTPError("", 503, "busy", {}, None), "Error: 503"),
        (urllib.error.URLError("refused"), "Connection error"),
        (TimeoutError(), "Timed out"),
        ('{"response": "cut', "Bad reply"),
        ('{"response": 5}', "Bad reply"),
        ("[]", "Bad reply"),
    ],
)
def test_served_model_distinguishes_failure_types(outcome, error):
    def opener(request, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return io.StringIO(outcome)

    with pytest.raises(ModelError, match=error):
        ServedModel(url="http://models.invalid", name="m", opener=opener).complete(
            "hi", "m", {}
        )


def test_rate_limit_preserves_rows_and_pauses_between_batches(spark):
    def uppercase_opener(request, timeout):
        return io.StringIO(
            json.dumps({"response": json.loads(request.data)["prompt"].upper()})
        )

    model = ServedModel(url="http://models.invalid", name="m", opener=uppercase_opener)
    df = create_dataframe(spark, "prompt string", zip("abcdef"))
    rate_limit = calls.RateLimit(tasks=1, batch_size=3, pause_seconds=0.3)
    result = calls.generate_text(df, "prompt", model, pacing=rate_limit).collect()
    assert sorted((row.prompt, row.response) for row in result) == list(
        zip("abcdef", "ABCDEF")
    )
    start_times = sorted(row.generation_call.start_time for row in result)
    assert start_times[3] - start_times[2] >= timedelta(seconds=0.3)


def test_customer_insights(spark, sample, tmp_path, out):
    model = SpyModel(tmp_path)
    (row,) = prompts.customer_insights_run(
        spark, sample.path, out, model=model
    ).collect()
    lines = []
    for column in customers.MEASURES:
        values = sample.query(f"FROM customer_profiles WHERE isfinite({column})")[
            column
        ].to_pylist()
        stats = [f"{agg_func(values):.2f}" for agg_func in (fmean, stdev, min, max)]
        lines.append(" ".join([column, str(len(values)), *stats]))
    assert row.total_records == len(sample.rows("customer_profiles"))
    assert row.data_summary == "\n".join(lines) and row.data_summary in row.prompt
    assert row.response == brute_force.digest(row.prompt)
    assert (
        len(model.log.calls())
        == TraceLog(spark, f"{out}/spans").table.read().count()
        == 1
    )
    assert spark.read.parquet(f"{out}/histograms").count() == 40


def test_state_insights(spark, tables):
    def build_mode_subquery(column):
        return f"""(
            SELECT {column} FROM retail_transactions
            WHERE state IS NOT DISTINCT FROM sales.state AND {column} IS NOT NULL
            GROUP BY ALL ORDER BY count(*) DESC, {column} LIMIT 1)"""

    summary = tables.query(f"""
        SELECT state, count(*), sum(total_amount), avg(customer_satisfaction),
            {build_mode_subquery("product")}, {build_mode_subquery("channel")}
        FROM ({sales_sql.ENRICHED_TRANSACTIONS}) AS sales GROUP BY state""")
    rows = prompts.state_insights(spark, tables.path).collect()
    assert_same_rows([row[:6] for row in rows], summary)
    for row in rows:
        prompt_values = (row.state, row.transactions, row.top_product, row.top_channel)
        assert all(
            str(value) in row.prompt for value in prompt_values if value is not None
        )
        assert row.response == brute_force.digest(row.prompt)


def test_every_call_has_exactly_one_span_after_rerun(spark, tables, out):
    expected = []
    for request in tables.rows(prompts_sql.COMPLETIONS):
        outcome = (request["model_name"], request["error"])
        expected.append(("generate", request["request_id"], "chain", None, *outcome))
        if request["error"] not in ("no_template", "missing_value"):
            expected.append(
                ("generate", request["request_id"], "llm", "chain", *outcome)
            )
    for question in tables.rows("kb_questions"):
        error = "no_text" if question["question"] is None else None
        expected.append(
            ("embed", question["question_id"], "embedding", None, "stand-in", error)
        )
    for write in tables.rows(vectors_sql.VALIDATED_WRITES):
        error = write["reason"] and "rejected"
        expected.append(
            ("store", write["write_id"], "store", None, write["collection_name"], error)
        )

    traces.model_call_spans(spark, tables.path, out)
    result = traces.model_call_spans(spark, tables.path, out)
    assert_same_rows(result.drop("success", "span_id", "parent_id"), expected)
    rows = result.collect()
    span_ids = {(row.job, row.item_id, row.span_name): row.span_id for row in rows}
    assert len(set(span_ids.values())) == len(rows)
    for row in rows:
        assert row.parent_id == span_ids.get((row.job, row.item_id, row.parent_name))
        assert row.success == (row.error is None)


@pytest.mark.parametrize("task_spans", [1, 4])
def test_span_tree_is_correct_for_traces_too_large_for_one_task(
    spark, handmade, task_spans
):
    spans_df = read_table(spark, handmade.path, "trace_spans")
    assert_matches_sql(
        trees.build_span_tree(spans_df, task_spans), handmade, traces_sql.SPAN_TREE
    )

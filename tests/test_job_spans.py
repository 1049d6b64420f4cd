"""Test that jobs record one trace span per call."""

from collections import Counter

import pytest

from lakelore.operators.tracing.spans import TraceLog
from lakelore.plans import chats, prompts


@pytest.mark.parametrize("job", [prompts.generate_sql, prompts.served_model_generation])
def test_records_chain_span_per_request_and_llm_span_per_sent_request(
    spark, sample, out, job
):
    results = job(spark, sample.path, out).collect()
    sent_requests = [
        row for row in results if row.error not in ("no_template", "missing_value")
    ]
    spans = TraceLog(spark, f"{out}/spans").of_job("generate").collect()
    actual = [
        (s.span_name, int(s.attributes["job.item"]), s.attributes["error"])
        for s in spans
    ]
    expected = [("chain", row.request_id, row.error) for row in results]
    expected += [("llm", row.request_id, row.error) for row in sent_requests]
    assert sent_requests and Counter(actual) == Counter(expected)


def test_question_set_run_nests_step_spans_under_answer_span(spark, sample, out):
    sources = chats.question_set_run(spark, sample.path, out, rewrite=True).collect()
    mode_by_question = {row.question_id: row.mode for row in sources}
    spans = TraceLog(spark, f"{out}/spans").of_job("answer").collect()

    span_counts = Counter(span.span_name for span in spans)
    assert span_counts.pop("rewrite") > 0
    assert span_counts == dict.fromkeys(
        ["answer", "embedding", "retrieval", "llm"], len(mode_by_question)
    )
    rewritten_ids = [
        int(span.attributes["job.item"])
        for span in spans
        if span.span_name == "rewrite"
    ]
    assert {mode_by_question[question_id] for question_id in rewritten_ids} == {
        "conversational"
    }
    start_times = {span.span_id: span.start_time for span in spans}
    assert all(
        start_times[span.parent_id] <= span.start_time
        for span in spans
        if span.parent_id
    )

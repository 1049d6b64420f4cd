"""Reruns after an outage or a dry run must match a clean run without repeating successful calls."""

import io
import json
import urllib.error
from itertools import batched, pairwise
from pathlib import Path

import pytest

from lakelore.models import ServedModel
from lakelore.operators.calls import RateLimit
from lakelore.operators.generation.comparison import DEFAULT_SETTINGS, AnswerSetting
from lakelore.operators.retrieval.indexing import IncompleteIndexError
from lakelore.operators.tracing.spans import TraceLog
from lakelore.operators.tracing.traces import extract_model_replies
from lakelore.plans import answers, chats, indexing, prompts
from lakelore.plans.steps import read_stored_chunks
from lakelore.sources.vector_store import VectorStore
from lakelore.streaming import jobs as streams
from tests import brute_force, odd_rows
from tests.fakes import SpyEmbedder, SpyModel
from tests.support import assert_same_rows, to_tuples, write_tables

COMMON_PROMPT_PREFIX = "Context"


@pytest.fixture(scope="module")
def clean_answers(spark, folder_of_tables):
    result = answers.rag_answer_run(spark, folder_of_tables("handmade").path)
    return to_tuples(result.select("question_id", "sources", "answer"))


def test_stale_answers_survive_outage_during_refresh(
    spark, handmade, clean_answers, tmp_path, out
):
    unrevised_tables = write_tables(
        tmp_path / "before", **odd_rows.TABLES | {"kb_revisions": []}
    )
    answers.stale_answers(spark, unrevised_tables.path, out)
    failing_model = SpyModel(tmp_path, poison=COMMON_PROMPT_PREFIX)
    healthy_model = SpyModel(tmp_path)
    outage_rows = answers.stale_answers(
        spark, handmade.path, out, model=failing_model
    ).collect()
    recovered_rows = answers.stale_answers(
        spark, handmade.path, out, model=healthy_model
    ).collect()

    assert outage_rows and not any(row.new_answer for row in outage_rows)
    assert_same_rows(
        [row[:4] for row in recovered_rows], [row[:4] for row in outage_rows]
    )
    assert {
        (r.question_id, r.old_sources, r.old_answer) for r in recovered_rows
    } <= set(clean_answers)
    expected_answers = [
        brute_force.digest(call["prompt"]) for call in failing_model.log.calls()
    ]
    assert sorted(row.new_answer for row in recovered_rows) == sorted(expected_answers)
    assert len(healthy_model.log.calls()) == len(recovered_rows)


def test_restarted_stream_retries_failed_questions(
    spark, handmade, clean_answers, tmp_path, out
):
    failing_model = SpyModel(tmp_path, poison="Question: emoji")
    healthy_model = SpyModel(tmp_path)
    for model in (failing_model, healthy_model):
        result = streams.stream_question_answers(
            spark, handmade.path, out, model=model, batches=1
        )
    assert_same_rows(result.drop("asked_at"), clean_answers)
    assert len(healthy_model.log.calls()) == 1


def test_failed_turn_halts_its_session_until_rerun(spark, tmp_path, out):
    # Synthetic chat messages: one fails during embedding and one during generation.
    messages = [
        (81, "raw files?"),
        (81, "unreadable"),
        (81, "vectors?"),
        (82, "refused"),
        (82, "why?"),
    ]
    questions = [
        {
            "question_id": n,
            "collection_name": "guides",
            "session_id": session_id,
            "question": text,
        }
        for n, (session_id, text) in enumerate(messages)
    ]
    data_dir = write_tables(
        tmp_path / "data", **odd_rows.TABLES | {"kb_questions": questions}
    ).path
    failing_models = {
        "embedder": SpyEmbedder(tmp_path, poison="unreadable"),
        "model": SpyModel(tmp_path, poison="refused"),
    }
    halted_df = chats.chat_session_replay(spark, data_dir, out, **failing_models)
    assert_same_rows(
        halted_df.selectExpr("question_id", "answer IS NOT NULL", "memory_size"),
        [(0, True, 2), (1, False, 2), (2, False, 2), (3, False, 0), (4, False, 0)],
    )

    healthy_model = SpyModel(tmp_path)
    clean_rows = chats.chat_session_replay(spark, data_dir).collect()
    assert_same_rows(
        chats.chat_session_replay(spark, data_dir, out, model=healthy_model), clean_rows
    )
    assert len(healthy_model.log.calls()) == 4

    Path(out, "replay/layers=5-5/_SUCCESS").unlink()
    spans_df = chats.traced_chat_run(spark, data_dir, out)
    expected_counts = dict.fromkeys(["chat", "retrieve", "embed", "answer"], 5) | {
        "rewrite": 3
    }
    assert dict(to_tuples(spans_df.groupBy("span_name").count())) == expected_counts
    assert_same_rows(
        spans_df.where("span_name = 'chat'").select(
            "question_id", "output", "history_count"
        ),
        [(row.question_id, row.answer, row.memory_size - 2) for row in clean_rows],
    )
    replies = extract_model_replies(
        TraceLog(spark, f"{out}/spans").table.read()
    ).collect()
    assert not any(reply.error for reply in replies)
    assert {row.answer for row in clean_rows} <= {reply.response for reply in replies}


def test_partially_embedded_collection_produces_no_answers(
    spark, handmade, clean_answers, tmp_path, out
):
    failing_embedder = SpyEmbedder(tmp_path, poison="vectors find")
    with pytest.raises(IncompleteIndexError):
        answers.retrieve_chunks(spark, handmade.path, embedder=failing_embedder)
    partial_df = answers.rag_answer_run(
        spark, handmade.path, out, embedder=failing_embedder
    )
    answered_df = partial_df.where("answer IS NOT NULL").select(
        "question_id", "sources", "answer"
    )
    assert set(to_tuples(answered_df)) < set(clean_answers)
    errors_df = spark.read.parquet(f"{out}/answers").select("error").distinct()
    assert_same_rows(errors_df, [(None,), ("incomplete_collection",)])

    complete_df = answers.rag_answer_run(spark, handmade.path, out)
    assert_same_rows(
        complete_df.select("question_id", "sources", "answer"), clean_answers
    )


def test_rag_run_applies_settings_and_rate_limit_and_commits_in_batches(
    spark, handmade, tmp_path, out, monkeypatch
):
    monkeypatch.setattr("lakelore.sources.layers.COMMIT_ITEMS_PER_CORE", 2)
    model = SpyModel(tmp_path)
    rate_limit = RateLimit(tasks=1, batch_size=1, pause_seconds=0.02)
    settings = {
        "template": "{question}|{context}",
        "options": {"top_k": 7},
        "pacing": rate_limit,
    }
    rows = answers.rag_answer_run(
        spark, handmade.path, out, model=model, **settings
    ).collect()
    requests = [
        (call["prompt"].partition("|")[0], call["options"])
        for call in model.log.calls()
    ]
    assert sorted(requests, key=str) == sorted(
        ((r.question, {"top_k": 7}) for r in rows), key=str
    )
    assert len(list(Path(out, "answers").glob("layers=*"))) > 1
    for subdir, call in [
        ("answers", "generation_call"),
        ("store/documents", "embedding_call"),
    ]:
        start_times_df = (
            spark.read.parquet(f"{out}/{subdir}").select(f"{call}.start_time").dropna()
        )
        intervals = [
            b - a for (a,), (b,) in pairwise(sorted(set(to_tuples(start_times_df))))
        ]
        assert min(intervals).total_seconds() >= rate_limit.pause_seconds


def test_dry_run_responses_are_not_reused_in_real_run(spark, handmade, out):
    def flaky_opener(request, timeout):
        body = json.loads(request.data)
        if len(body["prompt"]) % 2:
            raise urllib.error.URLError(TimeoutError())
        return io.BytesIO(
            json.dumps({"response": f"real {body['options']['num_ctx']}"}).encode()
        )

    dry_run_rows = prompts.served_model_generation(spark, handmade.path, out).collect()
    assert {row.backend for row in dry_run_rows} == {"stand-in"}
    # The credentials in this URL are dummy values.
    model = ServedModel(
        url="http://me:pw@models.example/api?key=k", name="m", opener=flaky_opener
    )
    real_rows = prompts.served_model_generation(
        spark, handmade.path, out, model=model, pacing=RateLimit(pause_seconds=0)
    ).collect()
    assert len(real_rows) == len(dry_run_rows) and {
        row.backend for row in real_rows
    } == {"m@models.example/api"}
    assert {row.response[:4] for row in real_rows if row.response} == {"real"}
    assert "Timed out" in {row.error for row in real_rows}


@pytest.mark.parametrize(
    "job", [chats.conversation_answer_run, chats.chat_session_replay]
)
def test_dry_run_chat_state_does_not_leak_into_real_run(spark, tmp_path, out, job):
    # Synthetic chat message and response.
    question = {
        "question_id": 1,
        "collection_name": "guides",
        "session_id": 81,
        "question": "files?",
    }
    data_dir = write_tables(
        tmp_path / "data", **odd_rows.TABLES | {"kb_questions": [question]}
    ).path
    response = b'{"response": "real"}'
    model = ServedModel(
        url="http://models.example/api",
        name="m",
        opener=lambda request, timeout: io.BytesIO(response),
    )
    job(spark, data_dir, out)
    assert_same_rows(
        job(spark, data_dir, out, model=model).select("answer"), [("real",)]
    )
    memory_df = spark.read.parquet(f"{out}/memory").where("session_id = 81")
    assert_same_rows(memory_df.select("turn", "content"), [(0, "files?"), (1, "real")])


def test_prompt_comparison_reruns_only_changed_settings(
    spark, handmade, clean_answers, tmp_path, out
):
    initial_df = answers.answer_prompt_comparison(spark, handmade.path, out)
    assert_same_rows(
        initial_df.select("question_id", "setting", "sources"),
        [
            (question_id, name, ",".join(sources.split(",")[: setting.k]))
            for question_id, sources, _ in clean_answers
            for name, setting in DEFAULT_SETTINGS.items()
        ],
    )
    model = SpyModel(tmp_path)
    new_settings = DEFAULT_SETTINGS | {"plain": AnswerSetting(k=4)}
    rerun_df = answers.answer_prompt_comparison(
        spark,
        handmade.path,
        out,
        model=model,
        settings=new_settings,
        pacing=RateLimit(pause_seconds=0),
    ).where("setting = 'plain'")
    assert_same_rows(rerun_df.select("question_id", "sources", "answer"), clean_answers)
    prompt_lengths = [[len(call["prompt"])] for call in model.log.calls()]
    assert_same_rows(rerun_df.select("prompt_length"), prompt_lengths)


def test_rate_limited_indexing_traces_batches_and_retries_only_failures(
    spark, handmade, tmp_path, out
):
    failing_embedder, healthy_embedder = SpyEmbedder(
        tmp_path, poison="C# notes"
    ), SpyEmbedder(tmp_path)
    rate_limit = RateLimit(tasks=2, pause_seconds=0)
    with pytest.raises(IncompleteIndexError):
        indexing.paced_index_run(
            spark, handmade.path, out, embedder=failing_embedder, pacing=rate_limit
        )
    spans_df = indexing.paced_index_run(
        spark, handmade.path, out, embedder=healthy_embedder, pacing=rate_limit
    )
    assert len(healthy_embedder.texts()) == 1

    documents = handmade.rows("kb_documents")
    chunks = (
        read_stored_chunks(VectorStore(spark, f"{out}/store"))
        .sort("doc_id", "chunk_no")
        .collect()
    )
    assert_same_rows(chunks, brute_force.chunks_of(documents))
    expected = []
    for name in {document["collection_name"] for document in documents}:
        collection_chunks = [chunk for chunk in chunks if chunk.collection_name == name]
        for batch_no, span_chunks in enumerate(
            [collection_chunks, *batched(collection_chunks, 5)]
        ):
            texts = [chunk.text for chunk in span_chunks]
            chunk_ids = [
                f"{chunk.doc_id}:{chunk.chunk_no}" for chunk in span_chunks
            ] or [None]
            span_attributes = (
                len(span_chunks),
                sum(map(len, texts)),
                chunk_ids[0],
                chunk_ids[-1],
            )
            expected.append(
                (
                    name,
                    batch_no,
                    "embed" if batch_no else "index",
                    *span_attributes,
                    "OK",
                )
            )
            assert not batch_no or texts in failing_embedder.log.calls()
    rows = spans_df.collect()
    assert_same_rows([row[:8] for row in rows], expected)
    root_span_ids = {
        row.collection_name: row.span_id for row in rows if not row.batch_no
    }
    assert all(
        r.parent_id == (root_span_ids[r.collection_name] if r.batch_no else None)
        for r in rows
    )

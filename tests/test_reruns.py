"""Tests that reruns, interruptions and model failures cause no data loss, duplicates or rework."""

import pytest

from lakelore.models import HashingEmbedder
from lakelore.operators.retrieval.indexing import IncompleteIndexError, Indexer
from lakelore.operators.tracing.spans import TraceLog
from lakelore.plans import answers, chats, indexing, vectors, vectors_sql
from lakelore.sources.vector_store import VectorStore
from tests import brute_force, odd_rows
from tests.fakes import (
    CrashingEmbedder,
    CrashingModel,
    SpyEmbedder,
    SpyModel,
    simulate_partial_write,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    to_tuples,
    write_tables,
)


def test_upserts_are_idempotent_and_independent_of_batching(
    spark, handmade, tmp_path, out
):
    upserts = odd_rows.TABLES["point_upserts"]
    collections = odd_rows.TABLES["vector_collections"]
    first_batch = write_tables(
        tmp_path / "early", point_upserts=upserts[1::2], vector_collections=collections
    )
    vectors.vector_upsert(spark, first_batch.path, out)
    simulate_partial_write(f"{out}/store/points/layers=1-1")
    assert_matches_sql(
        VectorStore(spark, f"{out}/store").points.read(),
        first_batch,
        vectors_sql.STORED_POINTS,
    )

    points_df = vectors.vector_upsert(spark, handmade.path, out)
    assert_matches_sql(points_df, handmade, vectors_sql.STORED_POINTS)
    rejected_df = (
        VectorStore(spark, f"{out}/store").rejected.read().select("write_id", "reason")
    )
    rejected_sql = f"SELECT write_id, reason FROM ({vectors_sql.VALIDATED_WRITES}) WHERE reason NOTNULL"
    assert_matches_sql(rejected_df, handmade, rejected_sql)

    files_before = data_files(f"{out}/store")
    vectors.vector_upsert(spark, handmade.path, out)
    assert data_files(f"{out}/store") == files_before


def test_reembedding_resumes_without_modifying_source_store(
    spark, handmade, tmp_path, out
):
    vectors.vector_upsert(spark, handmade.path, out)
    options = {"old_store": f"{out}/store"}
    files_before = data_files(f"{out}/store")

    failing_embedder = SpyEmbedder(tmp_path, poison="extreme")
    reembedded_df = vectors.collection_reembed(
        spark, "unused", out, embedder=failing_embedder, **options
    )
    assert to_tuples(
        reembedded_df.where("error = 'embedding_failed'").select("point_id")
    ) == [(6,)]

    working_embedder = SpyEmbedder(tmp_path)
    reembedded_df = vectors.collection_reembed(
        spark, "unused", out, embedder=working_embedder, **options
    )
    assert_matches_sql(reembedded_df, handmade, vectors_sql.REEMBEDDED_POINTS)
    assert (
        working_embedder.texts() == ["extreme"]
        and data_files(f"{out}/store") == files_before
    )
    collections_df = VectorStore(spark, f"{out}/reembedded").collections.read()
    assert set(to_tuples(collections_df.drop("collection_name"))) == {
        ("stand-in", 64, "cosine")
    }


def test_indexing_rerun_embeds_only_failed_chunks(spark, handmade, tmp_path, out):
    expected = brute_force.chunks_of(handmade.rows("kb_documents"))
    failing_embedder = SpyEmbedder(tmp_path, poison="C# notes")
    with pytest.raises(IncompleteIndexError, match="1 chunks"):
        indexing.knowledge_base_index(
            spark, handmade.path, out, embedder=failing_embedder
        )
    (failed_chunk,) = (
        VectorStore(spark, f"{out}/store").chunks().where("vector IS NULL").collect()
    )
    status_counts_df = (
        TraceLog(spark, f"{out}/index_spans")
        .table.read()
        .groupBy("status_code")
        .count()
    )
    assert dict(to_tuples(status_counts_df)) == {"OK": len(expected) - 1, "ERROR": 1}

    working_embedder = SpyEmbedder(tmp_path)
    indexer = Indexer(VectorStore(spark, f"{out}/store"), working_embedder)
    indexer.index_documents(spark.read.parquet(f"{handmade.path}/kb_documents.parquet"))
    assert working_embedder.texts() == [failed_chunk.text]

    files_before = data_files(f"{out}/store")
    assert_same_rows(indexing.knowledge_base_index(spark, handmade.path, out), expected)
    assert data_files(f"{out}/store") == files_before


def test_populated_collection_changes_only_on_reindex(spark, tmp_path, out):
    def index_text(text, **options):
        document = {"doc_id": 1, "collection_name": "notes", "page_content": text}
        tables = write_tables(tmp_path / text[:3], kb_documents=[document])
        return to_tuples(
            indexing.knowledge_base_index(spark, tables.path, out, **options).select(
                "text"
            )
        )

    assert len(index_text("old " * 400)) == 2
    assert len(index_text("new")) == 2
    assert index_text("new", reindex=True) == [("new",)]
    with pytest.raises(ValueError, match="holds vectors of 'stand-in'"):
        index_text("new", reindex=True, embedder=HashingEmbedder(name="another"))


def test_index_verification_detects_mismatched_embeddings(spark, handmade, out):
    class NegatingEmbedder(HashingEmbedder):
        def embed(self, texts):
            return [-vector for vector in super().embed(texts)]

    indexing.knowledge_base_index(spark, handmade.path, out)
    with pytest.raises(RuntimeError, match="test search"):
        Indexer(VectorStore(spark, f"{out}/store"), NegatingEmbedder()).verify()


def test_revisions_embed_only_new_text_and_are_idempotent(
    spark, handmade, tmp_path, out
):
    indexing.knowledge_base_index(spark, handmade.path, out)
    simulate_partial_write(f"{out}/store/documents/layers=1-1")
    embedder = SpyEmbedder(tmp_path)
    first_run = indexing.knowledge_base_reindex(
        spark, handmade.path, out, embedder=embedder
    ).collect()
    assert any(row.reused for row in first_run if row.revision_id)

    files_before = data_files(f"{out}/store")
    assert_same_rows(
        indexing.knowledge_base_reindex(spark, handmade.path, out, embedder=embedder),
        first_run,
    )
    assert embedder.texts() == sorted(row.text for row in first_run if not row.reused)
    assert data_files(f"{out}/store") == files_before


def test_ensure_collections_registers_collections_and_logs_spans(spark, handmade, out):
    decisions_df = indexing.ensure_collections(spark, handmade.path, out)
    store = VectorStore(spark, f"{out}/store")
    registry = {
        name: settings for name, *settings in to_tuples(store.collections.read())
    }
    assert registry["guides"] == ["stand-in", 64, "cosine"]
    assert registry["wide"] == ["outside", 128, "cosine"]
    assert_matches_sql(store.points.read(), handmade, vectors_sql.STORED_POINTS)
    spans_df = TraceLog(spark, f"{out}/spans").table.read()
    attribute_cols = [
        spans_df.attributes[f"vector_store.{key}"]
        for key in ("collection", "connection")
    ]
    assert_same_rows(
        spans_df.select(*attribute_cols),
        decisions_df.select("collection_name", "connection"),
    )


def test_model_failures_are_isolated_to_affected_answers(
    spark, handmade, tmp_path, out
):
    models = {
        "embedder": SpyEmbedder(tmp_path, poison="Too late"),
        "model": SpyModel(tmp_path, poison="Question: emoji"),
    }
    rows = answers.rag_answer_run(spark, handmade.path, out, **models).collect()
    assert {row.question for row in rows if row.answer is None} == {
        "Too late?",
        "emoji",
    }
    assert len(models["model"].log.calls()) == len(rows) - 1

    stored_df = spark.read.parquet(f"{out}/answers")
    assert stored_df.where("(answer IS NULL) = (error IS NULL)").isEmpty()
    top_hit = stored_df.where("question = 'vectors'").first().hits[0]
    assert "vectors find" in top_hit.text and top_hit.metadata["source"] == "a.md"
    spans_df = TraceLog(spark, f"{out}/spans").table.read()
    expected_counts = dict.fromkeys(["CHAIN", "EMBEDDING", "RETRIEVER"], len(rows)) | {
        "LLM": len(rows) - 1
    }
    assert dict(to_tuples(spans_df.groupBy("span_kind").count())) == expected_counts
    assert spans_df.where("status_code = 'ERROR'").count() == 4


def test_worker_crashes_do_not_affect_answers_or_spans(spark, handmade, out):
    models = {"embedder": CrashingEmbedder(), "model": CrashingModel()}
    rows = to_tuples(answers.rag_answer_run(spark, handmade.path, out, **models))
    assert_same_rows(rows, answers.rag_answer_run(spark, handmade.path))
    assert TraceLog(spark, f"{out}/spans").table.read().count() == 4 * len(rows)


def test_only_stale_answers_are_regenerated(spark, handmade, tmp_path, out):
    model = SpyModel(tmp_path)
    stale_rows = answers.stale_answers(spark, handmade.path, out, model=model).collect()
    assert_same_rows(
        answers.stale_answers(spark, handmade.path, out, model=model), stale_rows
    )
    initial_answer_count = len(brute_force.non_blank_questions(handmade))
    assert stale_rows and len(model.log.calls()) == initial_answer_count + len(
        stale_rows
    )


def test_refresh_retries_failed_answers(spark, handmade, tmp_path, out):
    failing_model = SpyModel(tmp_path, poison="Question: ???")
    working_model = SpyModel(tmp_path)
    for model in (failing_model, working_model):
        answers.stale_answers(spark, handmade.path, out, model=model)
    (call,) = working_model.log.calls()
    assert "Question: ???" in call["prompt"]


def read_memory_table(spark, out):
    return spark.read.parquet(f"{out}/memory").drop("sent_at")


def test_exchange_is_saved_to_memory_once_and_only_if_answered(
    spark, handmade, tmp_path, out
):
    def get_expected_memory(exchanges):
        questions = {
            row["question_id"]: row["question"]
            for row in brute_force.non_blank_questions(handmade)
        }
        new_messages = [
            message
            for row in exchanges
            if row.answer
            for message in [
                (
                    row.session_id,
                    row.answer_turn - 1,
                    "user",
                    questions[row.question_id],
                ),
                (row.session_id, row.answer_turn, "assistant", row.answer),
            ]
        ]
        return [*set(odd_rows.MESSAGES), *new_messages]

    failing_model = SpyModel(tmp_path, poison="Question: école")
    first_run = chats.conversation_answer_run(
        spark, handmade.path, out, model=failing_model
    ).collect()
    assert [
        (row.session_id, row.memory_size) for row in first_run if not row.answer
    ] == [(2, 0)]
    assert_same_rows(read_memory_table(spark, out), get_expected_memory(first_run))

    working_model = SpyModel(tmp_path)
    second_run = chats.conversation_answer_run(
        spark, handmade.path, out, model=working_model
    ).collect()
    assert len(working_model.log.calls()) == 1 and all(row.answer for row in second_run)
    assert_same_rows(read_memory_table(spark, out), get_expected_memory(second_run))


def test_model_rewrites_follow_ups_as_standalone_questions(spark, handmade, tmp_path):
    model = SpyModel(tmp_path)
    result_df = chats.conversation_answer_run(
        spark, handmade.path, model=model, rewrite=True
    )
    standalone_questions = dict(
        to_tuples(result_df.select("session_id", "standalone_question"))
    )
    (rewrite_prompt,) = [
        call["prompt"]
        for call in model.log.calls()
        if "What do lakes hold?" in call["prompt"]
    ]
    assert "What finds similar passages?" in rewrite_prompt
    assert standalone_questions[1] == brute_force.digest(rewrite_prompt)
    assert standalone_questions[2] == "école emoji"


def test_incremental_replay_processes_only_new_questions(
    spark, handmade, tmp_path, out
):
    initial_tables = odd_rows.TABLES | {
        "kb_questions": odd_rows.TABLES["kb_questions"][:10]
    }
    model = SpyModel(tmp_path)
    chats.chat_session_replay(
        spark, write_tables(tmp_path, **initial_tables).path, out, model=model
    )
    replayed_rows = to_tuples(
        chats.chat_session_replay(spark, handmade.path, out, model=model)
    )
    assert_same_rows(chats.chat_session_replay(spark, handmade.path), replayed_rows)
    answered_rows = [row for row in replayed_rows if row[2] == "answered"]
    assert len(model.log.calls()) == len(answered_rows)
    assert read_memory_table(spark, out).count() == len(
        set(odd_rows.MESSAGES)
    ) + 2 * len(answered_rows)

"""Tests for chunking, indexing and answering jobs against brute-force reference implementations."""

from collections import defaultdict
from statistics import fmean

from lakelore.models import STAND_IN_EMBEDDER
from lakelore.operators.generation.answering import Answerer, clean_questions
from lakelore.operators.retrieval.search import Tiling
from lakelore.plans import answers, chats, documents, indexing, vectors_sql
from lakelore.plans.steps import index_corpus
from lakelore.sources.tables import read_table
from lakelore.streaming import jobs as streams
from tests import brute_force
from tests.brute_force import WHITESPACE, Corpus
from tests.support import assert_same_rows


def test_chunk_documents(spark, tables):
    expected = [
        chunk[1:5] for chunk in brute_force.chunks_of(tables.rows("kb_documents"))
    ]
    assert_same_rows(documents.chunk_documents(spark, tables.path), expected)


def test_chunk_stats(spark, tables):
    expected = []
    for document in tables.rows("kb_documents"):
        text = document["page_content"]
        sizes = [len(chunk) for _, chunk in brute_force.split(text)]
        size_stats = (
            (fmean(sizes), min(sizes), max(sizes)) if sizes else (None, None, None)
        )
        length = None if text is None else len(text)
        expected.append((document["doc_id"], length, len(sizes), *size_stats))
    assert_same_rows(documents.chunk_stats(spark, tables.path), expected)


def test_chunk_overlap(spark, tables):
    expected = []
    for document in tables.rows("kb_documents"):
        chunks = brute_force.split(document["page_content"])
        for chunk_no, ((start, text), (next_start, next_text)) in enumerate(
            zip(chunks, chunks[1:]), 1
        ):
            lengths = range(1, min(300, len(text)) + 1)
            detected_overlap = max(
                (n for n in lengths if text[-n:] in next_text[: n + 50]), default=0
            )
            offset_overlap = max(start + len(text) - next_start, 0)
            expected.append(
                (document["doc_id"], chunk_no, detected_overlap, offset_overlap)
            )
    assert_same_rows(documents.chunk_overlap(spark, tables.path), expected)


def test_knowledge_base_index(spark, tables):
    expected = brute_force.chunks_of(tables.rows("kb_documents"))
    assert_same_rows(indexing.knowledge_base_index(spark, tables.path), expected)


def get_revised_chunks(tables):
    original_chunks = {
        (chunk.doc_id, chunk.text)
        for chunk in brute_force.chunks_of(tables.rows("kb_documents"))
    }
    latest_docs = brute_force.latest_documents(tables)
    revision_ids = {
        document["doc_id"]: document.get("revision_id") for document in latest_docs
    }
    return [
        (
            *chunk,
            revision_ids[chunk.doc_id],
            (chunk.doc_id, chunk.text) in original_chunks,
        )
        for chunk in brute_force.chunks_of(latest_docs)
    ]


def test_knowledge_base_reindex(spark, tables):
    assert_same_rows(
        indexing.knowledge_base_reindex(spark, tables.path), get_revised_chunks(tables)
    )


def test_stream_document_index(spark, tables):
    expected = [chunk[:-1] for chunk in get_revised_chunks(tables)]
    assert_same_rows(streams.stream_document_index(spark, tables.path), expected)


def test_ensure_collections(spark, tables):
    registered_dimensions = {
        row["collection_name"]: row["dimension"]
        for row in tables.rows("vector_collections")
    }
    point_collections = [
        point["collection_name"] for point in tables.rows(vectors_sql.STORED_POINTS)
    ]
    corpus = tables.rows("kb_documents")
    chunk_collections = [
        chunk.collection_name for chunk in brute_force.chunks_of(corpus)
    ]
    expected = []
    for name in {document["collection_name"] for document in corpus}:
        dimension = registered_dimensions.get(name, 64)
        if name in point_collections:
            outcome = ("skipped", point_collections.count(name))
        else:
            outcome = (
                ("indexed", chunk_collections.count(name))
                if dimension == 64
                else ("mismatch", 0)
            )
        expected.append(
            (
                name,
                "existing" if name in registered_dimensions else "new",
                dimension,
                *outcome,
            )
        )
    assert_same_rows(indexing.ensure_collections(spark, tables.path), expected)


def get_expected_answers(tables):
    corpus = Corpus(tables.rows("kb_documents"))
    questions = brute_force.non_blank_questions(tables)
    return [
        (row, corpus.ask(row["collection_name"], row["question"])) for row in questions
    ]


def test_retrieve_chunks(spark, tables):
    expected = [
        (
            row["question_id"],
            rank,
            chunk.doc_id,
            chunk.chunk_no,
            score,
            chunk.source,
            chunk.text,
        )
        for row, answer in get_expected_answers(tables)
        for rank, (score, chunk) in enumerate(answer.hits, 1)
    ]
    assert_same_rows(answers.retrieve_chunks(spark, tables.path), expected)


def test_retrieval_category_report(spark, tables):
    hits_by_category = defaultdict(list)
    for row, answer in get_expected_answers(tables):
        hits_by_category[row["category"]].append(answer.hits)
    expected = []
    for category, hit_lists in hits_by_category.items():
        top_scores = [hits[0][0] for hits in hit_lists if hits]
        doc_ids = [chunk.doc_id for hits in hit_lists for _, chunk in hits]
        score_stats = (
            (fmean(top_scores), min(top_scores)) if top_scores else (None, None)
        )
        counts = (
            len(hit_lists),
            len(hit_lists) - len(top_scores),
            len(doc_ids),
            len(set(doc_ids)),
        )
        expected.append((category, *counts, *score_stats))
    assert_same_rows(answers.retrieval_category_report(spark, tables.path), expected)


def test_source_usage_report(spark, tables):
    hits_by_doc = defaultdict(list)
    for row, answer in get_expected_answers(tables):
        for rank, (score, chunk) in enumerate(answer.hits, 1):
            hits_by_doc[chunk.doc_id].append(
                (chunk.chunk_no, rank, row["question_id"], score)
            )
    expected = []
    for document in tables.rows("kb_documents"):
        hits = hits_by_doc[document["doc_id"]]
        chunk_numbers, ranks, question_ids, scores = zip(*hits) if hits else [()] * 4
        chunk_count = len(brute_force.split(document["page_content"]))
        counts = (
            chunk_count,
            len(set(chunk_numbers)),
            len(hits),
            ranks.count(1),
            len(set(question_ids)),
        )
        key = (document["doc_id"], document["collection_name"])
        expected.append((*key, *counts, max(scores, default=None)))
    assert_same_rows(answers.source_usage_report(spark, tables.path), expected)


def test_rag_answer_run(spark, tables):
    expected = [
        (
            row["question_id"],
            row["question"],
            answer.text,
            len(answer.hits),
            answer.sources,
        )
        for row, answer in get_expected_answers(tables)
    ]
    assert_same_rows(answers.rag_answer_run(spark, tables.path), expected)


def test_stream_question_answers(spark, tables):
    expected = [
        (row["question_id"], row["asked_at"], answer.sources, answer.text)
        for row, answer in get_expected_answers(tables)
    ]
    assert_same_rows(streams.stream_question_answers(spark, tables.path), expected)


def test_store_and_query_corpus(spark, tables):
    corpus = Corpus(
        tables.rows(
            "SELECT doc_id, text AS page_content, 'all' AS collection_name FROM documents"
        )
    )
    expected = [
        (item["item_id"], *corpus.ask("all", item["text"], k=3)[1:])
        for item in tables.rows("benchmark")
    ]
    assert_same_rows(answers.store_and_query_corpus(spark, tables.path), expected)


def test_stale_answers(spark, tables):
    revised_corpus = Corpus(brute_force.latest_documents(tables))
    expected = []
    for row, old in get_expected_answers(tables):
        new = revised_corpus.ask(row["collection_name"], row["question"])
        if new.context != old.context:
            expected.append(
                (row["question_id"], old.sources, new.sources, old.text, new.text)
            )
    assert_same_rows(answers.stale_answers(spark, tables.path), expected)


def test_conversation_answer_run(spark, tables):
    corpus = Corpus(tables.rows("kb_documents"))
    histories = brute_force.session_histories(tables)
    first_questions = {
        row["session_id"]: row
        for row in reversed(brute_force.non_blank_questions(tables))
    }
    first_questions.pop(None, None)
    expected = []
    for session_id, row in first_questions.items():
        history = histories[session_id]
        standalone_question, answer = corpus.follow_up(row, history.values())
        memory_stats = (max(history, default=-1) + 2, len(history) + 2)
        expected.append(
            (
                session_id,
                row["question_id"],
                standalone_question,
                answer.sources,
                answer.text,
                *memory_stats,
            )
        )
    assert_same_rows(chats.conversation_answer_run(spark, tables.path), expected)


def test_question_set_run(spark, tables):
    corpus = Corpus(tables.rows("kb_documents"))
    histories = brute_force.session_histories(tables)
    expected = []
    for row in brute_force.non_blank_questions(tables):
        use_history = row["use_conversational"] and row["session_id"] is not None
        _, answer = corpus.follow_up(
            row, histories[row["session_id"]].values() if use_history else []
        )
        common_fields = (
            row["category"],
            "conversational" if use_history else "simple",
            answer.text,
        )
        expected += [
            (
                row["question_id"],
                rank,
                *common_fields,
                hit.doc_id,
                hit.chunk_no,
                hit.text[:250] + "...",
            )
            for rank, (_, hit) in enumerate(answer.hits, 1)
        ] or [(row["question_id"], 0, *common_fields, None, None, None)]
    assert_same_rows(chats.question_set_run(spark, tables.path), expected)


def test_chat_session_replay(spark, tables):
    corpus = Corpus(tables.rows("kb_documents"))
    stored_histories = brute_force.session_histories(tables)
    histories = {}
    ended_sessions = set()
    expected = []
    for row in tables.rows(
        "FROM kb_questions WHERE session_id IS NOT NULL ORDER BY question_id"
    ):
        session_id = row["session_id"]
        text = (row["question"] or "").strip(WHITESPACE)
        history = histories.setdefault(
            session_id, list(stored_histories[session_id].values())
        )
        if session_id in ended_sessions:
            outcome = ("ignored", None, None)
        elif text.lower() in ("", "quit", "memory"):
            outcome = (text.lower() or "blank", None, None)
        else:
            _, answer = corpus.follow_up(row | {"question": text}, history)
            history += [text, answer.text]
            outcome = ("answered", answer.sources, answer.text)
        if outcome[0] == "quit":
            ended_sessions.add(session_id)
        expected.append((row["question_id"], session_id, *outcome, len(history)))
    assert_same_rows(chats.chat_session_replay(spark, tables.path), expected)


def test_answerer_with_tiled_collections_and_broadcast_disabled(
    spark, handmade, out, no_broadcasts
):
    chunks_df = index_corpus(
        spark, handmade.path, out, STAND_IN_EMBEDDER
    ).store.chunks()
    answerer = Answerer(chunks_df, tiling=Tiling(queries=4, points=5))
    result_df = answerer.answer_questions(
        clean_questions(read_table(spark, handmade.path, "kb_questions"))
    )
    expected = [
        (row["question_id"], answer.sources, answer.text)
        for row, answer in get_expected_answers(handmade)
    ]
    assert_same_rows(result_df.select("question_id", "sources", "answer"), expected)

"""Tests that jobs avoid redundant scans, shuffles and writes.

All documents and chat messages are synthetic.
"""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, udf

from lakelore.models import STAND_IN_EMBEDDER
from lakelore.operators.generation import replay
from lakelore.operators.generation.answering import Answerer
from lakelore.operators.retrieval import search
from lakelore.operators.retrieval.indexing import IncompleteIndexError, Indexer
from lakelore.plans import answers
from lakelore.sources.layers import LayeredTable
from lakelore.sources.tables import SCHEMAS
from lakelore.sources.vector_store import VectorStore
from tests import brute_force
from tests.fakes import SpyEmbedder, SpyModel
from tests.support import (
    assert_same_rows,
    data_files,
    create_dataframe,
    physical_plan,
    write_tables,
)


@pytest.fixture
def small_commits(monkeypatch):
    """Limit commits to four items and trigger compaction on the third live folder."""
    monkeypatch.setattr("lakelore.sources.layers.COMMIT_ITEMS_PER_CORE", 1)
    monkeypatch.setattr("lakelore.sources.layers.MAX_LIVE_FOLDERS", 2)


def with_read_counter(df, column):
    """Return a DataFrame with the same rows and an accumulator that counts row reads."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    return df.where(count_row.asNondeterministic()(column)), rows_read


def list_layer_partitions(*path_parts):
    return sorted(layer.name for layer in Path(*path_parts).glob("layers=*"))


def get_expected_answer(question, context):
    return brute_force.digest(f"Context: {context}\n\nQuestion: {question}\nAnswer:")


def test_corpus_with_edge_case_rows_is_stored_in_one_layer(
    spark, small_commits, tmp_path, out
):
    texts = [
        (1, "files"),
        (1, "files"),
        (None, "old files"),
        (2, None),
        (3, ""),
        (4, " "),
    ]
    texts += [(n, "lakes") for n in range(5, 15)]
    data_path = write_tables(
        tmp_path / "data",
        documents=[{"doc_id": n, "text": text} for n, text in texts],
        benchmark=[
            {"item_id": n, "text": text} for n, text in enumerate(["files", "", None])
        ],
    ).path
    context = "files\nfiles\nold files"
    assert_same_rows(
        answers.store_and_query_corpus(spark, data_path, out),
        [
            (0, "1:0,1:0,0", context, get_expected_answer("files", context)),
            (1, "", "", get_expected_answer("", "")),
            (2, "", "", None),
        ],
    )
    assert list_layer_partitions(out, "store/documents") == ["layers=0-0"]


def test_single_collection_is_written_without_shuffle_after_embedding(spark, out):
    collection_expr = "IF(id > 0, 'notes', NULL) collection_name"
    columns = (
        "id doc_id",
        collection_expr,
        "'files' page_content",
        "map('source', 'a.md') metadata",
    )
    documents_df, rows_read = with_read_counter(
        spark.range(14, numPartitions=7).selectExpr(*columns), "doc_id"
    )
    store = VectorStore(spark, out)
    decisions_df = Indexer(store).index_documents(documents_df)
    assert decisions_df.columns == [
        "collection_name",
        "connection",
        "dimension",
        "action",
    ]
    assert_same_rows(store.chunks().select("doc_id"), spark.range(1, 14))
    assert (rows_read.value, len(data_files(f"{out}/documents"))) == (2 * 14, 7)


def test_compaction_clusters_each_collection_in_one_file(spark, small_commits, out):
    store = VectorStore(spark, out)
    for i, name in enumerate("abc"):
        rows = [(10 * i + n, name, "files") for n in range(10)]
        Indexer(store).index_documents(
            create_dataframe(spark, SCHEMAS["kb_documents"], rows)
        )
    assert_same_rows(store.point_counts(), [(name, 10) for name in "abc"])
    compacted_df = spark.read.parquet(store.documents.live_folders()[-1])
    files_df = compacted_df.select("collection_name", input_file_name()).distinct()
    assert (
        files_df.count()
        == compacted_df.select("collection_name").distinct().count()
        > 1
    )
    assert len(list_layer_partitions(out, "documents")) == 4


def test_dense_search_attaches_text_without_materializing_hits(spark):
    base_schema = "collection_name string, vector array<float>"
    point_rows = [("a", [1, n], n, f"t{n}") for n in range(5)]
    point_rows += [
        ("a", [1, 0], 0, "again"),
        ("a", [1, 9], None, "no id"),
        ("b", [1, 1], 7, None),
    ]
    point_rows += [(None, [1, 1], 8, "nowhere"), ("unasked", [1, 1], 9, "idle")]
    query_rows = [("a", [1, n], n) for n in (0, 3, 4, 4, 9)]
    query_rows += [
        ("b", [1, 1], None),
        ("a", None, 10),
        (None, [1, 1], 11),
        ("absent", [1, 1], 12),
    ]
    queries_df = create_dataframe(spark, f"{base_schema}, question_id long", query_rows)

    def run_search(rows):
        points_df = create_dataframe(
            spark, f"{base_schema}, point_id long, text string", rows
        )
        searcher = search.NearestNeighborSearch(
            points_df, ["point_id"], tiling=search.Tiling(points=3)
        )
        return searcher.with_hits(queries_df, ["question_id"], 2).select(
            "question_id", "hits"
        )

    # Padding with points that never match makes the same search take the sparse code path.
    dense_df = run_search(point_rows)
    sparse_df = run_search(point_rows + [("a", [0, 0], n, "") for n in range(20, 40)])
    assert "CoGroups" in physical_plan(dense_df) and "CoGroups" not in physical_plan(
        sparse_df
    )
    hits = dict(dense_df.collect())
    assert hits == dict(sparse_df.collect())
    assert [hit.text for hit in hits[3]] == ["t3", "t4"] and hits[10] == hits[12] == []


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_multi_commit_revisions_look_up_existing_vectors_once(
    spark, tmp_path, out, monkeypatch, broadcast_bytes
):
    store = VectorStore(spark, out)
    documents = [(n, f"c{n}", f"text {n}") for n in range(10)]
    Indexer(store).index_documents(
        create_dataframe(spark, SCHEMAS["kb_documents"], documents)
    )
    stored_df, rows_read = with_read_counter(store.documents.read(), "doc_id")
    revised_rows = [*documents[:8], (8, "c8", None), (9, "c9", "new"), (9, "c9", "new")]
    revisions_df = create_dataframe(
        spark, SCHEMAS["kb_revisions"], [(row[0], *row) for row in revised_rows]
    )
    embedder = SpyEmbedder(tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr("lakelore.sources.layers.COMMIT_ITEMS_PER_CORE", 1)
        patch.setattr("lakelore.execution.BROADCAST_BYTES", broadcast_bytes)
        patch.setattr(store.documents, "read", lambda: stored_df)
        Indexer(store, embedder).apply_revisions(revisions_df)
    # Only two scans across three commits: one for the versions and one for the vectors.
    assert (rows_read.value, store.documents.last_layer()) == (2 * 10, 3)
    assert embedder.texts() == ["new"]
    expected = [(n, text, True) for n, _, text in documents[:8]] + [(9, "new", False)]
    assert_same_rows(store.chunks().select("doc_id", "text", "reused"), expected)


@pytest.fixture
def revised_notes(spark, tmp_path):
    base_row = {"collection_name": "notes"}
    questions = [(1, "files?"), (None, "old?"), (2, None), (3, " ")]
    return write_tables(
        tmp_path / "data",
        kb_documents=[
            base_row | {"doc_id": 1, "page_content": "old files"},
            base_row | {"doc_id": 3},
        ],
        kb_revisions=[
            base_row | {"revision_id": 1, "doc_id": 2, "page_content": "files"}
        ]
        * 2,
        kb_questions=[
            base_row | {"question_id": n, "question": text} for n, text in questions
        ],
    ).path


def test_stale_answers_reads_each_answers_snapshot_once(
    spark, revised_notes, out, monkeypatch
):
    snapshots, original_read = [], LayeredTable.read

    def spy_read(table):
        snapshots.append((Path(table.path).name, table.last_layer()))
        return original_read(table)

    monkeypatch.setattr(LayeredTable, "read", spy_read)
    stale_df = answers.stale_answers(spark, revised_notes, out)
    sources_df = stale_df.select("question_id", "old_sources", "new_sources")
    assert_same_rows(sources_df, [(1, "1:0", "2:0,1:0"), (None, "1:0", "1:0,2:0")])
    assert (
        snapshots.count(("current_answers", 0)) == 1
        and snapshots.count(("documents", 0)) <= 2
    )


def test_revisions_are_not_applied_when_question_embedding_fails(
    spark, revised_notes, tmp_path, out
):
    failing_embedder = SpyEmbedder(tmp_path, poison="files?")
    with pytest.raises(IncompleteIndexError, match="1 questions"):
        answers.stale_answers(spark, revised_notes, out, embedder=failing_embedder)
    assert list_layer_partitions(out, "store/documents") == ["layers=0-0"]


def create_chunks_df(spark, *collections):
    """Create one chunk with the text "files" per collection name, including repeated names."""
    vector = STAND_IN_EMBEDDER.embed(["files"])[0].tolist()
    schema = "collection_name string, doc_id long, chunk_no int, text string, vector array<float>"
    return create_dataframe(
        spark, schema, [(c, n, 0, "files", vector) for n, c in enumerate(collections)]
    )


def test_replay_step_prunes_partitions_and_evaluates_input_once(
    spark, tmp_path, out, monkeypatch
):
    plans = []
    counters = []
    original_answer = replay.answer_conversations

    def spy_answer(questions_df, *args):
        plans.append(physical_plan(questions_df))
        questions_df, rows_read = with_read_counter(questions_df, "question_id")
        counters.append(rows_read)
        return original_answer(questions_df, *args)

    monkeypatch.setattr(replay, "answer_conversations", spy_answer)
    questions = [
        (1, "a", 1, "files"),
        (2, "a", 1, None),
        (3, "a", 1, "files"),
        (4, "a", None, "files"),
    ]
    questions += [(5, "b", 2, "refused"), (6, "b", 2, "files"), (7, None, 3, "files")]
    questions += [(8, "absent", 4, "files"), (9, "a", 4, "quit"), (9, "a", 4, "quit")]
    model = SpyModel(tmp_path, poison="refused")
    replayed_df = replay.replay_sessions(
        create_dataframe(spark, SCHEMAS["kb_questions"], questions),
        create_dataframe(spark, SCHEMAS["chat_messages"], [(1, 0, "user", None)] * 2),
        Answerer(create_chunks_df(spark, *"ab"), model=model, payload=["text"]),
        LayeredTable(spark, out, replay.REPLAY_SCHEMA),
    )
    expected = [(1, "0:0", 3), (2, None, 3), (3, "0:0", 5), (5, None, 0), (6, None, 0)]
    expected += [(7, None, 0), (8, "", 2), (9, None, 2), (9, None, 2)]
    assert_same_rows(
        replayed_df.select("question_id", "sources", "memory_size"), expected
    )
    assert all(re.search(r"PartitionFilters: \[[^]]*step", plan) for plan in plans)
    assert [rows_read.value for rows_read in counters] == [4, 1]


def test_search_steps_scan_only_collections_that_are_not_prepartitioned(spark):
    points_df = create_chunks_df(spark, "small", "large", "large", "large", None)
    searcher = search.NearestNeighborSearch(
        points_df, ["doc_id"], tiling=search.Tiling(points=2)
    )
    collection_steps = [
        (name, step) for name in ("small", "large", None) for step in (1, 2)
    ]
    queries_df = points_df.select(
        "collection_name", "vector", col("doc_id").alias("question_id")
    )
    with searcher.in_place(
        create_dataframe(spark, "collection_name string, step int", collection_steps),
        "step",
    ) as prepared_searcher:
        assert_same_rows(prepared_searcher.points.select("doc_id"), [(1,), (2,), (3,)])
        result_df = prepared_searcher.expecting(queries_df).with_hits(
            queries_df, ["question_id"], 2
        )
        hits_df = result_df.select("question_id", "hits.doc_id")
        assert_same_rows(hits_df, [(0, [0]), (1, [1, 2]), (2, [1, 2]), (3, [1, 2])])

"""Scalability tests that check jobs keep memory usage and shuffle size bounded.

All texts and chat messages are synthetic.
"""

import random
import tracemalloc
from contextlib import contextmanager, suppress
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    concat,
    count,
    count_distinct,
    lit,
    rand,
    repeat,
    size,
    struct,
)
from pyspark.sql.types import StructType

from lakelore.execution import materialize
from lakelore.models import STAND_IN_EMBEDDER, HashingEmbedder
from lakelore.operators.calls import embed_batches
from lakelore.operators.generation.answering import Answerer
from lakelore.operators.generation.replay import REPLAY_SCHEMA, replay_sessions
from lakelore.operators.retrieval.chunking import Splitter, chunk_documents
from lakelore.operators.retrieval.search import NearestNeighborSearch, Tiling
from lakelore.plans import answers, chats
from lakelore.plans.steps import index_corpus
from lakelore.sources.layers import LayeredTable, upsert_by_key
from lakelore.sources.tables import SCHEMAS, read_table
from lakelore.streaming import jobs as streams
from tests import brute_force
from tests.fakes import SpyEmbedder
from tests.support import assert_same_rows, create_dataframe, write_tables

MB = 2**20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def long_documents(spark):
    """Yield 16 MB of documents in one partition, with Spark's default Arrow batch size."""
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    text = concat(col("id").cast("string"), repeat(lit(" " + "w" * 79), 200))
    ids_df = spark.range(1000, numPartitions=1)
    yield ids_df.select(col("id").alias("doc_id"), text.alias("page_content"))
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def arrow_batch_bytes(column):
    """Return a column with the byte size of the Arrow batch that sends each value to Python."""

    @arrow_udf("int")
    def measure_batch(values: pa.Array) -> pa.Array:
        return pa.array([values.nbytes] * len(values), pa.int32())

    return measure_batch(column)


def test_chunking_limits_arrow_batch_size(long_documents):
    chunks_df = chunk_documents(
        long_documents.withColumn("held", arrow_batch_bytes("page_content"))
    )
    max_batch_bytes, doc_count = chunks_df.agg(
        F.max("held"), count_distinct("doc_id")
    ).first()
    assert max_batch_bytes < 5 * MB and doc_count == 1000


def test_chunking_respects_user_configured_arrow_batch_size(spark, long_documents):
    spark.conf.set(MAX_BATCH_BYTES_KEY, MB)
    chunks_df = chunk_documents(
        long_documents.withColumn("held", arrow_batch_bytes("page_content"))
    )
    assert chunks_df.agg(F.max("held")).first()[0] < 2 * MB


def make_incompressible_text(seed: int, length: int) -> str:
    """Generate a single random hex token that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(length // 2).hex()


def make_large_collection() -> list[dict]:
    """Generate 2 MB of single-chunk documents, more than fit in one search tile."""
    return [
        {
            "doc_id": n,
            "collection_name": "large",
            "page_content": make_incompressible_text(n, 1000),
        }
        for n in range(2100)
    ]


@contextmanager
def shuffling_under(spark, limit: int):
    """Assert that the block leaves more than zero but under ``limit`` bytes of new shuffle files."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    yield
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    assert 0 < shuffle_bytes < limit


@pytest.fixture
def explicit_broadcasts(spark):
    """Disable automatic broadcast joins, which small test tables would otherwise trigger."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def searches(monkeypatch):
    """Record nearest-neighbor search calls and limit each commit to a few items."""
    calls = []
    original_with_hits = NearestNeighborSearch.with_hits

    def spy_with_hits(*args):
        calls.append(args)
        return original_with_hits(*args)

    monkeypatch.setattr("lakelore.sources.layers.COMMIT_ITEMS_PER_CORE", 2)
    monkeypatch.setattr(NearestNeighborSearch, "with_hits", spy_with_hits)
    return calls


@pytest.fixture
def many_questions(spark, tmp_path):
    """Write one document, a revision that adds another, and enough questions for three commits."""
    base_row = {"collection_name": "notes"}
    return write_tables(
        tmp_path / "data",
        kb_documents=[base_row | {"doc_id": 1, "page_content": "old files"}],
        kb_revisions=[
            base_row | {"revision_id": 1, "doc_id": 2, "page_content": "files"}
        ],
        kb_questions=[
            base_row | {"question_id": n, "question": "files?"} for n in range(24)
        ],
    ).path


def test_stale_answers_searches_each_corpus_once(spark, many_questions, searches, out):
    stale_df = answers.stale_answers(spark, many_questions, out)
    sources_df = stale_df.select("question_id", "old_sources", "new_sources")
    assert_same_rows(sources_df, [(n, "1:0", "2:0,1:0") for n in range(24)])
    assert len(list(Path(out, "current_answers").glob("layers=*"))) == 4
    assert len(searches) == 2
    assert not any(
        "hits" in queries_df.schema.simpleString() for _, queries_df, *_ in searches
    )


def test_revision_does_not_shuffle_unchanged_documents(
    spark, explicit_broadcasts, tmp_path, out
):
    documents = make_large_collection()
    revisions = [documents[7] | {"revision_id": 1}]
    data_dir = write_tables(
        tmp_path / "data", kb_documents=documents, kb_revisions=revisions
    ).path
    indexer = index_corpus(spark, data_dir, out, STAND_IN_EMBEDDER)
    with shuffling_under(spark, MB):
        indexer.apply_revisions(read_table(spark, data_dir, "kb_revisions"))
    revised_df = indexer.store.chunks().where("revision_id = 1")
    assert_same_rows(revised_df.select("doc_id", "reused"), [(7, True)])


def test_embed_batches_limits_arrow_batch_size(long_documents):
    input_df = long_documents.withColumn("held", arrow_batch_bytes("page_content"))
    embedded_df = embed_batches(
        input_df, array("page_content", lit("short")), STAND_IN_EMBEDDER
    )
    vectors_per_row = size(array_compact("embedded.value"))
    max_batch_bytes, vector_count = embedded_df.agg(
        F.max("held"), F.sum(vectors_per_row)
    ).first()
    assert max_batch_bytes < 5 * MB and vector_count == 2000


def test_rag_answer_run_searches_once_across_commits(
    spark, many_questions, searches, out
):
    result_df = answers.rag_answer_run(spark, many_questions, out)
    expected_answer = brute_force.digest(
        "Context: old files\n\nQuestion: files?\nAnswer:"
    )
    assert_same_rows(
        result_df, [(n, "files?", expected_answer, 1, "1:0") for n in range(24)]
    )
    assert len(list(Path(out, "answers").glob("layers=*"))) == 3
    assert len(searches) == 1


@pytest.fixture
def short_chat(spark, tmp_path, out):
    """Write and index a large collection, with a chat session that quotes three of its documents."""
    documents = make_large_collection()
    session = {"collection_name": "large", "session_id": 1}
    questions = [
        session | {"question_id": n, "question": make_incompressible_text(n, 1000)}
        for n in range(3)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        kb_documents=documents,
        kb_questions=questions,
        chat_messages=[],
    ).path
    index_corpus(spark, data_dir, out, STAND_IN_EMBEDDER)
    return data_dir


def test_streaming_questions_shuffle_only_retrieved_texts(
    spark, short_chat, explicit_broadcasts, out
):
    with shuffling_under(spark, MB):
        streams.stream_question_answers(spark, short_chat, out, batches=2)
    answer_rows = spark.read.parquet(f"{out}/answers").collect()
    assert [len(row.hits) for row in answer_rows] == [4] * 3
    for row in answer_rows:
        assert row.question_id in [hit.doc_id for hit in row.hits]
        assert all(
            hit.text == make_incompressible_text(hit.doc_id, 1000) for hit in row.hits
        )


def test_chat_history_is_not_replicated_across_tiles(spark):
    base_schema = "collection_name string, vector array<float>"
    point_rows = [("hot", [1, n], n, f"t{n}") for n in range(90)]
    query_rows = [
        ("hot", [1, n], n, make_incompressible_text(n, 100_000)) for n in range(10)
    ]
    points_df = create_dataframe(
        spark, f"{base_schema}, point_id long, text string", point_rows
    )
    queries_df = create_dataframe(
        spark, f"{base_schema}, question_id long, history string", query_rows
    )
    search = NearestNeighborSearch(points_df, ["point_id"], tiling=Tiling(points=3))
    with shuffling_under(spark, 8 * MB):
        hits_df = search.with_hits(queries_df, ["question_id"], 1)
        rows = hits_df.select("question_id", "history", "hits.text").collect()
    assert_same_rows(rows, [(n, history, [f"t{n}"]) for *_, n, history in query_rows])


def test_traced_chat_does_not_shuffle_corpus_per_turn(
    spark, short_chat, explicit_broadcasts, out
):
    with shuffling_under(spark, MB):
        spans_df = chats.traced_chat_run(spark, short_chat, out)
    expected_counts = dict.fromkeys(["chat", "retrieve", "embed", "answer"], 3) | {
        "rewrite": 2
    }
    assert_same_rows(spans_df.groupBy("span_name").count(), expected_counts.items())


def test_session_replay_does_not_shuffle_vectors_per_turn(
    spark, explicit_broadcasts, out
):
    # 1 MB of random vectors, which shuffle compression cannot shrink.
    vector = array(*[rand(n).cast("float") for n in range(64)])
    chunk_exprs = ("'large' collection_name", "id doc_id", "0 chunk_no", "'files' text")
    answerer = Answerer(
        materialize(
            spark.range(4000).selectExpr(*chunk_exprs).withColumn("vector", vector)
        ),
        payload=["text"],
    )
    question_rows = [(n, "large", 1, "files?") for n in range(4)]
    questions_df = create_dataframe(spark, SCHEMAS["kb_questions"], question_rows)
    messages_df = create_dataframe(spark, SCHEMAS["chat_messages"], [])
    with shuffling_under(spark, 2 * MB):
        replayed_df = replay_sessions(
            questions_df, messages_df, answerer, LayeredTable(spark, out, REPLAY_SCHEMA)
        )
    result_df = replayed_df.selectExpr(
        "question_id", "size(split(sources, ','))", "memory_size"
    )
    assert_same_rows(result_df, [(n, 4, 2 * n + 2) for n in range(4)])


def test_in_steps_searches_collections_of_any_size_and_embeds_once(spark, tmp_path):
    words = ["files", "vectors", "lakes", "spans", "chunks", "prompts"]
    vectors = [vector.tolist() for vector in STAND_IN_EMBEDDER.embed(words)]
    chunk_rows = [
        ("small" if n < 2 else "large", n, 0, words[n], vectors[n]) for n in range(6)
    ]
    chunk_schema = "collection_name string, doc_id long, chunk_no int, text string, vector array<float>"
    question_rows = [(n, name, text, 1) for name, n, _, text, _ in chunk_rows] + [
        (6, "absent", "why", 1)
    ]
    question_schema = (
        "question_id long, collection_name string, question string, step int"
    )
    questions_df = create_dataframe(spark, question_schema, question_rows)
    embedder = SpyEmbedder(tmp_path)
    options = {"k": 1, "payload": ["text"], "tiling": Tiling(points=2)}
    answerer = Answerer(
        create_dataframe(spark, chunk_schema, chunk_rows), embedder, **options
    )
    with answerer.in_steps(questions_df, "step") as prepared_answerer:
        rows = (
            prepared_answerer.with_hits(questions_df)
            .select("question_id", "hits.text")
            .collect()
        )
    assert_same_rows(rows, [(n, [word]) for n, word in enumerate(words)] + [(6, [])])
    assert embedder.texts() == sorted([*words, "why"])


def test_reading_table_with_many_keys_does_not_shuffle_text_column(
    spark, explicit_broadcasts, out, monkeypatch
):
    monkeypatch.setattr("lakelore.execution.BROADCAST_BYTES", 1000)
    schema = "key long, text string"
    rows = [(n or None, make_incompressible_text(n, 1000)) for n in range(2000)]
    table = LayeredTable(spark, out, schema, upsert_by_key("key"))
    for layer_rows in (rows[:1000], rows[1000:], [(None, "new"), (1999, "new")]):
        table.append(create_dataframe(spark, schema, layer_rows))
    with shuffling_under(spark, MB):
        # Keep the DataFrames referenced so Spark does not clean up their shuffle files.
        snapshot_df = table.read()
        count_df = snapshot_df.agg(count("*"))
        actual_rows = snapshot_df.collect()
        count_rows = count_df.collect()
    assert_same_rows(count_rows, [(2000,)])
    assert_same_rows(actual_rows, [(None, "new"), *rows[1:-1], (1999, "new")])


def test_multi_commit_load_is_compacted_once(spark, out, monkeypatch):
    monkeypatch.setattr("lakelore.sources.layers.MAX_LIVE_FOLDERS", 2)
    table = LayeredTable(spark, out, "id long")
    table.append_in_shares(spark.range(600), ["id"], lambda df: df, commits=7)
    assert len(list(Path(out).glob("layers=*"))) == 8
    assert len(table.live_folders()) == 1
    assert_same_rows(table.read(), spark.range(600))


def test_streaming_revision_chunking_limits_arrow_batch_size(
    spark, long_documents, tmp_path, out, monkeypatch
):
    def emit_batch_size_chunk(_, text):
        return array(
            struct(arrow_batch_bytes(text).alias("start_index"), lit("a").alias("text"))
        )

    monkeypatch.setattr(Splitter, "chunks_of", emit_batch_size_chunk)
    # With no initial documents to index, as after a restart, the stream starts with Spark defaults.
    data_dir = write_tables(tmp_path / "data", kb_documents=[]).path
    revisions_df = long_documents.selectExpr(
        "*", "doc_id revision_id", "'notes' collection_name"
    )
    revisions_df = revisions_df.to(StructType.fromDDL(SCHEMAS["kb_revisions"]))
    revisions_df.write.parquet(f"{data_dir}/kb_revisions.parquet")
    chunks_df = streams.stream_document_index(spark, data_dir, out)
    max_batch_bytes, doc_count = chunks_df.agg(F.max("start_index"), count("*")).first()
    assert max_batch_bytes < 5 * MB and doc_count == 1000


def test_chunking_keeps_python_objects_for_one_document_at_a_time(long_documents):
    live_chunks = WeakSet()

    class Chunk(str):
        pass

    class CountingSplitter(Splitter):
        def split(self, text):
            live_chunks.add(chunk := Chunk(text[:8]))
            return [(len(live_chunks), chunk)]

    chunks_df = chunk_documents(long_documents, CountingSplitter())
    assert_same_rows(
        chunks_df.agg(F.max("start_index"), count_distinct("text")), [(1, 1000)]
    )


def test_embedder_memory_stays_bounded_as_vocabulary_grows():
    embedder = HashingEmbedder()
    (vector_before,) = embedder.embed([make_incompressible_text(0, 1000)])
    tracemalloc.start()
    try:
        for n in range(20_000):
            embedder.embed([make_incompressible_text(n, 1000)])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    (vector_after,) = embedder.embed([make_incompressible_text(0, 1000)])
    assert peak_bytes < 10 * MB and vector_after.tolist() == vector_before.tolist()

"""Jobs that index knowledge base documents into vector store collections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from lakelore.models import STAND_IN_EMBEDDER, Embedder
from lakelore.operators.calls import EMBEDDING_BATCH_SIZE, RateLimit
from lakelore.operators.retrieval import batching
from lakelore.operators.retrieval.indexing import Indexer, require_embedded
from lakelore.operators.tracing import spans
from lakelore.operators.tracing.traces import attribute
from lakelore.plans.steps import (
    index_corpus,
    load_store,
    resolve_output_dir,
    read_stored_chunks,
    traced_indexing,
)
from lakelore.sources.tables import read_table
from lakelore.sources.vector_store import VectorStore


def knowledge_base_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    batch_size: int = EMBEDDING_BATCH_SIZE,
    reindex: bool = False,
    pacing: RateLimit | None = None,
) -> DataFrame:
    """Chunk and embed the documents into ``store``, run a test search, and return the chunks.

    Non-empty collections are skipped unless ``reindex`` is set. Calls are traced in
    ``index_spans``. If any chunks fail to embed, the rest are stored and the job fails; a rerun
    retries only the failed chunks.
    """
    output_root = resolve_output_dir(spark, output_dir)
    indexer = index_corpus(
        spark, data_dir, output_root, embedder, batch_size, reindex, pacing
    )
    indexer.verify()
    return read_stored_chunks(indexer.store)


def knowledge_base_reindex(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    pacing: RateLimit | None = None,
) -> DataFrame:
    """Apply document revisions to the index in ``store``, embedding only new text.

    Only revised documents are written. ``reused`` flags chunks whose embedding was reused.
    """
    output_root = resolve_output_dir(spark, output_dir)
    indexer = index_corpus(spark, data_dir, output_root, embedder, pacing=pacing)
    with traced_indexing(indexer, output_root):
        indexer.apply_revisions(read_table(spark, data_dir, "kb_revisions"))
    require_embedded(indexer.store.chunks())
    is_reused = isnull("revision_id") | col("reused")
    return read_stored_chunks(indexer.store, "revision_id", is_reused.alias("reused"))


def ensure_collections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    project: str = spans.PROJECT,
) -> DataFrame:
    """Load the existing points into ``store``, then index documents for the empty collections.

    Returns the action taken for each collection the documents reference, and logs it in ``spans``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    store = load_store(spark, data_dir, output_root)
    started_at = spans.utc_now()
    documents = read_table(spark, data_dir, "kb_documents")
    actions = Indexer(store, embedder).index_documents(documents)

    error = when(col("action") == "mismatch", "dimension_mismatch")
    call = spans.build_call_record(started_at, spans.utc_now(), error)
    open_span = spans.store_span("open_collection", call, connection=col("connection"))
    trace_log = spans.TraceLog(spark, f"{output_root}/spans", project)
    trace_log.record(spans.to_spans(actions, "open", col("collection_name"), open_span))
    return actions.join(store.point_counts(), "collection_name", "left").fillna(
        0, "points"
    )


def paced_index_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    batch_size: int = EMBEDDING_BATCH_SIZE,
    pacing: RateLimit | None = None,
    project: str = spans.PROJECT,
) -> DataFrame:
    """Index documents into ``store`` in rate-limited, numbered batches, and return their ``spans``.

    A real embedder uses the default rate limit unless ``pacing`` is set. If any chunks fail to
    embed, the rest are stored and the job fails; a rerun retries only the failed chunks.
    """
    output_root = resolve_output_dir(spark, output_dir)
    pacing = pacing or (None if embedder is STAND_IN_EMBEDDER else RateLimit())
    store = VectorStore(spark, f"{output_root}/store")
    indexer = Indexer(store, embedder, batch_size=batch_size, pacing=pacing)
    documents = read_table(spark, data_dir, "kb_documents")
    store.open_for(documents, embedder)
    chunks = batching.build_chunk_batches(documents, indexer)
    batching.index_batches(chunks, indexer)

    trace_log = spans.TraceLog(spark, f"{output_root}/spans", project)
    trace_log.record(batching.batch_spans(chunks, indexer))
    require_embedded(store.chunks())

    def get_long_attribute(name: str) -> Column:
        return attribute(f"index.{name}").cast("long").alias(name)

    return trace_log.of_job("paced_index").select(
        attribute("vector_store.collection").alias("collection_name"),
        get_long_attribute("batch_no"),
        "span_name",
        get_long_attribute("chunks"),
        get_long_attribute("characters"),
        *[
            attribute(f"index.{name}").alias(name)
            for name in ("first_chunk", "last_chunk")
        ],
        "status_code",
        "span_id",
        "parent_id",
    )

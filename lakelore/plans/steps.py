"""Pipeline steps shared by multiple jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from lakelore.execution import create_scratch_dir, ensure_min_partitions
from lakelore.models import Embedder, LanguageModel
from lakelore.models.interfaces import get_backend_name
from lakelore.operators.calls import CALL_TYPE, EMBEDDING_BATCH_SIZE, RateLimit
from lakelore.operators.generation import prompts
from lakelore.operators.generation.answering import Answerer
from lakelore.operators.joins import LookupTable
from lakelore.operators.retail import feed
from lakelore.operators.retrieval import points
from lakelore.operators.retrieval.documents import get_source
from lakelore.operators.retrieval.indexing import Indexer, get_unembedded_chunks
from lakelore.operators.tracing import spans
from lakelore.sources.layers import LayeredTable, upsert_by_key
from lakelore.sources.tables import read_table
from lakelore.sources.vector_store import VectorStore

CONTEXT_SIZE = 4096

_COMPLETION_SCHEMA = f"""
    request_id bigint, chain_name string, model_name string, response string, error string,
    backend string, prompt_tokens int, generation_call {CALL_TYPE}"""


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, or a scratch directory deleted on application exit."""
    return output_dir.rstrip("/") if output_dir else create_scratch_dir(spark)


def read_parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON feed, returning each line's status and, if valid, its parsed fields."""
    return feed.parse_feed(
        ensure_min_partitions(read_table(spark, data_dir, "transaction_feed"))
    )


def compute_current_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current points from the vector upserts without writing to a store."""
    writes = read_table(spark, data_dir, "point_upserts")
    return points.apply_writes(
        writes, read_table(spark, data_dir, "vector_collections")
    )


def load_store(spark: SparkSession, data_dir: str, out: str) -> VectorStore:
    """Register the collections and upsert the points into the vector store at ``<out>/store``."""
    store = VectorStore(spark, f"{out}/store")
    store.ensure_collections(read_table(spark, data_dir, "vector_collections"))
    store.upsert_points(read_table(spark, data_dir, "point_upserts"))
    return store


@contextmanager
def traced_indexing(indexer: Indexer, out: str) -> Iterator[None]:
    """Log embedding calls to ``index_spans`` for documents indexed inside the ``with`` block."""
    documents = indexer.store.documents
    previous_layer = documents.last_layer()
    yield
    if documents.last_layer() > previous_layer:
        trace_log = spans.TraceLog(documents.spark, f"{out}/index_spans")
        trace_log.record(
            spans.chunk_spans(documents.read_after(previous_layer), indexer.embedder)
        )


def index_corpus(
    spark: SparkSession,
    data_dir: str,
    out: str,
    embedder: Embedder,
    batch_size: int = EMBEDDING_BATCH_SIZE,
    reindex: bool = False,
    pacing: RateLimit | None = None,
) -> Indexer:
    """Incrementally index the documents into the vector store at ``<out>/store``."""
    store = VectorStore(spark, f"{out}/store")
    indexer = Indexer(store, embedder, batch_size=batch_size, pacing=pacing)
    documents = read_table(spark, data_dir, "kb_documents")
    store.require_model(documents, embedder)
    with traced_indexing(indexer, out):
        indexer.index_documents(documents, reindex)
    return indexer


def build_indexed_answerer(
    spark: SparkSession,
    data_dir: str,
    out: str,
    embedder: Embedder,
    model: LanguageModel,
    pacing: RateLimit | None = None,
    **settings: object,
) -> Answerer:
    """Index the documents and build an answerer that uses only fully embedded collections."""
    chunks = index_corpus(spark, data_dir, out, embedder, pacing=pacing).store.chunks()
    unembedded_counts = (
        get_unembedded_chunks(chunks)
        .groupBy("collection_name")
        .agg(count("*").alias("unembedded"))
    )
    incomplete = (
        None if unembedded_counts.isEmpty() else LookupTable.of(unembedded_counts)
    )
    return Answerer(
        chunks, embedder, model, pacing=pacing, incomplete=incomplete, **settings
    )


def read_stored_chunks(store: VectorStore, *extra_cols: Column | str) -> DataFrame:
    """Read each chunk's position, text, source, vector and ``extra_cols`` for job output."""
    position_cols = ("collection_name", "doc_id", "chunk_no", "start_index")
    return store.chunks().select(
        *position_cols, "text", get_source(), "vector", *extra_cols
    )


def prompt_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prompt requests, applying the default context size where none is set."""
    requests = read_table(spark, data_dir, "prompt_requests")
    return prompts.with_default_options(requests, num_ctx=CONTEXT_SIZE)


def complete_requests(
    spark: SparkSession,
    data_dir: str,
    out: str,
    model: LanguageModel,
    pacing: RateLimit | None = None,
    commits: int | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Run requests with no stored result for this backend and return the ``completions`` table."""
    is_done = col("backend") == get_backend_name(model)
    completions = LayeredTable(
        spark, f"{out}/completions", _COMPLETION_SCHEMA, upsert_by_key("request_id")
    )
    completions.append_missing(
        prompt_requests(spark, data_dir),
        ["request_id"],
        lambda pending: prompts.run_chains(pending, model, pacing),
        commits,
        is_done=is_done & isnull("generation_call.error") if retry_failed else is_done,
    )
    return completions.read()

"""Batch indexing, where each numbered batch is one traceable call to the embedding model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lakelore.execution import materialize, ensure_min_partitions
from lakelore.operators.calls import embed_batches
from lakelore.operators.ordering import with_running_totals
from lakelore.operators.retrieval.chunking import CHUNK_KEY, chunk_documents
from lakelore.operators.retrieval.indexing import Indexer
from lakelore.operators.tracing import spans

_BATCH_KEY = ["collection_name", "batch_no"]


def build_chunk_batches(documents: DataFrame, indexer: Indexer) -> DataFrame:
    """Chunk documents and assign consecutive batch numbers per collection, starting at 1.

    A document without chunks has one row with a null ``batch_no``.
    """
    chunks = materialize(
        chunk_documents(
            ensure_min_partitions(documents), indexer.splitter, keep_empty=True
        )
    )
    is_chunk = isnotnull("chunk_no")
    order_by = [*map(col, CHUNK_KEY)]
    numbered = with_running_totals(
        chunks, ["collection_name"], order_by, {"place": is_chunk.cast("int")}
    )
    batch_no = when(is_chunk, ceil(col("place") / indexer.batch_size))
    return materialize(numbered.withColumn("batch_no", batch_no).drop("place"))


def index_batches(chunks: DataFrame, indexer: Indexer) -> None:
    """Store new and partially indexed documents, embedding only the chunks without a vector."""
    table = indexer.store.documents
    join_key = list(CHUNK_KEY)
    stored = table.read().select(*join_key, "text", "vector", "embedding_call")
    is_complete = bool_and(isnull("chunk_no") | isnotnull("vector")).alias("is_whole")
    complete_docs = stored.groupBy("doc_id").agg(is_complete).where("is_whole")
    pending = chunks.join(complete_docs, "doc_id", "anti").join(
        stored, [*join_key, "text"], "left"
    )

    def embed_missing_chunks(shard: DataFrame) -> DataFrame:
        missing = shard.where(isnotnull("chunk_no") & isnull("vector"))
        batch_chunks = sort_array(collect_list(struct(*join_key, "text"))).alias(
            "members"
        )
        batches = missing.groupBy(*_BATCH_KEY).agg(batch_chunks)
        embedded_batches = embed_batches(
            batches, col("members.text"), indexer.embedder, indexer.pacing
        )
        new_embeddings = embedded_batches.select(
            inline(arrays_zip("members", "embedded"))
        )
        new_embeddings = new_embeddings.select(
            *[f"members.{name}" for name in join_key], "embedded"
        )
        return shard.join(new_embeddings, join_key, "left").withColumns(
            {
                "reused": isnotnull("vector"),
                "vector": coalesce("vector", "embedded.value"),
                "embedding_call": coalesce("embedded.call", "embedding_call"),
            }
        )

    table.append_in_shares(pending, ["collection_name"], embed_missing_chunks)


def batch_spans(chunks: DataFrame, indexer: Indexer) -> DataFrame:
    """Build an ``index`` root span per collection, with an ``embed`` child per stored batch."""
    calls = indexer.store.chunks().select(*CHUNK_KEY, "embedding_call.*")
    chunk_calls = chunks.join(calls, list(CHUNK_KEY), "left")
    chunk_key = when(isnotnull("chunk_no"), array(*CHUNK_KEY))
    now = spans.utc_now()
    time_range = coalesce(F.min("start_time"), now), coalesce(F.max("end_time"), now)
    aggregates = {
        "chunks": count("chunk_no"),
        "characters": zeroifnull(F.sum(length("text"))),
        "first_chunk": array_join(F.min(chunk_key).cast("array<string>"), ":"),
        "last_chunk": array_join(F.max(chunk_key).cast("array<string>"), ":"),
    }
    index_attributes = {
        f"index.{name}": col(name) for name in ("batch_no", *aggregates)
    }
    index_attributes["vector_store.collection"] = col("collection_name")
    attributes = (
        spans.embedding_span(indexer.embedder)
        .named("embed", index_attributes)
        .attributes
    )

    def build_spans(
        df: DataFrame, name: str, kind: str, parent: str | None
    ) -> DataFrame:
        call = spans.build_call_record(*time_range, F.min("error")).alias(
            "embedding_call"
        )
        batch_stats = df.groupBy(*_BATCH_KEY).agg(
            call, *[expr.alias(alias) for alias, expr in aggregates.items()]
        )
        batch_no = col("batch_no") if parent else None
        span = spans.Span(
            name, kind, col("embedding_call"), parent, attributes, batch_no
        )
        return spans.to_spans(batch_stats, "paced_index", col("collection_name"), span)

    root_spans = build_spans(
        chunk_calls.withColumn("batch_no", lit(0)), "index", "CHAIN", None
    )
    return root_spans.union(
        build_spans(
            chunk_calls.dropna(subset="batch_no"), "embed", "EMBEDDING", "index"
        )
    )

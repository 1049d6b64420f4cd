"""Index documents into vector collections and update them incrementally."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    nvl2,
    struct,
    when,
    xxhash64,
)

from lakelore.execution import (
    cache_or_materialize,
    prepare_lookup_table,
    ensure_min_partitions,
    staged,
)
from lakelore.functions.vectors import all_zero
from lakelore.models import STAND_IN_EMBEDDER, Embedder
from lakelore.operators.calls import EMBEDDING_BATCH_SIZE, RateLimit, embed_text
from lakelore.operators.joins import LookupTable, prefilter_by_key_hash
from lakelore.operators.ordering import first_per_group
from lakelore.operators.retrieval.chunking import (
    CHUNK_KEY,
    DEFAULT_SPLITTER,
    Splitter,
    chunk_documents,
)
from lakelore.operators.retrieval.search import NearestNeighborSearch
from lakelore.sources.vector_store import VectorStore

_DOCUMENT_COLUMNS = (
    "doc_id",
    "collection_name",
    "revision_id",
    "metadata",
    "page_content",
)


class IncompleteIndexError(RuntimeError):
    """Raised when some texts have no embedding, so searches would silently miss them."""


def get_unembedded_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks whose embedding call failed."""
    return chunks.where(isnotnull("chunk_no") & isnotnull("embedding_call.error"))


def require_embedded(chunks: DataFrame) -> None:
    """Raise :class:`IncompleteIndexError` if any chunk failed to embed."""
    failure_count, sample_error = (
        get_unembedded_chunks(chunks)
        .agg(count("*"), F.min("embedding_call.error"))
        .first()
    )
    if failure_count:
        raise IncompleteIndexError(
            f"{failure_count} chunks could not be embedded ({sample_error}); run again"
        )


def _get_documents_to_index(
    documents: DataFrame, stored: DataFrame, is_selected: Column, replace_equal: bool
) -> DataFrame:
    """Return selected documents newer than the stored revision, plus any that failed to embed."""
    stored_revisions = stored.groupBy("doc_id").agg(
        struct(F.max("revision_id").alias("revision_id")).alias("held"),
        bool_or(isnotnull("embedding_call.error")).alias("failed"),
    )
    # Compare as structs so that the null revision of an initial load sorts as the oldest.
    incoming = struct("revision_id")
    current = col("held")
    is_newer = current.isNull() | (
        incoming >= current if replace_equal else incoming > current
    )
    needs_indexing = (is_selected & is_newer) | (col("failed") & (incoming == current))
    return (
        documents.join(stored_revisions, "doc_id", "left")
        .where(needs_indexing)
        .select(*_DOCUMENT_COLUMNS)
    )


@dataclass(frozen=True)
class Indexer:
    """Chunks, embeds and stores documents. Each collection's update is committed atomically."""

    store: VectorStore
    embedder: Embedder = STAND_IN_EMBEDDER
    splitter: Splitter = DEFAULT_SPLITTER
    batch_size: int = EMBEDDING_BATCH_SIZE
    pacing: RateLimit | None = None

    def open_collections(
        self, documents: DataFrame, reindex: bool = False
    ) -> DataFrame:
        """Determine the indexing action for each collection in ``documents``.

        ``connection`` is ``existing`` or ``new``. ``action`` is ``skipped`` for a non-empty
        collection unless ``reindex`` is set, ``mismatch`` if its model or dimension differs from
        the embedder's, and ``indexed`` otherwise. ``count`` is its number of input documents.
        """
        has_points = col("points").isNotNull()
        model_mismatch = has_points & (col("embedding_model") != self.embedder.name)
        action = (
            when(has_points & lit(not reindex), "skipped")
            .when(
                model_mismatch | (col("dimension") != self.embedder.dimension),
                "mismatch",
            )
            .otherwise("indexed")
        )
        return cache_or_materialize(
            documents.groupBy("collection_name")
            .count()
            .join(self.store.collections.read(), "collection_name", "left")
            .join(self.store.point_counts(), "collection_name", "left")
            .select(
                "collection_name",
                nvl2("dimension", lit("existing"), lit("new")).alias("connection"),
                coalesce("dimension", lit(self.embedder.dimension)).alias("dimension"),
                action.alias("action"),
                "embedding_model",
                "count",
            )
        )

    def index_documents(self, documents: DataFrame, reindex: bool = False) -> DataFrame:
        """Index documents into empty collections and return the action taken per collection.

        In skipped collections, only documents that previously failed to embed are retried.
        """
        decisions = self.open_collections(documents, reindex)
        should_index = col("action") == "indexed"
        is_registered = col("embedding_model").eqNullSafe(self.embedder.name)
        self.store.register_for(
            decisions.where(should_index & ~is_registered), self.embedder
        )
        initial_revisions = ensure_min_partitions(documents).withColumn(
            "revision_id", lit(None).cast("long")
        )
        compatible = LookupTable(decisions, decisions.isLocal()).where(
            col("action") != "mismatch"
        )
        join_keys = {"collection_name": col("collection_name")}
        candidates = compatible.where(isnotnull("collection_name")).join(
            initial_revisions, join_keys, "inner", salt=col("doc_id")
        )
        stored = self.store.documents.read()
        selected = decisions.where(should_index & isnotnull("collection_name"))
        self._put(
            _get_documents_to_index(candidates, stored, should_index, reindex),
            stored,
            first_sizes=selected,
        )
        return decisions.drop("embedding_model", "count")

    def apply_revisions(self, revisions: DataFrame) -> None:
        """Upsert each document's latest revision, unless it or a newer one is already stored."""
        self.store.open_for(revisions, self.embedder)
        latest = first_per_group(revisions, ["doc_id"], [desc("revision_id")])
        stored = self.store.documents.read()
        affected = stored.join(revisions.select("doc_id"), "doc_id", "semi")
        self._put(
            _get_documents_to_index(latest, affected, lit(True), replace_equal=False),
            stored,
        )

    def _put(
        self,
        documents: DataFrame,
        stored: DataFrame,
        first_sizes: DataFrame | None = None,
    ) -> None:
        """Commit new document versions. The store is left untouched if there are none.

        ``first_sizes`` has the document ``count`` per collection, used only for the initial load.
        """

        def chunk_changed(changed: DataFrame) -> DataFrame:
            # Avoid shuffling the store: broadcast the IDs, or use a bitmap if there are too many.
            doc_ids = prepare_lookup_table(changed.select("doc_id"))
            is_broadcast = not doc_ids.inputFiles()
            id_hash = xxhash64(col("doc_id").cast("long"))
            candidates = (
                stored
                if is_broadcast
                else prefilter_by_key_hash(stored, id_hash, doc_ids, id_hash)
            )
            return self._chunks_of(changed, candidates.join(doc_ids, "doc_id", "semi"))

        def chunk_and_embed(batch: DataFrame) -> DataFrame:
            return self._embed_chunks(self._chunks_of(batch, stored))

        table = self.store.documents
        key = ["collection_name"]
        if not table.exists():
            sizes = (
                documents.groupBy(key).count() if first_sizes is None else first_sizes
            )
            table.append_in_shares(documents, key, chunk_and_embed, sizes=sizes)
            return
        with staged(documents) as changed:
            sizes = changed.groupBy(key).count()
            table.append_in_shares(
                changed, key, self._embed_chunks, prepare=chunk_changed, sizes=sizes
            )

    def _chunks_of(self, documents: DataFrame, stored_chunks: DataFrame) -> DataFrame:
        """Chunk documents, reusing stored embeddings of unchanged text as ``known_vector``."""
        vectors = (
            stored_chunks.where(col("vector").isNotNull())
            .select("doc_id", "text", col("vector").alias("known_vector"))
            .dropDuplicates(["doc_id", "text"])
        )
        return (
            chunk_documents(documents, self.splitter, keep_empty=True)
            .join(vectors, ["doc_id", "text"], "left")
            .withColumn("reused", col("known_vector").isNotNull())
        )

    def _embed_chunks(self, chunks: DataFrame) -> DataFrame:
        """Embed the chunks that have no ``known_vector``."""
        is_new = col("text").isNotNull() & ~col("reused")
        new_text = when(is_new, col("text"))
        embedded = embed_text(
            chunks, new_text, self.embedder, self.batch_size, self.pacing
        )
        return embedded.withColumns(
            {
                "vector": coalesce("known_vector", "vector"),
                "embedding_call": when(is_new, col("embedding_call")),
            }
        )

    def verify(self, k: int = 3) -> None:
        """Raise unless all chunks are embedded and a sample search matches within the top ``k``."""
        chunks = self.store.chunks()
        require_embedded(chunks)
        sample = (
            chunks.where(~all_zero("vector")).select("collection_name", "text").first()
        )
        if sample is None:
            return
        test_query = self.store.spark.range(1, numPartitions=1).select(
            "id", lit(sample.collection_name).alias("collection_name")
        )
        points = chunks.where(col("collection_name") == sample.collection_name)
        search = NearestNeighborSearch(
            points.select("collection_name", *CHUNK_KEY, "vector"), CHUNK_KEY
        )
        hits = search.ranked(
            embed_text(test_query, lit(sample.text), self.embedder), ["id"], k
        )
        if not any(hit.score > 0.99 for hit in hits.select("score").collect()):
            raise RuntimeError(
                f"a test search in {sample.collection_name!r} missed a stored text"
            )

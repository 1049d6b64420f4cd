"""A vector store backed by Parquet tables under a single directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from lakelore.execution import (
    cache_or_materialize,
    prepare_lookup_table,
    run_concurrently,
)
from lakelore.models import Embedder
from lakelore.operators.calls import CALL_TYPE
from lakelore.operators.retrieval.points import POINT_KEY, apply_writes, validate_writes
from lakelore.sources.layers import LayeredTable, upsert_by_key
from lakelore.sources.tables import SCHEMAS

METRIC = "cosine"

POINT_SCHEMA = """
    collection_name string, point_id bigint, write_id bigint, vector array<float>, text string"""
CHUNK_SCHEMA = f"""
    collection_name string, doc_id bigint, revision_id bigint, metadata map<string,string>,
    chunk_no int, start_index int, text string, vector array<float>, reused boolean,
    embedding_call {CALL_TYPE}"""


class VectorStore:
    """A registry of collections, along with their points and document chunks.

    ``points`` holds externally computed vectors, upserted individually by ID. ``documents`` holds
    the chunks embedded by this pipeline and is updated a whole document at a time; a document with
    no chunks has a placeholder row with a null ``chunk_no`` to track its version. ``rejected``
    quarantines invalid writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.collections = LayeredTable(
            spark,
            f"{path}/collections",
            SCHEMAS["vector_collections"],
            upsert_by_key("collection_name"),
        )
        self.points = LayeredTable(
            spark,
            f"{path}/points",
            POINT_SCHEMA,
            upsert_by_key(*POINT_KEY),
            ["collection_name"],
        )
        self.documents = LayeredTable(
            spark,
            f"{path}/documents",
            CHUNK_SCHEMA,
            upsert_by_key("doc_id"),
            ["collection_name"],
        )
        self.rejected = LayeredTable(
            spark,
            f"{path}/rejected",
            f"{SCHEMAS['point_upserts']}, reason string",
            upsert_by_key("write_id"),
        )

    def chunks(self) -> DataFrame:
        """Return the current chunks of all documents. The vector is null if embedding failed."""
        return self.documents.read().where(col("chunk_no").isNotNull())

    def point_counts(self) -> DataFrame:
        """Return the combined count of points and embedded chunks in each non-empty collection."""
        chunks = self.chunks().where(col("embedding_call.error").isNull())
        names = (
            self.points.read()
            .select("collection_name")
            .union(chunks.select("collection_name"))
        )
        return names.groupBy("collection_name").agg(count("*").alias("points"))

    def ensure_collections(self, collections: DataFrame) -> None:
        """Register missing collections, leaving existing ones unchanged."""
        if self.collections.exists():
            collections = collections.join(
                self.collections.read(), "collection_name", "anti"
            )
            if collections.isEmpty():
                return
        self.collections.append(collections)

    def _registered(self, df: DataFrame, embedder: Embedder) -> DataFrame:
        names = df.select("collection_name").distinct()
        configs_df = cache_or_materialize(
            names.join(self.collections.read(), "collection_name", "left")
        )
        model = col("embedding_model")
        dimension = col("dimension")
        mismatched_df = configs_df.where(
            (model != embedder.name) | (dimension != embedder.dimension)
        )
        if mismatch := mismatched_df.first():
            raise ValueError(
                f"collection {mismatch.collection_name!r} holds vectors of {mismatch.embedding_model!r} "
                f"({mismatch.dimension}), not of {embedder.name!r} ({embedder.dimension})"
            )
        return configs_df

    def require_model(self, df: DataFrame, embedder: Embedder) -> None:
        """Raise if any collection referenced in ``df`` uses a different model or dimension.

        Vectors from different models are not comparable, even if their dimensions match.
        """
        if self.collections.exists():
            self._registered(df, embedder)

    def open_for(self, df: DataFrame, embedder: Embedder) -> None:
        """Like :meth:`require_model`, but also register missing collections for this model."""
        unregistered_df = self._registered(df, embedder).where(isnull("dimension"))
        self.register_for(unregistered_df, embedder)

    def register_for(self, names: DataFrame, embedder: Embedder) -> None:
        """Register collections for this embedding model. ``names`` must be distinct."""
        if not names.isEmpty():
            settings = lit(embedder.name), lit(embedder.dimension), lit(METRIC)
            columns = dict(zip(("embedding_model", "dimension", "metric"), settings))
            self.collections.append(names.withColumns(columns))

    def upsert_points(self, writes: DataFrame) -> None:
        """Upsert points by ID and quarantine invalid writes.

        The highest ``write_id`` wins, even across batches, so replayed and out-of-order batches are
        safe. Only writes newer than the stored ones are appended.
        """
        registry_df = self.collections.read()
        invalid_df = validate_writes(writes, registry_df).where(isnotnull("reason"))
        rejected_df = invalid_df.dropDuplicates(["write_id"])
        rejected_df = rejected_df.join(self.rejected.read(), "write_id", "anti")
        latest_df = apply_writes(writes, registry_df)
        if self.points.exists():
            key = list(POINT_KEY)
            stored_df = self.points.read().select(
                *key, col("write_id").alias("held_id")
            )
            stored_df = stored_df.join(
                prepare_lookup_table(writes.select(key).distinct()), key, "semi"
            )
            is_newer = isnull("held_id") | (col("write_id") > col("held_id"))
            latest_df = latest_df.join(stored_df, key, "left").where(is_newer)
        run_concurrently(
            self.spark,
            lambda: self.points.append_changes(latest_df),
            lambda: self.rejected.append_changes(rejected_df),
        )

"""Jobs that upsert, audit, search and migrate collections of externally embedded points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from lakelore.execution import materialize
from lakelore.models import STAND_IN_EMBEDDER, Embedder
from lakelore.operators.calls import embed_text
from lakelore.operators.retrieval import cell_index, coverage, points, search
from lakelore.plans.steps import compute_current_points, load_store, resolve_output_dir
from lakelore.sources.tables import read_table
from lakelore.sources.vector_store import VectorStore


def vector_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert points into ``store``, quarantine invalid writes and return the stored points."""
    return load_store(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    ).points.read()


def collection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each collection's current and overwritten writes, and its rejected writes by reason."""
    writes = read_table(spark, data_dir, "point_upserts")
    return points.collection_status(
        writes, read_table(spark, data_dir, "vector_collections")
    )


def collection_reembed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    old_store: str | None = None,
    commits: int | None = None,
) -> DataFrame:
    """Re-embed each point's text with a new model into a separate ``reembedded`` store.

    Points are read from ``old_store`` (never modified) if given, or computed from the upserts.
    Points without text can't be migrated. A rerun embeds only points that have no new vector yet,
    and a higher ``commits`` value reduces the work lost if the job is interrupted.
    """
    if old_store:
        source = VectorStore(spark, old_store)
        source_points = source.points.read().drop("vector")
        collections = source.collections.read()
    else:
        source_points = materialize(
            compute_current_points(spark, data_dir).drop("vector")
        )
        collections = read_table(spark, data_dir, "vector_collections")

    target = VectorStore(spark, f"{resolve_output_dir(spark, output_dir)}/reembedded")
    target.open_for(collections, embedder)
    target.points.append_missing(
        source_points.where(isnotnull("text")),
        [*points.POINT_KEY, "write_id"],
        lambda pending: embed_text(pending, "text", embedder).where(
            isnotnull("vector")
        ),
        commits,
    )

    error = when(isnull("text"), "no_text").when(isnull("vector"), "embedding_failed")
    return (
        source_points.join(collections, "collection_name")
        .join(
            target.points.read().drop("text"), [*points.POINT_KEY, "write_id"], "left"
        )
        .select(
            *points.POINT_KEY,
            col("dimension").alias("old_dimension"),
            "vector",
            error.alias("error"),
        )
    )


def similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest neighbours for each search request by cosine similarity."""
    requests = read_table(spark, data_dir, "search_requests")
    writes = read_table(spark, data_dir, "point_upserts")
    current_points = points.apply_writes(
        writes, read_table(spark, data_dir, "vector_collections")
    )
    return search.similarity_search(requests, current_points, at_most=writes)


def build_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the text of each search request's hits into a prompt context."""
    requests = read_table(spark, data_dir, "search_requests")
    writes = read_table(spark, data_dir, "point_upserts")
    current_points = points.apply_writes(
        writes, read_table(spark, data_dir, "vector_collections")
    )
    return search.build_context(requests, current_points, at_most=writes)


def approx_similarity_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: cell_index.IndexSettings = cell_index.DEFAULT_SETTINGS,
    reuse_index: bool = False,
) -> DataFrame:
    """Run approximate nearest neighbour search for each request against a persisted ``index``.

    The index avoids scanning most of a large collection. With ``reuse_index``, the index from a
    previous run is searched without being rebuilt.
    """
    index_path = f"{resolve_output_dir(spark, output_dir)}/index"
    if reuse_index:
        index = cell_index.CellIndex(spark, index_path)
    else:
        index = cell_index.CellIndex.build(
            compute_current_points(spark, data_dir), index_path, settings
        )
    queries = search.requests_to_queries(read_table(spark, data_dir, "search_requests"))
    hits = index.search(queries, ["search_id"], col("top_k"))
    return hits.select("search_id", "rank", "collection_name", "point_id", "score")


def search_recall_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: cell_index.IndexSettings = cell_index.DEFAULT_SETTINGS,
    reuse_index: bool = False,
) -> DataFrame:
    """Report the recall of approximate search against exact search for each queried collection."""
    approx_hits = approx_similarity_search(
        spark, data_dir, output_dir, settings=settings, reuse_index=reuse_index
    )
    return coverage.recall_report(approx_hits, similarity_search(spark, data_dir))


def approx_related_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: cell_index.IndexSettings = cell_index.DEFAULT_SETTINGS,
) -> DataFrame:
    """Find four approximate nearest neighbours for each point within its collection."""
    index_path = f"{resolve_output_dir(spark, output_dir)}/neighbour_index"
    return cell_index.find_related_points(
        compute_current_points(spark, data_dir), index_path, settings=settings
    )

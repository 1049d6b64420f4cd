"""Approximate search with an inverted file (IVF) index (Jégou, Douze and Schmid, TPAMI 2011).

A collection of n points is clustered into about √n cells around k-means centroids, and a query is
compared only with the points in its nearest cells. The number of cells to probe is calibrated per
collection at build time. Every step is a distributed search or aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    percentile,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from lakelore.execution import materialize
from lakelore.functions.vectors import all_zero
from lakelore.operators.joins import LookupTable
from lakelore.operators.ordering import top_n_per_group
from lakelore.operators.retrieval.points import POINT_KEY, get_searchable_points
from lakelore.operators.retrieval.search import TOP_K, NearestNeighborSearch
from lakelore.sources.lake import read_parquet, write_parquet

_CELL_KEY = ["collection_name", "cell"]
_CELL_SCHEMA = (
    "collection_name string, point_id bigint, vector array<float>, cell bigint"
)
_CENTROID_SCHEMA = "collection_name string, cell bigint, vector array<float>"
_PROBE_SCHEMA = "collection_name string, probes int"


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings.

    Centroids are initialized from hash-sampled points and refined by ``passes`` k-means iterations.
    The probe count is calibrated so that ``trial_queries`` sampled points per collection reach the
    target ``recall`` on their ``trial_k`` true neighbors. Fewer passes therefore increase search
    time rather than reduce recall.
    """

    recall: float = 0.97
    passes: int = 2
    trial_queries: int = 200
    trial_k: int = 10
    seed: int = 42


DEFAULT_SETTINGS = IndexSettings()


def _join_collection_stats(
    df: DataFrame, stats: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    join_key = {"collection_name": col("collection_name")}
    return LookupTable.of(stats).join(df, join_key, "inner", salt=xxhash64(*salt_cols))


def _assign_cells(points: DataFrame, centroids: DataFrame) -> DataFrame:
    assigned = NearestNeighborSearch(centroids, ["cell"]).with_hits(
        points, POINT_KEY, 1, keep_vector=True
    )
    return assigned.select(*points.columns, col("hits")[0]["cell"].alias("cell"))


def _compute_centroids(cells: DataFrame) -> DataFrame:
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    coordinates = sort_array(collect_list(struct("axis", "mean")))["mean"]
    # Opposite vectors can average to zero, and no points would be assigned to a zero centroid.
    fallback_vector = array_repeat(lit(1).cast("float"), size("vector"))
    return (
        cells.withColumn("length", norm)
        .select(*_CELL_KEY, "length", posexplode("vector").alias("axis", "value"))
        .groupBy(*_CELL_KEY, "axis")
        .agg(avg(col("value") / col("length")).cast("float").alias("mean"))
        .groupBy(*_CELL_KEY)
        .agg(coordinates.alias("vector"))
        .withColumn(
            "vector", when(all_zero("vector"), fallback_vector).otherwise(col("vector"))
        )
    )


def _estimate_probe_counts(
    cells: DataFrame, centroids: DataFrame, settings: IndexSettings
) -> DataFrame:
    """Use trial queries to estimate the probe count each collection needs for the target recall."""
    trial_key = ["collection_name", "trial_id"]
    sample_order = [xxhash64("point_id", lit(settings.seed + 1)), "point_id"]
    trial_queries = top_n_per_group(
        cells, ["collection_name"], sample_order, settings.trial_queries
    )
    trial_queries = materialize(
        trial_queries.withColumnRenamed("point_id", "trial_id").select(
            *trial_key, "vector", "cells"
        )
    )
    exact_search = NearestNeighborSearch(cells.drop("cells"), ["point_id"])
    neighbors = exact_search.ranked(
        trial_queries, trial_key, settings.trial_k + 1
    ).drop("rank")
    probe_order = NearestNeighborSearch(centroids, ["cell"]).ranked(
        trial_queries, trial_key, col("cells")
    )
    required_probes = when(col("point_id") != col("trial_id"), col("rank"))
    probe_count = coalesce(
        ceil(percentile(required_probes, settings.recall)), lit(1)
    ).cast("int")
    neighbor_cell_ranks = neighbors.join(probe_order, [*trial_key, "cell"])
    return neighbor_cell_ranks.groupBy("collection_name").agg(
        probe_count.alias("probes")
    )


class CellIndex:
    """An IVF index stored under ``path``.

    ``cells`` holds the points and their cell assignments, ``centroids`` holds each cell's centroid,
    and ``probes`` holds the number of cells to probe for each collection.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.cells = read_parquet(spark, f"{path}/cells", _CELL_SCHEMA)
        self.centroids = read_parquet(spark, f"{path}/centroids", _CENTROID_SCHEMA)
        self.probes = read_parquet(spark, f"{path}/probes", _PROBE_SCHEMA)

    @classmethod
    def build(
        cls, points: DataFrame, path: str, settings: IndexSettings = DEFAULT_SETTINGS
    ) -> "CellIndex":
        """Build an index of all non-zero points under ``path``, overwriting any existing index.

        The tables are written sequentially, not atomically, so an interrupted build must be rerun.
        """
        points = materialize(get_searchable_points(points))
        cell_counts = points.groupBy("collection_name").agg(
            ceil(sqrt(count("*"))).alias("cells")
        )
        points = _join_collection_stats(points, cell_counts, POINT_KEY)
        point_hash = xxhash64("point_id", lit(settings.seed))
        buckets = points.groupBy(
            "collection_name", pmod(point_hash, "cells").alias("cell")
        )
        centroids = materialize(
            buckets.agg(min_by("vector", point_hash).alias("vector"))
        )
        for _ in range(settings.passes):
            centroids = materialize(
                _compute_centroids(_assign_cells(points, centroids))
            )

        cells = write_parquet(_assign_cells(points, centroids), f"{path}/cells")
        nonempty_centroids = write_parquet(
            centroids.join(cells, _CELL_KEY, "semi"), f"{path}/centroids"
        )
        write_parquet(
            _estimate_probe_counts(cells, nonempty_centroids, settings),
            f"{path}/probes",
        )
        return cls(points.sparkSession, path)

    def search(
        self, queries: DataFrame, query_key: Sequence[str], k: int | Column = TOP_K
    ) -> DataFrame:
        """Return the approximate top ``k`` hits for each query, with exact scores.

        No cell is empty, so probing at least ``k`` cells returns as many hits as exact search.
        """
        queries_with_probes = _join_collection_stats(queries, self.probes, query_key)
        probe_count = greatest("probes", lit(k))
        centroid_search = NearestNeighborSearch(self.centroids, ["cell"])
        centroid_hits = centroid_search.with_hits(
            queries_with_probes, query_key, probe_count, keep_vector=True
        )
        probe_lists = materialize(centroid_hits.select(*queries.columns, "hits.cell"))
        query_cells = probe_lists.withColumn("cell", explode("cell"))
        point_search = NearestNeighborSearch(self.cells, ["point_id"], within=_CELL_KEY)
        return point_search.ranked(query_cells, query_key, k, repeated_keys=True).drop(
            "cell"
        )


def find_related_points(
    points: DataFrame,
    path: str,
    k: int = TOP_K,
    settings: IndexSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbors of each non-zero point within its collection.

    Self-matches are excluded. Ties are broken by the smaller ID, so only the first ``k + 1``
    duplicates of a vector can be returned as neighbors. Only those are indexed at ``path``, but
    every point is used as a query.
    """
    points = materialize(get_searchable_points(points))
    # Sort by hash first to avoid most full-vector comparisons.
    hashed = points.withColumn("hash", xxhash64("vector"))
    candidates = top_n_per_group(
        hashed, ["hash", "collection_name", "vector"], ["point_id"], k + 1
    )
    index = CellIndex.build(candidates, path, settings)

    query_key = ["collection_name", "origin_id"]
    hits = index.search(
        points.withColumnRenamed("point_id", "origin_id"), query_key, k + 1
    )
    neighbors = hits.where(col("point_id") != col("origin_id"))
    return top_n_per_group(neighbors, query_key, [desc("score"), "point_id"], k).select(
        "collection_name",
        col("origin_id").alias("point_id"),
        "rank",
        col("point_id").alias("neighbour_id"),
        "score",
    )

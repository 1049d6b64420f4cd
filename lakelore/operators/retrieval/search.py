"""Exact nearest-neighbor search by cosine similarity, for many queries over many collections.

Each collection's queries and points are hashed into blocks of bounded size. A *tile* pairs a query
block with a point block. One task scores it by matrix multiplication and returns only the top hits
per query. This avoids a cross join, broadcasts no vectors, and spreads large collections across the
cluster. When a search is tiled, texts are left out of the shuffle and joined to the final hits.

For repeated searches, collections that fit in one tile are partitioned once and cached.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_size,
    array_sort,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_first,
    explode,
    first,
    greatest,
    isnull,
    length,
    lit,
    nvl2,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    try_sum,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from lakelore.execution import (
    cached,
    cache_or_materialize,
    materialize,
    estimate_row_bytes,
)
from lakelore.operators.joins import LookupTable, prefilter_by_key_hash
from lakelore.operators.retrieval.matching import PointBlock

TOP_K = 4

_TILE_KEY = ("_query_block", "_point_block")
# Maximum number of groups pushed down as a filter on the points scan, for data skipping.
_MAX_PUSHDOWN_GROUPS = 100
# Maximum hits kept in memory before the payload join, so small searches write no scratch files.
_MAX_BUFFERED_HITS = 10_000
# Target number of cached points per partition.
_POINTS_PER_PARTITION = 65_536


class _TileResults(NamedTuple):
    """Hits per query and tile, the maximum ``k``, and whether any group spans multiple tiles.

    ``points`` includes at least the points of the searched ``groups``. ``is_dense`` is true if the
    search returns at least as many hits as those groups have points.
    """

    rows: DataFrame
    most_hits: int
    is_tiled: bool
    points: DataFrame
    groups: DataFrame
    is_dense: bool


class _PartitionedPoints(NamedTuple):
    """Cached points, hash-partitioned by group, and any ``large`` groups excluded from the cache.

    ``expected``, if known, includes at least the groups of the next search.
    """

    points: DataFrame
    partitions: int
    large: LookupTable | None
    expected: DataFrame | None = None


@dataclass(frozen=True)
class Tiling:
    """Target number of queries and points per tile.

    Groups that would have fewer tiles than there are cores use smaller blocks, down to ``least``.
    """

    queries: int = 8192
    points: int = 16_384
    least: int = 2048

    def block_counts(
        self, num_queries: Column, num_points: Column, cores: int
    ) -> dict[str, Column]:
        """Return the number of query and point blocks for a group with at least one query."""

        def count_blocks(
            num_rows: Column, block_size: int, other_blocks: Column | int
        ) -> Column:
            min_blocks = F.least(lit(cores) / other_blocks, num_rows / self.least)
            return ceil(greatest(num_rows / block_size, min_blocks, lit(1)))

        # Split queries first, because hits from different query blocks need no merging.
        query_blocks = count_blocks(
            num_queries, self.queries, count_blocks(num_points, self.points, cores)
        )
        point_blocks = count_blocks(num_points, self.points, query_blocks)
        return {"_query_blocks": query_blocks, "_point_blocks": point_blocks}


DEFAULT_TILING = Tiling()


def _assign_tiles(
    df: DataFrame, key: Sequence[str], block_col: str, other_block_col: str
) -> DataFrame:
    """Hash each row into a block and replicate it for every block of the other side."""
    return df.select(
        "*",
        pmod(xxhash64(*key), col(f"{block_col}s")).alias(block_col),
        explode(sequence(lit(0), col(f"{other_block_col}s") - 1)).alias(
            other_block_col
        ),
    ).drop(f"{block_col}s", f"{other_block_col}s")


@dataclass(frozen=True)
class NearestNeighborSearch:
    """Finds each query's ``k`` most similar points among those with the same ``within`` values.

    Queries and points have a ``vector`` column. A hit has the point's other columns and a ``score``
    rounded to 6 decimal places. Ties are broken by ascending ``point_key``. Vectors that are null,
    zero, non-finite or of the wrong dimension never match, whether in queries or points.

    Both sides are counted before the search. If the points are expensive to compute, pass a cheaper
    DataFrame to count as ``at_most``. It must have at least as many rows in every group.
    """

    points: DataFrame
    point_key: Sequence[str]
    within: Sequence[str] = ("collection_name",)
    tiling: Tiling = DEFAULT_TILING
    at_most: DataFrame | None = None
    placed: _PartitionedPoints | None = None

    @contextmanager
    def in_place(
        self, queries: DataFrame, step_col: str, k: int = TOP_K
    ) -> Iterator[Self]:
        """Partition and cache the points for one :meth:`with_hits` call per ``step_col`` value.

        ``queries`` has the group and step of every query that may run in this context. Groups that
        fit in one tile at every step are cached on executor disks, so only their queries shuffle.
        Caching is skipped if it would shuffle more bytes than the per-step vectors and hits do.
        """
        group_cols = list(self.within)
        sizes = self._group_sizes(queries, step_col)
        num_points = col("held")
        vector_bytes = col("vector_bytes")
        payload_bytes = col("payload_bytes")
        fits_tile = (col("most_asked") <= self.tiling.queries) & (
            num_points <= self.tiling.points
        )
        cached_cost = vector_bytes + num_points * payload_bytes
        uncached_cost = (
            col("steps") * vector_bytes
            + col("asked") * F.least(num_points, lit(k)) * payload_bytes
        )
        num_cacheable_points, should_cache, num_large_groups = sizes.agg(
            F.sum(when(fits_tile, num_points)),
            F.sum(when(fits_tile, uncached_cost - cached_cost)) > 0,
            count_if(~fits_tile),
        ).first()
        if not should_cache:
            yield self
            return

        small_groups, large_groups = (
            LookupTable(sizes.where(condition), sizes.isLocal())
            for condition in (fits_tile, ~fits_tile)
        )
        cores = queries.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(num_cacheable_points / _POINTS_PER_PARTITION), cores
        )
        cached_points = small_groups.join(self.points, self._group(), "semi")
        cached_points = cached_points.repartition(
            num_partitions, *group_cols
        ).sortWithinPartitions(*group_cols)
        uncached_points = self.points
        if 0 < num_large_groups <= _MAX_PUSHDOWN_GROUPS:
            # Every step counts the large groups' points, so filter to avoid scanning the others.
            names = [
                name for (name,) in large_groups.table.select(group_cols[0]).collect()
            ]
            uncached_points = uncached_points.where(col(group_cols[0]).isin(names))
        with cached(cached_points, StorageLevel.DISK_ONLY):
            # Spark only knows a cache's partitioning once it is materialized.
            cached_points.count()
            partitioned = _PartitionedPoints(
                cached_points,
                num_partitions,
                large_groups if num_large_groups else None,
            )
            yield replace(self, points=uncached_points, placed=partitioned)

    def expecting(self, groups: DataFrame) -> Self:
        """Set the groups to search in one :meth:`in_place` step from a cheap DataFrame.

        This avoids recomputing the queries. ``groups`` must include every group they search.
        """
        return (
            replace(self, placed=self.placed._replace(expected=groups))
            if self.placed
            else self
        )

    def ranked(
        self,
        queries: DataFrame,
        query_key: Sequence[str],
        k: int | Column = TOP_K,
        repeated_keys: bool = False,
    ) -> DataFrame:
        """Return one row per query and hit, with a 1-based ``rank``.

        With ``repeated_keys``, a query may appear in several groups, whose hits are ranked together.
        """
        results = self._search(queries, query_key, k, keep_vector=False)
        hits = results.rows.select(
            "_query.*", "_k", posexplode("hits").alias("_place", "_hit")
        )
        needs_merge = results.is_tiled or repeated_keys
        rank = self._standing(query_key) if needs_merge else col("_place") + 1
        # Filtering on a literal lets Spark limit each query's rows before the shuffle.
        top_hits = hits.withColumn("rank", rank).where(col("rank") <= results.most_hits)
        top_hits = top_hits.where(col("rank") <= col("_k"))
        top_hits = (
            self._with_payload(top_hits, query_key, self.points)
            if results.is_tiled
            else top_hits
        )
        return top_hits.select(*hits.columns, "_hit.*", "rank").drop(
            "_k", "_place", "_hit"
        )

    def with_hits(
        self,
        queries: DataFrame,
        query_key: Sequence[str],
        k: int | Column = TOP_K,
        keep_vector: bool = False,
    ) -> DataFrame:
        """Return every query with a ``hits`` array, best first, in place of its vector."""
        if self.placed:
            return self._with_placed_hits(queries, query_key, k, keep_vector)
        results = self._search(queries, query_key, k, keep_vector, carry_once=True)
        if not results.is_tiled:
            return results.rows.select("_query.*", "hits")

        # A sentinel row with a null hit ranks first and preserves the query columns in the merge.
        with_sentinel = when(col("_point_block") == 0, array_prepend("hits", None))
        key_cols = [
            f"_query.{name}" for name in dict.fromkeys([*query_key, *self.within])
        ]
        is_sentinel = isnull("_hit")
        top_hits = (
            results.rows.withColumn("_hit", explode(coalesce(with_sentinel, "hits")))
            .select(
                *key_cols,
                when(is_sentinel, col("_query")).alias("_query"),
                "_k",
                "_hit",
            )
            .withColumn("rank", self._standing(query_key))
            .where(col("rank") <= results.most_hits + 1)
            .where(is_sentinel | (col("rank") - 1 <= col("_k")))
        )
        points = results.points
        has_payload = self._payload() != list(self.point_key)
        if has_payload and results.is_dense:
            # Hits outnumber the groups' texts, so filter by group rather than materialize the hits.
            group_hash = xxhash64(*self.within)
            points = prefilter_by_key_hash(
                points, group_hash, results.groups, group_hash
            )
        elif has_payload:
            # Materialize the hits first to avoid shuffling the texts of unmatched points.
            top_hits = cache_or_materialize(top_hits, _MAX_BUFFERED_HITS)
            point_hash = xxhash64(*self.within, *self.point_key)
            hit_hash = xxhash64(*self._hit_key())
            points = prefilter_by_key_hash(
                points, point_hash, top_hits.where(~is_sentinel), hit_hash
            )
        hits = collect_list(when(col("rank") > 1, struct("rank", "_hit")))
        return (
            self._with_payload(top_hits, query_key, points)
            .groupBy(*query_key)
            .agg(
                first("_query", ignorenulls=True).alias("_query"),
                array_sort(
                    hits, lambda left, right: left["rank"] - right["rank"]
                ).alias("hits"),
            )
            .select("_query.*", col("hits._hit").alias("hits"))
        )

    def _with_placed_hits(
        self,
        queries: DataFrame,
        query_key: Sequence[str],
        k: int | Column,
        keep_vector: bool,
    ) -> DataFrame:
        """Co-partition queries with the cached points. Large groups fall back to tiled search."""
        points, num_partitions, large_groups, expected_groups = self.placed
        group_cols = list(self.within)
        query_cols = [
            name for name in queries.columns if keep_vector or name != "vector"
        ]

        def search_cached(query_df: DataFrame, groups: DataFrame) -> DataFrame:
            query_df = query_df.dropna(subset=group_cols).withColumn("_k", lit(k))
            query_df = query_df.repartition(num_partitions, *group_cols)
            groups = (
                groups.select(*group_cols)
                .dropna()
                .repartition(num_partitions, *group_cols)
            )
            candidates = points.join(groups, group_cols, "semi")
            return self._search_tiles(
                query_df, candidates, group_cols, query_cols, self._payload()
            )

        if large_groups is None:
            return search_cached(
                queries, queries if expected_groups is None else expected_groups
            )
        # Both branches need the vectors, which may take model calls to compute.
        queries = materialize(queries)
        small_group_queries, large_group_queries = (
            large_groups.join(queries, self._group(), how) for how in ("anti", "semi")
        )
        tiled_results = replace(self, placed=None).with_hits(
            large_group_queries, query_key, k, keep_vector
        )
        return search_cached(small_group_queries, small_group_queries).unionByName(
            tiled_results
        )

    def _group_sizes(self, queries: DataFrame, step_col: str) -> DataFrame:
        """Return query, step and point counts, vector bytes and mean payload per searched group."""
        group_cols = list(self.within)
        step_counts = (
            queries.dropna(subset=group_cols).groupBy(*group_cols, step_col).count()
        )
        query_stats = step_counts.groupBy(*group_cols).agg(
            F.sum("count").alias("asked"),
            F.max("count").alias("most_asked"),
            count("*").alias("steps"),
        )
        point_stats = self.points.groupBy(*group_cols).agg(
            count("*").alias("held"),
            F.sum(4 * array_size("vector")).alias("vector_bytes"),
            avg(estimate_row_bytes(self.points.select(self._payload()))).alias(
                "payload_bytes"
            ),
        )
        return cache_or_materialize(
            query_stats.join(point_stats, group_cols, "left").fillna(0)
        )

    def _group(self) -> dict[str, Column]:
        return {name: col(name) for name in self.within}

    def _standing(self, query_key: Sequence[str]) -> Column:
        order = [
            desc_nulls_first("_hit.score"),
            *[f"_hit.{name}" for name in self.point_key],
        ]
        return row_number().over(Window.partitionBy(*query_key).orderBy(*order))

    def _payload(self) -> list[str]:
        return [
            name for name in self.points.columns if name not in ("vector", *self.within)
        ]

    def _hit_key(self) -> list[Column]:
        return [*map(col, self.within), *[col("_hit")[name] for name in self.point_key]]

    def _with_payload(
        self, hits: DataFrame, query_key: Sequence[str], points: DataFrame
    ) -> DataFrame:
        """Join the point payload onto each ``_hit``, which has only its key and score."""
        if self._payload() == list(self.point_key):
            return hits
        hit_keys = self._hit_key()
        point_keys = [col("_point")[name] for name in (*self.within, *self.point_key)]
        # Salt the rows without a hit to avoid skew on the null join key.
        salt = nvl2("_hit", xxhash64(*hit_keys), xxhash64(*query_key))
        join_conditions = [
            salt == xxhash64(*point_keys),
            *[a == b for a, b in zip(hit_keys, point_keys)],
        ]
        points = points.select(struct(*self.within, *self._payload()).alias("_point"))
        hit = struct(*[f"_point.{name}" for name in self._payload()], "_hit.score")
        return (
            hits.join(points, join_conditions, "left")
            .withColumn("_hit", hit)
            .drop("_point")
        )

    def _block_counts(self, queries: DataFrame) -> DataFrame:
        """Return the query and point block counts and the maximum ``k`` per searched group.

        ``_surplus`` is the group's maximum number of hits minus its number of points.
        """
        points = self.points if self.at_most is None else self.at_most
        cores = queries.sparkSession.sparkContext.defaultParallelism
        num_queries = col("asked")
        num_points = col("rows") - col("asked")
        return cache_or_materialize(
            queries.select(*self.within, lit(1).alias("asked"), "_k")
            .union(points.select(*self.within, lit(0), lit(0)))
            .dropna(subset=list(self.within))
            .groupBy(*self.within)
            .agg(
                F.sum(num_queries).alias("asked"),
                count("*").alias("rows"),
                F.max("_k").alias("_k"),
                try_sum("_k").alias("wanted"),
            )
            .where(num_queries > 0)
            .withColumns(self.tiling.block_counts(num_queries, num_points, cores))
            .withColumn(
                "_surplus", F.least("wanted", num_queries * num_points) - num_points
            )
            .drop("asked", "rows", "wanted")
        )

    def _search(
        self,
        queries: DataFrame,
        query_key: Sequence[str],
        k: int | Column,
        keep_vector: bool,
        carry_once: bool = False,
    ) -> _TileResults:
        """Search all tiles. ``carry_once`` limits passthrough columns to a query's first tile."""
        tile_key = [*self.within, *_TILE_KEY]
        point_key = self.point_key
        query_cols = [
            name for name in queries.columns if keep_vector or name != "vector"
        ]
        queries = queries.withColumn("_k", lit(k))
        counts = self._block_counts(queries)
        has_multiple_tiles = bool_or(col("_query_blocks") * col("_point_blocks") > 1)
        num_groups, max_k, is_tiled, is_dense = counts.agg(
            count("*"), F.max("_k"), has_multiple_tiles, F.sum("_surplus") >= 0
        ).first()

        payload_cols = list(point_key) if is_tiled else self._payload()
        points = self.points
        if num_groups <= _MAX_PUSHDOWN_GROUPS:
            names = [name for (name,) in counts.select(self.within[0]).collect()]
            points = points.where(col(self.within[0]).isin(names))
        block_lookup = LookupTable(
            counts.drop("_k", "_surplus"), is_small=counts.isLocal()
        )

        def split_into_tiles(
            df: DataFrame, key: Sequence[str], *block_cols: str
        ) -> DataFrame:
            with_counts = block_lookup.join(df, self._group(), "inner", xxhash64(*key))
            return _assign_tiles(with_counts, key, *block_cols)

        tiled_queries = split_into_tiles(queries, query_key, *_TILE_KEY)
        if carry_once and is_tiled:
            passthrough_cols = [
                name
                for name in query_cols
                if name not in (*query_key, *self.within, "vector")
            ]
            is_first_tile = col("_point_block") == 0
            tiled_queries = tiled_queries.withColumns(
                {name: when(is_first_tile, col(name)) for name in passthrough_cols}
            )
        candidates = points.select(*self.within, "vector", *payload_cols)
        tiled_points = split_into_tiles(candidates, point_key, *reversed(_TILE_KEY))

        tile_hits = self._search_tiles(
            tiled_queries,
            tiled_points,
            tile_key,
            [*query_cols, "_k", "_point_block"],
            payload_cols,
        )
        rows = tile_hits.select(
            struct(*query_cols).alias("_query"), "_k", "_point_block", "hits"
        )
        return _TileResults(
            rows, max(max_k or 0, 0), bool(is_tiled), points, counts, bool(is_dense)
        )

    def _search_tiles(
        self,
        queries: DataFrame,
        points: DataFrame,
        tile_key: Sequence[str],
        passthrough_cols: Sequence[str],
        payload_cols: Sequence[str],
    ) -> DataFrame:
        """Return each query's ``passthrough_cols`` and its ``hits`` within its tile."""
        point_key = self.point_key
        hit_schema = StructType([points.schema[name] for name in payload_cols]).add(
            "score", "double"
        )
        schema = StructType([queries.schema[name] for name in passthrough_cols]).add(
            "hits", ArrayType(hit_schema)
        )

        def search_tile(tile_queries: pa.Table, tile_points: pa.Table) -> pa.Table:
            block = PointBlock(tile_points, point_key, payload_cols)
            hits = block.search(tile_queries["vector"], tile_queries["_k"].to_numpy())
            return tile_queries.select(passthrough_cols).append_column("hits", hits)

        tiles = queries.groupBy(*tile_key).cogroup(points.groupBy(*tile_key))
        return tiles.applyInArrow(search_tile, schema.toNullable())


def requests_to_queries(requests: DataFrame) -> DataFrame:
    """Convert search requests to queries with a ``vector``, defaulting ``top_k`` where null."""
    return requests.select(
        "search_id",
        "collection_name",
        col("query_vector").alias("vector"),
        coalesce("top_k", lit(TOP_K)).alias("top_k"),
    )


def similarity_search(
    requests: DataFrame, points: DataFrame, at_most: DataFrame | None = None
) -> DataFrame:
    """Return the ``top_k`` nearest points in each request's collection, with no score threshold."""
    candidates = points.select("collection_name", "point_id", "vector")
    search = NearestNeighborSearch(candidates, ["point_id"], at_most=at_most)
    hits = search.ranked(requests_to_queries(requests), ["search_id"], col("top_k"))
    return hits.select("search_id", "rank", "point_id", "score")


def build_context(
    requests: DataFrame,
    points: DataFrame,
    at_most: DataFrame | None = None,
    separator: str = "\n",
) -> DataFrame:
    """Concatenate each request's hit texts by rank. Hits without text only add to ``hit_count``."""
    candidates = points.select("collection_name", "point_id", "vector", "text")
    search = NearestNeighborSearch(candidates, ["point_id"], at_most=at_most)
    return (
        search.with_hits(requests_to_queries(requests), ["search_id"], col("top_k"))
        .select(
            "search_id",
            size("hits").alias("hit_count"),
            array_join("hits.text", separator).alias("context"),
        )
        .withColumn("context_length", length("context"))
    )

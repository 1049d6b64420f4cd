"""Distributed k-means that fits many groups of any size at once.

MLlib fits one model per Spark job, which doesn't scale to thousands of collections. Here each group
is hash-partitioned into blocks of bounded size and initialized from its first block in a single
task. Lloyd iterations then run over all of the group's rows until convergence, with each block
returning only per-cluster partial sums. Single-block groups usually converge during initialization.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from lakelore.execution import cache_or_materialize, materialize
from lakelore.operators.arrays import (
    squared_norms,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from lakelore.operators.joins import LookupTable

_CLUSTER_SCHEMA = "group string, blocks int, cluster int, anchor array<double>"
_CENTRES_SCHEMA = f"{_CLUSTER_SCHEMA}, centre array<double>, settled boolean"
_SUMS_SCHEMA = f"{_CLUSTER_SCHEMA}, total array<double>, members bigint, moved bigint"
_MEMBERS_SCHEMA = "group string, id bigint, cluster int, distance double"
_ROWS_PER_BATCH = 2048


class KMeansFit(NamedTuple):
    """The result of a k-means run.

    Rows are assigned to the nearest anchor (the previous iteration's centre), and each centre is
    the mean of its assigned rows.
    """

    anchors: np.ndarray
    centres: np.ndarray
    explained: float


def _assign_clusters(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each vector."""
    half_sq_norms = squared_norms(centres) / 2
    batches = (
        vectors[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(vectors), _ROWS_PER_BATCH)
    )
    return np.concatenate(
        [(batch @ centres.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _sum_by_cluster(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the labels, vector sums and sizes of the non-empty clusters."""
    counts = np.bincount(labels)
    dim = vectors.shape[1]
    nonempty = counts.nonzero()[0]
    bins = labels[:, None] * dim + np.arange(dim)
    return (
        nonempty,
        np.bincount(bins.ravel(), vectors.ravel()).reshape(-1, dim)[nonempty],
        counts[nonempty],
    )


def _init_kmeans_plus_plus(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Pick up to ``k`` distinct centres with k-means++ (Arthur and Vassilvitskii, SODA 2007)."""
    centres = [vectors[rng.integers(len(vectors))]]
    sq_distances = squared_norms(vectors - centres[0])
    while len(centres) < k and sq_distances.any():
        cum_weights = sq_distances.cumsum()
        centres.append(
            vectors[
                cum_weights.searchsorted(rng.random() * cum_weights[-1], side="right")
            ]
        )
        sq_distances = np.minimum(sq_distances, squared_norms(vectors - centres[-1]))
    return np.array(centres)


def run_lloyd(
    vectors: np.ndarray, centres: np.ndarray, max_iter: int = 100
) -> KMeansFit:
    """Run Lloyd's algorithm on one block, dropping clusters that become empty."""
    for _ in range(max_iter):
        nonempty, sums, counts = _sum_by_cluster(
            vectors, _assign_clusters(vectors, centres)
        )
        anchors = centres[nonempty]
        centres = sums / counts[:, None]
        if (anchors == centres).all():
            break
    return KMeansFit(anchors, centres, counts @ squared_norms(centres))


def _build_cluster_table(
    block: pa.Table, clusters: np.ndarray, **columns: object
) -> pa.Table:
    group_columns = {
        name: pa.repeat(block[name][0], len(clusters)) for name in ("group", "blocks")
    }
    return pa.table({**group_columns, "cluster": clusters.astype(np.int32), **columns})


def _join_groups(df: DataFrame, groups: LookupTable) -> DataFrame:
    return groups.join(df, {"group": col("group")}, "inner", salt=col("id"))


def _by_block(
    blocked: DataFrame, centres: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each block, cogrouped with a copy of its group's centres."""
    block_id = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    replicated = centres.select("group", block_id, "cluster", "anchor", "centre")
    cogrouped = blocked.groupBy("group", "block").cogroup(
        replicated.groupBy("group", "block")
    )
    return cogrouped.applyInArrow(
        lambda block, clusters: func(block, clusters.sort_by("cluster")), schema
    )


@dataclass(frozen=True)
class GroupedKMeans:
    """K-means with ``k`` clusters per ``group``, for rows with an ``id`` and a ``vector``.

    A group with fewer than ``k`` distinct vectors gets fewer clusters. A group converges once the
    fraction of its rows that change cluster is at most ``tolerance``; fitting fails if that takes
    more than ``max_passes`` iterations. The result doesn't depend on how the input is partitioned.
    """

    k: int
    seed: int = 42
    unit_length: bool = False
    restarts: int = 2
    block_rows: int = 8192
    tolerance: float = 0.01
    max_passes: int = 100

    def fit(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the centres, and each row's ``cluster`` and squared ``distance`` to its centre."""
        blocked = self._in_blocks(df)
        centres = self._seed(blocked)
        for iteration in count():
            active_centres = centres.where(~col("settled"))
            active_groups = cache_or_materialize(
                active_centres.where(col("cluster") == 0).select("group")
            )
            if active_groups.isEmpty():
                break
            if iteration == self.max_passes:
                raise RuntimeError(
                    f"{active_groups.count()} groups haven't settled in {iteration} passes"
                )
            active_lookup = LookupTable(active_groups, active_groups.isLocal())
            updated = self._move(_join_groups(blocked, active_lookup), active_centres)
            # Initial centres equal their anchors, so the first iteration can't detect reassignments.
            updated = updated.withColumn("settled", col("settled") & lit(iteration > 0))
            centres = materialize(centres.where("settled").unionByName(updated))
        assignments = _by_block(blocked, centres, self._assign_block, _MEMBERS_SCHEMA)
        return centres.select("group", "cluster", "centre"), assignments

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        num_blocks = ceil(F.count("*") / self.block_rows).cast("int").alias("blocks")
        with_block_counts = _join_groups(
            df, LookupTable.of(df.groupBy("group").agg(num_blocks))
        )
        return with_block_counts.withColumn(
            "block", pmod(xxhash64("id"), "blocks").cast("int")
        )

    def _seed(self, blocked: DataFrame) -> DataFrame:
        def fit_first_blocks(df: DataFrame) -> DataFrame:
            first_blocks = df.where(col("block") == 0).groupBy("group")
            return first_blocks.applyInArrow(
                lambda block: self._seed_block(block), _CENTRES_SCHEMA
            )

        centres = materialize(fit_first_blocks(blocked))

        # A first block dominated by duplicates can miss rare vectors and yield fewer than k
        # centres. Reinitialize those groups from their distinct vectors.
        cluster_counts = centres.where(~col("settled")).groupBy("group").count()
        groups_to_reinit = cluster_counts.where(col("count") < self.k).select("group")
        if groups_to_reinit.isEmpty():
            return centres
        deduplicated = (
            blocked.join(groups_to_reinit, "group")
            .groupBy("group", "vector")
            .agg(F.min("id").alias("id"), F.max("blocks").alias("all_blocks"))
        )
        reblocked = self._in_blocks(deduplicated).withColumn(
            "blocks", col("all_blocks")
        )
        unchanged_centres = centres.join(groups_to_reinit, "group", "anti")
        return materialize(unchanged_centres.unionByName(fit_first_blocks(reblocked)))

    def _move(self, blocked: DataFrame, centres: DataFrame) -> DataFrame:
        """Run one Lloyd iteration: centres become anchors, and cluster means become centres."""
        cluster_keys = ["group", "blocks", "cluster"]
        window = Window.partitionBy("group")
        coordinates = posexplode(arrays_zip("anchor", "total")).alias("axis", "on_axis")
        mean = (F.sum("on_axis.total") / F.sum("members")).alias("centre")
        has_converged = F.sum("moved").over(window) <= self.tolerance * F.sum(
            "members"
        ).over(window)
        return (
            _by_block(blocked, centres, self._sum_block, _SUMS_SCHEMA)
            .select(*cluster_keys, "members", "moved", coordinates)
            .groupBy(*cluster_keys, "axis", "on_axis.anchor")
            .agg(mean, F.sum("members").alias("members"), F.sum("moved").alias("moved"))
            .groupBy(*cluster_keys, "members", "moved")
            .agg(
                sort_array(collect_list(struct("axis", "anchor", "centre"))).alias(
                    "axes"
                )
            )
            .select(
                "group",
                "blocks",
                (row_number().over(window.orderBy("cluster")) - 1).alias("cluster"),
                "axes.anchor",
                "axes.centre",
                has_converged.alias("settled"),
            )
        )

    def _matrix(self, block: pa.Table) -> np.ndarray:
        vectors = to_matrix(block["vector"])
        return normalize_rows(vectors) if self.unit_length else vectors

    def _seed_block(self, block: pa.Table) -> pa.Table:
        vectors = self._matrix(block.sort_by("id"))
        rng = np.random.default_rng(self.seed)
        num_runs = self.restarts if len(vectors) > self.k else 1
        fits = [
            run_lloyd(vectors, _init_kmeans_plus_plus(vectors, self.k, rng))
            for _ in range(num_runs)
        ]
        anchors, centres, _ = max(fits, key=lambda fit: fit.explained)
        reassignment_rate = np.mean(
            _assign_clusters(vectors, centres) != _assign_clusters(vectors, anchors)
        )
        is_single_block = block["blocks"][0].as_py() == 1
        return _build_cluster_table(
            block,
            np.arange(len(centres)),
            anchor=to_vectors(anchors),
            centre=to_vectors(centres),
            settled=np.full(
                len(centres), is_single_block and reassignment_rate <= self.tolerance
            ),
        )

    def _sum_block(self, block: pa.Table, clusters: pa.Table) -> pa.Table:
        vectors = self._matrix(block.sort_by("id"))
        centres = to_matrix(clusters["centre"])
        labels = _assign_clusters(vectors, centres)
        reassigned_labels = labels[
            labels != _assign_clusters(vectors, to_matrix(clusters["anchor"]))
        ]
        nonempty, sums, counts = _sum_by_cluster(vectors, labels)
        return _build_cluster_table(
            block,
            nonempty,
            anchor=to_vectors(centres[nonempty]),
            total=to_vectors(sums),
            members=counts,
            moved=np.bincount(reassigned_labels, minlength=len(centres))[nonempty],
        )

    def _assign_block(self, block: pa.Table, clusters: pa.Table) -> pa.Table:
        vectors = self._matrix(block)
        labels = _assign_clusters(vectors, to_matrix(clusters["anchor"]))
        sq_distances = squared_norms(vectors - to_matrix(clusters["centre"])[labels])
        return (
            block.select(["group", "id"])
            .append_column("cluster", pa.array(labels, pa.int32()))
            .append_column("distance", pa.array(sq_distances))
        )

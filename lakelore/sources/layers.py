"""A merge-on-read Parquet table for results that are updated incrementally.

Each update writes only its own rows to a new numbered directory, called a layer. Readers see only
committed layers, so an interrupted write leaves the table unchanged. Assumes a single writer.
"""

import math
import re
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    isnull,
    lit,
    pmod,
    substring_index,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from lakelore.execution import broadcast_if_small, cache_or_materialize, staged
from lakelore.operators.ordering import null_safe_join
from lakelore.sources import folders

MAX_LIVE_FOLDERS = 16
# Approximate number of items each core processes between commits of an expensive transform.
COMMIT_ITEMS_PER_CORE = 2000

MergeFunction = Callable[[DataFrame], DataFrame]
# The inclusive (first, last) range of layers stored in a directory.
LayerRange = tuple[int, int]


def upsert_by_key(*key: str) -> MergeFunction:
    """Return a merge function that keeps only the rows from the latest layer for each key.

    The base layer, usually by far the largest, is only filtered against the keys of later layers.
    If those are too large to broadcast, the lookup is limited to keys present in multiple layers,
    so a table loaded in insert-only batches is read without shuffling its non-key columns.
    """

    def merge(rows: DataFrame) -> DataFrame:
        layer = col("layer")
        max_layer = F.max(layer).alias("newest")
        latest_df = cache_or_materialize(
            rows.where(layer > 0).groupBy(*key).agg(max_layer)
        )
        if not latest_df.isLocal():
            bounds_df = rows.groupBy(*key).agg(F.min(layer).alias("oldest"), max_layer)
            latest_df = cache_or_materialize(
                bounds_df.where(col("oldest") < col("newest")).drop("oldest")
            )
        joined_df = null_safe_join(rows, broadcast_if_small(latest_df), key, "left")
        return joined_df.where(isnull("newest") | (layer == col("newest")))

    return merge


class LayeredTable:
    """A table stored under ``path`` in directories named ``layers=FIRST-LAST``.

    ``merge`` resolves rows from multiple directories into the current state. Its input has a
    ``layer`` column that increases from 0 for the oldest layer. Each update must already be merged
    internally. Without a merge function, the table is append-only. Rows are clustered by the
    ``cluster_by`` columns to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge
        self.cluster_by = cluster_by

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later commits."""
        return self._read(self._live())

    def read_after(self, layer: int) -> DataFrame:
        """Read the layers after ``layer``, including any earlier ones compacted with them."""
        return self._read(
            [layer_range for layer_range in self._live() if layer_range[1] > layer]
        )

    def live_folders(self) -> list[str]:
        """Return the current snapshot's directories, oldest first. Others can be cleaned up."""
        return [self._folder(layer_range) for layer_range in self._live()]

    def last_layer(self) -> int:
        """Return the latest committed layer number, or -1 if there are no commits."""
        return max((last for _, last in self._live()), default=-1)

    def exists(self) -> bool:
        """Return whether the table has any committed layers."""
        return bool(self._live())

    def append(
        self, rows: DataFrame, layer: int | None = None, is_clustered: bool = False
    ) -> None:
        """Commit rows as the next layer, dropping columns that are not in the table schema.

        Pass ``layer`` to make retries idempotent, for example after a stream restart: a layer that
        is already committed is skipped. Set ``is_clustered`` to keep the existing partitioning
        instead of shuffling and sorting by ``cluster_by``.
        """
        last_committed = self.last_layer()
        layer = last_committed + 1 if layer is None else layer
        if layer > last_committed:
            self._write(rows, (layer, layer), is_clustered)
            self._compact_if_due()

    def append_changes(self, rows: DataFrame) -> None:
        """Like :meth:`append`, but skip the commit if the table exists and ``rows`` is empty."""
        if not self.exists():
            self.append(rows)
            return
        with staged(rows) as changes_df:
            if not changes_df.isEmpty():
                self.append(changes_df)

    def append_missing(
        self,
        items: DataFrame,
        key: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        commits: int | None = None,
        is_done: Column | None = None,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Apply an expensive ``transform`` to items with no stored key and append the results.

        If ``is_done`` is given, only stored rows matching that predicate count as processed.
        """
        processed_df = self.read() if is_done is None else self.read().where(is_done)
        pending_df = items.join(processed_df.select(*key), list(key), "anti")
        self.append_in_shares(pending_df, key, transform, commits, prepare)

    def append_in_shares(
        self,
        items: DataFrame,
        key: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        commits: int | None = None,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        sizes: DataFrame | None = None,
    ) -> None:
        """Apply an expensive ``transform`` to all items, writing ``commits`` layers in sequence.

        By default, the number of commits scales with the item count. Items with the same key are
        committed together, and an interruption loses only the layer in progress. ``prepare`` runs
        once on all items beforehand. Use it for a search or join that would otherwise reshuffle its
        other side for every layer; a rerun recomputes it for the items passed in.
        Compaction is deferred until after the last layer, so it rewrites each row at most once.

        If many items share a key, pass each key's ``count`` in ``sizes``. This avoids recounting
        the items and caps the number of layers at the number of keys.
        """
        is_clustered = False
        if commits is None:
            if sizes is None:
                num_items = num_keys = items.count()
            else:
                num_items, num_keys = sizes.agg(
                    zeroifnull(F.sum("count")), count("*")
                ).first()
                is_clustered = num_keys == 1 and set(self.cluster_by) <= set(key)
            cores = self.spark.sparkContext.defaultParallelism
            commits = min(
                math.ceil(num_items / (cores * COMMIT_ITEMS_PER_CORE)), num_keys
            )
        if commits < 1:
            return
        items = prepare(items) if prepare else items
        if commits == 1:
            self.append(transform(items), is_clustered=is_clustered)
            return
        bucket = pmod(xxhash64(*key), lit(commits))
        with staged(
            items.withColumn("_share", bucket), partition_by=["_share"]
        ) as staged_df:
            for bucket_id in range(commits):
                result_df = transform(
                    staged_df.where(col("_share") == bucket_id).drop("_share")
                )
                layer = self.last_layer() + 1
                self._write(result_df, (layer, layer))
        self._compact_if_due()

    @cached_property
    def _columns(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _folder(self, layer_range: LayerRange) -> str:
        return f"{self.path}/layers={layer_range[0]}-{layer_range[1]}"

    def _live(self) -> list[LayerRange]:
        """Return the committed layer ranges not superseded by compaction, oldest first."""
        names = folders.children(self.spark, self.path)
        matches = filter(
            None, (re.fullmatch(r"layers=(\d+)-(\d+)", name) for name in names)
        )
        all_ranges = [(int(match[1]), int(match[2])) for match in matches]
        live_ranges = []
        for layer_range in sorted(
            all_ranges, key=lambda bounds: (bounds[0], -bounds[1])
        ):
            is_superseded = live_ranges and layer_range[0] <= live_ranges[-1][1]
            if not is_superseded and folders.is_committed(
                self.spark, self._folder(layer_range)
            ):
                live_ranges.append(layer_range)
        return live_ranges

    def _read(self, layer_ranges: Sequence[LayerRange]) -> DataFrame:
        if not layer_ranges:
            # The optimizer recognizes this as an empty relation and eliminates joins against it.
            null_array = lit(None).cast(ArrayType(self._columns))
            return self.spark.range(1).select(inline(null_array)).limit(0)
        reader = self.spark.read.schema(f"{self.schema}, layers string")
        df = reader.option("basePath", self.path).parquet(
            *map(self._folder, layer_ranges)
        )
        if self.merge and len(layer_ranges) > 1:
            layer = substring_index("layers", "-", 1).cast("long") - layer_ranges[0][0]
            df = self.merge(df.withColumn("layer", layer))
        return df.selectExpr(*self._columns.names)

    def _write(
        self, rows: DataFrame, layer_range: LayerRange, is_clustered: bool = False
    ) -> None:
        rows = rows.to(self._columns)
        if self.cluster_by and not is_clustered:
            rows = rows.hint("rebalance", *self.cluster_by).sortWithinPartitions(
                *self.cluster_by
            )
        writer = rows.write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self._folder(layer_range), mode="overwrite")

    def _compact_if_due(self) -> None:
        """Compact the newer half of the directories once there are more than ``MAX_LIVE_FOLDERS``.

        Each preceding directory is included too, as long as it is no larger than the total so far.
        """
        live_ranges = self._live()
        if len(live_ranges) <= MAX_LIVE_FOLDERS:
            return
        sizes = [
            folders.size_in_bytes(self.spark, self._folder(bounds))
            for bounds in live_ranges
        ]
        start = len(live_ranges) // 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self._write(
            self._read(live_ranges[start:]), (live_ranges[start][0], live_ranges[-1][1])
        )

"""Block-partitioned documents for corpus-wide comparisons at the word or byte level.

One Spark row per word would shuffle many times the size of the corpus. Instead, documents are
partitioned into blocks and keys into an equal number of buckets. All data sent from one block to
one bucket (or vice versa) is packed into a single row of arrays, called a message. A block emits
each distinct key once, so a hot key causes no more skew than it does in a partial aggregate.

Texts are compressed and shuffled once, and all passes within a query reuse that shuffle. Every step
depends only on its input rows, so Spark can safely recompute it after a failure.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, octet_length, pmod, xxhash64
from pyspark.sql.types import BinaryType

from lakelore.llm.arrays import run_start_mask
from lakelore.llm.corpus import MAX_ID, key_columns, limit_arrow_batches, utf8_bytes

MessageArrays = Mapping[str, np.ndarray]

ROUTING_SCHEMA = "block long, bucket long"

_ROW_BYTES = 64
_BLOCKS_PER_TASK = 8
_MIN_BLOCK_FRACTION = 1 / 8


class Block:
    """The documents of one block within a task, sorted by ID."""

    def __init__(self, rows: pa.Table, num_buckets: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        self.number = rows["block"][0].as_py()
        self.buckets = num_buckets
        self.texts = list(
            map(zstandard.ZstdDecompressor().decompress, rows["packed"].to_pylist())
        )
        self.ids = pc.fill_null(rows["doc_id"], MAX_ID).to_numpy()
        self._rows = rows.drop_columns(["block", "packed"])

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Convert well-mixed hashes to keys: a bucket in the high 32 bits, a tag in the low 32."""
        return ((hashes >> 32) * self.buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def results(self, **columns) -> pa.Table:
        """Return one row per document: doc_id, text_hash, passthrough columns, copies, ``columns``."""
        return pa.table(
            dict(zip(self._rows.column_names, self._rows.columns)) | columns
        )


def pack_messages(
    block: np.ndarray | int, bucket: np.ndarray | int, **columns: np.ndarray
) -> pa.Table:
    """Pack entries into one row of arrays per (block, bucket). One of the two must be a scalar."""
    block, bucket = np.broadcast_arrays(block, bucket)
    order = np.argsort(block + bucket, kind="stable")
    starts = np.flatnonzero(run_start_mask((block + bucket)[order]))
    offsets = np.append(starts, len(order)).astype(np.int32)
    lists = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table(
        {"block": block[order[starts]], "bucket": bucket[order[starts]], **lists}
    )


def unpack_messages(rows: pa.Table, *names: str) -> MessageArrays:
    """Flatten the messages that contain the named arrays, adding each entry's block and bucket."""
    rows = rows.filter(pc.is_valid(rows[names[0]]))
    sizes = pc.list_value_length(rows[names[0]]).to_numpy()
    routing = {
        name: np.repeat(rows[name].to_numpy(), sizes) for name in ("block", "bucket")
    }
    return routing | {name: pc.list_flatten(rows[name]).to_numpy() for name in names}


def corpus_counts(keys: np.ndarray, messages: pa.Table) -> np.ndarray:
    """Look up corpus-wide key counts in :meth:`BlockedCorpus.repeated_keys` messages (default 1)."""
    entries = unpack_messages(messages, "tag", "total")
    indices = pc.index_in(
        keys, pa.array(entries["bucket"] << 32 | entries["tag"].view(np.uint32))
    )
    return pa.array(entries["total"]).take(indices).fill_null(1).to_numpy()


def _compress(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, texts.to_pylist()), pa.binary()
    )


class BlockedCorpus:
    """Documents hash-partitioned into blocks of about ``block_bytes``, or smaller to use all cores.

    Rows with the same ID, text and passthrough (``carried``) columns are deduplicated into one
    document with a ``copies`` count. All other columns are dropped.
    """

    def __init__(self, docs: DataFrame, block_bytes: int, carried: Sequence[str] = ()):
        limit_arrow_batches(docs.sparkSession)
        total_bytes = (
            docs.agg(F.sum(octet_length(utf8_bytes()) + _ROW_BYTES)).first()[0] or 1
        )
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        full_blocks = total_bytes / block_bytes
        self.count = math.ceil(
            max(full_blocks, min(shuffle_partitions, full_blocks / _MIN_BLOCK_FRACTION))
        )
        self._tasks = max(
            min(shuffle_partitions, self.count), self.count // _BLOCKS_PER_TASK
        )

        compressed = arrow_udf(_compress, BinaryType())(utf8_bytes())
        rows = docs.select(*key_columns(), *carried, compressed.alias("packed"))
        rows = rows.withColumn(
            "block", pmod(xxhash64("doc_id", "text_hash"), self.count)
        )
        partitioned_df = rows.repartition(self._tasks, "block")
        self._rows = partitioned_df.groupBy(*rows.columns).agg(
            count("*").alias("copies")
        )

    def _by_block(self) -> GroupedData:
        # Create fresh column references so the blocks can appear on both sides of a cogroup.
        return self._rows.toDF(*self._rows.columns).groupBy("block")

    def by_bucket(self, rows: DataFrame) -> GroupedData:
        """Group messages or other rows by bucket, using the same partition count as the blocks."""
        return (
            rows.repartition(self._tasks, "bucket")
            .toDF(*rows.columns)
            .groupBy("bucket")
        )

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply a function to each block."""
        num_buckets = self.count
        return self._by_block().applyInArrow(
            lambda rows: func(Block(rows, num_buckets)), schema
        )

    def map_with(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply a function to each block and the messages routed to it."""
        num_buckets = self.count
        grouped_messages = messages_df.repartition(self._tasks, "block").groupBy(
            "block"
        )
        cogrouped = self._by_block().cogroup(grouped_messages)
        return cogrouped.applyInArrow(
            lambda rows, messages: func(Block(rows, num_buckets), messages), schema
        )

    def repeated_keys(self, key_func: Callable[[Block], np.ndarray]) -> DataFrame:
        """Count keys across the corpus and return messages with each block's duplicate key totals.

        Each key takes four bytes. Hash collisions make each total an upper bound: it can prove
        that a value is unique, but not that it is duplicated.
        """

        def count_block_keys(block: Block) -> pa.Table:
            keys, counts = np.unique(key_func(block), return_counts=True)
            return pack_messages(
                block.number,
                keys >> 32,
                tag=keys.astype(np.int32),
                count=counts.astype(np.int32),
            )

        def merge_counts(rows: pa.Table) -> pa.Table:
            entries = unpack_messages(rows, "tag", "count")
            group_ids = pc.dictionary_encode(entries["tag"]).indices.to_numpy()
            totals = np.bincount(group_ids, entries["count"]).astype(np.int64)[
                group_ids
            ]
            is_duplicate = totals > 1
            bucket = rows["bucket"][0].as_py()
            return pack_messages(
                entries["block"][is_duplicate],
                bucket,
                tag=entries["tag"][is_duplicate],
                total=totals[is_duplicate],
            )

        counts = self.by_bucket(
            self.map(
                count_block_keys, f"{ROUTING_SCHEMA}, tag array<int>, count array<int>"
            )
        )
        return counts.applyInArrow(
            merge_counts, f"{ROUTING_SCHEMA}, tag array<int>, total array<long>"
        )

"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a Gray-order index."""

import math
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from lakelore.execution import materialize
from lakelore.llm.components import connected_components, partition_for_write
from lakelore.llm.corpus import (
    document_key,
    key_columns,
    limit_arrow_batches,
    utf8_bytes,
)
from lakelore.llm.gray_index import GrayIndex
from lakelore.operators.joins import LookupTable

SEED = 42

_LARGEST_GROUPS_PER_SHARD = 8


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are joined with a space. A text shorter than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    group_rows: int = 8192,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns, for every row: doc_id, text_hash, ``fingerprint`` (a signed long), ``component_id``
    (the group's minimum doc_id) and ``is_representative``, true for one document per group.
    The search is exact; ``group_rows`` only limits the number of fingerprints per index tree.

    Null and empty texts have fingerprint zero and are matched like any other. Null ids sort last,
    and ties on id are broken by text_hash. Duplicate rows get identical results. Other columns
    are ignored.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    limit_arrow_batches(docs.sparkSession)
    fingerprint = arrow_udf(compute_fingerprints, LongType())(utf8_bytes())
    hashed = materialize(docs.select(*key_columns(), fingerprint.alias("fingerprint")))
    roots = LookupTable.of(
        connected_components(find_spanning_edges(hashed, max_distance, group_rows))
    )
    with_roots = roots.join(hashed, {"node": col("fingerprint")}, salt=col("doc_id"))
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))

    sort_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "text_hash")
    groups = with_roots.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    min_keys = LookupTable.of(
        partition_for_write(groups.where(col("size") > 1).drop("size"), hashed.count())
    )
    representative_key = coalesce("first", sort_key)
    return min_keys.join(with_roots, {"root": col("root")}, salt=col("doc_id")).select(
        *hashed.columns,
        representative_key["doc_id"].alias("component_id"),
        (representative_key == sort_key).alias("is_representative"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, preserving all columns.

    If the representative document appears in multiple rows, an arbitrary one is kept.
    """
    join_keys = document_key()
    doc_counts = (
        near_duplicate_groups(docs, **options)
        .groupBy(*join_keys, "is_representative")
        .count()
    )
    duplicates = LookupTable.of(
        doc_counts.where(~col("is_representative") | (col("count") > 1))
    )
    representative_copies = duplicates.where("is_representative").join(
        docs, join_keys, "semi"
    )
    deduplicated = representative_copies.groupBy(*key_columns()).agg(
        first(struct("*")).alias("row")
    )
    return duplicates.join(docs, join_keys, "anti").union(deduplicated.select("row.*"))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, group_rows: int
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning each component of near-duplicate fingerprints.

    The bits are split into ``max_distance + 1`` bands, so fingerprints within Hamming distance
    ``max_distance`` match on at least one band. Fingerprints are grouped by band value, and
    oversized groups are banded again on their remaining bits. Each group is searched in its own
    index tree and yields fewer edges than it has members.
    """
    if not 0 <= max_distance < 64 or group_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and group_rows at least 2 ** that"
        )
    group_keys = {
        "mask": col("mask"),
        "bits": col("fingerprint").bitwiseAND(col("mask")),
    }
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks = [0]
    row_count = fingerprints.count()
    bounded_groups = []
    while masks:
        row_count *= max_distance + 1
        banded = _explode_bands(pending.distinct(), masks, max_distance + 1)
        banded = materialize(partition_for_write(banded, row_count))
        group_sizes = banded.groupBy("mask", group_keys["bits"].alias("bits")).count()
        oversized = LookupTable.of(
            partition_for_write(group_sizes.where(col("count") > group_rows), row_count)
        )
        bounded_groups.append(
            oversized.join(banded, group_keys, "anti", salt=col("fingerprint"))
        )
        pending = oversized.join(banded, group_keys, "semi", salt=col("fingerprint"))
        # The collect is bounded: there is at most one mask per combination of bands chosen so far.
        pending_by_mask = dict(oversized.table.groupBy("mask").sum("count").collect())
        masks = list(pending_by_mask)
        row_count = sum(pending_by_mask.values())
    members = reduce(DataFrame.union, bounded_groups)

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        index = GrayIndex(
            shard["fingerprint"].to_numpy().view(np.uint64), shard["tree"].to_numpy()
        )
        leaves = index.fingerprints.view(np.int64)
        roots = leaves[index.components(max_distance)]
        return pa.table({"one": leaves, "other": roots}).filter(leaves != roots)

    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(
        num_partitions,
        math.ceil(members.count() / group_rows / _LARGEST_GROUPS_PER_SHARD),
    )
    # A hash collision puts two groups in one tree, which at worst finds valid edges twice.
    trees = members.select("fingerprint", xxhash64(*group_keys.values()).alias("tree"))
    sharded = trees.withColumn("shard", pmod("tree", num_shards)).repartition(
        num_partitions, "shard"
    )
    return sharded.groupBy("shard").applyInArrow(
        find_shard_edges, "one long, other long"
    )


def _explode_bands(members: DataFrame, masks: list[int], num_bands: int) -> DataFrame:
    """Emit one row per band of the bits not yet in a row's mask, adding that band to the mask."""
    bits = np.left_shift(1, np.arange(64))
    band_masks = [
        lit(
            np.array(
                [
                    mask | bits[bits & mask == 0][band::num_bands].sum()
                    for band in range(num_bands)
                ]
            )
        )
        for mask in masks
    ]
    bands_by_mask = map_from_arrays(lit(np.array(masks)), array(*band_masks))
    return members.select(
        "fingerprint", explode(bands_by_mask[col("mask")]).alias("mask")
    )

"""Document fingerprinting with content-defined chunking (FastCDC; Xia et al., 2016).

A rolling gear hash determines chunk boundaries, so an insertion shifts only nearby boundaries and
leaves all other chunks unchanged. A fingerprint is the sorted set of a text's chunks, each packed
into a long: a 47-bit digest in the high bits and the length in the low 16 bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    lit,
    size,
    transform,
    try_divide,
)
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh3_64_intdigest

from lakelore.llm.corpus import limit_arrow_batches, utf8_bytes

# The 16-bit hash shifts by one bit per byte, so its rolling window is 16 bytes.
HASH_BITS = 16
GEAR = np.array(
    [xxh3_64_intdigest(bytes([byte])) % 2**HASH_BITS for byte in range(256)], np.uint16
)

_LENGTH_BITS = 16


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum, target and maximum chunk sizes in bytes.

    Uses normalized chunking: a boundary is four times as likely after ``usual`` bytes as before,
    which narrows the chunk size distribution.
    """

    shortest: int = 16
    usual: int = 32
    longest: int = 256

    def __post_init__(self):
        if (
            not HASH_BITS
            <= self.shortest
            <= self.usual
            <= self.longest
            < 2 ** (HASH_BITS - 1)
        ):
            raise ValueError("chunk sizes must rise, from at least 16 to under 32,768")

    def split(self, text: bytes) -> list[bytes]:
        """Split a text into content-defined chunks, preserving their order."""
        hashes = GEAR.take(np.frombuffer(text, np.uint8))
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        threshold = 2**HASH_BITS >> self.usual.bit_length()
        find_strict = (hashes < threshold).tobytes().find
        find_loose = (hashes < 4 * threshold).tobytes().find
        min_offset = self.shortest - 1
        target_offset = self.usual - 1
        max_size = self.longest
        chunks, start = [], 0
        while start < len(text):
            end = (
                find_strict(1, start + min_offset, start + target_offset) + 1
                or find_loose(1, start + target_offset, start + max_size) + 1
                or start + max_size
            )
            chunks.append(text[start:end])
            start = end
        return chunks

    def fingerprint(self, text: bytes) -> np.ndarray:
        """Return a sorted array with the packed digest and length of each distinct chunk."""
        chunks = set(self.split(text))
        digests = np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64, len(chunks))
        lengths = np.fromiter(map(len, chunks), np.uint64, len(chunks))
        return np.sort(digests >> _LENGTH_BITS + 1 << _LENGTH_BITS | lengths).view(
            np.int64
        )


def with_fingerprints(
    df: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    **text_columns: Column | str
) -> DataFrame:
    """Add a fingerprint column per keyword argument, replacing any existing column of that name.

    Rows are processed independently, and identical texts get identical fingerprints. A null or
    empty text gets an empty fingerprint.
    """

    def compute_fingerprints(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(config.fingerprint, batch.to_pylist()), pa.list_(pa.int64())
        )

    limit_arrow_batches(df.sparkSession)
    fingerprint_udf = arrow_udf(compute_fingerprints, ArrayType(LongType()))
    return df.withColumns(
        {
            name: fingerprint_udf(utf8_bytes(column))
            for name, column in text_columns.items()
        }
    )


def fingerprint_weight(fingerprint: Column | str) -> Column:
    """Return the total size of a fingerprint's chunks in bytes."""
    zero = lit(0).cast("long")
    return aggregate(
        fingerprint, zero, lambda total, chunk: total + chunk % 2**_LENGTH_BITS
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the fraction (0 to 1) of ``query`` found in ``reference``, weighted by chunk length.

    An empty fingerprint is contained only in another empty fingerprint.
    """
    ratio = try_divide(
        fingerprint_weight(array_intersect(query, reference)), fingerprint_weight(query)
    )
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as comma-separated hexadecimal values."""
    return array_join(transform(fingerprint, lambda chunk: F.hex(chunk)), ",")

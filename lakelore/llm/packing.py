"""Pack documents into training sequences in order, choosing cut points by dynamic programming."""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    struct,
    substring,
    when,
)

from lakelore.llm.arrays import expand_ranges, sizes_to_offsets
from lakelore.llm.corpus import MAX_ID, limit_arrow_batches, utf8_bytes
from lakelore.llm.tokens import SENTENCE_END, Encoder, broadcast_encoder
from lakelore.operators.ordering import MAX_RANGES, with_range_bucket

_ROW_BYTES = 16
_RANGES_PER_TASK = 8

_PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids binary"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity and the penalties for splitting a document, measured in padding tokens.

    A sentence longer than ``truncation_step`` tokens may also be cut at any multiple of that step.
    """

    capacity: int = 4096
    end_id: int = 2
    sentence_penalty: int = 16
    truncation_penalty: int = 256
    truncation_step: int = 64

    def __post_init__(self):
        if not 1 <= self.truncation_step <= self.capacity:
            raise ValueError("truncation_step must be from 1 to the capacity")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    range_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of bounded length, in doc_id order.

    Each document's tokens end with ``end_id``. Documents are bucketed into ranges of about
    ``range_bytes`` of text. Ranges are packed in parallel, each minimizing the sum of padding and
    cut penalties, so a range wastes at most one sequence compared with packing globally.

    Returns one row per document piece: doc_id, ``start`` within the document, length, doc_tokens,
    ``sequence_id`` (monotonically increasing, not consecutive), ``offset`` within the sequence, and
    the token ``ids`` as little-endian uint32 values.

    A null or empty text yields only the end token, and a long text spans multiple sequences. Rows
    are not deduplicated. Null ids sort last. Other columns are ignored.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    texts = docs.select(col("doc_id").cast("long"), utf8_bytes().alias("text"))
    row_count, avg_row_bytes = texts.agg(
        count("*"), avg(octet_length("text") + _ROW_BYTES)
    ).first()
    rows_per_range = max(range_bytes / (avg_row_bytes or 1), row_count / MAX_RANGES)
    sort_key = coalesce("doc_id", lit(MAX_ID))
    num_ranges = int(row_count / rows_per_range) + 1
    # Scale the task count by data size, since a very large corpus gets larger ranges, not more.
    tasks_by_size = int(
        row_count * (avg_row_bytes or 0) / range_bytes / _RANGES_PER_TASK
    )
    num_tasks = min(
        num_ranges,
        max(tasks_by_size, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    return (
        with_range_bucket(texts, [sort_key], rows_per_range)
        .repartition(num_tasks, "_range")
        .sortWithinPartitions("_range", sort_key, "text")
        .mapInArrow(
            lambda batches: _pack_ranges(batches, get_encoder(), config, range_bytes),
            _PIECE_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: sequence_id, length, padding and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    length = col("length")
    padding = when(bit_count(length) == 1, 0).otherwise(capacity - length)
    pad_bytes = lit(pad_id.to_bytes(4, "little") * capacity)
    parts = array_sort(collect_list(struct("offset", "ids")))["ids"]
    token_ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part))
    padded_ids = concat(token_ids, substring(pad_bytes, 1, (4 * padding).cast("int")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id", "length", padding.alias("padding"), padded_ids.alias("ids")
        )
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Select minimum-cost cuts at most ``capacity`` apart, including the first and last position.

    ``positions`` must be ascending. A window's cost is its padding plus the penalty at its end.
    For any end, the best start is the position in range that minimizes cumulative cost plus
    position, so a monotonic queue finds it in amortized constant time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - capacity:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + capacity + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _find_candidate_cuts(
    flagged_tokens: np.ndarray, doc_offsets: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the candidate cut positions and their penalties."""
    penalties = np.full(len(flagged_tokens) + 1, -1, np.int32)
    penalties[1:][flagged_tokens >= SENTENCE_END] = config.sentence_penalty
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    counts = (np.diff(boundaries) - 1) // config.truncation_step
    truncation_cuts = (
        np.repeat(boundaries[:-1], counts)
        + expand_ranges(1, counts) * config.truncation_step
    )
    penalties[truncation_cuts] = config.truncation_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _split_into_pieces(
    documents: Sequence[tuple[int | None, bytes]],
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    doc_ids, encoded_docs = zip(*documents)
    end_token = config.end_id.to_bytes(4, "little")
    flagged_tokens = np.frombuffer(end_token.join([*encoded_docs, b""]), "<u4")
    doc_offsets = sizes_to_offsets(
        [len(token_ids) // 4 + 1 for token_ids in encoded_docs]
    )
    cuts = np.array(
        find_optimal_cuts(
            *_find_candidate_cuts(flagged_tokens, doc_offsets, config), config.capacity
        )
    )
    boundaries = np.union1d(cuts, doc_offsets)
    doc_indices = np.searchsorted(doc_offsets, boundaries[:-1], "right") - 1
    sequence_indices = np.searchsorted(cuts, boundaries[:-1], "right") - 1
    buffers = map(
        pa.py_buffer,
        [(4 * boundaries).astype(np.int32), flagged_tokens & ~SENTENCE_END],
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "start": boundaries[:-1] - doc_offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": boundaries[:-1] - cuts[sequence_indices],
            "ids": pa.Array.from_buffers(
                pa.binary(), len(doc_indices), [None, *buffers]
            ),
        }
    )


def _pack_ranges(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    config: PackingConfig,
    max_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Pack each range, splitting it into chunks if it exceeds ``max_tokens``."""
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["_range"].to_pylist(),
            batch["doc_id"].to_pylist(),
            encoder.encode(batch["text"].to_pylist()),
        )
    )
    for range_id, range_rows in groupby(rows, itemgetter(0)):
        sequence_id = range_id << 32
        buffered_docs = []
        token_count = 0
        for _, doc_id, token_ids in range_rows:
            if token_count > max_tokens:
                yield (pieces := _split_into_pieces(buffered_docs, config, sequence_id))
                sequence_id = pieces["sequence_id"][-1].as_py() + 1
                buffered_docs = []
                token_count = 0
            buffered_docs.append((doc_id, token_ids))
            token_count += len(token_ids) // 4 + 1
        yield _split_into_pieces(buffered_docs, config, sequence_id)

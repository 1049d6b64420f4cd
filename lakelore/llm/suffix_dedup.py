"""Exact substring deduplication across documents, using suffix arrays.

The suffix array of a corpus is many times its size, so it is built in independent buckets.
Suffixes are partitioned by their anchor (minimizer): the substring with the minimum hash in their
first ``length`` bytes. Suffixes that share those bytes therefore land in the same bucket. Adjacent
suffixes usually share an anchor and are shuffled together as one short text fragment. A suffix
whose anchor occurs only once in the corpus cannot have a match, so it is not shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from lakelore.llm.arrays import (
    merge_windows_into_spans,
    uint64_windows,
    expand_ranges,
    group_minima,
    sizes_to_offsets,
    run_start_mask,
    mix_bits,
)
from lakelore.llm.blocks import (
    ROUTING_SCHEMA,
    Block,
    BlockedCorpus,
    unpack_messages,
    corpus_counts,
    pack_messages,
)
from lakelore.llm.suffix_sort import iter_sorted_buckets

# Maximum suffixes per fragment, chosen so that their duplicate flags fit in one integer bitmask.
_FRAGMENT_SUFFIXES = 31
_CACHE_POSITIONS = 2**15

_FRAGMENT_SCHEMA = (
    f"{ROUTING_SCHEMA}, number array<int>, doc_id array<long>, rows binary"
)
_DUPLICATE_FLAGS_SCHEMA = f"{ROUTING_SCHEMA}, number array<int>, seen array<int>"
_RESULT_SCHEMA = """doc_id long, text_hash long, copies long, n_bytes long,
    spans array<struct<start: long, end: long>>, kept binary"""


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = 4 * 2**20,
    hot_count: int = 2**16,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller doc_id.

    Texts are treated as UTF-8 bytes. Matches are exact, are computed on the original input, and
    never cross document boundaries. To limit skew, suffixes whose anchor occurs more than
    ``hot_count`` times are hash-partitioned by their first ``length`` bytes instead; this setting
    does not affect the result.

    Returns one row per document: doc_id, text_hash, copies, n_bytes, ``spans`` (maximal removed
    ranges, end-exclusive), the ``kept`` bytes, and n_removed. Spans may split multibyte characters.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Null ids sort
    last. Rows with the same id and text are merged into one document and counted in ``copies``.
    Different texts with the same id are not deduplicated against each other. Other columns are
    ignored.
    """
    if length < 8:
        raise ValueError("strings must be at least 8 bytes long")
    blocks = BlockedCorpus(docs, block_bytes)
    repeated = blocks.repeated_keys(lambda block: _anchored_runs(block, length)[2])
    fragments = blocks.map_with(
        repeated, partial(_emit_fragments, length, hot_count), _FRAGMENT_SCHEMA
    )
    duplicate_flags = blocks.by_bucket(fragments).applyInArrow(
        lambda table: _flag_duplicate_suffixes(length, table), _DUPLICATE_FLAGS_SCHEMA
    )
    messages = repeated.unionByName(duplicate_flags, allowMissingColumns=True)
    result = blocks.map_with(
        messages, partial(_remove_duplicate_spans, length, hot_count), _RESULT_SCHEMA
    )
    return result.withColumn("n_removed", col("n_bytes") - octet_length("kept"))


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte words that cover exactly ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _hash_words(words: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(words[0]), np.uint64)
    for word in words:
        hashes += word
        hashes *= np.uint64(0xD1342543DE82EF95)
    return hashes


def _anchor_hashes(data: bytes, length: int) -> np.ndarray:
    """Return the minimum hash of the half-length substrings in each ``length``-byte window."""
    width = max(8, length // 2 + 1)
    num_candidates = length - width + 1
    words = uint64_windows(data, spare=length)
    anchors = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _CACHE_POSITIONS):
        size = min(_CACHE_POSITIONS, len(data) - start)
        chunk = words[start : start + size + length].copy()
        min_hashes = _hash_words(
            [
                chunk[offset : offset + size + num_candidates - 1]
                for offset in _word_offsets(width)
            ]
        )
        covered = 1
        while step := min(covered, num_candidates - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        anchors[start : start + size] = min_hashes
    return anchors


def _anchored_runs(
    block: Block, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, size and key of each run of suffixes that share an anchor.

    Starts are offsets into the block's concatenated texts.
    """
    anchors = _anchor_hashes(b"".join(block.texts), length)
    offsets = sizes_to_offsets([len(text) for text in block.texts])
    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_run_start = np.append(run_start_mask(anchors), True)
    is_run_start[offsets] = is_run_start[limits] = True
    boundaries = np.flatnonzero(is_run_start)
    for long_run in np.flatnonzero(np.diff(boundaries) > _FRAGMENT_SUFFIXES):
        is_run_start[
            boundaries[long_run] : boundaries[long_run + 1] : _FRAGMENT_SUFFIXES
        ] = True
    boundaries = np.flatnonzero(is_run_start)
    has_full_window = boundaries[:-1] < np.repeat(
        limits, np.diff(np.searchsorted(boundaries, offsets))
    )
    starts = boundaries[:-1][has_full_window]
    return (
        starts,
        np.diff(boundaries)[has_full_window],
        block.keys(mix_bits(anchors[starts])),
    )


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a byte matrix; return each row's code and each code's first row index."""
    values = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
    codes = values.dictionary_encode().indices.to_numpy()
    return codes, group_minima(codes, np.arange(len(rows)))


class _Fragments:
    """The runs of suffixes in a block that are candidates for a match.

    Each is encoded as a row of bytes: the suffix count, the text they cover, then zero padding.
    """

    def __init__(self, block: Block, repeated: pa.Table, length: int, hot_count: int):
        starts, sizes, keys = _anchored_runs(block, length)
        counts = corpus_counts(keys, repeated)
        is_hot = counts > hot_count
        use_anchor_key = (counts > 1) & ~is_hot
        hot_positions = expand_ranges(starts[is_hot], sizes[is_hot])
        data = b"".join(block.texts)
        words = uint64_windows(data)
        prefix_keys = block.keys(
            mix_bits(
                _hash_words(
                    [words[hot_positions + offset] for offset in _word_offsets(length)]
                )
            )
        )

        self.starts = np.concatenate([starts[use_anchor_key], hot_positions])
        self.sizes = np.concatenate(
            [sizes[use_anchor_key], np.ones_like(hot_positions)]
        )
        self.offsets = sizes_to_offsets([len(text) for text in block.texts])
        self.ids = block.ids[np.searchsorted(self.offsets, self.starts, "right") - 1]

        width = _FRAGMENT_SUFFIXES + length
        padded = np.frombuffer(b"\0" + data + bytes(width), np.uint8)
        rows = sliding_window_view(padded, width)[self.starts]
        rows *= np.tri(_FRAGMENT_SUFFIXES + 1, width, length - 1, np.uint8)[self.sizes]
        rows[:, 0] = self.sizes
        self.numbers, first_indices = _factorize_rows(rows)
        self.distinct_rows = rows[first_indices]
        self.distinct_buckets = (
            np.concatenate([keys[use_anchor_key], prefix_keys])[first_indices] >> 32
        )
        self.first_ids = group_minima(self.numbers, self.ids)


def _emit_fragments(
    length: int, hot_count: int, block: Block, repeated: pa.Table
) -> pa.Table:
    """Route each distinct fragment to its bucket, along with its minimum doc_id in the block."""
    fragments = _Fragments(block, repeated, length, hot_count)
    codes = np.arange(len(fragments.first_ids), dtype=np.int32)
    messages = pack_messages(
        block.number,
        fragments.distinct_buckets,
        number=codes,
        doc_id=fragments.first_ids,
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    rows = [
        compress(fragments.distinct_rows[bucket_codes.values.to_numpy()])
        for bucket_codes in messages["number"]
    ]
    return messages.append_column("rows", pa.array(rows, pa.binary()))


def _min_doc_id_per_suffix(
    rows: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return, per fragment and suffix, the minimum doc_id with the same ``length``-byte prefix."""
    sizes = rows[:, 0].astype(np.int64)
    text_mask = np.tri(_FRAGMENT_SUFFIXES + 1, rows.shape[1] - 1, length - 2, bool)[
        sizes
    ]
    text = rows[:, 1:][text_mask].tobytes()
    offsets = sizes_to_offsets(sizes + length - 1)
    fragment_by_position = np.repeat(
        np.arange(len(rows), dtype=np.int32), sizes + length - 1
    )
    words = uint64_windows(text)
    min_doc_ids = np.full((len(rows), _FRAGMENT_SUFFIXES), np.iinfo(np.int64).max)
    for suffixes in iter_sorted_buckets(text, expand_ranges(offsets[:-1], sizes)):
        # Suffixes with a common prefix are adjacent in a suffix array.
        matching = np.arange(1, len(suffixes))
        for offset in _word_offsets(length):
            current = words[suffixes[matching] + offset]
            previous = words[suffixes[matching - 1] + offset]
            matching = matching[current == previous]
        is_group_start = np.ones(len(suffixes), bool)
        is_group_start[matching] = False
        groups = np.cumsum(is_group_start) - 1
        fragment_indices = fragment_by_position[suffixes]
        min_doc_ids[fragment_indices, suffixes - offsets[fragment_indices]] = (
            group_minima(groups, doc_ids[fragment_indices])[groups]
        )
    return min_doc_ids


def _flag_duplicate_suffixes(length: int, messages: pa.Table) -> pa.Table:
    """Send each block bitmasks of the suffixes whose prefix also occurs in an earlier document."""
    fragments = unpack_messages(messages, "number", "doc_id")
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, messages["rows"].to_pylist())
    )
    rows = np.frombuffer(data, np.uint8).reshape(-1, _FRAGMENT_SUFFIXES + length)
    codes, first_indices = _factorize_rows(rows)
    min_doc_ids = _min_doc_id_per_suffix(
        rows[first_indices], group_minima(codes, fragments["doc_id"]), length
    )
    is_duplicate = min_doc_ids[codes] < fragments["doc_id"][:, None]
    bitmasks = np.packbits(is_duplicate, axis=1, bitorder="little").view("<i4").ravel()
    has_duplicates = bitmasks != 0
    bucket = messages["bucket"][0].as_py()
    return pack_messages(
        fragments["block"][has_duplicates],
        bucket,
        number=fragments["number"][has_duplicates],
        seen=bitmasks[has_duplicates],
    )


def _remove_duplicate_spans(
    length: int, hot_count: int, block: Block, told: pa.Table
) -> pa.Table:
    fragments = _Fragments(block, told, length, hot_count)
    duplicate_flags = unpack_messages(told, "number", "seen")
    bitmasks = np.zeros(len(fragments.first_ids), np.int64)
    bitmasks[duplicate_flags["number"]] = duplicate_flags["seen"]
    # The flags apply to the block's first document that contains the fragment. In later documents,
    # the whole fragment is a duplicate.
    is_later_doc = fragments.ids > fragments.first_ids[fragments.numbers]
    bitmasks = np.where(
        is_later_doc, (1 << fragments.sizes) - 1, bitmasks[fragments.numbers]
    )
    set_bits = np.flatnonzero(
        np.unpackbits(bitmasks.astype("<i4").view(np.uint8), bitorder="little") > 0
    )
    starts = np.sort(fragments.starts[set_bits // 32] + set_bits % 32, kind="stable")
    spans = merge_windows_into_spans(starts, length, fragments.offsets)
    deduplicated_texts = pa.array(
        map(_remove_byte_spans, block.texts, spans.to_pylist()), pa.binary()
    )
    return block.results(
        n_bytes=np.diff(fragments.offsets), spans=spans, kept=deduplicated_texts
    )


def _remove_byte_spans(text: bytes, spans: list[dict]) -> bytes:
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )

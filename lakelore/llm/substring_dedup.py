"""Deduplicate substrings using Rabin-Karp hashes of fixed-length sliding windows of words."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, lit
from xxhash import xxh3_64_intdigest

from lakelore.llm.arrays import (
    merge_windows_into_spans,
    expand_ranges,
    group_minima,
    sizes_to_offsets,
    run_start_mask,
)
from lakelore.llm.blocks import (
    ROUTING_SCHEMA,
    Block,
    BlockedCorpus,
    unpack_messages,
    corpus_counts,
    pack_messages,
)

# Bases of two polynomial hashes modulo 2^64. The first assigns a window to a bucket and the second
# identifies it within that bucket, so a window's collision probability doesn't grow with the corpus.
_ROUTING_BASE = 0x9E3779B97F4A7C15
_IDENTITY_BASE = 0xD1342543DE82EF95

_RESULT_SCHEMA = """doc_id long, text_hash long, copies long, n_words long,
    spans array<struct<start: long, end: long>>, text binary"""


def remove_repeated_windows(
    docs: DataFrame, window: int = 20, block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller doc_id or starts earlier in the same document.
    Duplicates are detected on the original input: all windows are counted first, then the first
    occurrence of each candidate duplicate is found.

    Returns one row per document: doc_id, text_hash, copies, n_words, ``spans`` (the maximal removed
    intervals as word offsets, end-exclusive), ``text`` with those spans removed, and n_removed.

    A null text is treated as empty, and a text shorter than one window is unchanged. Null ids sort
    last. Rows with the same id and text are one document, counted in ``copies``. If different texts
    share an id, neither counts as earlier. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = BlockedCorpus(docs, block_bytes)
    repeated_keys = blocks.repeated_keys(lambda block: _Windows(block, window).keys())
    candidates = blocks.map_with(
        repeated_keys,
        partial(_emit_candidate_windows, window),
        f"{ROUTING_SCHEMA}, hash array<long>, doc_id array<long>",
    )
    duplicates = blocks.by_bucket(candidates).applyInArrow(
        _find_cross_block_duplicates, f"{ROUTING_SCHEMA}, hash array<long>"
    )
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return blocks.map_with(
        duplicates, partial(_remove_duplicate_spans, window), _RESULT_SCHEMA
    ).withColumns({"text": col("text").cast("string"), "n_removed": n_removed})


def rabin_karp(values: np.ndarray, length: int, base: int) -> np.ndarray:
    """Compute the polynomial hash modulo 2^64 of every window of ``length`` values.

    ``base`` must be odd. All hashes are derived from one prefix sum instead of a rolling update.
    """
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(values * inverse_powers)]
    )
    return (prefix_sums[length:] - prefix_sums[:-length]) * powers[length - 1 :]


class _Windows:
    """The sliding word windows of a block, ordered by document and word position."""

    def __init__(self, block: Block, length: int):
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, t.split()), np.uint64)
            for t in block.texts
        ]
        self._block = block
        self._length = length
        self._words = np.concatenate(word_hashes)
        self.offsets = sizes_to_offsets([len(words) for words in word_hashes])
        window_counts = np.maximum(np.diff(self.offsets) - length + 1, 0)
        self.starts = expand_ranges(self.offsets[:-1], window_counts)
        self.owners = np.repeat(np.arange(len(window_counts)), window_counts)

    def keys(self) -> np.ndarray:
        return self._block.keys(
            rabin_karp(self._words, self._length, _ROUTING_BASE)[self.starts]
        )

    def identities(self) -> np.ndarray:
        return rabin_karp(self._words, self._length, _IDENTITY_BASE)[self.starts].view(
            np.int64
        )


def _emit_candidate_windows(length: int, block: Block, repeated: pa.Table) -> pa.Table:
    """Emit each candidate duplicate window with the first document in the block that contains it."""
    windows = _Windows(block, length)
    keys = windows.keys()
    candidate_indices = np.flatnonzero(corpus_counts(keys, repeated) > 1)
    hashes, first_indices = np.unique(
        windows.identities()[candidate_indices], return_index=True
    )
    first_indices = candidate_indices[first_indices]
    doc_ids = block.ids[windows.owners[first_indices]]
    return pack_messages(
        block.number, keys[first_indices] >> 32, hash=hashes, doc_id=doc_ids
    )


def _find_cross_block_duplicates(rows: pa.Table) -> pa.Table:
    """Return, for each block, the hashes of its windows that occur in an earlier document."""
    candidates = unpack_messages(rows, "hash", "doc_id")
    groups = pc.dictionary_encode(candidates["hash"]).indices.to_numpy()
    is_duplicate = (
        candidates["doc_id"] > group_minima(groups, candidates["doc_id"])[groups]
    )
    return pack_messages(
        candidates["block"][is_duplicate],
        rows["bucket"][0].as_py(),
        hash=candidates["hash"][is_duplicate],
    )


def _find_in_block_duplicates(
    hashes: np.ndarray, doc_indices: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return the indices of windows that duplicate an earlier window in the same block."""
    groups = pc.dictionary_encode(hashes).indices.to_numpy()
    candidate_indices = np.flatnonzero(np.bincount(groups)[groups] > 1)
    candidate_indices = candidate_indices[
        np.argsort(groups[candidate_indices], kind="stable")
    ]
    groups = groups[candidate_indices]
    doc_indices = doc_indices[candidate_indices]
    in_earlier_document = (
        doc_ids[doc_indices] > group_minima(groups, doc_ids[doc_indices])[groups]
    )
    return candidate_indices[
        in_earlier_document | ~(run_start_mask(groups) | run_start_mask(doc_indices))
    ]


def _remove_duplicate_spans(length: int, block: Block, beaten: pa.Table) -> pa.Table:
    windows = _Windows(block, length)
    hashes = windows.identities()
    is_duplicate = np.array(
        pc.is_in(hashes, pa.array(unpack_messages(beaten, "hash")["hash"]))
    )
    is_duplicate[_find_in_block_duplicates(hashes, windows.owners, block.ids)] = True
    spans = merge_windows_into_spans(
        windows.starts[is_duplicate], length, windows.offsets
    )
    texts = pa.array(
        map(_remove_word_spans, block.texts, spans.to_pylist()), pa.binary()
    )
    return block.results(n_words=np.diff(windows.offsets), spans=spans, text=texts)


def _remove_word_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove the given word spans and their trailing whitespace from a text."""
    if not spans:
        return text
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | (byte_values >= 0x09) & (byte_values <= 0x0D)
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [
        0,
        *(word_starts[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )

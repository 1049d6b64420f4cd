"""Detect benchmark contamination by approximate matching (Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a text within k edits of a passage of m characters shares at least
``m + 1 - q * (k + 1)`` q-grams with it, and they lie on at most k + 1 adjacent diagonals of the
alignment matrix. Shared q-grams are counted in overlapping bands of diagonals, and only bands that
reach this threshold are aligned. The filter has no false negatives within the edit budget.

An excerpt may start and end anywhere in an item. If it is within the error rate, so is one of its
halves and, by induction, a substring shorter than twice the minimum excerpt length. Each passage is
therefore indexed with that much trailing overlap, and local alignment is used as a fallback when
the full passage does not match.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pmod, xxhash64

from lakelore.execution import materialize
from lakelore.llm.arrays import expand_ranges, sizes_to_offsets, run_start_mask
from lakelore.llm.corpus import (
    document_key,
    key_columns,
    limit_arrow_batches,
    utf8_bytes,
)
from lakelore.operators.joins import LookupTable

# Sentinel between concatenated texts. It is outside the Unicode range, so it matches no character.
_SEPARATOR_CODE_POINT = 0x110000
_SPACE = 0x20
# No code point above this one has a lowercase mapping or is whitespace.
_MAX_CASED_CODE_POINT = 0x1E921
# Thai, Lao, Myanmar, Khmer, kana and Han have no spaces, so a word can end after any character.
_UNSPACED_SCRIPT_RANGES = (
    (0xE00, 0xF00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0x20000, 0x40000),
)

_CACHE_POSITIONS = 2**16
_HITS_PER_BATCH = 2**20
_BANDS_PER_BATCH = 2**12
_CACHE_BANDS = 2**9

_PASSAGE_SCHEMA = "item_id long, passage int, size int, text string, is_short boolean"
_MATCH_SCHEMA = """doc_id long, text_hash long, item_id long, passage int, passage_chars int, edits int,
    start long, end long"""


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching benchmark text with at most ``error_rate`` edits per character.

    A match covers the whole item or any excerpt of at least ``excerpt_chars``. Items are split into
    equal passages of at most ``passage_chars``, and matches are reported per passage. Items shorter
    than ``min_chars`` must match exactly and on word boundaries, so an item that is a common word
    matches every text containing that word. For very short passages, the edit budget is capped so
    that at least one q-gram stays intact.
    """

    error_rate: float = 0.1
    q: int = 8
    passage_chars: int = 256
    min_chars: int = 24
    excerpt_chars: int = 80

    def __post_init__(self):
        if not 1 <= self.q <= min(self.min_chars, self.passage_chars // 2):
            raise ValueError(
                "q must be positive, and at most min_chars and half of passage_chars"
            )
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError("the error rate must be below 1 / q")
        if self.excerpt_chars < self.q:
            raise ValueError("excerpt_chars must be at least q")

    @property
    def rate(self) -> Fraction:
        """The error rate as a fraction, so that alignment scores can be compared exactly."""
        return Fraction(self.error_rate).limit_denominator(10**6)

    def budgets(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each passage size."""
        return np.minimum(
            (sizes * self.error_rate + 1e-9).astype(np.int64), sizes // self.q - 1
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_chars: int = 2**21,
) -> DataFrame:
    """Return one row per matching document and benchmark passage, ignoring case and spacing.

    A full-passage match takes precedence. Otherwise, the match is the excerpt with the most unused
    edit budget that starts in the passage and ends less than ``2 * excerpt_chars`` after it.

    The output has doc_id, text_hash, item_id, the ``passage`` index within its item, and the best
    match's length in the item (passage_chars), ``edits``, ``start`` and ``end`` (code point offsets
    in the document, end exclusive; ties go to the earliest end). The benchmark is broadcast in
    shards of about ``shard_chars``. Documents are scanned once per shard and are not shuffled.

    Null and empty texts never match, on either side. Null ids are reported as null. Duplicate items
    are deduplicated; duplicate documents produce duplicate rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    items = benchmark.select(
        col("item_id").cast("long"), utf8_bytes().alias("text")
    ).distinct()
    passages = materialize(
        items.mapInArrow(lambda batches: _passages(batches, config), _PASSAGE_SCHEMA)
    )
    num_shards = math.ceil(
        (passages.agg(F.sum(length("text"))).first()[0] or 0) / shard_chars
    )
    texts = docs.select(*key_columns(), utf8_bytes().alias("text"))

    def search_shard(shard_id: int) -> DataFrame:
        shard_passages = passages.where(
            pmod(xxhash64(*passages.columns), num_shards) == shard_id
        )
        shard = spark.sparkContext.broadcast(shard_passages.toArrow())
        matches = texts.mapInArrow(
            lambda batches: _search(batches, shard.value, config), _MATCH_SCHEMA
        )
        matches = materialize(matches)
        shard.destroy()
        return matches

    return reduce(
        DataFrame.union, map(search_shard, range(num_shards)), _empty_matches(docs)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    join_key = document_key()
    contaminated_keys = (
        find_contamination(docs, benchmark, **options).select(*join_key).distinct()
    )
    return LookupTable.of(contaminated_keys).join(docs, join_key, "anti")


def _empty_matches(docs: DataFrame) -> DataFrame:
    return docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)


def _case_folding_table() -> np.ndarray:
    """Build a lookup table that lowercases code points and maps whitespace to a space."""
    table = np.arange(_SEPARATOR_CODE_POINT + 1, dtype=np.uint32)
    characters = table[: _MAX_CASED_CODE_POINT + 1].view("U1")
    is_space = np.strings.isspace(characters)
    cased = np.flatnonzero(
        np.strings.isupper(characters) | np.strings.istitle(characters)
    )
    table[cased] = [ord(chr(code).lower()[0]) for code in cased]
    table[np.flatnonzero(is_space)] = _SPACE
    return table


@cache
def _word_char_table() -> np.ndarray:
    """Build a lookup table of word characters: alphanumerics, excluding unspaced scripts."""
    table = np.append(
        np.strings.isalnum(
            np.arange(_SEPARATOR_CODE_POINT, dtype=np.uint32).view("U1")
        ),
        False,
    )
    for start, end in _UNSPACED_SCRIPT_RANGES:
        table[start:end] = False
    return table


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _passages(
    batches: Iterable[pa.RecordBatch], config: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Split items into passages of ``size`` characters; ``text`` includes the trailing overlap."""
    folding_table = _case_folding_table()
    overlap = 2 * config.excerpt_chars - 1
    numeric_fields = {"item_id": pa.int64(), "passage": pa.int32(), "size": pa.int32()}
    schema = pa.schema(numeric_fields | {"text": pa.string(), "is_short": pa.bool_()})
    for batch in batches:
        rows = []
        for item in batch.to_pylist():
            normalized = " ".join(item["text"].decode(errors="replace").split())
            text = (
                folding_table[_code_points(normalized)]
                .astype("<u4")
                .tobytes()
                .decode("utf-32-le")
            )
            if text:
                item["is_short"] = len(text) < config.min_chars
                num_passages = (
                    1
                    if item["is_short"]
                    else math.ceil(len(text) / config.passage_chars)
                )
                spans = pairwise(
                    len(text) * i // num_passages for i in range(num_passages + 1)
                )
                rows += [
                    item
                    | {
                        "passage": i,
                        "size": end - start,
                        "text": text[start : end + overlap],
                    }
                    for i, (start, end) in enumerate(spans)
                ]
        yield pa.RecordBatch.from_pylist(rows, schema)


class _PhraseTrie:
    """Trie for exact matching of short items, with traversal vectorized over word boundaries."""

    def __init__(self, texts: Sequence[str]):
        sizes = np.array([len(text) for text in texts])
        codes = _code_points("".join(texts))
        offsets = sizes_to_offsets(sizes)
        items = np.arange(len(texts))
        nodes = np.zeros(len(texts), np.int64)
        # Per depth: the transitions, the items that end there and their nodes, all sorted by node.
        self._levels = []
        for depth in range(sizes.max()):
            transition_keys = nodes << 32 | codes[offsets[items] + depth]
            transitions, nodes = np.unique(transition_keys, return_inverse=True)
            is_terminal = sizes[items] == depth + 1
            order = np.argsort(nodes[is_terminal])
            self._levels.append(
                (transitions, items[is_terminal][order], nodes[is_terminal][order])
            )
            items = items[~is_terminal]
            nodes = nodes[~is_terminal]

    def matches(self, codes: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
        """Return each item's first match per document, in :meth:`_QGramIndex.matches` format."""
        is_word_char = _word_char_table().take(codes)
        is_boundary = np.append(True, ~(is_word_char[:-1] & is_word_char[1:]))
        starts = np.flatnonzero(
            is_boundary & (codes != _SPACE) & (codes != _SEPARATOR_CODE_POINT)
        )
        best = np.zeros((0, 6), np.int64)
        for batch_start in range(0, len(starts), _CACHE_POSITIONS):
            matches = self._walk(
                codes, starts[batch_start : batch_start + _CACHE_POSITIONS]
            )
            best = _merge_best_matches(
                best, matches[is_boundary[matches[:, -1]]], doc_offsets, Fraction(0)
            )
        return best

    def _walk(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(starts), np.int64)
        matches = []
        for size, (transitions, items, terminal_nodes) in enumerate(self._levels, 1):
            transition_keys = nodes << 32 | codes[starts + size - 1]
            nodes = np.searchsorted(transitions, transition_keys)
            has_transition = transitions.take(nodes, mode="clip") == transition_keys
            nodes = nodes[has_transition]
            starts = starts[has_transition]
            item_offsets = np.searchsorted(terminal_nodes, nodes)
            counts = np.searchsorted(terminal_nodes, nodes, "right") - item_offsets
            match_starts = np.repeat(starts, counts)
            columns = (
                items[expand_ranges(item_offsets, counts)],
                size,
                0,
                match_starts,
                match_starts + size,
            )
            matches.append(np.column_stack(np.broadcast_arrays(*columns)))
        return np.vstack(matches)


class _QGramIndex:
    """Inverted index of passage q-grams. Band b spans ``2 * stride`` diagonals from ``b * stride``."""

    def __init__(self, texts: Sequence[str], sizes: Sequence[int], config: MatchConfig):
        self.sizes = np.array(sizes)
        self.reaches = np.array([len(text) for text in texts])
        self.budgets = config.budgets(self.sizes)
        self.rate = config.rate
        self.stride = int(int(self.reaches.max()) * self.rate) + 1
        self._codes, self._offsets = _code_points("".join(texts)), sizes_to_offsets(
            self.reaches
        )

        self._least = config.excerpt_chars
        excerpt_lengths = np.arange(self._least, 2 * self._least)
        num_segments = (
            excerpt_lengths * self.rate.numerator // self.rate.denominator + 1
        )
        # Reduce q at high error rates so that every matching excerpt has an intact q-gram.
        self.q = min(config.q, int((excerpt_lengths // num_segments).min()))
        self._needed = self.sizes + 1 - self.q * (self.budgets + 1)
        self._needed_in_part = (excerpt_lengths + 1 - self.q * num_segments).min()

        # Hash collisions only inflate hit counts, so they cannot cause false negatives.
        self._slot_bits = min(len(self._codes).bit_length() + 4, 24)
        qgram_counts = self.reaches - self.q + 1
        slots = self._slots(self._codes)[
            expand_ranges(self._offsets[:-1], qgram_counts)
        ]
        order = np.argsort(slots)
        self._passages = np.repeat(np.arange(len(texts)), qgram_counts)[order]
        self._places = expand_ranges(0, qgram_counts)[order]
        self._entries = np.zeros(2**self._slot_bits + 1, np.int32)
        np.add.at(self._entries, slots + 1, 1)
        self._is_used = self._entries[1:] > 0
        np.cumsum(self._entries, out=self._entries)

    def matches(self, codes: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
        """Return the best matches as (document, passage, size, edits, start, end) rows."""
        best = np.zeros((0, 6), np.int64)
        passage_bands, excerpt_bands = self.candidates(codes)
        for batch_start in range(0, len(passage_bands), _BANDS_PER_BATCH):
            for matches in self.align(
                codes, passage_bands[batch_start : batch_start + _BANDS_PER_BATCH]
            ):
                best = _merge_best_matches(best, matches, doc_offsets, self.rate)
        for matches in self.excerpts(
            codes, excerpt_bands, doc_offsets, best[:, 1] << 32 | best[:, 0]
        ):
            best = _merge_best_matches(best, matches, doc_offsets, self.rate)
        return best

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) - self.q + 1, 0), np.uint32)
        for offset in range(self.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> 32 - self._slot_bits

    def _hit_cells(self, codes: np.ndarray, chunk_start: int) -> Iterator[np.ndarray]:
        """Yield a packed ``passage << 32 | half_band`` key per q-gram hit, in bounded batches."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self._is_used.take(slots))
        posting_starts = self._entries[slots[positions]]
        counts = self._entries[slots[positions] + 1] - posting_starts
        batch_starts = np.flatnonzero(
            run_start_mask(np.cumsum(counts) // _HITS_PER_BATCH)
        )
        for start, end in pairwise([*batch_starts, len(positions)]):
            hits = expand_ranges(posting_starts[start:end], counts[start:end])
            text_positions = np.repeat(
                positions[start:end] + chunk_start, counts[start:end]
            )
            yield self._passages[hits] << 32 | (
                text_positions - self._places[hits]
            ) // self.stride

    def candidates(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bands that meet the q-gram threshold for full passages and for excerpts.

        Each band is encoded as ``passage << 32 | band``.
        """
        overlap = int(self.reaches.max()) + 2 * self.stride
        passage_bands = [np.zeros(0, np.int64)]
        excerpt_bands = [np.zeros(0, np.int64)]
        # Chunks overlap enough that all hits of a band fall within a single chunk.
        for chunk_start in range(0, len(codes), _CACHE_POSITIONS):
            chunk = codes[chunk_start : chunk_start + _CACHE_POSITIONS + overlap]
            cells, counts = _count_values(self._hit_cells(chunk, chunk_start))
            next_counts = np.append(np.where(np.diff(cells) == 1, counts[1:], 0), 0)
            thresholds = self._needed[cells >> 32], self._needed_in_part
            for bands, min_hits in zip((passage_bands, excerpt_bands), thresholds):
                bands += [
                    cells[counts + next_counts >= min_hits],
                    cells[counts >= min_hits] - 1,
                ]
        return np.unique(np.concatenate(passage_bands)), np.unique(
            np.concatenate(excerpt_bands)
        )

    def align(self, codes: np.ndarray, bands: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (passage, size, edits, start, end) rows for banded alignments within budget.

        All bands advance together, one passage character at a time. Each cell is encoded as
        ``edits * width + start_diagonal``.
        """
        width = 2 * self.stride
        diagonals = np.arange(width, dtype=np.int32)
        passages = bands >> 32
        band_starts = (bands & 0xFFFFFFFF) * self.stride
        cells = np.tile(diagonals, (len(bands), 1))
        windows = np.lib.stride_tricks.sliding_window_view(codes, width)
        row = 0
        while len(cells):
            mismatches = (
                windows[band_starts + row]
                != self._codes[self._offsets[passages] + row, None]
            )
            prev_cells = cells
            cells = cells + mismatches * np.int32(width)
            np.minimum(cells[:, :-1], prev_cells[:, 1:] + width, out=cells[:, :-1])
            cells = (
                np.minimum.accumulate(cells - diagonals * width, axis=1)
                + diagonals * width
            )
            row += 1

            within_budget = cells < (self.budgets[passages, None] + 1) * width
            is_done = self.sizes[passages] == row
            if is_done.any():
                band, end_diag = np.nonzero(within_budget & is_done[:, None])
                edits, start_diag = np.divmod(cells[band, end_diag], width)
                matched = passages[band]
                starts = band_starts[band] + start_diag
                ends = band_starts[band] + row + end_diag
                yield np.column_stack(
                    [matched, self.sizes[matched], edits, starts, ends]
                )
            is_active = within_budget.any(axis=1) & ~is_done
            cells = cells[is_active]
            passages = passages[is_active]
            band_starts = band_starts[is_active]

    def excerpts(
        self,
        codes: np.ndarray,
        bands: np.ndarray,
        doc_offsets: np.ndarray,
        matched_keys: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the best excerpt per band and document, in the row format of :meth:`align`.

        ``doc_offsets`` holds the document boundaries. Pairs listed in ``matched_keys``, encoded as
        ``passage << 32 | document``, are skipped.
        """
        width = 2 * self.stride
        bands = bands[self.reaches[bands >> 32] >= self._least]
        bands = bands[np.argsort(self.reaches[bands >> 32])]
        passages = bands >> 32
        band_starts = (bands & 0xFFFFFFFF) * self.stride
        band_ends = band_starts + self.reaches[passages] + width
        first_docs, last_docs = np.searchsorted(
            doc_offsets[1:-1], [band_starts, band_ends], "right"
        )
        counts = last_docs - first_docs + 1
        candidates = np.vstack(
            [
                np.repeat([passages, band_starts], counts, axis=1),
                expand_ranges(first_docs, counts),
            ]
        )
        candidates = candidates[
            :, ~np.isin(candidates[0] << 32 | candidates[2], matched_keys)
        ]

        for batch_start in range(0, candidates.shape[1], _CACHE_BANDS):
            passages, band_starts, doc_indices = candidates[
                :, batch_start : batch_start + _CACHE_BANDS
            ]
            rows = np.arange(self.reaches[passages].max())[:, None]
            passage_codes = self._codes.take(
                self._offsets[passages] + rows, mode="clip"
            )
            positions = band_starts + np.arange(len(rows) + width - 1)[:, None]
            in_doc = (doc_offsets[doc_indices] <= positions) & (
                positions < doc_offsets[doc_indices + 1]
            )
            windows = np.where(
                in_doc, codes.take(positions, mode="clip"), _SEPARATOR_CODE_POINT
            )
            windows = np.lib.stride_tricks.sliding_window_view(windows, width, axis=0)
            is_candidate_end = self._may_end(passage_codes, windows)
            is_candidate_end &= (self._least <= rows + 1) & (
                rows < self.reaches[passages]
            )
            matches = []
            for band in np.flatnonzero(is_candidate_end.any(axis=0)):
                mismatches = windows[:, band].T != passage_codes[:, band]
                end_rows = np.flatnonzero(is_candidate_end[:, band]) + 1
                if best := self._best_excerpt(
                    mismatches, self.sizes[passages[band]], end_rows
                ):
                    size, edits, *span = best
                    matches.append(
                        [
                            passages[band],
                            size,
                            edits,
                            *(band_starts[band] + np.array(span)),
                        ]
                    )
            if matches:
                yield np.array(matches)

    def _may_end(self, passage_codes: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return a mask of the passage positions where an excerpt can end, for each band.

        Local alignment scores +1 per character and ``-edit_cost`` per edit. Every excerpt within
        the error rate reaches a minimum score, which filters out chance matches of a few words.
        """
        edit_cost, (num_rows, num_bands, width) = min(3, self.q), windows.shape
        cells = np.zeros(
            (width, num_bands), np.min_scalar_type(-num_rows - edit_cost * (width + 1))
        )
        zeros = np.zeros_like(cells)
        scores = np.zeros((num_rows, num_bands), cells.dtype)
        for row in range(num_rows):
            cells = np.minimum(
                _next_alignment_row(
                    cells, windows[row].T != passage_codes[row], edit_cost
                )
                - 1,
                zeros,
            )
            scores[row] = -cells.min(axis=0)
        return scores >= math.ceil(self._least * (1 - edit_cost * self.rate))

    def _best_excerpt(
        self, mismatches: np.ndarray, passage_size: int, end_rows: np.ndarray
    ) -> tuple | None:
        """Return (size, edits, start, end) of the best excerpt within the error rate, or None.

        The excerpt must start before row ``passage_size`` and end at one of ``end_rows``. It is
        aligned as a prefix of any length followed by a suffix of the minimum excerpt length. Each
        cell encodes the edits in excess of the error rate, in multiples of ``scale``, plus the
        index of the cell where its alignment started.
        """
        width, scale = len(mismatches), mismatches.size
        rate_num, rate_den = self.rate.as_integer_ratio()
        prefixes = [np.arange(width)]
        suffix_starts = end_rows - self._least
        for row in range(1, suffix_starts[-1] + 1):
            cells = (
                _next_alignment_row(
                    prefixes[-1], mismatches[:, row - 1], rate_den * scale
                )
                - rate_num * scale
            )
            prefixes.append(
                np.minimum(cells, prefixes[0] + row * width)
                if row < passage_size
                else cells
            )
        cells = np.column_stack(prefixes).take(suffix_starts, axis=1)
        for row in range(self._least):
            cells = (
                _next_alignment_row(
                    cells,
                    mismatches.take(suffix_starts + row, axis=1),
                    rate_den * scale,
                )
                - rate_num * scale
            )

        end_diag, column = np.nonzero(cells < scale)
        if not len(end_diag):
            return None
        excess, start_cells = np.divmod(cells[end_diag, column], scale)
        start_rows, start_diag = np.divmod(start_cells, width)
        sizes = end_rows[column] - start_rows
        starts = start_rows + start_diag
        ends = end_rows[column] + end_diag
        best = np.lexsort([starts, -sizes, ends, excess])[0]
        return (
            sizes[best],
            (excess[best] + sizes[best] * rate_num) // rate_den,
            starts[best],
            ends[best],
        )


def _next_alignment_row(
    prev_cells: np.ndarray, mismatches: np.ndarray, edit_cost: int
) -> np.ndarray:
    """Compute the next row of the banded alignments, with diagonals along the first axis."""
    cells = prev_cells + mismatches * prev_cells.dtype.type(edit_cost)
    np.minimum(cells[:-1], prev_cells[1:] + edit_cost, out=cells[:-1])
    shift = 1
    while shift < len(cells):
        np.minimum(cells[shift:], cells[:-shift] + shift * edit_cost, out=cells[shift:])
        shift *= 2
    return cells


def _count_values(batches: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values across all batches and their counts."""
    values = np.zeros(0, np.int64)
    counts = np.zeros(0, np.int64)
    for batch in batches:
        new_values, new_counts = np.unique(batch, return_counts=True)
        values = np.append(values, new_values)
        counts = np.append(counts, new_counts)
        if len(values) > len(new_values):
            values, groups = np.unique(values, return_inverse=True)
            counts = np.bincount(groups, counts).astype(np.int64)
    return values, counts


def _search(
    batches: Iterable[pa.RecordBatch], passages: pa.Table, config: MatchConfig
) -> Iterator[pa.RecordBatch]:
    if not len(passages):
        return
    is_short = passages["is_short"].to_numpy()
    short_passages = passages.filter(is_short)
    long_passages = passages.filter(~is_short)
    matchers = (
        [(_PhraseTrie(short_passages["text"].to_pylist()), short_passages)]
        if len(short_passages)
        else []
    )
    separator = padding = "_"
    if len(long_passages):
        index = _QGramIndex(
            long_passages["text"].to_pylist(), long_passages["size"].to_pylist(), config
        )
        matchers.append((index, long_passages))
        # Sized so that no alignment within budget crosses a separator and no band overruns the padding.
        separator = "_" * index.stride
        padding = "_" * (int(index.reaches.max()) + 4 * index.stride)
    folding_table = _case_folding_table()
    for batch in batches:
        texts = [text.decode(errors="replace") for text in batch["text"].to_pylist()]
        sizes = np.array([len(text) for text in texts], np.int64)
        doc_starts = sizes_to_offsets(sizes + len(separator))[:-1] + len(padding)
        codes = folding_table.take(
            _code_points(f"{padding}{separator.join(texts)}{padding}")
        )
        codes[: len(padding)] = codes[-len(padding) :] = _SEPARATOR_CODE_POINT
        codes[np.add.outer(doc_starts + sizes, np.arange(len(separator)))] = (
            _SEPARATOR_CODE_POINT
        )
        is_space = codes == _SPACE
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        codes = np.delete(codes, extra_spaces)
        deletion_offsets = extra_spaces - np.arange(len(extra_spaces))

        doc_offsets = np.append(
            doc_starts - np.searchsorted(extra_spaces, doc_starts), len(codes)
        )
        for matcher, matcher_passages in matchers:
            best = matcher.matches(codes, doc_offsets)
            doc_indices, passage_indices, lengths, edits = best[:, :4].T
            spans = best[:, 4:] + np.searchsorted(
                deletion_offsets, best[:, 4:], "right"
            )
            starts, ends = (
                (spans - doc_starts[doc_indices, None])
                .clip(0, sizes[doc_indices, None])
                .T
            )

            columns = {
                name: batch[name].take(doc_indices) for name in ("doc_id", "text_hash")
            }
            columns |= {
                name: matcher_passages[name].take(passage_indices)
                for name in ("item_id", "passage")
            }
            columns["passage_chars"] = lengths.astype(np.int32)
            columns |= {"edits": edits.astype(np.int32), "start": starts, "end": ends}
            yield from pa.table(columns).to_batches()


def _merge_best_matches(
    best: np.ndarray, new: np.ndarray, doc_offsets: np.ndarray, rate: Fraction
) -> np.ndarray:
    """Assign new matches to documents and merge them, keeping the best per document and passage."""
    matches = np.vstack(
        [best, np.column_stack([np.searchsorted(doc_offsets, new[:, -1]) - 1, new])]
    )
    doc_indices, passages, sizes, edits, starts, ends = matches.T
    excess = edits * rate.denominator - sizes * rate.numerator
    order = np.lexsort([starts, -sizes, ends, excess, passages, doc_indices])
    return matches[
        order[run_start_mask(doc_indices[order]) | run_start_mask(passages[order])]
    ]

"""Blockwise suffix sorting with a difference-cover sample (Kärkkäinen, 2007).

For any two positions there is a shift below ``PERIOD`` that moves both onto sampled positions.
Once the sampled suffixes are ranked, comparing two suffixes takes at most ``PERIOD`` bytes and one
pair of ranks, regardless of the length of their common prefix. Buckets can then be sorted
independently, so only the sample and one bucket need to be in working memory.
"""

from collections.abc import Iterator

import numpy as np

from lakelore.llm.arrays import uint64_windows, run_start_mask

# A minimum difference cover: every residue modulo the period is a difference of two members.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)


class _PartialSuffixOrder:
    """Partially sorted suffixes, stored as groups of ties that are refined incrementally."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self.opens = run_start_mask(np.zeros(len(positions), bool))
        self._tied = np.arange(len(positions) if len(positions) > 1 else 0)

    @property
    def has_ties(self) -> bool:
        return len(self._tied) > 0

    def tied(self) -> np.ndarray:
        """Return the positions of the suffixes that are still tied."""
        return self.positions[self._tied]

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied suffix: the middle element of its group."""
        starts = np.flatnonzero(self.opens[self._tied])
        sizes = np.diff(starts, append=len(self._tied))
        return np.repeat(self.tied()[starts + sizes // 2], sizes)

    def split(self, keys: np.ndarray, key_bits: int) -> None:
        """Break ties within each group using an additional sort key."""
        groups = np.cumsum(self.opens[self._tied], dtype=np.uint64) - 1
        keys = groups << key_bits | keys.astype(np.uint64)
        order = np.argsort(keys)
        is_group_start = run_start_mask(keys[order])
        self.positions[self._tied], self.opens[self._tied] = (
            self.tied()[order],
            is_group_start,
        )
        self._tied = self._tied[~(is_group_start & np.roll(is_group_start, -1))]


def _sort_by_prefix(words: np.ndarray, positions: np.ndarray) -> _PartialSuffixOrder:
    """Sort suffixes by their first ``PERIOD`` bytes, using as many per pass as fit in a key."""
    order = _PartialSuffixOrder(positions)
    offset = 0
    step = 8
    while order.has_ties and offset < PERIOD:
        order.split(words[order.tied() + offset] >> 64 - 8 * step, 8 * step)
        offset += step
        step = min((64 - len(positions).bit_length()) // 8, PERIOD - offset)
    return order


class _CoverSample:
    """Ranks of the suffixes whose position modulo the period is in the difference cover."""

    def __init__(self, words: np.ndarray, size: int):
        self._size = size
        self._slots = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD)) % len(
            DIFFERENCE_COVER
        )
        in_cover = np.isin(
            np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD,
            DIFFERENCE_COVER,
        )
        self._shifts = np.argmax(in_cover[:, None] & in_cover[None, :], axis=2)

        sampled = np.add.outer(np.arange(0, size, PERIOD), DIFFERENCE_COVER).ravel()
        self._ranks = np.zeros(len(sampled), np.int64)
        order = _sort_by_prefix(words, sampled[sampled < size])
        prefix_length = PERIOD
        self._ranks[self._index(order.positions)] = np.cumsum(order.opens)
        # Prefix doubling stays within the sample, since it shifts by multiples of the period.
        while order.has_ties:
            order.split(self._rank(order.tied(), prefix_length), size.bit_length() + 1)
            self._ranks[self._index(order.positions)] = np.cumsum(order.opens)
            prefix_length *= 2

    def _index(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + self._slots[positions % PERIOD]
        )

    def _rank(self, positions: np.ndarray, shift: np.ndarray | int) -> np.ndarray:
        """Return sort keys for the suffixes at ``positions + shift``.

        Past the end of the text, shorter suffixes sort first.
        """
        ranks = self._ranks.take(self._index(positions + shift), mode="clip")
        return np.where(
            positions + shift < self._size, self._size + ranks, self._size - positions
        )

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first ``PERIOD`` bytes; return -1, 0 or 1."""
        shift = self._shifts[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left, shift) - self._rank(right, shift))


def iter_sorted_buckets(
    text: bytes, positions: np.ndarray, bucket_size: int = 2**16
) -> Iterator[np.ndarray]:
    """Yield the suffix array for the given positions of ``text``, one bucket at a time.

    Suffixes are range-partitioned by their first eight bytes into buckets of about ``bucket_size``.
    """
    words = uint64_windows(text, ">", spare=PERIOD)
    sample = _CoverSample(words, len(text))
    prefixes = words[positions].astype(np.uint64)
    samples_per_bucket = min(bucket_size, 32)
    splitters = np.unique(
        np.sort(prefixes[:: bucket_size // samples_per_bucket])[
            samples_per_bucket::samples_per_bucket
        ]
    )
    buckets = np.searchsorted(splitters, prefixes, "right")
    for bucket in range(len(splitters) + 1):
        order = _sort_by_prefix(words, positions[buckets == bucket])
        # Run a vectorized quicksort over all groups of ties at once.
        while order.has_ties:
            order.split(sample.compare(order.tied(), order.pivots()) + 1, 2)
        yield order.positions

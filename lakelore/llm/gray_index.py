"""A hierarchical index for Hamming distance over fingerprints in Gray order (Tang et al., 2015).

Fingerprints that are adjacent in Gray order differ in few bits. Each tree node stores the bits
common to all its fingerprints, excluding those already stored by an ancestor. A search accumulates
the Hamming distance as it descends and prunes a subtree once the distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lakelore.llm.arrays import expand_ranges, run_start_mask

_FANOUT = 4
_VISITS_PER_BATCH = 2**16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class _TreeLevel(NamedTuple):
    """The nodes at one tree level. Node n's children are ``range(children[n], children[n + 1])``."""

    first_leaves: np.ndarray
    masks: np.ndarray
    patterns: np.ndarray
    children: np.ndarray


class GrayIndex:
    """An index with one tree per group. ``fingerprints`` holds the leaves in tree order."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        order = np.lexsort([gray_rank(fingerprints), groups])
        self.fingerprints = fingerprints[order]
        is_group_start = run_start_mask(groups[order])
        self._roots = np.cumsum(is_group_start) - 1
        rank_in_group = (
            np.arange(len(order)) - np.flatnonzero(is_group_start)[self._roots]
        )

        widths = [1]
        while widths[-1] <= rank_in_group.max():
            widths.append(widths[-1] * _FANOUT)
        self._levels = []
        ancestor_masks = np.zeros(len(order), np.uint64)
        for width in reversed(widths):
            starts = np.flatnonzero(rank_in_group % width == 0)
            common_ones = np.bitwise_and.reduceat(self.fingerprints, starts)
            common_bits = ~(
                common_ones ^ np.bitwise_or.reduceat(self.fingerprints, starts)
            )
            masks = common_bits & ~ancestor_masks[starts]
            offsets = np.append(starts, len(order))
            child_starts = np.flatnonzero(rank_in_group % max(width // _FANOUT, 1) == 0)
            self._levels.append(
                _TreeLevel(
                    starts,
                    masks,
                    common_ones & masks,
                    np.searchsorted(child_starts, offsets),
                )
            )
            ancestor_masks = np.repeat(common_bits, np.diff(offsets))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (leaf, earlier leaf) pairs in the same group within ``max_distance``."""
        leaves = np.arange(len(self.fingerprints))
        return self._descend(
            0, leaves, self._roots, np.full(len(leaves), max_distance, np.int8)
        )

    def _descend(
        self,
        depth: int,
        leaves: np.ndarray,
        nodes: np.ndarray,
        distance_budgets: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        level = self._levels[depth]
        for start in range(0, len(leaves), _VISITS_PER_BATCH):
            batch = slice(start, start + _VISITS_PER_BATCH)
            leaf, node = leaves[batch], nodes[batch]
            differing_bits = (
                self.fingerprints[leaf] & level.masks[node] ^ level.patterns[node]
            )
            remaining = distance_budgets[batch] - np.bitwise_count(differing_bits).view(
                np.int8
            )
            is_candidate = (remaining >= 0) & (level.first_leaves[node] < leaf)
            leaf = leaf[is_candidate]
            node = node[is_candidate]
            remaining = remaining[is_candidate]
            if depth + 1 == len(self._levels):
                yield leaf, node
            else:
                child_counts = level.children[node + 1] - level.children[node]
                children = expand_ranges(level.children[node], child_counts)
                yield from self._descend(
                    depth + 1,
                    leaf.repeat(child_counts),
                    children,
                    remaining.repeat(child_counts),
                )

    def components(self, max_distance: int) -> np.ndarray:
        """Label each leaf with the lowest leaf index in its connected component of close pairs."""
        roots = np.arange(len(self.fingerprints))
        for src, dst in self.close_pairs(max_distance):
            while (needs_merge := roots[src] != roots[dst]).any():
                src = roots[src[needs_merge]]
                dst = roots[dst[needs_merge]]
                np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
                while not np.array_equal(next_roots := roots[roots], roots):
                    roots = next_roots
        return roots

"""Small NumPy idioms for runs, ranges and groups, used inside tasks."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where consecutive pieces of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + size - 1``, one after another."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_minima(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The least value of each group, for groups that are numbered from 0 without gaps."""
    minima = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, groups, values)
    return minima


def uint64_windows(data: bytes, byte_order: str = "<", spare: int = 0) -> np.ndarray:
    """For each position, the eight bytes from there on as one number; zeros follow the data.

    ``spare`` further positions can be read beyond the end.
    """
    padded = data + bytes(spare + 8)
    return np.ndarray((len(data) + spare,), f"{byte_order}u8", padded, strides=(1,))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits mixed, one to one."""
    mixed = (values ^ values >> 32) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> 29


def merge_windows_into_spans(
    starts: np.ndarray, length: int, offsets: np.ndarray
) -> pa.ListArray:
    """Merge windows of one length into maximal spans, listed per document.

    ``starts`` are ascending positions in the concatenated documents, which begin at ``offsets``.
    Spans count from the start of their document, and their ends are exclusive.
    """
    owners = np.searchsorted(offsets, starts, "right") - 1
    opens = run_start_mask(owners)
    opens[1:] |= np.diff(starts) > length
    origins = offsets[owners[opens]]
    spans = pa.StructArray.from_arrays(
        [starts[opens] - origins, starts[np.roll(opens, -1)] + length - origins],
        ["start", "end"],
    )
    first_spans = np.searchsorted(owners[opens], np.arange(len(offsets)))
    return pa.ListArray.from_arrays(first_spans.astype(np.int32), spans)

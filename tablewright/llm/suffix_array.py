"""Find maximal repeats in short byte strings using an enhanced suffix array.

The longest common prefix (LCP) intervals of the array form a tree that can be traversed in one pass
with a stack (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays",
2004). Each node's prefix is right-maximal. If the bytes preceding its suffixes also differ, the
prefix is a maximal repeat and the interval lists all of its occurrences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm import arrays


class Occurrences(NamedTuple):
    """Locations of repeated substrings, sorted by repeat id."""

    repeats: np.ndarray
    strings: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray


def byte_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a byte matrix with one row per start offset, and a mask of bytes within each length."""
    width = int(lengths.max()) + 1
    padded = np.concatenate(
        [data[starts.min() : starts.max() + width], np.zeros(width, np.uint8)]
    )
    rows = sliding_window_view(padded, width)[starts - starts.min()]
    return rows, np.arange(width) < lengths[:, None]


def _sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the suffix sort order and the LCP array, which is zero-padded at both ends."""
    rows, valid_mask = byte_rows(data, starts, lengths)
    rows *= valid_mask
    order = np.argsort(lengths.astype(np.min_scalar_type(rows.shape[1])), kind="stable")
    order = order[
        np.argsort(rows[order].view(f"S{rows.shape[1]}").ravel(), kind="stable")
    ]
    rows, lengths = rows[order], lengths[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, np.concatenate([[0], lcp, [0]])


def _lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return ``(depth, start, end)`` for each non-root internal node of the LCP interval tree."""
    intervals, stack = [], [(0, 0)]
    change_points = np.flatnonzero(np.diff(lcp)) + 1
    for boundary, depth in zip(change_points.tolist(), lcp[change_points].tolist()):
        start = boundary - 1
        while depth < stack[-1][0]:
            node_depth, start = stack.pop()
            intervals.append((node_depth, start, boundary))
        if depth > stack[-1][0]:
            stack.append((depth, start))
    return np.array(intervals, np.int64).reshape(-1, 3)


def maximal_repeats(
    strings: pa.Array,
    suffix_counts: np.ndarray,
    is_repeated: np.ndarray,
    min_length: int,
) -> Occurrences:
    """Find maximal repeats of at least ``min_length`` bytes in an array of distinct strings.

    Only the ``suffix_counts`` longest suffixes of each string are indexed. A string flagged in
    ``is_repeated`` represents multiple identical copies. String boundaries never match anything.
    """
    data, bounds = arrays.flat_bytes(strings)
    string_ids = arrays.segment_ids(suffix_counts)
    offsets = arrays.concat_ranges(0, suffix_counts)
    starts = bounds[string_ids] + offsets
    order, lcp = _sort_suffixes(data, starts, bounds[string_ids + 1] - starts)
    string_ids = string_ids[order]
    offsets = offsets[order]
    starts = starts[order]
    lengths = bounds[string_ids + 1] - starts

    # A duplicated string is indexed only once, so a single suffix (a leaf) can also be a repeat.
    leaves = np.flatnonzero(
        is_repeated[string_ids] & (lengths > np.maximum(lcp[:-1], lcp[1:]))
    )
    internal_nodes = _lcp_intervals(np.where(lcp >= min_length, lcp, 0))
    leaf_nodes = np.column_stack([lengths[leaves], leaves, leaves + 1])
    depths, left, right = np.vstack([internal_nodes, leaf_nodes]).T

    prev_bytes = np.where(offsets > 0, data[starts - 1].astype(np.int16), -1)
    change_counts = arrays.lengths_to_offsets(prev_bytes[1:] != prev_bytes[:-1])
    is_maximal = (prev_bytes[left] < 0) | (
        change_counts[right - 1] > change_counts[left]
    )
    depths, left, sizes = (
        depths[is_maximal],
        left[is_maximal],
        (right - left)[is_maximal],
    )
    repeat_ids = arrays.segment_ids(sizes)
    suffix_ids = arrays.concat_ranges(left, sizes)
    return Occurrences(
        repeat_ids, string_ids[suffix_ids], offsets[suffix_ids], depths[repeat_ids]
    )

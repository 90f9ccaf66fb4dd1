"""Suffix array and longest common prefix (LCP) array construction in NumPy."""

from __future__ import annotations

import numpy as np

from lakemart.llm.arrays import run_start_mask, stable_argsort
from lakemart.llm.text import sliding_uint64


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. ``symbols`` must be small non-negative integers.

    Uses prefix doubling as in Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes that share their
    first ``depth`` symbols form a group. Each pass sorts only groups of two or more, keyed by the rank of the
    suffix ``depth`` symbols ahead, which doubles the depth.
    """
    size = len(symbols)
    keys, depth = _pack_leading_symbols(symbols)
    order = np.empty(size, np.int64)
    # A suffix's rank is the 1-based position of its group's first slot in the order. The empty suffix has rank 0.
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        key_order = stable_argsort(keys)
        order[slots] = suffixes = suffixes[key_order]
        is_group_start = run_start_mask(keys[key_order])
        ranks[suffixes] = new_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        unsorted_idx = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots = slots[unsorted_idx]
        suffixes = suffixes[unsorted_idx]
        keys = (
            new_ranks[unsorted_idx] * (size + 1)
            + ranks[np.minimum(suffixes + depth, size)]
        )
        depth *= 2
    return order


def _pack_leading_symbols(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit into one sort key. Return the keys and the symbols per key."""
    dense_ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    base = int(dense_ranks.max(initial=1)) + 1
    keys, depth = dense_ranks.copy(), 1
    while base ** (depth + 1) < 2 ** (63 - len(symbols).bit_length()):
        keys *= base
        keys[:-depth] += dense_ranks[depth:]
        depth += 1
    return keys, depth


def common_prefix_lengths(
    data: np.ndarray,
    order: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    max_length: int,
) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor, capped at ``max_length`` bytes.

    Only the ``counts[i]`` suffixes beginning at each ``starts[i]`` are evaluated; the others get -1. ``data`` must
    end in a separator byte that is not among the first ``max_length`` bytes of any evaluated suffix.

    Uses the algorithm of Kasai et al. (2001): the LCP drops by at most one from one text position to the next,
    so comparison resumes from that length. All ranges are processed in lockstep, eight bytes per comparison.
    """
    packed_bytes = sliding_uint64(data)
    predecessors = np.empty(len(data), np.int64)
    predecessors[order] = np.append(len(data) - 1, order[:-1])
    lcp = np.full(len(data), -1, np.int32)
    suffixes = starts
    ends = starts + counts
    match_lengths = np.zeros(len(starts), np.int64)
    while (is_pending := suffixes < ends).any():
        suffixes = suffixes[is_pending]
        ends = ends[is_pending]
        match_lengths = match_lengths[is_pending]
        prev_suffixes = predecessors[suffixes]
        active_idx = np.arange(len(suffixes))
        while len(active_idx):
            offsets = match_lengths[active_idx]
            diff_bits = (
                packed_bytes[suffixes[active_idx] + offsets]
                ^ packed_bytes[prev_suffixes[active_idx] + offsets]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            match_lengths[active_idx] = offsets = np.minimum(
                offsets + equal_bytes, max_length
            )
            active_idx = active_idx[(equal_bytes == 8) & (offsets < max_length)]
        lcp[suffixes] = match_lengths
        suffixes = suffixes + 1
        match_lengths = np.maximum(match_lengths - 1, 0)
    return lcp[order]

"""Partition signatures for exact Jaccard joins.

Implements Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Similar sets differ in at most H elements. Hash-partition the elements into segments and assign
segment i a level v(i) of 0, 1 or 2, with the levels summing to H + 1. By the pigeonhole principle, the two sets
differ in fewer than v(i) elements in some segment: they either match exactly there or differ by one deletion.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from lakemart.llm.arrays import (
    factorize,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    hash_to_range,
    stable_argsort,
)


def candidate_size_bounds(
    sizes: np.ndarray, max_overlap: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum size of a similar set, given at most ``max_overlap`` shared elements."""
    numer, denom = threshold.as_integer_ratio()
    return (
        np.maximum(-(-sizes * numer // denom), 1),
        max_overlap * (numer + denom) // numer - sizes,
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers [2 ** (b - 1), 2 ** b)."""
    return np.frexp(sizes)[1].astype(np.int64)


class Signatures:
    """Segment signatures followed by one-deletion signatures for a batch of sets, as parallel ``keys`` and ``rows``.

    ``elements`` holds the hashes of ``counts`` elements per set. The remaining ``sizes - counts`` elements must be
    unique to their set: each is a known difference, which reduces the number of levels required.

    Each set is indexed in its own size band and probes every eligible band for candidates no larger than itself.
    """

    def __init__(
        self,
        elements: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        numer, denom = threshold.as_integer_ratio()
        self.smallest, max_sizes = candidate_size_bounds(sizes, counts, threshold)
        self.largest = np.minimum(max_sizes, sizes)
        n_bands = np.where(
            self.smallest <= self.largest,
            _size_band(self.largest) - _size_band(self.smallest) + 1,
            0,
        )

        # A layout is a (set, band) pair: one set partitioned into that band's segments.
        row = segment_ids(n_bands)
        band = concat_ranges(_size_band(self.smallest), n_bands)
        n_segments = (3 * (denom - numer) << band) // (5 * numer) + 3
        max_diffs = (
            (sizes[row] + np.minimum(self.largest[row], (1 << band) - 1))
            * (denom - numer)
            // (denom + numer)
        )
        self._levels_needed = max_diffs - (sizes - counts)[row] + 1
        self._first_segment = lengths_to_offsets(n_segments)
        self._layout = segment_ids(n_segments)

        layout = segment_ids(counts[row])
        members = elements[concat_ranges(lengths_to_offsets(counts)[row], counts[row])]
        self._segment = self._first_segment[layout] + hash_to_range(
            members, n_segments[layout]
        )
        # Signatures are sums of hashes, so deleting an element only takes a subtraction.
        hash_sums = mix64(concat_ranges(band << 32, n_segments))
        member_hashes = mix64(members)
        np.add.at(hash_sums, self._segment, member_hashes)
        self.keys = mix64(
            np.concatenate([hash_sums, hash_sums[self._segment] - member_hashes])
        )

        key_layouts = np.concatenate([self._layout, layout])
        self.rows = row[key_layouts]
        self.indexed = (
            (self.largest == sizes)[row] & (band == _size_band(sizes)[row])
        )[key_layouts]
        is_segment = np.arange(len(key_layouts)) < len(hash_sums)
        # Segments and deletions are indexed in separate inverted lists.
        self.lists = np.where(is_segment, self.keys, ~self.keys)
        self.weights = {
            "segments": self.indexed & is_segment,
            "deletions": self.indexed & ~is_segment,
        }

    def probes(
        self, segments: np.ndarray, deletions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature index and inverted list key of each probe, given both list lengths for every key."""
        n_segments = len(self._layout)
        exact_cost = segments[:n_segments].astype(np.int64) - self.indexed[:n_segments]
        deletion_cost = deletions[:n_segments] + np.bincount(
            self._segment, segments[n_segments:], n_segments
        ).astype(np.int64)
        level = self._allocate(exact_cost, deletion_cost)
        probe_mask = np.concatenate(
            [
                (level > 0) & (exact_cost > 0),
                (level[self._segment] == 2) & (segments[n_segments:] > 0),
            ]
        )
        segment_probes = np.flatnonzero(probe_mask)
        deletion_probes = np.flatnonzero((level == 2) & (deletions[:n_segments] > 0))
        return np.append(segment_probes, deletion_probes), np.append(
            self.keys[segment_probes], ~self.keys[deletion_probes]
        )

    def _allocate(self, first_cost: np.ndarray, second_cost: np.ndarray) -> np.ndarray:
        """Allocate each layout's cheapest levels. Level 2 requires level 1, so average their costs if it is cheaper."""
        total_cost = first_cost + second_cost
        costs = np.column_stack(
            [
                np.minimum(2 * first_cost, total_cost),
                np.maximum(2 * second_cost, total_cost),
            ]
        ).ravel()
        layout = np.repeat(self._layout, 2)
        selected = np.empty(len(costs), bool)
        rank = np.arange(len(costs)) - 2 * self._first_segment[layout]
        selected[stable_argsort(layout * (costs.max(initial=0) + 1) + costs)] = (
            rank < self._levels_needed[layout]
        )
        return selected.reshape(-1, 2).sum(axis=1)

    def candidates(self) -> np.ndarray:
        """Return a boolean matrix where (i, j) marks set j as a candidate for set i. Suits up to a few thousand sets."""
        n_sets = len(self.smallest)
        key_ids, _ = factorize(self.keys)
        list_lengths = {
            name: np.bincount(key_ids, mask).astype(np.int64)[key_ids]
            for name, mask in self.weights.items()
        }
        probe_idx, list_keys = self.probes(**list_lengths)
        probed_lists, probe_to_list = np.unique(
            2 * key_ids[probe_idx] + (list_keys != self.keys[probe_idx]),
            return_inverse=True,
        )
        # Store each probed list as a bitmap row, so the cost of a probe is independent of list length.
        list_to_row = np.full(2 * len(key_ids), -1)
        list_to_row[probed_lists] = np.arange(len(probed_lists))
        posting_rows = np.where(
            self.indexed, list_to_row[2 * key_ids + (self.lists != self.keys)], -1
        )
        index = build_bit_matrix(
            posting_rows[posting_rows >= 0],
            self.rows[posting_rows >= 0],
            len(probed_lists),
            n_sets,
        )
        matches = np.zeros((n_sets, index.shape[1]), np.uint64)
        probe_order = stable_argsort(self.rows[probe_idx])
        probe_rows, starts = np.unique(
            self.rows[probe_idx][probe_order], return_index=True
        )
        matches[probe_rows] = np.bitwise_or.reduceat(
            index[probe_to_list[probe_order]], starts
        )
        return np.unpackbits(
            matches.view(np.uint8), axis=1, count=n_sets, bitorder="little"
        ).view(bool)


def build_bit_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    """Build a matrix with the given bits set, packing 64 columns per word."""
    matrix = np.zeros((height, width // 64 + 1), np.uint64)
    bits = np.uint64(1) << (columns & 63).view(np.uint64)
    np.bitwise_or.at(matrix.ravel(), rows * matrix.shape[1] + (columns >> 6), bits)
    return matrix

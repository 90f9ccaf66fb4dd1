"""An FM-index (Ferragina and Manzini, 2000) with vectorized batch search."""

from __future__ import annotations

import numpy as np

from lakemart.llm.arrays import lengths_to_offsets
from lakemart.llm.suffix_array import suffix_array


class _RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per level of a binary tree over the alphabet.

    Each level stores all left children before all right children (the wavelet matrix layout of Claude and
    Navarro, 2012), so descending one level costs a single rank query.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: list[tuple[_RankBitVector, int]] = []
        symbols = symbols.astype(np.min_scalar_type(alphabet_size))
        for level in range((alphabet_size - 1).bit_length()):
            is_right = symbols & (1 << level) != 0
            left_children = symbols.compress(~is_right)
            self._levels.append((_RankBitVector(is_right), len(left_children)))
            symbols = np.concatenate([left_children, symbols.compress(is_right)])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, (bits, left_size) in enumerate(self._levels):
            ranks = bits.rank(positions)
            positions = np.where(
                symbols & (1 << level), left_size + ranks, positions - ranks
            )
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, (bits, left_size) in enumerate(self._levels):
            is_right = bits.at(positions)
            ranks = bits.rank(positions)
            symbols[is_right] |= 1 << level
            positions = np.where(is_right, left_size + ranks, positions - ranks)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """An FM-index over symbols in ``[1, alphabet_size)`` that samples every ``sample_rate``-th suffix position."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int, sample_rate: int = 16):
        text = np.append(symbols, 0)
        suffix_positions = suffix_array(text)
        is_sampled = suffix_positions % sample_rate == 0
        self._preceding = WaveletTree(text[suffix_positions - 1], alphabet_size)
        self._first_row = lengths_to_offsets(np.bincount(text, minlength=alphabet_size))
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_positions[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each pattern, using backward search.

        Each pattern is ``symbols[start : start + length]`` and must be non-empty.
        """
        last_symbols = symbols[starts + lengths - 1]
        low = self._first_row[last_symbols]
        high = self._first_row[last_symbols + 1]
        active, matched_length = np.arange(len(starts)), 1
        while len(
            active := active[
                (lengths[active] > matched_length) & (low[active] < high[active])
            ]
        ):
            matched_length += 1
            symbol = symbols[starts[active] + lengths[active] - matched_length]
            for bound in (low, high):
                bound[active] = self._first_row[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._first_row[symbols] + ranks
            steps = steps + 1
        return positions

"""Blocks of texts as flat bytes, and their words, for vectorized work inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakemart.llm.arrays import (
    to_binary_array,
    combine_hashes,
    span_mask,
    from_binary_array,
    lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

WHITESPACE = b" \t\n\v\f\r"
SPANS_TYPE = "array<struct<start: long, end: long>>"
# Longer words are hashed one by one instead of eight bytes per pass.
_LONG_WORD_BYTES = 48


def blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts. None exceeds ``block_bytes`` by more than its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    cuts = [*np.flatnonzero(run_start_mask(starts // block_bytes)), len(texts)]
    return (texts[start:end] for start, end in pairwise(cuts))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a little-endian integer. Zeros follow the data."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


class Texts:
    """The UTF-8 bytes of some texts in one array, each followed by a line feed. Null reads as empty."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower_case: bool = False):
        nothing, line_feed = pa.array([b"", b"\n"], pa.large_binary())
        ended = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(nothing), nothing, line_feed
        )
        self.data, self.offsets = from_binary_array(ended)
        if lower_case:
            self.data = np.frombuffer(self.data.tobytes().lower(), np.uint8)
        self.sizes = np.diff(self.offsets) - 1

    def __len__(self) -> int:
        return len(self.sizes)

    def translated(self, table: bytes) -> np.ndarray:
        """Every byte looked up in a table of 256."""
        return np.frombuffer(bytearray(self.data).translate(table), np.uint8)

    def among(self, members: bytes) -> np.ndarray:
        """Whether each byte is one of ``members``."""
        return self.translated(bytes(byte in members for byte in range(256))).view(bool)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """The number of marked bytes in each text, its line feed included."""
        return np.add.reduceat(
            marked.view(np.uint8), self.offsets[:-1], dtype=np.int32
        ).astype(np.int64)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Sorted spans of the block as one list per text, in byte offsets of that text."""
        origin = self.offsets[self.rows_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - origin, ends - origin], ["start", "end"]
        )
        return lists(spans, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes of each text that lie outside the sorted, disjoint spans."""
        kept = ~span_mask(starts, ends, len(self.data))
        kept[self.offsets[1:] - 1] = False
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return to_binary_array(
            self.data[kept], lengths_to_offsets(self.sizes) - removed_before
        )


class Words:
    """Disjoint byte ranges of a block, in order. They are numbered through all its texts."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.texts = texts
        self.starts = starts
        self.ends = ends
        self.offsets = np.searchsorted(starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    @classmethod
    def split(cls, texts: Texts, separators: bytes = WHITESPACE) -> Words:
        """The longest runs of bytes other than ``separators``, which must include the line feed."""
        edges = np.flatnonzero(np.diff(texts.among(separators), prepend=True))
        return cls(texts, edges[0::2].copy(), edges[1::2].copy())

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        words_and_gaps = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        return to_binary_array(self.texts.data, words_and_gaps).take(
            np.arange(0, 2 * len(self), 2)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's index in the block's vocabulary, and that vocabulary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every block."""
        loads = sliding_uint64(self.texts.data)
        lengths = self.ends - self.starts

        def part(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return loads[starts] << (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)

        hashes = part(self.starts, lengths)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            hashes[longer] = combine_hashes(
                mix64(hashes[longer]),
                part(self.starts[longer] + done, lengths[longer] - done),
            )
            longer = longer[lengths[longer] > done + 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.texts.data[self.starts[word] : self.ends[word]]
            )
        return combine_hashes(mix64(hashes), lengths.view(np.uint64))

    def window_counts(self, width: int) -> np.ndarray:
        """How many windows of ``width`` consecutive words each text has."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """The first word of every such window."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

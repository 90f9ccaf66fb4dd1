"""Byte-level BPE encoding and decoding. Encoding is vectorized over padded matrices."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrays import (
    GOLDEN,
    to_binary_array,
    from_binary_array,
    lists,
    lengths_to_offsets,
    concat_ranges,
)
from lakemart.llm.corpus import Columns, with_batch_columns, with_text_columns
from lakemart.llm.pretokenizer import Pretokenizer, resolve_vocabulary_path
from lakemart.llm.token_counts import MERGED_SENTINEL, SYMBOL_BITS, merge_pairs

# Each piece is assigned to the narrowest matrix that fits it. A row needs one iteration per merge, so the cost is
# quadratic in its width. The rare pieces that exceed the largest width fall back to a heap-based merge.
MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
# Sentinel for matrix padding and for the rank of a pair that is not in the vocabulary.
_NO_RANK = (1 << SYMBOL_BITS) - 1
_BLOCK_BYTES = 2 << 20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, matching ``tiktoken`` without special tokens.

    Requires no shuffle. Null or empty text yields an empty array, and long text is never truncated. Rows are
    encoded independently, including duplicates and rows without an ID. Empty input produces empty output.
    An existing ``token_ids`` column is replaced.
    """
    return with_text_columns(
        docs,
        lambda texts: {"token_ids": vocabulary.encode(texts)},
        "token_ids array<int>",
        _BLOCK_BYTES,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    A null or empty array yields empty bytes. An array containing a null or unknown ID yields null.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return ({"decoded": vocabulary.decode(ids)} for ids in batches)

    return with_batch_columns(
        df, F.col("token_ids").cast("array<int>"), decode_batches, "decoded binary"
    )


class _PairRankTable:
    """An open-addressing hash table mapping token pairs to the rank of their concatenation."""

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray):
        self._bits = len(pairs).bit_length() + 2
        self.pairs = np.full(1 << self._bits, -1, np.int64)
        self.ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        slots = self._home_slots(pairs)
        while len(pairs):
            is_empty = self.pairs[slots] < 0
            self.pairs[slots[is_empty]] = pairs[is_empty]
            inserted = self.pairs[slots] == pairs
            self.ranks[slots[inserted]] = ranks[inserted]
            pairs = pairs[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self.pairs)

    def _home_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * GOLDEN >> (64 - self._bits)).view(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << SYMBOL_BITS | right).ravel()
        slots = self._home_slots(pairs)
        stored_pairs = self.pairs[slots]
        pending = np.flatnonzero((stored_pairs != pairs) & (stored_pairs >= 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.pairs)
            stored_pairs = self.pairs[slots[pending]]
            pending = pending[(stored_pairs != pairs[pending]) & (stored_pairs >= 0)]
        return self.ranks[slots].reshape(left.shape)


class Vocabulary:
    """A BPE vocabulary loaded from a file with one base64 token and its rank per line. A token's ID is its rank."""

    def __init__(self, ranks_file: str = "byte_bpe_50k.tiktoken"):
        with open(resolve_vocabulary_path(ranks_file), "rb") as file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, map(bytes.split, file))
            }
        if max(ranks.values()) >= _NO_RANK:
            raise ValueError(f"ranks must be below {_NO_RANK}")
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_idx]] << SYMBOL_BITS | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        self._table = _PairRankTable(
            *np.array(merges, np.int64).reshape(-1, 2).T.copy()
        )
        self._heap_merges: dict[int, int] = {}
        self._pretokenizer = Pretokenizer()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text. Each distinct piece in the block is encoded only once."""
        pieces, text_offsets = self._pretokenizer.split(*from_binary_array(texts))
        ids, offsets = self._encode_pieces(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        counts = np.diff(offsets)[piece_indices]
        return lists(
            ids[concat_ranges(offsets[piece_indices], counts)],
            lengths_to_offsets(counts)[text_offsets],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if any of its IDs is not in the vocabulary."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        data, offsets = from_binary_array(tokens.fill_null(b""))
        unknown = np.flatnonzero(tokens.is_null().to_numpy(False))
        return pc.if_else(
            np.diff(np.searchsorted(unknown, list_offsets)) > 0,
            None,
            to_binary_array(data, offsets[list_offsets]),
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-piece offsets. IDs are written at each piece's byte positions, then compacted."""
        data, offsets = from_binary_array(pieces)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        byte_ids = self._byte_ids[data]
        ids = np.full(len(data), MERGED_SENTINEL, np.int32)
        # A piece found in the vocabulary maps directly to its token, even if no merge sequence produces it.
        ids[starts] = exact_match_ids = (
            pc.index_in(pieces, self._tokens).fill_null(MERGED_SENTINEL).to_numpy()
        )
        length_buckets = np.where(
            exact_match_ids == MERGED_SENTINEL,
            np.searchsorted(MATRIX_WIDTHS, lengths),
            -1,
        )
        for bucket, width in enumerate(MATRIX_WIDTHS):
            rows = np.flatnonzero(length_buckets == bucket)
            columns = np.arange(width)
            positions = starts[rows, None] + columns
            matrix = np.where(
                columns < lengths[rows, None],
                byte_ids.take(positions, mode="clip"),
                _NO_RANK,
            )
            merged = self._merge_rows(matrix)
            ids[positions[merged != _NO_RANK]] = merged[merged != _NO_RANK]
        for row in np.flatnonzero(length_buckets == len(MATRIX_WIDTHS)):
            piece_slice = slice(offsets[row], offsets[row + 1])
            ids[piece_slice] = self._merge_long_piece(byte_ids[piece_slice].tolist())
        token_positions = np.flatnonzero(ids != MERGED_SENTINEL)
        return ids[token_positions], np.searchsorted(token_positions, offsets)

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Repeatedly merge each row's leftmost lowest-rank pair, dropping finished rows and one column per iteration."""
        merged = np.full_like(matrix, _NO_RANK)
        rows = np.arange(len(matrix))
        # Pad both ends so every token has two neighbours. ``ranks[:, n]`` is the rank of the pair at n and n + 1.
        matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = self._table.rank(matrix[:, :-1], matrix[:, 1:])
        while len(rows):
            merge_col = ranks.argmin(axis=1)
            token = ranks[np.arange(len(rows)), merge_col]
            if (finished := token == _NO_RANK).any():
                merged[rows[finished], : matrix.shape[1] - 2] = matrix[finished, 1:-1]
                rows, matrix, ranks, merge_col, token = (
                    values.compress(~finished, axis=0)
                    for values in (rows, matrix, ranks, merge_col, token)
                )
            left_of_merge = np.arange(ranks.shape[1]) < merge_col[:, None]
            matrix = np.where(left_of_merge, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(left_of_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            matrix[row_idx, merge_col] = token
            ranks[row_idx, merge_col - 1] = self._table.rank(
                matrix[row_idx, merge_col - 1], token
            )
            ranks[row_idx, merge_col] = self._table.rank(
                token, matrix[row_idx, merge_col + 1]
            )
        return merged

    def _merge_long_piece(self, symbols: list[int]) -> list[int]:
        if not self._heap_merges:
            occupied = self._table.pairs >= 0
            entries = zip(
                self._table.pairs[occupied].tolist(),
                self._table.ranks[occupied].tolist(),
                strict=True,
            )
            self._heap_merges = {
                pair: rank << SYMBOL_BITS | rank for pair, rank in entries
            }
        merge_pairs(symbols, self._heap_merges)
        return symbols

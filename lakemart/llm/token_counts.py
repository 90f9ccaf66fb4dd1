"""Count byte-level BPE tokens using a min-heap and a linked list, without materializing the tokens."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakemart.llm.arrays import from_binary_array, segment_sums
from lakemart.llm.corpus import Columns, with_text_columns
from lakemart.llm.pretokenizer import Pretokenizer, resolve_vocabulary_path

# A merge table maps ``left << SYMBOL_BITS | right`` to ``rank << SYMBOL_BITS | merged symbol``.
SYMBOL_BITS = 20
MERGED_SENTINEL = -1
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Limits of the per-task token count cache: number of entries and pre-token length in bytes.
_REMEMBERED_PIECES = 600_000
_REMEMBERED_BYTES = 32
_BLOCK_BYTES = 2 << 20


def count_tokens(
    docs: DataFrame, tokenizer_file: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each ``text``, using a byte-level BPE ``tokenizer_file`` (JSON).

    Counts match the ``tokenizers`` library with no special tokens added and no truncation. A special token
    that appears in the text counts as one token. The file is read once on the driver, and no shuffle is needed.

    Null or empty text has zero tokens. A pre-token of n bytes takes O(n log n), so there is no length limit.
    Rows are counted independently, including duplicates and rows without an id. Empty input returns an empty
    DataFrame. Existing columns with the output names are overwritten.
    """
    counter = TokenCounter(resolve_vocabulary_path(tokenizer_file))
    return with_text_columns(
        docs, counter.count, "n_bytes long, n_tokens long", _BLOCK_BYTES
    )


def merge_pairs(symbols: list[int], merges: Mapping[int, int]) -> int:
    """Apply all BPE merges in place, lowest rank first and leftmost on ties, and return the number of merges.

    ``symbols`` holds the nodes of a linked list: a merge overwrites the left node and sets the right node to
    ``MERGED_SENTINEL``. Stale heap entries are skipped when popped (lazy deletion).
    """
    size, get_merge = len(symbols), merges.get
    heap = [
        (merge, left)
        for left in range(size - 1)
        if (merge := get_merge(symbols[left] << SYMBOL_BITS | symbols[left + 1]))
        is not None
    ]
    heapify(heap)
    prev_links = list(range(-1, size))
    next_links = list(range(1, size + 1))
    num_merges = 0
    while heap:
        merge, left = heappop(heap)
        right = next_links[left]
        if (
            right == size
            or get_merge(symbols[left] << SYMBOL_BITS | symbols[right]) != merge
        ):
            continue
        symbols[left] = symbol = merge & (1 << SYMBOL_BITS) - 1
        symbols[right] = MERGED_SENTINEL
        next_links[left] = next_idx = next_links[right]
        prev_links[next_idx], prev_idx = left, prev_links[left]
        num_merges += 1
        if (
            prev_idx >= 0
            and (merge := get_merge(symbols[prev_idx] << SYMBOL_BITS | symbol))
            is not None
        ):
            heappush(heap, (merge, prev_idx))
        if (
            next_idx < size
            and (merge := get_merge(symbol << SYMBOL_BITS | symbols[next_idx]))
            is not None
        ):
            heappush(heap, (merge, left))
    return num_merges


class TokenCounter:
    """Token counter loaded from a tokenizer file. Raises ``ValueError`` unless the file is plain byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        _require_plain_byte_level(tokenizer)
        self._merges = _build_merge_table(tokenizer["model"]["merges"])
        special_tokens = sorted(
            (token["content"].encode() for token in tokenizer["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        self._pretokenizer = Pretokenizer()
        self._remembered: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> Columns:
        """Return byte and token counts per text, running BPE at most once per distinct pre-token in the batch."""
        data, offsets = from_binary_array(texts)
        special_spans = self._special_spans(data.tobytes(), offsets)
        boundaries = np.union1d(offsets, special_spans)
        pieces, piece_offsets = self._pretokenizer.split(data, boundaries)
        get_cached = self._remembered.get
        counts = np.array(
            [
                get_cached(piece) or self._merge(piece)
                for piece in pieces.dictionary.to_numpy(False)
            ],
            np.int64,
        )
        segment_counts = segment_sums(counts[pieces.indices.to_numpy()], piece_offsets)
        segment_counts[np.searchsorted(boundaries, special_spans[:, 0])] = 1
        return {
            "n_bytes": np.diff(offsets),
            "n_tokens": segment_sums(
                segment_counts, np.searchsorted(boundaries, offsets)
            ),
        }

    def _merge(self, piece: bytes) -> int:
        count = len(piece) - merge_pairs(list(piece), self._merges)
        if len(piece) <= _REMEMBERED_BYTES:
            if len(self._remembered) == _REMEMBERED_PIECES:
                self._remembered.clear()
            self._remembered[piece] = count
        return count

    def _special_spans(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        spans = [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _require_plain_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pretokenizer = tokenizer.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (
            model.get("type"),
            pretokenizer.get("type"),
            pretokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or tokenizer.get("normalizer")
        or pretokenizer.get("add_prefix_space")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in tokenizer["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalization, affixes or stripping special tokens is supported"
        )


def _build_merge_table(merges: list[str | list[str]]) -> dict[int, int]:
    """Build the bit-packed merge table. Bytes use symbol ids 0 to 255, and each new merged token gets the next id."""
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    symbol_ids = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    merged_ids = [
        symbol_ids.setdefault(left + right, len(symbol_ids)) for left, right in pairs
    ]
    if len(symbol_ids) > 1 << SYMBOL_BITS:
        raise ValueError(f"a vocabulary may have at most {1 << SYMBOL_BITS} tokens")
    return {
        symbol_ids[left] << SYMBOL_BITS
        | symbol_ids[right]: rank << SYMBOL_BITS
        | merged_ids[rank]
        for rank, (left, right) in enumerate(pairs)
    }
